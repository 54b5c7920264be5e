"""Find benchmark passages in documents with suffix arrays over training shards.

Words are runs of letters and digits, A-Z folded to a-z.  A shard is the
documents that reach a task together.  Its suffix array is built over the
stretches that can match at all, those whose runs of a few words also occur in
the benchmark; elsewhere no match can start or end.  Every suffix of every
benchmark item is then looked up by binary search, which gives its longest
verbatim match in the shard and the places of all matches that are long enough.

The benchmark is a query set: it goes to the tasks in blocks of bounded size,
however large it is, and the documents never move.

A document word is hit if it lies in an occurrence of ``window`` consecutive
words of an item; an item with fewer words counts as a whole.  Null and empty
texts have no words and no hits, on either side.  Items that repeat an id count
once; items without an id mark words, but aren't named or counted.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapwatch.llm.words import ALPHANUMERIC, runs, words_of

WINDOW = 10
#: Words that a stretch of a document must share with an item to be looked at.
SEED_WORDS = 5
#: Bytes of benchmark text that tasks hold at once.
BLOCK_BYTES = 8 << 20
_QUICK = np.uint64((1 << 20) - 1)


@dataclass
class Items:
    """A block of benchmark items: word numbers of each, and what can match them."""

    names: list[str | None]
    vocabulary: np.ndarray
    texts: list[np.ndarray]
    seeds: list[tuple[int, np.ndarray, np.ndarray]]


def benchmark_block(names: list[str | None], texts: list[str | None]) -> Items:
    hashes, seeds, kept = [], {}, []
    for words in words_of(pa.array(texts, pa.string()), ALPHANUMERIC, lower=True):
        for i, (at, end) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
            if end > at:
                kept.append(names[words.rows.start + i])
                hashes.append(words.hashes[at:end])
        lengths = np.minimum(words.counts, SEED_WORDS)
        for n in set(lengths.tolist()) - {0}:
            found, whole = runs(words, n)
            seeds.setdefault(n, []).append(found[whole & np.repeat(lengths == n, words.counts)])
    vocabulary = np.unique(np.concatenate(hashes)) if hashes else np.zeros(0, np.uint64)
    tables = []
    for n, found in sorted(seeds.items()):
        quick = np.zeros(int(_QUICK) + 1, dtype=bool)
        quick[np.concatenate(found) & _QUICK] = True
        tables.append((n, quick, np.unique(np.concatenate(found))))
    return Items(kept, vocabulary, [np.searchsorted(vocabulary, x) + 1 for x in hashes], tables)


def suffix_array(sequence: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes, sorted by their first ``depth`` numbers at least."""
    rank, known = np.unique(sequence, return_inverse=True)[1] + 1, 1
    while known < depth and rank.max(initial=0) < len(rank):
        after = np.zeros_like(rank)
        after[:-known] = rank[known:]
        rank = np.unique(rank * (len(rank) + 1) + after, return_inverse=True)[1] + 1
        known *= 2
    return np.argsort(rank, kind="stable")


def _shard(column: pa.Array, items: Items) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each text's words begin, counted over all; numbers and places of the words that can match.

    Number 0 stands between stretches.
    """
    first, numbers, places, total = [0], [], [], 0
    for words in words_of(column, ALPHANUMERIC, lower=True):
        edge = np.zeros(len(words.hashes) + 1, dtype=np.int64)
        for n, quick, seeds in items.seeds:
            found, whole = runs(words, n)
            at = np.flatnonzero(quick[found & _QUICK] & whole)
            at = at[np.isin(found[at], seeds)]
            edge[at] += 1
            edge[at + n] -= 1
        at = np.flatnonzero(np.cumsum(edge)[:-1])
        text = words.text_of_word()[at]
        gaps = np.flatnonzero((np.diff(at) != 1) | (np.diff(text) != 0)) + 1
        gaps = np.append(gaps, len(at))
        numbers.append(np.insert(np.searchsorted(items.vocabulary, words.hashes[at]) + 1, gaps, 0))
        places.append(np.insert(at + total, gaps, -1))
        first.extend((words.first[1:] + total).tolist())
        total += len(words.hashes)
    return np.array(first), np.concatenate(numbers or [[]]).astype(np.int64), np.concatenate(places or [[]]).astype(np.int64)


def _slice(shard: bytes, n: int, start: int) -> bytes:
    return shard[4 * start: 4 * (start + n)]


def _matches(numbers: np.ndarray, items: Items, window: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Item, starts and lengths of verbatim matches of at least a window, for every item suffix."""
    order = suffix_array(numbers, max(map(len, items.texts), default=1))
    starts, shard = order.tolist(), numbers.astype(">u4").tobytes()
    for item, text in enumerate(items.texts):
        least = min(window, len(text))
        suffix = text.astype(">u4").tobytes()
        for at in range(len(text) - least + 1):
            wanted = suffix[4 * at:]
            near = bisect_left(starts, wanted, key=partial(_slice, shard, len(text) - at))
            prefix = wanted[: 4 * least]
            if not any(_slice(shard, least, p) == prefix for p in starts[max(0, near - 1): near + 1]):
                continue  # its longest match, next to where it would stand, is too short
            key = partial(_slice, shard, least)
            found = order[bisect_left(starts, prefix, key=key): bisect_right(starts, prefix, key=key)]
            lengths = np.full(len(found), least)
            growing = np.arange(len(found))
            for n in range(least, len(text) - at):
                growing = growing[numbers[np.minimum(found[growing] + n, len(numbers) - 1)] == text[at + n]]
                if not len(growing):
                    break
                lengths[growing] += 1
            yield item, found, lengths


def _search(batches: Iterator[pa.RecordBatch], blocks: list, window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n = batch.num_rows
        longest, named, edge = np.zeros(n, dtype=np.int64), [set() for _ in range(n)], None
        for block in blocks:
            items = block.value
            first, numbers, places = _shard(batch.column(1), items)
            if edge is None:
                edge = np.zeros(first[-1] + 1, dtype=np.int64)
            for item, found, lengths in _matches(numbers, items, window) if len(numbers) else ():
                at = places[found]
                np.add.at(edge, at, 1)
                np.add.at(edge, at + lengths, -1)
                text = np.searchsorted(first, at, side="right") - 1
                np.maximum.at(longest, text, lengths)
                if items.names[item] is not None:
                    for i in np.unique(text).tolist():
                        named[i].add(items.names[item])
        hit = np.append(0, np.cumsum(np.cumsum(edge)[:-1] > 0))
        yield pa.RecordBatch.from_arrays([
            batch.column(0), pa.array(np.diff(first)), pa.array(np.diff(hit[first])), pa.array(longest),
            pa.array([sorted(x) for x in named], pa.list_(pa.string())),
        ], names=["doc_id", "n_words", "n_hit", "longest_match", "items"])


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, key: Column | None = None) -> DataFrame:
    """One row for each of ``docs(doc_id, text)``: words, words hit, longest match and items.

    ``benchmark`` has item_id and text.  ``key`` is returned as doc_id in its
    place, and may be a struct of the whole row.
    """
    spark = docs.sparkSession
    benchmark = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).where("text is not null")
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = size // BLOCK_BYTES + 1
    blocks = []
    for k in range(n_blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(n_blocks)) == k).collect()
        blocks.append(spark.sparkContext.broadcast(benchmark_block([r[0] for r in rows], [r[1] for r in rows])))
    docs = docs.select((F.col("doc_id").cast("long") if key is None else key).alias("doc_id"), F.col("text").cast("string"))
    found = StructType.fromDDL("n_words long, n_hit long, longest_match long, items array<string>")
    return docs.mapInArrow(lambda batches: _search(batches, blocks, window), StructType([docs.schema["doc_id"], *found]))
