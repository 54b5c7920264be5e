"""Remove passages that stand elsewhere in the corpus, word for word, keeping the first.

A passage counts from ``window`` words on.  Seeds are picked by winnowing: of
the short runs of words in a window, the one with the smallest fingerprint, so
equal windows always pick the same seed.  Documents meet on their seeds.  Each
seed carries fingerprints of the windows that it can be extended to on either
side; windows that also start earlier (in a smaller doc_id, or earlier in the
same document) match, and adjoining matches add up to whole repeats.

Only seeds travel, about one for six words.  Of seeds with the same windows that
a task meets together, just the first has to; the others are known to repeat it,
so a passage with countless copies doesn't flood the task that its seeds go to.
Seeds arrive sorted, as a stream, and one that occurs once is dropped at once.

Words are separated by white space.  Null and empty texts have none.  Documents
without an id keep all words and match nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapwatch.llm.words import mix, runs, words_of

WINDOW = 20
SEED_WORDS = 10


def _seeds(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    choices = window - SEED_WORDS + 1
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for words in words_of(batch.column(1)):
            seeds, _ = runs(words, SEED_WORDS)
            windows, whole = runs(words, window, seed=17)
            starts = np.flatnonzero(whole)
            if not len(starts):
                continue
            least, at = seeds[starts], starts.copy()
            for k in range(1, choices):
                smaller = seeds[starts + k] < least
                least[smaller] = seeds[starts + k][smaller]
                at[smaller] = starts[smaller] + k
            new = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
            text = words.text_of_word()[starts[new]]
            ids_of, begin = ids[words.rows.start + text], starts[new] - words.first[text]
            counts = np.diff(np.append(new, len(starts)))
            place = np.arange(len(starts)) - np.repeat(new, counts)
            prints = np.add.reduceat(mix(windows[starts] + place.astype(np.uint64)), new) + least[new]
            order = np.lexsort((begin, ids_of, prints))
            first = np.append(True, prints[order][1:] != prints[order][:-1])
            first = order[np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))]
            known = np.zeros(len(new), dtype=bool)
            known[order] = (ids_of[first] != ids_of[order]) | (begin[first] != begin[order])
            sent = np.repeat(~known, counts)
            ends = np.append(0, np.cumsum(np.where(known, 0, counts))).astype(np.int32) * 8
            packed = pa.Array.from_buffers(pa.binary(), len(new), [
                None, pa.py_buffer(ends), pa.py_buffer(windows[starts[sent]])])
            seeds = np.where(known, mix(ids_of.astype(np.uint64)), least[new])  # what is known may go anywhere
            yield pa.RecordBatch.from_arrays([
                pa.array(seeds.view(np.int64)), pa.array(ids_of), pa.array(begin.astype(np.int32)), packed,
                pa.array(np.where(known, counts, 0).astype(np.int32))], names=["seed", "doc_id", "start", "windows", "known"])


def _ranges(ids: pa.Array, starts: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [ids, pa.array(starts.astype(np.int32)), pa.array(ends.astype(np.int32))], names=["doc_id", "start", "end"])


def _repeated(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Ranges of words whose windows came before, from seeds sorted by seed, doc_id and start."""
    last, seen = None, np.zeros(0, np.uint64)  # the windows so far of the seed that the stream is at
    for batch in batches:
        if not batch.num_rows:
            continue
        known = batch.filter(pa.compute.greater(batch.column(4), 0))
        yield _ranges(known.column(1), known.column(2).to_numpy(), known.column(2).to_numpy() + known.column(4).to_numpy() - 1 + window)
        seeds = batch.column(0).to_numpy()
        again = np.append(seeds[0] == last, seeds[1:] == seeds[:-1])
        often = again | np.append(again[1:], True)  # the last one may go on in the next batch
        rows = np.flatnonzero(often)
        part = batch.take(pa.array(rows))
        _, offsets, data = part.column(3).buffers()
        offsets = np.frombuffer(offsets, np.int32)[part.column(3).offset:][: len(rows) + 1] // 8
        counts = np.diff(offsets)
        prints = np.frombuffer(data, np.uint64)[offsets[0]: offsets[-1]]
        row = np.repeat(np.arange(len(rows)), counts)
        start = np.repeat(part.column(2).to_numpy() - (offsets[:-1] - offsets[0]), counts) + np.arange(len(prints))
        ids, own = part.column(1).to_numpy()[row], seeds[rows][row]
        keys = mix(own.view(np.uint64) + mix(prints))
        _, first, which = np.unique(keys, return_index=True, return_inverse=True)
        first = first[which]
        earlier = (ids[first] != ids) | (start[first] != start)
        at_first = own == last
        earlier[at_first] |= np.isin(keys[at_first], seen)
        at_last = keys[own == seeds[-1]]
        seen = np.union1d(seen, at_last) if seeds[-1] == last else np.unique(at_last)
        last = seeds[-1]
        hit = np.flatnonzero(earlier)
        begins = np.append(True, (np.diff(hit) != 1) | (np.diff(row[hit]) != 0))[: len(hit)]
        at = np.flatnonzero(begins)
        stops = np.append(at[1:], len(hit)) - 1
        yield _ranges(pa.array(ids[hit[at]]), start[hit[at]], start[hit[stops[: len(at)]]] + window)


def _compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts in fewer bytes, as all of them are shuffled."""
    pack = zstandard.ZstdCompressor(level=1).compress
    for batch in batches:
        texts = [pack(text.as_buffer()) if text.is_valid else None for text in batch.column(1).cast(pa.large_binary())]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.binary())], names=["doc_id", "text"])


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        texts, counts, removed = [], [], []
        for text, ranges in zip(batch.column(1), batch.column(2), strict=True):
            words = unpack(text.as_py()).split() if text.is_valid else []
            keep = bytearray(b"\1") * len(words)
            for found in ranges.as_py() or ():
                keep[found["start"]: found["end"]] = bytes(found["end"] - found["start"])
            texts.append(b" ".join(compress(words, keep)).decode())
            counts.append(len(words))
            removed.append(len(words) - sum(keep))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())],
            names=["doc_id", "n_words", "n_removed", "kept"])


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row for each of ``docs(doc_id, text)``: n_words, n_removed and kept, the words left."""
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    seeds = docs.where("doc_id is not null").mapInArrow(
        lambda batches: _seeds(batches, window), "seed long, doc_id long, start int, windows binary, known int")
    repeated = seeds.repartition("seed").sortWithinPartitions("seed", "doc_id", "start").mapInArrow(
        lambda batches: _repeated(batches, window), "doc_id long, start int, end int")
    ranges = repeated.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    texts = docs.mapInArrow(_compressed, "doc_id long, text binary")
    return texts.join(ranges, "doc_id", "left").select("doc_id", "text", "ranges").mapInArrow(
        _kept, "doc_id long, n_words long, n_removed long, kept string")
