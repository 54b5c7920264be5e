"""Pack tokenized documents into as few training sequences as possible.

Documents longer than a sequence are cut into whole sequences and a rest; nothing
else is cut.  Pieces are then packed by best fit, largest first, in a tree:

* Each task packs its own pieces.  Sequences that are (nearly) full are done.
* The others go on as items of their own, from several tasks to one, and are
  packed again.  This ends when one task is left, or when a round saves little.

A task never holds more than ``AT_ONCE`` items, so memory stays bounded however
many sequences stay half empty, as with documents that fit no other.

A null or empty text is a document of just the end mark.  Rows that repeat an id are
packed like all others.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tapwatch.session import ensure_checkpoint_dir

CAPACITY = 4096
END_OF_DOCUMENT = 1
#: A sequence with at most this many places left is done.
NEARLY_FULL = 4
#: Items that are packed together.
AT_ONCE = 100_000
#: Words whose ids a task remembers, and as many older ones.
KNOWN_WORDS = 200_000
#: Bytes of text whose words are looked up together; longer texts are taken apart bit by bit.
AT_A_TIME = 1 << 24

#: The vocabulary folds case and drops white space.  No token crosses that, nor the end of a run
#: of letters, unless an apostrophe or another letter or mark beyond ASCII follows.
LETTERS = re.compile(rb"(?:[a-z]++|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])++(?![\x80-\xff'])")
#: The letters in such a run.
LETTER_CODES = [code for code in (*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)) if chr(code).isalpha()]

PIECES = "doc_id long, piece int, start long, length long, ids binary"


def default_tokenizer() -> str:
    """The vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class Remembered(dict):
    """Results of a function of short byte strings, for the keys in recent use."""

    def __init__(self, function: Callable[[bytes], bytes]):
        super().__init__()
        self.function, self.older = function, {}

    def __missing__(self, key: bytes) -> bytes:
        found = self.older.get(key)
        if found is None:
            found = self.function(key)
        if len(self) >= KNOWN_WORDS:
            self.older = dict(self)
            self.clear()
        if len(key) < 100:
            self[key] = found
        return found


class WordIds:
    """Token ids of texts, as little-endian unsigned 32-bit integers, found once for each different word."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer, self.model = tokenizer, tokenizer.model
        self.spelled = {code: self._spelling(chr(code)) for code in LETTER_CODES}
        self.words = Remembered(self._of_word)

    def _spelling(self, letter: str) -> str:
        """The letter as the model's vocabulary has it."""
        [(spelling, _)] = self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(letter))
        return spelling

    def _of_word(self, word: bytes) -> bytes:
        letters = LETTERS.match(word)
        if not letters:
            return pack_ids(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids)
        end = letters.end()
        if end < len(word):
            return self.words[word[:end]] + self.words[word[end:]]
        return pack_ids([token.id for token in self.model.tokenize(word.decode().translate(self.spelled))])

    def of_texts(self, texts: Iterable[bytes]) -> Iterator[bytes]:
        held, size = [], 0
        for text in texts:
            if held and size + len(text) > AT_A_TIME:
                yield from self._together(held)
                held, size = [], 0
            if len(text) > AT_A_TIME:
                yield self._bit_by_bit(text)
            else:
                held.append(text)
                size += len(text)
        if held:
            yield from self._together(held)

    def _bit_by_bit(self, text: bytes) -> bytes:
        found, at = [], 0
        while at < len(text):
            end = text.find(b" ", at + AT_A_TIME)
            end = end if end >= 0 else len(text)
            found += self._together([text[at:end]])
            at = end
        return b"".join(found)

    def _together(self, texts: list[bytes]) -> list[bytes]:
        words = pc.ascii_split_whitespace(pc.ascii_lower(pa.array(texts, pa.string())))
        different = words.flatten().dictionary_encode()
        found = [self.words[word] for word in different.dictionary.cast(pa.binary()).to_pylist()]
        ids = pa.array(found, pa.binary()).take(different.indices)
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), b"").to_pylist()


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """``(doc_id, piece, start, length, ids)``: the token ids of ``docs(doc_id, text)`` with the end mark, cut at ``capacity``.

    ``tokenizer_file`` belongs to a vocabulary that folds case and drops white space.  Names of
    special tokens in a text are ordinary text.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer.encode_special_tokens = True
        words, end = WordIds(tokenizer), pack_ids([END_OF_DOCUMENT])
        for batch in batches:
            rows, held = [], 0
            texts = (text.as_py() or b"" for text in batch.column(1).cast(pa.large_binary()))
            for doc_id, ids in zip(batch.column(0), words.of_texts(texts), strict=True):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at: at + 4 * capacity]
                    rows.append((doc_id.as_py(), piece, at // 4, len(own) // 4, own))
                held += len(ids)
                if held > 1 << 24:
                    yield table(rows)
                    rows, held = [], 0
            if rows:
                yield table(rows)

    def table(rows: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
        return pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)],
            names=["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encoded, PIECES)


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item: largest first, each into the fullest bin that has room for it."""
    bins: list[list[int]] = [[] for _ in range(capacity + 1)]  # by the room that is left in them
    rooms = 0  # bit r is set if a bin has room r
    found, n_bins = np.empty(len(sizes), dtype=np.int64), 0
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist(), strict=True):
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            own = bins[room].pop()
            if not bins[room]:
                rooms ^= 1 << room
        else:
            room, own, n_bins = capacity, n_bins, n_bins + 1
        found[item] = own
        room -= size
        bins[room].append(own)
        rooms |= 1 << room if room else 0
    return found


def _packed(batches: Iterator[pa.RecordBatch], capacity: int) -> Iterator[pa.RecordBatch]:
    """Bins ``(size, items)`` put together into fewer ones."""
    def together(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held).combine_chunks()
        sizes = table.column("size").to_numpy()
        own = best_fit(sizes, capacity)
        order = np.argsort(own, kind="stable")
        first = np.flatnonzero(np.diff(own[order], prepend=-1))  # where each bin begins in that order
        totals = np.add.reduceat(sizes[order], first)
        before = np.cumsum(sizes[order]) - sizes[order]
        shift = before - np.repeat(before[first], np.diff(np.append(first, len(order))))
        lists = table.column("items").combine_chunks().take(pa.array(order))
        lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
        counts, items = pa.compute.list_value_length(lists).to_numpy(), lists.flatten()
        columns = {field.name: items.field(i) for i, field in enumerate(items.type)}
        columns["offset"] = pa.compute.add(columns["offset"], pa.array(np.repeat(shift, counts)))
        ends = np.append(0, np.cumsum(counts))[np.append(first, len(order))]
        merged = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.StructArray.from_arrays(columns.values(), names=columns.keys()))
        yield from pa.table({"size": totals, "items": merged}).to_batches(max_chunksize=10_000)

    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= AT_ONCE:
            yield from together(held)
            held, rows = [], 0
    if rows:
        yield from together(held)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with a ``sequence_id`` and an ``offset``, the place in that sequence.

    ``length`` must be between 1 and ``capacity``; other columns go along.
    """
    ensure_checkpoint_dir(pieces.sparkSession)
    given = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    left = pieces.select(F.col("length").cast("long").alias("size"), F.array(F.struct(
        *given, F.lit(0).cast("long").alias("offset"))).alias("items")).checkpoint()
    done, n = [], left.count()
    while n:
        tasks = -(-n // AT_ONCE)
        packed = left.coalesce(tasks).mapInArrow(lambda batches: _packed(batches, capacity), left.schema).checkpoint()
        full = F.col("size") >= capacity - NEARLY_FULL
        left, before = packed.where(~full), n
        n = left.count()
        if tasks == 1 or n > 0.9 * before:
            done.append(packed)
            break
        done.append(packed.where(full))
    bins = done[0] if done else left
    for more in done[1:]:
        bins = bins.union(more)
    return bins.withColumn("sequence_id", F.monotonically_increasing_id()).select("sequence_id", F.explode("items").alias("item")).select(
        *(F.col("item")[c].alias(c) for c in given), "sequence_id", F.col("item.offset").alias("offset"))


def sequences(packed: DataFrame) -> DataFrame:
    """``(sequence_id, ids)``: the token ids of each sequence of packed pieces that carry their ``ids``."""
    parts = F.transform(F.sort_array(F.collect_list(F.struct("offset", "ids"))), lambda x: x["ids"])
    return packed.groupBy("sequence_id").agg(F.aggregate(parts, F.lit(b""), lambda a, b: F.concat(a, b)).alias("ids"))
