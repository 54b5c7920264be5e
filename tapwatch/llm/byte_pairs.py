"""Byte-level BPE: token ids of texts by a given vocabulary, and back.

A text is split into pieces (see ``split``), and each piece is encoded by itself
in two tiers:

* A minimal perfect hash finds the pieces that are tokens as a whole.  All
  pieces of many texts are looked up together, as NumPy arrays.
* Any other piece is merged from single bytes.  Its parts form a linked list, a
  heap has the pairs that can merge by rank, and each merge costs the logarithm
  of the piece's length, so a piece of any length is fine.

Tokens are stored packed, as little-endian unsigned 32-bit integers, the form
that training jobs map into memory.  Null and empty texts have no tokens.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapwatch.llm.words import hash_spans, mix, slices, text_bytes

#: A worker forgets the pieces it has merged once they have so many tokens together.
REMEMBERED = 2_000_000
_STEP = np.uint64(0x9E3779B97F4A7C15)
_LETTER, _NUMBER, _SIGN, _SPACE = range(4)


def character_classes() -> np.ndarray:
    """Letter, number, sign or white space, for each code point, as the tokenizer library's regular expressions see it."""
    table = np.full(0x110000, _SIGN, dtype=np.uint8)
    every = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    for kind, pattern in ((_LETTER, r"\p{L}"), (_NUMBER, r"\p{N}"), (_SPACE, r"\s")):
        matches = tiktoken.Encoding("bytes", pat_str=pattern, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
        found = bytes(matches.encode_ordinary(every)).decode()  # what doesn't match the pattern is left out
        table[np.frombuffer(found.encode("utf-32-le"), np.uint32)] = kind
    return table


def split(text: np.ndarray, first: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Where pieces begin in the code points of some texts; ``first`` has where texts begin.

    Pieces are runs of letters, of numbers and of signs, each with one blank
    before it, if there is one; what is left of white space; and the English
    endings 's 't 're 've 'm 'll 'd after anything but a blank.  In terms of a
    regular expression: ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+|
    ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.
    """
    n = len(text)
    kind = np.append(classes[text], _SPACE)
    edge = np.zeros(n + 4, dtype=bool)
    edge[first] = True
    begins = edge.copy()
    begins[1:n] |= kind[1:n] != kind[:n - 1]
    after_space = np.flatnonzero(begins[1:n] & ~edge[1:n] & (kind[:n - 1] == _SPACE)) + 1
    begins[after_space - 1] = True
    begins[after_space[text[after_space - 1] == 0x20]] = False
    at = np.flatnonzero((text == 0x27) & begins[:n])
    ahead = np.concatenate((text, [0, 0, 0]))
    one, two = ahead[at + 1], ahead[at + 2]
    short = at[np.isin(one, [ord(c) for c in "stmd"]) & ~edge[at + 1]]
    long = at[(((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l")))
              & ~edge[at + 1] & ~edge[at + 2]]
    for found, length in ((short, 2), (long, 3)):
        begins[found + 1] = False
        begins[found + length] = True
    return np.flatnonzero(begins[:n])


class PerfectHash:
    """Numbers 0 to n-1 for n known 64-bit keys, without gaps; -1 for other keys.

    Keys are dealt to small groups; each group has the shift with which all its
    keys fall on free places.
    """

    def __init__(self, keys: np.ndarray):
        n = len(keys)
        self.groups = np.uint64(max(1, n // 3))
        self.shifts = np.zeros(int(self.groups), dtype=np.int64)
        self.keys = np.zeros(n, dtype=np.uint64)
        free, group = np.ones(n, dtype=bool), (keys % self.groups).astype(np.int64)
        order = np.argsort(group, kind="stable")
        members = np.split(keys[order], np.flatnonzero(np.diff(group[order])) + 1) if n else []
        members.sort(key=len, reverse=True)
        alone = len(members)
        for i, own in enumerate(members):
            if len(own) == 1:
                alone = i
                break
            shifts = np.arange(256, dtype=np.uint64)
            while True:
                places = np.sort((mix(own + shifts[:, None] * _STEP) % np.uint64(n)).astype(np.int64))
                good = np.flatnonzero(free[places].all(axis=1) & (np.diff(places) > 0).all(axis=1))
                if len(good):
                    break
                shifts += np.uint64(256)
            shift = shifts[good[:1]]
            places = (mix(own + shift * _STEP) % np.uint64(n)).astype(np.int64)
            free[places], self.keys[places], self.shifts[int(own[0] % self.groups)] = False, own, shift[0]
        for own, place in zip(members[alone:], np.flatnonzero(free), strict=True):  # any free place will do
            self.keys[place], self.shifts[int(own[0] % self.groups)] = own[0], -1 - place

    def find(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(keys), -1)
        shifts = self.shifts[(keys % self.groups).astype(np.int64)]
        places = (mix(keys + np.maximum(shifts, 0).astype(np.uint64) * _STEP) % np.uint64(len(self.keys))).astype(np.int64)
        places = np.where(shifts < 0, -1 - shifts, places)
        return np.where(self.keys[places] == keys, places, -1)


class MergedPieces:
    """Token ids of pieces by their fingerprints, in a few arrays, which take a fraction of a dictionary's memory."""

    def __init__(self):
        self.keys, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self.starts, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key; -1 for keys that aren't there."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        places = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[places] == keys, places, -1)

    def add(self, keys: np.ndarray, pieces: list[array]) -> None:
        """Add new keys, given in ascending order."""
        sizes = np.array([len(x) for x in pieces], dtype=np.int64)
        at, starts = np.searchsorted(self.keys, keys), len(self.ids) + np.cumsum(sizes) - sizes
        self.keys, self.starts, self.sizes = (
            np.insert(old, at, new) for old, new in ((self.keys, keys), (self.starts, starts), (self.sizes, sizes)))
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(pieces), np.uint32)])


class BytePairs:
    """A vocabulary of byte strings by rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.classes = ranks, character_classes()
        self.merged = MergedPieces()
        data, ends = np.frombuffer(b"".join(ranks), np.uint8), np.cumsum([len(x) for x in ranks])
        keys = hash_spans(data, np.append(0, ends[:-1]), ends)
        self.whole = PerfectHash(keys)
        self.ids = np.zeros(len(keys), dtype=np.int64)
        self.ids[self.whole.find(keys)] = list(ranks.values())
        size = max(ranks.values()) + 1
        self.pool, self.starts, self.lengths = data, np.zeros(size, np.int64), np.zeros(size, np.int64)
        self.lengths[list(ranks.values())] = [len(x) for x in ranks]
        self.starts[list(ranks.values())] = np.append(0, ends[:-1])

    @classmethod
    def from_file(cls, path: str) -> BytePairs:
        """Read a ``.tiktoken`` file: a token in base64 and its rank on each line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of one piece: the pair of lowest rank merges first, of equals the leftmost."""
        ranks, n = self.ranks, len(piece)
        ends = list(range(1, n + 1))  # of the part that starts here; 0 once it's merged into another
        before = list(range(-1, n))
        heap = [(rank, i, i + 2) for i in range(n - 1) if (rank := ranks.get(piece[i: i + 2])) is not None]
        heapify(heap)
        while heap:
            _, start, end = heappop(heap)
            middle = ends[start]
            if not middle or middle >= end or ends[middle] != end:
                continue  # one of the two has merged with another part since
            ends[start], ends[middle] = end, 0
            before[end] = start
            if end < n and (rank := ranks.get(piece[start: ends[end]])) is not None:
                heappush(heap, (rank, start, ends[end]))
            if start and (rank := ranks.get(piece[(left := before[start]): end])) is not None:
                heappush(heap, (rank, left, end))
        found, at = [], 0
        while at < n:
            found.append(ranks[piece[at: ends[at]]])
            at = ends[at]
        return found

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of texts (UTF-8 bytes and where each text begins), and where each text's ids begin."""
        raw = data.tobytes()
        if not raw:
            return np.zeros(0, np.int64), np.zeros_like(offsets)
        characters = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        texts = np.searchsorted(characters, offsets)
        pieces = split(np.frombuffer(raw.decode().encode("utf-32-le"), np.uint32), texts, self.classes)
        starts, first = characters[pieces], np.searchsorted(pieces, texts)
        ends = np.append(starts[1:], len(data))
        keys = hash_spans(data, starts, ends)
        places = self.whole.find(keys)
        missing = np.flatnonzero(places < 0)
        unknown, at, which = np.unique(keys[missing], return_index=True, return_inverse=True)
        if len(self.merged.ids) > REMEMBERED:
            self.merged = MergedPieces()
        new = self.merged.find(unknown) < 0
        if new.any():
            first_seen = missing[at[new]]
            self.merged.add(unknown[new], [array("I", self.merge(raw[start:end])) for start, end in zip(
                starts[first_seen].tolist(), ends[first_seen].tolist(), strict=True)])
        known = self.merged.find(unknown)[which]
        counts = np.ones(len(keys), dtype=np.int64)
        counts[missing] = self.merged.sizes[known]
        begins = np.append(0, np.cumsum(counts))
        ids = np.zeros(begins[-1], dtype=np.int64)
        ids[begins[:-1][places >= 0]] = self.ids[places[places >= 0]]
        _gather(ids, begins[missing], self.merged.ids, self.merged.starts[known], counts[missing])
        return ids, begins[first]

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of tokens, and where each token's bytes begin."""
        lengths = self.lengths[ids]
        ends = np.append(0, np.cumsum(lengths))
        out = np.zeros(ends[-1], dtype=np.uint8)
        _gather(out, ends[:-1], self.pool, self.starts[ids], lengths)
        return out, ends


def _gather(out: np.ndarray, to: np.ndarray, pool: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> None:
    """Copy a stretch of ``pool`` for each start and length to its place in ``out``."""
    within = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[np.repeat(to, lengths) + within] = pool[np.repeat(starts, lengths) + within]


def _packed(ids: pa.Array, values: np.ndarray, ends: np.ndarray, name: str) -> pa.RecordBatch:
    """One binary value for each id: the values between its ends."""
    offsets = pa.py_buffer((ends * values.itemsize).astype(np.int64))
    column = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, offsets, pa.py_buffer(np.ascontiguousarray(values))])
    return pa.RecordBatch.from_arrays([ids, column.cast(pa.binary())], names=["doc_id", name])


def _encoded(batches: Iterator[pa.RecordBatch], vocabulary) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch.column(1))
        for rows in slices(offsets):
            at = offsets[rows.start: rows.stop + 1]
            ids, ends = vocabulary.value.encode(data[at[0]: at[-1]], at - at[0])
            yield _packed(batch.column(0).slice(rows.start, rows.stop - rows.start), ids.astype("<u4"), ends, "tokens")


def _decoded(batches: Iterator[pa.RecordBatch], vocabulary) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch.column(1))
        for rows in slices(offsets):
            at = offsets[rows.start: rows.stop + 1]
            text, ends = vocabulary.value.decode(np.frombuffer(data[at[0]: at[-1]].tobytes(), "<u4"))
            part = batch.slice(rows.start, rows.stop - rows.start)
            out = _packed(part.column(0), text, ends[(at - at[0]) // 4], "decoded")
            for i in range(2, batch.num_columns):
                out = out.append_column(batch.schema.names[i], part.column(i))
            yield out


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encode_texts(docs: DataFrame, vocabulary: BytePairs) -> DataFrame:
    """``(doc_id, tokens)`` for each of ``docs(doc_id, text)``, tokens being packed."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        lambda batches: _encoded(batches, shared), "doc_id long, tokens binary")


def decode_tokens(encoded: DataFrame, vocabulary: BytePairs, *keep: str) -> DataFrame:
    """``(doc_id, decoded)`` for each of ``encoded(doc_id, tokens)``: the text's UTF-8 bytes.

    Columns named in ``keep`` stay.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    encoded = encoded.select("doc_id", "tokens", *keep)
    kept = "".join(f", {field.name} {field.dataType.simpleString()}" for field in encoded.schema.fields[2:])
    return encoded.mapInArrow(lambda batches: _decoded(batches, shared), f"doc_id long, decoded binary{kept}")
