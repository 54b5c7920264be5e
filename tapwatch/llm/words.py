"""Words of many texts at once, found and hashed as NumPy arrays over UTF-8 bytes.

Splitting a text into Python strings costs far more than looking at its bytes,
so operators that only need to compare words (or runs of words) use 64-bit
fingerprints computed here.  Every word delimiter in use is an ASCII character,
and no byte of a longer UTF-8 sequence is below 0x80, so bytes suffice.

A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text that are looked at together; one longer text is taken alone.
CHUNK_BYTES = 1 << 20

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])


def byte_classes(delimiters: bytes) -> np.ndarray:
    """True for each byte value that is part of a word."""
    table = np.ones(256, dtype=bool)
    table[list(delimiters)] = False
    return table


#: Words are runs of anything but ASCII white space.
SPACED = byte_classes(WHITE_SPACE)
#: Words are runs of ASCII letters and digits and of all non-ASCII characters.
ALPHANUMERIC = byte_classes(bytes(b for b in range(128) if not chr(b).isalnum()))

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers, one to one (the finalizer of SplitMix64)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def constants(n: int, seed: int) -> np.ndarray:
    """``n`` odd 64-bit numbers that depend on the seed only."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)) | np.uint64(1)


#: A random number for each byte value at each of the first places in a word.
PLACES = 64
_SEEDS = constants(256 * PLACES, 7)


@dataclass
class Words:
    """The words of some texts, in order.

    ``first`` has, for each text, the index of its first word, and one entry
    more for the end; ``starts`` and ``ends`` are byte positions in ``data``.
    """

    rows: slice
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column, and where each value begins and ends; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data, offsets


def slices(offsets: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Consecutive texts of at most ``limit`` bytes together, or one longer text."""
    at, n = 0, len(offsets) - 1
    while at < n:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
        yield slice(at, min(end, n))
        at = min(end, n)


def words_of(column: pa.Array, classes: np.ndarray = SPACED, lower: bool = False) -> Iterator[Words]:
    """The words of each text, in chunks of whole texts.

    ``lower`` folds A-Z to a-z before words are found and hashed.
    """
    data, offsets = text_bytes(column)
    for rows in slices(offsets):
        at = offsets[rows.start: rows.stop + 1]
        part = data[at[0]: at[-1]]
        at = at - at[0]
        yield _words(rows, LOWER[part] if lower else part, at, classes)


def _words(rows: slice, data: np.ndarray, at: np.ndarray, classes: np.ndarray) -> Words:
    inside = classes[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = at[:-1][at[:-1] < len(data)]
    begins[edges] = inside[edges]  # a word doesn't reach into the next text
    starts = np.flatnonzero(begins)
    if not len(starts):
        none = np.zeros(0, np.int64)
        return Words(rows, data, none, none, np.zeros(len(at), np.int64), np.zeros(0, np.uint64))
    stops = np.ones(len(data), dtype=bool)
    stops[:-1] = ~inside[1:] | begins[1:]
    ends = np.flatnonzero(stops & inside) + 1
    return Words(rows, data, starts, ends, np.searchsorted(starts, at), _hash(data, inside, starts, ends))


def _hash(data: np.ndarray, inside: np.ndarray | None, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    lengths = ends - starts
    place = np.arange(len(data)) - np.repeat(np.append(0, starts), np.diff(np.concatenate(([0], starts, [len(data)]))))
    if lengths.max() > PLACES:
        far = place // PLACES
        values = _SEEDS[(place % PLACES) * 256 + data]
        beyond = far > 0
        values[beyond] = mix(values[beyond] + far[beyond].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    else:
        values = _SEEDS[np.minimum(place, PLACES - 1) * 256 + data]
    if inside is not None:
        values[~inside] = 0
    return mix(np.add.reduceat(values, starts) + lengths.astype(np.uint64))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprints of stretches of bytes that follow one another without a gap."""
    return _hash(data, None, starts, ends)


def runs(words: Words, n: int, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of every ``n`` consecutive words; whether they lie in one text.

    Both arrays are as long as ``words.hashes``; entry i is for the run that
    starts with word i.
    """
    total = len(words.hashes)
    out = np.zeros(total, dtype=np.uint64)
    for k, c in enumerate(constants(n, seed)[:total]):
        out[: total - k] += words.hashes[k:] * c
    left = np.repeat(words.first[1:], words.counts) - np.arange(total)
    return mix(out), left >= n
