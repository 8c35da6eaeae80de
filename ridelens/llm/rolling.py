"""Vectorised hashing of words and of fixed-length windows over blocks of text.

Everything here works on one in-memory block of documents at a time (a few
megabytes), as numpy arrays. A window's hash depends on its content alone, so
equal windows get equal hashes in every block and on every executor.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
#: White space that separates words: tab, line feed, vertical tab, form feed, carriage return, space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_CODES = np.random.default_rng(20230101).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x = x * np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, for positions below `size`."""
    out = []
    for base in (_BASE, _INVERSE):
        powers = np.full(size + 1, base, np.uint64)
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


class PrefixHash:
    """Hashes of any slices of one sequence of codes, after one pass over it."""

    def __init__(self, codes: np.ndarray):
        size = 1 << max(10, int(len(codes)).bit_length())
        powers, self._inverse = _powers(size)
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * powers[: len(codes)], out=self._sums[1:])

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def windows(self, length: int) -> np.ndarray:
        """Hash of the window of `length` codes that starts at each position."""
        count = len(self._sums) - length
        if count <= 0:
            return np.zeros(0, np.uint64)
        return mix((self._sums[length:] - self._sums[:count]) * self._inverse[:count])


def byte_codes(data: np.ndarray) -> np.ndarray:
    """A random 64-bit code for each byte."""
    return _BYTE_CODES[data]


def join_texts(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in one array, each followed by a line feed, and where each begins.

    The array of starts has one more entry, the total length. A null text counts as empty.
    """
    encoded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    starts = np.zeros(len(encoded) + 1, np.int64)
    np.cumsum([len(e) + 1 for e in encoded], out=starts[1:])
    data = np.frombuffer(b"\n".join([*encoded, b""]), np.uint8)
    return data, starts


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words in `data`, which must end with white space."""
    space = _IS_SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    if len(data) and not space[0]:
        edges = np.concatenate(([0], edges))
    return edges[0::2], edges[1::2]


def word_hashes(data: np.ndarray, *, lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A 64-bit hash for each word of `data`, with the words' start and end offsets."""
    starts, ends = word_bounds(data)
    hashes = PrefixHash(byte_codes(_LOWER[data] if lower else data)).slices(starts, ends)
    return hashes, starts, ends


def sliding_anchors(hashes: np.ndarray, window: int) -> np.ndarray:
    """For each run of `window` positions, the one that holds the smallest hash, leftmost on ties.

    The choice depends only on what a run holds, so two equal stretches of text
    get the same anchors at the same places.
    """
    size = len(hashes)
    if size < window:
        return np.zeros(0, np.int64)
    bits = np.uint64(max(1, int(size).bit_length()))
    low = (hashes >> bits) << bits | np.arange(size, dtype=np.uint64)
    span = 1
    while span * 2 <= window:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    if span < window:
        shift = window - span
        low = np.minimum(low[: len(low) - shift], low[shift:])
    return (low & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def small_batches(batches: Iterable[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most `rows`, so that a task holds few texts as Python objects."""
    for batch in batches:
        for begin in range(0, batch.num_rows, rows):
            yield batch.slice(begin, rows)


def blocks_of_texts(texts: Sequence[str | None], max_chars: int = 2_000_000) -> Iterator[slice]:
    """Slices of consecutive texts that hold about `max_chars` characters each; a longer text stands alone."""
    begin, held = 0, 0
    for i, text in enumerate(texts):
        size = len(text or "") + 1
        if held and held + size > max_chars:
            yield slice(begin, i)
            begin, held = i, 0
        held += size
    if begin < len(texts):
        yield slice(begin, len(texts))
