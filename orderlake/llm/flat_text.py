"""Documents as slices of one flat byte buffer, so that numpy hashes n-grams and words of many at once.

A text column arrives as Arrow arrays. :func:`flat_runs` cuts an array into runs
of whole documents of about a quarter megabyte (a longer document is a run of its own),
which bounds the memory of everything computed per byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
"""A word: a run of characters other than the six ASCII white-space characters."""

RUN_BYTES = 1 << 18

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

ONE_SPACE = np.arange(256, dtype=np.uint8)
ONE_SPACE[IS_SPACE] = 32

LOWER = ONE_SPACE.copy()
LOWER[65:91] += 32

_STEP = np.uint32(0x01000193)
_SPREAD = np.uint32(0x9E3779B1)
_WORD_STEP = np.uint64(0x100000001B3)
_WORD_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def fold(key: str, folds: int) -> Column:
    """The fold of a row, 0 to ``folds`` - 1: CRC-32 of the key's decimal text modulo ``folds``."""
    return F.crc32(F.col(key).cast("string")) % folds


def as_binary(texts: pa.Array) -> pa.Array:
    """Texts as bytes with 64-bit offsets; null becomes empty."""
    return texts.cast(pa.large_binary()).fill_null(b"")


@dataclass
class Run:
    """Some documents laid end to end: document i is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @cached_property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def document(self) -> np.ndarray:
        """The document that each byte belongs to."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    @cached_property
    def spaces(self) -> np.ndarray:
        return self.mapped(IS_SPACE)

    @cached_property
    def word_starts(self) -> np.ndarray:
        first = np.zeros(len(self.data) + 1, bool)
        first[self.bounds] = True
        first[1:-1] |= self.spaces[:-1]
        return np.flatnonzero(first[:-1] & ~self.spaces)

    @cached_property
    def word_bounds(self) -> np.ndarray:
        """Words of document i are those numbered ``word_bounds[i]`` to ``word_bounds[i + 1]`` - 1."""
        return np.searchsorted(self.word_starts, self.bounds)

    @cached_property
    def character_starts(self) -> np.ndarray:
        """Positions of all bytes that begin a UTF-8 character."""
        return np.flatnonzero((self.data & 0xC0) != 0x80)

    def characters(self) -> Run:
        """The same documents with one number per character: its UTF-8 bytes, the first one lowest."""
        starts = self.character_starts
        lengths = np.diff(np.append(starts, len(self.data)))
        codes = self.data[starts].astype(np.uint32)
        for k in range(1, 4):
            longer = np.flatnonzero(lengths > k)
            codes[longer] |= self.data[starts[longer] + k].astype(np.uint32) << np.uint32(8 * k)
        return Run(codes, np.searchsorted(starts, self.bounds))

    def mapped(self, table: np.ndarray) -> np.ndarray:
        """What a table of 256 entries gives for each byte, or for each character, where those above 255 count as 255."""
        return table[self.data if self.data.dtype == np.uint8 else np.minimum(self.data, 255)]

    def per_document(self, values: np.ndarray) -> np.ndarray:
        """Sums of a value per byte over each document."""
        total = np.concatenate(([0], np.cumsum(values, dtype=np.float64)))
        return total[self.bounds[1:]] - total[self.bounds[:-1]]

    def ngrams(self, sizes: range, bits: int, letters: np.ndarray = ONE_SPACE) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n, the start positions of n-grams of bytes (or characters) and their hash buckets.

        An n-gram lies in one document and may hold white space only at its two
        ends, so it tells where words begin and end but never joins two words.
        """
        text = self.mapped(letters).astype(np.uint32)
        if self.data.dtype != np.uint8:
            text = np.where(self.data < 256, text, self.data)
        room = np.repeat(self.bounds[1:], self.sizes) - np.arange(len(text))
        before = np.concatenate(([0], np.cumsum(self.spaces, dtype=np.int64)))
        code = np.zeros(len(text), np.uint32)
        for n in range(1, sizes.stop):
            usable = len(text) - n + 1
            if usable <= 0:
                return
            code = code[:usable] * _STEP + text[n - 1:]
            if n in sizes:
                inner = before[n - 1:n - 1 + usable] - before[1:usable + 1] if n > 2 else 0
                at = np.flatnonzero((room[:usable] >= n) & (inner == 0))
                mixed = (code[at] ^ (code[at] >> np.uint32(15))) * _SPREAD
                yield at, mixed >> np.uint32(32 - bits)

    def word_codes(self, letters: np.ndarray = ONE_SPACE, first_bytes: int | None = None) -> np.ndarray:
        """A 64-bit hash of each word, or of its first bytes."""
        starts = self.word_starts
        if not len(starts):
            return np.zeros(0, np.uint64)
        first = starts[0]
        text = np.where(self.spaces, 0, letters[self.data])[first:].astype(np.uint64)
        lengths = np.diff(np.append(starts, len(self.data)))
        offset = np.arange(len(text)) - np.repeat(starts - first, lengths)
        if first_bytes:
            text = np.where(offset < first_bytes, text, 0)
        powers = np.cumprod(np.full(int(lengths.max()), _WORD_STEP, np.uint64))
        code = np.add.reduceat(text * powers[offset], starts - first)
        return (code ^ (code >> np.uint64(29))) * _WORD_SPREAD


def flat_runs(texts: pa.Array, run_bytes: int = RUN_BYTES) -> Iterator[Run]:
    """Cut an array of texts into runs of whole documents, in order; null texts are empty."""
    texts = as_binary(texts)
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(bounds, bounds[start] + run_bytes, side="right")) - 1
        stop = min(max(stop, start + 1), len(texts))
        yield Run(flat[bounds[start]:bounds[stop]], bounds[start:stop + 1] - bounds[start])
        start = stop
