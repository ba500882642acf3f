"""Flat NumPy representations of a batch of texts: bytes, words, and 64-bit word and n-gram hashes.

Ragged arrays are stored as ``values`` and ``bounds``: row i is ``values[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

SHINGLE_WORDS = 5

# Alphabets are lookup tables that flag word bytes. Non-ASCII bytes always count as part of a word.
IS_NON_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
IS_ALPHANUMERIC = bytes(byte >= 0x80 or bytes([byte]).isalnum() for byte in range(256))

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)

_LOW_BYTE_MASKS = np.uint64([(1 << 8 * count) - 1 for count in range(9)])
_SHORT_SPAN_BYTES = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers to well-distributed 64-bit hashes with the bijective SplitMix64 mixer."""
    values = values.astype(np.uint64, copy=False) + _GOLDEN
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def bounds_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers beginning at each ``starts[i]``."""
    bounds = counts_to_bounds(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each row. Empty rows sum to 0."""
    return np.diff(counts_to_bounds(values)[bounds])


class Spans(NamedTuple):
    """Ordered byte ranges within ``Texts.data``, grouped by text through ``bounds``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class Texts(NamedTuple):
    """UTF-8 texts concatenated into a single buffer."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            bytes(memoryview(data or b"")[bounds[0] : bounds[-1]]), bounds - bounds[0]
        )

    @property
    def octets(self) -> np.ndarray:
        return np.frombuffer(self.data, np.uint8)

    def to_arrow(self) -> pa.Array:
        return pa.LargeStringArray.from_buffers(
            len(self.bounds) - 1, *map(pa.py_buffer, (self.bounds, self.data))
        )

    def lower(self) -> "Texts":
        """Return the texts with ASCII letters lowercased."""
        return Texts(self.data.lower(), self.bounds)

    def flags(self, alphabet: bytes) -> np.ndarray:
        return np.frombuffer(self.data.translate(alphabet), bool)

    def words(self, alphabet: bytes) -> Spans:
        """Return the maximal runs of bytes in ``alphabet``. Runs never cross text boundaries."""
        in_word = self.flags(alphabet)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return Spans(starts, ends, np.searchsorted(starts, self.bounds))

    def split(self, offsets: np.ndarray) -> Spans:
        """Split the texts before the bytes at ``offsets`` and return the non-empty spans."""
        is_boundary = np.zeros(len(self.data) + 1, bool)
        is_boundary[offsets] = is_boundary[self.bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        return Spans(
            boundaries[:-1], boundaries[1:], np.searchsorted(boundaries, self.bounds)
        )

    def hashes(self, spans: Spans) -> np.ndarray:
        """Return a 64-bit hash of each span. Hashing of short spans is vectorized, eight bytes at a time."""
        starts = spans.starts
        lengths = spans.ends - spans.starts
        chunks = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )
        hashes = mix64(
            (chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.astype(np.uint64) * _GOLDEN
        )
        active = np.flatnonzero((lengths > 8) & (lengths <= _SHORT_SPAN_BYTES))
        for offset in range(8, _SHORT_SPAN_BYTES, 8):
            remaining = lengths[active] - offset
            hashes[active] = mix64(
                hashes[active]
                ^ (
                    chunks[starts[active] + offset]
                    & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
                )
            )
            active = active[remaining > 8]
        long_indices = np.flatnonzero(lengths > _SHORT_SPAN_BYTES)
        ranges = zip(starts[long_indices].tolist(), spans.ends[long_indices].tolist())
        hashes[long_indices] = np.fromiter(
            (xxh3_64_intdigest(self.data[start:end]) for start, end in ranges),
            np.uint64,
        )
        return hashes


def iter_ngram_hashes(hashes: np.ndarray, max_width: int) -> Iterator[np.ndarray]:
    """Yield the n-gram hashes for each width from 1 to ``max_width``, indexed by start position."""
    ngram_hashes = hashes
    yield ngram_hashes
    for width in range(1, max_width):
        ngram_hashes = ngram_hashes[:-1] * _GOLDEN + hashes[width:]
        yield ngram_hashes


class Bags(NamedTuple):
    """Per-text multisets: distinct hashes in ascending order, with their occurrence counts."""

    hashes: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, bounds: np.ndarray) -> "Bags":
        hashes = hashes.copy()
        for start, end in pairwise(bounds.tolist()):
            hashes[start:end].sort()
        is_run_start = np.ones(len(hashes) + 1, bool)
        is_run_start[1:-1] = hashes[1:] != hashes[:-1]
        is_run_start[bounds] = True
        run_starts = np.flatnonzero(is_run_start)
        return cls(
            hashes[run_starts[:-1]],
            np.diff(run_starts),
            np.searchsorted(run_starts, bounds),
        )


def shingles(column: pa.Array, width: int = SHINGLE_WORDS) -> Bags:
    """Hash each text's ``width``-word shingles, after ASCII lowercasing and splitting on ASCII whitespace.

    A text with fewer words produces a single shingle containing all of them. A text with no words produces none.
    """
    texts = Texts.of(column).lower()
    words = texts.words(IS_NON_SPACE)
    n_words = np.diff(words.bounds)
    # Zero-pad each text so that short texts still fill one shingle.
    padded_bounds = counts_to_bounds(n_words + width - 1)
    padded = np.zeros(padded_bounds[-1], np.uint64)
    padded[concat_ranges(padded_bounds[:-1], n_words)] = texts.hashes(words)
    *_, ngram_hashes = iter_ngram_hashes(padded, width)
    n_shingles = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    return Bags.of(
        mix64(ngram_hashes[concat_ranges(padded_bounds[:-1], n_shingles)]),
        counts_to_bounds(n_shingles),
    )
