"""Vectorised NumPy operations on batches of text, avoiding per-word Python loops."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays use tens of times the chunk size in memory.
CHUNK_BYTES = 1 << 19

# Lookup tables of word bytes: anything but ASCII whitespace, or letters, digits and non-ASCII.
NOT_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
_ALPHANUMERIC = np.array([bytes([byte]).isalnum() or byte > 127 for byte in range(256)])

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply one SplitMix64 step, a bijection on 64-bit integers that mixes all their bits."""
    mixed = values.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(factor)
    mixed ^= mixed >> 31
    return mixed.view(np.int64)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def document_frequencies(
    text_ids: np.ndarray, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ``terms`` and the number of distinct ``text_ids`` for each."""
    term_ids, vocabulary = pd.factorize(terms)
    return vocabulary, np.bincount(distinct(term_ids << 32 | text_ids) >> 32)


def positions_within_groups(counts: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its group, given the group sizes ``counts``."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def to_list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Split ``values`` into lists of the given ``lengths``."""
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(lengths)].astype(np.int32), values
    )


def flat(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a NumPy array."""
    return pc.list_flatten(column).to_numpy()


def iter_chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return row slices of about ``size`` bytes of text each. Empty input gives one empty slice."""
    ends = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    )
    boundaries = [0, *(np.flatnonzero(np.diff(ends // size)) + 1).tolist(), len(texts)]
    return map(slice, boundaries, boundaries[1:])


@dataclass(frozen=True)
class WordSpans:
    """The ``start`` and ``end`` byte offsets of each word, and the word ``counts`` per text."""

    start: np.ndarray
    end: np.ndarray
    counts: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


@dataclass(frozen=True)
class TextBuffer:
    """Concatenated, newline-terminated UTF-8 texts, with their byte offsets in ``bounds``."""

    data: np.ndarray
    bounds: np.ndarray

    @staticmethod
    def of(texts: pa.Array) -> TextBuffer:
        """Build a buffer from a string column, treating nulls as empty strings."""
        lines = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        bounds = np.r_[0, np.cumsum(pc.binary_length(lines).to_numpy(), dtype=np.int64)]
        return TextBuffer(
            np.frombuffer(lines.buffers()[2] or b"", np.uint8, bounds[-1]), bounds
        )

    def words(self, word_byte_table: np.ndarray) -> WordSpans:
        """Return the maximal runs of bytes for which ``word_byte_table`` is true."""
        return self._runs(word_byte_table.take(self.data))

    def unicode_words(self) -> WordSpans:
        """Return the maximal runs of Unicode letters, marks and numbers, in any script.

        Each distinct non-ASCII character is looked up only once.
        """
        mask = _ALPHANUMERIC.take(self.data)
        starts = np.flatnonzero(self.data >= 0xC0)
        sizes = 2 + (self.data[starts] >= 0xE0) + (self.data[starts] >= 0xF0)
        encoded = (
            self.data.take(starts[:, None] + np.arange(4), mode="clip")
            .view("<u4")
            .ravel()
        )
        char_ids, characters = pd.factorize(encoded & _LOW_BYTE_MASKS.take(sizes))
        decoded = (
            n.to_bytes(4, "little").decode(errors="replace")
            for n in characters.tolist()
        )
        is_separator = np.array(
            [unicodedata.category(x[0])[0] not in "LMN" for x in decoded], bool
        )
        starts = starts[is_separator[char_ids]]
        sizes = sizes[is_separator[char_ids]]
        mask.put(
            np.repeat(starts, sizes) + positions_within_groups(sizes),
            False,
            mode="clip",
        )
        return self._runs(mask)

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each entire span, reading it in eight-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        blocks = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

        def hash_block(offset: np.ndarray, stop: np.ndarray) -> np.ndarray:
            return splitmix64(
                blocks[offset] & _LOW_BYTE_MASKS.take(np.minimum(stop - offset, 8))
            )

        sums = hash_block(start, end) + (end - start)
        long_spans = np.flatnonzero(end - start > 8)
        extra_blocks = (end[long_spans] - start[long_spans] - 1) // 8
        span = np.repeat(long_spans, extra_blocks)
        index = positions_within_groups(extra_blocks) + 1
        np.add.at(
            sums,
            span,
            splitmix64(hash_block(start[span] + 8 * index, end[span]) + index),
        )
        return splitmix64(sums)

    def _runs(self, mask: np.ndarray) -> WordSpans:
        edges = np.flatnonzero(np.diff(mask, prepend=False))
        start = edges[0::2].copy()
        end = edges[1::2].copy()
        return WordSpans(start, end, np.diff(np.searchsorted(start, self.bounds)))
