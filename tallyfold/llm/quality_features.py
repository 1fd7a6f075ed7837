"""Feature extraction for the quality classifier's two views: text content and page metadata."""

from __future__ import annotations

import string
import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyfold.llm.batches import (
    NOT_SPACE,
    TextBuffer,
    iter_chunks,
    run_starts,
    splitmix64,
)

# Character classes. Remaining ASCII bytes form the symbol class; non-ASCII bytes count as letters.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    ".,",
    "!?",
)
_BYTE_TO_CLASS = np.array(
    [
        next(
            (i for i, chars in enumerate(_CHAR_CLASSES) if chr(byte) in chars),
            len(_CHAR_CLASSES),
        )
        for byte in range(128)
    ]
    + [0] * 128,
    np.uint8,
)

# Smoothing terms added to ratio denominators to avoid extreme values for short texts.
_EXTRA_BYTES, _EXTRA_WORDS = 24, 4

CONTENT_MEASURES = 14
SPELLING_BUCKETS = 128
PAGE_MEASURES = 2
CATEGORY_BUCKETS = 32

_PAIR_BUCKET = (splitmix64(np.arange(1 << 16)) % SPELLING_BUCKETS).astype(np.uint8)

# Scales the spelling features to roughly match the variance of the standardised numeric features.
_SPELLING_SCALE = 4


def extract_content_features(texts: pa.Array) -> np.ndarray:
    """Return numeric features followed by hashed byte bigram features for each full text.

    The numeric features cover character classes, word lengths, repetition and compression ratio.
    All are ratios rather than absolute sizes.
    """
    filled_texts = texts.fill_null("")
    compressed_sizes = np.array(
        [len(zlib.compress(text.as_buffer(), 1)) for text in filled_texts], float
    )
    chunks = [filled_texts[chunk_slice] for chunk_slice in iter_chunks(filled_texts)]
    return np.c_[
        np.vstack([_shape_features(TextBuffer.of(chunk)) for chunk in chunks]),
        compressed_sizes / (pc.binary_length(filled_texts).to_numpy() + _EXTRA_BYTES),
        np.vstack(
            [
                _spelling_features(TextBuffer.of(pc.ascii_lower(chunk)))
                for chunk in chunks
            ]
        ),
    ]


def extract_page_features(
    sizes: np.ndarray, categories: Sequence[np.ndarray]
) -> np.ndarray:
    """Return each page's log-scaled ``sizes`` (bytes, lines) followed by hashed ``categories``."""
    bucket_counts = np.zeros((len(sizes), CATEGORY_BUCKETS))
    for hashes in categories:
        bucket_counts[np.arange(len(sizes)), hashes % CATEGORY_BUCKETS] += 1
    return np.c_[np.log1p(sizes), bucket_counts]


def _spelling_features(texts: TextBuffer) -> np.ndarray:
    """Return the scaled square root of each byte bigram bucket's relative frequency.

    The first byte of a text is paired with a line feed.
    """
    sizes = np.diff(texts.bounds)
    buckets = _PAIR_BUCKET.take(
        np.roll(texts.data, 1).astype(np.uint16) << 8 | texts.data
    )
    flat_indices = np.repeat(np.arange(len(sizes)) * SPELLING_BUCKETS, sizes) + buckets
    counts = np.bincount(flat_indices, minlength=len(sizes) * SPELLING_BUCKETS)
    frequencies = counts.reshape(-1, SPELLING_BUCKETS) / (sizes + _EXTRA_BYTES)[:, None]
    return _SPELLING_SCALE * np.sqrt(frequencies)


def _shape_features(texts: TextBuffer) -> np.ndarray:
    sizes = np.diff(texts.bounds)
    offsets = texts.bounds[:-1]
    if not len(sizes):
        return np.empty((0, CONTENT_MEASURES - 1))
    classes = _BYTE_TO_CLASS.take(texts.data)
    is_repeated_byte = ~run_starts(texts.data)
    is_repeated_byte[offsets] = False
    byte_masks = [classes == class_id for class_id in (1, 2, 4, 5, 6)] + [
        is_repeated_byte & (classes > 3)
    ]
    byte_counts = [
        np.add.reduceat(mask, offsets, dtype=np.int32) for mask in byte_masks
    ]

    words = texts.words(NOT_SPACE)
    rows = words.rows
    lengths = words.end - words.start
    hashes = texts.hashes(words.start, words.end)
    has_prev = ~run_starts(rows)
    prev_hashes = np.where(has_prev, np.roll(hashes, 1), 0)
    trigram_hashes = (
        splitmix64(
            splitmix64(np.where(has_prev, np.roll(prev_hashes, 1), 0)) + prev_hashes
        )
        + hashes
    )

    def count_words(mask: np.ndarray) -> np.ndarray:
        return np.bincount(rows[mask], minlength=len(sizes))

    def count_duplicates(values: np.ndarray) -> np.ndarray:
        # The row index is the primary sort key, so the sorted values stay aligned with `rows`.
        return count_words(~run_starts(np.sort(rows << 40 | values & (1 << 40) - 1)))

    word_counts = [
        count_words(lengths == 1),
        count_words((lengths > 1) & (lengths <= 3)),
        count_words(lengths > 20),
        count_words(classes[words.start] > 3),
        count_words(hashes == prev_hashes),
        count_duplicates(hashes),
        count_duplicates(trigram_hashes),
    ]
    return np.c_[
        np.transpose(byte_counts) / (sizes + _EXTRA_BYTES)[:, None],
        np.transpose(word_counts) / (words.counts + _EXTRA_WORDS)[:, None],
    ]
