"""Tests that the vectorized NumPy text operations match plain Python."""

from __future__ import annotations

import unicodedata
from itertools import groupby

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyfold.llm.batches import NOT_SPACE, TextBuffer, iter_chunks
from tallyfold.llm.shingles import shingle_sets

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("ab\x00é😀A \t\n\x0b\x1c\xa0", max_size=60), max_size=6
)


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_word_hashes_match_iff_words_are_equal(texts):
    buffer = TextBuffer.of(pa.array(["cut off", *texts], pa.string())[1:])
    words = buffer.words(NOT_SPACE)
    expected = [(text or "").encode().split() for text in texts]
    assert words.counts.tolist() == [len(row_words) for row_words in expected]
    all_words = [word for row_words in expected for word in row_words]
    hashes = buffer.hashes(words.start, words.end).tolist()
    assert len(set(zip(all_words, hashes))) == len(set(all_words)) == len(set(hashes))


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_shingle_intersection_sizes_match_python_sets(texts):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
        }

    results = list(
        zip(shingle_sets(pa.array(texts, pa.string()), 3), texts, strict=True)
    )
    for left, left_text in results:
        for right, right_text in results:
            assert len(np.intersect1d(left, right)) == len(
                get_shingles(left_text) & get_shingles(right_text)
            )


@settings(deadline=None, database=None)
@given(st.lists(st.text() | st.text("a“é”—\xa0नि😀𠮷’²_"), max_size=6))
def test_unicode_words_are_runs_of_letters_marks_and_numbers(texts):
    def tokenize(text: str) -> list[str]:
        runs = groupby(
            text, lambda character: unicodedata.category(character)[0] in "LMN"
        )
        return ["".join(run) for is_word, run in runs if is_word]

    buffer = TextBuffer.of(pa.array(texts, pa.string()))
    words = buffer.unicode_words()
    actual = [
        bytes(buffer.data[start:end]).decode()
        for start, end in zip(words.start, words.end)
    ]
    assert [*zip(words.rows, actual)] == [
        (i, w) for i, t in enumerate(texts) for w in tokenize(t)
    ]


def test_long_word_hashes_depend_on_every_byte_and_position():
    words = [
        "a" * 8 + "b" * 8,
        "b" * 8 + "a" * 8,
        "x" * 999 + "y",
        "x" * 999 + "z",
        "x" * 1000,
    ]
    buffer = TextBuffer.of(pa.array(words))
    spans = buffer.words(NOT_SPACE)
    assert len(set(buffer.hashes(spans.start, spans.end))) == len(words)


def test_chunks_cover_every_row_once():
    texts = pa.array(["x" * 500, None, "", "y" * 30, "z" * 90, "w"])
    chunks = list(iter_chunks(texts, 100))
    assert len(chunks) > 1
    assert [
        text for chunk in chunks for text in texts[chunk].to_pylist()
    ] == texts.to_pylist()
