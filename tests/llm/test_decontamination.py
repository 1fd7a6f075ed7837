"""Tests that decontamination finds benchmark n-grams at any position, without false positives."""

from __future__ import annotations

import random

import pytest

from tallyfold.llm.decontamination import decontaminate, mark_contamination
from tallyfold.llm.jobs import benchmark_overlap
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    DOCS_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    generate_text,
)
from tests.support import multiset, collect_rows

ITEMS_SCHEMA = "item_id bigint, text string"


@pytest.fixture(scope="module")
def benchmark(frame):
    items = [
        (1, "One two three four."),
        (2, "Été"),
        (3, "?!"),
        (4, None),
        (10, "two-three four five"),
    ]
    return frame(ITEMS_SCHEMA, *items, items[0], (None, "no name"))


@pytest.fixture(scope="module")
def docs(frame):
    texts = [
        "» Say ONE,two\nthree_four five! End.",
        "one two four",
        "été",
        "L'Été; no name",
        "one two",
    ]
    return frame(DOCS_SCHEMA, *enumerate(texts))


@pytest.mark.parametrize("windows_per_scan", [1000, 2])
def test_ngram_matching_ignores_only_ascii_case_and_punctuation(
    docs, benchmark, windows_per_scan
):
    marked_df = mark_contamination(docs, benchmark, 3, windows_per_scan)
    assert collect_rows(
        marked_df, "doc_id", "n_words", "hit_words", "items"
    ) == multiset(
        (0, 8, [2, 3, 4, 5, 6], [1, 10]),
        (1, 3, [], []),
        (2, 1, [], []),
        (3, 4, [1, 2, 3], [2]),
        (4, 2, [], []),
    )


def test_removes_contaminated_spans_or_documents(docs, benchmark, as_if_large):
    assert collect_rows(
        decontaminate(docs, benchmark, "spans", 3), "doc_id", "text"
    ) == multiset(
        (0, "» Say End."), (1, "one two four"), (2, "été"), (3, "L'"), (4, "one two")
    )
    assert collect_rows(
        decontaminate(docs, benchmark, "documents", 3), "doc_id"
    ) == multiset([1], [2], [4])


def test_edge_case_rows_are_matched_independently(
    frame, odd_docs, collect_intact, as_if_large
):
    suffix = " ".join(LONG_TEXT.split()[-10:])
    items_df = frame(
        ITEMS_SCHEMA,
        (0, suffix),
        *[(seed, generate_text(seed, 12)) for seed in (5, 7, 8)],
    )
    rows = collect_intact(mark_contamination(odd_docs, items_df))
    hits = [
        (row.doc_id, row.hit_words[-1], row["items"]) for row in rows if row.hit_words
    ]
    assert multiset(*hits) == multiset(
        (4, 59_999, [0]), *[(5, 11, [5])] * 2, (6, 11, [7]), (None, 11, [8])
    )
    expected = [
        (*EDGE_CASE_ROWS[n], *CONFLICTING_COLUMN_NAMES) for n in (0, 1, 2, 6, 9, 10)
    ]
    clean_df = decontaminate(odd_docs, items_df)
    assert clean_df.columns == odd_docs.columns and collect_rows(clean_df) == multiset(
        *expected
    )


def test_hits_match_brute_force_ngram_search(frame):
    rng = random.Random(6)
    texts = [rng.choices("abcd", k=rng.randrange(40)) for _ in range(60)]
    items = [rng.choices("abcd", k=rng.randrange(3, 9)) for _ in range(12)]
    ngrams = [
        (n, item[start : start + 5])
        for n, item in enumerate(items)
        for start in range(len(item[4:]) or 1)
    ]
    expected = []
    for doc_id, words in enumerate(texts):
        spans = [
            (n, start, ngram) for n, ngram in ngrams for start in range(len(words))
        ]
        hits = [
            (n, start, ngram)
            for n, start, ngram in spans
            if words[start : start + len(ngram)] == ngram
        ]
        hit_positions = {
            start + offset for _, start, ngram in hits for offset in range(len(ngram))
        }
        expected.append(
            (doc_id, sorted(hit_positions), sorted({hit[0] for hit in hits}))
        )
    docs_df, benchmark_df = (
        frame(schema, *enumerate(map(" ".join, rows)))
        for schema, rows in ((DOCS_SCHEMA, texts), (ITEMS_SCHEMA, items))
    )
    marked_df = mark_contamination(docs_df, benchmark_df, 5)
    assert collect_rows(marked_df, "doc_id", "hit_words", "items") == multiset(
        *expected
    )


def test_handles_empty_tables(frame, docs, no_docs, benchmark):
    assert mark_contamination(no_docs, benchmark).collect() == []
    assert collect_rows(decontaminate(docs, frame(ITEMS_SCHEMA))) == collect_rows(docs)


def test_short_item_at_end_of_text_does_not_match_longer_item_with_same_prefix(frame):
    items_df = frame(
        "item_id string, text string", ("short", "a b c"), ("long", "a x y z v w")
    )
    marked_row = mark_contamination(
        frame(DOCS_SCHEMA, (1, "q a b c")), items_df
    ).first()
    assert (marked_row.hit_words, marked_row["items"]) == ([1, 2, 3], ["short"])
