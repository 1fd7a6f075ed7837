"""Tests that the co-trained classifier separates low-quality text from prose on held-out documents."""

from __future__ import annotations

import math
import random
from dataclasses import replace
from string import ascii_letters, ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from tallyfold.llm import quality
from tallyfold.llm.jobs import quality_scores, read_table
from tallyfold.llm.learning import binary_labels
from tallyfold.llm.quality import (
    CoTrainingConfig,
    filter_by_quality,
    score_quality,
    train_quality_model,
)
from tallyfold.llm.quality_features import extract_content_features
from tests.llm.support import DOCS_SCHEMA, generate_text, table
from tests.support import make_arrow_table, multiset, collect_rows

LABELS_SCHEMA = "doc_id bigint, quality int"


@pytest.fixture(scope="module")
def model(spark, corpus):
    train_labels_df = read_table(spark, corpus, "labels").where("doc_id % 2 = 0")
    return train_quality_model(read_table(spark, corpus, "documents"), train_labels_df)


def test_classifies_held_out_documents_correctly(spark, corpus, model):
    scored_pdf = score_quality(
        read_table(spark, corpus, "documents"), model, "score"
    ).toPandas()
    held_out_pdf = scored_pdf.merge(table(corpus, "labels")).query("doc_id % 2 == 1")
    retention_rates = (held_out_pdf.score >= 0.5).groupby(held_out_pdf.quality).mean()
    assert retention_rates[1] >= 0.98 and retention_rates[0] <= 0.1
    assert ((held_out_pdf.score - held_out_pdf.quality) ** 2).mean() < 0.02
    assert min(model.taught) > 0


def test_text_view_learns_unlabelled_spam_type_from_page_view(frame):
    def make_uppercase_text(seed):
        return generate_text(seed, 60).upper()

    def make_numeric_text(seed):
        return generate_text(seed, 60, "0123456789#$%&*+")

    rows = [(n, generate_text(n, 60), "aa", "library") for n in range(100)]
    rows += [
        (n, (make_uppercase_text if n < 150 else make_numeric_text)(n), "aa", "spam")
        for n in range(100, 200)
    ]
    labels_df = frame(LABELS_SCHEMA, *[(n, int(n < 100)) for n in range(50, 150)])
    held_out_features = extract_content_features(
        pa.array([make_numeric_text(n) for n in range(300, 320)])
    )

    def compute_text_view_log_odds(exchanges):
        model = train_quality_model(
            frame(DOCS_SCHEMA, *rows), labels_df, CoTrainingConfig(exchanges=exchanges)
        )
        return model.views[0].log_odds(held_out_features)

    assert (compute_text_view_log_odds(0) > 0).all()
    assert (compute_text_view_log_odds(1) < 0).all()


def test_text_view_rejects_prose_like_gibberish(frame, corpus):
    def apply_substitution_cipher(text: str, seed: int) -> str:
        key = "".join(random.Random(seed).sample(ascii_lowercase, 26))
        return text.translate(str.maketrans(ascii_letters, key + key.upper()))

    labelled_pdf = table(corpus, "documents").merge(table(corpus, "labels"))
    high_quality_texts = labelled_pdf.query("quality == 1 and n_chars > 300").text
    texts = [
        variant
        for n, text in enumerate(high_quality_texts)
        for variant in (apply_substitution_cipher(text, n), text)
    ]
    labels_df = frame(LABELS_SCHEMA, *[(n, n % 2) for n in range(300)])
    model = train_quality_model(
        frame(DOCS_SCHEMA, *enumerate(texts[:300])),
        labels_df,
        CoTrainingConfig(exchanges=0),
    )
    accepted = (
        model.views[0].log_odds(extract_content_features(pa.array(texts[300:]))) > 0
    )
    assert (
        len(accepted) > 100
        and accepted[::2].mean() < 0.05
        and accepted[1::2].mean() > 0.95
    )


def test_views_exchange_most_confident_pseudo_label_per_bucket(frame, model):
    rng, quotas = np.random.default_rng(0), [3, 5]
    views = [
        replace(v, coefficients=rng.normal(size=len(v.coefficients)))
        for v in model.views
    ]
    features = rng.normal(0, 9, (400, quality._NUM_FEATURES)).astype(np.float32)
    rows = list(zip(rng.random(400), features.tolist()))
    unlabelled_df = frame("draw double, features array<float>", *rows).repartition(4)
    pseudo_labels = [
        make_arrow_table("draw double, label int, features array<float>", [])
    ] * 2
    expected = [{}, {}]
    for _ in range(2):
        pseudo_labels = quality._exchange_pseudo_labels(
            unlabelled_df, views, pseudo_labels, quotas, CoTrainingConfig()
        )
        for expected_labels, teacher, actual_labels in zip(
            expected, reversed(views), pseudo_labels
        ):
            best_by_bucket = {}
            predictions = zip(teacher.log_odds(features), rows)
            for log_odds, (draw, _) in sorted(
                predictions, key=lambda prediction: abs(prediction[0])
            ):
                if abs(log_odds) >= math.log(19) and draw not in expected_labels:
                    best_by_bucket[
                        log_odds > 0, int(draw * quotas[int(log_odds > 0)])
                    ] = draw, int(log_odds > 0)
            expected_labels.update(best_by_bucket.values())
            assert (
                {row["draw"]: row["label"] for row in actual_labels.to_pylist()}
                == expected_labels
                != {}
            )


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["la la la", "la", None, "la la !!", "!", generate_text(1, 30)]
    unbatched_features = np.vstack(
        [extract_content_features(pa.array([text], pa.string())) for text in texts]
    )
    assert (
        extract_content_features(pa.array(texts)).tolist()
        == unbatched_features.tolist()
    )


def test_drops_null_and_tied_labels(frame):
    rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (None, 1),
        (4, 0),
        (4, 0),
        (4, 1),
        (5, 7),
    ]
    assert collect_rows(
        binary_labels(frame(LABELS_SCHEMA, *rows), "quality")
    ) == multiset((1, 1), (4, 0))


def test_trains_on_and_scores_edge_case_rows(frame, odd_docs, collect_intact):
    model = train_quality_model(
        odd_docs, frame(LABELS_SCHEMA, (1, 0), (4, 1), (5, 1), (6, 0), (None, 0))
    )
    rows = collect_intact(score_quality(odd_docs, model))
    assert all(
        0 < row.quality < 1 if (row.text or "").strip() else row.quality == 0
        for row in rows
    )
    assert len({row.quality for row in rows if row.doc_id == 5}) == 1
    filtered_df = filter_by_quality(odd_docs, model)
    assert filtered_df.columns == odd_docs.columns
    assert filtered_df.count() == sum(row.quality >= 0.5 for row in rows)


def test_keeps_all_non_blank_texts_when_trained_without_labels(
    frame, no_docs, odd_docs, model
):
    assert score_quality(no_docs, model).collect() == []
    assert (
        filter_by_quality(
            odd_docs, train_quality_model(no_docs, frame(LABELS_SCHEMA))
        ).count()
        == 7
    )


def test_job_scores_every_document(spark, corpus):
    result_pdf = quality_scores(spark, corpus).toPandas()
    assert sorted(result_pdf.doc_id) == sorted(table(corpus, "documents").doc_id)
    labelled_pdf = result_pdf.merge(table(corpus, "labels"))
    assert (labelled_pdf.keep == labelled_pdf.quality).mean() >= 0.98
