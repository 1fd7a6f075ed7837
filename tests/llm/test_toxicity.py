"""Tests for the toxicity classifier trained with positive-unlabelled (PU) learning."""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tallyfold.errors import InvalidInput
from tallyfold.llm.jobs import toxicity_scores
from tallyfold.llm.learning import Adam, sigmoid
from tallyfold.llm.toxicity import (
    PULearningConfig,
    minimise_risk,
    score_toxicity,
    train_toxicity,
)
from tests.llm.support import DOCS_SCHEMA, LONG_TEXT, generate_text, table

# A synthetic insult used only in these tests.
TOXIC_WORD = "zzyzxwurst"


@pytest.fixture(scope="module")
def model(frame):
    """Train on a corpus where 20% of documents are toxic and only 25% of those are labelled."""
    rows = [
        (n, f"{generate_text(n, 30, 'abc')} {TOXIC_WORD * (n % 5 == 0)}")
        for n in range(600)
    ]
    positives = frame(
        "doc_id bigint", *[(n,) for n in range(0, 600, 20)], (0,), (None,)
    )
    return train_toxicity(frame(DOCS_SCHEMA, *rows), positives, 0.2)


def test_detects_insults_in_unlabelled_inflected_and_long_text(frame, model):
    texts = [
        f"You {TOXIC_WORD.upper()}!",
        f"{TOXIC_WORD}s",
        f"{LONG_TEXT} {TOXIC_WORD}",
        LONG_TEXT,
        "abc cab",
    ]
    scored = (
        score_toxicity(frame(DOCS_SCHEMA, *enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.toxicity >= 0.5 for row in scored] == [True, True, True, False, False]


def test_punctuation_does_not_affect_score(frame, model):
    templates = [
        "{}",
        'you "{}"',
        "you “{}”",
        "«{}»",
        "¡{}!",
        "you—{}",
        "you\xa0{}",
        "😀{}",
    ]
    scored = score_toxicity(
        frame(DOCS_SCHEMA, *[(0, x.format(TOXIC_WORD)) for x in templates]), model
    )
    (score,) = {row.toxicity for row in scored.collect()}
    assert score > 0.5


def test_duplicate_texts_do_not_exhaust_positive_sample(frame):
    rows = [
        (n, f"{generate_text(n, 30, 'abc')} {TOXIC_WORD * (n % 5 == 0)}")
        for n in range(600)
    ]
    duplicates = [(n, f"abc {TOXIC_WORD}") for n in range(600, 9000)]
    positives = frame(DOCS_SCHEMA, *rows[::20], *duplicates)
    config = PULearningConfig(max_positives=31)
    baseline_model = train_toxicity(
        frame(DOCS_SCHEMA, *rows, *duplicates[:1]), positives, 0.2, config
    )
    model_with_duplicates = train_toxicity(
        frame(DOCS_SCHEMA, *rows, *duplicates), positives, 0.2, config
    )
    assert model_with_duplicates.cues.tolist() == baseline_model.cues.tolist() != []


def test_non_negative_risk_gradients_match_finite_differences(monkeypatch):
    positives = [[0], [0, 1], [1, 1]]
    unlabelled = [[0], [2], *[[]] * 18]
    config = PULearningConfig(steps=30, sparsity=0)
    prior = 0.3
    steps = []

    def compute_risks(params: np.ndarray) -> tuple[float, float]:
        """Return the positive-class risk and the estimated negative-class risk."""
        mean_scores = [
            sum(
                1 / (1 + math.exp(-params[-1] - sum(params[features])))
                for features in samples
            )
            / len(samples)
            for samples in (positives, unlabelled)
        ]
        return prior * (1 - mean_scores[0]), mean_scores[1] - prior * mean_scores[0]

    def step_spy(self, gradients, rate, original_step=Adam.step):
        steps.append(
            (np.hstack([state[0] for state in self._state]), np.hstack(gradients))
        )
        original_step(self, gradients, rate)

    monkeypatch.setattr(Adam, "step", step_spy)
    feature_arrays = (
        pa.chunked_array([samples], pa.list_(pa.int32()))
        for samples in (positives, unlabelled)
    )
    minimise_risk(*feature_arrays, 3, prior, config)
    for params, gradient in steps:
        numeric_grads = (
            np.array([*map(compute_risks, params + 1e-7 * np.eye(4))])
            - compute_risks(params)
        ) / 1e-7
        expected = (
            numeric_grads.sum(axis=1)
            if compute_risks(params)[1] >= 0
            else -numeric_grads[:, 1]
        )
        assert gradient == pytest.approx(expected, abs=1e-6)
    assert {compute_risks(params)[1] >= 0 for params, _ in steps} == {True, False}


def test_repeated_insults_and_unseen_stem_variants_increase_score(frame, model):
    texts = ["abc", f"{TOXIC_WORD[:4]}ling", TOXIC_WORD, f"{TOXIC_WORD} {TOXIC_WORD}"]
    scored = (
        score_toxicity(frame(DOCS_SCHEMA, *enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert all(
        lower.toxicity < higher.toxicity for lower, higher in zip(scored, scored[1:])
    )


def test_learns_every_word_in_large_toxic_vocabulary(frame):
    # These 700 synthetic insults and their stems produce about 6,000 features.
    insults = [
        generate_text(n, 6, "nopqrstuvwxyz").replace(" ", "") for n in range(700)
    ]
    rows = [(n, f"{n} {insults[n % 700] * (n < 4200)}") for n in range(21_000)]
    trained_model = train_toxicity(
        frame(DOCS_SCHEMA, *rows), frame(DOCS_SCHEMA, *rows[:3500]), 0.2
    )
    scored = score_toxicity(
        frame(DOCS_SCHEMA, *enumerate(["abc", *insults])), trained_model
    ).orderBy("doc_id")
    assert [row.toxicity >= 0.5 for row in scored.collect()] == [False] + [True] * 700
    assert len(trained_model.cues) > 5500


def test_downsamples_positives_when_feature_limit_is_exceeded(frame, caplog):
    # Each toxic text contains the common insult plus one of 20 rarer synthetic ones.
    rare_insults = [
        generate_text(n, 6, "nopqrstuvwxyz").replace(" ", "") for n in range(20)
    ]
    rows = [
        (n, f"{n} {f'{TOXIC_WORD} {rare_insults[n % 20]}' * (n < 80)}")
        for n in range(400)
    ]
    docs = frame(DOCS_SCHEMA, *rows)
    positives = frame(DOCS_SCHEMA, *rows[:80])
    capped_model = train_toxicity(docs, positives, 0.2, PULearningConfig(max_cues=150))
    downsampled_model = train_toxicity(
        docs, positives, 0.2, PULearningConfig(max_positives=40)
    )
    assert "drawing 40 confirmed texts" in caplog.text
    assert (
        capped_model.cues.tolist() == downsampled_model.cues.tolist()
        and len(capped_model.cues) <= 150
    )
    assert (
        score_toxicity(frame(DOCS_SCHEMA, (0, TOXIC_WORD)), capped_model)
        .first()
        .toxicity
        > 0.5
    )


def test_duplicates_of_long_positive_text_do_not_displace_toxic_features(frame):
    benign_text = generate_text(0, 800, "defghijk")
    rows = [
        (n, f"{generate_text(n, 30, 'abc')} {TOXIC_WORD * (n % 5 == 0)}")
        for n in range(600)
    ]
    rows += [(n, f"{benign_text} {TOXIC_WORD}") for n in range(600, 1000)]
    trained_model = train_toxicity(
        frame(DOCS_SCHEMA, *rows), frame(DOCS_SCHEMA, *rows[:600:20], *rows[800:]), 0.2
    )
    scored = score_toxicity(
        frame(DOCS_SCHEMA, (0, benign_text), (1, TOXIC_WORD)), trained_model
    )
    assert [row.toxicity >= 0.5 for row in scored.orderBy("doc_id").collect()] == [
        False,
        True,
    ]


def test_training_on_large_corpus_is_independent_of_seed(spark):
    docs = spark.range(150_000).selectExpr(
        "id AS doc_id", f"concat(id, IF(id % 5 = 0, ' {TOXIC_WORD}', '')) AS text"
    )
    model_a, model_b = (
        train_toxicity(
            docs, docs.where("doc_id % 1000 = 0"), 0.2, PULearningConfig(seed=seed)
        )
        for seed in (0, 1)
    )
    assert model_a.weights.any()
    assert (model_a.bias, model_a.weights.tolist()) == (
        model_b.bias,
        model_b.weights.tolist(),
    )


@pytest.mark.parametrize("local_entries", [0, 1000])
def test_training_on_grouped_feature_lists_matches_in_memory_result(
    frame, as_if_large, local_entries
):
    feature_lists = [[0, 1]] * 12 + [[0, 0, 2]] * 8 + [[1]] * 5 + [[2]] + [[]] * 74
    feature_array = pa.chunked_array([pa.array(feature_lists, pa.list_(pa.int32()))])
    features_df = frame("cues array<int>", *[(features,) for features in feature_lists])
    config = PULearningConfig(local_entries=local_entries, steps=12)
    result = minimise_risk(feature_array[:20], features_df, 3, 0.2, config)
    expected = minimise_risk(feature_array[:20], feature_array, 3, 0.2, config)
    assert np.r_[result] == pytest.approx(np.r_[expected], abs=1e-9)


def test_higher_trust_feature_gets_more_weight_when_features_are_collinear():
    positives = pa.chunked_array([pa.array([[0, 1]] * 20, pa.list_(pa.int32()))])
    unlabelled = pa.chunked_array(
        [pa.array([[0, 1]] * 20 + [[]] * 80, pa.list_(pa.int32()))]
    )
    weights, bias = minimise_risk(
        positives, unlabelled, 2, 0.2, trust=np.array([1, 0.2])
    )
    assert bias + weights[0] > 0 > bias + weights[1]


def test_estimated_negative_class_risk_stays_non_negative():
    # Each positive has a unique feature, so overfitting would drive the estimated risk to -0.3.
    positives = pa.chunked_array(
        [pa.array([[n] for n in range(20)], pa.list_(pa.int32()))]
    )
    unlabelled = pa.chunked_array([pa.array([[]] * 200, pa.list_(pa.int32()))])
    weights, bias = minimise_risk(positives, unlabelled, 20, 0.3)
    assert sigmoid(np.array(bias)) - 0.3 * sigmoid(bias + weights).mean() > -0.02


def test_trains_and_scores_on_edge_case_rows(frame, odd_docs, collect_intact, model):
    baseline_score = pytest.approx(sigmoid(np.array(model.bias)))
    rows = collect_intact(score_toxicity(odd_docs, model))
    assert all(row.toxicity == baseline_score for row in rows if not row.text)
    assert all(0 < row.toxicity < 0.5 for row in rows)
    trained_model = train_toxicity(
        odd_docs, frame("doc_id bigint", (1,), (5,), (None,)), 0.25
    )
    # A single positive text, even when duplicated, is not enough evidence to select any feature.
    rows = collect_intact(score_toxicity(odd_docs, trained_model))
    assert {round(row.toxicity, 9) for row in rows} == {0.25}


def test_scores_equal_prior_without_labelled_positives(no_docs, odd_docs, model):
    empty_model = train_toxicity(no_docs, no_docs, 0.1)
    assert score_toxicity(
        odd_docs, empty_model
    ).toPandas().toxicity.tolist() == pytest.approx([0.1] * 11)
    assert score_toxicity(no_docs, model).collect() == []
    with pytest.raises(InvalidInput):
        train_toxicity(no_docs, no_docs, 0)


def test_job_is_accurate_on_held_out_documents(spark, large_corpus):
    result = toxicity_scores(spark, large_corpus).toPandas()
    assert sorted(result.doc_id) == sorted(table(large_corpus, "documents").doc_id)
    assert result.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in result.doc_id
    ]
    holdout = result.merge(table(large_corpus, "labels")).query("held_out")
    positive_rates = holdout.groupby("toxic").predicted.mean()
    assert positive_rates[1] >= 0.85 and positive_rates[0] <= 0.01
