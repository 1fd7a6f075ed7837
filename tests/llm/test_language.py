"""Tests for byte-level language identification: training and sliding-window inference."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyfold.llm.byte_network import ByteNetwork
from tallyfold.llm.jobs import document_languages
from tallyfold.llm.language import (
    LanguageModel,
    LanguageTrainingConfig,
    identify_languages,
    train_language_model,
)
from tests.llm.support import DOCS_SCHEMA, generate_text, table

# The alphabets of three synthetic languages.
ALPHABETS = {"aa": "abcdefghijklmnop", "bb": "ijklmnopqrstuvwx", "cc": "αβγδεζηθ"}
FAST_TRAINING_CONFIG = LanguageTrainingConfig(steps=120, max_labelled=90)


@pytest.fixture(scope="module")
def model(frame):
    """Train on imbalanced data; the training sample must still include the minority languages."""
    languages = ["aa"] * 600 + ["bb"] * 10 + ["cc"] * 10
    rows = [
        (n, generate_text(n, 40, ALPHABETS[lang]), lang)
        for n, lang in enumerate(languages)
    ]
    return train_language_model(frame(DOCS_SCHEMA, *rows), FAST_TRAINING_CONFIG)


def test_gradients_agree_with_finite_differences():
    rng = np.random.default_rng(0)
    params = [
        param.astype(float)
        for param in ByteNetwork.untrained((1, 3), 4, 3, 3, rng).parameters
    ]
    network = ByteNetwork(params[0], params[1:3], *params[3:])
    windows = rng.integers(256, size=(5, 12), dtype=np.uint8)
    classes = rng.integers(3, size=5)

    def compute_loss() -> float:
        return -np.log(network.probabilities(windows)[np.arange(5), classes]).mean()

    for param, gradient in zip(
        network.parameters, network.gradients(windows, classes), strict=True
    ):
        base_loss = compute_loss()
        perturbation = 1e-7 * rng.normal(size=param.shape)
        param += perturbation
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_language_shares_match_naive_implementation():
    network = ByteNetwork.untrained((1, 3), 4, 2, 3, np.random.default_rng(1))

    def predict_proba(window: bytes) -> np.ndarray:
        padded, pooled = list(window.ljust(8, b"\0")), []
        for filter_bank, width in zip(network.filters, (1, 3)):
            ngrams = [
                network.embedding[padded[start : start + width]].ravel()
                for start in range(9 - width)
            ]
            pooled += [
                max(0, *(ngram @ weights for ngram in ngrams))
                for weights in filter_bank.T
            ]
        exp_logits = np.exp(np.array(pooled) @ network.output)
        return exp_logits / exp_logits.sum()

    texts = ["", "abcdefg", "abcdefgh", "Élan 文字 " * 70]
    actual = LanguageModel(network, "xyz", 8).shares(pa.array(texts))
    for text, shares in zip(texts, actual):
        data = f"{text.lower()}\n".encode()
        windows = [
            data[start : start + 8] for start in range(0, max(len(data) - 2, 1), 6)
        ]
        expected = np.average(
            [*map(predict_proba, windows)], axis=0, weights=[*map(len, windows)]
        )
        assert shares == pytest.approx(expected, abs=1e-5)


def test_training_windows_are_sampled_across_entire_text(frame, monkeypatch):
    seen_windows = []

    def record_windows(self, batches, steps):
        seen_windows.extend(
            bytes(window) for _ in range(steps) for window in next(batches)[0]
        )

    monkeypatch.setattr(ByteNetwork, "train", record_windows)
    text = "".join(letter * 5000 for letter in ALPHABETS["aa"])
    train_language_model(
        frame(DOCS_SCHEMA, (1, text, "aa"), (2, "z", "bb")), FAST_TRAINING_CONFIG
    )
    assert set(b"".join(seen_windows)) >= set(ALPHABETS["aa"].encode())


@pytest.mark.parametrize("seed", range(2))
def test_learns_language_from_heavily_duplicated_documents(spark, frame, seed):
    texts = F.lit([generate_text(n, 20, ALPHABETS["cc"]) for n in range(5)])
    duplicates_df = spark.range(200_000).select(
        texts[F.expr("int(id % 5)")].alias("text"), F.lit("cc")
    )
    unique_df = frame(
        "text string, lang string", *[(generate_text(n, 20), "aa") for n in range(200)]
    )
    model = train_language_model(
        unique_df.union(duplicates_df), replace(FAST_TRAINING_CONFIG, seed=seed)
    )
    assert model.languages == ["aa", "cc"]
    assert model.shares(pa.array([generate_text(9, 9, ALPHABETS["cc"])]))[0, 1] > 0.9


def test_predicts_dominant_language_regardless_of_position(frame, model):
    texts = [generate_text(1000, 12, letters) for letters in ALPHABETS.values()]
    texts += [
        f"{generate_text(1, 2000)} {generate_text(2, 6000, ALPHABETS['cc'])}",
        texts[1].upper(),
        "12 345 !?",
    ]
    predictions = (
        identify_languages(frame(DOCS_SCHEMA, *enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in predictions] == [
        "aa",
        "bb",
        "cc",
        "cc",
        "bb",
        "und",
    ]
    assert 0.7 < predictions[3].lang_score < 0.9


def test_trains_on_edge_case_rows_and_labels_only_texts_with_letters(
    odd_docs, collect_intact
):
    model = train_language_model(odd_docs, FAST_TRAINING_CONFIG)
    assert model.languages == ["aa", "bb"]
    rows = collect_intact(identify_languages(odd_docs, model))
    for row in rows:
        if (row.text or "").strip():
            assert row.lang_pred in model.languages and 0.5 <= row.lang_score <= 1
        else:
            assert (row.lang_pred, row.lang_score) == ("und", 0)
    assert len({row.lang_score for row in rows if row.doc_id == 5}) == 1


def test_handles_models_with_zero_or_one_language(frame, no_docs, model):
    docs_df = frame(DOCS_SCHEMA, (1, "word", "aa"))
    assert identify_languages(docs_df, train_language_model(no_docs)).first()[-2:] == (
        "und",
        0,
    )
    assert identify_languages(docs_df, train_language_model(docs_df)).first()[-2:] == (
        "aa",
        1,
    )
    assert identify_languages(no_docs, model).collect() == []


def test_job_is_accurate_on_held_out_documents(spark, corpus):
    docs_pdf = table(corpus, "documents")
    result_pdf = (
        document_languages(spark, corpus).toPandas().merge(docs_pdf, validate="1:1")
    )
    assert len(result_pdf) == len(docs_pdf) and result_pdf.score.between(0, 1).all()
    assert (result_pdf.lang_pred == result_pdf.lang)[result_pdf.held_out].mean() >= 0.98
