"""A semi-supervised quality classifier based on co-training (Blum and Mitchell, 1998)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.errors import require_columns
from tallyfold.llm import batches
from tallyfold.llm.columns import (
    NON_WHITESPACE_PATTERN,
    quoted,
    row_hash,
    seeded_uniform,
    unique_column_name,
)
from tallyfold.llm.learning import (
    binary_labels,
    bounded_sample,
    fit_logistic,
    predict_log_odds,
    sigmoid,
)
from tallyfold.llm.quality_features import (
    CATEGORY_BUCKETS,
    CONTENT_MEASURES,
    PAGE_MEASURES,
    SPELLING_BUCKETS,
    extract_content_features,
    extract_page_features,
)
from tallyfold.runtime.workspace import stage

# Each document has one feature vector, in which each view has a numeric slice and a hashed slice.
# The last feature belongs to neither view and indicates whether the text contains any words.
_PAGE_OFFSET = CONTENT_MEASURES + SPELLING_BUCKETS
_HAS_WORDS_INDEX = _PAGE_OFFSET + PAGE_MEASURES + CATEGORY_BUCKETS
_NUM_FEATURES = _HAS_WORDS_INDEX + 1
_VIEW_SLICES = (
    (slice(0, CONTENT_MEASURES), slice(CONTENT_MEASURES, _PAGE_OFFSET)),
    (
        slice(_PAGE_OFFSET, _PAGE_OFFSET + PAGE_MEASURES),
        slice(_PAGE_OFFSET + PAGE_MEASURES, _HAS_WORDS_INDEX),
    ),
)

# Linear spline knots for numeric features, in standard deviations from the mean.
_KNOTS = (-1.0, 0.0, 1.0)
_NUM_FOLDS = 3


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training settings. ``metadata`` lists the categorical columns of the page view.

    At most ``max_labelled`` labelled documents are sampled. In each of ``exchanges`` rounds, each
    view scores all unlabelled documents and keeps predictions that meet the ``confidence``
    threshold. These are randomly assigned to about ``lessons`` buckets, allocated in the labelled
    class proportions, and the most confident prediction per bucket becomes a pseudo-label for the
    other view. ``lesson_weight`` is the sample weight of a pseudo-label relative to a true label.
    """

    metadata: Sequence[str] = ("source", "lang")
    max_labelled: int = 20_000
    exchanges: int = 3
    lessons: int = 1_000
    confidence: float = 0.95
    lesson_weight: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class ViewClassifier:
    """Logistic regression for a single view, with piecewise linear numeric features."""

    measures: slice
    flags: slice
    centre: np.ndarray
    spread: np.ndarray
    coefficients: np.ndarray | None = None

    def inputs(self, features: np.ndarray) -> np.ndarray:
        """Build the design matrix from standardised, hinge and hashed features."""
        standardised = (features[:, self.measures] - self.centre) / self.spread
        hinges = [np.maximum(standardised - knot, 0) for knot in _KNOTS]
        return np.hstack([standardised, *hinges, features[:, self.flags]])

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated log-odds that each document is high quality."""
        return predict_log_odds(self.inputs(features), self.coefficients)


@dataclass(frozen=True)
class QualityModel:
    """A stacked ensemble of the content and page ``views``.

    ``combine`` holds the stacking coefficients and ``taught`` the pseudo-label count per view.
    """

    metadata: Sequence[str]
    views: Sequence[ViewClassifier]
    combine: np.ndarray
    taught: Sequence[int] = ()

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the probability that each document is high quality, or 0 if it has no words."""
        view_log_odds = np.reshape(
            [view.log_odds(features) for view in self.views], (-1, len(features))
        )
        has_words = features[:, _HAS_WORDS_INDEX] > 0
        return sigmoid(predict_log_odds(view_log_odds.T, self.combine)) * has_words


def train_quality_model(
    docs: DataFrame, labels: DataFrame, settings: CoTrainingConfig = CoTrainingConfig()
) -> QualityModel:
    """Co-train on ``docs`` (doc_id, text, metadata) and their ``labels`` (doc_id, quality).

    The views are calibrated and stacked using out-of-fold predictions on true labels, so a weak
    view does not reach the pseudo-labelling threshold and gets little weight in the ensemble.

    A document is unlabelled if its id or label is null, or if its conflicting labels are tied. With
    fewer than two examples of either class, including empty input, the model predicts the smoothed
    positive rate for every document.
    """
    require_columns(docs, ["doc_id", "text", *settings.metadata], "the documents")

    @F.arrow_udf("array<float>")
    def features_udf(texts: pa.Array, categories: pa.Array) -> pa.Array:
        return batches.to_list_array(
            np.full(len(texts), _NUM_FEATURES),
            _extract_features(texts, categories).ravel(),
        )

    content_hash = row_hash(docs, ["doc_id", "text", *settings.metadata])
    doc_features = docs.select(
        "doc_id",
        seeded_uniform(settings.seed, content_hash).alias("draw"),
        features_udf("text", _hash_categories(settings.metadata)).alias("features"),
    )
    corpus = stage(
        doc_features.join(binary_labels(labels, "quality"), "doc_id", "left")
    ).filter(F.col("features")[_HAS_WORDS_INDEX] > 0)
    labelled = corpus.filter("label IS NOT NULL")
    sample = bounded_sample(labelled, F.col("draw"), settings.max_labelled).toArrow()
    features = _to_feature_matrix(sample["features"])
    true_labels = sample["label"].to_numpy()
    num_positive = true_labels.sum()
    num_negative = len(true_labels) - true_labels.sum()
    if min(num_positive, num_negative) < 2:
        return QualityModel(
            settings.metadata, (), np.log([(num_positive + 1) / (num_negative + 1)])
        )

    pseudo_labels = [sample.select(["draw", "label", "features"])[:0]] * len(
        _VIEW_SLICES
    )
    quotas = [
        max(1, round(settings.lessons * count / len(true_labels)))
        for count in (num_negative, num_positive)
    ]
    for iteration in range(settings.exchanges + 1):
        views, oof_log_odds = zip(
            *(
                _fit_view(
                    *slices,
                    features,
                    true_labels,
                    view_pseudo_labels,
                    settings.lesson_weight,
                )
                for slices, view_pseudo_labels in zip(_VIEW_SLICES, pseudo_labels)
            )
        )
        if iteration < settings.exchanges:
            pseudo_labels = _exchange_pseudo_labels(
                corpus.filter("label IS NULL"), views, pseudo_labels, quotas, settings
            )
    stacking_coefficients = fit_logistic(np.transpose(oof_log_odds), true_labels)
    return QualityModel(
        settings.metadata,
        views,
        stacking_coefficients,
        [len(table) for table in pseudo_labels],
    )


def score_quality(
    docs: DataFrame, model: QualityModel, output_col: str = "quality"
) -> DataFrame:
    """Add the probability that each document is high quality, without a shuffle.

    Texts are never truncated. Null texts and texts without words score 0. Null metadata is treated
    as a separate category, duplicate rows get the same score, and empty input returns no rows. An
    existing ``output_col`` column is replaced, and all other columns are preserved.
    """
    require_columns(docs, ["text", *model.metadata], "the documents")

    @F.arrow_udf("double")
    def score_udf(texts: pa.Array, categories: pa.Array) -> pa.Array:
        return pa.array(
            model.probability(_extract_features(texts, categories)).round(9)
        )

    return docs.withColumn(
        output_col, score_udf("text", _hash_categories(model.metadata))
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` whose :func:`score_quality` score is at least ``threshold``."""
    score_col = unique_column_name(docs, "quality")
    return (
        score_quality(docs, model, score_col)
        .filter(F.col(score_col) >= threshold)
        .drop(score_col)
    )


def _hash_categories(metadata: Sequence[str]) -> Column:
    hashes = [F.xxhash64(F.lit(name), quoted(name).cast("string")) for name in metadata]
    return F.array(*hashes or [F.lit(0)])


def _extract_features(texts: pa.Array, categories: pa.Array) -> np.ndarray:
    hashes = batches.flat(categories).reshape(len(texts), -1).T
    texts = texts.fill_null("")
    page_features = extract_page_features(
        np.c_[pc.binary_length(texts), pc.count_substring(texts, "\n")], hashes
    )
    has_words = pc.match_substring_regex(texts, NON_WHITESPACE_PATTERN).to_numpy(
        zero_copy_only=False
    )
    return np.hstack(
        [extract_content_features(texts), page_features, has_words[:, None]],
        dtype=np.float32,
    )


def _to_feature_matrix(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return batches.flat(features).reshape(-1, _NUM_FEATURES)


def _fit_view(
    numeric_slice: slice,
    hashed_slice: slice,
    features: np.ndarray,
    true_labels: np.ndarray,
    pseudo_labels: pa.Table,
    pseudo_label_weight: float,
) -> tuple[ViewClassifier, np.ndarray]:
    """Fit a calibrated view and return it with the labelled documents' out-of-fold log-odds."""
    numeric_features = features[:, numeric_slice].astype(float)
    view_args = (
        numeric_slice,
        hashed_slice,
        numeric_features.mean(axis=0),
        numeric_features.std(axis=0) + 0.01,
    )
    inputs = ViewClassifier(*view_args).inputs(
        np.vstack([features, _to_feature_matrix(pseudo_labels["features"])])
    )
    targets = np.r_[true_labels, pseudo_labels["label"].to_numpy()]
    weights = np.r_[
        np.ones(len(true_labels)), np.full(len(pseudo_labels), pseudo_label_weight)
    ]
    by_class = np.argsort(true_labels, kind="stable")
    oof_log_odds = np.empty(len(true_labels))
    fold_coefficients = []
    for fold in range(_NUM_FOLDS):
        holdout_indices = by_class[fold::_NUM_FOLDS]
        train_indices = np.setdiff1d(
            np.arange(len(targets)), holdout_indices, assume_unique=True
        )
        fold_coefficients.append(
            fit_logistic(
                inputs[train_indices], targets[train_indices], weights[train_indices]
            )
        )
        oof_log_odds[holdout_indices] = predict_log_odds(
            inputs[holdout_indices], fold_coefficients[-1]
        )
    # Platt scaling with smoothed targets prevents overconfidence on small, separable samples.
    num_positive = true_labels.sum()
    num_negative = len(true_labels) - true_labels.sum()
    smoothed_targets = np.where(
        true_labels, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    slope, intercept = fit_logistic(oof_log_odds[:, None], smoothed_targets, ridge=0.1)
    coefficients = slope * np.mean(fold_coefficients, axis=0)
    coefficients[-1] += intercept
    return ViewClassifier(*view_args, coefficients), slope * oof_log_odds + intercept


def _exchange_pseudo_labels(
    unlabelled: DataFrame,
    views: Sequence[ViewClassifier],
    pseudo_labels: Sequence[pa.Table],
    quotas: Sequence[int],
    settings: CoTrainingConfig,
) -> list[pa.Table]:
    """Extend each view's pseudo-labels with the other view's most confident new predictions."""
    seen_draws = [table["draw"].to_numpy() for table in pseudo_labels]
    candidates = unlabelled.select("draw", "features").mapInArrow(
        partial(
            _select_confident_documents,
            views=views,
            taught=seen_draws,
            quotas=quotas,
            settings=settings,
        ),
        "pupil int, label int, heat int, margin double, draw double, features array<float>",
    )
    bucket_window = Window.partitionBy("pupil", "label", "heat").orderBy(
        F.desc("margin"), "draw"
    )
    top_candidates = candidates.withColumn(
        "place", F.row_number().over(bucket_window)
    ).filter("place = 1")
    selected = top_candidates.toArrow().sort_by("draw")
    return [
        pa.concat_tables(
            [
                existing,
                selected.filter(selected["pupil"].to_numpy() == student_index).select(
                    existing.column_names
                ),
            ]
        )
        for student_index, existing in enumerate(pseudo_labels)
    ]


def _select_confident_documents(
    rows: Iterator[pa.RecordBatch],
    views: Sequence[ViewClassifier],
    taught: Sequence[np.ndarray],
    quotas: Sequence[int],
    settings: CoTrainingConfig,
) -> Iterator[pa.RecordBatch]:
    for batch in rows:
        draws = batch["draw"].to_numpy()
        for student_index, teacher in enumerate(reversed(views)):
            log_odds = teacher.log_odds(_to_feature_matrix(batch["features"])).round(9)
            is_new = ~np.isin(draws, taught[student_index])
            for label, margin in enumerate((-log_odds, log_odds)):
                candidates = np.flatnonzero(
                    is_new & (sigmoid(margin) >= settings.confidence)
                )
                buckets = (draws * quotas[label]).astype(np.int32)
                ranked = candidates[
                    np.lexsort(
                        (draws[candidates], -margin[candidates], buckets[candidates])
                    )
                ]
                top_indices = ranked[batches.run_starts(buckets[ranked])]
                yield pa.record_batch(
                    {
                        "pupil": np.full(len(top_indices), student_index, np.int32),
                        "label": np.full(len(top_indices), label, np.int32),
                        "heat": buckets[top_indices],
                        "margin": margin[top_indices],
                        "draw": draws[top_indices],
                        "features": batch["features"].take(top_indices),
                    }
                )
