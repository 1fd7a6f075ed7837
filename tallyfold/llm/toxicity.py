"""A toxicity classifier trained on confirmed toxic documents and unlabelled documents.

Training minimises the non-negative risk of Kiryo et al., "Positive-Unlabeled Learning with
Non-Negative Risk Estimator" (2017). No negative labels are required.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import batched, starmap

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallyfold.errors import InvalidInput, require_columns
from tallyfold.llm import batches
from tallyfold.llm.batches import TextBuffer, iter_chunks
from tallyfold.llm.columns import seeded_uniform
from tallyfold.llm.learning import Adam, bounded_sample, sigmoid
from tallyfold.runtime.lookups import Lookup, measure
from tallyfold.runtime.workspace import stage

log = logging.getLogger(__name__)

# Word prefixes of these byte lengths are also features, so that inflected forms match.
_STEM_BYTES = range(3, 11)

# Number of 64-bit rows in the bitmap that filters out most non-candidates before the shuffle.
_BITMAP_FILTER_ROWS = 1 << 18

# Each task merges its partial counts after this many chunks to limit memory use.
_CHUNKS_PER_SUM = 12

_LISTS_PER_BLOCK = 10_000


@dataclass(frozen=True)
class PULearningConfig:
    """Settings for positive-unlabelled training.

    Up to ``max_positives`` distinct toxic texts are sampled. Their words and stems are counted over
    the full corpus, and those strongly associated with the sample become features (``cues``). The
    risk is summed over all documents. This runs on the driver if the distinct feature lists total
    at most ``local_entries`` entries, which avoids a Spark job per step, and on the executors
    otherwise. ``sparsity`` is the L1 penalty per unit of weight, in units of one document's loss.

    The model is sent to every task, at 16 bytes per feature. Its size is checked before it is
    collected. If it exceeds ``max_cues``, the sample is halved; the feature set is never truncated.
    """

    max_positives: int = 20_000
    local_entries: int = 8_000_000
    sparsity: float = 0.005
    steps: int = 400
    seed: int = 0
    max_cues: int = 4_000_000

    def __post_init__(self) -> None:
        if min(self.max_positives, self.max_cues) < 1:
            raise InvalidInput("there must be room for a confirmed text and for a cue")


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model: log-odds are ``bias`` plus the ``weights`` of a text's features (``cues``).

    Term frequencies are scaled to ``1 + floor(log2(count))``. Weights are non-negative, so adding
    harmless text cannot mask a toxic passage.
    """

    cues: np.ndarray
    weights: np.ndarray
    bias: float


def train_toxicity(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    settings: PULearningConfig = PULearningConfig(),
) -> ToxicityModel:
    """Train on ``docs`` (``doc_id``, ``text``), given the ``confirmed`` toxic ``doc_id`` values.

    Confirmed texts are deduplicated, and ``prior`` is the toxic fraction of ``docs`` after that
    deduplication. Null and duplicate confirmations are ignored. If there are no confirmed texts,
    for example with empty inputs, the model predicts the prior for every document.
    """
    require_columns(docs, ["doc_id", "text"], "the documents")
    require_columns(confirmed, ["doc_id"], "the confirmed documents")
    if not 0 < prior < 1:
        raise InvalidInput("the share of toxic documents must lie between 0 and 1")
    ids = measure(confirmed.select("doc_id").dropna().distinct())
    corpus = docs.select("doc_id", "text", F.xxhash64("text").alias("content"))
    positive_hashes = ids.join_to(
        corpus.drop("text"), ["doc_id"], "inner", spread_by=["content"]
    )
    positive_hashes = stage(positive_hashes.select("content").distinct())
    positives, corpus, features_df = _sample_positives(
        positive_hashes, corpus, prior, settings
    )
    features, trust = (
        column.to_numpy() for column in features_df.toArrow().sort_by("cue").columns
    )
    if not len(features):
        return ToxicityModel(features, np.empty(0), float(np.log(prior / (1 - prior))))

    @F.arrow_udf("array<int>")
    def extract_features(texts: pa.Array) -> pa.Array:
        rows, feature_ids = _log_scale_occurrences(texts, pd.Index(features))
        return batches.to_list_array(
            np.bincount(rows, minlength=len(texts)), feature_ids.astype(np.int32)
        )

    toxic, unlabelled = (
        df.select(extract_features("text").alias("cues")) for df in (positives, corpus)
    )
    return ToxicityModel(
        features,
        *minimise_risk(toxic, unlabelled, len(features), prior, settings, trust),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "toxicity"
) -> DataFrame:
    """Add the probability that each ``text`` is toxic, without a shuffle.

    Words are runs of Unicode letters, marks and numbers, so adjacent punctuation cannot hide one.
    Texts are never truncated. Only ``text`` is read, and an existing ``output_col`` is replaced.
    Null and empty texts get the minimum score, identical texts get identical scores, and an empty
    input returns no rows.
    """
    require_columns(docs, ["text"], "the documents")

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        rows, feature_ids = _log_scale_occurrences(texts, pd.Index(model.cues))
        return pa.array(
            sigmoid(
                model.bias + np.bincount(rows, model.weights[feature_ids], len(texts))
            )
        )

    return docs.withColumn(output_col, score("text"))


def minimise_risk(
    toxic: pa.ChunkedArray | DataFrame,
    unlabelled: pa.ChunkedArray | DataFrame,
    num_features: int,
    prior: float,
    settings: PULearningConfig = PULearningConfig(),
    trust: np.ndarray | float = 1.0,
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias to documents represented as lists of feature indices.

    The sigmoid loss on the negative (harmless) class is not observable, so it is estimated as the
    loss on the unlabelled documents minus ``prior`` times the loss on the toxic ones. An estimate
    below zero indicates overfitting, in which case the step performs gradient ascent on it.

    ``trust`` is the confidence in each feature. Below 1, a feature gains weight more slowly and is
    penalised more heavily, so the model favours well-supported features.
    """
    weights = np.zeros(num_features)
    bias = np.log([prior / (1 - prior)])
    optimiser = Adam([weights, bias])
    with _open_sum_evaluator(toxic, settings) as sum_toxic, _open_sum_evaluator(
        unlabelled, settings
    ) as sum_all:
        for step in range(settings.steps):
            toxic_sums, all_sums = sum_toxic(trust * weights, bias), sum_all(
                trust * weights, bias
            )
            pos_terms = prior * toxic_sums[1:] / toxic_sums[0]
            neg_terms = all_sums[1:] / all_sums[0] - pos_terms
            risk_gradient = (
                neg_terms - pos_terms if neg_terms[0] >= 0 else -neg_terms
            )[1:]
            weight_gradient = (
                trust * risk_gradient[1:] + settings.sparsity * prior / toxic_sums[0]
            )
            optimiser.step(
                [weight_gradient, risk_gradient[:1]], 0.2 * (1 - step / settings.steps)
            )
            np.maximum(weights, 0, out=weights)
    return trust * weights, float(bias[0])


@dataclass(frozen=True)
class _FeatureBlock:
    """Feature lists in sparse coordinate format.

    ``rows`` and ``found`` are parallel arrays of list indices and feature indices. ``counts`` holds
    the number of documents that share each list.
    """

    rows: np.ndarray
    found: np.ndarray
    counts: np.ndarray

    @staticmethod
    def of(
        feature_lists: pa.Array | pa.ChunkedArray, counts: np.ndarray
    ) -> _FeatureBlock:
        rows = np.repeat(
            np.arange(len(feature_lists)),
            pc.list_value_length(feature_lists).to_numpy(),
        )
        return _FeatureBlock(rows, batches.flat(feature_lists), counts)

    def sums(self, weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
        """Return the document count, the probability sum, and its bias and weight gradients."""
        probs = sigmoid(
            bias + np.bincount(self.rows, weights[self.found], len(self.counts))
        )
        losses = self.counts * probs
        logit_gradient = losses * (1 - probs)
        weight_gradient = np.bincount(
            self.found, logit_gradient[self.rows], len(weights)
        )
        return np.r_[
            self.counts.sum(), losses.sum(), logit_gradient.sum(), weight_gradient
        ]


def _iter_feature_blocks(rows: Iterator[Row]) -> Iterator[_FeatureBlock]:
    for batch in batched(rows, _LISTS_PER_BLOCK):
        feature_lists, counts = zip(*batch)
        yield _FeatureBlock.of(
            pa.array(feature_lists, pa.list_(pa.int32())), np.array(counts)
        )


@contextmanager
def _open_sum_evaluator(
    documents: pa.ChunkedArray | DataFrame, settings: PULearningConfig
) -> Iterator[Callable[[np.ndarray, np.ndarray], np.ndarray]]:
    """Yield a function that computes :meth:`_FeatureBlock.sums` over all ``documents``.

    Duplicate feature lists in a DataFrame are evaluated once.
    """
    if not isinstance(documents, DataFrame):
        yield _FeatureBlock.of(documents, np.ones(len(documents))).sums
        return
    feature_lists = stage(documents.groupBy("cues").count())
    if (
        feature_lists.agg(F.sum(F.size("cues") + 1)).first()[0]
        <= settings.local_entries
    ):
        table = feature_lists.orderBy("cues").toArrow()
        yield _FeatureBlock.of(table["cues"], table["count"].to_numpy()).sums
        return
    blocks = feature_lists.rdd.mapPartitions(_iter_feature_blocks).persist(
        StorageLevel.MEMORY_AND_DISK
    )

    def compute_sums(weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
        weights_bc = blocks.context.broadcast(weights)
        try:
            return blocks.map(
                lambda block: block.sums(weights_bc.value, bias)
            ).treeReduce(np.add)
        finally:
            weights_bc.destroy()

    try:
        yield compute_sums
    finally:
        blocks.unpersist()


def _hash_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and hashes of all words and stems, one chunk at a time."""
    for chunk in iter_chunks(texts):
        buffer = TextBuffer.of(pc.utf8_lower(texts[chunk]))
        words = buffer.unicode_words()
        word_rows = words.rows + chunk.start
        rows = [word_rows]
        hashes = [buffer.hashes(words.start, words.end)]
        for length in _STEM_BYTES:
            eligible = np.flatnonzero(words.end - words.start >= length)
            rows.append(word_rows[eligible])
            hashes.append(
                ~buffer.hashes(words.start[eligible], words.start[eligible] + length)
            )
        yield np.concatenate(rows), np.concatenate(hashes)


def _count_occurrences(
    texts: pa.Array, features: pd.Index
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return parallel arrays of row indices (ascending), feature indices and occurrence counts."""
    chunk_counts = []
    for rows, hashes in _hash_features(texts):
        ids = features.get_indexer(hashes)
        chunk_counts.append(
            np.unique(rows[ids >= 0] << 32 | ids[ids >= 0], return_counts=True)
        )
    pairs, counts = map(np.concatenate, zip(*chunk_counts))
    return *np.divmod(pairs, 1 << 32), counts


def _log_scale_occurrences(
    texts: pa.Array, features: pd.Index
) -> tuple[np.ndarray, np.ndarray]:
    """Repeat each pair from :func:`_count_occurrences` ``1 + floor(log2(count))`` times."""
    rows, feature_ids, counts = _count_occurrences(texts, features)
    repeats = 1 + np.log2(counts).astype(int)
    return np.repeat(rows, repeats), np.repeat(feature_ids, repeats)


def _count_batch_features(
    rows: Iterator[pa.RecordBatch], sieve: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    """Yield per-batch document frequencies of features that pass the ``sieve`` bitmap filter."""

    def count_chunk(
        row_ids: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        if sieve is not None:
            mask = (
                sieve[(hashes >> 6) & (_BITMAP_FILTER_ROWS - 1)] >> (hashes & 63)
            ) & 1 == 1
            row_ids, hashes = row_ids[mask], hashes[mask]
        return batches.document_frequencies(row_ids, hashes)

    for batch in rows:
        features = counts = np.empty(0, np.int64)
        for chunk_counts in batched(
            starmap(count_chunk, _hash_features(batch["text"])), _CHUNKS_PER_SUM
        ):
            features, counts = map(
                np.concatenate, zip((features, counts), *chunk_counts)
            )
            feature_ids, features = pd.factorize(features)
            counts = np.bincount(feature_ids, counts).astype(np.int64)
        yield pa.record_batch({"cue": features, "texts": counts})


def _compute_document_frequencies(
    docs: DataFrame, output_col: str, sieve: np.ndarray | None = None
) -> DataFrame:
    """Return each feature (``cue``) with its document frequency in ``output_col``."""
    count_features = partial(_count_batch_features, sieve=sieve)
    counts = docs.select("text").mapInArrow(count_features, "cue long, texts long")
    return counts.groupBy("cue").agg(F.sum("texts").alias(output_col))


def _build_bitmap_filter(candidates: DataFrame) -> np.ndarray:
    """Build a fixed-size bitmap filter on candidate ``cue`` hashes. False positives are possible."""
    nonzero_rows = (
        candidates.groupBy(
            F.expr(f"shiftright(cue, 6) & {_BITMAP_FILTER_ROWS - 1}").alias("row")
        )
        .agg(F.expr("bit_or(shiftleft(1L, int(cue & 63)))").alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(_BITMAP_FILTER_ROWS, np.int64)
    bitmap[nonzero_rows["row"].to_numpy()] = nonzero_rows["bits"].to_numpy()
    return bitmap


def _sample_positives(
    positive_hashes: DataFrame,
    corpus: DataFrame,
    prior: float,
    settings: PULearningConfig,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return sampled positives, the corpus with them deduplicated, and the selected features."""
    limit = settings.max_positives
    while True:
        sample = F.broadcast(
            bounded_sample(
                positive_hashes, seeded_uniform(settings.seed, "content"), limit
            )
        )
        positives = stage(
            corpus.join(sample, "content", "semi").dropDuplicates(["content"])
        )
        training_corpus = corpus.join(sample, "content", "anti").unionByName(positives)
        features = _select_discriminative_features(positives, training_corpus, prior)
        if features.max_rows <= settings.max_cues:
            return positives, training_corpus, features.rows
        # A feature must occur in at least two texts, so the loop always ends by sample size 1.
        limit = positives.count() // 2
        log.warning(
            "%d cues are too many; drawing %d confirmed texts", features.max_rows, limit
        )


def _select_discriminative_features(
    positives: DataFrame, corpus: DataFrame, prior: float
) -> Lookup:
    """Select all features that are significantly more frequent in the positives than in the corpus.

    Each has a ``trust`` score of at most 1: the confidence that the difference is not due to chance.
    """
    candidates = measure(
        _compute_document_frequencies(positives, "seen").where("seen > 1"), store=stage
    )
    if not candidates.max_rows:
        return candidates.narrowed(candidates.rows.selectExpr("cue", "1D AS trust"))
    totals = _compute_document_frequencies(
        corpus, "texts", _build_bitmap_filter(candidates.rows)
    )
    observed = F.col("seen")
    expected = F.col("texts") * (positives.count() / corpus.count())
    # Poisson log-likelihood ratio. Its threshold grows with the candidate count (multiple testing).
    llr = observed * F.log(observed / expected) - observed + expected
    mostly_toxic = prior * observed / expected >= (1 + prior) / 2
    chance_llr = float(np.log(candidates.max_rows + 1))
    return measure(
        candidates.join_to(totals, ["cue"], "inner")
        .where(mostly_toxic & (llr >= chance_llr / 3))
        .select("cue", F.least(llr / (2 * chance_llr), F.lit(1.0)).alias("trust")),
        store=stage,
    )
