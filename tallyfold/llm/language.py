"""Language identification with a byte-level convolutional network."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.errors import InvalidInput, require_columns
from tallyfold.llm.batches import (
    TextBuffer,
    iter_chunks,
    positions_within_groups,
    splitmix64,
)
from tallyfold.llm.byte_network import ByteNetwork
from tallyfold.llm.columns import seeded_uniform, unique_column_name
from tallyfold.runtime.lookups import Lookup, measure
from tallyfold.runtime.workspace import stage

UNDETERMINED = "und"

_LETTER = r"\p{L}"

# Small enough for a batch's filter activations to fit in the CPU cache.
_WINDOWS_PER_BATCH = 64


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Network architecture and training hyperparameters.

    At most ``max_labelled`` distinct texts are sampled, with an equal quota per language. Each step
    trains on ``batch`` windows of up to ``window`` bytes, taken at random offsets in those texts.
    """

    widths: Sequence[int] = (2, 3, 5)
    filters: int = 32
    dimensions: int = 8
    window: int = 128
    max_labelled: int = 40_000
    steps: int = 600
    batch: int = 96
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not self.widths
            or not 0 < min(self.widths) <= max(self.widths) <= self.window
        ):
            raise InvalidInput(
                "the filters' widths must lie between 1 and the window's"
            )


@dataclass(frozen=True)
class LanguageModel:
    """A trained network with its class labels (``languages``) and ``window`` size in bytes."""

    network: ByteNetwork
    languages: Sequence[str]
    window: int

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language probabilities, as a byte-weighted mean over its windows.

        The windows overlap just enough for every filter to cover every position.
        """
        window = self.window
        overlap = max(self.network.widths) - 1
        sums = np.zeros((len(texts), len(self.languages)))
        for chunk in iter_chunks(texts):
            buffer = TextBuffer.of(pc.utf8_lower(texts[chunk]))
            counts = np.maximum(
                -((overlap - np.diff(buffer.bounds)) // (window - overlap)), 1
            )
            rows = np.repeat(np.arange(len(counts)), counts)
            starts = buffer.bounds[rows] + positions_within_groups(counts) * (
                window - overlap
            )
            lengths = np.minimum(buffer.bounds[rows + 1] - starts, window)
            for batch_start in range(0, len(rows), _WINDOWS_PER_BATCH):
                batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
                probabilities = self.network.probabilities(
                    _to_padded_windows(buffer, starts[batch], lengths[batch], window)
                )
                np.add.at(
                    sums[chunk], rows[batch], probabilities * lengths[batch, None]
                )
        return sums / sums.sum(axis=1, keepdims=True)


def train_language_model(
    docs: DataFrame, settings: LanguageTrainingConfig = LanguageTrainingConfig()
) -> LanguageModel:
    """Train on the labelled rows of ``docs`` (``text``, ``lang``) whose text contains a letter.

    Every language in those rows becomes a class. Executors extract only as many windows as training
    needs, an equal number from across each sampled text, so driver memory does not grow with text
    length. Duplicate texts count once per language label. Other columns are ignored, and empty
    input gives a model with no languages.
    """
    require_columns(docs, ["text", "lang"], "the labelled documents")
    content_hash = F.xxhash64(F.lit(settings.seed), "text")
    labelled = docs.select(
        "text", F.col("lang").cast("string"), content_hash.alias("content")
    )
    sampled_keys = _sample_texts(
        labelled.dropna().filter(F.col("text").rlike(_LETTER)), settings
    )
    per_text = -(-settings.steps * settings.batch // max(sampled_keys.max_rows, 1))
    extract_windows = partial(
        _sample_windows, per_text=max(per_text, 1), window=settings.window
    )
    sample = (
        labelled.join(F.broadcast(sampled_keys.rows), ["lang", "content"], "left_semi")
        .mapInArrow(extract_windows, "lang string, draw long, text string")
        .distinct()
        .toArrow()
        .sort_by([("draw", "ascending"), ("lang", "ascending")])
    )
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(settings.seed)
    network = ByteNetwork.untrained(
        settings.widths, settings.filters, settings.dimensions, len(languages), rng
    )
    if len(languages) > 1:
        windows = TextBuffer.of(pc.utf8_lower(sample["text"].combine_chunks()))
        network.train(
            _iter_training_batches(windows, labels, settings, rng), settings.steps
        )
    return LanguageModel(network, languages.tolist(), settings.window)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``lang_score``. No shuffle is required.

    Only ``text`` is read, and it is never truncated. A text that is null or has no letters gets
    ``und`` with score 0, as does every text if the model has no languages. Ties go to the language
    that sorts first. Identical texts get the same result, and empty input gives no rows. Existing
    output columns are overwritten, and all others pass through.
    """
    require_columns(docs, ["text"], "the documents")
    undetermined = F.struct(
        F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score")
    )

    @F.arrow_udf("lang string, score double")
    def predict_udf(texts: pa.Array) -> pa.Array:
        scores = model.shares(texts)
        langs = pa.array(model.languages, pa.string()).take(scores.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [langs, scores.max(axis=1).round(4)], ["lang", "score"]
        )

    pred_col = unique_column_name(docs, "found")
    prediction = F.when(F.col("text").rlike(_LETTER), predict_udf("text")).otherwise(
        undetermined
    )
    return (
        docs.withColumn(pred_col, prediction if model.languages else undetermined)
        .withColumns(
            {"lang_pred": F.col(pred_col).lang, "lang_score": F.col(pred_col).score}
        )
        .drop(pred_col)
    )


def _sample_texts(labelled: DataFrame, settings: LanguageTrainingConfig) -> Lookup:
    """Sample up to ``max_labelled`` (``lang``, ``content``) keys, with equal language quotas."""
    text_keys = stage(labelled.select("lang", "content").distinct())
    random_value = seeded_uniform(0, "content")
    lang_stats = measure(
        text_keys.groupBy("lang").agg(
            F.count("*").alias("n"), F.min(random_value).alias("least")
        )
    )
    quota = settings.max_labelled // max(lang_stats.max_rows, 1)
    if not quota:
        raise InvalidInput(
            f"the sample has no room for {lang_stats.max_rows} languages"
        )
    # Filter out texts unlikely to make the quota, so no task ranks every text of a common language.
    cutoff = F.greatest((quota + 10 * quota**0.5 + 10) / F.col("n"), "least")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(random_value))
    return measure(
        lang_stats.join_to(text_keys, ["lang"], "inner", spread_by=["content"])
        .filter(random_value <= cutoff)
        .withColumn("turn", rank)
        .filter(F.col("turn") <= quota)
        .select("lang", "content")
    )


def _sample_windows(
    batches: Iterator[pa.RecordBatch], per_text: int, window: int
) -> Iterator[pa.RecordBatch]:
    """Sample ``window``-character spans at offsets seeded by each text's hash. Skip duplicates."""
    seen = set()
    for batch in batches:
        windows = []
        keys = zip(batch["lang"].to_pylist(), batch["content"].to_pylist())
        for (lang, content_hash), text_scalar in zip(keys, batch["text"]):
            if (lang, content_hash) not in seen:
                seen.add((lang, content_hash))
                text = text_scalar.as_py()
                for random_value in splitmix64(
                    content_hash + np.arange(per_text)
                ).tolist():
                    start = random_value % max(len(text) - window + 1, 1)
                    windows.append(
                        {
                            "lang": lang,
                            "draw": random_value,
                            "text": text[start : start + window],
                        }
                    )
        if windows:
            yield pa.RecordBatch.from_pylist(windows)


def _to_padded_windows(
    texts: TextBuffer, starts: np.ndarray, lengths: np.ndarray, window: int
) -> np.ndarray:
    """Return the given text spans as zero-padded rows of ``window`` bytes."""
    offsets = np.arange(window)
    return texts.data.take(starts[:, None] + offsets, mode="clip") * (
        offsets < lengths[:, None]
    )


def _iter_training_batches(
    texts: TextBuffer,
    labels: np.ndarray,
    settings: LanguageTrainingConfig,
    rng: np.random.Generator,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield random window batches forever, truncating half to mimic short texts and last windows."""
    while True:
        rows = rng.integers(len(labels), size=settings.batch)
        sizes = texts.bounds[rows + 1] - texts.bounds[rows]
        max_lengths = np.minimum(
            rng.integers(1, 2 * settings.window, len(rows)), settings.window
        )
        lengths = np.minimum(max_lengths, sizes)
        starts = texts.bounds[rows] + rng.integers(sizes - lengths + 1)
        yield _to_padded_windows(texts, starts, lengths, settings.window), labels[rows]
