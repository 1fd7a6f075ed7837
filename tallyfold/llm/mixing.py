"""Mix sources according to target weights, measured by word count."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import fsum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.errors import InvalidInput, require_columns
from tallyfold.llm.columns import (
    quoted,
    row_key,
    seeded_uniform,
    unique_column_name,
    word_count,
)
from tallyfold.llm.ordering import with_running_total
from tallyfold.llm.repeats import fetch_repeated_documents, with_repeat_index
from tallyfold.llm.splitting_tree import split_quotas
from tallyfold.operators.ranking import add_row_number
from tallyfold.runtime.lookups import Lookup, measure
from tallyfold.runtime.workspace import checkpoint

# A prime larger than any block count, so modular multiplication by it permutes the block indices.
_STRIDE = 2**61 - 1


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for a mixture's composition and sharding.

    ``weights`` maps sources to weights; unlisted sources are excluded. If it is a sequence, it is
    cycled over the sources in code point order, nulls last. The mixture has ``volume`` times the
    corpus word count, and reads each source at most ``max_epochs`` times. Blocks of ``block_words``
    are assigned to shards of about ``shard_words``, or smaller shards to reach ``min_shards``.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: float = 1.0
    block_words: int = 2048
    shard_words: int = 1 << 21
    min_shards: int = 64
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.volume, self.max_epochs) < 0:
            raise InvalidInput(
                "a mixture needs weights, and none of its amounts may be negative"
            )
        if min(self.block_words, self.shard_words, self.min_shards) < 1:
            raise InvalidInput("blocks and shards cannot be empty")

    def weight(self, source: Column, source_no: Column) -> Column:
        """Look up a source's weight by name or by index."""
        if isinstance(self.weights, Mapping):
            cases = [
                F.when(source.eqNullSafe(name), float(w))
                for name, w in self.weights.items()
            ]
            return F.coalesce(*cases, F.lit(0.0))
        return F.get(
            F.lit([float(w) for w in self.weights]), source_no % len(self.weights)
        )


def source_targets(sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return ``source_no``, ``source_size`` and ``target`` for each ``source`` in ``sizes``.

    The word budget is allocated by weight. Each source is capped at its epoch limit, and the excess
    is redistributed by weight until no further source reaches its cap. Each iteration aggregates
    by weight, so the list of sources is never collected to the driver.
    """
    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = checkpoint(
        add_row_number(source_sizes, [], [F.asc_nulls_last("source")], "number")
        .withColumn("source_no", F.expr("int(number - 1)"))
        .withColumn("weight", config.weight(F.col("source"), F.col("source_no")))
        .withColumn("limit", F.col("source_size") * float(config.max_epochs))
    )
    # Words per unit of weight. Increases with each iteration and never overshoots the solution.
    rate = 0.0
    while True:
        is_capped = (F.col("weight") > 0) & (F.col("limit") < F.col("weight") * rate)
        grouped = sources.groupBy("weight", is_capped.alias("is_full"))
        totals = grouped.agg(
            F.expr("count(1) sources"), F.expr("sum(source_size) words")
        ).collect()
        word_budget = sum(row.words for row in totals) * config.volume
        capped_words = (
            sum(row.words for row in totals if row.is_full) * config.max_epochs
        )
        uncapped_weight = fsum(
            row.weight * row.sources for row in totals if not row.is_full
        )
        if (
            not uncapped_weight
            or (word_budget - capped_words) / uncapped_weight <= rate
        ):
            break
        rate = (word_budget - capped_words) / uncapped_weight
    target = F.least("limit", F.col("weight") * rate)
    return sources.select("source", "source_no", "source_size", target.alias("target"))


def plan_mixture(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Plan the sampling and shard assignment of ``docs`` (``doc_id``, ``text``, ``source``).

    Each source is treated as a stream of its documents in seeded order, repeated for additional
    epochs and split into blocks up to its target. A splitting tree divides these exact quotas among
    the shards, and each shard takes its own range from a permutation of the source's blocks. A
    document is assigned to the shard that owns the block it starts in.

    Returns one row each time a document is sampled; unsampled documents get one row with ``taken``
    0 and a null shard. The columns are ``key``, ``repeat``, ``doc_id``, ``size`` (word count),
    ``source``, ``source_size``, ``target``, ``start`` (stream offset), ``epoch``, ``shard``,
    ``shuffle_key`` (sort key within the shard) and ``taken``. ``taken`` equals ``size`` unless the
    quota ends inside the document, so every source meets its target word count exactly.

    A null source is treated as its own source. Null or empty text has size 0 and is never sampled.
    Text longer than a block is not split. Null ids, duplicate ids and duplicate rows all count as
    separate documents. Empty input returns no rows, and other columns are dropped.
    """
    require_columns(docs, ["doc_id", "text", "source"], "the documents")
    sizes = docs.select(
        row_key(docs).alias("key"), "source", word_count("text").alias("size")
    )
    sizes = checkpoint(with_repeat_index(sizes))
    quota = F.least(
        F.round("target"), F.floor(F.col("source_size") * float(config.max_epochs))
    )
    sources = measure(
        source_targets(sizes, config)
        .withColumn("quota", quota.cast("long"))
        .withColumn("blocks", F.ceil(F.col("quota") / config.block_words))
        .withColumn("origin", F.struct("source"))
        .drop("source")
    )
    row_id = F.struct("key", "repeat")
    streams = with_running_total(
        sizes,
        "stream",
        F.col("size"),
        F.col("source"),
        seeded_uniform(config.seed, row_id),
        [row_id],
    ).select(
        "*", F.col("stream.before").alias("start"), F.struct("source").alias("origin")
    )
    last_epoch_sql = "(quota - start - 1) div source_size"
    epochs_sql = f"IF(size > 0 AND start < quota, sequence(0, {last_epoch_sql}), NULL)"
    # Give unsampled documents a negative hashed join key, which matches no block and avoids skew.
    salt_sql = "-1 - abs(bigint(hash(key, repeat)))"
    occurrences = (
        sources.join_to(streams, ["origin"], "inner", spread_by=["key", "repeat"])
        .withColumn("epoch", F.explode_outer(F.expr(epochs_sql)))
        .withColumn("offset", F.expr("nvl(epoch, 0) * source_size + start"))
        .withColumn(
            "block", F.expr(f"nvl2(epoch, offset div {config.block_words}, {salt_sql})")
        )
    )
    shard_lookup = measure(_assign_blocks_to_shards(sources, config))
    return shard_lookup.join_to(occurrences, ["source_no", "block"], "left").select(
        "key",
        "repeat",
        "key.doc_id",
        "size",
        "source",
        "source_size",
        "target",
        "start",
        F.col("epoch").cast("int"),
        "shard",
        F.xxhash64(F.lit(config.seed), "source_no", "offset").alias("shuffle_key"),
        F.expr("nvl2(shard, least(size, quota - offset), 0L) AS taken"),
    )


def sample_documents(
    docs: DataFrame, config: MixtureConfig, metadata_col: str | None = None
) -> DataFrame:
    """Return each row of ``docs`` as many times as :func:`plan_mixture` samples it, unordered.

    Text is never truncated: the document that crosses a source's quota is included if at least half
    of it fits. If ``metadata_col`` is set, a struct of that name holds each row's ``shard``,
    ``shuffle_key`` and ``epoch``. All other columns pass through, regardless of name.
    """
    col_name = metadata_col or unique_column_name(docs, "draw")
    plan = plan_mixture(docs, config).filter("shard IS NOT NULL AND 2 * taken >= size")
    metadata = F.struct("shard", "shuffle_key", "epoch").alias(col_name)
    sampled = fetch_repeated_documents(docs, plan.select("key", "repeat", metadata))
    return sampled if metadata_col else sampled.drop(col_name)


def mix_documents(
    docs: DataFrame, config: MixtureConfig, metadata_col: str | None = None
) -> DataFrame:
    """Return :func:`sample_documents` rows, partitioned by shard and shuffled within each shard."""
    col_name = metadata_col or unique_column_name(docs, "draw")
    sampled = sample_documents(docs, config, col_name)
    shuffled = sampled.repartition(quoted(col_name).shard).sortWithinPartitions(
        quoted(col_name)
    )
    return shuffled if metadata_col else shuffled.drop(col_name)


def _assign_blocks_to_shards(sources: Lookup, config: MixtureConfig) -> DataFrame:
    """Return the ``shard`` assigned to each ``block`` of each ``source_no``."""
    total_words = sources.rows.agg(F.sum("quota")).first()[0] or 0
    num_shards = max(config.min_shards, -(-total_words // config.shard_words))
    quotas = sources.rows.select("source_no", "blocks")
    ranges = split_quotas(quotas, num_shards, config.seed)
    joined = sources.narrowed(quotas).join_to(
        ranges, ["source_no"], "inner", spread_by=["shard"]
    )
    by_shard = joined.repartition("shard")
    offset_sql = f"xxhash64({config.seed}, source_no)"
    return by_shard.withColumn(
        "draw", F.expr("explode(sequence(first_draw, first_draw + draws - 1))")
    ).selectExpr(
        "source_no",
        f"bigint(pmod(CAST(draw AS DECIMAL(18)) * {_STRIDE}BD + {offset_sql}, blocks)) AS block",
        "shard",
    )
