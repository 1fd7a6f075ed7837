"""Stratified sharding that preserves the corpus mixture through proportional interleaving."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.errors import InvalidInput, require_columns
from tallyfold.llm.columns import quoted, row_key, seeded_uniform
from tallyfold.llm.ordering import with_running_total
from tallyfold.llm.repeats import fetch_repeated_documents, with_repeat_index
from tallyfold.runtime.workspace import checkpoint


def interleave_shards(
    docs: DataFrame, num_shards: int, stratum_col: str = "source", seed: int = 0
) -> DataFrame:
    """Add a ``shard`` id and a consecutive ``slot`` index within each shard, both zero-based.

    Rows are ranked in seeded random order within each stratum, and rank ``r`` of ``n`` gets the
    sort key ``(r + 1/2) / n``. A global sort on that key interleaves the strata evenly, and the
    result is split into shards whose sizes differ by at most one. Every shard and contiguous slot
    range therefore preserves the overall stratum proportions. The output is deterministic for the
    same rows and seed, regardless of input partitioning. Only row keys are ranked, so the texts are
    shuffled once.

    Null is treated as a separate stratum; other nulls and text length are ignored. Ties are broken
    by stratum, nulls last. Duplicate rows are ordered independently. With fewer rows than shards,
    some shards are empty. Empty input returns no rows.
    """
    require_columns(docs, ["doc_id", stratum_col], "the documents")
    if num_shards < 1:
        raise InvalidInput("there must be at least one shard")
    keys = docs.select(row_key(docs).alias("key"), quoted(stratum_col).alias("stratum"))
    keys = checkpoint(with_repeat_index(keys))
    unit_weight = F.lit(1)
    stratum = F.col("stratum")
    row_id = F.struct("key", "repeat")
    ranked = with_running_total(
        keys, "rank", unit_weight, stratum, seeded_uniform(seed, row_id), [row_id]
    )
    relative_rank = (F.col("rank.before") + 0.5) / F.col("rank.total")
    interleaved = with_running_total(
        ranked,
        "place",
        unit_weight,
        F.lit(0),
        relative_rank,
        [stratum.asc_nulls_last()],
    )
    shard_expr = f"(place.before * {num_shards} div place.total)"
    shard_start_expr = (
        f"({shard_expr} * place.total + {num_shards - 1}) div {num_shards}"
    )
    slot_expr = f"place.before - {shard_start_expr}"
    assignments = interleaved.selectExpr(
        "key", "repeat", f"int({shard_expr}) AS shard", f"{slot_expr} AS slot"
    )
    return fetch_repeated_documents(docs, assignments)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by shard, with file names in slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.parquet(path, partitionBy="shard")
