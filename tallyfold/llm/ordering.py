"""Distributed running totals and next-row lookups for windows too large for a single task."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyfold.llm.columns import seeded_uniform, unique_column_name
from tallyfold.runtime.lookups import measure

# Hashing several slices to each partition reduces partition skew.
SLICES_PER_PARTITION = 8


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_running_total(
    df: DataFrame,
    output_col: str,
    amount: Column,
    group_key: Column,
    sort_key: Column,
    tiebreakers: Sequence[Column] = (),
) -> DataFrame:
    """Add struct ``output_col``: the sum of ``amount`` ``before`` each row, and its group ``total``.

    Rows in a group are ordered by ``sort_key``, which is uniform in [0, 1), and then by
    ``tiebreakers``. That interval is split into equal slices. Each slice is summed independently
    and offset by the totals of the preceding slices, so even a large group is distributed across
    all tasks, and the result does not depend on the task count. Null keys form their own group.
    """
    num_slices = SLICES_PER_PARTITION * shuffle_partitions(df.sparkSession)
    slice_col = unique_column_name(df, "piece")
    sums_col = unique_column_name(df, "sums")
    sliced = df.withColumn(
        slice_col,
        F.struct(
            group_key.alias("group"), F.floor(sort_key * num_slices).alias("slice")
        ),
    )
    group_window = Window.partitionBy(f"{slice_col}.group")
    cumulative_sum = F.sum("amount").over(group_window.orderBy(f"{slice_col}.slice"))
    offsets = (
        sliced.groupBy(slice_col)
        .agg(F.sum(amount).alias("amount"))
        .select(
            slice_col,
            F.struct(
                (cumulative_sum - F.col("amount")).alias("before"),
                F.sum("amount").over(group_window).alias("total"),
            ).alias(sums_col),
        )
    )
    slice_window = Window.partitionBy(slice_col).orderBy(sort_key, *tiebreakers)
    prefix_sum = (
        F.sum(amount).over(slice_window.rowsBetween(Window.unboundedPreceding, 0))
        - amount
    )
    totals = F.struct(
        (F.col(sums_col).before + prefix_sum).alias("before"),
        F.col(f"{sums_col}.total"),
    )
    joined = measure(offsets).join_to(sliced, [slice_col], "inner")
    return joined.withColumn(output_col, totals).drop(slice_col, sums_col)


def with_next_row(
    df: DataFrame,
    sort_key: Column,
    lead_cols: Mapping[str, str],
    post_shuffle: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Add columns from the next row by the string ``sort_key``, wrapping from last row to first.

    Rows are shuffled once into key ranges, and the first row of each range is replicated into the
    preceding range. Only rows with equal keys are required to share a range.

    Args:
        lead_cols: Maps each output column to the column it reads from the next row.
        post_shuffle: Adds columns after the shuffle, so they do not need to be shuffled.
    """
    key_col, index_col, replica_col, range_col = (
        unique_column_name(df, n) for n in ("place", "home", "guest", "range")
    )
    keyed = df.withColumn(key_col, sort_key)
    # Sampled boundaries give uneven ranges, so use more per partition than for equal-width slices.
    num_ranges = 4 * SLICES_PER_PARTITION * shuffle_partitions(df.sparkSession)
    is_boundary = seeded_uniform(0, key_col) * df.count() < num_ranges
    min_key, boundaries = keyed.agg(
        F.min(key_col), F.collect_set(F.when(is_boundary, F.col(key_col)))
    ).first()
    range_starts = sorted({min_key or "", *boundaries})
    starts_array = F.from_json(F.lit(json.dumps(range_starts)), "array<string>")
    strides = F.lit([1 << n for n in reversed(range(len(range_starts).bit_length()))])

    def binary_search_step(idx: Column, stride: Column) -> Column:
        return F.when(
            F.get(starts_array, idx + stride) <= F.col(key_col), idx + stride
        ).otherwise(idx)

    replica_flags = F.when(
        F.get(starts_array, index_col) == F.col(key_col), F.lit([0, 1])
    ).otherwise(F.lit([0]))
    partitioned = (
        keyed.withColumn(index_col, F.aggregate(strides, F.lit(0), binary_search_step))
        .withColumn(replica_col, F.explode(replica_flags))
        .withColumn(
            range_col, F.pmod(F.col(index_col) - F.col(replica_col), len(range_starts))
        )
        .repartition(range_col)
    )
    range_window = Window.partitionBy(range_col).orderBy(replica_col, key_col)
    leads = {
        name: F.lead(column).over(range_window) for name, column in lead_cols.items()
    }
    return (
        post_shuffle(partitioned)
        .withColumns(leads)
        .filter(F.col(replica_col) == 0)
        .drop(key_col, index_col, replica_col, range_col)
    )
