"""Rank rows within large groups, where a plain window function would overload a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.runtime.workspace import checkpoint


def add_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    output_col: str,
    counting: str = "true",
) -> DataFrame:
    """Add a 1-based row number within each group in the given order, for groups of any size.

    The rows are range-partitioned into roughly equal partitions. Each partition is numbered
    independently, then offset by the group's row count in earlier partitions. Only rows that match
    the ``counting`` condition increment the number. If ``group_cols`` is empty, all rows form one
    group.
    """
    # Range bounds are sampled, so checkpoint to ensure both reads see the same partitioning.
    partitioned = checkpoint(
        df.repartitionByRange(*group_cols, *order_cols).withColumns(
            {
                "group_key": F.struct(F.lit(0), *group_cols),
                "range_id": F.spark_partition_id(),
            }
        )
    )
    range_key = ["group_key", "range_id"]
    row_count = F.count_if(F.expr(counting))
    running_total = F.sum("size").over(
        Window.partitionBy("group_key").orderBy("range_id")
    )
    offsets = (
        partitioned.groupBy(range_key)
        .agg(row_count.alias("size"))
        .select(*range_key, (running_total - F.col("size")).alias("shift"))
    )
    window = (
        Window.partitionBy(range_key)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.join(offsets, range_key, "left").select(
        *df.columns, (F.col("shift") + row_count.over(window)).alias(output_col)
    )


def rank_descending(
    df: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Rank each group's rows by descending ``value_col``. Ties share a rank, as in SQL ``RANK``.

    Intended for non-null, low-cardinality values such as rounded percentages: only the histogram
    of values is ranked, and the ranks are then joined back to the rows.
    """
    df = checkpoint(df)
    running_total = F.sum("count").over(
        Window.partitionBy(*group_cols).orderBy(F.desc(value_col))
    )
    ranks = (
        df.groupBy(*group_cols, value_col)
        .count()
        .select(
            *group_cols,
            value_col,
            (running_total - F.col("count") + 1).alias(output_col),
        )
    )
    return df.join(ranks, [*group_cols, value_col], "left").select(
        *df.columns, output_col
    )
