"""Skew-aware helpers for indexing and fetching duplicate rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.llm.columns import fetch_documents, unique_column_name
from tallyfold.runtime.lookups import measure

# Maximum number of duplicates of a single row that a task processes at a time.
REPEATS_PER_TASK = 10_000


def with_repeat_index(rows: DataFrame) -> DataFrame:
    """Add a zero-based ``repeat`` index so that duplicate rows can be processed independently."""
    chunk_starts = F.expr(f"explode(sequence(0, count - 1, {REPEATS_PER_TASK}))")
    repeat_index = F.expr(
        f"explode(sequence(start, least(start + {REPEATS_PER_TASK}, count) - 1))"
    )
    chunks = rows.groupBy(rows.columns).count().withColumn("start", chunk_starts)
    return chunks.repartition(*rows.columns, "start").select(
        *rows.columns, repeat_index.alias("repeat")
    )


def fetch_repeated_documents(docs: DataFrame, selection: DataFrame) -> DataFrame:
    """Apply :func:`~tallyfold.llm.columns.fetch_documents` to a selection with a ``repeat`` index.

    To avoid skew, a heavily duplicated document is fetched one extra time and distributed across
    tasks to join with its remaining duplicates. The ``repeat`` index is dropped from the result.
    """
    overflow_condition = f"repeat >= {REPEATS_PER_TASK}"
    lookup = measure(selection, overflow_condition)
    fetched = fetch_documents(
        docs, lookup.rows.filter(f"NOT {overflow_condition}").drop("repeat")
    )
    if not lookup.matching:
        return fetched
    join_key = unique_column_name(docs, "origin")
    repeat_col = unique_column_name(docs, "repeat")
    overflow = lookup.rows.filter(overflow_condition)
    skewed_docs = fetch_documents(
        docs, overflow.select("key", F.col("key").alias(join_key)).distinct()
    )
    skewed_docs = skewed_docs.drop(*(set(selection.columns) - {"key", "repeat"}))
    overflow = overflow.withColumnsRenamed({"key": join_key, "repeat": repeat_col})
    overflow_docs = measure(skewed_docs).join_to(
        overflow, [join_key], "inner", spread_by=[repeat_col]
    )
    return fetched.unionByName(overflow_docs.drop(join_key, repeat_col))
