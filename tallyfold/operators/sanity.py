"""Row-level quality checks: negative counts, provenance, subtotals, duplicate and unparseable cells."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.errors import require_columns
from tallyfold.functions.cells import parse_count
from tallyfold.functions.codes import matches
from tallyfold.operators.labels import join_class_labels
from tallyfold.operators.panel import CONFIRMED, PRELIMINARY
from tallyfold.runtime.partitions import repartition_by_keys, estimate_num_partitions

# 2^14 HLL buckets keep the distinct count error within about 1 percent. The quantile rank error
# is at most 0.1 percent of the rows.
_SKETCH_LOG_BUCKETS = 14
_QUANTILE_ACCURACY = 1000


@dataclass(frozen=True)
class AllowedNegative:
    """An allowlist entry (pin) for one exact negative value that was traced to its source."""

    cell: Mapping[str, object]
    measure: str
    value: int
    reason: str

    def accepts(self, value_col: str) -> Column:
        """Return a predicate matching this cell when ``value_col`` holds the allowed value."""
        return matches({**self.cell, value_col: self.value})


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))


def _matches_pin(pin: AllowedNegative) -> Column:
    """Apply :meth:`AllowedNegative.accepts` to the output of :func:`find_negative_values`."""
    return (F.col("measure") == pin.measure) & pin.accepts("amount")


def find_negative_values(
    facts: DataFrame,
    key_cols: Sequence[str],
    measures: Sequence[str],
    pins: Sequence[AllowedNegative],
) -> DataFrame:
    """Return one row per negative value, with its ``measure``, ``amount`` and ``pinned`` flag.

    A pin allows a single value, not the other measures in the same row.
    """
    return (
        facts.filter(" OR ".join(f"{name} < 0" for name in measures))
        .unpivot(list(key_cols), list(measures), "measure", "amount")
        .filter("amount < 0")
        .withColumn("pinned", _any_of(map(_matches_pin, pins)))
    )


def count_pin_hits(negatives: DataFrame, pins: Sequence[AllowedNegative]) -> DataFrame:
    """Count each pin's matches in :func:`find_negative_values`. Zero hits suggest a stale pin."""
    pin_structs = [
        F.struct(
            F.lit(
                ", ".join(f"{name}={value}" for name, value in pin.cell.items())
            ).alias("cell"),
            F.lit(pin.measure).alias("measure"),
            F.lit(pin.value).alias("value"),
            F.lit(pin.reason).alias("reason"),
            F.count_if(_matches_pin(pin)).alias("hits"),
        )
        for pin in pins
    ]
    schema = "array<struct<cell string, measure string, value bigint, reason string, hits bigint>>"
    return negatives.agg(F.array(*pin_structs).cast(schema).alias("pins")).select(
        F.inline("pins")
    )


def summarise_measures(
    facts: DataFrame,
    group_cols: Sequence[str],
    measures: Sequence[str],
    pins: Sequence[AllowedNegative],
) -> DataFrame:
    """Count rows, rows with a null measure, negative values and pinned values per group."""
    negative_flags = [F.col(name) < 0 for name in measures]
    pinned_flags = [
        _any_of(pin.accepts(name) for pin in pins if pin.measure == name)
        for name in measures
    ]
    return facts.groupBy(*group_cols).agg(
        F.count("*").alias("n_rows"),
        F.count_if(_any_of(map(F.isnull, measures))).alias("null_rows"),
        reduce(add, map(F.count_if, negative_flags)).alias("negative_cells"),
        reduce(add, map(F.count_if, pinned_flags)).alias("pinned_cells"),
    )


def has_unknown_status() -> Column:
    """Return a predicate for a ``data_status`` that is null or neither confirmed nor preliminary."""
    return F.col("data_status").isNull() | ~F.col("data_status").isin(
        CONFIRMED, PRELIMINARY
    )


def provenance_by_cell(facts: DataFrame, grain: Sequence[str]) -> DataFrame:
    """Return ``n_rows``, ``bad_rows`` (unknown status) and a ``mixed`` flag for each cell.

    A cell is mixed if it has a confirmed row in one batch and a preliminary row in another.
    """
    require_columns(facts, ["data_status"], "the fact table")
    confirmed, preliminary = (
        F.when(F.col("data_status") == status, F.col("batch_id"))
        for status in (CONFIRMED, PRELIMINARY)
    )
    is_mixed = (F.min(confirmed) != F.max(preliminary)) | (
        F.max(confirmed) != F.min(preliminary)
    )
    # Few cells have multiple rows, so partial aggregation before the shuffle would waste memory.
    partition_cols = [name for name in grain if name != "class_code"] or grain
    repartitioned = repartition_by_keys(
        facts, partition_cols, estimate_num_partitions(facts)
    )
    return repartitioned.groupBy(*grain).agg(
        F.count("*").alias("n_rows"),
        F.count_if(has_unknown_status()).alias("bad_rows"),
        F.coalesce(is_mixed, F.lit(False)).alias("mixed"),
    )


def unknown_statuses(facts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the row count and year range of each unknown or null ``data_status`` per group."""
    require_columns(facts, ["data_status"], "the fact table")
    return (
        facts.filter(has_unknown_status())
        .groupBy(*group_cols, "data_status")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )


def find_subtotal_mismatches(
    facts: DataFrame, labels: DataFrame, grain: Sequence[str]
) -> DataFrame:
    """Find totals and subtotals whose ``amount`` differs from the sum of their direct children.

    Each row contributes to its parent class, and to its own class if it has children. A single
    aggregation over the parent classes then computes both sides of every comparison.
    """
    # Any class referenced as a parent counts as one, even if it is missing from the code list.
    roles_expr = "stack(2, code, parent_code, NULL, parent_code, NULL, parent_code) AS (code, up, own)"
    hierarchy = labels.selectExpr("scheme", roles_expr).groupBy("scheme", "code")
    hierarchy = hierarchy.agg(F.max("up").alias("up"), F.max("own").alias("own"))
    contributions_expr = """inline(array(
        named_struct('class_code', own_code, 'is_total', true),
        named_struct('class_code', parent_code, 'is_total', false)))"""
    return (
        join_class_labels(facts, hierarchy, own_code="own", parent_code="up")
        .drop("class_code")
        .selectExpr("*", contributions_expr)
        .filter("class_code IS NOT NULL")
        .groupBy(*grain)
        .agg(
            F.expr("sum(IF(is_total, nvl(amount, 0), NULL)) AS total"),
            F.expr("sum(IF(is_total, 0, nvl(amount, 0))) AS children"),
        )
        .withColumn("diff", F.expr("total - children"))
        .filter("diff <> 0")
    )


def find_duplicate_cells(
    cells: DataFrame, key_cols: Sequence[str], together: Sequence[str] | None = None
) -> DataFrame:
    """Find duplicate cell keys and count their distinct time codes and values.

    Cells are shuffled once regardless of the number of duplicates, partitioned by the full key or
    by the subset given in ``together``. Sorting on 8-byte hashes identifies candidate duplicates.
    Only those are grouped by the full key, which also resolves hash collisions.
    """
    together = list(together or key_cols)
    projected = cells.select(*dict.fromkeys([*key_cols, "time_code", "value"]))
    repartitioned = repartition_by_keys(
        projected, together, estimate_num_partitions(cells)
    )
    hash_count = F.count("*").over(Window.partitionBy("key_hash", *together))
    candidates = repartitioned.withColumn("key_hash", F.xxhash64(*key_cols)).withColumn(
        "alike", hash_count
    )

    # Two distinct counts in one aggregation would expand the rows and add another shuffle.
    def is_first_occurrence(column: str) -> Column:
        previous = F.lag(column).over(
            Window.partitionBy("key_hash", *key_cols).orderBy(column)
        )
        return F.col(column).isNotNull() & ~previous.eqNullSafe(F.col(column))

    return (
        candidates.filter("alike > 1")
        .withColumns(
            {
                "new_time_code": is_first_occurrence("time_code"),
                "new_value": is_first_occurrence("value"),
            }
        )
        .groupBy(*key_cols)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if("new_time_code").alias("n_time_codes"),
            F.count_if("new_value").alias("n_values"),
        )
        .filter("n_rows > 1")
    )


def profile_cells(cells: DataFrame) -> DataFrame:
    """Profile each table using sketches, so only a few kilobytes per table are shuffled."""
    area_sketch = F.hll_sketch_agg("area_code", _SKETCH_LOG_BUCKETS)
    return (
        cells.withColumn("figure", parse_count())
        .groupBy("table_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.isnull("figure")).alias("n_unreadable"),
            F.hll_sketch_estimate(area_sketch).alias("approx_areas"),
            F.percentile_approx("figure", [0.5, 0.99], _QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        .selectExpr(
            "* EXCEPT (quantiles)", "quantiles[0] AS p50", "quantiles[1] AS p99"
        )
    )
