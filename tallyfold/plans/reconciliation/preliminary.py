"""Reconcile preliminary census counts between the prefecture and municipal series.

The municipal series includes preliminary counts only for municipalities it already contains, so it
omits the population of any municipality whose code is newer than the series' boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.census.rules import PRELIMINARY_RULES
from tallyfold.functions.areas import prefecture_prefix
from tallyfold.gates import ValidationResult
from tallyfold.operators.panel import PRELIMINARY, union_parts
from tallyfold.operators.reconcile import select_failures, reconcile
from tallyfold.plans.series.build import build_series

_SERIES_BY_SIDE = {
    "prefectures": "population_prefecture_series",
    "towns": "population_series_publish",
}


def preliminary_gate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> ValidationResult:
    """Build both population series and fail if their preliminary counts differ."""
    build_results = build_series(
        spark, data_dir, list(_SERIES_BY_SIDE.values()), out_dir
    )
    series_dfs = [
        build_results[name].rows.withColumn("family", F.lit(side))
        for side, name in _SERIES_BY_SIDE.items()
    ]
    facts = (
        union_parts(series_dfs)
        .filter(F.col("data_status") == PRELIMINARY)
        .withColumns({"pref_code": prefecture_prefix(), "amount": F.col("population")})
    )
    comparison = reconcile(facts, PRELIMINARY_RULES).drop("year")
    failure_counts = comparison.groupBy("rule").agg(
        F.expr("count_if(NOT ok) AS n_failed")
    )
    return ValidationResult(
        comparison,
        {"failing_keys": select_failures(comparison)},
        {"failures_per_rule": failure_counts},
    )


def reconcile_preliminary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the preliminary population missing from the municipal series, by prefecture and sex.

    :func:`preliminary_gate` (``check-preliminary``) also counts and lists the failing keys.
    """
    return preliminary_gate(spark, data_dir, out_dir).rows
