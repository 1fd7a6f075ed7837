"""Roll up municipalities to prefectures and regions.

Use leaf areas before mergers are applied: a few mergers cross a prefecture border, so applying them
first would shift population between prefectures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.errors import require_choice
from tallyfold.facts import FactSpec
from tallyfold.functions.areas import prefecture_code, prefecture_prefix
from tallyfold.gates import ValidationResult
from tallyfold.runtime.workspace import checkpoint

ROLLUP_LEVELS = ("prefecture", "region")


def roll_up(
    leaves: DataFrame, labels: DataFrame, spec: FactSpec, level: str
) -> ValidationResult:
    """Aggregate leaf areas to the ``prefecture`` or ``region`` level.

    A code prefix that matches no prefecture produces no row and fails validation, because its
    population is missing from the totals. The facts are read once for both the output and the check.
    """
    require_choice(level, ROLLUP_LEVELS, "rollup level")
    totals = checkpoint(
        leaves.withColumn("area_code", prefecture_code())
        .groupBy(spec.grain)
        .agg(*spec.sums())
    )
    targets = _build_target_mapping(labels, level)
    rolled_up = totals.join(targets, "area_code").select(
        "target.*", *spec.cell_key, *spec.measures
    )
    if level == "region":
        rolled_up = rolled_up.groupBy(*spec.grain, "area_name", "area_level").agg(
            *spec.sums()
        )
    unmatched = totals.join(targets, "area_code", "left_anti")
    return ValidationResult(
        rolled_up.select(*spec.columns, F.lit(True).alias("is_current")),
        {
            "unknown_prefixes": unmatched.select(
                prefecture_prefix().alias("prefix")
            ).distinct()
        },
    )


def _build_target_mapping(labels: DataFrame, level: str) -> DataFrame:
    """Map each prefecture's ``area_code`` to the ``target`` area it rolls up to."""
    target = "named_struct('area_code', code, 'area_name', label, 'area_level', level) AS target"
    prefectures = labels.filter("scheme = 'prefecture'")
    if level == "prefecture":
        return prefectures.selectExpr("code AS area_code", target)
    regions = labels.filter("scheme = 'region'").selectExpr(
        "code AS parent_code", target
    )
    return prefectures.join(regions, "parent_code").selectExpr(
        "code AS area_code", "target"
    )
