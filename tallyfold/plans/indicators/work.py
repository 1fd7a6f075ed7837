"""Labour force, industry and occupation indicators."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tallyfold.census import classes
from tallyfold.operators import indicators
from tallyfold.operators.labels import join_class_labels
from tallyfold.plans.indicators.inputs import both_sexes
from tallyfold.sources.tables import TableReader

WORKER_FAMILIES = ("industry", "occupation_major12", "occupation_major10")

_FAMILY_AREA_YEAR_KEY = ("family", *indicators.AREA_YEAR_KEY)


def participation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the labour force participation rate per area and year, overall and by sex."""
    return indicators.compute_participation_rate(
        TableReader(spark, data_dir).facts("labor_force")
    )


def unemployment_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unemployment as a percentage of the labour force per area and year."""
    return indicators.compute_unemployment_rate(
        both_sexes(spark, data_dir, "labor_force")
    )


def industry_pivot(
    spark: SparkSession,
    data_dir: str,
    columns: Mapping[str, str] = classes.FEATURED_INDUSTRIES,
) -> DataFrame:
    """Pivot worker counts per area and year into one column for each selected industry."""
    return indicators.pivot_classes(both_sexes(spark, data_dir, "industry"), columns)


def category_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank industries and occupations by worker count within each area and year."""
    workers = both_sexes(spark, data_dir, *WORKER_FAMILIES)
    ranked = indicators.rank_classes(workers, _FAMILY_AREA_YEAR_KEY)
    labels = TableReader(spark, data_dir).lookup("code_labels")
    return join_class_labels(ranked, labels, label="label").selectExpr(
        *_FAMILY_AREA_YEAR_KEY, "class_code", "label", "amount AS workers", "class_rank"
    )


def area_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each industry's and occupation's percentage of the area's published total."""
    workers = both_sexes(spark, data_dir, *WORKER_FAMILIES)
    return indicators.compute_class_shares(workers, _FAMILY_AREA_YEAR_KEY).selectExpr(
        *_FAMILY_AREA_YEAR_KEY, "class_code", "amount AS workers", "share_pct"
    )
