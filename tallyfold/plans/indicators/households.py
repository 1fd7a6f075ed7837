"""Household size, growth and composition indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.census import classes
from tallyfold.census.geography import BASE_YEAR
from tallyfold.operators import indicators
from tallyfold.operators.fold import remap_to_base_code
from tallyfold.plans.geography.areas import load_base_code_lookup
from tallyfold.plans.indicators.inputs import both_sexes
from tallyfold.sources.tables import ALL_FACTS, TableReader

# The first census that counted households by municipality.
FIRST_HOUSEHOLD_YEAR = 1985


def _read_private_households(spark: SparkSession, data_dir: str) -> DataFrame:
    households = TableReader(spark, data_dir).facts("households")
    return households.filter(F.col("class_code") == classes.PRIVATE_HOUSEHOLDS)


def household_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average private household size per area and year."""
    return indicators.compute_average_household_size(
        _read_private_households(spark, data_dir)
    )


def first_year_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebase private household and member counts to 100 in each area's first year."""
    grouped = _read_private_households(spark, data_dir).groupBy(
        *indicators.AREA_YEAR_KEY
    )
    index_cols = {"households_index": "amount", "members_index": "members"}
    return indicators.rebase(
        grouped.agg(*ALL_FACTS.sums()), ["area_code"], index_cols
    ).selectExpr("area_code", "year", "index_year AS first_year", *index_cols)


def base_year_index(
    spark: SparkSession,
    data_dir: str,
    from_year: int = FIRST_HOUSEHOLD_YEAR,
    base_year: int = BASE_YEAR,
) -> DataFrame:
    """Compute population and private household growth indices, rebased to 100 in ``from_year``."""
    facts = both_sexes(spark, data_dir, "population")
    facts = facts.unionByName(_read_private_households(spark, data_dir))
    remapped = remap_to_base_code(
        facts.filter(F.col("year").between(from_year, base_year)),
        load_base_code_lookup(spark, data_dir, base_year),
    )
    series = indicators.totals(remapped, ["area_code", "family", "year"])
    index_cols = {"index_value": "amount"}
    return indicators.rebase(
        series, ["area_code", "family"], index_cols, from_year
    ).selectExpr("area_code", "family AS series", "year", "amount", *index_cols)


def family_group_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute households in seven family type groups as percentages of the published total."""
    family_types = TableReader(spark, data_dir).facts("family_type")
    return indicators.compute_group_shares(
        family_types, classes.FAMILY_GROUPS
    ).selectExpr(
        "area_code",
        "year",
        "class_code AS family_group",
        "amount AS households",
        "share_pct",
    )
