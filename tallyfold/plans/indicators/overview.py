"""Views spanning fact families: area rankings, municipality profiles and filter options."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.census import classes
from tallyfold.census.geography import BASE_YEAR, FIRST_MUNICIPAL_YEAR
from tallyfold.functions.areas import area_tier, is_nation
from tallyfold.functions.ratios import percent, ratio
from tallyfold.operators.indicators import compute_class_shares, build_class_filter
from tallyfold.operators.ranking import add_row_number, rank_descending
from tallyfold.plans.indicators.inputs import both_sexes, towns
from tallyfold.sources.tables import TableReader


def share_ranking(
    spark: SparkSession, data_dir: str, year: int = BASE_YEAR
) -> DataFrame:
    """Rank prefectures and municipalities separately by industry, occupation and family type share."""
    facts = both_sexes(spark, data_dir, "industry", "occupation_major12", "family_type")
    shares = (
        compute_class_shares(
            facts.filter((F.col("year") == year) & ~is_nation()),
            ["family", "area_code"],
        )
        .filter("share_pct IS NOT NULL")
        .select(
            "family", "class_code", area_tier().alias("tier"), "area_code", "share_pct"
        )
    )
    return rank_descending(
        shares, ["family", "class_code", "tier"], "share_pct", "area_rank"
    )


def municipality_profile(
    spark: SparkSession,
    data_dir: str,
    from_year: int = FIRST_MUNICIPAL_YEAR,
    base_year: int = BASE_YEAR,
) -> DataFrame:
    """Compute growth, ageing, commuting and household metrics per municipality in one aggregation."""

    def build_sum_expr(
        family: str, *codes: str, year: int = base_year, measure: str = "amount"
    ) -> str:
        predicate = f"family = '{family}' AND year = {year} AND {build_class_filter(*codes) if codes else True}"
        return f"sum(IF({predicate}, {measure}, NULL))"

    agg_exprs = {
        "exists_now": f"bool_or(family = 'population' AND year = {base_year})",
        "population": build_sum_expr("population"),
        "earlier": build_sum_expr("population", year=from_year),
        "elderly": build_sum_expr("age3class", classes.ELDERLY),
        "known_age": build_sum_expr("age3class", *classes.KNOWN_AGES),
        "daytime": build_sum_expr("daynight", classes.DAYTIME),
        "residents": build_sum_expr("daynight", classes.RESIDENT),
        "private_members": build_sum_expr(
            "households", classes.PRIVATE_HOUSEHOLDS, measure="members"
        ),
        "private": build_sum_expr("households", classes.PRIVATE_HOUSEHOLDS),
        "single": build_sum_expr("family_type", classes.ONE_PERSON),
        "all_types": build_sum_expr("family_type", classes.TOTAL),
    }
    families = ("population", "age3class", "daynight", "households", "family_type")
    return (
        towns(spark, data_dir, base_year, *families)
        .filter(F.col("year").isin(from_year, base_year))
        .groupBy("area_code")
        .agg(*[F.expr(f"{agg_expr} AS {name}") for name, agg_expr in agg_exprs.items()])
        .filter("exists_now")
        .select(
            "area_code",
            "population",
            percent("population", "earlier").alias("population_index"),
            percent("elderly", "known_age").alias("aging_pct"),
            percent("daytime", "residents").alias("daynight_ratio"),
            ratio("private_members", "private", digits=2).alias("avg_members"),
            percent("single", "all_types").alias("single_pct"),
        )
    )


def dimension_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct areas, years and classes per family and tier as ordered filter options."""
    unpivot_expr = (
        "stack(3, 'area', area_code, 'year', string(year), 'class', class_code)"
    )
    distinct_values = (
        TableReader(spark, data_dir)
        .facts()
        .select(
            "family",
            area_tier().alias("tier"),
            F.expr(f"{unpivot_expr} AS (dimension, code)"),
        )
        .distinct()
    )
    return add_row_number(
        distinct_values, ["family", "tier", "dimension"], ["code"], "list_order"
    )
