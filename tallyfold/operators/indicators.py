"""Compute rates, shares, indices and rankings.

Input facts have an ``amount``, a ``class_code`` and the other common codes, and may contain several
rows per key (batches, merged areas). Every indicator aggregates those first, so its window
partitions contain only one area's classes or years, regardless of input size. ``group_cols`` sets
the reporting grain: area and year by default, or for example year alone to combine a set of areas.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.census import classes
from tallyfold.functions.codes import recode
from tallyfold.functions.ratios import percent, ratio

AREA_YEAR_KEY = ("area_code", "year")

# Chart labels for "growth" and "decline".
GROWTH = "増加"
DECLINE = "減少"


def build_class_filter(*codes: str) -> str:
    """Build a SQL predicate that matches the given class codes."""
    return f"class_code IN ({', '.join(map(repr, codes))})"


def pivot_by_conditions(
    facts: DataFrame, group_cols: Sequence[str], **conditions: str
) -> DataFrame:
    """Sum ``amount`` into one column per named SQL condition; null if no rows match."""
    agg_exprs = [
        f"sum(IF({cond}, amount, NULL)) AS {name}" for name, cond in conditions.items()
    ]
    return facts.groupBy(*group_cols).agg(*map(F.expr, agg_exprs))


def totals(facts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Sum ``amount`` for each group."""
    return pivot_by_conditions(facts, group_cols, amount="true")


def pivot_classes(
    facts: DataFrame,
    columns: Mapping[str, str],
    group_cols: Sequence[str] = AREA_YEAR_KEY,
) -> DataFrame:
    """Pivot the selected classes into columns, given as ``{column: class code}``."""
    return pivot_by_conditions(
        facts,
        group_cols,
        **{name: build_class_filter(code) for name, code in columns.items()},
    )


def compute_aging_rate(
    age_classes: DataFrame, group_cols: Sequence[str] = AREA_YEAR_KEY
) -> DataFrame:
    """Compute the population aged 65 and over as a percentage of those with a known age."""
    return pivot_by_conditions(
        age_classes,
        group_cols,
        elderly=build_class_filter(classes.ELDERLY),
        known_age=build_class_filter(*classes.KNOWN_AGES),
    ).withColumn("aging_pct", percent("elderly", "known_age"))


def compute_daytime_ratio(
    daynight: DataFrame, group_cols: Sequence[str] = AREA_YEAR_KEY
) -> DataFrame:
    """Compute the daytime population per 100 residents."""
    return pivot_by_conditions(
        daynight,
        group_cols,
        residents=build_class_filter(classes.RESIDENT),
        daytime=build_class_filter(classes.DAYTIME),
    ).withColumn("ratio", percent("daytime", "residents"))


def compute_unemployment_rate(
    labor: DataFrame, group_cols: Sequence[str] = AREA_YEAR_KEY
) -> DataFrame:
    """Compute the unemployed as a percentage of the labour force."""
    return pivot_by_conditions(
        labor,
        group_cols,
        unemployed=build_class_filter(classes.UNEMPLOYED),
        labor_force=build_class_filter(classes.LABOR_FORCE),
    ).withColumn("unemployment_pct", percent("unemployed", "labor_force", digits=2))


def compute_participation_rate(
    labor: DataFrame, group_cols: Sequence[str] = AREA_YEAR_KEY
) -> DataFrame:
    """Compute the labour force as a percentage of those with a known status, overall and by sex."""
    statuses = {"active": classes.LABOR_FORCE, "inactive": classes.INACTIVE}
    conditions = {
        f"{sex}_{status}": f"sex_code = '{sex_code}' AND {build_class_filter(code)}"
        for sex, sex_code in classes.SEXES.items()
        for status, code in statuses.items()
    }
    rates = [
        percent(f"{sex}_active", f"{sex}_active + {sex}_inactive").alias(f"{sex}_pct")
        for sex in classes.SEXES
    ]
    return pivot_by_conditions(labor, group_cols, **conditions).select(
        *group_cols, *rates
    )


def compute_average_household_size(
    households: DataFrame, group_cols: Sequence[str] = AREA_YEAR_KEY
) -> DataFrame:
    """Compute members per household. Years without a member count are retained."""
    return (
        households.groupBy(*group_cols)
        .agg(
            F.sum("amount").alias("households"),
            F.sum("members").alias("household_members"),
        )
        .withColumn("avg_members", ratio("household_members", "households", digits=2))
    )


def compute_change_between(
    facts: DataFrame, group_cols: Sequence[str], start_year: int, end_year: int
) -> DataFrame:
    """Compute the ``earlier`` and ``later`` totals and their change for series with both years.

    ``trend`` is derived from the rounded percentage so that it agrees with the displayed value.
    """
    change_pct = F.col("change_pct")
    return (
        facts.filter(F.col("year").isin(start_year, end_year))
        .groupBy(*group_cols)
        .agg(
            F.expr(f"sum(IF(year = {start_year}, amount, NULL)) AS earlier"),
            F.expr(f"sum(IF(year = {end_year}, amount, NULL)) AS later"),
            F.expr(
                f"bool_or(year = {start_year}) AND bool_or(year = {end_year}) AS has_both"
            ),
        )
        .filter("has_both")
        .drop("has_both")
        .withColumn("change_pct", percent("later - earlier", "earlier"))
        .withColumn(
            "trend", F.when(change_pct >= 0, GROWTH).when(change_pct < 0, DECLINE)
        )
    )


def rebase(
    series: DataFrame,
    group_cols: Sequence[str],
    indices: Mapping[str, str],
    year: int | None = None,
) -> DataFrame:
    """Add indices, given as ``{index: measure}``, set to 100 in ``year`` (default: the first year).

    ``series`` has one row per ``group_cols`` and year. ``index_year`` records the year used; series
    with no row for that year are dropped.
    """
    window = Window.partitionBy(*group_cols)
    index_year = (
        F.min("year").over(window) if year is None else F.lit(year).cast("smallint")
    )
    is_index_year = F.col("year") == F.col("index_year")
    base_values = F.max(F.when(is_index_year, F.struct(*indices.values()))).over(window)
    return (
        series.withColumn("index_year", index_year)
        .withColumn("base", base_values)
        .filter("base IS NOT NULL")
        .withColumns(
            {index: percent(name, f"base.{name}") for index, name in indices.items()}
        )
        .drop("base")
    )


def collect_history(facts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Collect each series into one row with ``years`` and ``amounts`` arrays sorted by year."""
    points = F.array_sort(F.collect_list(F.struct("year", "amount")))
    return (
        totals(facts, [*group_cols, "year"])
        .groupBy(*group_cols)
        .agg(points.alias("points"))
        .selectExpr(*group_cols, "points.year AS years", "points.amount AS amounts")
    )


def compute_class_shares(
    facts: DataFrame, group_cols: Sequence[str], total_code: str = classes.TOTAL
) -> DataFrame:
    """Compute each class's ``share_pct`` of the published total, which may differ from their sum.

    ``has_total`` indicates whether the group has a total row.
    """
    window = Window.partitionBy(*group_cols)
    is_total = F.col("class_code") == total_code
    return (
        totals(facts, [*group_cols, "class_code"])
        .withColumn("whole", F.max(F.when(is_total, F.col("amount"))).over(window))
        .withColumn("has_total", F.bool_or(is_total).over(window))
        .filter(~is_total)
        .withColumn("share_pct", percent("amount", "whole"))
        .drop("whole")
    )


def compute_group_shares(
    facts: DataFrame,
    class_groups: Mapping[str, str],
    group_cols: Sequence[str] = AREA_YEAR_KEY,
    total_code: str = classes.TOTAL,
) -> DataFrame:
    """Merge classes by ``{class code: group}``, then apply :func:`compute_class_shares`.

    The group name replaces ``class_code``. Unmapped classes and series without a total row are
    dropped.
    """
    code_mapping = {**class_groups, total_code: total_code}
    recoded = facts.filter(build_class_filter(*code_mapping)).withColumn(
        "class_code", recode("class_code", code_mapping)
    )
    return (
        compute_class_shares(recoded, group_cols, total_code)
        .filter("has_total")
        .drop("has_total")
    )


def rank_classes(
    facts: DataFrame, group_cols: Sequence[str], total_code: str = classes.TOTAL
) -> DataFrame:
    """Rank each group's classes by descending amount, excluding the total."""
    window = Window.partitionBy(*group_cols).orderBy(
        F.desc_nulls_last("amount"), "class_code"
    )
    class_sums = totals(
        facts.filter(F.col("class_code") != total_code), [*group_cols, "class_code"]
    )
    return class_sums.withColumn("class_rank", F.row_number().over(window))


def build_population_pyramid(
    age_bands: DataFrame, group_cols: Sequence[str] = AREA_YEAR_KEY
) -> DataFrame:
    """Aggregate age bands by sex, negating male counts and numbering the bands oldest first.

    ``age_bands`` must have ``from_age`` and an ``age_class`` label. Rows without an age are dropped.
    """
    is_sex_specific = F.col("sex_code").isin(classes.MALE, classes.FEMALE)
    window = Window.partitionBy(*group_cols, "sex_code").orderBy(F.desc("from_age"))
    return (
        age_bands.filter(is_sex_specific & F.col("from_age").isNotNull())
        .groupBy(*group_cols, "sex_code", "from_age", "age_class")
        .agg(
            F.expr(
                f"sum(IF(sex_code = '{classes.MALE}', -amount, amount)) AS signed_population"
            )
        )
        .withColumn("band_order", F.row_number().over(window))
    )
