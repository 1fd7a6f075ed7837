"""Data quality checks for geography: area totals reconcile and every merger chain resolves."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.areas import is_municipal, is_nation
from tallyfold.operators.fold import with_base_code
from tallyfold.operators.mergers import EVENT_COLUMNS
from tallyfold.runtime.lookups import Lookup, measure


def conservation(
    totals: DataFrame,
    allowed_diffs: Mapping[int, int],
    scope: Sequence[str] = ("family",),
) -> DataFrame:
    """Reconcile the national ``amount`` against the sum of the leaf areas for each year.

    ``totals`` must contain only grand totals. A year passes if the difference exactly equals its
    entry in ``allowed_diffs`` (0 by default). A year with no leaf areas fails.
    """
    allowed_diff = F.lit(0)
    for year, diff in allowed_diffs.items():
        allowed_diff = F.when(F.col("year") == year, diff).otherwise(allowed_diff)
    return (
        totals.groupBy(*scope, "year")
        .agg(
            F.bool_or(is_nation()).alias("has_nation"),
            F.sum(F.when(is_nation(), F.col("amount"))).alias("national"),
            F.sum(F.when(is_municipal(), F.expr("nvl(amount, 0)"))).alias("atom_sum"),
        )
        .filter("has_nation")
        .drop("has_nation")
        .select(
            "*",
            F.expr("national - atom_sum diff"),
            allowed_diff.cast("long").alias("allowed_diff"),
        )
        .withColumn("ok", F.expr("diff <=> allowed_diff"))
        .withColumn("allowed", F.expr("ok AND allowed_diff <> 0"))
    )


def get_latest_counts(totals: DataFrame, base_year: int) -> DataFrame:
    """Return each municipality's latest year, name and population as of ``base_year``."""
    return (
        totals.filter(is_municipal() & (F.col("year") <= base_year))
        .groupBy("area_code", "year")
        .agg(F.min("area_name").alias("area_name"), F.sum("amount").alias("amount"))
        .groupBy("area_code")
        .agg(
            F.max_by("area_name", "year").alias("area_name"),
            F.max("year").alias("last_year"),
            F.max_by("amount", "year").alias("last_population"),
        )
    )


def orphans(totals: DataFrame, closure: Lookup, base_year: int) -> DataFrame:
    """Return municipalities whose merger chain ends at a code missing from the base year.

    Their history is not linked to a current municipality until an override completes the chain.
    """
    areas = measure(get_latest_counts(totals, base_year))
    active = areas.rows.filter(F.col("last_year") == base_year).selectExpr(
        "area_code AS base_code"
    )
    mapped = with_base_code(areas.rows, closure)
    unmatched = areas.narrowed(active).join_to(
        mapped, ["base_code"], "left_anti", ["area_code"]
    )
    return unmatched.select(*areas.rows.columns, "base_code")


def build_known_area_lookup(facts: DataFrame, base_year: int) -> Lookup:
    """Build a lookup of municipalities recorded up to ``base_year`` and their ``last_seen`` year."""
    municipal_facts = facts.filter(is_municipal() & (F.col("year") <= base_year))
    return measure(
        municipal_facts.groupBy("area_code").agg(F.max("year").alias("last_seen"))
    )


def find_dangling_events(events: DataFrame, known_areas: Lookup) -> DataFrame:
    """Return events whose successor is an unknown area with no event of its own (likely a typo)."""
    valid_codes = (
        known_areas.rows.select("area_code").union(events.select("old_code")).distinct()
    )
    successors = measure(valid_codes.toDF("successor_code"))
    dangling = successors.join_to(
        events, ["successor_code"], "left_anti", spread_by=["old_code"]
    )
    return dangling.select(*EVENT_COLUMNS)


def find_stale_events(
    events: DataFrame, known_areas: Lookup, full_closure: Lookup
) -> DataFrame:
    """Return events whose terminal area last appeared in a census before the event's year.

    ``full_closure`` must cover all dated events, regardless of year.
    """
    endpoints = full_closure.narrowed(
        full_closure.rows.withColumnRenamed("code", "successor_code")
    )
    resolved = endpoints.join_to(
        events, ["successor_code"], "left", ["old_code"]
    ).withColumn("terminal_code", F.coalesce("base_code", "successor_code"))
    terminals = known_areas.narrowed(
        known_areas.rows.withColumnRenamed("area_code", "terminal_code")
    )
    return (
        terminals.join_to(resolved, ["terminal_code"], "inner", ["old_code"])
        .filter("last_seen < year")
        .select(*EVENT_COLUMNS, "terminal_code", "last_seen")
    )
