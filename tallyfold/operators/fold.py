"""Harmonise facts from different years to the area boundaries of a single base year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.facts import (
    AREA_ATTRIBUTES,
    AREA_GROUP_KEYS,
    FactSpec,
    min_area_attributes,
)
from tallyfold.functions.areas import is_current, is_municipal
from tallyfold.runtime.lookups import Lookup, measure
from tallyfold.runtime.partitions import repartition_by_keys
from tallyfold.runtime.workspace import checkpoint


def with_base_code(facts: DataFrame, closure: Lookup) -> DataFrame:
    """Add ``base_code``. Unmerged areas, prefectures and the nation map to their own code."""
    mapping = closure.rows.filter(is_municipal("code")).selectExpr(
        "code AS area_code", "base_code"
    )
    joined = closure.narrowed(mapping).join_to(
        facts, ["area_code"], "left", AREA_GROUP_KEYS
    )
    return joined.withColumn("base_code", F.coalesce("base_code", "area_code"))


def remap_to_base_code(facts: DataFrame, closure: Lookup) -> DataFrame:
    """Replace each row's ``area_code`` with its base code, without aggregating."""
    remapped = with_base_code(facts, closure).drop("area_code")
    return remapped.withColumnRenamed("base_code", "area_code")


def get_areas_in_year(facts: DataFrame, spec: FactSpec, year: int) -> DataFrame:
    """Return the name and level of every area that has rows in ``year``."""
    return (
        facts.filter(F.col("year") == year)
        .groupBy(spec.area_key)
        .agg(*min_area_attributes())
    )


def fold(
    facts: DataFrame,
    closure: Lookup,
    spec: FactSpec,
    base_year: int,
    partitions: int | None = None,
) -> DataFrame:
    """Aggregate leaf areas by base code, giving each municipality one time series across mergers.

    Totals across areas are preserved. Names and levels come from the base year. A target missing
    from that year is kept with a null name and level, so its population is not lost.

    Most groups contain a single row, so on large inputs partial aggregation only wastes memory.
    Setting ``partitions`` repartitions by municipality first, and the name join reuses that shuffle.
    Memory per municipality depends only on its own series, however many areas it has absorbed.
    """
    remapped = remap_to_base_code(facts, closure)
    names = get_areas_in_year(facts, spec, base_year)
    if partitions:
        remapped = repartition_by_keys(remapped, spec.area_key, partitions)
        # Aggregating names requires a sort, so deduplicate each area's rows first.
        areas = facts.select(*spec.area_key, *AREA_ATTRIBUTES, "year").distinct()
        names = get_areas_in_year(areas, spec, base_year).hint("shuffle_hash")
    return (
        remapped.groupBy(spec.grain)
        .agg(*spec.sums())
        .join(names, spec.area_key, "left")
        .select(*spec.columns, is_current().alias("is_current"))
    )


def crosswalk(
    facts: DataFrame,
    closure: Lookup,
    spec: FactSpec,
    base_year: int,
    named_by: DataFrame | None = None,
) -> DataFrame:
    """Add ``base_code`` and ``base_name`` to every row, keeping its original boundaries.

    Names come from the base-year rows of ``named_by`` if given, otherwise of ``facts``. The facts
    are shuffled at most once: if neither the mergers nor the names can be broadcast, both are
    joined to the distinct areas first.
    """
    names = get_areas_in_year(
        facts if named_by is None else named_by, spec, base_year
    ).selectExpr(*spec.scope, "area_code AS base_code", "area_name AS base_name")
    name_lookup = measure(names)

    def add_base_columns(df: DataFrame) -> DataFrame:
        join_keys = [*spec.scope, "base_code"]
        spread_by = ["area_code", *AREA_GROUP_KEYS]
        return name_lookup.join_to(
            with_base_code(df, closure), join_keys, "left", spread_by
        )

    if closure.fits_broadcast or name_lookup.fits_broadcast:
        enriched = add_base_columns(facts)
    else:
        area_key = F.struct(*spec.area_key).alias("area_key")
        areas = add_base_columns(checkpoint(facts.select(spec.area_key).distinct()))
        area_lookup = measure(areas.select(area_key, "base_code", "base_name"))
        enriched = area_lookup.join_to(
            facts.select("*", area_key), ["area_key"], "left", AREA_GROUP_KEYS
        )
    return enriched.select(*facts.columns, "base_code", "base_name")
