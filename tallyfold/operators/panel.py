"""Combine multiple editions into a single panel of areas and years."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.errors import InvalidInput, require_choice
from tallyfold.facts import AREA_GROUP_KEYS, FactSpec, min_area_attributes
from tallyfold.functions.areas import is_nation
from tallyfold.gates import ValidationResult
from tallyfold.runtime.lookups import measure
from tallyfold.runtime.workspace import checkpoint

CONFIRMED = "confirmed"
PRELIMINARY = "preliminary"


def find_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their row count as ``n_rows``."""
    return df.groupBy(*key_cols).agg(F.count("*").alias("n_rows")).filter("n_rows > 1")


def require_unique(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return ``df``, raising on duplicate keys to prevent double counting."""
    return ValidationResult(
        df, {"overlapping keys": find_duplicate_keys(df, key_cols)}
    ).require()


def union_parts(
    parts: Sequence[DataFrame], key_cols: Sequence[str] | None = None
) -> DataFrame:
    """Union DataFrames for different years or areas. With ``key_cols``, raise on duplicate keys."""
    column_sets = {frozenset(part.columns) for part in parts}
    if len(column_sets) != 1:
        raise InvalidInput(
            f"expected parts with equal columns, got {[p.columns for p in parts]}"
        )
    combined = reduce(DataFrame.unionByName, parts)
    return require_unique(combined, key_cols) if key_cols else combined


def append_preliminary(
    confirmed: DataFrame, preliminary: DataFrame, key_cols: Sequence[str] | None = None
) -> DataFrame:
    """Append preliminary counts to a confirmed view, and tag both with ``data_status``.

    A preliminary table mixes all area levels, so it is filtered to the areas already in the view
    to preserve the view's level. Existing rows are never overwritten: with ``key_cols``, a key that
    is already confirmed raises an error.
    """
    confirmed = checkpoint(confirmed)
    matched = preliminary.join(
        confirmed.select("area_code").distinct(), "area_code", "left_semi"
    )
    parts = {CONFIRMED: confirmed, PRELIMINARY: matched}
    return union_parts(
        [df.withColumn("data_status", F.lit(status)) for status, df in parts.items()],
        key_cols,
    )


def select_scope(facts: DataFrame, scope: str) -> DataFrame:
    """Filter a long series to the given scope: ``national``, ``prefecture`` or ``all``."""
    conditions = {
        "national": is_nation(),
        "prefecture": ~is_nation(),
        "all": F.lit(True),
    }
    require_choice(scope, conditions, "scope")
    return facts.filter(conditions[scope])


def balance_panel(facts: DataFrame, spec: FactSpec) -> DataFrame:
    """Filter facts to the areas present in every year of their scope, leaving rows unchanged."""
    area_years = facts.select(*spec.area_key, "year").distinct()
    areas = measure(
        area_years.groupBy(spec.area_key).agg(F.collect_list("year").alias("years"))
    )
    scope_year_counts = (
        areas.rows.select(*spec.scope, F.explode("years").alias("year"))
        .groupBy(*spec.scope)
        .agg(F.size(F.collect_set("year")).alias("n_years"))
    )
    complete_areas = (
        areas.rows.withColumn("n_years", F.size("years"))
        .join(scope_year_counts, [*spec.scope, "n_years"], "left_semi")
        .select(spec.area_key)
    )
    balanced = areas.narrowed(complete_areas).join_to(
        facts, spec.area_key, "left_semi", AREA_GROUP_KEYS
    )
    return balanced.select(facts.columns)


def complete_grid(facts: DataFrame, spec: FactSpec) -> DataFrame:
    """Densify facts so every area has a row for each year and category combination in its scope.

    Added rows have ``observed`` set to false. Their measures, name and level are null, because
    values are not filled from other years.
    """
    aggregated = facts.groupBy(spec.grain).agg(*min_area_attributes(), *spec.sums())
    observed = measure(aggregated.withColumn("observed", F.lit(True)))
    dimension_values = observed.rows.groupBy(*spec.scope).agg(
        F.collect_set("year").alias("years"),
        F.collect_set(F.struct(*spec.categories)).alias("categories"),
    )
    grid = (
        observed.rows.select(spec.area_key)
        .distinct()
        .join(dimension_values, list(spec.scope) or None, "left")
        .select(*spec.area_key, "categories", F.explode("years").alias("year"))
        .select(*spec.area_key, "year", F.inline("categories"))
    )
    return (
        observed.join_to(grid, spec.grain, "left")
        .select(*spec.columns, "observed")
        .fillna({"observed": False})
    )
