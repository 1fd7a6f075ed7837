"""Report the impact of manual overrides on municipality histories, for pre-release review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.operators.mergers import apply_overrides, resolve_merger_chains
from tallyfold.runtime.lookups import Lookup

_ENDPOINT_COLUMNS = ("base_before", "base_after", "override_code")
_EFFECT_SQL = """CASE WHEN alive_before AND alive_after THEN 'moved'
                  WHEN alive_after THEN 'resolved'
                  WHEN alive_before THEN 'orphaned'
                  ELSE 'still_orphan' END AS effect"""


def resolve_chain_endpoints(
    parsed: DataFrame, overrides: DataFrame, base_year: int
) -> DataFrame:
    """Resolve the chain endpoint of each ``area_code`` in three graphs, traversed together.

    ``base_before`` uses the parsed events and ``base_after`` the corrected ones. The third graph
    contains only the events common to both. Its chains stop at the first overridden code, where the
    other two diverge, which gives ``override_code`` without storing full paths.
    An endpoint is null if the code has no event in that graph.
    """
    graphs_sql = "IF(origin = 'parsed', array('base_after', 'override_code'), array('base_after'))"
    corrected = apply_overrides(parsed, overrides).withColumn(
        "graph", F.explode(F.expr(graphs_sql))
    )
    baseline = apply_overrides(parsed, overrides.limit(0)).selectExpr(
        "*", "'base_before' graph"
    )
    chains = resolve_merger_chains(
        corrected.unionByName(baseline), [base_year], ["graph"]
    )
    by_code = chains.rows.withColumnRenamed("code", "area_code").groupBy("area_code")
    return by_code.agg(
        *[
            F.expr(f"min(IF(graph = '{c}', base_code, NULL)) AS {c}")
            for c in _ENDPOINT_COLUMNS
        ]
    )


def join_chain_endpoints(
    areas: Lookup, endpoints: DataFrame, base_year: int
) -> DataFrame:
    """Join areas to their chain endpoints and flag whether each base code exists in ``base_year``.

    ``areas`` holds the result of :func:`~tallyfold.operators.area_audit.get_latest_counts`, and
    ``endpoints`` is the result of :func:`resolve_chain_endpoints`.
    """
    joined = areas.rows.join(endpoints, "area_code", "left")
    joined = joined.withColumns(
        {c: F.coalesce(c, "area_code") for c in _ENDPOINT_COLUMNS}
    )
    active_areas = areas.rows.filter(F.col("last_year") == base_year)
    for suffix in ("before", "after"):
        flags = active_areas.selectExpr(
            f"area_code AS base_{suffix}", f"true AS alive_{suffix}"
        )
        joined = areas.narrowed(flags).join_to(
            joined, [f"base_{suffix}"], "left", ["area_code"]
        )
    return joined.fillna(False, ["alive_before", "alive_after"])


def find_remapped_areas(area_endpoints: DataFrame) -> DataFrame:
    """Return areas whose base code is changed by the overrides, with the resulting ``effect``."""
    return area_endpoints.filter("base_before <> base_after").selectExpr(
        *("area_code", "base_before", "base_after", _EFFECT_SQL),
        *("override_code", "last_year", "last_population"),
    )


def count_orphans(area_endpoints: DataFrame) -> DataFrame:
    """Count areas that do not resolve to a current municipality, before and after the overrides."""
    return area_endpoints.selectExpr(
        "count_if(NOT alive_before) AS orphans_before",
        "count_if(NOT alive_after) AS orphans_after",
    )


def idle_corrections(overrides: DataFrame, remapped_areas: DataFrame) -> DataFrame:
    """Return each overridden ``old_code`` at which no remapped area's chain first diverges.

    ``remapped_areas`` is the result of :func:`find_remapped_areas`.
    """
    overridden_codes = overrides.select("old_code").dropna()
    return overridden_codes.subtract(remapped_areas.select("override_code").distinct())
