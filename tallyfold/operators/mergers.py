"""Map each dissolved area to its successor code as of a given year, using dated merger events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.operators.chains import resolve_chains
from tallyfold.runtime.lookups import Lookup

EVENT_COLUMNS = ("old_code", "successor_code", "year", "kind")

# A base year late enough for every dated event to apply.
MAX_YEAR = 32767


def apply_overrides(parsed_events: DataFrame, overrides: DataFrame) -> DataFrame:
    """Replace all parsed events for an old code with its manual overrides, if it has any.

    An override without a successor only removes events. ``origin`` records each event's source.
    """
    retained_events = parsed_events.join(overrides, "old_code", "left_anti")
    return (
        retained_events.selectExpr(*EVENT_COLUMNS, "'parsed' AS origin")
        .unionByName(overrides.selectExpr(*EVENT_COLUMNS, "'override' AS origin"))
        .filter("old_code IS NOT NULL AND successor_code <> ''")
        .distinct()
    )


def resolve_merger_chains(
    events: DataFrame, base_years: Sequence[int], scope: Sequence[str] = ()
) -> Lookup:
    """Resolve merger chains as of each base year, processing all years in the same passes.

    Each code takes the successor from its latest event, with ties broken by the greatest code. A
    self-loop ends the chain, and undated events are ignored. The output has ``base_year`` and the
    columns of :func:`~tallyfold.operators.chains.resolve_chains`. Events that differ in the
    ``scope`` columns belong to separate graphs.
    """
    successor_map_args = ", ".join(
        f"{year}S, max(IF(year <= {year}, struct(year, successor_code), NULL)).successor_code"
        for year in sorted(set(base_years))
    )
    edges = (
        events.groupBy(*scope, "old_code")
        .agg(F.expr(f"map({successor_map_args}) AS by_year"))
        .selectExpr(*scope, "old_code", "explode(by_year) AS (base_year, latest)")
        .filter("latest IS NOT NULL")
        .selectExpr(
            *scope,
            "base_year",
            "old_code AS code",
            "nullif(latest, old_code) successor",
        )
    )
    return resolve_chains(edges, [*scope, "base_year"])


def select_closure(chains: Lookup, base_year: int) -> Lookup:
    """Select ``code`` and ``base_code`` for one base year from :func:`resolve_merger_chains`."""
    base_year_chains = chains.rows.filter(F.col("base_year") == base_year)
    return chains.narrowed(base_year_chains.select("code", "base_code"))


def build_merger_closure(events: DataFrame, base_year: int) -> Lookup:
    """Map every ``code`` with an event in or before ``base_year`` to its ``base_code``."""
    return select_closure(resolve_merger_chains(events, [base_year]), base_year)


def find_cycles(events: DataFrame) -> DataFrame:
    """Return the codes whose chain reaches a cycle, with that cycle and the distance to it."""
    return (
        resolve_merger_chains(events, [MAX_YEAR])
        .rows.filter("cycle_code IS NOT NULL")
        .selectExpr(
            "code",
            "cycle_code",
            "CAST(cycle_length AS INT) AS cycle_length",
            "CAST(steps AS INT) AS steps_to_cycle",
        )
    )
