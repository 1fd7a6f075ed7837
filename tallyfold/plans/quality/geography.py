"""Jobs that validate the geography data and suggest corrections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.census import pins
from tallyfold.census.families import FAMILIES, is_grand_total
from tallyfold.census.geography import BASE_YEAR
from tallyfold.errors import require_choice
from tallyfold.facts import min_area_attributes
from tallyfold.functions.areas import is_municipal
from tallyfold.functions.codes import matches
from tallyfold.gates import ValidationResult
from tallyfold.operators import area_audit, mergers
from tallyfold.operators.fold import remap_to_base_code
from tallyfold.operators.indicators import AREA_YEAR_KEY, totals
from tallyfold.operators.panel import union_parts
from tallyfold.operators.ranking import add_row_number
from tallyfold.operators.suggestions import suggest_successors
from tallyfold.plans.geography.areas import load_base_code_lookup, effective_events
from tallyfold.runtime.concurrency import run_concurrently
from tallyfold.runtime.workspace import checkpoint
from tallyfold.sources.tables import ALL_FACTS, TableReader

# The families that cover every municipality and also have national rows.
CONSERVED_FAMILIES = ("population", "age3class", "daynight")


def _read_facts_through_year(
    spark: SparkSession, data_dir: str, max_year: int, *families: str
) -> DataFrame:
    for family in families:
        require_choice(family, FAMILIES, "dataset")
    return (
        TableReader(spark, data_dir).facts(*families).filter(F.col("year") <= max_year)
    )


def _is_total_row(family: str) -> Column:
    return matches(FAMILIES[family].totals)


def national_conservation(
    spark: SparkSession,
    data_dir: str,
    families: Sequence[str] = CONSERVED_FAMILIES,
    base_year: int = BASE_YEAR,
) -> DataFrame:
    """Check that leaf areas sum to the national total each year, allowing for pinned differences."""
    facts = _read_facts_through_year(spark, data_dir, base_year, *families).filter(
        is_grand_total(*families)
    )
    return area_audit.conservation(facts, pins.NATIONAL_DIFFERENCES)


def area_orphans(
    spark: SparkSession,
    data_dir: str,
    dataset: str = "population",
    base_year: int = BASE_YEAR,
) -> DataFrame:
    """Rank defunct municipalities with no base-year successor for correction, largest first."""
    total_rows = _read_facts_through_year(spark, data_dir, base_year, dataset).filter(
        _is_total_row(dataset)
    )
    orphans = area_audit.orphans(
        total_rows, load_base_code_lookup(spark, data_dir, base_year), base_year
    )
    return add_row_number(
        orphans, [], [F.desc_nulls_last("last_population"), "area_code"], "priority"
    )


def dangling_successors(
    spark: SparkSession, data_dir: str, base_year: int = BASE_YEAR
) -> DataFrame:
    """Find merger events with an unknown successor, which indicates a typo or parsing error."""
    known_areas = area_audit.build_known_area_lookup(
        TableReader(spark, data_dir).facts("population"), base_year
    )
    return area_audit.find_dangling_events(
        effective_events(spark, data_dir), known_areas
    )


def stale_successors(
    spark: SparkSession, data_dir: str, base_year: int = BASE_YEAR
) -> DataFrame:
    """Find merger events that resolve to an area already defunct when they took effect."""
    known_areas = area_audit.build_known_area_lookup(
        TableReader(spark, data_dir).facts("population"), base_year
    )
    events = effective_events(spark, data_dir)
    full_closure = mergers.build_merger_closure(events, mergers.MAX_YEAR)
    return area_audit.find_stale_events(events, known_areas, full_closure)


def area_gate(
    spark: SparkSession,
    data_dir: str,
    dataset: str = "population",
    base_year: int = BASE_YEAR,
) -> ValidationResult:
    """Fail if areas do not sum to the national total, or an area has no base-year mapping.

    An empty comparison also fails. Dangling or stale successors and accepted differences are
    advisory only. All checks share one scan of the facts and one traversal of the merger chains.
    """
    events = effective_events(spark, data_dir)
    grouped_facts = _read_facts_through_year(
        spark, data_dir, base_year, dataset
    ).groupBy(ALL_FACTS.grain)
    facts, chains = run_concurrently(
        spark,
        [
            lambda: checkpoint(
                grouped_facts.agg(*min_area_attributes(), *ALL_FACTS.sums())
            ),
            lambda: mergers.resolve_merger_chains(
                events, [base_year, mergers.MAX_YEAR]
            ),
        ],
    )
    grand_totals = facts.filter(is_grand_total(dataset))
    conservation = area_audit.conservation(grand_totals, pins.NATIONAL_DIFFERENCES)
    known_areas = area_audit.build_known_area_lookup(facts, base_year)
    closure = mergers.select_closure(chains, base_year)
    full_closure = mergers.select_closure(chains, mergers.MAX_YEAR)
    blocking = {
        "conservation": conservation.filter("NOT ok"),
        "conservation_empty": conservation.selectExpr("count(*) AS n_years").filter(
            "n_years = 0"
        ),
        "orphans": area_audit.orphans(
            facts.filter(_is_total_row(dataset)), closure, base_year
        ),
    }
    warnings = {
        "dangling": area_audit.find_dangling_events(events, known_areas),
        "stale": area_audit.find_stale_events(events, known_areas, full_closure),
    }
    check_summaries = [
        findings.selectExpr(
            f"'{check_name}' AS check_name",
            "count(*) AS findings",
            f"{check_name in blocking} AS blocking",
            "count(*) = 0 AS passed",
        )
        for check_name, findings in {**blocking, **warnings}.items()
    ]
    advisory = {**warnings, "accepted_differences": conservation.filter("allowed")}
    return ValidationResult(union_parts(check_summaries), blocking, advisory)


def area_check(
    spark: SparkSession, data_dir: str, base_year: int = BASE_YEAR
) -> DataFrame:
    """Return the finding count for each geography check, and whether it blocks a release.

    This is the summary of :func:`area_gate` (``check-areas``), which also lists the findings and
    the accepted differences, and fails if a blocking check does.
    """
    return area_gate(spark, data_dir, base_year=base_year).rows


def orphan_successor_suggestions(
    spark: SparkSession, data_dir: str, base_year: int = BASE_YEAR
) -> DataFrame:
    """Suggest overrides for orphaned areas from unexplained population jumps and boundary notices."""
    reader = TableReader(spark, data_dir)
    closure = load_base_code_lookup(spark, data_dir, base_year)
    population = _read_facts_through_year(spark, data_dir, base_year, "population")
    population = population.filter(_is_total_row("population") & is_municipal())
    remapped_totals = totals(remap_to_base_code(population, closure), AREA_YEAR_KEY)
    orphans = area_audit.orphans(population, closure, base_year)
    return suggest_successors(
        orphans, remapped_totals, closure, reader.read("boundary_notices")
    )
