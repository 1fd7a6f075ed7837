"""Jobs for reviewing manual overrides before release."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.census import classes
from tallyfold.census.geography import BASE_YEAR
from tallyfold.gates import ValidationResult
from tallyfold.operators import corrections
from tallyfold.operators.area_audit import get_latest_counts
from tallyfold.plans.geography.areas import read_event_table
from tallyfold.runtime.concurrency import run_concurrently
from tallyfold.runtime.lookups import measure
from tallyfold.runtime.workspace import checkpoint
from tallyfold.sources.tables import TableReader

log = logging.getLogger(__name__)


def correction_gate(
    spark: SparkSession, data_dir: str, base_year: int = BASE_YEAR
) -> ValidationResult:
    """Report which municipalities the overrides remap, and which overrides remap none.

    Also reports orphan counts before and after the overrides. All checks are advisory: overrides
    need manual review, and the area gate already fails on any orphan.
    """
    reader = TableReader(spark, data_dir)
    parsed_events, overrides = (
        read_event_table(reader, name) for name in ("merger_events", "event_overrides")
    )
    total_population = reader.facts("population").filter(
        F.col("sex_code") == classes.ALL
    )
    areas, endpoints = run_concurrently(
        spark,
        [
            lambda: measure(
                get_latest_counts(total_population, base_year).drop("area_name")
            ),
            lambda: corrections.resolve_chain_endpoints(
                parsed_events, overrides, base_year
            ),
        ],
    )
    area_endpoints = checkpoint(
        corrections.join_chain_endpoints(areas, endpoints, base_year)
    )
    remapped = corrections.find_remapped_areas(area_endpoints)
    orphan_counts = corrections.count_orphans(area_endpoints)
    log.info("%d orphans without the corrections, %d with them", *orphan_counts.first())
    unused_overrides = corrections.idle_corrections(overrides, remapped)
    return ValidationResult(
        remapped,
        advisory={"orphans": orphan_counts, "idle_corrections": unused_overrides},
    )


def override_impact(
    spark: SparkSession, data_dir: str, base_year: int = BASE_YEAR
) -> DataFrame:
    """Return each municipality whose base code changes, with the override responsible.

    ``effect`` is ``resolved`` if only the new base code exists in ``base_year``, ``orphaned`` if
    only the old one does, ``moved`` if both do and ``still_orphan`` if neither does.
    ``override_code`` is the first overridden code in the municipality's merger chain. This is the
    summary output of :func:`correction_gate` (``review-corrections``).
    """
    return correction_gate(spark, data_dir, base_year).rows
