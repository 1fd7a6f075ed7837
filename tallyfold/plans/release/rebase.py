"""Publish an additional release rebased onto the boundaries of a new census."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.census.geography import BASE_YEAR, PRELIMINARY_YEAR
from tallyfold.facts import FactSpec
from tallyfold.functions.areas import is_municipal
from tallyfold.operators.fold import fold
from tallyfold.operators.mergers import apply_overrides, build_merger_closure
from tallyfold.operators.panel import CONFIRMED, PRELIMINARY
from tallyfold.plans.geography.areas import read_event_table
from tallyfold.runtime.concurrency import run_concurrently
from tallyfold.runtime.workspace import new_scratch_path, write_table
from tallyfold.sinks.event_store import EventStore
from tallyfold.sinks.versions import VersionedFolder
from tallyfold.sources.tables import TableReader


def get_view_folder(
    spark: SparkSession, out_dir: str, base_year: int
) -> VersionedFolder:
    """Return the versioned folder for population releases on ``base_year`` boundaries."""
    return VersionedFolder(spark, f"{out_dir}/population_on_{base_year}")


def new_edition_rebase(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    base_year: int = BASE_YEAR,
    new_year: int = PRELIMINARY_YEAR,
) -> DataFrame:
    """Ingest merger events from boundary notices and publish the population on the new boundaries.

    Events are added idempotently to a copy of the event table. The release on ``base_year``
    boundaries is left unchanged; if ``out_dir`` has none, it is built from the events as they
    were before ingestion.
    """
    reader, out_dir = TableReader(spark, data_dir), out_dir or new_scratch_path(
        spark, "rebase"
    )
    existing_events = read_event_table(reader, "merger_events")

    def publish_new_view() -> DataFrame:
        store = EventStore(spark, f"{out_dir}/merger_events")
        store.take_in(reader.read("boundary_notices"), existing_events)
        return _publish_view(reader, store.events(), out_dir, new_year, new_year)

    def ensure_base_year_view() -> None:
        if get_view_folder(spark, out_dir, base_year).latest() is None:
            _publish_view(reader, existing_events, out_dir, base_year, new_year)

    return run_concurrently(spark, [publish_new_view, ensure_base_year_view])[0]


def _publish_view(
    reader: TableReader,
    parsed_events: DataFrame,
    out_dir: str,
    base_year: int,
    preliminary_year: int,
) -> DataFrame:
    events = apply_overrides(parsed_events, read_event_table(reader, "event_overrides"))
    closure = build_merger_closure(events, base_year)
    population = reader.facts("population").filter(is_municipal())
    status = F.when(F.col("year") == preliminary_year, PRELIMINARY).otherwise(CONFIRMED)
    view = fold(
        population, closure, FactSpec(("sex_code",), ("amount",)), base_year
    ).select(
        "area_code",
        "area_name",
        "sex_code",
        "year",
        F.col("amount").alias("population"),
        status.alias("data_status"),
    )
    versions = get_view_folder(reader.spark, out_dir, base_year)
    version = versions.begin()
    published_df = write_table(view, f"{version.path}/rows")
    versions.commit(version)
    return published_df
