"""Jobs that identify leaf areas and resolve their merger history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyfold.census.geography import BASE_YEAR, PREVIOUS_BASE_YEAR
from tallyfold.errors import InvalidInput
from tallyfold.operators import mergers
from tallyfold.operators.leaves import find_leaves
from tallyfold.runtime import files
from tallyfold.runtime.lookups import Lookup
from tallyfold.sources.csv_files import read_events
from tallyfold.sources.tables import TableReader


def leaf_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the areas that cover the country without overlap in each municipal edition."""
    reader = TableReader(spark, data_dir)
    return find_leaves(reader.read("area_nodes"), reader.lookup("source_tables"))


def read_event_table(reader: TableReader, name: str) -> DataFrame:
    """Read ``merger_events`` or ``event_overrides`` from its table or a hand-edited ``<name>.csv``.

    Raises ``InvalidInput`` if both exist, so that neither silently shadows the other.
    """
    csv_path = f"{reader.folder}/{name}.csv"
    if not files.exists(reader.spark, csv_path):
        return reader.read(name)
    if files.exists(reader.spark, reader.path(name)):
        raise InvalidInput(f"keep either {csv_path} or {reader.path(name)}, not both")
    return read_events(reader.spark, csv_path)


def effective_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed merger events with manual overrides applied."""
    reader = TableReader(spark, data_dir)
    parsed_events = read_event_table(reader, "merger_events")
    return mergers.apply_overrides(
        parsed_events, read_event_table(reader, "event_overrides")
    )


def load_base_code_lookup(
    spark: SparkSession, data_dir: str, base_year: int = BASE_YEAR
) -> Lookup:
    """Load the ``code`` to ``base_code`` lookup used to remap facts to base-year boundaries."""
    return mergers.build_merger_closure(effective_events(spark, data_dir), base_year)


def successor_closure(
    spark: SparkSession,
    data_dir: str,
    base_years: Sequence[int] = (PREVIOUS_BASE_YEAR, BASE_YEAR),
) -> DataFrame:
    """Map each retired area code to its successor in each base year."""
    chains = mergers.resolve_merger_chains(
        effective_events(spark, data_dir), base_years
    )
    return chains.rows.select("base_year", "code", "base_code")


def merger_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return codes with cyclic merger chains, which boundary remapping silently truncates."""
    return mergers.find_cycles(effective_events(spark, data_dir))
