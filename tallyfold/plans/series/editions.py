"""Incrementally load conformed editions, the input to every series, for reuse across builds."""

from __future__ import annotations

import hashlib
import json
import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyfold.operators.conform import CONFORMED_SPEC, conform
from tallyfold.operators.leaves import mark_leaves
from tallyfold.operators.panel import union_parts
from tallyfold.plans.ingest.downloads import get_download_folder
from tallyfold.plans.series.deliveries import (
    TableSource,
    group_by_format,
    lands_as_pages,
    open_sources,
)
from tallyfold.runtime import files
from tallyfold.runtime.concurrency import run_concurrently
from tallyfold.runtime.partitions import estimate_num_partitions
from tallyfold.sinks.download_store import DownloadStore
from tallyfold.sinks.versions import VersionedFolder
from tallyfold.sources.catalog import (
    CREDIT_SCHEMA,
    Attribution,
    SourceTable,
    build_table_filter,
)
from tallyfold.sources.tables import TableReader, read_parquet_folders

log = logging.getLogger(__name__)

_SCHEMA = """
    table_id string, area_code string, area_name string, area_level tinyint, sex_code string,
    nationality_code string, class_code string, year smallint, amount bigint, members bigint,
    is_current boolean, is_leaf boolean"""
_MANIFEST = "editions.json"


def conform_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform every decoded edition to the common codes, parsing counts and summing batches."""
    tables = TableReader(spark, data_dir)
    cells_df = tables.read("cube_cells")
    catalog_df = tables.lookup("source_tables")
    code_maps_df = tables.lookup("code_maps")
    return conform(
        cells_df, catalog_df, code_maps_df, estimate_num_partitions(cells_df)
    )


@dataclass(frozen=True)
class StoredEdition:
    """Metadata for a source table's stored conformed rows.

    Attributes:
        folder: The directory of the load that contains the rows.
        coverage: The distinct combinations of common codes and year across all of its areas.
        recipe: A hash of the table's catalog and code map rows at the time it was conformed.
        content: A digest of the source cells and areas.
    """

    folder: str
    attribution: Attribution
    coverage: list[dict]
    recipe: str
    content: int | None


@dataclass(frozen=True)
class Editions:
    """Stored editions, keyed by table ID."""

    spark: SparkSession
    stored: dict[str, StoredEdition]

    def folders(self, sources: Sequence[SourceTable]) -> dict[str, list[SourceTable]]:
        """Group ``sources`` by the load directory that contains their current rows."""
        sources_by_path: dict[str, list[SourceTable]] = {}
        for table in sources:
            sources_by_path.setdefault(self.stored[table.table_id].folder, []).append(
                table
            )
        return sources_by_path

    def rows(self, sources: Sequence[SourceTable]) -> DataFrame:
        """Read the conformed rows of ``sources``. ``is_leaf`` is populated for municipal tables."""
        dfs = []
        for load_path, load_sources in self.folders(sources).items():
            # Empty partitions have no directory, so glob for the ones that exist.
            partition_values = ",".join(
                sorted(set(map(_get_table_partition, load_sources)))
            )
            paths = files.glob(
                self.spark, load_path, f"rows/shelf={{{partition_values}}}"
            )
            dfs.append(
                read_parquet_folders(self.spark, paths, _SCHEMA).filter(
                    build_table_filter(load_sources)
                )
            )
        return union_parts(dfs)

    def credits(self, sources: Sequence[SourceTable]) -> list[Attribution]:
        """Return the attributions of ``sources``, in input order."""
        return [self.stored[table.table_id].attribution for table in sources]

    def descriptions(self, sources: Sequence[SourceTable]) -> DataFrame | None:
        """Read the metadata from the tables' response pages, or return None if none is paged."""
        dfs = [
            read_parquet_folders(
                self.spark, [f"{load_path}/credits"], CREDIT_SCHEMA
            ).filter(build_table_filter(load_sources))
            for load_path, load_sources in self.folders(
                list(filter(lands_as_pages, sources))
            ).items()
        ]
        return union_parts(dfs) if dfs else None


def load_editions(
    tables: TableReader,
    out_dir: str,
    sources: Sequence[SourceTable],
    *,
    refresh: bool = False,
) -> Editions:
    """Conform and store the ``sources`` that are missing from ``out_dir`` or have changed.

    A table counts as changed if its catalog row, code map or page content in the download store
    differs. Newly landed data is checked only when ``refresh`` is set. Unchanged tables are reused,
    so a revised page reprocesses only its own table. Cells are scanned once and pages are parsed
    once, regardless of how many tables are conformed.
    """
    loads = VersionedFolder(tables.spark, f"{out_dir}/sources/editions")
    config_hashes = _hash_table_configs(tables)
    stored_digests = {
        table_id: edition.content
        for table_id, edition in _read_stored_editions(loads).items()
        if edition.recipe == config_hashes.get(table_id)
    }

    def find_stale_tables(
        group: Sequence[SourceTable], digests_df: DataFrame
    ) -> list[SourceTable]:
        current_digests = (
            dict(digests_df.collect())
            if any(table.table_id in stored_digests for table in group)
            else {}
        )
        return [
            t
            for t in group
            if stored_digests.get(t.table_id) != current_digests.get(t.table_id, 0)
        ]

    def find_load_candidates(group: Sequence[SourceTable]) -> Sequence[SourceTable]:
        missing_tables = [
            table for table in group if table.table_id not in stored_digests
        ]
        if refresh or missing_tables == group:
            return group
        if not lands_as_pages(group[0]):
            return missing_tables
        return find_stale_tables(
            group, DownloadStore(tables.spark, get_download_folder(out_dir)).contents()
        )

    def load_group(group: Sequence[SourceTable]) -> None:
        if group := find_load_candidates(group):
            table_source = open_sources(tables, group, out_dir, refresh=refresh)
            digests_df = table_source.contents()
            if stale_tables := find_stale_tables(group, digests_df):
                log.info(
                    "conforming %s", ", ".join(table.table_id for table in stale_tables)
                )
                _write_editions(
                    table_source.only(stale_tables), loads, config_hashes, digests_df
                )

    run_concurrently(
        tables.spark, [partial(load_group, group) for group in group_by_format(sources)]
    )
    return Editions(tables.spark, _read_stored_editions(loads))


def _hash_table_configs(tables: TableReader) -> dict[str, str]:
    """Hash each table's config rows. They do not grow with the data, so are safe to collect."""
    configs_by_table: dict[str, list[str]] = {}
    for name in ("source_tables", "code_maps"):
        for row in tables.read(name).collect():
            configs_by_table.setdefault(row.table_id, []).append(json.dumps(row))
    return {
        table_id: hashlib.sha256("\n".join(sorted(rows)).encode()).hexdigest()
        for table_id, rows in configs_by_table.items()
    }


def _write_editions(
    table_source: TableSource,
    loads: VersionedFolder,
    config_hashes: dict[str, str],
    digests_df: DataFrame,
) -> None:
    """Write the conformed rows, credits and manifest, and commit them as a new load.

    The files behind ``digests_df`` were listed earlier, so a file that lands in the meantime is
    detected as a later change.
    """
    load = loads.begin(appends=True)
    observation = Observation()

    def write_rows() -> None:
        df = table_source.conformed()
        if any(table.tier == "municipal" for table in table_source.sources):
            df = mark_leaves(df, table_source.leaves())
        coverage_json = F.to_json(F.collect_set(F.struct(*CONFORMED_SPEC.cell_key)))
        df = df.observe(observation, coverage_json.alias("covered"))
        output_df = df.withColumn(
            "shelf", _build_partition_column(table_source.sources)
        )
        output_df.write.parquet(f"{load.path}/rows", partitionBy="shelf")

    write_credits = partial(table_source.credits, f"{load.path}/credits")
    attributions, _, digests = run_concurrently(
        loads.spark, [write_credits, write_rows, digests_df.collect]
    )
    coverage = json.loads(observation.get["covered"])
    manifest = {
        table_id: {
            "attribution": asdict(attribution),
            "coverage": [codes for codes in coverage if codes["table_id"] == table_id],
            "recipe": config_hashes[table_id],
            "content": dict(digests).get(table_id, 0),
        }
        for table_id, attribution in attributions.items()
    }
    files.write_text(loads.spark, f"{load.path}/{_MANIFEST}", json.dumps(manifest))
    loads.commit(load)


def _read_stored_editions(loads: VersionedFolder) -> dict[str, StoredEdition]:
    """Read the load manifests and return the latest stored edition of each table."""
    editions = {}
    for load in loads.live():
        for manifest_path in files.glob(loads.spark, load.path, _MANIFEST):
            for table_id, entry in json.loads(
                files.read_text(loads.spark, manifest_path)
            ).items():
                attribution = Attribution(**entry["attribution"])
                input_hashes = entry["recipe"], entry.get("content")
                edition = StoredEdition(
                    load.path, attribution, entry["coverage"], *input_hashes
                )
                editions[table_id] = edition
    return editions


def _get_table_partition(table: SourceTable) -> str:
    """Return a table's partition value. Tables in the same series share a partition."""
    return f"{table.family}-{table.tier}"


def _build_partition_column(sources: Sequence[SourceTable]) -> Column:
    """Build the partition column. A single value yields a literal, which avoids a sort on write."""
    first_value, *other_values = sorted(set(map(_get_table_partition, sources)))
    partition_col = F.lit(first_value)
    for value in other_values:
        partition_sources = [
            table for table in sources if _get_table_partition(table) == value
        ]
        partition_col = F.when(build_table_filter(partition_sources), value).otherwise(
            partition_col
        )
    return partition_col
