"""A common interface for the two source formats: decoded tables and raw response pages."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.census.families import FAMILIES
from tallyfold.functions.digests import group_digest, row_digest
from tallyfold.operators.conform import CATEGORY_AXES, conform, get_mapped_axes
from tallyfold.operators.leaves import find_leaves
from tallyfold.plans.ingest.downloads import get_download_folder
from tallyfold.runtime.partitions import estimate_num_partitions
from tallyfold.runtime.workspace import write_table
from tallyfold.sinks.download_store import DownloadStore
from tallyfold.sources import cubes
from tallyfold.sources.catalog import (
    Attribution,
    SourceTable,
    get_distinct_credits,
    build_table_filter,
    build_table_attributions,
)
from tallyfold.sources.tables import TableReader


@dataclass(frozen=True)
class TableSource:
    """Source tables that are already decoded, with metadata from the catalog."""

    tables: TableReader
    sources: Sequence[SourceTable]

    def conformed(self) -> DataFrame:
        """Conform the tables' cells to the common codes in a single scan."""
        return conform(
            self._cells().filter(build_table_filter(self.sources)),
            self.tables.lookup("source_tables"),
            self._code_maps(),
            self._partitions(),
        )

    def leaves(self) -> DataFrame:
        """Return the tables' leaf areas."""
        nodes_df = self._nodes().filter(build_table_filter(self.sources))
        return find_leaves(nodes_df, self.tables.lookup("source_tables"))

    def credits(self, output_path: str | None = None) -> dict[str, Attribution]:
        """Return each table's attribution. Only paged sources write metadata to ``output_path``."""
        return {table.table_id: table.attribution for table in self.sources}

    def contents(self) -> DataFrame:
        """Return a ``content`` digest for each ``table_id`` that has rows, for change detection.

        The digest covers the paths, sizes and modification times of the underlying files, so only
        the ``table_id`` column is read.
        """
        source_dfs = [
            df.filter(build_table_filter(self.sources))
            for df in (self._cells(), self._nodes())
        ]
        metadata_cols = [
            f"_metadata.file_{field}" for field in ("path", "size", "modification_time")
        ]
        cells_df, nodes_df = (
            df.select("table_id", *metadata_cols) for df in source_dfs
        )
        digest = F.expr(group_digest(row_digest(*cells_df.columns))).alias("content")
        return cells_df.union(nodes_df).distinct().groupBy("table_id").agg(digest)

    def only(self, sources: Sequence[SourceTable]) -> TableSource:
        """Return a copy restricted to ``sources``."""
        return replace(self, sources=sources)

    def _code_maps(self) -> DataFrame:
        return self.tables.lookup("code_maps").filter(build_table_filter(self.sources))

    def _cells(self) -> DataFrame:
        return self.tables.read("cube_cells")

    def _partitions(self) -> int | None:
        return estimate_num_partitions(
            self._cells().filter(build_table_filter(self.sources))
        )

    def _nodes(self) -> DataFrame:
        return self.tables.read("area_nodes")


@dataclass(frozen=True)
class PagedTableSource(TableSource):
    """Source tables that land as response pages, with their own area hierarchy and metadata."""

    downloads: DownloadStore

    @cached_property
    def headers(self) -> DataFrame:
        """The table metadata and code dictionaries from the tables' downloads."""
        return self.downloads.headers().filter(build_table_filter(self.sources))

    def contents(self) -> DataFrame:
        """Return a content digest of the current pages for each ``table_id``."""
        return self.downloads.contents().filter(build_table_filter(self.sources))

    def credits(self, output_path: str | None = None) -> dict[str, Attribution]:
        """Build attributions from distinct page metadata, or the catalog if no pages landed."""
        credits_df = get_distinct_credits(cubes.extract_source_metadata(self.headers))
        stored_df = write_table(credits_df, output_path) if output_path else credits_df
        return super().credits() | build_table_attributions(stored_df)

    def _cells(self) -> DataFrame:
        default_axes = (*CATEGORY_AXES, cubes.AREA_AXIS, cubes.TIME_AXIS)
        axes = list(dict.fromkeys([*default_axes, *get_mapped_axes(self._code_maps())]))
        pages_df = self.downloads.pages().filter(build_table_filter(self.sources))
        cells_df = cubes.flatten_cells(
            pages_df, self.headers, axes, named=[cubes.AREA_AXIS]
        )
        return cells_df.drop("page_id", "cell_no")

    def _partitions(self) -> int | None:
        """Leave partitioning to Spark, since counting the cells would decode them a second time."""
        return None

    def _nodes(self) -> DataFrame:
        return cubes.extract_area_hierarchy(self.headers)


def lands_as_pages(table: SourceTable) -> bool:
    """Return whether a table arrives as response pages."""
    return table.family in FAMILIES and FAMILIES[table.family].lands_as_pages


def group_by_format(sources: Sequence[SourceTable]) -> list[list[SourceTable]]:
    """Deduplicate tables and group them by source format so each group can be loaded together."""
    groups: dict[bool, list[SourceTable]] = {}
    for table in dict.fromkeys(sources):
        groups.setdefault(lands_as_pages(table), []).append(table)
    return list(groups.values())


def open_sources(
    tables: TableReader,
    sources: Sequence[SourceTable],
    out_dir: str,
    *,
    refresh: bool = False,
) -> TableSource:
    """Open tables of a single format, first ingesting pages into ``out_dir`` if needed."""
    if not lands_as_pages(sources[0]):
        return TableSource(tables, sources)
    download_store = DownloadStore(tables.spark, get_download_folder(out_dir))
    download_store.ingest(
        tables.read("cube_pages").filter(build_table_filter(sources)), refresh=refresh
    )
    return PagedTableSource(tables, sources, download_store)
