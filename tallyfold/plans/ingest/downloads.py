"""Jobs that validate, ingest and decode raw API response pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyfold.gates import ValidationResult
from tallyfold.runtime.workspace import checkpoint, new_scratch_path, stage
from tallyfold.sinks.download_store import DownloadStore
from tallyfold.sources import cubes, pages
from tallyfold.sources.catalog import combine_sources
from tallyfold.sources.tables import TableReader

POPULATION_AXES = ("tab", "cat01", "cat02", "cat03", cubes.AREA_AXIS, cubes.TIME_AXIS)


def _read_validated_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.validate_pages(TableReader(spark, data_dir).read("cube_pages"))


def landed_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table info and dictionaries of every download that has a valid page."""
    return pages.extract_download_headers(_read_validated_pages(spark, data_dir))


def cube_envelope_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status and any failure reason for each raw page."""
    return _read_validated_pages(spark, data_dir).selectExpr(
        "page_id", *pages.DOWNLOAD_KEY, "reason IS NULL AS ok", "reason", "api_status"
    )


def cube_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    json_dir: str | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Store one decoded copy of each download, and report which downloads are complete.

    Pages are read from the response files in ``json_dir`` if given, otherwise from ``cube_pages``.
    Invalid pages are quarantined. Reruns keep existing downloads unless ``refresh`` is set.
    """
    if json_dir:
        raw_pages = pages.read_page_files(spark, json_dir)
    else:
        raw_pages = TableReader(spark, data_dir).read("cube_pages")
    store = DownloadStore(
        spark, get_download_folder(out_dir or new_scratch_path(spark, "ingest"))
    )
    store.ingest(raw_pages, refresh=refresh)
    return store.report()


def get_download_folder(out_dir: str) -> str:
    """Return the download directory shared by ingestion and downstream builds."""
    return f"{out_dir}/sources/downloads"


def cube_to_tidy(
    spark: SparkSession, data_dir: str, axes: Sequence[str] | None = POPULATION_AXES
) -> DataFrame:
    """Decode the current pages into one row per cell, with every code's name and level.

    ``axes`` sets the output columns. If ``None``, they are inferred from the pages' dictionaries.
    """
    valid_pages = stage(
        pages.decode_cells(
            _read_validated_pages(spark, data_dir).filter("reason IS NULL")
        )
    )
    return cubes.flatten_cells(
        pages.without_superseded(valid_pages),
        pages.extract_download_headers(valid_pages),
        axes,
    )


def hierarchy_gate(spark: SparkSession, data_dir: str) -> ValidationResult:
    """Extract the area hierarchies. Validation fails if any download has no area axis."""
    headers = checkpoint(landed_headers(spark, data_dir).drop("table_info"))
    return ValidationResult(
        cubes.extract_area_hierarchy(headers),
        {"no_area_axis": cubes.find_downloads_without_area_axis(headers)},
    )


def area_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each download's areas and their parents, logging a missing area axis as an error."""
    return hierarchy_gate(spark, data_dir).report()


def source_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each download's title, provider, date and the citation required for publication."""
    return cubes.extract_source_metadata(landed_headers(spark, data_dir))


def source_meta_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot :func:`source_meta` into key-value pairs for catalogs with free-form properties."""
    return cubes.unpivot_metadata(source_meta(spark, data_dir))


def source_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sources and citations of each family and tier, for attribution."""
    source_tables = TableReader(spark, data_dir).read("source_tables")
    return combine_sources(source_tables, source_meta(spark, data_dir))
