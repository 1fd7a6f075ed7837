"""Deduplication and decoding of landed response pages.

A *download* is one table in one batch. It lands as pages, each of which starts at a cell position
and may have been fetched several times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tallyfold.functions.json_text import parse_object_list, evaluate_once
from tallyfold.runtime.lookups import measure
from tallyfold.sources.envelope import parse_envelopes

DOWNLOAD_KEY = ("table_id", "batch_id")
PAGE_KEY = (*DOWNLOAD_KEY, "start_position")
RECENCY_COLUMNS = ("landed_at", "page_id")

HEADER_SCHEMA = """
    table_info map<string, string>,
    axes array<struct<
        axis_id string,
        axis_name string,
        entries array<struct<code string, name string, level string, parent_code string>>>>"""

DECODED_PAGE_SCHEMA = """
    table_id string, batch_id bigint, start_position bigint, landed_at timestamp, page_id bigint,
    reason string, api_status bigint, next_key bigint, rejected_body string,
    table_info map<string, string>, axes_json string, cells array<map<string, string>>,
    n_cells bigint"""

# <table>/<batch>/<start position>.json, with any suffix after a dash for repeated fetches.
_PAGE_FILE_PATTERN = r"/([^/]+)/([0-9]+)/([0-9]+)(?:-[^/]*)?\.json$"

# Parse the axes and sort their entries by code. Duplicate codes keep their original order.
_SORTED_AXES_SQL = f"""
    transform(nvl({parse_object_list("axes_json")}, array()), axis -> named_struct(
        'id', axis['@id'],
        'name', nvl(axis['@name'], ''),
        'items', sort_array(transform(nvl({parse_object_list("axis['CLASS']")}, array()),
            (entry, place) -> named_struct(
                'code', entry['@code'],
                'place', place,
                'entry', named_struct(
                    'code', entry['@code'],
                    'name', nvl(entry['@name'], ''),
                    'level', nvl(entry['@level'], ''),
                    'parent_code', entry['@parentCode']))))))"""

# Deduplicate the sorted axes: keep the last axis per id and, within it, the last entry per code.
_DEDUPLICATED_AXES_SQL = """
    transform(
        filter(sorted, (axis, place) ->
            array_position(reverse(sorted.id), axis.id) = size(sorted) - place),
        axis -> named_struct(
            'axis_id', axis.id,
            'axis_name', axis.name,
            'entries', filter(axis.items, (item, place) -> item.code IS NOT NULL
                AND item.code IS DISTINCT FROM get(axis.items, place + 1).code).entry))"""


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``<table>/<batch>/<start position>.json`` response files into the pages table schema.

    A file's modification time is used as its landing time. A misnamed JSON file fails the read.
    """
    files_df = spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.json"
    )
    path_error = F.raise_error(
        F.format_string("not <table>/<batch>/<position>.json: %s", "path")
    )
    path = F.when(F.col("path").rlike(_PAGE_FILE_PATTERN), F.col("path")).otherwise(
        path_error
    )
    return files_df.select(
        F.xxhash64("path", "modificationTime").alias("page_id"),
        F.regexp_extract(path, _PAGE_FILE_PATTERN, 1).alias("table_id"),
        F.regexp_extract(path, _PAGE_FILE_PATTERN, 2).cast("bigint").alias("batch_id"),
        F.regexp_extract(path, _PAGE_FILE_PATTERN, 3)
        .cast("bigint")
        .alias("start_position"),
        F.col("modificationTime").alias("landed_at"),
        F.col("content").cast("string").alias("body"),
    )


def validate_pages(pages_df: DataFrame) -> DataFrame:
    """Parse the valid landed pages and set a rejection ``reason`` on the invalid ones."""
    return parse_envelopes(pages_df.select(*PAGE_KEY, *RECENCY_COLUMNS, "body"))


def deduplicate_pages(
    validated_df: DataFrame, stored: DataFrame | None = None
) -> DataFrame:
    """Keep the latest valid fetch of each page, along with all rejected pages.

    Each task deduplicates locally before the shuffle, so a frequently refetched page does not
    cause skew. If the keys of previously ``stored`` pages are given, a valid page is kept only if
    it is newer than any stored version.
    """
    pages_df = validated_df.selectExpr("*", "true AS is_new")
    if stored is not None:
        stored_keys_df = stored.selectExpr(
            *PAGE_KEY, *RECENCY_COLUMNS, "false AS is_new"
        )
        pages_df = pages_df.unionByName(stored_keys_df, allowMissingColumns=True)
    pages_df = pages_df.withColumn("quarantined", F.col("reason").isNotNull())
    quarantined_page_id = F.when(F.col("quarantined"), F.col("page_id"))
    window = Window.partitionBy("quarantined", *PAGE_KEY, quarantined_page_id)
    latest_df = _keep_first_per_group(
        pages_df, window.orderBy(*map(F.desc, RECENCY_COLUMNS), "is_new")
    )
    return latest_df.filter("is_new").drop("is_new")


def without_superseded(stored: DataFrame) -> DataFrame:
    """Return the latest fetch of each page in a Parquet table of valid pages.

    The few superseded rows are identified by key alone, which avoids shuffling the page contents.
    """
    indexed_df = stored.selectExpr(
        "*", "_metadata.file_path AS file", "_metadata.row_index AS row_no"
    )
    window = Window.partitionBy(*PAGE_KEY).orderBy(
        *map(F.desc, RECENCY_COLUMNS), "file", "row_no"
    )
    superseded_df = indexed_df.withColumn("place", F.row_number().over(window)).filter(
        "place > 1"
    )
    superseded_ids = measure(superseded_df.select("file", "row_no"))
    return superseded_ids.join_to(indexed_df, ["file", "row_no"], "left_anti").drop(
        "file", "row_no"
    )


def decode_cells(validated_df: DataFrame) -> DataFrame:
    """Parse the cell JSON of validated pages into ``cells``, an array of attribute maps."""
    return (
        validated_df.withColumn("cells", F.expr(parse_object_list("cells_json")))
        .withColumn("n_cells", F.expr("nvl(array_size(cells), 0L)"))
        .drop("cells_json")
    )


def write_pages(pages_df: DataFrame, path: str) -> None:
    """Decode and write the output of :func:`deduplicate_pages`, partitioned by ``quarantined``."""
    decode_cells(pages_df).write.parquet(path, partitionBy="quarantined")


def extract_download_headers(validated_df: DataFrame) -> DataFrame:
    """Return ``table_info`` and ``axes`` for each download that has a valid page.

    Both come from the latest valid page at the lowest position, since later pages may truncate the
    code lists. Entries are sorted by code. For duplicate axes or codes, the last one is kept.
    """
    window = Window.partitionBy(*DOWNLOAD_KEY).orderBy(
        "start_position", *map(F.desc, RECENCY_COLUMNS)
    )
    return (
        _keep_first_per_group(validated_df.filter("reason IS NULL"), window)
        .select(
            *DOWNLOAD_KEY,
            "table_info",
            evaluate_once(F.expr(_SORTED_AXES_SQL)).alias("sorted"),
        )
        .select(
            *DOWNLOAD_KEY,
            "table_info",
            evaluate_once(F.expr(_DEDUPLICATED_AXES_SQL)).alias("axes"),
        )
    )


def _keep_first_per_group(df: DataFrame, window: WindowSpec) -> DataFrame:
    return (
        df.withColumn("place", F.row_number().over(window))
        .filter("place = 1")
        .drop("place")
    )
