"""Global sort order across a dataset's files: by area, then year, then the other codes.

Files are split only at area boundaries. They therefore hold disjoint area ranges that ascend with
the file names, and each area's whole time series is in a single file.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.runtime.lookups import measure
from tallyfold.runtime.workspace import stage

# Spark pads part numbers to five digits, so file names would not sort correctly beyond this.
MAX_FILES = 100_000

# Disable any session limit on records per file, which would split an area across files.
FILE_PER_PARTITION_OPTIONS = {"maxRecordsPerFile": 0}


class PartStats(NamedTuple):
    """Area range and row count of the part files prefixed with ``name``, one per format."""

    name: str
    first_area: str | None
    last_area: str | None
    n_rows: int

    def may_hold(self, area_code: str) -> bool:
        """Return whether ``area_code`` is within the part's area range."""
        return (
            self.first_area is not None
            and self.first_area <= area_code <= self.last_area
        )


def sort_by_area(df: DataFrame, n_files: int | None = None) -> DataFrame:
    """Sort ``df`` globally, with one range partition per output file.

    Without ``n_files``, Spark chooses the partition count from the data size. An area has one row
    per year and class however many batches it spans, so the ranges are not skewed.
    """
    if int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) > MAX_FILES:
        n_files = n_files or MAX_FILES
    partition_args = [min(n_files, MAX_FILES)] if n_files else []
    code_cols = [name for name in df.columns if name.endswith("_code")]
    sort_cols = dict.fromkeys(["area_code", "year", *code_cols])
    return df.repartitionByRange(*partition_args, "area_code").sortWithinPartitions(
        *sort_cols
    )


def list_parts(scan: DataFrame) -> list[PartStats]:
    """Return statistics for each non-empty part file in a scan of one dataset, sorted by name."""
    part_name = F.substring_index("_metadata.file_name", "-", 2)
    stats_df = scan.groupBy(part_name).agg(
        F.min("area_code"), F.max("area_code"), F.count("*")
    )
    return sorted(map(PartStats._make, stats_df.collect()))


def are_disjoint(parts: Sequence[PartStats]) -> bool:
    """Return whether the parts' area ranges are ascending and do not overlap."""
    ranged_parts = [part for part in parts if part.first_area is not None]
    return all(
        prev.last_area < curr.first_area for prev, curr in pairwise(ranged_parts)
    )


def number_as_stored(scan: DataFrame, output_format: str) -> DataFrame:
    """Add ``row_no`` and ``file_no``, both starting at 1 in each folder of a scan.

    Non-empty files are numbered by name, and their rows in storage order. Each file split is
    numbered locally, then offset by the row counts of the preceding splits.
    """
    if output_format == "parquet":
        start_sql, index_sql = "0L", "_metadata.row_index"
    else:
        start_sql = "_metadata.file_block_start"
        index_sql = "monotonically_increasing_id()"
    split_sql = f"struct(_metadata.file_path AS file, {start_sql} AS start) AS split"
    indexed_df = scan.selectExpr("*", split_sql, f"{index_sql} AS place")
    if output_format != "parquet":
        # Text formats have no row index, so materialize the generated IDs to keep them stable.
        indexed_df = stage(indexed_df)
    folder_window = Window.partitionBy(F.regexp_extract("split.file", "^(.*)/", 1))
    running_total = F.sum("size").over(folder_window.orderBy("split"))
    offsets_df = (
        indexed_df.groupBy("split")
        .agg(F.count("*").alias("size"), F.max("place").alias("last"))
        .select(
            "split",
            (running_total - F.col("last")).alias("shift"),
            F.dense_rank().over(folder_window.orderBy("split.file")).alias("file_no"),
        )
    )
    joined_df = measure(offsets_df).join_to(indexed_df, ["split"], "inner")
    return joined_df.selectExpr(*scan.columns, "shift + place AS row_no", "file_no")
