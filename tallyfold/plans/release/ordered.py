"""Publish counts on base-year boundaries so a municipality's series can be read from one file."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.census.geography import BASE_YEAR
from tallyfold.errors import InvalidInput
from tallyfold.gates import ValidationResult
from tallyfold.plans.geography.views import fold_to_base
from tallyfold.runtime.concurrency import run_concurrently
from tallyfold.runtime.partitions import repartition_by_keys, estimate_num_partitions
from tallyfold.runtime.workspace import new_scratch_path, stage
from tallyfold.sinks.area_order import number_as_stored
from tallyfold.sinks.publish import Dataset, open_dataset, publish, read_rows
from tallyfold.sources.catalog import Attribution
from tallyfold.sources.tables import PERSON_FACTS

_KEY = ("family", "area_code", "year", *PERSON_FACTS.categories)


def ordered_series_publish(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    base_year: int = BASE_YEAR,
    rows_per_file: int | None = None,
) -> DataFrame:
    """Publish each family on base-year boundaries, globally sorted by area, year and codes.

    Returns the rows as read back. ``row_no`` and ``csv_row_no`` give each row's position when a
    family's Parquet or CSV files are read in filename order; ``file_no`` identifies its Parquet file.
    Files have about ``rows_per_file`` rows, or by default as many as a task can sort in memory.
    """
    if rows_per_file is not None and rows_per_file < 1:
        raise InvalidInput("a file must have room for a row")
    output_root = (
        f"{out_dir or new_scratch_path(spark, 'ordered')}/folded_on_{base_year}"
    )
    # Remap the facts only once. Partition by a hash of the family, as not every name is path-safe.
    remapped_df = fold_to_base(spark, data_dir, base_year).select(*_KEY, "persons")
    staged_df = stage(remapped_df.withColumn("shelf", F.xxhash64("family")), ["shelf"])

    def publish_family(family: str, family_hash: int, n_rows: int) -> Dataset:
        family_df = staged_df.filter(
            (F.col("shelf") == family_hash) & (F.col("family") == family)
        )
        dataset_root = f"{output_root}/family-{quote(family, safe='')}"
        title = f"{family} on the boundaries of {base_year}"
        attribution = Attribution("person_facts", title, "", f"Census counts: {title}")
        n_files = (
            -(-n_rows // rows_per_file)
            if rows_per_file
            else estimate_num_partitions(family_df)
        )
        publish(
            ValidationResult(family_df.drop("shelf")),
            dataset_root,
            attribution,
            n_files=n_files,
        )
        return open_dataset(spark, dataset_root)

    family_counts = staged_df.groupBy("family", "shelf").count().collect()
    datasets = run_concurrently(
        spark, [partial(publish_family, *row) for row in family_counts]
    )
    if not datasets:
        return remapped_df.limit(0).selectExpr(
            "*", "0L AS row_no", "0L AS csv_row_no", "0 AS file_no"
        )
    return _read_back_with_positions(datasets, estimate_num_partitions(staged_df))


def read_areas(
    spark: SparkSession,
    folder: str,
    areas: Sequence[str],
    output_format: str = "parquet",
) -> DataFrame:
    """Read the given areas from a published dataset, scanning only the files that contain them."""
    return open_dataset(spark, folder).areas(areas, output_format)


def _read_back_with_positions(
    datasets: Sequence[Dataset], num_partitions: int | None
) -> DataFrame:
    parquet_df, csv_df = run_concurrently(
        datasets[0].spark,
        [
            partial(number_as_stored, read_rows(datasets, fmt), fmt)
            for fmt in ("parquet", "csv")
        ],
    )
    csv_positions = csv_df.select(*_KEY, F.col("row_no").alias("csv_row_no"))
    # Each CSV partition fits in a hash table, so a shuffle hash join avoids sorting both sides.
    parquet_df, csv_positions = (
        repartition_by_keys(df, _KEY, num_partitions)
        for df in (parquet_df, csv_positions)
    )
    joined_df = parquet_df.join(
        csv_positions.hint("shuffle_hash" if num_partitions else "merge"),
        list(_KEY),
        "left",
    )
    return joined_df.select(*_KEY, "persons", "row_no", "csv_row_no", "file_no")
