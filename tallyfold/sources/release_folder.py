"""Scanning of release files for municipality codes that must not be published."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.census.geography import (
    AREA_CODE_COLUMNS,
    NATION_CODE,
    PREFECTURE_SUFFIX,
    PUBLIC_MUNICIPALITIES,
)
from tallyfold.errors import InvalidInput
from tallyfold.gates import ValidationResult
from tallyfold.runtime.partitions import repartition_by_keys, estimate_num_partitions
from tallyfold.sources import column_values
from tallyfold.sources.file_tree import list_files


@dataclass(frozen=True)
class ReleasePolicy:
    """An allowlist of publishable municipalities and the columns to check against it.

    Parquet files are always scanned. ``with_csv`` also scans CSV and TSV files, using their headers.
    """

    allowed: Sequence[str] = PUBLIC_MUNICIPALITIES
    columns: Sequence[str] = AREA_CODE_COLUMNS
    with_csv: bool = False

    def forbids(self, code: Column) -> Column:
        """Return true for municipality codes not on the allowlist. Values are not trimmed."""
        is_municipality = (F.length(code) == len(NATION_CODE)) & ~code.endswith(
            PREFECTURE_SUFFIX
        )
        return is_municipality & ~code.isin(list(self.allowed))


@dataclass(frozen=True)
class ReleaseScan:
    """The results of a release scan. Each DataFrame has a file ``path`` relative to ``root``.

    Attributes:
        leaks: Each forbidden ``code`` and its ``n_values``, possibly in several rows per file.
        short_numbers: Likewise, for numbers that match a forbidden code once zero-padded.
        unreadable: Files that could not be fully scanned, with the ``reason``.
        other_formats: Files skipped because the policy does not cover their format.
        partitions: The number of partitions for aggregating the codes, if one is not enough.
    """

    root: str
    leaks: DataFrame
    short_numbers: DataFrame
    unreadable: DataFrame
    other_formats: DataFrame
    partitions: int | None = None

    def least_by_code(self, df: DataFrame, **columns: Column) -> DataFrame:
        """Group ``df`` by ``code`` and return the minimum of each of ``columns``.

        A string minimum uses sort-based aggregation, so rows are first split into partitions of
        bounded size. Otherwise each task would sort its whole split, which grows with the release.
        """
        selected_df = df.select(
            "code", *[column.alias(name) for name, column in columns.items()]
        )
        by_code = repartition_by_keys(selected_df, ["code"], self.partitions).groupBy(
            "code"
        )
        return by_code.agg(*[F.min(name).alias(name) for name in columns])

    def gate(
        self, result_df: DataFrame, leaks_df: DataFrame, **advisory: DataFrame
    ) -> ValidationResult:
        """Wrap ``result_df`` in a validation result that fails on leaks or unreadable files."""

        def with_full_path(df: DataFrame) -> DataFrame:
            return df.withColumn("path", F.concat(F.lit(f"{self.root}/"), "path"))

        def summarize_by_code(df: DataFrame) -> DataFrame:
            return with_full_path(self.least_by_code(df, path=F.col("path")))

        return ValidationResult(
            result_df,
            {
                "leaks": summarize_by_code(leaks_df),
                "unreadable": with_full_path(self.unreadable),
            },
            {name: summarize_by_code(df) for name, df in advisory.items()}
            | {"other_formats": with_full_path(self.other_formats)},
        )


def scan_release(
    spark: SparkSession, folder: str, policy: ReleasePolicy
) -> ReleaseScan:
    """List, open and scan every file under ``folder``, all on the executors.

    The scan includes hidden files and folders, and partial output from interrupted writes. The
    policy's columns are read as strings regardless of type. A code in a partition folder's name is
    counted once per row in that partition. Raises ``InvalidInput`` if there are no files to scan.
    """
    if not policy.columns:
        raise InvalidInput("the policy names no column to examine")
    tree = list_files(spark, folder)
    is_number = F.col("is_number")
    code = F.when(is_number, F.substring_index("value", ".", 1)).otherwise(
        F.col("value")
    )
    padded_code = F.when(is_number & code.rlike("^[0-9]+$"), F.concat(F.lit("0"), code))
    is_forbidden = policy.forbids(code) | policy.forbids(padded_code)
    scan_df = column_values.count_values(
        tree, policy.columns, is_forbidden, policy.with_csv
    )

    def filter_by_state(*states: str) -> DataFrame:
        return scan_df.filter(F.col("state").isin(*states))

    def select_forbidden(state: str, codes: Column) -> DataFrame:
        codes_df = filter_by_state(state).select(
            "path", codes.alias("code"), "n_values"
        )
        return codes_df.filter(policy.forbids(F.col("code")))

    if filter_by_state(column_values.SEARCHED, column_values.UNREADABLE).isEmpty():
        formats = "Parquet or CSV" if policy.with_csv else "Parquet"
        raise InvalidInput(f"no {formats} files below {tree.root}")
    partition_pattern = (
        f"(?i)/(?:{'|'.join(map(re.escape, policy.columns))})=([^/]*)(?=/)"
    )
    path_codes = F.regexp_extract_all(
        F.concat(F.lit(f"{tree.root}/"), "path"), F.lit(partition_pattern)
    )
    column_leaks_df = select_forbidden(column_values.COUNTED, code)
    return ReleaseScan(
        tree.root,
        column_leaks_df.unionByName(
            select_forbidden(column_values.SEARCHED, F.explode(path_codes))
        ),
        select_forbidden(column_values.COUNTED, padded_code),
        filter_by_state(column_values.UNREADABLE)
        .groupBy("path")
        .agg(F.min("reason").alias("reason")),
        filter_by_state(column_values.OTHER_FORMAT).select("path"),
        estimate_num_partitions(scan_df),
    )


def find_forbidden_codes(
    spark: SparkSession, folder: str, policy: ReleasePolicy
) -> ValidationResult:
    """Find each forbidden municipality ``code`` under ``folder``, with its ``first_dataset``.

    Each top-level entry is a dataset, called ``name`` whether the entry is ``name``,
    ``name.parquet`` or ``key=name``. A four-digit number is treated as a code that has lost its
    leading zero.

    Unscanned files are never assumed to be clean. Validation fails on leaks and on files that
    cannot be fully read, reporting their paths. Files in other formats are listed as advisories.
    """
    scan = scan_release(spark, folder, policy)
    leaks_df = scan.leaks.unionByName(scan.short_numbers)
    dataset = F.regexp_replace(
        F.substring_index("path", "/", 1), r"(?U)^\w+=|\.parquet$", ""
    )
    return scan.gate(scan.least_by_code(leaks_df, first_dataset=dataset), leaks_df)


def count_forbidden_codes(
    spark: SparkSession, folder: str, policy: ReleasePolicy
) -> ValidationResult:
    """Count occurrences of each forbidden ``code`` by parent ``folder`` and ``hidden_file``.

    A file is hidden if its base name starts with ``_`` or ``.``: Spark skips it, but a web server
    would still serve it. Values are counted as stored, so numbers that match a code only when
    zero-padded are advisory. Otherwise, validation fails as in :func:`find_forbidden_codes`.
    """
    scan = scan_release(spark, folder, policy)
    counts_df = scan.leaks.groupBy(
        F.regexp_extract("path", "(?s)^(.*)/", 1).alias("folder"),
        F.substring_index("path", "/", -1).rlike("^[_.]").alias("hidden_file"),
        "code",
    ).agg(F.sum("n_values").alias("n_values"))
    return scan.gate(counts_df, scan.leaks, short_numbers=scan.short_numbers)
