"""Data quality jobs that validate cells and facts without comparing families."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.census import classes
from tallyfold.census.families import FAMILIES
from tallyfold.census.pins import KNOWN_NEGATIVE_VALUES
from tallyfold.errors import require_choice, require_columns
from tallyfold.gates import ValidationResult
from tallyfold.operators import sanity
from tallyfold.operators.conform import CATEGORY_AXES
from tallyfold.operators.panel import union_parts
from tallyfold.sources.tables import (
    ALL_FACTS,
    HOUSEHOLD_FACTS,
    PERSON_FACTS,
    TableReader,
)

_STORED_KEY = (*ALL_FACTS.area_key, "batch_id", *ALL_FACTS.categories, "year")


def _read_facts_with_measures(
    spark: SparkSession, data_dir: str
) -> list[tuple[DataFrame, tuple]]:
    """Read both fact tables with a common key, each paired with its measure column names."""
    reader = TableReader(spark, data_dir)
    total_code_cols = dict.fromkeys(
        ("sex_code", "nationality_code"), F.lit(classes.ALL)
    )
    return [
        (reader.read("person_facts"), PERSON_FACTS.measures),
        (
            reader.read("household_facts").withColumns(total_code_cols),
            HOUSEHOLD_FACTS.measures,
        ),
    ]


def negative_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored negative counts, flagging those pinned as known exceptions."""
    return union_parts(
        [
            sanity.find_negative_values(
                facts, _STORED_KEY, measures, KNOWN_NEGATIVE_VALUES
            )
            for facts, measures in _read_facts_with_measures(spark, data_dir)
        ]
    )


def pin_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each known negative value so that stale pins can be removed."""
    return sanity.count_pin_hits(negative_cells(spark, data_dir), KNOWN_NEGATIVE_VALUES)


def sanity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and negative values per family. A family is ``ok`` if every negative is pinned.

    This is the summary of :func:`sanity_gate` (``check-sanity``), which also lists the unpinned
    negatives and the match count for each pin, and fails on any unpinned negative.
    """
    table_summaries = union_parts(
        [
            sanity.summarise_measures(
                facts, ["family"], measures, KNOWN_NEGATIVE_VALUES
            )
            for facts, measures in _read_facts_with_measures(spark, data_dir)
        ]
    )
    return (
        table_summaries.groupBy("family")
        .agg(
            *[
                F.sum(col_name).alias(col_name)
                for col_name in table_summaries.columns[1:]
            ]
        )
        .withColumn("ok", F.expr("negative_cells = pinned_cells"))
    )


def sanity_gate(
    spark: SparkSession, data_dir: str, dataset: str | None = None
) -> ValidationResult:
    """Fail on any unpinned negative count, in all families or the one named by ``dataset``.

    Also reports the match count for each pin.
    """
    family_filter, pins = F.lit(True), KNOWN_NEGATIVE_VALUES
    if dataset is not None:
        require_choice(dataset, FAMILIES, "dataset")
        family_filter, pins = F.col("family") == dataset, [
            p for p in pins if p.cell["family"] == dataset
        ]
    negatives = negative_cells(spark, data_dir).filter(family_filter)
    return ValidationResult(
        sanity_check(spark, data_dir).filter(family_filter),
        blocking={"unpinned_negatives": negatives.filter("NOT pinned")},
        advisory={"pin_hits": sanity.count_pin_hits(negatives, pins)},
    )


def _read_with_status(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    # Use the stored schema: with the declared one, a missing column would silently read as nulls.
    df = spark.read.parquet(TableReader(spark, data_dir).path(table_name))
    require_columns(df, ["data_status"], table_name)
    return df


def status_gate(spark: SparkSession, data_dir: str) -> ValidationResult:
    """Fail if any fact has a ``data_status`` outside the allowed values."""
    unknown_statuses = status_domain(spark, data_dir)
    return ValidationResult(unknown_statuses, {"unknown_statuses": unknown_statuses})


def status_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``data_status`` values that are neither ``confirmed`` nor ``preliminary``."""
    return sanity.unknown_statuses(
        _read_with_status(spark, data_dir, "person_facts"), ["family"]
    )


def provenance_gate(spark: SparkSession, data_dir: str) -> ValidationResult:
    """Fail on source tables and facts with an unknown status, and on cells with mixed statuses."""
    catalog = _read_with_status(spark, data_dir, "source_tables")
    facts = _read_with_status(spark, data_dir, "person_facts")
    cells = sanity.provenance_by_cell(facts, PERSON_FACTS.grain)
    is_unknown = sanity.has_unknown_status()
    count_cols = ("n_tables", "bad_tables", "n_rows", "bad_rows", "mixed_cells")
    summary = (
        catalog.select(
            "family",
            F.lit(1).alias("n_tables"),
            is_unknown.cast("int").alias("bad_tables"),
        )
        .unionByName(
            cells.selectExpr("*", "int(mixed) AS mixed_cells"), allowMissingColumns=True
        )
        .groupBy("family")
        .agg(
            *[
                F.expr(f"nvl(sum({col_name}), 0) AS {col_name}")
                for col_name in count_cols
            ]
        )
        .withColumn("ok", F.expr("bad_tables + bad_rows + mixed_cells = 0"))
    )
    findings = {
        "unknown_tables": catalog.filter(is_unknown).select(
            "family", "table_id", "data_status"
        ),
        "unknown_statuses": sanity.unknown_statuses(facts, ["family"]),
        "mixed_cells": cells.filter("mixed").select(PERSON_FACTS.grain),
    }
    return ValidationResult(summary, findings)


def provenance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count source tables and facts with an unknown status, and mixed-status cells, per family.

    This is the summary of :func:`provenance_gate` (``check-provenance``), which also lists them.
    """
    return provenance_gate(spark, data_dir).rows


def category_sum_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find totals and subtotals, in any family and tier, that differ from the sum of their parts."""
    reader = TableReader(spark, data_dir)
    return sanity.find_subtotal_mismatches(
        reader.facts(), reader.lookup("code_labels"), ALL_FACTS.grain
    )


def grain_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cells duplicated within a year, whether as exact copies, revisions or imputed values."""
    cells = TableReader(spark, data_dir).read("cube_cells")
    code_cols = [f"{axis}_code" for axis in CATEGORY_AXES]
    return sanity.find_duplicate_cells(
        cells.withColumn("year_text", F.substring("time_code", 1, 4)),
        ["table_id", "batch_id", *code_cols, "area_code", "year_text"],
        together=["table_id", "batch_id", "area_code", "year_text"],
    )


def cell_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximately profile each source table's areas, unparseable values and count distribution."""
    return sanity.profile_cells(TableReader(spark, data_dir).read("cube_cells"))
