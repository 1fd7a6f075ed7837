"""The source table catalog and attribution for derived datasets."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.errors import InvalidInput

ID_SEPARATOR = ", "
TEXT_SEPARATOR = " / "

_TEXT_COLUMNS = ("title", "provider", "citation")
CREDIT_SCHEMA = "table_id string, title string, provider string, citation string"


@dataclass(frozen=True, order=True)
class Attribution:
    """A dataset's provenance and required citation text."""

    dataset_id: str
    title: str
    provider: str
    citation: str

    @classmethod
    def combine(cls, sources: Sequence[Attribution], title: str) -> Attribution:
        """Combine source attributions in order, using the first source's provider."""
        if not sources:
            raise InvalidInput(f"{title} has no source table")
        return cls(
            dataset_id=ID_SEPARATOR.join(source.dataset_id for source in sources),
            title=title,
            provider=sources[0].provider,
            citation=TEXT_SEPARATOR.join(source.citation for source in sources),
        )


def has_citation(citation: str) -> bool:
    """Return whether a combined citation is non-empty, ignoring separators."""
    return bool(citation.replace(TEXT_SEPARATOR, ""))


@dataclass(frozen=True)
class SourceTable:
    """Source table metadata used to plan a build."""

    table_id: str
    family: str
    tier: str
    data_status: str
    derive_unknown: bool
    attribution: Attribution


def read_catalog(source_tables: DataFrame) -> list[SourceTable]:
    """Collect the catalog in series order. It has one row per edition regardless of data volume."""
    rows = source_tables.collect()
    return [
        SourceTable(
            row.table_id,
            row.family,
            row.tier,
            row.data_status,
            row.derive_unknown,
            Attribution(row.table_id, *(row[column] or "" for column in _TEXT_COLUMNS)),
        )
        for row in sorted(rows, key=lambda row: (row.series_order, row.table_id))
    ]


def build_table_filter(tables: Sequence[SourceTable]) -> Column:
    """Build a ``table_id`` filter for the given tables that supports predicate pushdown."""
    return F.col("table_id").isin([table.table_id for table in tables])


def get_distinct_credits(landed_metadata: DataFrame) -> DataFrame:
    """Return every distinct (title, provider, citation) for each table across its downloads."""
    return landed_metadata.select("table_id", *_TEXT_COLUMNS).distinct()


def build_table_attributions(credits: DataFrame) -> dict[str, Attribution]:
    """Aggregate the output of :func:`get_distinct_credits` into one attribution per table."""
    sorted_entries = F.array_sort(F.collect_list(F.struct(*_TEXT_COLUMNS, "table_id")))
    combined = (
        credits.groupBy("table_id")
        .agg(sorted_entries.alias("entries"))
        .select(
            "table_id",
            F.array_join("entries.table_id", ID_SEPARATOR),
            F.get("entries.title", 0),
            F.get("entries.provider", 0),
            F.array_join("entries.citation", TEXT_SEPARATOR),
        )
    )
    return {table_id: Attribution(*values) for table_id, *values in combined.collect()}


def combine_sources(source_tables: DataFrame, landed_metadata: DataFrame) -> DataFrame:
    """Concatenate the source IDs, titles and citations for each family and tier.

    A table with landed metadata contributes one entry per distinct description.
    Other tables fall back to their catalog entry.
    """
    landed = landed_metadata.select(
        "table_id", F.struct(*_TEXT_COLUMNS).alias("landed")
    ).distinct()
    entries = source_tables.join(landed, "table_id", "left").withColumns(
        {
            column: F.coalesce(f"landed.{column}", column, F.lit(""))
            for column in _TEXT_COLUMNS
        }
    )
    sorted_entries = F.array_sort(
        F.collect_list(F.struct("series_order", "table_id", *_TEXT_COLUMNS))
    )
    return (
        entries.groupBy("family", "tier")
        .agg(F.count("*").alias("n_sources"), sorted_entries.alias("entries"))
        .select(
            "family",
            "tier",
            "n_sources",
            F.array_join("entries.table_id", ID_SEPARATOR).alias("dataset_ids"),
            F.array_join("entries.title", TEXT_SEPARATOR).alias("titles"),
            F.get("entries.provider", 0).alias("provider"),
            F.array_join("entries.citation", TEXT_SEPARATOR).alias("citations"),
        )
    )
