"""Schemas and readers for the census tables, each a Parquet file or folder in one data folder."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.facts import FactSpec
from tallyfold.runtime import files

EVENT_SCHEMA = "old_code string, successor_code string, year smallint, kind string"

SCHEMAS = {
    "cube_pages": """
        page_id bigint, table_id string, batch_id bigint, start_position bigint,
        landed_at timestamp, body string""",
    "axis_snapshots": """
        table_id string, batch_id bigint, axis_id string, axis_name string, codes array<string>""",
    "cube_cells": """
        table_id string, batch_id bigint, tab_code string, cat01_code string, cat02_code string,
        cat03_code string, cat04_code string, cat05_code string, area_code string,
        area_name string, area_level string, time_code string, unit string, value string""",
    "area_nodes": "table_id string, code string, name string, level tinyint, parent_code string",
    "boundary_notices": """
        area_code string, prefecture string, municipality string, effective_date string,
        reason string""",
    "merger_events": EVENT_SCHEMA,
    "event_overrides": EVENT_SCHEMA,
    "person_facts": """
        area_code string, area_name string, area_level tinyint, batch_id bigint, family string,
        sex_code string, nationality_code string, class_code string, year smallint,
        persons bigint, data_status string""",
    "household_facts": """
        area_code string, area_name string, area_level tinyint, batch_id bigint, family string,
        class_code string, year smallint, households bigint, household_members bigint""",
    "source_tables": """
        table_id string, family string, tier string, survey_year smallint, data_status string,
        series_order int, muni_levels array<tinyint>, has_area_axis boolean,
        derive_unknown boolean, title string, provider string, citation string""",
    "code_maps": """
        table_id string, axis_id string, source_code string, sex_code string,
        nationality_code string, class_code string, is_members boolean""",
    "code_labels": """
        scheme string, code string, label string, level tinyint, parent_code string,
        from_age int""",
}

PERSON_FACTS = FactSpec(("sex_code", "nationality_code", "class_code"), ("persons",))
HOUSEHOLD_FACTS = FactSpec(("class_code",), ("households", "household_members"))
ALL_FACTS = FactSpec(PERSON_FACTS.categories, ("amount", "members"))

# Broadcast threshold for the size on disk, which is a small fraction of the size in memory.
MAX_LOOKUP_BYTES = 1 << 20

# The families stored in household_facts. All others are in person_facts.
HOUSEHOLD_FAMILIES = ("households", "family_type")

_SHARED_FACT_COLUMNS = (
    "family",
    "area_code",
    "area_name",
    "area_level",
    "batch_id",
    "class_code",
    "year",
)
_OWN_FACT_COLUMNS = {
    "person_facts": (
        "sex_code",
        "nationality_code",
        "persons AS amount",
        "CAST(NULL AS BIGINT) AS members",
    ),
    "household_facts": (
        "'0' AS sex_code",
        "'0' AS nationality_code",
        "households AS amount",
        "household_members AS members",
    ),
}


def get_fact_table_name(family: str) -> str:
    """Return the name of the fact table that stores ``family``."""
    return "household_facts" if family in HOUSEHOLD_FAMILIES else "person_facts"


@dataclass(frozen=True)
class TableReader:
    """Reads the tables in a data folder using their declared schemas."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Resolve a table's path in the folder, falling back to the latest committed version."""
        path = f"{self.folder}/{name}.parquet"
        if files.exists(self.spark, path):
            return path
        markers = files.glob(self.spark, self.folder, f"*/{files.COMMIT_MARKER}")
        return f"{markers[-1].rpartition('/')[0]}/{name}.parquet" if markers else path

    def read(self, name: str) -> DataFrame:
        """Read a table as a batch DataFrame."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def lookup(self, name: str) -> DataFrame:
        """Read a lookup table (a code list or the catalog) with a broadcast hint.

        These tables do not grow with the data. The hint is omitted if one is unexpectedly large.
        """
        df = self.read(name)
        can_broadcast = files.size(self.spark, self.path(name)) <= MAX_LOOKUP_BYTES
        return F.broadcast(df) if can_broadcast else df

    def stream(self, name: str, bytes_per_batch: int) -> DataFrame:
        """Read a table as a streaming DataFrame that picks up files as they arrive."""
        # The streaming source needs a glob to read a single file. A glob also works for a folder.
        pattern = f"{files.escape_glob(self.folder)}/{{{name}.parquet}}"
        reader = self.spark.readStream.schema(SCHEMAS[name])
        return reader.option("maxBytesPerTrigger", bytes_per_batch).parquet(pattern)

    def facts(self, *families: str) -> DataFrame:
        """Read person and household facts into a common schema, optionally filtered by family.

        ``amount`` counts people, workers or households, and ``members`` the people in those
        households. Fact tables that store none of the requested families are not read.
        """
        dfs = []
        for name, specific_columns in _OWN_FACT_COLUMNS.items():
            table_families = [
                family for family in families if get_fact_table_name(family) == name
            ]
            if families and not table_families:
                continue
            df = self.read(name).selectExpr(*_SHARED_FACT_COLUMNS, *specific_columns)
            dfs.append(
                df.filter(F.col("family").isin(table_families))
                if table_families
                else df
            )
        return reduce(DataFrame.unionByName, dfs)


def read_parquet_folders(
    spark: SparkSession, folders: Sequence[str], schema: str
) -> DataFrame:
    """Read all Parquet files under ``folders``, returning an empty DataFrame if there are none."""
    if not folders:
        return create_settings_table(spark, [], schema).limit(0)
    return spark.read.schema(schema).parquet(*folders, recursiveFileLookup=True)


def create_settings_table(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Build a small settings DataFrame from a literal in the plan, so it needs no Python worker."""
    parsed = F.from_json(
        F.lit(json.dumps(rows)), f"array<struct<{schema}>>", {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(F.inline(parsed))
