"""Jobs that remap municipal facts to base-year boundaries, roll them up or build panels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.census.geography import BASE_YEAR, PREVIOUS_BASE_YEAR
from tallyfold.facts import AREA_ATTRIBUTES
from tallyfold.functions.areas import is_municipal
from tallyfold.gates import ValidationResult
from tallyfold.operators.fold import crosswalk, fold
from tallyfold.operators.labels import join_class_labels
from tallyfold.operators.panel import balance_panel, complete_grid
from tallyfold.operators.rollup import roll_up
from tallyfold.plans.geography.areas import load_base_code_lookup
from tallyfold.runtime.partitions import estimate_num_partitions
from tallyfold.sources.tables import HOUSEHOLD_FACTS, PERSON_FACTS, TableReader

_STORED_COLUMNS = (
    *PERSON_FACTS.area_key,
    "area_name",
    "batch_id",
    *PERSON_FACTS.categories,
    "year",
    "persons",
)


def _read_municipal_facts(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return TableReader(spark, data_dir).read(table).filter(is_municipal())


def fold_to_base(
    spark: SparkSession, data_dir: str, base_year: int = BASE_YEAR
) -> DataFrame:
    """Aggregate person counts to base-year boundaries for a continuous series per municipality."""
    persons = _read_municipal_facts(spark, data_dir, "person_facts")
    closure = load_base_code_lookup(spark, data_dir, base_year)
    return fold(
        persons, closure, PERSON_FACTS, base_year, estimate_num_partitions(persons)
    )


def fold_households_past_base(
    spark: SparkSession, data_dir: str, base_year: int = PREVIOUS_BASE_YEAR
) -> DataFrame:
    """Aggregate households and members to an earlier release's boundaries, before later mergers."""
    spec = HOUSEHOLD_FACTS
    households = _read_municipal_facts(spark, data_dir, "household_facts")
    closure = load_base_code_lookup(spark, data_dir, base_year)
    remapped = fold(
        households, closure, spec, base_year, estimate_num_partitions(households)
    )
    labels = TableReader(spark, data_dir).lookup("code_labels")
    return join_class_labels(remapped, labels, class_level="level").select(
        *spec.area_key,
        *AREA_ATTRIBUTES,
        "class_code",
        "class_level",
        "year",
        *spec.measures,
    )


def attach_crosswalk(
    spark: SparkSession, data_dir: str, base_year: int = BASE_YEAR
) -> DataFrame:
    """Add the base-year municipality code and name to each municipal row, without aggregating."""
    persons = _read_municipal_facts(spark, data_dir, "person_facts")
    closure = load_base_code_lookup(spark, data_dir, base_year)
    return crosswalk(persons, closure, PERSON_FACTS, base_year).select(
        *_STORED_COLUMNS, "base_code", "base_name"
    )


def prefecture_rollup_gate(spark: SparkSession, data_dir: str) -> ValidationResult:
    """Roll up person counts by prefecture. Validation fails if any area has no prefecture."""
    labels = TableReader(spark, data_dir).lookup("code_labels")
    return roll_up(
        _read_municipal_facts(spark, data_dir, "person_facts"),
        labels,
        PERSON_FACTS,
        "prefecture",
    )


def region_rollup_gate(spark: SparkSession, data_dir: str) -> ValidationResult:
    """Roll up households by region. Validation fails if any area has no region."""
    labels = TableReader(spark, data_dir).lookup("code_labels")
    households = _read_municipal_facts(spark, data_dir, "household_facts")
    return roll_up(households, labels, HOUSEHOLD_FACTS, "region")


def rollup_prefecture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up municipal person counts by prefecture, logging unknown prefectures as errors."""
    return prefecture_rollup_gate(spark, data_dir).report()


def rollup_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up municipal households by region, logging unknown prefectures as errors."""
    return region_rollup_gate(spark, data_dir).report()


def panel_intersection(
    spark: SparkSession, data_dir: str, last_year: int = BASE_YEAR
) -> DataFrame:
    """Build a balanced panel per family from municipalities whose code exists in every census."""
    persons = _read_municipal_facts(spark, data_dir, "person_facts").filter(
        F.col("year") <= last_year
    )
    return balance_panel(persons, PERSON_FACTS).select(*_STORED_COLUMNS)


def panel_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand household facts to every municipality, year and class to expose missing data."""
    return complete_grid(
        _read_municipal_facts(spark, data_dir, "household_facts"), HOUSEHOLD_FACTS
    )
