"""Derive rows that a source table implies but omits: the unknown class and national totals.

Totals are stored as rows alongside their subdivisions. To remove a dimension, filter to its total;
summing over it would double count.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.census import geography
from tallyfold.facts import FactSpec
from tallyfold.functions.areas import is_nation


@dataclass(frozen=True)
class Remainder:
    """A class derived by subtracting other classes from a total.

    Attributes:
        code: The class to derive.
        total: The class to subtract from.
        parts: The classes to subtract. Defaults to all other classes.
    """

    code: str
    total: str
    parts: tuple[str, ...] | None = None


def add_remainder(
    facts: DataFrame,
    spec: FactSpec,
    remainder: Remainder,
    condition: Column | None = None,
) -> DataFrame:
    """Append a remainder row for each total row, optionally filtered by ``condition``.

    ``facts`` must have one row per key and a ``class_code`` column. Missing parts count as 0, a
    null total gives a null remainder, and negative remainders are kept for validation to catch.
    All other columns are copied from the total row.
    """
    is_total = F.col("class_code") == remainder.total
    is_part = (
        F.col("class_code").isin(*remainder.parts) if remainder.parts else ~is_total
    )
    passthrough_cols = [
        name for name in facts.columns if name not in {*spec.grain, *spec.measures}
    ]

    def compute_remainder(measure: str) -> Column:
        total, parts = (
            F.sum(F.when(predicate, F.col(measure)))
            for predicate in (is_total, is_part)
        )
        return (total - F.coalesce(parts, F.lit(0))).alias(measure)

    remainder_rows = (
        (facts if condition is None else facts.filter(condition))
        .filter(is_total | is_part)
        .groupBy([name for name in spec.grain if name != "class_code"])
        .agg(
            F.bool_or(is_total).alias("has_total"),
            *[compute_remainder(measure) for measure in spec.measures],
            *[
                F.max(F.when(is_total, F.col(name))).alias(name)
                for name in passthrough_cols
            ],
        )
        .filter("has_total")
        .withColumn("class_code", F.lit(remainder.code))
    )
    return facts.unionByName(remainder_rows.drop("has_total"))


def add_missing_national_totals(facts: DataFrame, spec: FactSpec) -> DataFrame:
    """Append national totals, summed from prefectures, for each scope with no national rows.

    Null sums become 0. Columns other than the cell key, measures and area attributes are null.
    """
    national_totals = (
        facts.filter(is_nation() | (F.col("area_level") == geography.PREFECTURE_LEVEL))
        .groupBy(spec.cell_key)
        .agg(F.bool_or(is_nation()).alias("printed"), *spec.sums())
        .withColumn(
            "printed", F.bool_or("printed").over(Window.partitionBy(*spec.scope))
        )
        .filter("NOT printed")
        .fillna(0, list(spec.measures))
        .select(
            *spec.cell_key,
            *spec.measures,
            F.lit(geography.NATION_CODE).alias("area_code"),
            F.lit(geography.NATION_NAME).alias("area_name"),
            F.lit(geography.NATION_LEVEL).cast("tinyint").alias("area_level"),
            F.lit(True).alias("is_current"),
        )
    )
    return facts.unionByName(national_totals, allowMissingColumns=True).select(
        facts.columns
    )
