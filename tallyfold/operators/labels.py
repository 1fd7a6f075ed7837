"""Look up category codes in the common code lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.areas import is_municipal

# The last band of the long series is "85 and over", so a shared scale cannot be more granular.
OLDEST_SHARED_BAND = 85


def class_scheme() -> Column:
    """Return the name of the code list that a fact row's ``class_code`` belongs to.

    This is the family's own list, except for national and prefectural five-year age bands. Those
    are numbered differently from the municipal bands, and their codes collide.
    """
    uses_long_series_bands = (F.col("family") == "age5year") & ~is_municipal()
    return F.when(uses_long_series_bands, "age5year_long").otherwise(F.col("family"))


def join_labels(
    rows: DataFrame, labels: DataFrame, scheme: Column, code: str, **wanted: str
) -> DataFrame:
    """Left join code list columns, given as ``new_name="column"``; null for unmatched codes."""
    lookup_df = labels.selectExpr(
        "scheme AS listed_scheme",
        "code AS listed_code",
        *[f"{column} AS {alias}" for alias, column in wanted.items()],
    )
    join_condition = (scheme == F.col("listed_scheme")) & (
        F.col(code) == F.col("listed_code")
    )
    return rows.join(lookup_df, join_condition, "left").drop(
        "listed_scheme", "listed_code"
    )


def join_class_labels(facts: DataFrame, labels: DataFrame, **wanted: str) -> DataFrame:
    """Apply :func:`join_labels` to the ``class_code`` of facts from any family and tier."""
    return join_labels(facts, labels, class_scheme(), "class_code", **wanted)


def with_age_band(facts: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``age_band``, the lower age bound on a scale shared by all tiers.

    It is null for totals, unknown ages and classes that are not five-year bands.
    """
    band_labels = labels.filter("from_age IS NOT NULL")
    return join_class_labels(
        facts, band_labels, age_band=f"least(from_age, {OLDEST_SHARED_BAND})"
    )
