"""Column expressions for parsing raw cell values and time codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A year followed by six zeros. Time codes for imputed values end in 000010 instead.
OBSERVED_TIME_CODE_PATTERN = r"\A[0-9]{4}000000\z"


def parse_count(value_col: str = "value") -> Column:
    """Parse a count as a bigint, returning null for placeholders such as ``-`` and ``***``.

    All characters except ASCII digits and the minus sign are stripped, including decimal points,
    so rates must be filtered out first.
    """
    # Fast path: nearly all values contain only digits and can skip the regex.
    is_digits = F.expr(f"trim(LEADING '0123456789' FROM {value_col}) = ''")
    stripped = F.when(is_digits, F.col(value_col)).otherwise(
        F.regexp_replace(value_col, "[^0-9-]", "")
    )
    return stripped.try_cast("bigint")


def period_year(code_col: str = "time_code") -> Column:
    """Extract the leading four-digit year from a time code or date, or null if there is none."""
    return F.when(
        F.col(code_col).rlike(r"\A[0-9]{4}"),
        F.substring(code_col, 1, 4).cast("smallint"),
    )


def is_observed_period(code_col: str = "time_code") -> Column:
    """Return true for observed time codes and false for imputed or malformed ones."""
    return F.col(code_col).rlike(OBSERVED_TIME_CODE_PATTERN)
