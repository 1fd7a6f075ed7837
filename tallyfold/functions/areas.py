"""Column expressions for classifying areas by code and hierarchy level.

Codes have five characters and may contain letters, so they are never cast to numbers. ``00000`` is
the nation, ``PP000`` is a prefecture, and the first two characters identify a code's prefecture.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyfold.census.geography import FORMER_AREA_LEVEL, NATION_CODE, PREFECTURE_SUFFIX


def is_nation(code_col: str = "area_code") -> Column:
    """Return true for the national area code."""
    return F.col(code_col) == NATION_CODE


def is_prefecture(code_col: str = "area_code") -> Column:
    """Return true for a prefecture code."""
    return F.col(code_col).endswith(PREFECTURE_SUFFIX) & ~is_nation(code_col)


def is_municipal(code_col: str = "area_code") -> Column:
    """Return true for any area below the prefecture level."""
    return ~F.col(code_col).endswith(PREFECTURE_SUFFIX)


def area_tier(code_col: str = "area_code") -> Column:
    """Classify an area as ``nation``, ``prefecture`` or ``municipal``."""
    return (
        F.when(is_municipal(code_col), "municipal")
        .when(is_nation(code_col), "nation")
        .otherwise("prefecture")
    )


def prefecture_prefix(code_col: str = "area_code") -> Column:
    """Extract the two-character prefecture prefix from an area code."""
    return F.substring(code_col, 1, 2)


def prefecture_code(code_col: str = "area_code") -> Column:
    """Return the code of the prefecture that contains the area."""
    return F.concat(prefecture_prefix(code_col), F.lit(PREFECTURE_SUFFIX))


def is_current(level_col: str = "area_level") -> Column:
    """Return false for a former area still listed in an edition, or null if the level is null."""
    return F.col(level_col) != FORMER_AREA_LEVEL
