"""Column expressions for mapping and matching category codes."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def recode(column: str, mapping: Mapping[str, str], *, strict: bool = False) -> Column:
    """Look up codes in a small mapping. Unmapped codes return null, or raise if ``strict``."""
    lookup_map = F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))
    mapped = F.try_element_at(lookup_map, column)
    if not strict:
        return mapped
    return F.coalesce(
        mapped, F.raise_error(F.format_string(f"unknown {column}: %s", column))
    )


def matches(expected_values: Mapping[str, object]) -> Column:
    """Return true where every given column equals its expected value, using null-safe equality."""
    conditions = (
        F.col(column).eqNullSafe(value) for column, value in expected_values.items()
    )
    return reduce(and_, conditions, F.lit(True))
