"""Column roles for fact tables: keys, dimensions and measures."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AREA_ATTRIBUTES = ("area_name", "area_level")

# Additional grouping keys that split up the many rows of an area present in every batch.
AREA_GROUP_KEYS = ("batch_id", "year")

_RESERVED_COLUMNS = {
    "area_code",
    *AREA_ATTRIBUTES,
    "year",
    "is_current",
    "batch_id",
    "data_status",
    "base_code",
    "base_name",
}


@dataclass(frozen=True)
class FactSpec:
    """Column roles for aggregating a fact table, which always has ``area_code`` and ``year``.

    Attributes:
        categories: Dimension columns. Include labels and hierarchy levels that depend on a code,
            so that they are preserved rather than summed.
        measures: Counts that are additive across areas. Null means "not measured", not 0.
        scope: Columns that separate independent sets of facts stored in one table. Area names,
            years and classes are never shared between scopes.
    """

    categories: tuple[str, ...]
    measures: tuple[str, ...]
    scope: tuple[str, ...] = ("family",)

    @classmethod
    def of(cls, facts: DataFrame) -> FactSpec:
        """Infer roles for non-reserved columns: bigints are measures, the rest are categories."""
        scope = ("family",) if "family" in facts.columns else ()
        dtypes = {
            name: dtype
            for name, dtype in facts.dtypes
            if name not in {*_RESERVED_COLUMNS, *scope}
        }
        return cls(
            categories=tuple(
                name for name, dtype in dtypes.items() if dtype != "bigint"
            ),
            measures=tuple(name for name, dtype in dtypes.items() if dtype == "bigint"),
            scope=scope,
        )

    @property
    def area_key(self) -> list[str]:
        """The columns that identify an area within its scope."""
        return [*self.scope, "area_code"]

    @property
    def cell_key(self) -> list[str]:
        """The grain without the area code: scope, categories and year."""
        return [*self.scope, *self.categories, "year"]

    @property
    def grain(self) -> list[str]:
        """The columns that uniquely identify a fact row."""
        return [*self.area_key, *self.categories, "year"]

    @property
    def columns(self) -> list[str]:
        """The key, area attribute and measure columns, in canonical order."""
        return [
            *self.area_key,
            *AREA_ATTRIBUTES,
            *self.categories,
            "year",
            *self.measures,
        ]

    def sums(self) -> list[Column]:
        """Return a sum aggregate for each measure. The sum is null if all values are null."""
        return [F.sum(measure).alias(measure) for measure in self.measures]


def min_area_attributes() -> list[Column]:
    """Return min aggregates that resolve conflicting area names and levels deterministically."""
    return [F.min(attribute).alias(attribute) for attribute in AREA_ATTRIBUTES]
