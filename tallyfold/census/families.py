"""The ten fact families: their output columns and the gaps in their source tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyfold.census import classes
from tallyfold.facts import FactSpec
from tallyfold.functions.codes import recode
from tallyfold.operators.totals import Remainder


@dataclass(frozen=True)
class FactFamily:
    """Dimensions, measures and source properties for one type of fact.

    Attributes:
        axes: Mapping from the family's standard dimension columns to their published names.
        measures: Mapping from ``amount`` and ``members`` to their published names.
        total: Class code of the overall total.
        unknown: How to derive the unknown class for tables that omit it.
        is_tree: Whether the classes form a hierarchy, in which case their depth is also published.
        may_lack_nation: Whether some municipal editions have no national rows.
        lands_as_pages: Whether tables arrive as JSON responses rather than decoded cells.
    """

    axes: Mapping[str, str]
    measures: Mapping[str, str]
    total: str = classes.TOTAL
    unknown: Remainder | None = None
    is_tree: bool = False
    may_lack_nation: bool = False
    lands_as_pages: bool = False

    @property
    def totals(self) -> dict[str, str]:
        """The total code for each dimension."""
        return {
            code: self.total if code == "class_code" else classes.ALL
            for code in self.axes
        }

    @property
    def spec(self) -> FactSpec:
        """The column roles for the family's fact table."""
        return FactSpec(tuple(self.axes), tuple(self.measures))


_SEX_DIMENSION = {"sex_code": "sex"}
_POPULATION_MEASURES = {"amount": "population"}
_WORKER_MEASURES = {"amount": "workers"}
_HOUSEHOLD_MEASURES = {"amount": "households", "members": "household_members"}

FAMILIES = {
    "population": FactFamily(
        _SEX_DIMENSION,
        _POPULATION_MEASURES,
        classes.ALL,
        may_lack_nation=True,
        lands_as_pages=True,
    ),
    "age3class": FactFamily(
        {**_SEX_DIMENSION, "class_code": "age_class"},
        _POPULATION_MEASURES,
        classes.ALL,
        Remainder(classes.UNKNOWN_AGE, classes.ALL, classes.KNOWN_AGES),
        may_lack_nation=True,
    ),
    "age5year": FactFamily(
        {
            **_SEX_DIMENSION,
            "nationality_code": "nationality",
            "class_code": "age_class",
        },
        _POPULATION_MEASURES,
        unknown=Remainder(classes.UNKNOWN, classes.TOTAL),
    ),
    "daynight": FactFamily(
        {"class_code": "daynight"}, _POPULATION_MEASURES, classes.RESIDENT
    ),
    "households": FactFamily({"class_code": "household_type"}, _HOUSEHOLD_MEASURES),
    "family_type": FactFamily(
        {"class_code": "family_type"},
        _HOUSEHOLD_MEASURES,
        unknown=Remainder(
            classes.UNKNOWN,
            classes.TOTAL,
            (classes.RELATIVES_ONLY, classes.WITH_NON_RELATIVES, classes.ONE_PERSON),
        ),
        is_tree=True,
    ),
    "labor_force": FactFamily(
        {**_SEX_DIMENSION, "class_code": "labor_status"},
        _POPULATION_MEASURES,
        unknown=Remainder(
            classes.UNKNOWN, classes.TOTAL, (classes.LABOR_FORCE, classes.INACTIVE)
        ),
    ),
    "industry": FactFamily(
        {**_SEX_DIMENSION, "class_code": "industry"}, _WORKER_MEASURES
    ),
    "occupation_major12": FactFamily(
        {**_SEX_DIMENSION, "class_code": "occupation"}, _WORKER_MEASURES
    ),
    "occupation_major10": FactFamily(
        {**_SEX_DIMENSION, "class_code": "occupation"}, _WORKER_MEASURES
    ),
}


def is_grand_total(*families: str) -> Column:
    """Return true for rows of the given families where every dimension has its total code."""
    total_codes = {family: FAMILIES[family].total for family in families}
    # The isin filter is logically redundant, but unlike the map lookup it can be pushed down.
    return (
        (F.col("sex_code") == classes.ALL)
        & (F.col("nationality_code") == classes.ALL)
        & F.col("class_code").isin(sorted(set(total_codes.values())))
        & (F.col("class_code") == recode("family", total_codes))
    )
