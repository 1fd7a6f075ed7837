"""Dataset specifications for the published time series."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace

from tallyfold.census.families import FAMILIES, FactFamily
from tallyfold.census.geography import NATION_CODE, PSEUDO_AREAS
from tallyfold.errors import InvalidInput
from tallyfold.operators.panel import CONFIRMED, PRELIMINARY
from tallyfold.sources.catalog import SourceTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DatasetSpec:
    """Build configuration for a series. Each family and scope is published as its own dataset.

    Attributes:
        tier: ``municipal`` combines one table per census; ``long`` uses national and prefecture
            tables that already cover multiple years.
        mode: Default mode for combining municipal editions. A build can override it.
        scopes: Sets of areas to publish separately, to avoid double counting within a dataset.
        without_areas: Areas in the source tables to exclude from the series.
        without_axes: Family dimensions that are absent from these tables.
        class_scheme: Class code list to use instead of the family's default.
        preliminary: Whether to append the family's preliminary counts.
    """

    title: str
    families: tuple[str, ...]
    tier: str
    mode: str = "union"
    scopes: tuple[str, ...] = ("all",)
    without_areas: tuple[str, ...] = ()
    without_axes: tuple[str, ...] = ()
    class_scheme: str | None = None
    preliminary: bool = False

    def mode_for(self, requested_mode: str | None) -> str:
        """Resolve the build mode. Long series already span multiple years and ignore overrides."""
        return (
            requested_mode if requested_mode and self.tier == "municipal" else self.mode
        )

    def parts(self) -> dict[tuple[str, str], list[str]]:
        """Map each (family, scope) to the name parts that identify its dataset in the series."""
        return {
            (family, scope): [family] * (len(self.families) > 1)
            + [scope] * (len(self.scopes) > 1)
            for family in self.families
            for scope in self.scopes
        }

    def family(self, name: str) -> FactFamily:
        """Return the family definition without the dimensions that this series excludes."""
        family = FAMILIES[name]
        axes = {
            code: axis
            for code, axis in family.axes.items()
            if code not in self.without_axes
        }
        return replace(family, axes=axes)

    def uses(self, table: SourceTable) -> bool:
        """Return whether a table belongs to this series. Its status may still be invalid."""
        if table.family not in self.families:
            return False
        if self.preliminary:
            return table.tier == self.tier or table.data_status == PRELIMINARY
        return table.tier == self.tier and table.data_status == CONFIRMED

    def sources(self, catalog: list[SourceTable], family: str) -> list[SourceTable]:
        """Return the source tables for one family of this series, confirmed tables first."""
        tables = [table for table in catalog if table.family == family]
        for table in tables:
            if table.data_status not in (CONFIRMED, PRELIMINARY):
                log.error(
                    "table %s is left out: its status is %r",
                    table.table_id,
                    table.data_status,
                )
        confirmed = [
            t for t in tables if t.tier == self.tier and t.data_status == CONFIRMED
        ]
        if not confirmed:
            raise InvalidInput(
                f"the catalog has no source table for {self.tier} {family}"
            )
        return confirmed + [
            t for t in tables if self.preliminary and t.data_status == PRELIMINARY
        ]


def _municipal_spec(
    title: str, family: str, mode: str = "fold", **options
) -> DatasetSpec:
    return DatasetSpec(title, (family,), "municipal", mode, **options)


def _long_series_spec(title: str, *families: str, **options) -> DatasetSpec:
    return DatasetSpec(
        title, families, "long", scopes=("national", "prefecture"), **options
    )


DATASET_SPECS = {
    "population_series_publish": _municipal_spec(
        "Population by sex", "population", preliminary=True
    ),
    "population_raw_series": _municipal_spec(
        "Population by sex, as printed", "population", "union"
    ),
    "age3_municipal_series": _municipal_spec(
        "Population by three age classes", "age3class"
    ),
    "age5_municipal_series": _municipal_spec(
        "Population by five-year age band", "age5year"
    ),
    "daynight_municipal_series": _municipal_spec(
        "Resident and daytime population", "daynight"
    ),
    "households_municipal_series": _municipal_spec("Households by type", "households"),
    "family_type_municipal_series": _municipal_spec(
        "Households by family type", "family_type"
    ),
    "labor_municipal_series": _municipal_spec(
        "Population by labour status", "labor_force"
    ),
    "industry_municipal_series": _municipal_spec("Workers by industry", "industry"),
    "occupation_municipal_series": _municipal_spec(
        "Workers by occupation", "occupation_major12"
    ),
    "population_prefecture_series": DatasetSpec(
        "Prefecture population by sex",
        ("population",),
        "long",
        without_areas=(NATION_CODE, *PSEUDO_AREAS),
        preliminary=True,
    ),
    "daynight_prefecture_series": _municipal_spec(
        "Prefecture resident and daytime population", "daynight", "prefecture"
    ),
    "age3_prefecture_series": DatasetSpec(
        "Prefecture population by three age classes",
        ("age3class",),
        "long",
        without_areas=(NATION_CODE,),
    ),
    "age5_long_series": _long_series_spec(
        "Long series of population by age band",
        "age5year",
        without_axes=("nationality_code",),
        class_scheme="age5year_long",
    ),
    "households_long_series": _long_series_spec(
        "Long series of households by type", "households", without_areas=PSEUDO_AREAS
    ),
    "family_type_long_series": _long_series_spec(
        "Long series of households by family type", "family_type"
    ),
    "labor_long_series": _long_series_spec(
        "Long series of population by labour status", "labor_force"
    ),
    "industry_long_series": _long_series_spec(
        "Long series of workers by industry", "industry"
    ),
    "occupation_long_series": _long_series_spec(
        "Long series of workers by occupation",
        "occupation_major12",
        "occupation_major10",
    ),
}
