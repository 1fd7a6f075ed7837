"""Test every series and both edition exports on a synthetic census with hand-computed results."""

from __future__ import annotations

import pytest

from tallyfold.census.datasets import DATASET_SPECS
from tallyfold.facts import FactSpec
from tallyfold.plans.series.build import build_series
from tests.support import axis, multiset, page, response, collect_rows, write_census

# VILLAGE merges into TOWN, which is in a different prefecture.
TOWN = "01201"
VILLAGE = "02301"
NORTH = "01000"
SOUTH = "02000"
NATION = "00000"
DENSE = "00100"

# Tier -> (year, {area: (level, size)}). Each cell value is the area size times the class count.
TIERS = {
    "municipal": (2015, {TOWN: ("4", 1), VILLAGE: ("4", 10), NORTH: ("2", 100)}),
    "long": (1950, {NATION: ("1", 1000), NORTH: ("2", 200), DENSE: ("2", 30)}),
}
COUNTS_BY_FAMILY = {
    "population": {"0": 9},
    "age3class": {"0": 9, "1": 1, "2": 2, "3": 4},
    "age5year": {"100": 9, "110": 1, "310": 2},
    "daynight": {"0": 9, "1": 8},
    "households": {"100": 9, "110": 7},
    "family_type": {"100": 9, "110": 1, "120": 1, "280": 2, "290": 3},
    "labor_force": {"100": 9, "110": 3, "130": 2, "140": 1},
    "industry": {"100": 9, "120": 6},
    "occupation_major12": {"100": 9, "110": 5},
    "occupation_major10": {"100": 9, "110": 4},
}

MERGED_AREA_SIZES = {TOWN: 11}
LONG_TIER_SIZES = {NATION: 1000, NORTH: 200, DENSE: 30}

# Series -> (family, year, area sizes, counts of derived classes).
EXPECTED = {
    "population_series_publish": ("population", 2015, MERGED_AREA_SIZES, {}),
    "population_raw_series": (
        "population",
        2015,
        {TOWN: 1, VILLAGE: 10, NORTH: 100, NATION: 100},
        {},
    ),
    "age3_municipal_series": ("age3class", 2015, MERGED_AREA_SIZES, {"9": 2}),
    "age5_municipal_series": ("age5year", 2015, MERGED_AREA_SIZES, {}),
    "daynight_municipal_series": ("daynight", 2015, MERGED_AREA_SIZES, {}),
    "households_municipal_series": ("households", 2015, MERGED_AREA_SIZES, {}),
    "family_type_municipal_series": (
        "family_type",
        2015,
        MERGED_AREA_SIZES,
        {"999": 3},
    ),
    "labor_municipal_series": ("labor_force", 2015, MERGED_AREA_SIZES, {"999": 5}),
    "industry_municipal_series": ("industry", 2015, MERGED_AREA_SIZES, {}),
    "occupation_municipal_series": ("occupation_major12", 2015, MERGED_AREA_SIZES, {}),
    "population_prefecture_series": ("population", 1950, {NORTH: 200}, {}),
    "daynight_prefecture_series": ("daynight", 2015, {NORTH: 1, SOUTH: 10}, {}),
    "age3_prefecture_series": ("age3class", 1950, {NORTH: 200, DENSE: 30}, {"9": 2}),
    "age5_long_series": ("age5year", 1950, LONG_TIER_SIZES, {"999": 6}),
    "households_long_series": ("households", 1950, {NATION: 1000, NORTH: 200}, {}),
    "family_type_long_series": ("family_type", 1950, LONG_TIER_SIZES, {"999": 3}),
    "labor_long_series": ("labor_force", 1950, LONG_TIER_SIZES, {"999": 5}),
    "industry_long_series": ("industry", 1950, LONG_TIER_SIZES, {}),
    "occupation_long_series": ("occupation_major12", 1950, LONG_TIER_SIZES, {}),
}


def make_source_table(family: str, tier: str) -> dict:
    """Build source table data for a family and tier, as raw pages or decoded cells."""
    table_id, (year, areas) = f"{family}-{tier}", TIERS[tier]
    derives_classes = (family, tier) != ("age5year", "municipal")
    catalog_row = (
        table_id,
        family,
        tier,
        year,
        "confirmed",
        1,
        None,
        True,
        derives_classes,
        "t",
        "p",
        "c",
    )
    rows_by_table = {
        "source_tables": [catalog_row],
        "code_maps": [
            (table_id, "tab", f"c{code}", None, None, code, False)
            for code in COUNTS_BY_FAMILY[family]
        ],
    }
    cells = [
        (f"c{code}", area, level, f"{year}000000", str(size * count))
        for area, (level, size) in areas.items()
        for code, count in COUNTS_BY_FAMILY[family].items()
    ]
    if family == "population":
        values = [
            dict(zip(("@tab", "@area", "@level", "@time", "$"), cell)) for cell in cells
        ]
        area_axis = axis(
            "area", *[(area, "name", level) for area, (level, _) in areas.items()]
        )
        body = response(values, [axis("tab"), axis("time"), area_axis])
        return rows_by_table | {"cube_pages": [page(year, body, table=table_id)]}
    columns = ("table_id", "tab_code", "area_code", "area_level", "time_code", "value")
    return rows_by_table | {
        "cube_cells": [dict(zip(columns, (table_id, *cell))) for cell in cells],
        "area_nodes": [
            (table_id, area, "name", int(level)) for area, (level, _) in areas.items()
        ],
    }


def make_cells(
    family: str, year: int, area_sizes: dict, derived_counts: dict
) -> list[tuple]:
    counts = COUNTS_BY_FAMILY[family] | derived_counts
    return [
        (area, code, year, size * n)
        for area, size in area_sizes.items()
        for code, n in counts.items()
    ]


def extract_published_cells(df):
    """Collect the area, last code column (sex for population data), year and first measure."""
    code_column = [column for column in df.columns if column.endswith("_code")][-1]
    return collect_rows(
        df, "area_code", code_column, "year", FactSpec.of(df).measures[0]
    )


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    tables = {
        "code_labels": [
            ("prefecture", code, "name", 2, "R1") for code in (NORTH, SOUTH)
        ],
        "merger_events": [(VILLAGE, TOWN, 2018)],
    }
    for family in COUNTS_BY_FAMILY:
        for tier in TIERS:
            for name, rows in make_source_table(family, tier).items():
                tables.setdefault(name, []).extend(rows)
    return write_census(tmp_path_factory.mktemp("recipes"), **tables)


@pytest.fixture(scope="module")
def built(spark, data_dir):
    return build_series(spark, data_dir)


@pytest.mark.parametrize("name", DATASET_SPECS)
def test_series_has_expected_areas_classes_and_years(built, name):
    expected = make_cells(*EXPECTED[name])
    if name == "occupation_long_series":
        expected += make_cells("occupation_major10", 1950, LONG_TIER_SIZES, {})
    assert extract_published_cells(built[name].require()) == multiset(*expected)
