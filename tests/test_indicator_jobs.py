"""Tests for indicator jobs, using synthetic census data and hand-calculated expected values."""

from __future__ import annotations

import pytest

from tallyfold.plans.registry import discover_jobs
from tests.support import multiset, page, response, collect_rows, write_census

# The village merges into the town in 2018, but is still reported separately in 2020.
TOWN = "01201"
VILLAGE = "01301"
NORTH = "01000"
NATION = "00000"


def people(
    family, area, year, counts_by_class: dict, sex="0", nationality="0"
) -> list[tuple]:
    return [
        (area, None, None, 1, family, sex, nationality, code, year, n)
        for code, n in counts_by_class.items()
    ]


PERSON_FACTS = [
    *people("population", VILLAGE, 1980, {"0": 800}),
    *people("population", TOWN, 2020, {"0": 900}),
    *people("population", VILLAGE, 2020, {"0": 101}),
    *people("population", TOWN, 2020, {"0": 7}, sex="1"),
    *people("population", TOWN, 2025, {"0": 7}),
    *people("age3class", TOWN, 2020, {"0": 999, "1": 10, "2": 40, "3": 20, "9": 5}),
    *people("age3class", VILLAGE, 2020, {"3": 10}),
    *people("age3class", TOWN, 1975, {"3": 1}),
    *people("age3class", NORTH, 2020, {"0": 999, "1": 1, "2": 1, "3": 1, "9": 5}),
    *people("age3class", NORTH, 2020, {"3": 50}, sex="2"),
    *people("age3class", NATION, 2020, {"3": 77}),
    *people("age5year", TOWN, 2020, {"100": 99, "110": 6, "310": 2, "999": 1}, sex="1"),
    *people("age5year", TOWN, 2020, {"110": 5}, sex="1", nationality="1"),
    *people("age5year", NORTH, 2020, {"310": 8}, sex="2"),
    *people("age5year", NORTH, 2020, {"100": 99, "310": 9, "999": 1}),
    *people("daynight", TOWN, 2020, {"0": 400, "1": 501}),
    *people("daynight", VILLAGE, 2020, {"0": 100}),
    *people("daynight", NORTH, 2020, {"0": 0, "1": 3}),
    *people(
        "labor_force", TOWN, 2020, {"100": 2000, "110": 800, "120": 775, "130": 25}
    ),
    *people("labor_force", TOWN, 2020, {"130": 9}, sex="1"),
    *people(
        "industry", TOWN, 2020, {"100": 99, "160": 1, "170": 2, "200": 3, "290": 4}
    ),
    *people("industry", TOWN, 2020, {"170": 9}, sex="2"),
    *people("industry", VILLAGE, 2020, {"120": 9}),
]
HOUSEHOLD_FACTS = [
    (area, None, None, batch, *rest)
    for area, batch, *rest in [
        (TOWN, 1, "households", "110", 2020, 5, 10),
        (TOWN, 2, "households", "110", 2020, 3, 7),
        (TOWN, 1, "households", "100", 2020, 9, 99),
        (TOWN, 1, "households", "110", 2010, 6, None),
        (VILLAGE, 1, "households", "110", 2020, 2, 6),
        (TOWN, 1, "family_type", "100", 2020, 16, None),
        (VILLAGE, 1, "family_type", "290", 2020, 1, None),
    ]
]
LABELS = [
    ("age3class", "3", "old"),
    ("age5year", "110", "0-4", None, None, 0),
    ("age5year", "310", "100+", None, None, 100),
    ("age5year_long", "310", "85+", None, None, 85),
    ("daynight", "1", "by day"),
]
CATALOG = [
    (
        table,
        "population",
        "municipal",
        2020,
        "confirmed",
        order,
        None,
        True,
        False,
        *metadata,
    )
    for table, order, *metadata in [
        ("T", 2, "unused", "unused", "unused"),
        ("U", 1, "first", "office", None),
    ]
]
CITATION_TEMPLATE = "出典：「Count {}」を加工して作成"

EXPECTED = {
    "municipality_profile": [(TOWN, 1001, 125.1, 37.5, 100.2, 2.3, 6.3)],
    "unemployment_rate": [(TOWN, 2020, 25, 800, 3.13)],
    "household_size": [
        (TOWN, 2020, 8, 17, 2.13),
        (TOWN, 2010, 6, None, None),
        (VILLAGE, 2020, 2, 6, 3.0),
    ],
    "industry_pivot": [
        (TOWN, 2020, 2, 4, 1, 3),
        (VILLAGE, 2020, None, None, None, None),
    ],
    "source_catalog": [
        (
            *("population", "municipal", 3, "U, T, T", "first / a / b", "office"),
            f" / {CITATION_TEMPLATE.format('a')} / {CITATION_TEMPLATE.format('b')}",
        )
    ],
    "source_meta_pairs": [
        ("T", batch, *pair)
        for batch, title in enumerate("bab")
        for pair in [
            ("dataset_id", "T"),
            ("stat_name", "Count"),
            ("title", title),
            ("provider", ""),
            ("survey_date", ""),
            ("citation", CITATION_TEMPLATE.format(title)),
        ]
    ],
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_census(
        tmp_path_factory.mktemp("indicators"),
        person_facts=PERSON_FACTS,
        household_facts=HOUSEHOLD_FACTS,
        code_labels=LABELS,
        merger_events=[(VILLAGE, TOWN, 2018)],
        source_tables=CATALOG,
        cube_pages=[
            page(n, response(title=title), batch=n) for n, title in enumerate("bab")
        ],
    )


@pytest.mark.parametrize("job", EXPECTED)
def test_job_output_matches_expected_rows(spark, data_dir, job):
    assert collect_rows(discover_jobs()[job](spark, data_dir)) == multiset(
        *EXPECTED[job]
    )
