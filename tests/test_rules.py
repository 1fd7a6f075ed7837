"""Test each built-in rule on synthetic data against hand-computed sums and exception years."""

from __future__ import annotations

import pytest

from tallyfold.census.rules import ALL_RULES
from tallyfold.plans.reconciliation.comparisons import accepted_differences, run_rules
from tests.support import multiset, write_census

YEARS = range(1920, 2026, 5)

# VILLAGE merges into TOWN, which moves it from prefecture 02 to 01.
TOWN = "01201"
VILLAGE = "02301"
NORTH = "01000"
NATION = "00000"

# (area, family, sex, nationality, class, count). Each count is a power of two or uses a distinct
# digit, so a sum identifies the rows that contributed to it.
PEOPLE = [
    (TOWN, "population", "0", "0", "0", 1000),
    (VILLAGE, "population", "0", "0", "0", 200),
    (TOWN, "population", "1", "0", "0", 30),
    (VILLAGE, "age3class", "0", "0", "0", 1200),
    *[(TOWN, "age3class", "0", "0", code, 10**n) for n, code in enumerate("1239")],
    (VILLAGE, "age5year", "0", "0", "100", 1200),
    *[
        (VILLAGE, "age5year", "0", "0", code, 2**n)
        for n, code in enumerate(
            ["110", "130", "140", "230", "240", "280", "310", "999"]
        )
    ],
    *[
        (TOWN, "age5year", sex, "1", "100", n)
        for sex, n in (("0", 900), ("1", 20), ("2", 400))
    ],
    *[(TOWN, "age5year", "0", "1", code, n) for code, n in (("110", 800), ("999", 70))],
    (NORTH, "age5year", "0", "0", "310", 96),
    (NATION, "age5year", "0", "0", "310", 97),
    *[(TOWN, "daynight", "0", "0", code, n) for code, n in (("0", 1100), ("1", 5))],
    *[
        (area, family, sex, "0", "100", size * n)
        for n, family in enumerate(
            ["industry", "occupation_major12", "labor_force", "occupation_major10"], 1
        )
        for area, sex, size in (
            (VILLAGE, "0", 10),
            (TOWN, "1", 1),
            (NORTH, "1", 100),
            (NATION, "1", 1000),
        )
    ],
]
HOUSEHOLDS = [
    (area, family, size * n, size * (n + 2))
    for n, family in enumerate(["households", "family_type"], 1)
    for area, size in ((VILLAGE, 10), (TOWN, 1), (NORTH, 100), (NATION, 1000))
]
LABELS = [
    ("age5year", "110", None, None, None, 0),
    ("age5year", "280", None, None, None, 85),
    ("age5year", "310", None, None, None, 100),
    ("age5year_long", "310", None, None, None, 85),
]


def until(last_year: int, first_year: int = 1920) -> set[int]:
    return set(range(first_year, last_year + 1, 5))


# Rule -> ((hub, other) sums per key in any year, out-of-scope years, known-difference years).
EXPECTED = {
    "C1": ([(1200, 1200), (30, 0)], {2025}, {2005}),
    "C3": ([(1200, 1200), (30, 0)], {2025}, set()),
    "C2": ([(1, 3), (10, 12), (100, 112)], {2025}, {2005}),
    "C4": ([(0, 1), (96, 96)], until(1975), until(2005, 1980)),
    "C5": ([(1200, 1100)], {1980, 1985, 2025}, until(2005, 1990)),
    "J1": ([(1200, 900), (30, 20), (0, 400)], {1980, 1985, 2025}, set()),
    "J2": ([(900, 870), (20, 0), (400, 0)], set(), {2005}),
    "J3": ([(900, 420)], set(), set()),
    "H1": ([(100, 11)], until(1980), until(2000, 1985)),
    "H2": ([(300, 33)], until(2010), set()),
    "F1": ([(200, 22)], {1995, 2000}, set()),
    "F2": ([(400, 44)], {1995, 2000, 2015, 2020}, set()),
    "I1": ([(100, 11)], set(), set()),
    "O1": ([(200, 22)], set(), set()),
    "L1": ([(300, 33)], until(2000), set()),
    "G_age5year": ([(97, 96)], set(), until(1955) - {1940}),
    "G_households": ([(1000, 100)], set(), {1960}),
    "G_family_type": ([(2000, 200)], set(), set()),
    "G_industry": ([(1000, 100)], {1995, 2000}, set()),
    "G_occupation_major12": ([(2000, 200)], {1995, 2000}, set()),
    "G_labor_force": ([(3000, 300)], set(), {1950, 1960, 1965, 1985}),
    "G_occupation_major10": ([(4000, 400)], until(1975, 1950), until(1995, 1980)),
}
PINS = {
    "C4": [8666, 8600, 8648, 8508, 8160, 28574],
    "C5": [326357, 130973, 228561, 482341],
    "H1": [2324, 2368, 2420, 2488],
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_census(
        tmp_path_factory.mktemp("rules"),
        person_facts=[
            (area, None, None, 1, *codes, year, count)
            for area, *codes, count in PEOPLE
            for year in YEARS
        ],
        household_facts=[
            (area, None, None, 1, family, "100", year, *measures)
            for area, family, *measures in HOUSEHOLDS
            for year in YEARS
        ],
        code_labels=LABELS,
        merger_events=[(VILLAGE, TOWN, 2018)],
    )


@pytest.fixture(scope="module")
def compared(spark, data_dir):
    return run_rules(spark, data_dir, ALL_RULES).collect()


@pytest.mark.parametrize("rule", [rule.name for rule in ALL_RULES])
def test_rule_has_expected_sums_and_exception_years(compared, rule):
    expected_sums, out_of_scope_years, known_diff_years = EXPECTED[rule]
    rows = [row for row in compared if row.rule == rule]
    assert multiset(
        *[(row.hub, row.other) for row in rows if row.year == 2010]
    ) == multiset(*expected_sums)
    assert {row.year for row in rows if row.status == "scope_out"} == out_of_scope_years
    assert {row.year for row in rows if row.status == "known_diff"} == known_diff_years
    assert any(row.status == "bound" for row in rows) == (rule == "J1")


def test_differences_that_deviate_from_pinned_values_are_not_accepted(spark, data_dir):
    pinned_rows = (
        accepted_differences(spark, data_dir).filter("pin IS NOT NULL").collect()
    )
    observed_diffs = {"C4": 1, "C5": 100, "H1": 89}
    assert [(row.rule, row.pin, row.observed, row.accepted) for row in pinned_rows] == [
        (rule, pin, observed_diffs[rule], False)
        for rule, pins in PINS.items()
        for pin in pins
    ]
