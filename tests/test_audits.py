"""Tests for area audits and fact-level data quality checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyfold.census.families import is_grand_total
from tallyfold.errors import InvalidInput
from tallyfold.operators import area_audit, sanity
from tallyfold.plans.quality.figures import cell_profile_approx
from tallyfold.runtime.lookups import measure
from tests.support import multiset, connect_duckdb, collect_rows

TOTALS_SCHEMA = "area_code string, year smallint, amount bigint, area_name string"
CLOSURE_SCHEMA = "code string, base_code string"
KNOWN_AREAS_SCHEMA = "area_code string, last_seen smallint"


def test_conservation_requires_exact_allowed_difference(frame):
    national_rows = [("00000", year, 100) for year in (1980, 1985, 1990, 1995, 2000)]
    municipal_rows = [
        ("A", 1980, 63),
        ("A", 1985, 100),
        ("A", 1990, 100),
        ("A", 2000, None),
        ("A", 2005, 1),
    ]
    totals = frame(TOTALS_SCHEMA, *national_rows, *municipal_rows, ("01000", 1990, 100))
    report = area_audit.conservation(totals, {1980: 37, 1985: 37}, scope=())
    assert collect_rows(
        report, "year", "atom_sum", "diff", "ok", "allowed"
    ) == multiset(
        (1980, 63, 37, True, True),
        (1985, 100, 0, False, False),
        (1990, 100, 0, True, False),
        (1995, None, None, False, False),
        (2000, 0, 100, False, False),
    )


def test_each_family_has_its_own_grand_total(frame):
    facts = frame(
        "family string, sex_code string, nationality_code string, class_code string",
        *[
            ("age3class", "0", "0", "0"),
            ("age3class", "1", "0", "0"),
            ("age5year", "0", "0", "0"),
        ],
        *[("age5year", "0", "0", "100"), ("age5year", "0", "1", "100")],
    )
    totals = facts.filter(is_grand_total("age3class", "age5year"))
    assert collect_rows(totals, "family", "class_code") == multiset(
        ("age3class", "0"), ("age5year", "100")
    )


def test_orphans_are_areas_that_do_not_resolve_to_a_base_year_area(frame):
    totals = frame(
        TOTALS_SCHEMA,
        *[
            ("present", 2020, None),
            ("merged", 2000, 5),
            ("misled", 2020, 6),
            ("new", 2025, 7),
        ],
        ("vanished", 1995, 99, "an earlier name"),
        *[
            ("vanished", 2000, 3, "its name"),
            ("vanished", 2000, 4),
            ("vanished", 2025, 1),
        ],
        *[("uncounted", 1995, 8, "an earlier name"), ("uncounted", 2000, None)],
    )
    closure = measure(frame(CLOSURE_SCHEMA, ("merged", "present"), ("misled", "typo")))
    assert collect_rows(area_audit.orphans(totals, closure, 2020)) == multiset(
        ("vanished", "its name", 2000, 7, "vanished"),
        ("uncounted", None, 2000, None, "uncounted"),
        ("misled", None, 2020, 6, "typo"),
    )


def test_event_is_dangling_only_if_successor_is_unresolvable(frame):
    events = frame(
        "merger_events", ("A", "between", 2001), ("between", "C", 2002), ("B", "c")
    )
    result = area_audit.find_dangling_events(
        events, measure(frame(KNOWN_AREAS_SCHEMA, ("C", 2020)))
    )
    assert collect_rows(result) == multiset(("B", "c", None, None))


def test_event_is_stale_if_terminal_successor_was_last_seen_before_it(frame):
    events = frame(
        "merger_events",
        *[
            ("A", "gone", 2015),
            ("B", "via", 2015),
            ("C", "gone", 2005),
            ("D", "gone", None),
        ],
        ("E", "unknown", 2015),
    )
    known_areas = measure(frame(KNOWN_AREAS_SCHEMA, ("gone", 2005), ("via", 2020)))
    result = area_audit.find_stale_events(
        events, known_areas, measure(frame(CLOSURE_SCHEMA, ("via", "gone")))
    )
    assert collect_rows(result, "old_code", "terminal_code", "last_seen") == multiset(
        ("A", "gone", 2005), ("B", "gone", 2005)
    )


def test_allowlist_exempts_exact_value_not_entire_row(frame):
    measures = ["households", "members"]
    facts = frame(
        "area_code string, households bigint, members bigint",
        *[("A", -100, -100), ("A", -101, None), ("B", -100, 0), ("C", None, None)],
    )
    allowlist = [
        sanity.AllowedNegative({"area_code": "A"}, "households", -100, "known"),
        sanity.AllowedNegative({"area_code": "C"}, "members", -1, "stale"),
    ]
    negatives = sanity.find_negative_values(facts, ["area_code"], measures, allowlist)
    assert collect_rows(negatives) == multiset(
        ("A", "households", -100, True),
        ("A", "members", -100, False),
        ("A", "households", -101, False),
        ("B", "households", -100, False),
    )
    assert collect_rows(sanity.count_pin_hits(negatives, allowlist)) == multiset(
        ("area_code=A", "households", -100, "known", 1),
        ("area_code=C", "members", -1, "stale", 0),
    )
    assert collect_rows(
        sanity.summarise_measures(facts, [], measures, allowlist)
    ) == multiset((4, 2, 4, 1))


def test_statuses_must_match_exactly(frame):
    statuses = ["confirmed", "preliminary", "Confirmed", "", None, None]
    facts = frame("data_status string, year int", *zip(statuses, range(6)))
    assert collect_rows(sanity.unknown_statuses(facts, [])) == multiset(
        ("Confirmed", 1, 2, 2), ("", 1, 3, 3), (None, 2, 4, 5)
    )
    with pytest.raises(InvalidInput, match="data_status"):
        sanity.unknown_statuses(facts.drop("data_status"), [])


def test_subtotals_are_compared_with_their_direct_children_only(frame):
    parents = {"100": None, "110": "100", "120": "110", "290": "100", "180": "unlisted"}
    labels = frame("code string, parent_code string", *parents.items())
    labels = labels.withColumn("scheme", F.lit("f"))
    facts = frame(
        "area_code string, class_code string, amount bigint",
        *[("A", "100", 10), ("A", "110", 6), ("A", "120", 5), ("A", "290", 4)],
        *[("no children", "100", 3), ("no total", "290", 1)],
        *[("null total", "unlisted", None), ("null total", "180", 2)],
    ).withColumn("family", F.lit("f"))
    assert collect_rows(
        sanity.find_subtotal_mismatches(facts, labels, ["area_code", "class_code"])
    ) == multiset(
        ("A", "110", 6, 5, 1),
        ("no children", "100", 3, 0, 3),
        ("null total", "unlisted", 0, 2, -2),
    )


def test_hash_collisions_are_not_reported_as_duplicates(frame):
    cells = frame(
        "a string, b string, time_code string, value string",
        *[("x", None, "t", "1"), (None, "x", "t", "1")],
        *[("y", None, "t", "1"), ("y", None, "twin", "1"), ("y", None, None, None)],
    )
    assert cells.select(F.xxhash64("a", "b")).distinct().count() == 2
    assert collect_rows(sanity.find_duplicate_cells(cells, ["a", "b"])) == multiset(
        ("y", None, 3, 2, 1)
    )


def test_approximate_cell_profile_is_within_tolerance(spark, large_census):
    exact = connect_duckdb(large_census).execute(
        """SELECT table_id, count(*), count(DISTINCT area_code), list(n ORDER BY n) FILTER (n = n)
        FROM (SELECT *, try_cast(regexp_replace(value, '[^0-9-]', '', 'g') AS BIGINT) AS n
              FROM cube_cells)
        GROUP BY table_id"""
    )
    profiles = {
        row.table_id: row for row in cell_profile_approx(spark, large_census).collect()
    }
    for table_id, n_rows, n_areas, counts in exact.fetchall():
        profile = profiles.pop(table_id)
        assert (profile.n_rows, profile.n_unreadable) == (n_rows, n_rows - len(counts))
        assert profile.approx_areas == pytest.approx(n_areas, rel=0.03, abs=1)
        rank_tolerance = len(counts) // 500 + 1
        for value, quantile in ((profile.p50, 0.5), (profile.p99, 0.99)):
            rank = int(quantile * len(counts))
            assert (
                value in counts[max(rank - rank_tolerance, 0) : rank + rank_tolerance]
            )
    assert not profiles
