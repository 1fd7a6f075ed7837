"""Tests for indicator edge cases: missing values, zero denominators, ties and half-up rounding."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyfold.operators import indicators
from tallyfold.operators.ranking import add_row_number, rank_descending
from tests.support import multiset, collect_rows

BY_CLASS_SCHEMA = "area_code string, class_code string, amount bigint, sex_code string"
BY_YEAR_SCHEMA = "area_code string, year smallint, amount bigint, members bigint"
AREA_KEY = ["area_code"]


def test_aging_rate_excludes_totals_and_unknown_ages(frame):
    facts = frame(
        BY_CLASS_SCHEMA,
        *[
            ("A", "0", 9999),
            ("A", "9", 50),
            ("A", "2", 1999),
            ("A", "3", 1),
            ("A", "3", None),
        ],
        *[("empty", "3", 0), ("no elderly", "1", 5), ("only total", "0", 5)],
    )
    assert collect_rows(indicators.compute_aging_rate(facts, AREA_KEY)) == multiset(
        ("A", 1, 2000, 0.1),
        ("empty", 0, 0, None),
        ("no elderly", None, 5, None),
        ("only total", None, None, None),
    )


def test_participation_rate_requires_both_labor_statuses(frame):
    facts = frame(
        BY_CLASS_SCHEMA,
        *[
            ("A", "110", 3, "0"),
            ("A", "140", 1, "0"),
            ("A", "999", 9, "0"),
            ("A", "110", 3, "1"),
        ],
    )
    assert collect_rows(
        indicators.compute_participation_rate(facts, AREA_KEY)
    ) == multiset(("A", 75.0, None, None))


def test_trend_label_uses_rounded_change(frame):
    counts = {"flat": (10_000, 9_996), "down": (10_000, 9_995), "from nothing": (0, 5)}
    rows = [
        (area, year, n)
        for area, amounts in counts.items()
        for year, n in zip((1980, 2020), amounts)
    ]
    change = indicators.compute_change_between(
        frame(BY_YEAR_SCHEMA, *rows, ("new", 2020, 1)), AREA_KEY, 1980, 2020
    )
    assert collect_rows(change, "area_code", "change_pct", "trend") == multiset(
        ("flat", 0.0, "増加"), ("down", -0.1, "減少"), ("from nothing", None, None)
    )


def test_rebase_does_not_fall_back_when_base_year_value_is_missing(frame):
    series = frame(
        BY_YEAR_SCHEMA,
        *[
            ("A", 1985, 200, None),
            ("A", 1990, 201, 7),
            ("A", 1995, None, 8),
            ("B", 1990, 4, 4),
        ],
    )
    indices = {"index": "amount", "members_index": "members"}
    expected_a = [
        ("A", 1985, 100.0, None),
        ("A", 1990, 100.5, None),
        ("A", 1995, None, None),
    ]
    columns = ("area_code", "year", *indices)
    assert collect_rows(
        indicators.rebase(series, AREA_KEY, indices, 1985), *columns
    ) == multiset(*expected_a)
    assert collect_rows(
        indicators.rebase(series, AREA_KEY, indices), *columns
    ) == multiset(*expected_a, ("B", 1990, 100.0, 100.0))


def test_collect_history_preserves_null_positions(frame):
    facts = frame(
        BY_YEAR_SCHEMA,
        ("A", 2020, 1),
        ("A", 1980, 5),
        ("A", 2000, None),
        ("A", 2020, 2),
    )
    assert collect_rows(indicators.collect_history(facts, AREA_KEY)) == multiset(
        ("A", [1980, 2000, 2020], [5, None, 3])
    )


def test_shares_use_published_total_as_denominator(frame):
    facts = frame(
        BY_CLASS_SCHEMA,
        *[("A", "100", 200), ("A", "150", 10), ("A", "160", 20), ("A", "120", 99)],
        *[
            ("null total", "100", None),
            ("null total", "150", 1),
            ("no total", "150", 1),
        ],
    )
    shares = indicators.compute_class_shares(facts, AREA_KEY).filter(
        "class_code = '150'"
    )
    assert collect_rows(shares, "area_code", "share_pct") == multiset(
        ("A", 5.0), ("null total", None), ("no total", None)
    )
    grouped = indicators.compute_group_shares(
        facts, {"150": "parent", "160": "parent"}, AREA_KEY
    )
    assert collect_rows(grouped) == multiset(
        ("A", "parent", 30, 15.0), ("null total", "parent", 1, None)
    )


def test_rank_classes_breaks_ties_by_code_and_sorts_nulls_last(frame):
    amounts = {"100": 99, "110": None, "120": 5, "130": 7, "140": 5}
    facts = frame(BY_CLASS_SCHEMA, *[("A", *item) for item in amounts.items()])
    assert collect_rows(
        indicators.rank_classes(facts, AREA_KEY), "class_code", "class_rank"
    ) == multiset(("130", 1), ("120", 2), ("140", 3), ("110", 4))


def make_skewed_df(frame):
    choice = random.Random(3).choice
    rows = [
        (choice(["hot"] * 6 + ["a", None]), choice([None, *range(9)]), n)
        for n in range(400)
    ]
    return frame("team string, score int, id int", *rows)


def test_range_partitioned_row_number_matches_window_function(frame, as_if_large):
    df = make_skewed_df(frame)
    order = [F.desc_nulls_last("score"), "id"]
    team_row_number = F.row_number().over(Window.partitionBy("team").orderBy(*order))
    assert collect_rows(add_row_number(df, ["team"], order, "n")) == collect_rows(
        df.select("*", team_row_number)
    )
    running_even_count = F.expr("count_if(id % 2 = 0)").over(Window.orderBy(*order))
    assert collect_rows(
        add_row_number(df, [], order, "n", counting="id % 2 = 0")
    ) == collect_rows(df.select("*", running_even_count))


def test_histogram_rank_matches_window_function(frame, as_if_large):
    df = make_skewed_df(frame).dropna()
    window_rank = F.rank().over(Window.partitionBy("team").orderBy(F.desc("score")))
    ranked = rank_descending(df, ["team"], "score", "n")
    assert collect_rows(ranked) == collect_rows(df.select("*", window_rank))
