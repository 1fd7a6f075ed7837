"""Tests for column expression helpers."""

from __future__ import annotations

import math
import random
from fractions import Fraction

import pytest
from pyspark.errors import SparkRuntimeException

from tallyfold.facts import FactSpec
from tallyfold.functions.areas import area_tier, is_current, prefecture_code
from tallyfold.functions.cells import is_observed_period, parse_count, period_year
from tallyfold.functions.codes import matches, recode
from tallyfold.functions.ratios import percent, ratio
from tests.support import multiset, collect_rows


def test_parse_count_handles_formatted_strings(frame):
    expected = {
        "17456": 17456,
        "1,234": 1234,
        "(12)": 12,
        " 7　": 7,
        "-40": -40,
        "12.3": 123,
        "5-5": None,
        "-": None,
        "***": None,
        "１２": None,
        "9" * 24: None,
        "": None,
        None: None,
    }
    cells = frame("value string", *[(text,) for text in expected])
    assert dict(cells.select("value", parse_count()).collect()) == expected


def test_time_codes_parse_to_year_and_observed_flag(frame):
    codes = ["2020000000", "2020000010", "2020000000\n", "２０２０000000", "202", None]
    cells = frame("time_code string", *[(code,) for code in codes])
    assert cells.select(period_year(), is_observed_period()).collect() == [
        (2020, True),
        (2020, False),
        (2020, False),
        (None, False),
        (None, False),
        (None, None),
    ]


def test_derives_tier_and_prefecture_from_area_code(frame):
    areas = frame(
        "area_code string, area_level tinyint", ("00000", 1), ("13000",), ("0120B", 7)
    )
    assert collect_rows(
        areas.select(area_tier(), prefecture_code(), is_current())
    ) == multiset(
        ("nation", "00000", True),
        ("prefecture", "13000", None),
        ("municipal", "01000", False),
    )


def reference_rounded_ratio(numerator, denominator, digits, multiplier):
    if numerator is None or not denominator:
        return None
    quotient = Fraction(numerator * multiplier * 10**digits, denominator)
    rounded_abs = math.floor(abs(quotient) + Fraction(1, 2))
    return (rounded_abs if quotient >= 0 else -rounded_abs) / 10**digits


def test_ratios_match_exact_arithmetic(frame):
    randint = random.Random(1).randint
    pairs = [
        *[(201, 200), (-201, 200), (201, -200), (-1, 10**6), (1, 2000), (0, 5)],
        *[
            (5, 0),
            (None, 5),
            (5, None),
            (201 * 10**16, 200 * 10**16),
            (2**63 - 1, 2**62),
        ],
        *[(randint(-500, 500), randint(-400, 400)) for _ in range(500)],
    ]
    actual = frame("n bigint, d bigint", *pairs).select(
        ratio("n", "d", 2), percent("n", "d")
    )
    assert actual.collect() == [
        (reference_rounded_ratio(n, d, 2, 1), reference_rounded_ratio(n, d, 1, 100))
        for n, d in pairs
    ]


def test_percent_does_not_round_to_negative_zero(frame):
    (value,) = (
        frame("n bigint, d bigint", (-1, 10**6)).select(percent("n", "d")).first()
    )
    assert str(value) == "0.0"


def test_unmapped_code_returns_null_or_raises_in_strict_mode(frame):
    codes = frame("sex string", ("110",), ("999",))
    assert collect_rows(codes.select(recode("sex", {"110": "1"}))) == multiset(
        ("1",), (None,)
    )
    with pytest.raises(SparkRuntimeException, match="unknown sex: 999"):
        codes.select(recode("sex", {"110": "1"}, strict=True)).collect()


def test_matches_uses_null_safe_equality(frame):
    cells = frame("a string, b int", ("x", None), ("x", 1), (None, None))
    assert collect_rows(cells.filter(matches({"a": "x", "b": None}))) == multiset(
        ("x", None)
    )


def test_fact_spec_is_inferred_from_published_schema(frame):
    published = frame(
        """area_code string, area_name string, area_level tinyint, family_type_code string,
        family_type string, family_type_level tinyint, year smallint, households bigint,
        household_members bigint, is_current boolean"""
    )
    assert FactSpec.of(published) == FactSpec(
        ("family_type_code", "family_type", "family_type_level"),
        ("households", "household_members"),
        scope=(),
    )
