"""Test conforming editions and deriving their missing rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyfold.errors import InvalidInput
from tallyfold.facts import FactSpec
from tallyfold.operators.conform import conform
from tallyfold.operators.labels import with_age_band
from tallyfold.operators.totals import (
    Remainder,
    add_remainder,
    add_missing_national_totals,
)
from tests.support import multiset, collect_rows

SPEC = FactSpec(("class_code",), ("amount", "members"), scope=("table_id",))
FACTS_SCHEMA = """table_id string, area_code string, class_code string, amount bigint, members bigint,
    area_level tinyint, area_name string, is_current boolean"""


def cell(value, **overrides):
    defaults = {
        "table_id": "T",
        "batch_id": 1,
        "tab_code": "count",
        "cat01_code": "whole",
        "cat02_code": "young",
        "area_code": "01201",
        "area_name": "town",
        "area_level": "4",
        "time_code": "2020000000",
    }
    return {**defaults, "value": value, **overrides}


def conformed(frame, *cells, has_area_axis=True):
    code_maps_df = frame(
        "code_maps",
        ("T", "tab", "count", None, None, None, False),
        ("T", "tab", "members", None, None, None, True),
        ("T", "cat01", "whole", None, "1", None, False),
        ("T", "cat02", "young", None, None, "110", False),
        ("T", "cat02", "85-89", None, None, "310", False),
        ("T", "cat02", "90+", None, None, "310", False),
        ("needs more", "cat09", "x", None, None, None, False),
    )
    tables = ("T", "unmapped", "needs more")
    catalog = [{"table_id": table, "has_area_axis": has_area_axis} for table in tables]
    return conform(
        frame("cube_cells", *cells), frame("source_tables", *catalog), code_maps_df
    )


def test_keeps_only_mapped_cells_with_valid_area_and_time(frame):
    result_df = conformed(
        frame,
        cell("10", cat03_code="an axis without a map"),
        cell("12.3", tab_code="rate"),
        cell("100", cat01_code="dense districts"),
        cell("100", cat02_code="subtotal"),
        cell("100", cat02_code=None),
        cell("100", time_code="2020000010"),
        cell("100", time_code=None),
        cell("100", area_code=None),
        cell("100", table_id="unmapped"),
    )
    assert collect_rows(result_df) == multiset(
        ("T", "01201", "town", 4, "0", "1", "110", 2020, 10, None, True)
    )


def test_missing_mapped_axis_raises_error_naming_table(frame):
    with pytest.raises(InvalidInput, match="table needs more is mapped on cat09"):
        conformed(frame, cell("100", table_id="needs more"))


def test_deduplicates_cells_and_sums_batches_revisions_and_merged_codes(frame):
    result_df = conformed(
        frame,
        *[cell("1", cat02_code="85-89")] * 50,
        cell("1", cat02_code="85-89", batch_id=2),
        cell("1", cat02_code="90+"),
        cell("1,000", cat02_code="90+"),
        cell("-", cat02_code="90+", batch_id=3),
        cell("***"),
    )
    assert collect_rows(result_df, "class_code", "amount") == multiset(
        ("310", 1003), ("110", None)
    )


def test_member_counts_require_matching_household_row(frame):
    result_df = conformed(
        frame,
        cell("50", area_name=None, area_level=""),
        cell("120", tab_code="members", area_name="former", area_level="7"),
        cell("50", area_code="no members", area_level=None),
        cell("120", area_code="only members", tab_code="members"),
    )
    assert collect_rows(
        result_df, "area_code", "area_name", "amount", "members", "is_current"
    ) == multiset(
        ("01201", "former", 50, 120, False), ("no members", "town", 50, None, None)
    )


def test_table_without_area_axis_defaults_to_national(frame):
    result_df = conformed(
        frame, cell("5", area_code=None, area_name=None), has_area_axis=False
    )
    assert collect_rows(result_df, "area_code", "area_name", "area_level") == multiset(
        ("00000", "全国", 1)
    )


def make_2020_facts(frame, *rows):
    return frame(FACTS_SCHEMA, *rows).withColumn("year", F.lit(2020))


def test_unknown_class_is_remainder_of_each_measure(frame):
    facts_df = make_2020_facts(
        frame,
        ("T", "full", "100", 105, 260, 2, "the total's name"),
        ("T", "full", "110", 70, 200, 7, "another name"),
        ("T", "full", "120", 60, 190),
        ("T", "full", "290", 30, None),
        *[("T", "negative", "100", 5), ("T", "negative", "110", 8)],
        *[("T", "null total", "100", None), ("T", "null total", "110", 8)],
        ("T", "no total", "110", 8),
        ("prints it", "full", "100", 1),
    )
    remainder = Remainder("999", "100", ("110", "280", "290"))
    added_df = add_remainder(
        facts_df, SPEC, remainder, F.col("table_id") == "T"
    ).exceptAll(facts_df)
    assert collect_rows(
        added_df, "area_code", "class_code", "amount", "members", "area_name"
    ) == multiset(
        ("full", "999", 5, 60, "the total's name"),
        ("negative", "999", -3, None, None),
        ("null total", "999", None, None, None),
    )


def test_remainder_subtracts_all_other_classes_by_default(frame):
    facts_df = make_2020_facts(
        frame, ("T", "A", "100", 100), ("T", "A", "110", 55), ("T", "A", "310", 40)
    )
    result_df = add_remainder(facts_df, SPEC, Remainder("999", "100"))
    assert collect_rows(result_df.filter("class_code = '999'"), "amount") == multiset(
        (5,)
    )


def test_adds_national_totals_only_to_tables_without_national_rows(frame):
    facts_df = make_2020_facts(
        frame,
        ("lacks", "01000", "0", 100, None, 2),
        ("lacks", "02000", "0", 200, None, 2),
        ("lacks", "01201", "0", 100, None, 4),
        ("lacks", "01000", "1", None, None, 2),
        ("prints", "00000", "0", 1, None, None),
        ("prints", "01000", "1", 100, None, 2),
    )
    added_df = (
        add_missing_national_totals(facts_df, SPEC)
        .exceptAll(facts_df)
        .drop("members", "year")
    )
    assert collect_rows(added_df) == multiset(
        ("lacks", "00000", "0", 300, 1, "全国", True),
        ("lacks", "00000", "1", 0, 1, "全国", True),
    )


def test_colliding_age_codes_are_resolved_by_tier(frame):
    labels_df = frame(
        "scheme string, code string, from_age int",
        *[
            ("age5year", "290", 90),
            ("age5year_long", "290", 80),
            ("age5year", "999", None),
        ],
    )
    facts_df = frame(
        "family string, area_code string, class_code string",
        *[
            ("age5year", "01201", "290"),
            ("age5year", "01000", "290"),
            ("age5year", "01202", "999"),
        ],
    )
    assert collect_rows(
        with_age_band(facts_df, labels_df), "area_code", "age_band"
    ) == multiset(("01201", 85), ("01000", 80), ("01202", None))
