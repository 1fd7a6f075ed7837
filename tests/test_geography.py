"""Tests for leaf area detection, aggregation to base-year boundaries, rollups and panels."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyfold.errors import CheckFailed, InvalidInput
from tallyfold.facts import FactSpec
from tallyfold.operators import panel
from tallyfold.operators.fold import crosswalk, fold, remap_to_base_code
from tallyfold.operators.leaves import find_leaves, mark_leaves
from tallyfold.operators.rollup import roll_up
from tallyfold.runtime.lookups import measure
from tests.support import multiset, get_physical_plan, collect_rows

FACTS_SCHEMA = """area_code string, year smallint, households bigint, members bigint, area_name string,
    area_level tinyint"""
CLOSURE_SCHEMA = "code string, base_code string"
SPEC = FactSpec(("class_code",), ("households", "members"))


@pytest.fixture
def facts(frame):
    def make_facts(*rows, family="households", class_code="100"):
        constants = {"family": F.lit(family), "class_code": F.lit(class_code)}
        return frame(FACTS_SCHEMA, *rows).withColumns(constants)

    return make_facts


def test_find_leaves_uses_per_table_area_levels(frame):
    hierarchy = [
        ("01000", "prefecture", 2, "00000"),
        ("01201", None, 4, "01000"),
        ("01201", None, 4, "01000"),
        ("01300", "district", 3, "01000"),
        ("0120B", "旧 town", 6, "01201"),
        ("27100", "city with wards", 4, "27000"),
        ("27102", "ordinary ward", 5, "27100"),
        ("13100", "ward group", 4, "13000"),
        ("13101", "capital ward", None, "13100"),
    ]
    tables = ("new", "old", "own", "unlisted")
    nodes = frame(
        "area_nodes", *[(table, *node) for table in tables for node in hierarchy]
    )
    catalog = frame(
        "source_tables",
        {"table_id": "new", "survey_year": 2020},
        {"table_id": "old", "survey_year": 2000},
        {"table_id": "own", "survey_year": 2000, "muni_levels": [4, 5]},
    )
    assert collect_rows(
        find_leaves(nodes, catalog), "table_id", "area_code"
    ) == multiset(
        *[("new", code) for code in ("01201", "27100", "13101")],
        *[("old", code) for code in ("01300", "13101")],
        *[("own", code) for code in ("01201", "27102", "13101")],
    )


def test_leaf_flag_is_scoped_to_source_table(frame):
    schema = "table_id string, area_code string"
    marked = mark_leaves(
        frame(schema, ("a", "01201"), ("b", "01201")), frame(schema, ("a", "01201"))
    )
    assert collect_rows(marked, "table_id", "is_leaf") == multiset(
        ("a", True), ("b", False)
    )


@pytest.fixture
def merging(facts, frame):
    household_facts = facts(
        ("A", 2005, 100, None, "old name", 3),
        ("B", 2005, 30, None, "b", 3),
        ("B", 2005, 10, None, "b", 3),
        ("lost", 2005, 7, None, "lost", 3),
        ("A", 2010, 150, 300, "z", 6),
        ("A", 2010, None, 5, "a", None),
    )
    family_type_facts = facts(
        ("A", 2010, 1, 1, "0 not this name", 1), family="family_type"
    )
    closure = measure(frame(CLOSURE_SCHEMA, ("B", "A"), ("lost", "nowhere")))
    return household_facts.unionByName(family_type_facts), closure


def test_fold_aggregates_merged_areas_and_preserves_totals(merging):
    folded = (
        fold(*merging, SPEC, 2010)
        .filter("family = 'households'")
        .drop("family", "class_code")
    )
    assert collect_rows(folded) == multiset(
        ("A", "a", 6, 2005, 140, None, True),
        ("A", "a", 6, 2010, 150, 305, True),
        ("nowhere", None, None, 2005, 7, None, None),
    )


def test_aggregated_crosswalk_matches_fold(as_if_large, merging):
    crosswalk_df = crosswalk(*merging, SPEC, 2010)
    assert crosswalk_df.count() == merging[0].count()
    sums = crosswalk_df.groupBy("family", "base_code", "base_name", "year").agg(
        *SPEC.sums()
    )
    columns = ("family", "area_code", "area_name", "year", *SPEC.measures)
    assert collect_rows(sums) == collect_rows(fold(*merging, SPEC, 2010), *columns)


def test_crosswalk_uses_one_sort_merge_join_without_broadcast(as_if_large, merging):
    facts_df, closure = merging
    crosswalk_df = crosswalk(facts_df.replace("family_type", None), closure, SPEC, 2010)
    assert get_physical_plan(crosswalk_df).count(") SortMergeJoin") == 1
    assert collect_rows(
        crosswalk_df.filter("family IS NULL"), "base_code", "base_name"
    ) == multiset(("A", None))


def test_prefecture_codes_are_never_remapped(facts, frame):
    remapped = remap_to_base_code(
        facts(("13000", 2005, 1)), measure(frame(CLOSURE_SCHEMA, ("13000", "13101")))
    )
    assert collect_rows(remapped, "area_code") == multiset(("13000",))


@pytest.fixture
def labels(frame):
    return frame(
        "code_labels",
        ("prefecture", "13000", "east", 2, "R3"),
        ("prefecture", "14000", "bay", 2, "R3"),
        ("region", "R3", "plain", 0),
    )


def test_roll_up_sums_leaves_by_code_prefix(facts, labels):
    leaves = facts(("13101", 2020, 60), ("1310a", 2020, 40), ("14100", 2020, 370, 9))
    columns = ("area_code", "area_name", "area_level", *SPEC.measures)
    assert collect_rows(
        roll_up(leaves, labels, SPEC, "prefecture").require(), *columns
    ) == multiset(("13000", "east", 2, 100, None), ("14000", "bay", 2, 370, 9))
    assert collect_rows(
        roll_up(leaves, labels, SPEC, "region").require(), *columns
    ) == multiset(("R3", "plain", 0, 470, 9))


def test_unknown_prefix_is_excluded_and_fails_validation(facts, labels):
    result = roll_up(
        facts(("13101", 2020, 60), ("99101", 2020, 1)), labels, SPEC, "prefecture"
    )
    assert collect_rows(result.rows, "area_code") == multiset(("13000",))
    with pytest.raises(CheckFailed, match="unknown_prefixes.*'99'"):
        result.require()


def test_balance_panel_checks_year_coverage_per_family(facts):
    two_years = facts(("A", 2015, None), ("A", 2020, 1), ("A", 2020, 2), ("B", 2015, 3))
    one_year = facts(("B", 2020, 4), family="family_type")
    balanced = panel.balance_panel(two_years.unionByName(one_year), SPEC)
    assert collect_rows(balanced, "area_code", "households") == multiset(
        ("A", None), ("A", 1), ("A", 2), ("B", 4)
    )


def test_complete_grid_adds_missing_rows_without_imputing(facts):
    facts_df = facts(("A", 2015, 1, None, "a"), ("A", 2015, 2), ("B", 2020, None))
    facts_df = facts_df.unionByName(facts(("A", 2020, 9), class_code="110"))
    columns = ("area_code", "class_code", "year", "area_name", "households", "observed")
    missing_keys = [("A", "100", 2020), ("A", "110", 2015), ("B", "100", 2015)]
    missing_keys += [("B", "110", 2015), ("B", "110", 2020)]
    assert collect_rows(panel.complete_grid(facts_df, SPEC), *columns) == multiset(
        ("A", "100", 2015, "a", 3, True),
        ("A", "110", 2020, None, 9, True),
        ("B", "100", 2020, None, None, True),
        *[(*key, None, None, False) for key in missing_keys],
    )


def test_union_parts_rejects_overlapping_keys_and_mismatched_columns(facts):
    earlier = facts(("A", 2015, 1))
    later = facts(("A", 2020, 1))
    assert panel.union_parts([earlier, later], SPEC.grain).count() == 2
    with pytest.raises(CheckFailed, match="overlapping keys"):
        panel.union_parts([earlier, later, earlier], SPEC.grain)
    with pytest.raises(InvalidInput, match="equal columns"):
        panel.union_parts([earlier, later.drop("members")])


def test_append_preliminary_drops_unknown_areas_and_rejects_overlaps(facts):
    confirmed = facts(("A", 2020, 10))
    preliminary = facts(("A", 2025, 11), ("00000", 2025, 99))
    combined = panel.append_preliminary(confirmed, preliminary, SPEC.grain)
    assert collect_rows(combined, "area_code", "year", "data_status") == multiset(
        ("A", 2020, "confirmed"), ("A", 2025, "preliminary")
    )
    with pytest.raises(CheckFailed):
        panel.append_preliminary(confirmed, facts(("A", 2020, 12)), SPEC.grain)


def test_select_scope_filters_by_geographic_level(facts):
    series = facts(("00000", 2020, 2), ("01000", 2020, 2))
    assert collect_rows(
        panel.select_scope(series, "national"), "area_code"
    ) == multiset(("00000",))
    assert collect_rows(
        panel.select_scope(series, "prefecture"), "area_code"
    ) == multiset(("01000",))
    with pytest.raises(InvalidInput, match="unknown scope"):
        panel.select_scope(series, "towns")
