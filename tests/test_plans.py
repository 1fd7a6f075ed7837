"""Tests for physical plan properties that determine performance at scale."""

from __future__ import annotations

import re

from tallyfold.census import rules
from tallyfold.plans.geography.views import attach_crosswalk, fold_to_base
from tallyfold.plans.ingest.downloads import (
    cube_envelope_check,
    cube_to_tidy,
    source_meta,
)
from tallyfold.plans.reconciliation.comparisons import run_rules, crossfact_check
from tallyfold.plans.series.deliveries import TableSource
from tallyfold.sources.catalog import read_catalog
from tallyfold.sources.tables import TableReader
from tests.support import get_physical_plan


def find_plan_nodes(plan: str, operator: str) -> list[str]:
    """Return the description of each plan node with the given operator name."""
    return re.findall(rf"^\(\d+\) {operator}\b.*?\n\n", plan, re.MULTILINE | re.DOTALL)


def find_table_scans(plan: str, table: str) -> list[str]:
    return [
        scan
        for scan in find_plan_nodes(plan, "Scan parquet")
        if f"{table}.parquet" in scan
    ]


def test_fold_to_base_shuffles_only_partial_aggregates(spark, census):
    plan = get_physical_plan(fold_to_base(spark, census))
    assert len(find_plan_nodes(plan, "Exchange")) == 2
    assert "partial_sum(persons" in plan and "partial_min(area_name" in plan


def test_attach_crosswalk_does_not_shuffle_facts(spark, census):
    assert not find_plan_nodes(
        get_physical_plan(attach_crosswalk(spark, census)), "Exchange"
    )


def test_rules_share_one_scan_per_table_and_one_shuffle(spark, census):
    plan = get_physical_plan(
        run_rules(spark, census, [rule for rule in rules.ALL_RULES if not rule.pins])
    )
    assert (
        len(find_table_scans(plan, "person_facts"))
        == len(find_table_scans(plan, "household_facts"))
        == 1
    )
    assert len(find_plan_nodes(plan, "Exchange")) == 1


def test_rule_summary_does_not_materialize_comparisons(spark, census):
    plan = get_physical_plan(crossfact_check(spark, census))
    assert (
        len(find_table_scans(plan, "person_facts")) == 1
        and len(find_plan_nodes(plan, "Exchange")) == 2
    )


def test_cells_are_exploded_once_and_never_shuffled(spark, census, as_if_large):
    plan = get_physical_plan(cube_to_tidy(spark, census))
    assert plan.count("posexplode(cells") == 1
    assert "Exchange" not in plan[: plan.index("Generate")]


def test_series_scans_source_tables_once_without_broadcasting_them(spark, census):
    reader = TableReader(spark, census)
    sources = [
        t for t in read_catalog(reader.read("source_tables")) if t.family == "daynight"
    ]
    plan = get_physical_plan(TableSource(reader, sources).conformed())
    (scan,) = find_table_scans(plan, "cube_cells")
    assert "In(table_id" in scan
    assert "BuildLeft" not in plan and "SortMergeJoin" not in plan


def test_pages_are_parsed_once_and_only_headers_are_shuffled(spark, census):
    for job in (cube_envelope_check, source_meta):
        assert (
            get_physical_plan(job(spark, census)).count(
                "from_json(StructField(documents"
            )
            == 1
        )
    plan = get_physical_plan(source_meta(spark, census))
    (shuffle,) = find_plan_nodes(plan, "Exchange")
    assert "body" not in shuffle and "cells_json" not in shuffle
    assert any(
        "Partial" in limit for limit in find_plan_nodes(plan, "WindowGroupLimit")
    )
