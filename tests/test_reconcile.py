"""Tests for reconciliation rule evaluation."""

from __future__ import annotations

import pytest

from tallyfold.census.rules import ALL_RULES, get_rules
from tallyfold.errors import InvalidInput
from tallyfold.operators.reconcile import (
    Rule,
    FactSlice,
    select_failures,
    reconcile,
    summarise,
)
from tests.support import multiset, collect_rows

FACTS_SCHEMA = (
    "family string, area_code string, year smallint, amount bigint, class_code string"
)
HUB = FactSlice("hub", "municipal")
OTHER = FactSlice("other", "municipal")

# Area -> (hub amounts, other amounts). An empty list means that side has no row.
AMOUNT_CASES = {
    "equal": ([4, 6, None], [10]),
    "hub larger": ([16], [10]),
    "other larger": ([10], [16]),
    "other absent": ([300], []),
    "both empty": ([None], []),
}

# RULE_CASES maps each rule to (options, expected status for a difference, failing areas).
MISMATCH_CASES = {"hub larger", "other larger", "other absent"}
COVERED_CASES = {"equal", "hub larger", "other larger"}
RULE_CASES = {
    "equality": ({}, "mismatch", MISMATCH_CASES),
    "other years are special": (
        {"known_years": [1990], "pins": {1995: 1}},
        "mismatch",
        MISMATCH_CASES,
    ),
    "known": ({"known_years": [2000]}, "known_diff", {"other larger"}),
    "known either way": (
        {"known_years": [2000], "mode": "conservation"},
        "known_diff",
        set(),
    ),
    "pin met": ({"pins": {2000: 312}, "mode": "conservation"}, "known_diff", set()),
    "pin missed": (
        {"pins": {2000: 313}, "mode": "conservation"},
        "known_diff",
        set(AMOUNT_CASES),
    ),
    "bound": ({"mode": "bound"}, "bound", {"other larger", "other absent"}),
    "out of scope": (
        {"out_of_scope": [2000], "mode": "bound"},
        "scope_out",
        COVERED_CASES,
    ),
    "too early": (
        {"first_year": 2001, "known_years": [2000]},
        "scope_out",
        COVERED_CASES,
    ),
}


@pytest.fixture(scope="module")
def facts_and_rules(frame):
    facts = [
        (family, area, 2000, amount)
        for area, sides in AMOUNT_CASES.items()
        for family, amounts in zip(("hub", "other"), sides)
        for amount in amounts
    ]
    rules = [
        Rule(name, ("area_code",), HUB, OTHER, **options)
        for name, (options, *_) in RULE_CASES.items()
    ]
    return frame(FACTS_SCHEMA, *facts, ("hub", "01000", 2000, 999)), rules


@pytest.fixture(scope="module")
def comparisons(facts_and_rules):
    return reconcile(*facts_and_rules)


@pytest.fixture(scope="module")
def compared(comparisons):
    return {(row.rule, row.area_code): row for row in comparisons.collect()}


@pytest.mark.parametrize("rule", RULE_CASES)
def test_rule_classifies_each_type_of_difference(compared, rule):
    _, status, failing_areas = RULE_CASES[rule]
    assert {area for name, area in compared if name == rule} == set(AMOUNT_CASES)
    assert compared[rule, "hub larger"].status == status
    assert compared[rule, "equal"].status == (
        "match" if status == "mismatch" else status
    )
    assert {
        area for area in AMOUNT_CASES if compared[rule, area].ok is not True
    } == failing_areas


def test_failures_are_sorted_by_largest_difference(comparisons):
    equality_df = comparisons.filter("rule = 'equality'")
    assert [row.diff for row in select_failures(equality_df).collect()] == [300, 6, -6]


def test_summary_counts_match_per_key_failures(facts_and_rules):
    summary = summarise(*facts_and_rules).collect()
    for rule, (_, _, failing_areas) in RULE_CASES.items():
        assert sum(row.n_failed for row in summary if row.rule == rule) == len(
            failing_areas
        )
    assert multiset(
        *(row[2:] for row in summary if row.rule in ("equality", "pin missed"))
    ) == multiset(
        ("match", 2, 0, 0, None, 0),
        ("mismatch", 3, 3, 300, None, 312),
        ("known_diff", 5, 5, 300, 313, 312),
    )


def test_rule_aggregates_across_years_when_by_year_is_false(frame):
    facts_df = frame(
        FACTS_SCHEMA,
        ("hub", "A", 2000, 3),
        ("hub", "A", 2005, 4),
        ("other", "A", 2010, 7),
    )
    all_years_rule = Rule("timeless", ("area_code",), HUB, OTHER, by_year=False)
    assert collect_rows(
        reconcile(facts_df.drop("year"), [all_years_rule]), "year", "diff"
    ) == multiset((None, 0))
    combined_df = reconcile(facts_df, [all_years_rule, Rule("dated", (), HUB, OTHER)])
    assert collect_rows(combined_df, "year", "diff") == multiset(
        (None, 0), (2000, 3), (2005, 4), (2010, -7)
    )
    with pytest.raises(InvalidInput, match="no year"):
        Rule("r", (), HUB, OTHER, by_year=False, known_years=[2000])


def test_rules_with_different_keys_share_one_pass(frame):
    facts_df = frame(
        FACTS_SCHEMA,
        ("age", "A", 2000, 10, "100"),
        ("age", "A", 2000, 7, "110"),
        ("age", "B", 2000, 2, "999"),
        ("age", "C", 2000, 100, None),
        ("age", "01000", 2000, 7, "110"),
    )
    total_filter = {"class_code": ["100"]}
    municipal_slice = FactSlice("age", "municipal", without=total_filter)
    rules = [
        Rule(
            "parts",
            (),
            FactSlice("age", "municipal", only=total_filter),
            municipal_slice,
        ),
        Rule("tiers", ("class_code",), FactSlice("age", "prefecture"), municipal_slice),
    ]
    assert collect_rows(
        reconcile(facts_df, rules), "rule", "class_code", "hub", "other"
    ) == multiset(
        ("parts", None, 10, 109), ("tiers", "110", 7, 7), ("tiers", "999", 0, 2)
    )


def test_rejects_invalid_rules(frame):
    with pytest.raises(InvalidInput, match="comparison mode"):
        Rule("r", (), HUB, OTHER, mode="roughly")
    with pytest.raises(InvalidInput, match="same name"):
        reconcile(frame(FACTS_SCHEMA), [Rule("r", (), HUB, OTHER)] * 2)
    with pytest.raises(InvalidInput, match="sex_code"):
        reconcile(frame(FACTS_SCHEMA), [Rule("r", ("sex_code",), HUB, OTHER)])


def test_get_rules_rejects_family_without_rules():
    assert len({rule.name for rule in ALL_RULES}) == 22
    assert [rule.name for rule in get_rules("households")] == [
        "H1",
        "H2",
        "G_households",
    ]
    with pytest.raises(InvalidInput, match="population"):
        get_rules("population")
