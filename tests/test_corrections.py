"""Test the correction impact report against hand-computed cases and a reference implementation."""

from __future__ import annotations

import random

from tallyfold.plans.quality.corrections import correction_gate
from tests.support import multiset, collect_rows, write_census


def counted(area_code, year, persons=1, batch=1):
    return area_code, None, 4, batch, "population", "0", "0", "0", year, persons


def get_successor_chain(events: list[tuple], area_code: str) -> list[str]:
    valid_events = [
        (year, new, old) for old, new, year in events if new and year and year <= 2020
    ]
    successors = {old: new for _, new, old in sorted(valid_events)}
    path = [area_code]
    while successors.get(path[-1], area_code) not in path:
        path.append(successors[path[-1]])
    return path


def test_each_mapping_change_is_attributed_to_its_correction(spark, tmp_path):
    facts = [counted("CITY", 2020), counted("TOWN", 2020), counted("typo", 2025)]
    facts += [
        counted("a", 2000, 9),
        counted("a", 2005, 3),
        counted("a", 2005, 4, batch=2),
    ]
    facts += [counted(code, 2000, None) for code in "bcdef"]
    parsed_events = [
        ("a", "via", 2006),
        ("via", "typo", 2007),
        ("b", "CITY", 2006),
        ("c", "CITY", 2006),
    ]
    parsed_events += [("d", "typo", 2006), ("e", "CITY", 2006)]
    overrides = [
        ("via", "next", 2007),
        ("next", "CITY", 2008),
        ("b", None),
        ("c", "TOWN", 2006),
    ]
    overrides += [
        ("d", "CITY", 2023),
        ("e", "CITY", 2007),
        ("f", "TOWN", 2001),
        (None, "CITY"),
    ]
    data_dir = write_census(
        tmp_path,
        person_facts=facts,
        merger_events=parsed_events * 2,
        event_overrides=overrides * 2,
    )
    result = correction_gate(spark, data_dir)
    assert collect_rows(result.require()) == multiset(
        ("a", "typo", "CITY", "resolved", "via", 2005, 7),
        ("b", "CITY", "b", "orphaned", "b", 2000, None),
        ("c", "CITY", "TOWN", "moved", "c", 2000, None),
        ("d", "typo", "d", "still_orphan", "d", 2000, None),
        ("f", "f", "TOWN", "resolved", "f", 2000, None),
    )
    assert collect_rows(result.advisory["orphans"]) == multiset((3, 2))
    assert collect_rows(result.advisory["idle_corrections"]) == multiset(
        ["next"], ["e"]
    )


def test_random_chains_and_cycles_match_reference_traversal(spark, tmp_path):
    rng = random.Random(2)
    codes = [f"c{n}" for n in range(300)]

    def generate_events(count: int) -> list[tuple]:
        successors = [*codes, *[None, ""] * 10]
        years = [*range(1990, 2024), None]
        return [
            tuple(map(rng.choice, (codes, successors, years))) for _ in range(count)
        ]

    parsed_events = generate_events(900)
    overrides = generate_events(25)
    overridden_codes = {old for old, _, _ in overrides}
    effective_events = [
        event for event in parsed_events if event[0] not in overridden_codes
    ] + overrides
    expected = [
        (
            code,
            before[-1],
            after[-1],
            next(node for node in after if node in overridden_codes),
        )
        for code in codes
        if (before := get_successor_chain(parsed_events, code))[-1]
        != (after := get_successor_chain(effective_events, code))[-1]
    ]
    facts = [counted(code, 2020) for code in codes]
    write_census(
        tmp_path,
        person_facts=facts,
        merger_events=parsed_events,
        event_overrides=overrides,
    )
    actual_df = correction_gate(spark, str(tmp_path)).rows
    assert len(expected) > 50
    assert collect_rows(
        actual_df, "area_code", "base_before", "base_after", "override_code"
    ) == multiset(*expected)
