"""Test CLI exit codes and generated reports."""

from __future__ import annotations

import inspect
import re

import pytest

from tallyfold.cli import COMMANDS, JOB_VALIDATORS, build_parser, main
from tallyfold.plans.registry import discover_jobs
from tests.support import multiset, page, response, collect_rows, write_census


def make_fact_row(area_code, year, persons, family="population"):
    return area_code, "name", 4, 1, family, "0", "0", "0", year, persons, "confirmed"


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a command on synthetic tables and returns its exit code."""

    def run_command(*args, **tables):
        data_dir = write_census(tmp_path, **tables)
        report_dir = f"{tmp_path}/report"
        return main([*args, "--data-dir", data_dir, "--report-dir", report_dir], spark)

    return run_command


@pytest.fixture
def report(spark, tmp_path):
    return lambda section, *columns: collect_rows(
        spark.read.parquet(f"{tmp_path}/report/{section}"), *columns
    )


def test_help_lists_every_command():
    assert all(name in build_parser().format_help() for name in COMMANDS)


def test_area_check_passes_with_warnings_and_accepted_differences(run, report):
    facts = [
        make_fact_row("00000", 1980, 137),
        make_fact_row("01301", 1980, 100),
        make_fact_row("01201", 2020, 90),
    ]
    events = [("01301", "01201", 1990), ("01999", "typo", 1990)]
    assert run("check-areas", person_facts=facts, merger_events=events) == 0
    assert report("advisory/dangling", "successor_code") == multiset(("typo",))
    assert report("advisory/accepted_differences", "year", "diff") == multiset(
        (1980, 37)
    )


def test_area_check_fails_on_empty_input(run, report):
    assert run("check-areas") == 1
    assert report("rows", "check_name", "findings") == multiset(
        ("conservation_empty", 1),
        *[(check, 0) for check in ("conservation", "orphans", "dangling", "stale")],
    )


@pytest.mark.parametrize(("residents", "status"), [(90, 0), (89, 1)])
def test_crossfact_check_runs_rules_for_selected_dataset(
    run, report, residents, status
):
    facts = [
        make_fact_row("01201", 2020, 90),
        make_fact_row("01201", 2020, residents, "daynight"),
    ]
    options = ["--dataset", "daynight", "--base-year", "2010"]
    assert run("check-crossfact", *options, person_facts=facts) == status
    assert report("blocking/failing_keys", "diff") == multiset(*[(1,)] * status)


def test_failing_keys_are_shown_largest_first(run, as_if_large, capsys):
    facts = [make_fact_row(f"012{n:02d}", 2020, 7000 + n) for n in range(40)]
    assert run("check-crossfact", "--dataset", "age3class", person_facts=facts) == 1
    printed_diffs = re.findall(r"(7\d{3})\|mismatch", capsys.readouterr().out)
    assert list(map(int, printed_diffs)) == list(range(7039, 7019, -1))


@pytest.mark.parametrize(("persons", "status"), [(None, 0), (-1, 1)])
def test_sanity_check_rejects_negatives_but_allows_nulls(run, report, persons, status):
    assert (
        run("check-sanity", person_facts=[make_fact_row("01201", 2020, persons)])
        == status
    )
    assert report("advisory/pin_hits", "hits") == multiset((0,), (0,))


def test_layout_check_fails_on_unapproved_layout(run):
    assert run("check-layouts", cube_pages=[page(1, response())]) == 1


def test_rollup_fails_on_unknown_prefecture(run):
    assert (
        run("rollup-prefectures", person_facts=[make_fact_row("99201", 2020, 1)]) == 1
    )


def test_attribution_check_fails_on_missing_citation(run, report):
    uncited_source = (
        "T",
        "daynight",
        "municipal",
        2020,
        "confirmed",
        1,
        None,
        True,
        False,
    )
    assert run("check-attribution", source_tables=[uncited_source]) == 1
    assert report("rows") == multiset(
        *[("T", fmt, 0, 0, 0, "", False) for fmt in ("parquet", "csv")]
    )


def test_release_check_respects_allowlist(spark, tmp_path):
    release_dir = write_census(tmp_path, person_facts=[make_fact_row("13101", 2020, 1)])
    assert main(["check-release", release_dir], spark) == 1
    assert main(["check-release", release_dir, "--allowed", "13101"], spark) == 0


def test_every_job_with_validation_has_registered_validator():
    validation_pattern = re.compile(
        r"return (\w+_gate\(.*\)\.(rows|report)|_publish\()|summary of :func:"
    )
    jobs = discover_jobs().items()
    validated_jobs = {
        name for name, job in jobs if validation_pattern.search(inspect.getsource(job))
    }
    assert validated_jobs <= JOB_VALIDATORS.keys() <= discover_jobs().keys()


@pytest.mark.parametrize(
    "job",
    ["sanity_check", "area_hierarchy", "rollup_prefecture", "status_domain"],
)
def test_run_command_fails_when_job_validation_fails(run, job):
    invalid_row = (*make_fact_row("99201", 2020, -1)[:-1], "guessed")
    assert (
        run("run", job, person_facts=[invalid_row], cube_pages=[page(1, response())])
        == 1
    )


def test_sanity_check_ignores_unselected_datasets(run):
    facts = [
        make_fact_row("01201", 2020, -1),
        make_fact_row("01201", 2020, 1, "daynight"),
    ]
    assert run("check-sanity", "--dataset", "daynight", person_facts=facts) == 0


def test_provenance_check_reports_unknown_and_mixed_statuses(run, report):
    def make_batch_row(area_code, batch, status, family="population"):
        return area_code, None, 4, batch, family, "0", "0", "0", 2025, 1, status

    facts = [
        make_batch_row("A", 1, "confirmed"),
        make_batch_row("A", 2, "preliminary"),
        make_batch_row("B", 1, "Confirmed"),
    ]
    facts += [
        make_batch_row("C", 1, status, "daynight")
        for status in ("confirmed", "preliminary")
    ]
    catalog = [("T", "industry", "long", None, None, 1)]
    assert run("check-provenance", person_facts=facts, source_tables=catalog) == 1
    assert report("rows") == multiset(
        ("population", 0, 0, 3, 1, 1, False),
        ("daynight", 0, 0, 2, 0, 0, True),
        ("industry", 1, 1, 0, 0, 0, False),
    )
    assert report("blocking/unknown_tables", "table_id") == multiset("T")
    assert report("blocking/unknown_statuses", "data_status") == multiset(["Confirmed"])
    assert report("blocking/mixed_cells", "area_code") == multiset("A")


def test_events_in_two_file_formats_are_rejected(run, tmp_path):
    (tmp_path / "merger_events.csv").write_text("old_code,successor_code,year\n")
    assert run("run", "effective_events") == 2


@pytest.mark.parametrize(
    "arguments",
    [
        ("run", "weather"),
        ("build", "--datasets", "weather"),
        ("check-crossfact", "--dataset", "x"),
    ],
)
def test_unknown_job_and_dataset_names_are_rejected(run, arguments):
    assert run(*arguments) == 2
