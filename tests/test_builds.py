"""Test series builds on a small synthetic census: modes, validation, reruns and recovery."""

from __future__ import annotations

import json
import re
from functools import partial
from pathlib import Path

import pytest

from tallyfold.census.datasets import DATASET_SPECS
from tallyfold.errors import CheckFailed, InvalidInput
from tallyfold.gates import ValidationResult
from tallyfold.plans.ingest.downloads import cube_ingest
from tallyfold.plans.quality.geography import area_gate
from tallyfold.plans.reconciliation.comparisons import crossfact_failures
from tallyfold.plans.reconciliation.preliminary import preliminary_gate
from tallyfold.plans.release.gated import series_release_gate
from tallyfold.plans.release.refresh import refresh_series
from tallyfold.plans.series import published
from tallyfold.plans.series.build import build_series
from tallyfold.plans.series.editions import load_editions
from tallyfold.plans.series.fact_tables import edition_facts
from tallyfold.sinks.publish import open_dataset
from tallyfold.sinks.versions import VersionedFolder
from tallyfold.sources.catalog import read_catalog
from tallyfold.sources.tables import TableReader
from tests.support import axis, multiset, page, response, collect_rows, write_census

POPULATION_JOB = "population_series_publish"
A = "01201"
B = "01301"
NORTH = "01000"
NATION = "00000"
LABELS = [("prefecture", NORTH, "north", 2, "R1"), ("region", "R1", "isle", 0)]


def source(
    table_id,
    family,
    year,
    status="confirmed",
    tier="municipal",
    citation="cite me",
    derive=False,
):
    attribution = ("title", "office", citation)
    return table_id, family, tier, year, status, year, None, True, derive, *attribution


def make_population_edition(
    table_id: str, year: int, counts: dict, status="confirmed"
) -> dict:
    areas = [
        (code, f"{code} in {year}", "2" if code == NORTH else "4") for code in counts
    ]
    time_code = f"{year}000000"
    cells = [
        {"@cat01": "t", "@area": a, "@time": time_code, "$": str(n)}
        for a, n in counts.items()
    ]
    axes = [axis("cat01", ("t",)), axis("area", *areas), axis("time", (time_code,))]
    return {
        "cube_pages": [
            page(year, response(cells, axes, title=table_id), table=table_id)
        ],
        "source_tables": [source(table_id, "population", year, status, citation=None)],
        "code_maps": [(table_id, "cat01", "t", "0", None, None, False)],
    }


def make_decoded_edition(
    table_id: str, family: str, counts: dict, batch=1, code="0", **source_kwargs
) -> dict:
    base_cell = {
        "table_id": table_id,
        "batch_id": batch,
        "cat01_code": "t",
        "time_code": "2020000000",
    }
    return {
        "cube_cells": [
            {**base_cell, "area_code": a, "value": str(n)} for a, n in counts.items()
        ],
        "area_nodes": [(table_id, code, "town", 4) for code in counts],
        "source_tables": [source(table_id, family, 2020, **source_kwargs)],
        "code_maps": [(table_id, "cat01", "t", None, None, code, False)],
    }


def write_editions(folder: Path, *editions: dict) -> str:
    for edition in editions:
        write_census(folder, **edition)
    return write_census(folder, code_labels=LABELS, merger_events=[(B, A, 2017)])


def crash_before_commit(patch: pytest.MonkeyPatch, folder_name: str) -> None:
    """Simulate a crash just before a version of the named folder is committed."""

    def failing_commit(self, version, original_commit=VersionedFolder.commit):
        if self.root.endswith(f"/{folder_name}"):
            raise RuntimeError("stopped")
        original_commit(self, version)

    patch.setattr(VersionedFolder, "commit", failing_commit)


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """Return shared data and output directories; town B merges into A between two censuses."""
    root = tmp_path_factory.mktemp("population")
    data_dir = write_editions(
        root / "data",
        make_population_edition("early", 2015, {NORTH: 140, A: 100, B: 40}),
        make_population_edition("late", 2020, {NORTH: 150, A: 150}),
        make_population_edition(
            "next", 2025, {NORTH: 161, A: 160, "01999": 1}, "preliminary"
        ),
    )
    return data_dir, str(root / "out")


PARENT_AREA_ROWS = [
    (area, *year_count)
    for area in (NATION, NORTH)
    for year_count in ((2015, 140), (2020, 150))
]
TOWN_A_ROWS = [(A, 2015, 100), (A, 2020, 150), (A, 2025, 160)]
CONSTANT_AREA_ROWS = [*PARENT_AREA_ROWS, (NORTH, 2025, 161), *TOWN_A_ROWS]
ROWS_BY_MODE = {
    "union": [*CONSTANT_AREA_ROWS, (B, 2015, 40)],
    "intersection": CONSTANT_AREA_ROWS,
    "grid": [*CONSTANT_AREA_ROWS, (B, 2015, 40), (B, 2020, None)],
    "fold": [(A, 2015, 140), (A, 2020, 150), (A, 2025, 160)],
    "crosswalk": [*TOWN_A_ROWS, (B, 2015, 40)],
    "prefecture": [(NORTH, 2015, 140), (NORTH, 2020, 150), (NORTH, 2025, 161)],
    "region": [("R1", 2015, 140), ("R1", 2020, 150)],
}


@pytest.mark.parametrize("mode", ROWS_BY_MODE)
def test_each_mode_builds_expected_rows(spark, folders, mode):
    data_dir, out_dir = folders
    series_df = build_series(spark, data_dir, [POPULATION_JOB], out_dir, mode=mode)[
        POPULATION_JOB
    ].require()
    assert collect_rows(series_df, "area_code", "year", "population") == multiset(
        *ROWS_BY_MODE[mode]
    )
    if mode == "crosswalk":
        assert set(collect_rows(series_df, "base_code", "base_name")) == {
            (A, f"{A} in 2020")
        }
    name = POPULATION_JOB if mode == "fold" else f"{POPULATION_JOB}-{mode}"
    citations = [
        f"出典：「Count {table}」を加工して作成" for table in ("early", "late", "next")
    ]
    assert open_dataset(spark, f"{out_dir}/datasets/{name}").citation() == " / ".join(
        citations
    )


def test_mergers_after_base_year_are_ignored(spark, folders):
    data_dir, out_dir = folders
    build_series(spark, data_dir, [POPULATION_JOB], out_dir, base_year=2015)
    series_df = open_dataset(spark, f"{out_dir}/datasets/{POPULATION_JOB}-2015").rows(
        "csv"
    )
    assert collect_rows(
        series_df.filter("year <= 2020"), "area_name", "year", "population"
    ) == multiset(
        (f"{A} in 2015", 2015, 100),
        (f"{A} in 2015", 2020, 150),
        (f"{B} in 2015", 2015, 40),
    )


def test_validation_runs_on_facts_built_from_sources(spark, tmp_path):
    data_dir = write_editions(
        tmp_path / "data",
        make_population_edition("x", 2020, {A: 150, NORTH: 150}),
        make_decoded_edition("y", "daynight", {A: 100, B: 49, NATION: 149}),
    )
    facts_dir = str(tmp_path / "facts")
    edition_facts(spark, data_dir, facts_dir=facts_dir)
    assert collect_rows(
        crossfact_failures(spark, facts_dir, "daynight"), "diff"
    ) == multiset((1,))
    for family in ("population", "daynight"):
        assert not area_gate(spark, facts_dir, family).errors


def test_edition_facts_fall_back_to_other_tier_and_recover_from_crash(
    spark, tmp_path, monkeypatch
):
    def make_long_edition(table_id, year, count):
        edition = make_population_edition(table_id, year, {NATION: count, NORTH: count})
        return edition | {
            "source_tables": [source(table_id, "population", year, tier="long")]
        }

    data_dir = write_editions(
        tmp_path / "data",
        make_long_edition("old", 1920, 50),
        make_long_edition("new", 2020, 149),
        make_population_edition("late", 2020, {NORTH: 150, A: 150}),
        make_population_edition("next", 2025, {NORTH: 160}, "rumoured"),
    )
    build = partial(
        edition_facts, spark, data_dir, str(tmp_path), facts_dir=f"{tmp_path}/facts"
    )
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        crash_before_commit(patch, "facts")
        build()
    build()
    facts_df = TableReader(spark, f"{tmp_path}/facts").read("person_facts")
    assert collect_rows(facts_df, "area_code", "year", "persons") == multiset(
        *[
            (area, *year_count)
            for area in (NATION, NORTH)
            for year_count in ((1920, 50), (2025, 160))
        ],
        *[(NATION, 2020, 150), (NORTH, 2020, 149), (A, 2020, 150)],
    )
    assert collect_rows(facts_df.filter("year = 2025"), "data_status") == multiset(
        ["rumoured"], ["rumoured"]
    )


def test_build_uses_refreshed_store_and_corrected_code_map(spark, tmp_path):
    def make_edition(count):
        return make_population_edition("late", 2020, {A: count})

    def build(data_dir):
        result = build_series(spark, data_dir, [POPULATION_JOB], str(tmp_path))[
            POPULATION_JOB
        ]
        return collect_rows(result.require(), "sex_code", "population")

    assert build(write_editions(tmp_path / "first", make_edition(150))) == multiset(
        ("0", 150)
    )
    revised_dir = write_editions(tmp_path / "revised", make_edition(999))
    cube_ingest(spark, revised_dir, str(tmp_path), refresh=True)
    assert build(revised_dir) == multiset(("0", 999))
    remapped = make_edition(999) | {
        "code_maps": [("late", "cat01", "t", "1", None, None, False)]
    }
    assert build(write_editions(tmp_path / "remapped", remapped)) == multiset(
        ("1", 999)
    )


def test_refresh_reports_all_changes_after_failed_attempt(spark, tmp_path, monkeypatch):
    before = {A: 1, B: 2, "01401": "-", "01501": "-", "01601": 6}
    after = {A: 1, B: 20, "01401": "-", "01501": 5, "01701": 7}
    first_dir, second_dir = (
        write_editions(tmp_path / name, make_population_edition("late", 2020, counts))
        for name, counts in (("first", before), ("second", after))
    )
    build_series(spark, first_dir, [POPULATION_JOB], str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        crash_before_commit(patch, POPULATION_JOB)
        refresh_series(spark, second_dir, str(tmp_path))
    changes_df = refresh_series(spark, second_dir, str(tmp_path)).drop(
        "sex_code", "year", "data_status"
    )
    assert collect_rows(changes_df) == multiset(
        (A, 3, 21, 18, "revised"),
        ("01501", None, 5, 5, "revised"),
        ("01601", 6, None, -6, "removed"),
        ("01701", None, 7, 7, "added"),
    )


def list_conformed_tables(out_dir: Path) -> list[list[str]]:
    """Return the table IDs conformed in each load, oldest load first."""
    manifests = sorted(out_dir.glob("sources/editions/*/editions.json"))
    return [sorted(json.loads(manifest.read_text())) for manifest in manifests]


def test_refresh_conforms_only_revised_table_and_matches_full_build(spark, tmp_path):
    early_edition = make_population_edition("early", 2015, {A: 100, B: 40})
    data_dir = write_editions(
        tmp_path / "data",
        early_edition,
        make_population_edition("late", 2020, {A: 150}),
    )
    build_series(spark, data_dir, [POPULATION_JOB], str(tmp_path))

    def refetch(edition: dict, page_id: int, **json_options) -> tuple:
        _, table, *_, body = edition["cube_pages"][0]
        return page(
            page_id, json.dumps(json.loads(body), **json_options), table=table, minute=1
        )

    noop_pages = [
        refetch(early_edition, 1, indent=2),
        page(2, "<html>", table="early", batch=9),
    ]
    revised_page = refetch(make_population_edition("late", 2020, {A: 151}), 3)
    write_census(tmp_path / "data", cube_pages=[*noop_pages, revised_page])
    assert collect_rows(
        refresh_series(spark, data_dir, str(tmp_path)), "year", "diff"
    ) == multiset((2020, 1))
    assert refresh_series(spark, data_dir, str(tmp_path)).isEmpty()
    assert list_conformed_tables(tmp_path) == [["early", "late"], ["late"]]
    build_series(spark, data_dir, [POPULATION_JOB], f"{tmp_path}/full")
    refreshed, rebuilt = (
        open_dataset(spark, f"{out_dir}/datasets/{POPULATION_JOB}")
        for out_dir in (tmp_path, tmp_path / "full")
    )
    assert collect_rows(refreshed.rows()) == collect_rows(rebuilt.rows())
    assert refreshed.citation() == rebuilt.citation()


def test_refresh_conforms_only_decoded_tables_with_new_cells_or_areas(spark, tmp_path):
    editions = [make_decoded_edition(table, "daynight", {A: 1}) for table in "xyz"]
    reader = TableReader(spark, write_editions(tmp_path / "data", *editions))
    catalog = read_catalog(reader.read("source_tables"))
    refresh = partial(load_editions, reader, str(tmp_path), catalog, refresh=True)
    refresh()
    late_cells = make_decoded_edition("x", "daynight", {A: 100}, batch=2)["cube_cells"]
    write_census(
        tmp_path / "data", cube_cells=late_cells, area_nodes=[("y", B, "ward", 4, A)]
    )
    for _ in range(2):
        rows = collect_rows(refresh().rows(catalog), "table_id", "amount", "is_leaf")
        assert rows == multiset(("x", 101, True), ("y", 1, False), ("z", 1, True))
    assert list_conformed_tables(tmp_path) == [["x", "y", "z"], ["x", "y"]]


def test_preliminary_rows_in_crosswalk_and_grid_modes(spark, tmp_path):
    """Town B has merged but is counted again, C merges after the base year, and D is new."""
    town_c, town_d = "01401", "01501"
    data_dir = write_editions(
        tmp_path / "data",
        make_population_edition("early", 2015, {A: 100, B: 40}),
        make_population_edition("late", 2020, {A: 150, town_c: 9}),
        make_population_edition(
            "next", 2025, {B: 3, town_c: 8, town_d: 1}, "preliminary"
        ),
        {"merger_events": [(town_c, A, 2023)]},
    )
    crosswalk_df = published.population_crosswalk_series(spark, data_dir, str(tmp_path))
    columns = ("area_code", "population", "base_code", "base_name", "data_status")
    assert collect_rows(crosswalk_df.filter("year = 2025"), *columns) == multiset(
        (B, 3, A, f"{A} in 2020", "preliminary"),
        (town_c, 8, town_c, f"{town_c} in 2020", "preliminary"),
    )
    grid_df = published.population_grid_series(spark, data_dir, str(tmp_path))
    columns = ("area_code", "year", "area_name", "population", "data_status")
    assert collect_rows(grid_df.filter(f"area_code <> '{A}'"), *columns) == multiset(
        (B, 2015, f"{B} in 2015", 40, "confirmed"),
        (B, 2020, None, None, "confirmed"),
        (B, 2025, f"{B} in 2025", 3, "preliminary"),
        (town_c, 2015, None, None, "confirmed"),
        (town_c, 2020, f"{town_c} in 2020", 9, "confirmed"),
        (town_c, 2025, f"{town_c} in 2025", 8, "preliminary"),
    )


def test_preliminary_rules_distinguish_undercounts_overcounts_and_missing_data(
    spark, tmp_path
):
    """Prefecture 01 reconciles, 02 has a new town, 03 overcounts and 04 has only new towns."""
    prefectures = {f"0{n}000": 100 for n in range(1, 5)}
    towns = {"01201": 100, "02201": 93, "02999": 7, "03201": 101, "04999": 100}
    long_edition = make_population_edition("long", 1920, prefectures)
    long_edition["source_tables"] = [source("long", "population", 1920, tier="long")]
    data_dir = write_editions(
        tmp_path,
        long_edition,
        make_population_edition("late", 2020, {f"0{n}201": 1 for n in range(1, 5)}),
        make_population_edition("next", 2025, prefectures | towns, "preliminary"),
    )
    result = preliminary_gate(spark, data_dir)
    assert collect_rows(
        result.rows, "rule", "pref_code", "hub", "diff", "status", "ok"
    ) == multiset(
        ("P1", "01", 100, 0, "match", True),
        ("P1", "02", 100, 7, "mismatch", False),
        ("P1", "03", 100, -1, "mismatch", False),
        ("P1", "04", 100, 100, "mismatch", False),
        ("P2", "01", 100, 0, "bound", True),
        ("P2", "02", 100, 7, "bound", True),
        ("P2", "03", 100, -1, "bound", False),
        ("P2", "04", 100, 100, "bound", False),
    )
    assert collect_rows(result.advisory["failures_per_rule"]) == multiset(
        ("P1", 3), ("P2", 2)
    )


def test_unknown_prefix_blocks_release_even_when_checks_pass(spark, tmp_path):
    name = "daynight_prefecture_series"
    data_dir = write_editions(
        tmp_path / "data", make_decoded_edition("x", "daynight", {A: 5, "99201": 1})
    )
    result = series_release_gate(spark, data_dir, str(tmp_path), [name])
    assert collect_rows(result.rows) == multiset(
        *[(name, check, 0, True, False) for check in ("negatives", "provenance")]
    )
    (error,) = result.errors
    assert "unknown_prefixes" in error and "'99" in error
    assert not (tmp_path / "released").exists()


def test_build_reads_seventh_axis_and_cites_every_page_title(spark, tmp_path):
    edition = make_population_edition("late", 2020, {A: 1})
    base_cell = {"@cat01": "t", "@area": A, "@time": "2020000000"}
    cells = [
        {**base_cell, "@cat09": "kept", "$": "5"},
        {**base_cell, "@cat09": "other", "$": "70"},
    ]
    axes = [axis(name) for name in ("cat01", "cat09", "time")] + [
        axis("area", (A, "town", "4"))
    ]
    titles = [f"title {n:05d}" for n in range(10_001)]
    edition["cube_pages"] = [
        page(
            n,
            response(*(() if n else (cells, axes)), title=title),
            table="late",
            batch=n,
        )
        for n, title in enumerate(titles)
    ]
    edition["code_maps"].append(("late", "cat09", "kept", None, None, None, False))
    build_series(
        spark,
        write_editions(tmp_path / "data", edition),
        [POPULATION_JOB],
        str(tmp_path),
    )
    dataset = open_dataset(spark, f"{tmp_path}/datasets/{POPULATION_JOB}")
    assert collect_rows(dataset.rows(), "population") == multiset([5])
    assert re.findall(r"title \d+", dataset.citation()) == titles
    assert spark.read.parquet(f"{dataset.folder}/credits").count() == len(titles)


def test_only_valid_series_replace_previous_release(spark, tmp_path):
    daynight = "daynight_municipal_series"

    def run_release(name, population, residents):
        data_dir = write_editions(
            tmp_path / name,
            make_population_edition("x", 2020, population),
            make_decoded_edition("y", "daynight", residents),
        )
        result = series_release_gate(
            spark, data_dir, str(tmp_path), [POPULATION_JOB, daynight], refresh=True
        )
        released = [
            open_dataset(spark, f"{tmp_path}/released/{series}")
            for series in (POPULATION_JOB, daynight)
        ]
        assert all(dataset.citation("csv") for dataset in released)
        return result, [dataset.rows("csv").first().population for dataset in released]

    result, populations = run_release("sound", {NORTH: 150, A: 150}, {A: 100, B: 50})
    assert not result.errors and populations == [150, 150]
    result, populations = run_release(
        "unsound", {NORTH: 160, A: 160}, {A: 100, "01401": -5}
    )
    assert populations == [160, 150]
    assert collect_rows(result.rows) == multiset(
        *[
            (POPULATION_JOB, check, 0, True, True)
            for check in ("negatives", "provenance", "orphans")
        ],
        (POPULATION_JOB, "conservation", 0, True, True),
        *[(daynight, check, 0, True, False) for check in ("provenance", "orphans")],
        *[(daynight, check, 1, False, False) for check in ("negatives", "C5")],
    )
    assert collect_rows(result.blocking["failing_keys"], "hub", "other") == multiset(
        (160, 95)
    )


def make_edition_reporting_derived_class() -> dict:
    edition = make_decoded_edition("x", "labor_force", {A: 10}, code="100", derive=True)
    edition["code_maps"].append(("x", "cat01", "u", None, None, "999", False))
    edition["cube_cells"].append({**edition["cube_cells"][0], "cat01_code": "u"})
    return edition


REJECTION_CASES = {
    "one table derives the class that another prints": (
        "labor_municipal_series",
        [
            make_decoded_edition("x", "labor_force", {A: 10}, code="100", derive=True),
            make_decoded_edition("y", "labor_force", {A: 10}, code="999"),
        ],
        "overlapping keys",
    ),
    "a table derives a class that it prints": (
        "labor_municipal_series",
        [make_edition_reporting_derived_class()],
        "overlapping keys",
    ),
    "editions overlap": (
        "daynight_municipal_series",
        [make_decoded_edition(table, "daynight", {A: 1}) for table in "xy"],
        "overlapping keys",
    ),
    "long tables overlap": (
        "industry_long_series",
        [
            make_decoded_edition(table, "industry", {NORTH: 1}, tier="long")
            for table in "xy"
        ],
        "overlapping keys",
    ),
    "preliminary count is already confirmed": (
        POPULATION_JOB,
        [
            make_population_edition(status, 2020, {A: 1}, status)
            for status in ("confirmed", "preliminary")
        ],
        "overlapping keys",
    ),
    "no table is cited": (
        "daynight_municipal_series",
        [
            make_decoded_edition(area, "daynight", {area: 1}, citation=None)
            for area in (A, B)
        ],
        "no citation",
    ),
}


@pytest.mark.parametrize("case", REJECTION_CASES)
def test_invalid_series_is_rejected(spark, tmp_path, case):
    name, editions, message = REJECTION_CASES[case]
    with pytest.raises(CheckFailed, match=message):
        build_series(
            spark, write_editions(tmp_path / "data", *editions), [name], str(tmp_path)
        )
    assert not list(tmp_path.glob("datasets/*/*/_COMMITTED"))


def test_area_with_unknown_prefecture_blocks_release(spark, tmp_path, caplog):
    data_dir = write_editions(
        tmp_path / "data", make_decoded_edition("x", "daynight", {A: 5, "99201": 1})
    )
    series_df = published.daynight_prefecture_series(spark, data_dir, str(tmp_path))
    assert collect_rows(series_df, "area_code", "population") == multiset((NORTH, 5))
    assert "unknown_prefixes" in caplog.text
    assert not list(tmp_path.glob("datasets/*/*/_COMMITTED"))


def test_invalid_build_requests_are_rejected(spark, folders):
    with pytest.raises(InvalidInput, match="unknown dataset"):
        build_series(spark, folders[0], ["weather"])
    with pytest.raises(InvalidInput, match="unknown mode"):
        build_series(spark, folders[0], [POPULATION_JOB], mode="melt")
    with pytest.raises(InvalidInput, match="no source table"):
        build_series(spark, folders[0], ["labor_long_series"])


def test_interrupted_build_resumes_and_only_refresh_rereads_sources(
    spark, tmp_path, monkeypatch
):
    names = daynight, industry = [
        "daynight_municipal_series",
        "industry_municipal_series",
    ]
    data_dir = write_editions(
        tmp_path / "data",
        make_decoded_edition("x", "daynight", {A: 5, B: 1}),
        make_decoded_edition("y", "industry", {A: 7}),
    )
    out_dir = str(tmp_path / "out")

    def run_build(**options) -> list[tuple[int, int]]:
        """Build each series and return its single measure value and latest version number."""
        results = build_series(spark, data_dir, names, out_dir, **options)
        series_rows = [results[name].rows.collect() for name in names]
        versions = [
            VersionedFolder(spark, f"{out_dir}/datasets/{name}").latest()
            for name in names
        ]
        return [
            (row[-2], version.number) for (row,), version in zip(series_rows, versions)
        ]

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        crash_before_commit(patch, industry)
        run_build()
    assert open_dataset(spark, f"{out_dir}/datasets/{daynight}").rows().count() == 1
    late_cells = make_decoded_edition("x", "daynight", {A: 100}, batch=2)["cube_cells"]
    write_census(tmp_path / "data", cube_cells=late_cells)
    assert run_build() == [(6, 1), (7, 1)]
    assert run_build() == [(6, 2), (7, 2)]
    assert run_build(refresh=True) == [(106, 3), (7, 3)]


@pytest.mark.parametrize("name", DATASET_SPECS)
def test_every_series_has_job_with_same_name(monkeypatch, name):
    def fake_build_series(spark, data_dir, datasets, out_dir, mode):
        return {
            dataset: ValidationResult((dataset, data_dir, out_dir))
            for dataset in datasets
        }

    monkeypatch.setattr(published, "build_series", fake_build_series)
    assert getattr(published, name)(None, "data", "out") == (name, "data", "out")
