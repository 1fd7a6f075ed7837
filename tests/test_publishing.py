"""Tests for dataset publishing and the checks that block a release."""

from __future__ import annotations

import csv
import json

import pyarrow.parquet as pq
import pytest

from tallyfold.errors import CheckFailed, InvalidInput
from tallyfold.gates import ValidationResult
from tallyfold.plans.release import dashboard
from tallyfold.plans.release.rebase import new_edition_rebase, get_view_folder
from tallyfold.sinks.event_store import EventStore
from tallyfold.sinks.publish import open_dataset, publish
from tallyfold.sinks.versions import VersionedFolder
from tallyfold.sources.catalog import Attribution
from tallyfold.sources.release_folder import ReleasePolicy
from tests.support import multiset, collect_rows, write_census

POPULATION_SCHEMA = (
    "area_code string, area_name string, population bigint, year smallint"
)
ATTRIBUTION = Attribution("007", "Made-up table", "Made-up office", '出典："A", \\ B')


def test_parquet_and_csv_preserve_rows_and_citation(spark, frame, tmp_path):
    rows = [("01201", ' "𠮷", \\\nnext line ', 5, 2020), ("0120b", None, None, 2020)]
    publish(
        ValidationResult(frame(POPULATION_SCHEMA, *rows).coalesce(1)),
        str(tmp_path),
        ATTRIBUTION,
    )
    dataset = open_dataset(spark, str(tmp_path))
    assert (
        collect_rows(dataset.rows("parquet"))
        == collect_rows(dataset.rows("csv"))
        == multiset(*rows)
    )
    assert (
        dataset.citation("parquet") == dataset.citation("csv") == ATTRIBUTION.citation
    )

    (parquet_path,), (csv_path,) = tmp_path.glob("*/parquet/*.parquet"), tmp_path.glob(
        "*/csv/*.csv"
    )
    footer = pq.read_metadata(parquet_path).metadata[
        b"org.apache.spark.sql.parquet.row.metadata"
    ]
    assert (
        json.loads(footer)["fields"][0]["metadata"]["attribution"]["citation"]
        == ATTRIBUTION.citation
    )
    with open(csv_path, encoding="utf-8", newline="") as file:
        assert next(csv.DictReader(file))["area_name"] == rows[0][1]


def test_readers_see_only_latest_valid_version(spark, frame, tmp_path):
    def try_publish(population, attribution=ATTRIBUTION, **blocking):
        result = ValidationResult(
            frame(POPULATION_SCHEMA, ("01201", "town", population)), blocking
        )
        return publish(result, str(tmp_path), attribution)

    with pytest.raises(InvalidInput, match="nothing is published"):
        open_dataset(spark, str(tmp_path))
    try_publish(1)
    try_publish(2)
    with pytest.raises(CheckFailed, match="no citation"):
        try_publish(
            3, Attribution.combine([Attribution("a", "", "", "")] * 2, "uncited")
        )
    assert try_publish(4, doubts=frame("why string", ("odd",))).errors
    assert collect_rows(
        open_dataset(spark, str(tmp_path)).rows(), "population"
    ) == multiset((2,))


def test_attributions_combine_in_order():
    first = Attribution("2", "t", "p", "b")
    second = Attribution("1", "u", "q", "a")
    assert Attribution.combine([first, second], "both") == Attribution(
        "2, 1", "both", "p", "b / a"
    )
    with pytest.raises(InvalidInput, match="no source table"):
        Attribution.combine([], "none")


def test_full_version_supersedes_earlier_versions(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path / "odd [name]"))
    for tag, appends in {"a": True, "b": False, "c-1": True}.items():
        folder.commit(folder.begin(appends=appends, tag=tag))
    assert [(version.number, version.tag) for version in folder.live()] == [
        (2, "b"),
        (3, "c-1"),
    ]


def population(area_code, year, persons, area_name=None):
    return area_code, area_name, 4, 1, "population", "0", "0", "0", year, persons


def test_disallowed_area_in_output_blocks_dashboard_release(
    spark, tmp_path, monkeypatch
):
    facts = [population("12231", 2020, 5), population("12232", 2020, 6)]
    data_dir = write_census(tmp_path / "data", person_facts=facts)
    original_extract = dashboard.public_extract
    permissive_policy = ReleasePolicy(["12231", "12232"])
    monkeypatch.setattr(
        dashboard,
        "public_extract",
        lambda *args: original_extract(*args[:2], permissive_policy),
    )
    with pytest.raises(CheckFailed, match="12232"):
        dashboard.dashboard_release(spark, data_dir, str(tmp_path))
    assert not (tmp_path / "dashboard").exists()


def test_logs_previous_release_that_violates_current_allowlist(spark, tmp_path, caplog):
    facts = [population("12231", 2020, 5), population("12232", 2020, 6)]
    data_dir = write_census(tmp_path / "data", person_facts=facts)
    dashboard.dashboard_release(
        spark, data_dir, str(tmp_path), allowed=["12231", "12232"]
    )
    restricted_df = dashboard.dashboard_release(spark, data_dir, str(tmp_path))
    assert collect_rows(restricted_df, "amount") == multiset([5])
    assert "12232" in caplog.text and "000001-full" in caplog.text


def test_rebase_is_idempotent_and_preserves_previous_release(spark, tmp_path):
    # The boundary notices are synthetic.
    notice_text = "甲町(01301)が丙市(01203)に編入\n乙村(01302)が丙市(01203)に編入"
    data_dir = write_census(
        tmp_path / "data",
        person_facts=[
            *[population("01300", 2000, 1), population("01301", 2020, 10)],
            *[population("01302", 2020, 20), population("01203", 2020, 100)],
            population("01203", 2025, 111, "new name"),
        ],
        merger_events=[("01300", "01301", 2003)] * 2,
        event_overrides=[("01302", None)],
        boundary_notices=[("01301", None, None, "2023-04-01", notice_text)],
    )
    out_dir = str(tmp_path / "out")
    for _ in range(2):
        assert collect_rows(
            new_edition_rebase(spark, data_dir, out_dir).drop("sex_code")
        ) == multiset(
            ("01203", "new name", 2000, 1, "confirmed"),
            ("01203", "new name", 2020, 110, "confirmed"),
            ("01203", "new name", 2025, 111, "preliminary"),
            ("01302", None, 2020, 20, "confirmed"),
        )
    assert EventStore(spark, f"{out_dir}/merger_events").events().count() == 3
    previous_release = get_view_folder(spark, out_dir, 2020)
    assert previous_release.latest().number == 1
    assert ("01301", 10) in collect_rows(
        previous_release.read("rows", "area_code string, population bigint")
    )
