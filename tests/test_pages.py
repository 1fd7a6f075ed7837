"""Tests for raw page ingestion. All responses are synthetic; some are deliberately corrupted."""

from __future__ import annotations

import json
import random
from functools import reduce

import pytest
from pyspark.errors import SparkRuntimeException
from tallyfold.functions.dictionaries import build_dictionary
from tallyfold.plans.ingest.downloads import (
    cube_ingest,
    cube_to_tidy,
    hierarchy_gate,
    source_meta,
)
from tallyfold.sinks.download_store import DownloadStore
from tallyfold.sinks.versions import VersionedFolder
from tallyfold.sources.pages import (
    extract_download_headers,
    read_page_files,
    validate_pages,
)
from tallyfold.streaming.pages import stream_page_ingest
from tests.support import axis, multiset, page, response, collect_rows, write_census

ABSENT = object()
VALID_BODY = json.dumps(response())


def make_corrupted_response(path: str, value, **options) -> dict:
    """Build a response with the node at a dotted path replaced, or removed if value is ABSENT."""
    body = response(**options)
    *parent_keys, key = path.split(".")
    parent = reduce(dict.get, parent_keys, body["GET_STATS_DATA"])
    if value is ABSENT:
        del parent[key]
    else:
        parent[key] = value
    return body


BODY_CASES = {
    "plain": (VALID_BODY, None),
    "trailing text that reopens a list": (VALID_BODY + '], "x": [1', "not_json"),
    "trailing text with a seal of its own": (
        VALID_BODY + ', {"seal": 1}], "x": [1',
        "not_json",
    ),
    "indented, with unknown keys": (
        json.dumps({**response(), "x": [1]}, indent=2) + "\n",
        None,
    ),
    "next key as quoted digits": (response(NEXT_KEY="12"), None),
    "null next key": (response(NEXT_KEY=None), None),
    "null cells": (response(cells=None), None),
    "null body": (None, "not_json"),
    "empty": ("", "not_json"),
    "html": ("<html>busy</html>", "not_json"),
    "cut off": (VALID_BODY[:-1], "not_json"),
    "trailing text": (VALID_BODY + " x", "not_json"),
    "extra brace": (VALID_BODY + "}", "not_json"),
    "two objects": (f"{VALID_BODY},{VALID_BODY}", "not_json"),
    "array": (f"[{VALID_BODY}]", "not_json"),
    "json null": ("null", "not_json"),
    "json text": (json.dumps(VALID_BODY), "not_json"),
    "single quotes": (VALID_BODY.replace('"', "'"), "not_json"),
    "bad syntax among the cells": (
        VALID_BODY.replace('"VALUE": []', '"VALUE": [{"a" 1}]'),
        "not_json",
    ),
    "cut off after an error status": (
        json.dumps(response(status=100))[:-5],
        "not_json",
    ),
    "error status": (
        make_corrupted_response("STATISTICAL_DATA", ABSENT, status=100),
        "api_error",
    ),
    "error status and mistyped data": (
        make_corrupted_response("STATISTICAL_DATA", [], status=100),
        "api_error",
    ),
    "empty object": ("{}", "bad_skeleton"),
    "no status": (make_corrupted_response("RESULT.STATUS", ABSENT), "bad_skeleton"),
    "quoted status": (response(status="0"), "bad_skeleton"),
    "fractional status": (response(status=1.0), "bad_skeleton"),
    "false status": (response(status=False), "bad_skeleton"),
    "no result info": (
        make_corrupted_response("STATISTICAL_DATA.RESULT_INF", ABSENT),
        "bad_skeleton",
    ),
    "table info as list": (
        make_corrupted_response("STATISTICAL_DATA.TABLE_INF", []),
        "bad_skeleton",
    ),
    "table info as text": (
        make_corrupted_response("STATISTICAL_DATA.TABLE_INF", "{}"),
        "bad_skeleton",
    ),
    "no dictionaries": (
        make_corrupted_response("STATISTICAL_DATA.CLASS_INF.CLASS_OBJ", ABSENT),
        "bad_skeleton",
    ),
    "no cells": (
        make_corrupted_response("STATISTICAL_DATA.DATA_INF.VALUE", ABSENT),
        "bad_skeleton",
    ),
    "next key as a word": (response(NEXT_KEY="more"), "bad_skeleton"),
    "fractional next key": (response(NEXT_KEY=1.5), "bad_skeleton"),
}


@pytest.fixture(scope="module")
def verdicts(frame):
    pages = [page(0, body, table=case) for case, (body, _) in BODY_CASES.items()]
    return {
        row.table_id: row
        for row in validate_pages(frame("cube_pages", *pages)).collect()
    }


@pytest.mark.parametrize("case", BODY_CASES)
def test_validate_pages_returns_expected_rejection_reason(verdicts, case):
    reason = BODY_CASES[case][1]
    assert verdicts[case].reason == reason
    assert verdicts[case].api_status == (100 if reason == "api_error" else None)


def reference_rejection_reason(body: str) -> str | None:
    try:
        document = json.loads(body)
    except ValueError:
        return "not_json"

    def get_node(*path):
        node = document
        for key in ("GET_STATS_DATA", *path):
            node = node.get(key, ABSENT) if isinstance(node, dict) else ABSENT
        return node

    status = get_node("RESULT", "STATUS")
    next_key = get_node("STATISTICAL_DATA", "RESULT_INF", "NEXT_KEY")
    if type(status) is int and status != 0:
        return "api_error"
    is_valid = (
        type(status) is int
        and isinstance(get_node("STATISTICAL_DATA", "RESULT_INF"), dict)
        and isinstance(get_node("STATISTICAL_DATA", "TABLE_INF"), dict)
        and get_node("STATISTICAL_DATA", "CLASS_INF", "CLASS_OBJ") is not ABSENT
        and get_node("STATISTICAL_DATA", "DATA_INF", "VALUE") is not ABSENT
        and (next_key is ABSENT or type(next_key) is int)
    )
    return None if is_valid else "bad_skeleton"


def test_validation_matches_reference_parser_on_fuzzed_bodies(frame):
    valid_body = json.dumps(
        response([{"$": "1"}], axis("tab", ("1", "人")), NEXT_KEY=120)
    )
    rng = random.Random(5)
    bodies = []
    for _ in range(4000):
        offset = rng.randrange(len(valid_body) + 1)
        replacement = rng.choice(["", *'{}[]",:.-\\ \n07ex'])
        bodies.append(
            valid_body[:offset] + replacement + valid_body[offset + rng.randrange(3) :]
        )
    pages_df = frame(
        "cube_pages", *[page(page_id, body) for page_id, body in enumerate(bodies)]
    )
    reasons = dict(validate_pages(pages_df).select("page_id", "reason").collect())
    assert set(reasons.values()) == {None, "not_json", "api_error", "bad_skeleton"}
    assert [
        body
        for n, body in enumerate(bodies)
        if reasons[n] != reference_rejection_reason(body)
    ] == []


def values(*raw_values: str) -> list[dict]:
    return [{"$": value} for value in raw_values]


def collect_stored_values(store: DownloadStore):
    return collect_rows(
        store.pages().selectExpr("batch_id", "explode(transform(cells, c -> c['$']))")
    )


def test_ingest_stores_latest_valid_fetch_and_reports_incomplete_downloads(
    spark, frame, tmp_path
):
    store = DownloadStore(spark, str(tmp_path))
    store.ingest(
        frame(
            "cube_pages",
            page(9, response(values("old"), NEXT_KEY=3), minute=0),
            page(1, response(values("tie"), NEXT_KEY=3), minute=1),
            page(2, response(values("a", "b"), NEXT_KEY="3"), minute=1),
            page(3, "<html>", minute=2),
            page(4, response({"$": "lone"}, NEXT_KEY=0), start=3),
            page(5, response(values("c"), NEXT_KEY=2), batch=2),
            page(6, response(values("d")), batch=3, start=2),
            page(7, None, batch=4),
            page(8, None, batch=4),
        )
    )
    assert collect_rows(store.report().drop("table_id")) == multiset(
        (1, 5, 1, 2, 3, True),
        (2, 1, 0, 1, 1, False),
        (3, 1, 0, 1, 1, False),
        (4, 2, 2, 0, 0, False),
    )
    assert collect_stored_values(store) == multiset(
        (1, "a"), (1, "b"), (1, "lone"), (2, "c"), (3, "d")
    )
    assert collect_rows(
        store.quarantine(), "page_id", "reason", "rejected_body"
    ) == multiset(
        (3, "not_json", "<html>"), (7, "not_json", None), (8, "not_json", None)
    )


def test_rerun_keeps_complete_downloads_and_refresh_replaces_them(
    spark, frame, tmp_path
):
    initial_pages = [
        page(1, response(values("a"))),
        page(2, response(values("b"), NEXT_KEY=2), batch=2),
    ]
    new_pages = [
        page(3, response(values("revised")), minute=5),
        page(4, response(values("late")), batch=2, start=2),
    ]
    store = DownloadStore(spark, str(tmp_path))
    store.ingest(frame("cube_pages", *initial_pages))
    store.ingest(frame("cube_pages", *initial_pages))
    assert len(VersionedFolder(spark, str(tmp_path)).live()) == 1
    store.ingest(frame("cube_pages", *initial_pages, *new_pages))
    assert collect_stored_values(store) == multiset((1, "a"), (2, "b"), (2, "late"))
    store.ingest(frame("cube_pages", initial_pages[0], new_pages[0]), refresh=True)
    assert collect_stored_values(store) == multiset(
        (1, "revised"), (2, "b"), (2, "late")
    )
    assert collect_rows(store.report(), "batch_id", "cells", "complete") == multiset(
        (1, 1, True), (2, 2, True)
    )


def test_refresh_stores_only_downloads_with_changed_pages(spark, frame, tmp_path):
    store = DownloadStore(spark, str(tmp_path))
    pages = [page(n, response(values("a")), batch=n) for n in range(1, 6)]
    store.ingest(frame("cube_pages", *pages))
    pages[1] = page(2, response(values("b")), batch=2)
    pages += [
        page(13, response(values("a")), batch=3, minute=1),
        page(14, None, batch=4),
    ]
    pages += [
        page(15, response(values("a"), title="new"), batch=5),
        page(6, response(), batch=6),
    ]
    for _ in range(2):
        store.ingest(frame("cube_pages", *pages), refresh=True)
    assert store.last_load() == 2 and store.changes(since=2).isEmpty()
    assert collect_rows(store.changes(since=1).drop("table_id")) == multiset(
        (2, "revised", 1, 1),
        (3, "refetched", 1, 2),
        (4, "refetched", 1, 2),
        (5, "revised", 1, 2),
        (6, "added", 0, 1),
    )


def test_ingests_responses_from_files(spark, tmp_path):
    batch_dir = tmp_path / "landed" / "0012" / "7"
    batch_dir.mkdir(parents=True)
    first_body = json.dumps(
        response(values("人"), NEXT_KEY=2), ensure_ascii=False, indent=1
    )
    (batch_dir / "1.json").write_text(first_body, encoding="utf-8")
    (batch_dir / "2.json").write_text("<html>")
    (batch_dir / "2-retry.json").write_text(json.dumps(response(values("b", "c"))))
    report_df = cube_ingest(
        spark, "unused", str(tmp_path / "out"), json_dir=str(tmp_path / "landed")
    )
    assert collect_rows(report_df) == multiset(("0012", 7, 3, 1, 2, 3, True))
    (batch_dir / "notes.json").write_text("{}")
    with pytest.raises(SparkRuntimeException, match="notes.json"):
        read_page_files(spark, str(tmp_path / "landed")).collect()


@pytest.fixture
def landed(spark, tmp_path):
    dictionaries = [
        axis("cat07", ("1", "replaced", "9"), ("1", "male", "2"), ("2",), name="sex"),
        axis(
            "area",
            ("01000", "north", "x"),
            ("01201", "old"),
            ("01201", "town", "4", "01000"),
        ),
    ]
    cells = [
        {"@cat07": "1", "@area": "01201", "@unit": "人", "$": " 5"},
        {"@cat07": "2", "@area": "unlisted"},
    ]
    short_dictionary = axis("cat07", ("1", "not from the first page"))
    pages = [
        page(1, response(cells, dictionaries, title='"quoted" \\ 𠮷 '), start=5),
        page(2, response({"@cat07": "1", "$": "-"}, short_dictionary), start=7),
        page(3, response({"@cat07": "1", "@area": "01201"}, axis("cat07")), batch=2),
    ]
    return write_census(tmp_path / "data", cube_pages=pages)


def test_cells_are_decoded_with_first_page_dictionaries(spark, landed):
    tidy_df = cube_to_tidy(spark, landed, axes=None).drop("table_id", "batch_id")
    assert tidy_df.columns[2:8] == [
        f"{axis_name}_{suffix}"
        for axis_name in ("area", "cat07")
        for suffix in ("code", "name", "level")
    ]
    assert collect_rows(tidy_df) == multiset(
        (1, 1, "01201", "town", "4", "1", "male", "2", "人", " 5"),
        (1, 2, "unlisted", None, None, "2", "", "", None, None),
        (2, 1, None, None, None, "1", "male", "2", None, "-"),
        (3, 1, None, None, None, "1", None, None, None, None),
    )


def test_malformed_list_entry_does_not_affect_other_entries(spark, tmp_path):
    area_axis = axis("area", ("A", "town", "4"), ("B", "village", "4"))
    area_axis["CLASS"].insert(1, "oops")
    cells = [{"@area": "A", "$": "1"}, "x", {"@area": "B", "$": "3"}, 7, [], None]
    data_dir = write_census(
        tmp_path, cube_pages=[page(1, response(cells, [5, area_axis]))]
    )
    assert collect_rows(
        cube_to_tidy(spark, data_dir), "cell_no", "area_name", "value"
    ) == multiset(
        (1, "town", "1"),
        (3, "village", "3"),
        *[(cell_no, None, None) for cell_no in (2, 4, 5, 6)],
    )
    assert collect_rows(hierarchy_gate(spark, data_dir).require(), "code") == multiset(
        "A", "B"
    )
    for ingest in (cube_ingest, stream_page_ingest):
        assert collect_rows(ingest(spark, data_dir), "cells") == multiset([6])


def test_lookup_resolves_all_codes_for_any_dictionary_size(spark, tmp_path):
    pages, expected = [], []
    for size in (0, 1, 3, 4, 5, 60, 3278):
        names = {f"{n:04X}{'mM町'[n % 3]}": f"name {n}" for n in range(size)}
        codes = [*names, "", "0000M", "zzzzz", None]
        cells = [{"@area": code} for code in codes]
        pages.append(
            page(size, response(cells, axis("area", *names.items())), batch=size)
        )
        expected += [(size, code, names.get(code)) for code in codes]
    cells = cube_to_tidy(spark, write_census(tmp_path, cube_pages=pages))
    assert collect_rows(cells, "batch_id", "area_code", "area_name") == multiset(
        *expected
    )


def test_lookup_cost_does_not_grow_with_dictionary_size(spark):
    sizes_df = spark.range(1).selectExpr("explode(array(60, 3278)) AS size")
    dictionary_expr = build_dictionary(
        "transform(sequence(1, size), n -> struct(string(n) AS code))"
    )
    for size, bucket_sizes in sizes_df.selectExpr(
        "size", f"transform({dictionary_expr}, m -> size(m))"
    ).collect():
        assert sum(bucket_sizes) == size and sum(n * n for n in bucket_sizes) / size < 6


def test_creates_columns_for_any_number_of_axes(spark, tmp_path):
    axes = [axis(f"a{n:03d}", ("c", f"name {n}")) for n in range(101)]
    data_dir = write_census(
        tmp_path, cube_pages=[page(1, response({"@a100": "c"}, axes))]
    )
    tidy_df = cube_to_tidy(spark, data_dir, None)
    assert collect_rows(tidy_df, "a000_name", "a100_name") == multiset(
        (None, "name 100")
    )


def test_download_without_area_axis_fails_hierarchy_validation(spark, landed):
    result = hierarchy_gate(spark, landed)
    assert collect_rows(result.rows) == multiset(
        ("T", 1, "01000", "north", 0, None), ("T", 1, "01201", "town", 4, "01000")
    )
    assert collect_rows(result.blocking["no_area_axis"]) == multiset(("T", 2))


def test_metadata_is_preserved_verbatim(spark, landed):
    metadata = source_meta(spark, landed).filter("batch_id = 1").first()
    assert (metadata.provider, metadata.survey_date) == ("", "")
    assert metadata.citation == '出典：「Count "quoted" \\ 𠮷 」を加工して作成'
