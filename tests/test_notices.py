"""Tests for parsing boundary notices and event files. All notices and place names are synthetic."""

from __future__ import annotations

import csv
import logging

import pytest

from tallyfold.errors import InvalidInput
from tallyfold.operators.notices import parse_notices, find_undated_notices
from tallyfold.plans.geography.areas import effective_events
from tallyfold.plans.ingest.notices import ingest_notice_file
from tallyfold.sources.csv_files import read_events
from tests.support import multiset, collect_rows

NOTICES_SCHEMA = "effective_date string, reason string"
A, B, C = "01301", "0130b", "01203"

NOTICE_LINE_CASES = {
    "absorption": (
        f"甲町({A})、乙村({B})が丙市({C})に編入",
        [(A, C, "編入"), (B, C, "編入")],
    ),
    "successor named twice": (
        f"丙市({C})に接する甲町({A})を丙市({C})に編入",
        [(A, C, "編入")],
    ),
    "founded with a code": (
        f"甲町({A})が合併し、丙市({C})を新設、乙村({B})を新設",
        [(A, C, "新設合併"), (B, C, "新設合併")],
    ),
    "founded by name": (
        f"丙市({C})、甲町({A})が合併し、丙市を新設",
        [(A, C, "新設合併")],
    ),
    "name after a wide space": (
        f"𠮷市({C})　甲町({A})が合併し　𠮷市を新設",
        [(A, C, "新設合併")],
    ),
    "last of two namesakes": (
        f"丙市({A}), 丙市({C})が合併し、丙市を新設",
        [(A, C, "新設合併")],
    ),
    "name runs into the verb": (f"丙市({C})、甲町({A})が合併し丙市を新設", []),
    "name is only a suffix": (f"東丙市({C})、甲町({A})が合併し、丙市を新設", []),
    "designation": (
        f"甲市({A})の甲市({C})への政令指定都市施行",
        [(A, C, "政令指定都市")],
    ),
    "designation keeps its code": (
        f"甲市({A})の甲市({A})への政令指定都市移行、乙村({B})を編入",
        [(A, A, "政令指定都市")],
    ),
    "renaming": (f"甲町({A})が乙町({B})を経て丙市({C})に市制施行", [(A, C, "改称")]),
    "renaming keeps its code": (f"甲町({A})が乙町({A})に名称変更", []),
    "district change": (f"甲町({A})が郡の区域変更により甲町({C})", []),
    "split and absorbed": (
        f"甲町({A})が郡の区域から分離し丙市({C})に編入",
        [(A, C, "編入")],
    ),
    "partial transfer": (f"甲町({A})と丙市({C})の境界変更", []),
    "wide brackets": (f"甲町（{A}）が丙市（{C}）に編入", []),
    "not codes": ("甲町(0130)、乙村(A1301)が丙市(012030)に編入", []),
}


@pytest.fixture(scope="module")
def events_by_case(frame):
    years = {case: 1900 + index for index, case in enumerate(NOTICE_LINE_CASES)}
    notices = [
        (f"{years[case]}-04-01", line) for case, (line, _) in NOTICE_LINE_CASES.items()
    ]
    events = parse_notices(frame(NOTICES_SCHEMA, *notices)).collect()
    return {
        case: [(e.old_code, e.successor_code, e.kind) for e in events if e.year == year]
        for case, year in years.items()
    }


@pytest.mark.parametrize("case", NOTICE_LINE_CASES)
def test_notice_line_parses_to_expected_events(events_by_case, case):
    assert sorted(events_by_case[case]) == NOTICE_LINE_CASES[case][1]


def test_parses_lines_independently_and_deduplicates_events(frame):
    text = f"甲町({A})に区の新設\r\n乙村({B})が丙市({C})に編入\n丙市({C})"
    dates = ["1975-04-01", "1975-04-01", "1975/9/1", "1976", "不明", " 1975", None]
    notices = frame(NOTICES_SCHEMA, *[(date, text) for date in dates], ("1977", None))
    assert collect_rows(parse_notices(notices)) == multiset(
        (B, C, 1975, "編入"), (B, C, 1976, "編入")
    )
    assert collect_rows(find_undated_notices(notices), "effective_date") == multiset(
        ("不明",), (" 1975",), (None,)
    )


def test_parses_very_long_line_without_truncation(frame):
    towns = "、".join(f"村{code}({code})" for code in range(10_000, 15_000))
    line = f"{'あ' * 200_000}、{towns}が合併し、村14999を新設"
    events = parse_notices(frame(NOTICES_SCHEMA, ("1975", line)))
    assert collect_rows(events.groupBy("successor_code").count()) == multiset(
        ("14999", 4999)
    )


def test_ingests_official_notice_format_in_shift_jis(spark, tmp_path, caplog):
    with open(tmp_path / "list.csv", "w", encoding="shift_jis", newline="") as file:
        csv.writer(file).writerows(
            [
                ("標準地域コード", "廃置分合等施行年月日", "改正事由"),
                (A, "1975-04-01", f'備考: "告示", 写し\r\n甲町({A})が丙市({C})に編入'),
                (B, "不明", f"乙村({B})が丙市({C})に編入"),
            ]
        )
    with caplog.at_level(logging.INFO, "tallyfold"):
        events = ingest_notice_file(
            spark, file.name, str(tmp_path), encoding="Shift_JIS"
        )
    assert collect_rows(events) == multiset((A, C, 1975, "編入"))
    assert "'編入': 1" in caplog.text
    assert spark.conf.get("spark.sql.legacy.javaCharsets") == "false"
    (quarantine,) = tmp_path.glob("parsed_events/*/quarantine")
    assert collect_rows(spark.read.parquet(str(quarantine)), "area_code") == multiset(
        (B,)
    )


def test_rejects_notice_file_without_reason_column(spark, tmp_path):
    (tmp_path / "list.csv").write_text("area_code,effective_date\n01301,1975-04-01\n")
    with pytest.raises(InvalidInput, match="reason"):
        ingest_notice_file(spark, str(tmp_path / "list.csv"), str(tmp_path))


def test_event_overrides_allow_comments_and_missing_kind_column(spark, frame, tmp_path):
    path = tmp_path / "event_overrides.csv"
    lines = [
        "# why",
        "old_code,successor_code,year",
        f"# {B},{C},2001",
        f"{A},{C},2005",
        f"{B},,",
    ]
    path.write_text("\n".join(lines))
    parsed = frame("merger_events", (A, "wrong", 2005), (B, "wrong", 2005))
    parsed.write.parquet(f"{tmp_path}/merger_events.parquet")
    assert collect_rows(effective_events(spark, str(tmp_path))) == multiset(
        (A, C, 2005, None, "override")
    )
    events = read_events(spark, str(path))
    assert collect_rows(events) == multiset((A, C, 2005, None), (B, None, None, None))
    missing = read_events(spark, str(tmp_path / "none.csv"))
    assert missing.isEmpty() and missing.dtypes == events.dtypes
