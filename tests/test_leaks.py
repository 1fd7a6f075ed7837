"""Tests for detecting leaked municipal codes regardless of file name or directory layout."""

from __future__ import annotations

import csv
import gzip
import random
from collections import Counter
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyfold.cli import main
from tallyfold.errors import InvalidInput
from tallyfold.runtime import files
from tallyfold.sources import column_values, file_tree
from tallyfold.sources.release_folder import (
    ReleasePolicy,
    count_forbidden_codes,
    find_forbidden_codes,
)
from tests.support import make_arrow_table, multiset, collect_rows


def put(folder, path, schema, *rows):
    (folder / path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), folder / path)


def test_detects_leaks_across_schemas_and_layouts(spark, tmp_path):
    folder = tmp_path / "a release"
    allowed_codes = ["00000", "13000", "12231", "R3", "131010", None]
    put(
        folder,
        "b/0.parquet",
        "area_code string",
        *[(code,) for code in allowed_codes],
        ("13101",),
    )
    put(
        folder,
        "a +人.parquet",
        "n int, pref_code string",
        (1, "13"),
        (2, "13101"),
        (3, " 1310"),
    )
    put(folder, "c/area_code=1246m/0.parquet", "n int", (1,))
    put(folder, "d/0.parquet", "old_code string, population int", ("99999", 12345))
    assert collect_rows(
        find_forbidden_codes(spark, str(folder), ReleasePolicy()).rows
    ) == multiset(("13101", "a +人"), (" 1310", "a +人"), ("1246m", "c"))


def test_missing_or_unreadable_files_fail_validation(spark, tmp_path):
    (tmp_path / "notes.csv").write_text("area_code\n13101\n")
    for folder in (tmp_path, tmp_path / "missing"):
        with pytest.raises(InvalidInput, match="no Parquet files"):
            find_forbidden_codes(spark, str(folder), ReleasePolicy())
    put(tmp_path, "a/good.parquet", "area_code string", ("12231",))
    assert not find_forbidden_codes(spark, str(tmp_path), ReleasePolicy()).errors
    # Add a deliberately truncated file, a hidden file Spark would skip, and an array of codes.
    (tmp_path / "a/cut.parquet").write_bytes(
        (tmp_path / "a/good.parquet").read_bytes()[:40]
    )
    put(tmp_path, "a/_hidden.parquet", "area_code string", ("13101",))
    put(tmp_path, "b/nested.parquet", "area_code array<string>", (["13101"],))
    result = find_forbidden_codes(spark, str(tmp_path), ReleasePolicy())
    unreadable_files = {
        row.path.rsplit("/", 1)[1] for row in result.blocking["unreadable"].collect()
    }
    assert unreadable_files == {"cut.parquet", "nested.parquet"} and result.errors
    assert collect_rows(result.rows) == multiset(("13101", "a"))
    assert result.advisory["other_formats"].first().path.endswith("notes.csv")


def test_detects_leaks_in_hidden_folders_extensionless_files_and_int_columns(
    spark, tmp_path
):
    put(tmp_path, "_app/a.parquet", "area_code string", ("13101",))
    put(tmp_path, ".data/[a].parquet", "AREA_CODE string", ("13102",))
    put(tmp_path, "hive/000000_0", "area_code string", ("13103",))
    put(
        tmp_path,
        "mixed/0.parquet",
        "area_code int, pref_code int",
        (13104, 13),
        (1101, 1),
        (1000, 1),
    )
    put(tmp_path, "mixed/1.parquet", "area_code string", ("13105",))
    assert collect_rows(
        find_forbidden_codes(spark, str(tmp_path), ReleasePolicy()).rows
    ) == multiset(
        ("13101", "_app"),
        ("13102", ".data"),
        ("13103", "hive"),
        *[(code, "mixed") for code in ("13104", "01101", "13105")],
    )


def test_counts_forbidden_codes_in_hidden_and_temporary_files(spark, tmp_path):
    schema = "area_code string, pref_code string"
    put(
        tmp_path,
        "a/b.parquet",
        schema,
        ("13101", "13101"),
        ("13101", "13"),
        ("1246m", None),
    )
    put(tmp_path, "a/_b.parquet", schema, ("13101",), ("1246M",), ("12231",))
    put(tmp_path, "a/.b.parquet._COPYING_", schema, ("13101",))
    put(tmp_path, "a/_temporary/0/b.parquet", schema, ("13102",))
    put(tmp_path, "top.parquet", "area_code int", (13103,), (1101,), (-1101,), (1000,))
    result = count_forbidden_codes(spark, str(tmp_path), ReleasePolicy())
    assert collect_rows(result.rows) == multiset(
        ("a", False, "13101", 3),
        ("a", False, "1246m", 1),
        ("a", True, "13101", 2),
        ("a", True, "1246M", 1),
        ("a/_temporary/0", False, "13102", 1),
        ("", False, "13103", 1),
        ("", False, "-1101", 1),
    )
    paths = dict(result.blocking["leaks"].collect())
    assert len(paths) == 6 and paths["1246M"] == f"file:{tmp_path}/a/_b.parquet"
    assert collect_rows(result.advisory["short_numbers"], "code") == multiset(["01101"])


def test_scalar_columns_are_read_as_strings(spark, tmp_path):
    columns = {
        "13101": pa.array(["13101", None]).dictionary_encode(),
        "13102": pa.array(["13102"], pa.large_string()),
        "13103": pa.array([b"13103", b"\xff"]),
        "13104": pa.array([13104.0]),
        "13105": pa.array([Decimal("13105.00")]),
        "13106": pa.array([13106], pa.uint16()),
    }
    for name, column in {
        **columns,
        "nulls": pa.nulls(2),
        "none": pa.array([], pa.int8()),
    }.items():
        pq.write_table(pa.table({"area_code": column}), tmp_path / f"{name}.parquet")
    put(
        tmp_path,
        "13107.parquet",
        "pref_code array<int>, area_code string",
        ([1], "13107"),
    )
    result = find_forbidden_codes(spark, str(tmp_path), ReleasePolicy())
    assert collect_rows(result.rows) == multiset(
        *[(code, code) for code in (*columns, "13107")]
    )
    (unreadable,) = result.blocking["unreadable"].collect()
    assert "pref_code holds list" in unreadable.reason


def test_distributed_scan_of_large_tree_matches_expected_counts(
    spark, tmp_path, monkeypatch
):
    rng, expected = random.Random(3), Counter()
    for n in range(150):
        folder = "/".join(
            rng.choices(["a", "_b", ".c", "d e", "%20", "x:y"], k=rng.randint(1, 3))
        )
        name = f"{rng.choice(['f', '_', '.'])}{n}.parquet"
        codes = [f"131{rng.randint(1, 9):02d}" for _ in range(rng.choice([1, 40]))]
        (tmp_path / folder).mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.table({"area_code": codes}), tmp_path / folder / name, row_group_size=7
        )
        expected.update((folder, name[0] != "f", code) for code in codes)
    monkeypatch.setattr(file_tree, "FOLDERS_PER_WALK", 2)
    monkeypatch.setattr(column_values, "ROWS_PER_PIECE", 20)
    requested_paths = []
    original_locate = files._locate
    monkeypatch.setattr(
        files,
        "_locate",
        lambda *args: requested_paths.append(args[1]) or original_locate(*args),
    )
    result = count_forbidden_codes(spark, str(tmp_path), ReleasePolicy())
    assert collect_rows(result.rows) == multiset(
        *[(*key, count) for key, count in expected.items()]
    )
    assert [path for path in requested_paths if str(tmp_path) in path] == [
        str(tmp_path)
    ]


def test_hadoop_only_filesystem_is_scanned_and_fails_closed(spark, tmp_path):
    put(tmp_path, "a/seen.parquet", "area_code string", ("13101",))
    put(tmp_path, "a/_unseen.parquet", "area_code string", ("13102",))
    put(tmp_path, "b/k=1/seen.parquet", "area_code string", ("13103",))
    mount_key = "fs.viewfs.mounttable.leaks.link./site"
    spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    result = find_forbidden_codes(spark, "viewfs://leaks/site", ReleasePolicy())
    assert collect_rows(result.rows) == multiset(("13101", "a"), ("13103", "b"))
    hidden_path = "viewfs://leaks/site/a/_unseen.parquet"
    assert collect_rows(result.blocking["unreadable"], "path") == multiset(
        [hidden_path]
    )


def test_check_site_accepts_columns_and_allowlist(spark, tmp_path):
    assert main(["check-site", str(tmp_path)], spark) == 2
    put(tmp_path, "_a.parquet", "town string", ("13101",))
    command = ["check-site", str(tmp_path), "--columns", "town"]
    assert main(command, spark) == 1
    assert main([*command, "--allowed", "13101"], spark) == 0


def test_detects_leaks_across_csv_dialects(spark, tmp_path):
    contents = {
        "marked/_a.csv": "﻿Area_Code,n\r\n13101,1\r\n12231,2\r\n13101,3\r\n".encode(),
        "quoted/a.csv": b'note,area_code\n"one,\n99999,""two""",01101\n',
        "tabs/A.TSV.GZ": gzip.compress(b"n\tpref_code\n1,5\t1246m\n"),
        "legacy/a.csv": "名前;area_code\n表町;13102.0\n表町;1102\n".encode("shift_jis"),
        "twice/a.csv": b"\narea_code,area_code\n13000,13103",
        "area_code=13104/a.csv": b"n\n1\n2\n",
        "clean/header.csv": b"area_code\n",
        "clean/lines.csv": b'area_code,note\n12231,"x\n13101,y"\n',
        "clean/empty.csv": b"",
        "clean/page.html": b"<p>area_code</p>",
    }
    for path, content in contents.items():
        (tmp_path / path).parent.mkdir(exist_ok=True)
        (tmp_path / path).write_bytes(content)
    result = count_forbidden_codes(spark, str(tmp_path), ReleasePolicy(with_csv=True))
    assert collect_rows(result.rows) == multiset(
        ("marked", True, "13101", 2),
        ("quoted", False, "01101", 1),
        ("tabs", False, "1246m", 1),
        ("legacy", False, "13102", 1),
        ("twice", False, "13103", 1),
        ("area_code=13104", False, "13104", 2),
    )
    assert collect_rows(result.advisory["short_numbers"], "code") == multiset(
        ("01102",)
    )
    assert [row.path[-9:] for row in result.advisory["other_formats"].collect()] == [
        "page.html"
    ]
    assert result.blocking["unreadable"].isEmpty()


def test_multi_block_csv_scan_matches_expected_counts(spark, tmp_path, monkeypatch):
    rng = random.Random(5)
    codes = ["13101", "01101", "12231", "13000", ""]
    notes = ["", "a,b", 'x\n"13999"', "\r\n"]
    rows = [(rng.choice(notes), rng.choice(codes)) for _ in range(3000)]
    with open(tmp_path / "a.csv", "w", newline="") as file:
        csv.writer(file).writerows([("note", "area_code"), *rows])
    monkeypatch.setattr(column_values, "CSV_BLOCK_BYTES", 512)
    actual = count_forbidden_codes(
        spark, str(tmp_path), ReleasePolicy(with_csv=True)
    ).rows
    expected = Counter(code for _, code in rows if code in codes[:2])
    assert collect_rows(actual, "code", "n_values") == multiset(*expected.items())


def test_unparseable_csv_files_fail_validation(spark, tmp_path):
    # These files are deliberately malformed or use an unsupported encoding.
    contents = {
        "ragged.csv": b"n,area_code\n1,12231\n2,x,13101\n",
        "unclosed.csv": b'area_code,note\n12231,"x\n13101,y\n',
        "stray and unclosed.csv": b'area_code,note\n12231,5" disk\n12231,"x\n13101,y\n',
        "unclosed code.csv": b'area_code\n"13101\n',
        "cut.csv.gz": gzip.compress(b"area_code\n" + b"12231\n" * 1000)[:-12],
        "wide.csv": "area_code\n13101\n".encode("utf-16"),
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    result = find_forbidden_codes(spark, str(tmp_path), ReleasePolicy(with_csv=True))
    unreadable_files = {
        row.path.rsplit("/", 1)[1] for row in result.blocking["unreadable"].collect()
    }
    assert unreadable_files == set(contents) and result.errors


def test_check_site_detects_csv_only_leak(spark, tmp_path):
    put(tmp_path, "towns/parquet/0.parquet", "area_code string", ("12231",))
    (tmp_path / "towns/0.csv").write_text("area_code\n12231\n13101\n")
    assert main(["check-site", str(tmp_path), "--with-csv"], spark) == 1
