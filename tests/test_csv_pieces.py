"""Test that large CSV files split only at row boundaries, regardless of quotes and line breaks.

All files are synthetic, and some are intentionally malformed.
"""

from __future__ import annotations

import csv
import gzip
import io
import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyfold.sources import column_values
from tallyfold.sources.csv_pieces import cut_at_rows, scan_quotes
from tallyfold.sources.release_folder import ReleasePolicy, count_forbidden_codes
from tests.support import multiset, collect_rows

NOTES = (
    "",
    '""',
    '5" disk',
    '"a ""b"" c"',
    '"x\n,13999\n"',
    '"\n"',
    '"ends in a delimiter,"',
    '"closed" and "stray',
    '"' + "a line,13999\r\n" * 20 + '"',
)


@pytest.fixture
def pieces(monkeypatch):
    """Lower the size thresholds so small files are split, and record the resulting splits."""
    recorded_splits = []

    def record_splits(*args):
        splits = cut_at_rows(*args)
        recorded_splits.extend(sorted(splits.collect()))
        return splits

    monkeypatch.setattr(column_values, "CSV_PIECE_BYTES", 100)
    monkeypatch.setattr(column_values, "CSV_BLOCK_BYTES", 512)
    monkeypatch.setattr(column_values, "cut_at_rows", record_splits)
    return recorded_splits


def reference_scan_quotes(text: str, state: str) -> tuple[bool, int | None]:
    row_offsets = []
    for offset, char in enumerate(text, 1):
        if state == "quoted":
            state = "closing" if char == '"' else state
        elif char == '"' and state != "plain":
            state = "quoted"
        else:
            state = "start" if char in ",\r\n" else "plain"
            row_offsets += [offset] * (char in "\r\n")
    return state == "quoted", min(row_offsets, default=None)


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.text('"""a,\r', max_size=7)).map("\n".join), st.integers(8, 30))
def test_scan_quotes_matches_reference_implementation(text, block_bytes):
    actual = scan_quotes(pa.BufferReader(text.encode()), ",", block_bytes)
    assert actual == (
        reference_scan_quotes(text, "start")[0],
        *reference_scan_quotes(text, "quoted"),
    )


def test_scan_quotes_skips_byte_order_mark():
    assert not scan_quotes(
        pa.BufferReader('"a;";b\n'.encode("utf-8-sig")), ";", 64
    ).ends_quoted


def test_splits_cover_every_row_exactly_once(spark, tmp_path, pieces):
    rng, expected = random.Random(2), Counter()
    for folder, line_ending in {
        "lf": "\n",
        "cr": "\r",
        "area_code=13102": "\r\n",
    }.items():
        codes = rng.choices(["13101", '"01101"', "12231"], k=40)
        text = line_ending.join(
            ["note,area_code", *(f"{rng.choice(NOTES)},{code}" for code in codes)]
        )
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "a.csv").write_bytes(text.encode())
        (tmp_path / folder / "a.csv.gz").write_bytes(gzip.compress(text.encode()))
        _, *rows = csv.reader(io.StringIO(text, newline=""))
        expected.update((folder, code) for _, code in rows * 2 if code != "12231")
    expected["area_code=13102", "13102"] = 80
    result = count_forbidden_codes(spark, str(tmp_path), ReleasePolicy(with_csv=True))
    assert result.blocking["unreadable"].collect() == []
    assert collect_rows(result.rows, "folder", "code", "n_values") == multiset(
        *[(*key, count) for key, count in expected.items()]
    )
    split_sizes = [stop - start for _, start, stop in pieces]
    assert sum(split_sizes) == sum(
        path.stat().st_size for path in tmp_path.rglob("*.csv")
    )
    assert max(split_sizes) < 400


def test_malformed_split_blocks_release_and_earlier_forbidden_codes_are_reported(
    spark, tmp_path, pieces
):
    valid_csv = b"area_code,note\n13101,x\n" + b"12231,x\n" * 30
    (tmp_path / "unclosed.csv").write_bytes(
        valid_csv + b'12231,"x\n' + b"13102,y\n" * 30
    )
    (tmp_path / "endless.csv").write_bytes(
        valid_csv + b"12231," + b"x" * 1500 + b"\n13102,y\n"
    )
    result = count_forbidden_codes(spark, str(tmp_path), ReleasePolicy(with_csv=True))
    unreadable_files = {
        row.path.rsplit("/", 1)[1] for row in result.blocking["unreadable"].collect()
    }
    assert unreadable_files == {"unclosed.csv", "endless.csv"} and len(pieces) > 2
    assert collect_rows(result.rows, "code", "n_values") == multiset(("13101", 2))
