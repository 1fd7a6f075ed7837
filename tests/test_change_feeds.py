"""Test the streaming stores' change feeds between commits and their file integrity checks.

All responses and notices are synthetic.
"""

from __future__ import annotations

import random
import shutil

import pytest

from tallyfold.cli import main
from tallyfold.errors import InvalidInput
from tallyfold.sinks.buckets import BucketedTable, BucketLayout, list_runs, store_gate
from tallyfold.sinks.event_store import EventStore
from tallyfold.streaming.notices import event_changes
from tallyfold.streaming.pages import PageStore, page_changes
from tests.support import multiset, page, response, collect_rows

EIGHT_ALIGNED_LAYOUT = BucketLayout(
    "id bigint", position="id", rejected="false", max_rows=99, free_bits=3
)


def test_page_changes_match_reference_replay_across_compaction_and_splits(
    spark, frame, tmp_path
):
    store = PageStore(spark, f"{tmp_path}/current_pages", pages_per_bucket=8)
    rng = random.Random(6)
    latest, snapshots = {}, {0: {}}
    for first_id in range(0, 36, 12):
        fetches = [
            (rng.randrange(15), rng.randrange(4), first_id + n) for n in range(11)
        ]
        pages = [
            page(page_id, response(), start=start, minute=minute)
            for start, minute, page_id in fetches
        ]
        store.upsert(
            frame("cube_pages", *pages, page(first_id + 11, "<html>", minute=9))
        )
        for start, *sort_key in fetches:
            latest[start] = max(latest.get(start, sort_key), sort_key)
        snapshots[store.table.journal.last_commit()] = {
            start: page_id for start, (_, page_id) in latest.items()
        }
    _, first_commit, second_commit, last_commit = snapshots
    store.table.compact()
    assert (
        len(store.table.buckets()) > 2
        and page_changes(spark, str(tmp_path), last_commit).isEmpty()
    )
    for since, until in (
        (0, first_commit),
        (first_commit, second_commit),
        (first_commit, last_commit),
    ):
        before, changes_df = snapshots[since], page_changes(
            spark, str(tmp_path), since, until
        )
        assert collect_rows(
            changes_df, "start_position", "change", "old_page_id", "page_id", "as_of"
        ) == multiset(
            *[
                (
                    start,
                    "replaced" if start in before else "added",
                    before.get(start),
                    page_id,
                    until,
                )
                for start, page_id in snapshots[until].items() - before.items()
            ]
        )
    snapshot_rows = collect_rows(
        store.table.rows(first_commit), "start_position", "page_id"
    )
    assert snapshot_rows == multiset(*snapshots[first_commit].items())


def test_event_feed_reads_only_modified_buckets(spark, frame, tmp_path):
    store = EventStore(spark, f"{tmp_path}/notice_events", events_per_bucket=100)
    event_exprs = ("'01203' AS successor_code", "2024S AS year", "'編入' AS kind")
    initial_df = spark.range(1000).selectExpr(
        "lpad(id, 5, '0') AS old_code", *event_exprs
    )
    store.take_in(frame("boundary_notices"), initial_df)
    consumed_commit = event_changes(spark, str(tmp_path)).first().as_of
    text = "甲町(00007)が丙市(01203)に編入\n乙町(9999a)が丙市(01203)に編入"
    store.take_in(frame("boundary_notices", (None, None, None, "2024", text)))
    changes_df = event_changes(spark, str(tmp_path), consumed_commit)
    assert collect_rows(changes_df) == multiset(
        ("9999a", "01203", 2024, "編入", consumed_commit + 1)
    )
    assert store.table.revision(consumed_commit).after.count() <= 100
    command = ["event-changes", "--out-dir", str(tmp_path), "--since"]
    assert [
        main([*command, str(since)], spark)
        for since in (consumed_commit, consumed_commit + 2)
    ] == [0, 2]
    assert main(["page-changes", "--out-dir", str(tmp_path)], spark) == 2


def test_consumer_runs_are_marked_in_use_and_expired_commit_is_rejected(
    spark, frame, tmp_path
):
    table = BucketedTable(spark, str(tmp_path), EIGHT_ALIGNED_LAYOUT)
    table.append(frame("id bigint", [1]))
    (first_run,) = tmp_path.glob("runs/*")
    table.append(frame("id bigint", [2]))
    table.compact()
    in_use_df = list_runs(spark, str(tmp_path), since=1).filter("in_use")
    assert collect_rows(in_use_df, "n_rows") == multiset([1], [2])
    shutil.rmtree(first_run)
    with pytest.raises(InvalidInput, match="has expired"):
        table.revision(1)
    assert not store_gate(spark, str(tmp_path)).errors


def test_store_check_reports_missing_duplicate_and_corrupt_files(spark, tmp_path):
    BucketedTable(spark, str(tmp_path), EIGHT_ALIGNED_LAYOUT).append(spark.range(32))
    assert main(["check-store", str(tmp_path)], spark) == 0
    missing_file, duplicated_file, corrupt_file, valid_file = sorted(
        tmp_path.glob("runs/*/bucket=*/*.parquet")
    )
    missing_file.unlink()
    shutil.copy(duplicated_file, duplicated_file.with_name("copy.parquet"))
    shutil.copy(valid_file, valid_file.with_name("_unseen by scans.parquet"))
    corrupt_file.write_bytes(b"Damaged on purpose.")
    result = store_gate(spark, str(tmp_path))
    assert collect_rows(result.rows, "status", "n_committed", "n_found") == multiset(
        ("missing", 8, None),
        ("miscounted", 8, 16),
        ("unreadable", 8, None),
        ("sound", 8, 8),
    )
    assert result.errors
