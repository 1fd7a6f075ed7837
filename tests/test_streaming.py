"""Streaming results are independent of arrival order, batch boundaries and restarts.

All responses and notices are synthetic test data.
"""

from __future__ import annotations

import os
import time

import pytest
from pyspark.errors import StreamingQueryException

from tallyfold.sinks.buckets import list_runs
from tallyfold.sinks.event_store import EventStore
from tallyfold.sinks.versions import VersionedFolder
from tallyfold.sources.tables import TableReader
from tallyfold.streaming.notices import follow_notices
from tallyfold.streaming.pages import PageStore
from tests.support import multiset, page, response, collect_rows, write_census

ONE_FILE_PER_BATCH = 1


def crash_at_commit(patch: pytest.MonkeyPatch, *, after: bool) -> None:
    """Make the next micro-batch fail just before or just after it commits its files."""
    original_commit = VersionedFolder.commit

    def failing_commit(self, version):
        if after:
            original_commit(self, version)
        raise RuntimeError("stopped")

    patch.setattr(VersionedFolder, "commit", failing_commit)


@pytest.mark.parametrize("after", [False, True], ids=["before commit", "after commit"])
def test_page_stream_handles_restart_and_late_data(spark, tmp_path, monkeypatch, after):
    data_dir = tmp_path / "data"
    store = PageStore(spark, str(tmp_path / "store"))

    def run_stream():
        pages = TableReader(spark, str(data_dir)).stream(
            "cube_pages", ONE_FILE_PER_BATCH
        )
        store.follow(pages).awaitTermination()

    initial_pages = [
        page(1, response(), minute=9),
        page(2, response(), start=2),
        page(3, "<html>"),
    ]
    write_census(data_dir, cube_pages=initial_pages)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        crash_at_commit(patch, after=after)
        run_stream()
    late_page = page(4, response(), minute=-99_999)
    invalid_page = page(5, None, minute=10)
    same_timestamp_page = page(6, response({"$": "1"}, NEXT_KEY=3), start=2)
    write_census(data_dir, cube_pages=[late_page, invalid_page, same_timestamp_page])
    run_stream()
    assert collect_rows(
        store.current(), "start_position", "page_id", "n_cells", "next_key"
    ) == multiset((1, 1, 0, None), (2, 6, 1, 3))
    assert collect_rows(store.quarantine(), "page_id", "reason") == multiset(
        (3, "not_json"), (5, "not_json")
    )


def test_compaction_drops_superseded_pages_and_preserves_results(
    spark, frame, tmp_path
):
    store = PageStore(spark, str(tmp_path))
    store.upsert(frame("cube_pages", page(1, response()), page(2, None)), "batch0")
    store.upsert(frame("cube_pages", page(3, response(), minute=1)), "batch1")
    store.table.compact()
    assert store.table.journal.last_tag() == "batch1"
    runs = list_runs(spark, str(tmp_path)).collect()
    assert multiset(*[(run.in_use, run.n_rows) for run in runs]) == {
        (True, 1): 2,
        (False, None): 2,
    }
    active_df = spark.read.parquet(
        *[run.run for run in runs if run.in_use], recursiveFileLookup=True
    )
    assert collect_rows(active_df, "page_id") == multiset((2,), (3,))
    assert collect_rows(store.current(), "page_id") == multiset((3,))
    assert collect_rows(store.quarantine(), "page_id") == multiset((2,))


def test_batches_do_not_read_or_rewrite_unaffected_buckets(spark, frame, tmp_path):
    store = PageStore(spark, str(tmp_path))
    store.upsert(frame("cube_pages", page(1, response()), page(2, None)))
    unaffected_buckets = store.table.buckets()
    original_files = {
        path: path.read_bytes() for path in tmp_path.rglob("bucket=*/*.parquet")
    }
    assert len(original_files) == 2
    for path in original_files:
        path.write_bytes(b"Damaged on purpose, so that reading it would fail.")
    for n in range(10, 15):
        store.upsert(frame("cube_pages", page(n, response(), batch=100_000)))
    store.table.compact()
    for path, content in original_files.items():
        path.write_bytes(content)
    assert all(
        store.table.buckets()[bucket] == runs
        for bucket, runs in unaffected_buckets.items()
    )
    assert collect_rows(store.current(), "batch_id", "page_id") == multiset(
        (1, 1), (100_000, 14)
    )


def test_running_stream_compacts_small_writes(spark, tmp_path):
    for n in range(5):
        data_dir = write_census(
            tmp_path / "data", cube_pages=[page(n, response(), start=n % 2)]
        )
        os.utime(
            f"{data_dir}/cube_pages.parquet/part-{n}.parquet", (n, time.time() - 99 + n)
        )
    store = PageStore(spark, str(tmp_path / "store"))
    pages = TableReader(spark, data_dir).stream("cube_pages", ONE_FILE_PER_BATCH)
    store.follow(pages).awaitTermination()
    (runs,) = store.table.buckets().values()
    assert [run.rows for run in runs] == [2, 1]
    assert collect_rows(store.current(), "page_id") == multiset([3], [4])


def test_skewed_batch_is_split_across_buckets(spark, frame, tmp_path):
    store = PageStore(spark, str(tmp_path), pages_per_bucket=16)
    pages = [
        page(n, response(), batch=n if n < 10 else 200, start=n) for n in range(100)
    ]
    store.upsert(frame("cube_pages", *pages))
    updates_df = frame("cube_pages", page(500, response(), batch=200, start=50))
    assert 0 < store.table.rivals(updates_df).count() <= 16
    store.upsert(updates_df)
    assert collect_rows(store.current(), "page_id") == multiset(
        *zip({*range(100), 500} - {50})
    )


def test_rows_read_per_notice_stay_bounded_as_store_grows(spark, frame, tmp_path):
    """All events share a year and a successor, so neither column could spread them across buckets."""
    text = "甲町(00007)が丙市(01203)に編入\n乙町(9999a)が丙市(01203)に編入"
    notice = frame("boundary_notices", (None, None, None, "2024", text))
    event_exprs = ("'01203' AS successor_code", "2024S AS year", "'編入' AS kind")
    read_counts = []
    for size in (1000, 10_000):
        store = EventStore(spark, f"{tmp_path}/{size}", events_per_bucket=200)
        events = spark.range(size).selectExpr(
            "lpad(id, 5, '0') AS old_code", *event_exprs
        )
        store.take_in(frame("boundary_notices"), events)

        def record_read_count(keys, original_lookup=store.table.rivals):
            stored_df = original_lookup(keys)
            read_counts.append(stored_df.count())
            return stored_df

        store.table.rivals = record_read_count
        store.take_in(notice)
        assert store.events().count() == store.events().distinct().count() == size + 1
    assert len(read_counts) == 2 and 0 < min(read_counts) <= max(read_counts) <= 2 * 200


def test_events_are_deduplicated_across_batches_and_restarts(
    spark, tmp_path, monkeypatch
):
    data_dir = tmp_path / "data"
    store = EventStore(spark, str(tmp_path / "store"))

    def run_stream():
        notices = TableReader(spark, str(data_dir)).stream(
            "boundary_notices", ONE_FILE_PER_BATCH
        )
        follow_notices(notices, store).awaitTermination()

    def make_notice(code, date):
        return code, None, None, date, f"甲町({code})が丙市(01203)に編入"

    write_census(
        data_dir,
        boundary_notices=[
            make_notice("01301", "2024-04-01"),
            make_notice("01309", "不明"),
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        crash_at_commit(patch, after=True)
        run_stream()
    write_census(
        data_dir,
        boundary_notices=[
            make_notice("01301", "2024-10-01"),
            make_notice("01302", "1955"),
        ],
    )
    run_stream()
    assert collect_rows(store.events(), "old_code", "year") == multiset(
        ("01301", 2024), ("01302", 1955)
    )
    assert collect_rows(store.quarantine(), "area_code") == multiset(("01309",))
    before_compaction = collect_rows(store.events()), collect_rows(store.quarantine())
    store.table.compact()
    assert [len(runs) for runs in store.table.buckets().values()] == [1, 1]
    assert (
        collect_rows(store.events()),
        collect_rows(store.quarantine()),
    ) == before_compaction
