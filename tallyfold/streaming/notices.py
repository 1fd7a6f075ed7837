"""Streaming ingestion of merger events from boundary notices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyfold.runtime.workspace import new_scratch_path
from tallyfold.sinks.event_store import EventStore
from tallyfold.sources.tables import TableReader
from tallyfold.streaming.batches import BYTES_PER_BATCH, start_batch_commit_stream


def follow_notices(
    notices_df: DataFrame, store: EventStore, interval: str | None = None
) -> StreamingQuery:
    """Append new events from a stream of notices to ``store``, resuming from the checkpoint."""
    return start_batch_commit_stream(
        notices_df,
        store.table,
        lambda batch_df, tag: store.take_in(batch_df, tag=tag),
        interval,
    )


def stream_notice_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    interval: str | None = None,
    compact: bool = False,
) -> DataFrame:
    """Ingest all available notices and return event counts by year and kind.

    With a trigger ``interval``, the query runs until it is stopped. The store compacts small writes
    incrementally; ``compact`` also fully compacts every bucket before the stream starts.
    """
    store = EventStore(
        spark, f"{out_dir or new_scratch_path(spark, 'stream')}/notice_events"
    )
    if compact:
        store.table.compact()
    notices_df = TableReader(spark, data_dir).stream(
        "boundary_notices", BYTES_PER_BATCH
    )
    follow_notices(notices_df, store, interval).awaitTermination()
    return (
        store.events()
        .groupBy("year", "kind")
        .agg(
            F.count("*").alias("n_events"),
            F.count_distinct("old_code").alias("n_old_codes"),
            F.count_distinct("successor_code").alias("n_successors"),
        )
    )


def event_changes(
    spark: SparkSession, out_dir: str, since: int = 0, until: int | None = None
) -> DataFrame:
    """Return the merger events that the stream added after commit ``since``.

    Pass the result's ``as_of`` as the next ``since`` to read each event exactly once. Safe to call
    while the stream is running.
    """
    return EventStore(spark, f"{out_dir}/notice_events").changes(since, until)
