"""Exactly-once micro-batch commits to a bucketed table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyfold.sinks.buckets import BucketedTable

# Maximum input per micro-batch when processing a backlog. Bounds reprocessing after a restart.
BYTES_PER_BATCH = 64 << 30


def start_batch_commit_stream(
    stream_df: DataFrame,
    table: BucketedTable,
    commit: Callable[[DataFrame, str], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls ``commit(batch_df, tag)`` for each micro-batch.

    ``commit`` must append to ``table`` under that tag. On restart, Spark replays the in-flight
    batch, which is skipped if its tag is already committed. The checkpoint is stored in the table's
    folder to keep the two in sync. The table is the only state, and no watermark drops late data.

    Without a trigger ``interval``, such as ``"5 minutes"``, the query stops once it has caught up.
    """

    def commit_if_new(batch_df: DataFrame, batch_id: int) -> None:
        tag = f"batch{batch_id}"
        if table.journal.last_tag() != tag:
            commit(batch_df, tag)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(commit_if_new)
        .option("checkpointLocation", f"{table.root}/stream")
        .trigger(**trigger)
        .start()
    )
