"""Streaming upserts of each response page's latest valid version, handling retries and late data."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyfold.runtime.workspace import new_scratch_path
from tallyfold.sinks.buckets import BucketedTable, BucketLayout
from tallyfold.sources.pages import (
    DECODED_PAGE_SCHEMA,
    PAGE_KEY,
    decode_cells,
    deduplicate_pages,
    validate_pages,
    without_superseded,
)
from tallyfold.sources.tables import TableReader
from tallyfold.streaming.batches import BYTES_PER_BATCH, start_batch_commit_stream

PAGES_PER_BUCKET = 1 << 15

# The census grows by tabulation batch, and pages from adjacent batches land together, so each
# bucket initially covers 256 batches. The bits below the batch id hold a hash, which allows even a
# single batch to be split across buckets.
_HASH_BITS, _BATCH_BITS = 20, 8
_PAGE_LAYOUT = BucketLayout(
    schema=DECODED_PAGE_SCHEMA,
    position=f"""shiftleft(nvl(batch_id, 0L), {_HASH_BITS})
        | shiftrightunsigned(xxhash64(table_id, start_position), {64 - _HASH_BITS})""",
    rejected="reason IS NOT NULL",
    max_rows=PAGES_PER_BUCKET,
    free_bits=_HASH_BITS + _BATCH_BITS,
    current=without_superseded,
)


class PageStore:
    """A merge-on-read table of current pages.

    An upsert reads the key columns of the affected buckets and appends only the pages that are
    newer than the stored ones. Reads return the latest page per key. A superseded page is
    physically removed when its run is compacted with the run that holds its replacement.
    """

    def __init__(
        self, spark: SparkSession, root: str, pages_per_bucket: int = PAGES_PER_BUCKET
    ):
        self.table = BucketedTable(
            spark, root, replace(_PAGE_LAYOUT, max_rows=pages_per_bucket)
        )

    def follow(
        self, pages_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Upsert a stream of landed pages, resuming from the checkpoint."""
        return start_batch_commit_stream(pages_df, self.table, self.upsert, interval)

    def upsert(self, pages_df: DataFrame, tag: str = "run") -> None:
        """Upsert valid pages that are newer than any stored version, and quarantine invalid ones."""
        updates_df = deduplicate_pages(
            validate_pages(pages_df), self.table.rivals(pages_df)
        )
        self.table.append(decode_cells(updates_df).drop("quarantined"), tag)

    def current(self) -> DataFrame:
        """Return the latest valid decoded page for each download and start position."""
        return self.table.rows()

    def changes(self, since: int, until: int | None = None) -> DataFrame:
        """Return the keys of pages that were ``added`` or ``replaced`` after commit ``since``.

        Each row has the page id and cell count at both ``since`` and commit ``as_of``. Pages that
        were only moved by compaction or a bucket split are excluded. Cell data is never read.
        """
        before_df, after_df, commit = self.table.revision(since, until)
        version = F.struct("page_id", "landed_at", "n_cells")
        return (
            before_df.select(*PAGE_KEY, version.alias("old"))
            .unionByName(
                after_df.select(*PAGE_KEY, version.alias("new")),
                allowMissingColumns=True,
            )
            .groupBy(*PAGE_KEY)
            .agg(F.max("old").alias("old"), F.max("new").alias("new"))
            .filter("old IS DISTINCT FROM new")
            .selectExpr(
                *PAGE_KEY,
                "IF(old IS NULL, 'added', 'replaced') AS change",
                "old.page_id AS old_page_id",
                "new.page_id AS page_id",
                "old.n_cells AS old_cells",
                "new.n_cells AS cells",
                f"{commit}L AS as_of",
            )
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected pages with their rejection reason and raw body."""
        return self.table.quarantine()


def stream_page_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    interval: str | None = None,
    compact: bool = False,
) -> DataFrame:
    """Ingest all available landed pages and return the current ones.

    With a trigger ``interval``, the query runs until it is stopped. The store compacts small writes
    incrementally; ``compact`` also fully compacts every bucket before the stream starts.
    """
    store = PageStore(
        spark, f"{out_dir or new_scratch_path(spark, 'stream')}/current_pages"
    )
    if compact:
        store.table.compact()
    pages_df = TableReader(spark, data_dir).stream("cube_pages", BYTES_PER_BATCH)
    store.follow(pages_df, interval).awaitTermination()
    return store.current().selectExpr(
        *PAGE_KEY, "page_id", "n_cells AS cells", "next_key"
    )


def page_changes(
    spark: SparkSession, out_dir: str, since: int = 0, until: int | None = None
) -> DataFrame:
    """Return the pages that the stream added or replaced after commit ``since``.

    Pass the result's ``as_of`` as the next ``since`` to read each change exactly once. Safe to call
    while the stream is running.
    """
    return PageStore(spark, f"{out_dir}/current_pages").changes(since, until)
