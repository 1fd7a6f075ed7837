"""An append-only, deduplicated table of merger events."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.operators.mergers import EVENT_COLUMNS
from tallyfold.operators.notices import parse_notices, find_undated_notices
from tallyfold.sinks.buckets import BucketedTable, BucketLayout
from tallyfold.sources.tables import EVENT_SCHEMA, SCHEMAS

# A few megabytes of Parquet.
EVENTS_PER_BUCKET = 1 << 18

_NOTICE_TYPE = f"struct<{SCHEMAS['boundary_notices']}>"

# Each row holds either an event or an undated notice, and is bucketed by its hash.
_LAYOUT = BucketLayout(
    schema=f"{EVENT_SCHEMA}, notice {_NOTICE_TYPE}",
    position=f"xxhash64({', '.join(EVENT_COLUMNS)}, notice)",
    rejected="notice IS NOT NULL",
    max_rows=EVENTS_PER_BUCKET,
)


class EventStore:
    """Stores each batch's new events and undated notices in a single commit.

    Deduplication reads only the bucket that an event hashes to, and buckets split as they fill.
    The cost of ingesting a notice therefore does not depend on the size of the store, or on how
    many events share its year or successor.
    """

    def __init__(
        self, spark: SparkSession, root: str, events_per_bucket: int = EVENTS_PER_BUCKET
    ):
        self.table = BucketedTable(
            spark, root, replace(_LAYOUT, max_rows=events_per_bucket)
        )

    def take_in(
        self,
        notices_df: DataFrame,
        prior_events_df: DataFrame | None = None,
        tag: str = "run",
    ) -> None:
        """Append the events from ``notices_df`` and ``prior_events_df`` that are not yet stored."""
        events_df = parse_notices(notices_df)
        if prior_events_df is not None:
            events_df = events_df.unionByName(prior_events_df.select(*EVENT_COLUMNS))
        existing_df = self.table.rivals(
            events_df.withColumn("notice", F.lit(None).cast(_NOTICE_TYPE))
        )
        new_df = events_df.subtract(existing_df.select(*EVENT_COLUMNS))
        undated_df = (
            find_undated_notices(notices_df)
            .select(F.struct("*").alias("notice"))
            .distinct()
        )
        self.table.append(new_df.unionByName(undated_df, allowMissingColumns=True), tag)

    def events(self) -> DataFrame:
        """Return all stored events."""
        return self.table.rows().select(*EVENT_COLUMNS)

    def changes(self, since: int, until: int | None = None) -> DataFrame:
        """Return the events added after commit ``since``, up to the one reported in ``as_of``."""
        before_df, after_df, commit = self.table.revision(since, until)
        added_df = after_df.select(*EVENT_COLUMNS).subtract(
            before_df.select(*EVENT_COLUMNS)
        )
        return added_df.withColumn("as_of", F.lit(commit).cast("bigint"))

    def quarantine(self) -> DataFrame:
        """Return the distinct notices quarantined because their date could not be parsed."""
        return self.table.quarantine().select("notice.*").distinct()
