"""Job that parses the official notice list into a file of merger events."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyfold.operators.notices import EVENT_KINDS, parse_notices, find_undated_notices
from tallyfold.runtime.concurrency import run_concurrently
from tallyfold.runtime.workspace import new_scratch_path
from tallyfold.sinks.versions import VersionedFolder
from tallyfold.sources.csv_files import read_events, read_notices, write_events

log = logging.getLogger(__name__)


def ingest_notice_file(
    spark: SparkSession,
    csv_path: str,
    out_dir: str | None = None,
    *,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Parse the notice CSV, write a new version of the event CSV and read it back.

    Notices with an unparseable date are written to ``quarantine``, alongside the events. Event
    counts are logged by kind.
    """
    notices = read_notices(spark, csv_path, encoding)
    event_counts = Observation()
    events = parse_notices(notices).observe(
        event_counts,
        *[F.count_if(F.col("kind") == kind).alias(kind) for kind in EVENT_KINDS],
    )
    output_folder = VersionedFolder(
        spark, f"{out_dir or new_scratch_path(spark, 'notices')}/parsed_events"
    )
    version = output_folder.begin()
    run_concurrently(
        spark,
        [
            partial(write_events, events, f"{version.path}/events"),
            partial(
                find_undated_notices(notices).write.parquet,
                f"{version.path}/quarantine",
            ),
        ],
    )
    output_folder.commit(version)
    log.info("events per kind in %s: %s", version.path, event_counts.get)
    return read_events(spark, f"{version.path}/events")
