"""Build a Spark session tuned for these jobs. Any other session works too."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

STARTUP_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A build runs hundreds of small query plans, many of them similar.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Applied only where neither the cluster nor the caller has set a value.
TUNING_CONF = {
    # Join keys are skewed: many areas merge into one city, and the national area is in every batch.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Coded cells take about three bytes each in Parquet and compress equally well in a shuffle.
    # A few megabytes fill a task, and only a measured size justifies a larger broadcast.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "512k",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Under ``spark-submit``, leave ``master`` unset."""
    builder = SparkSession.builder.appName("tallyfold").config(map=STARTUP_CONF)
    if master:
        builder = builder.master(master)
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    existing_conf = spark.conf.getAll
    for key, value in TUNING_CONF.items():
        if key not in existing_conf:
            spark.conf.set(key, value)
    return spark
