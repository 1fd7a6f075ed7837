"""Store intermediate results in the cluster's shared folder, where they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyfold.errors import InvalidInput
from tallyfold.runtime import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, setting it as the checkpoint directory if needed.

    Only a local session may leave it unset, in which case a temporary folder is created.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if folder is None:
        if not sc.master.startswith("local"):
            raise InvalidInput(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tallyfold-")
    folder = files.qualify_path(spark, folder)
    # A session that reuses a running SparkContext may configure a different checkpoint directory.
    if not f"{checkpoint_dir}/".startswith(f"{folder}/"):
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, for a job that was given no output folder."""
    return f"{get_shared_folder(spark)}/tallyfold/{prefix}-{uuid.uuid4().hex}"


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` as a new Parquet table and return a DataFrame that reads it back."""
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return stored_df.select(rows.columns) if partition_by else stored_df


def stage(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Stage a large result as Parquet so that each downstream step reads only what it needs.

    The data is written to a new folder, which is deleted when the application exits.
    """
    folder = new_scratch_path(rows.sparkSession, "stage")
    staged_df = write_table(rows, folder, partition_by)
    files.delete_on_exit(rows.sparkSession, folder)
    return staged_df


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to compute them once and truncate their lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()
