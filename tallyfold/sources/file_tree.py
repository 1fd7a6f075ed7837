"""Distributed recursive listing and opening of files, for directory trees of any size.

Spark's readers skip any name that starts with ``_`` or ``.``, even when given its explicit path.
Tasks here access the file system through PyArrow instead, which includes hidden files.
"""

from __future__ import annotations

import logging
import re
import sys
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.runtime import files
from tallyfold.runtime.lookups import measure
from tallyfold.sources.tables import create_settings_table

log = logging.getLogger(__name__)

# Pickle this module by value so that executors need only PyArrow and pandas installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum folders a task lists per starting folder. The rest are deferred to the next pass.
FOLDERS_PER_WALK = 64

# Maps Hadoop URI schemes to their PyArrow equivalents.
_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}

_ENTRY_SCHEMA = "path string, size bigint, is_folder boolean"


@dataclass(frozen=True)
class FileTree:
    """A recursive listing of the files under ``root``.

    Attributes:
        files: One row per file, with its ``path`` relative to the root and its ``size``.
        count: The number of files.
        opener: Opens a file within a task, given its row as a dictionary.
    """

    root: str
    files: DataFrame
    count: int
    opener: Callable[[dict], pa.NativeFile]


def list_files(spark: SparkSession, folder: str) -> FileTree:
    """Recursively list all files under ``folder``, including hidden ones.

    The listing is empty if the folder does not exist. A small tree is listed in one pass. For a
    large one, each pass redistributes the pending folders across all tasks. The driver queries the
    file system only for the root.
    """
    root = files.qualify_path(spark, folder)
    try:
        system, base = _resolve_filesystem(root)
        is_folder = system.get_file_info(base).type == fs.FileType.Directory
    except (pa.ArrowException, OSError) as error:
        log.warning("the driver lists %s, which PyArrow cannot reach: %s", root, error)
        return _list_files_with_hadoop(spark, root)
    walk = partial(_walk, system=system, base=f"{base}/", budget=FOLDERS_PER_WALK)
    pending_df = create_settings_table(spark, [{"path": ""}] * is_folder, _ENTRY_SCHEMA)
    num_pending = 1
    listings = []
    while num_pending:
        listing = measure(pending_df.mapInArrow(walk, _ENTRY_SCHEMA), "is_folder")
        listings.append(listing)
        num_pending = listing.matching
        pending_df = spread(
            listing.rows.where("is_folder"), num_pending, FOLDERS_PER_WALK
        )
    entries_df = reduce(DataFrame.unionByName, [listing.rows for listing in listings])
    return FileTree(
        root,
        entries_df.where("NOT is_folder").drop("is_folder"),
        sum(listing.max_rows - listing.matching for listing in listings),
        lambda file: system.open_input_file(f"{base}/{file['path']}"),
    )


def spread(df: DataFrame, num_rows: int, rows_per_task: int) -> DataFrame:
    """Repartition ``num_rows`` small but expensive-to-process rows to increase parallelism."""
    min_partitions = min(
        num_rows, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return df.repartition(
        max(1, min_partitions, num_rows // rows_per_task), *df.columns
    )


def _resolve_filesystem(root: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Hadoop path to a PyArrow file system and the path within it."""
    scheme, authority, path = re.fullmatch(
        r"([^:]+):(//[^/]*)?(.*?)/?", root, re.DOTALL
    ).groups()
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{_SCHEME_ALIASES.get(scheme, scheme)}:{authority or ''}{quote(path)}"
    )


def _walk(
    batches: Iterator[pa.RecordBatch], system: fs.FileSystem, base: str, budget: int
) -> Iterator[pa.RecordBatch]:
    def to_record_batch(
        paths: list[str], sizes: list[int] | None = None
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "path": pa.array(
                    [path.removeprefix(base) for path in paths], pa.string()
                ),
                "size": pa.array(sizes or [0] * len(paths), pa.int64()),
                "is_folder": pa.repeat(sizes is None, len(paths)),
            }
        )

    for start_path in (path for batch in batches for path in batch["path"].to_pylist()):
        queue = deque([base + start_path])
        for _ in range(budget):
            entries = system.get_file_info(fs.FileSelector(queue.popleft()))
            queue.extend(
                info.path for info in entries if info.type == fs.FileType.Directory
            )
            file_infos = [info for info in entries if info.is_file]
            yield to_record_batch(
                [info.path for info in file_infos], [info.size for info in file_infos]
            )
            if not queue:
                break
        yield to_record_batch(list(queue))


def _list_files_with_hadoop(spark: SparkSession, root: str) -> FileTree:
    """List files through Hadoop when PyArrow cannot, adding each file's ``content`` to its row.

    For files that Spark's readers skip, it holds only the magic bytes that identify the format.
    """
    sizes = files.list_file_sizes(spark, root)
    entries = [
        {
            "path": path,
            "size": size,
            "head": files.read_first_bytes(spark, path, 4).hex(),
        }
        for path, size in sizes.items()
    ]
    df = create_settings_table(
        spark, entries, "path string, size bigint, head string, content binary"
    )
    if sizes:
        contents_df = spark.read.load(list(map(files.escape_glob, sizes)), "binaryFile")
        df = df.drop("content").join(
            contents_df.select("path", "content"), "path", "left"
        )
    relative_path = F.substr("path", F.lit(len(root) + 2)).alias("path")
    df = df.select(
        relative_path, "size", F.coalesce("content", F.unhex("head")).alias("content")
    )
    return FileTree(root, df, len(sizes), lambda file: pa.BufferReader(file["content"]))
