"""An incremental Parquet table whose write cost scales with the batch size, not the table size.

Every row has an *address*, a number derived from its key. A *bucket* holds the addresses that share
a bit prefix, and is identified by that prefix. Each write adds a folder, a *run*, to the buckets
that it has rows for. Runs of similar size are compacted, and an oversized bucket is split by
extending its prefix. A bucket that receives no rows is neither read nor written.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.errors import InvalidInput
from tallyfold.gates import ValidationResult
from tallyfold.runtime.workspace import stage
from tallyfold.sinks.journal import Journal
from tallyfold.sources.column_values import SEARCHED, count_values
from tallyfold.sources.file_tree import list_files
from tallyfold.sources.tables import read_parquet_folders, create_settings_table

# Address layout: a leading 1 bit, a quarantine flag bit, then the row's position.
POSITION_BITS = 61
_ADDRESS_BITS = POSITION_BITS + 2


class Run(NamedTuple):
    """Row count and address range of the data that one ``write`` added to a bucket."""

    rows: int
    low: int
    high: int
    write: str


Runs = Mapping[int, Sequence[Run]]


class Revision(NamedTuple):
    """Snapshots of the changed buckets ``before`` and ``after`` the commits up to ``commit``."""

    before: DataFrame
    after: DataFrame
    commit: int


@dataclass(frozen=True)
class BucketLayout:
    """Bucketing and compaction settings for a table.

    Attributes:
        position: SQL expression that maps a key to a number. Its lowest 61 bits are used.
        rejected: SQL predicate for quarantined rows, which are stored in separate buckets.
        max_rows: Row count above which a bucket is split.
        free_bits: Maximum number of low bits in which the positions in a bucket may differ.
        fan_in: Number of similarly sized runs that triggers compaction.
        current: Function that drops superseded rows from a scan of several runs.
    """

    schema: str
    position: str
    rejected: str
    max_rows: int
    free_bits: int = POSITION_BITS
    fan_in: int = 4
    current: Callable[[DataFrame], DataFrame] = lambda df: df

    def address(self, rejected: str) -> Column:
        """Return the address column, with the quarantine bit set where ``rejected`` is true."""
        prefix_sql = f"shiftleft(IF({rejected}, 3L, 2L), {POSITION_BITS})"
        return F.expr(
            f"{prefix_sql} | (({self.position}) & {(1 << POSITION_BITS) - 1}L)"
        )


def select_runs_to_compact(runs: Sequence[Run], fan_in: int) -> list[Run]:
    """Select as many of the smallest runs as total at least ``fan_in`` times their largest's rows.

    A row's run therefore grows by that factor each time the row is rewritten. Both write
    amplification and the number of runs left in a bucket are logarithmic in the bucket's size.
    """
    sorted_runs = sorted(runs)
    totals = enumerate(accumulate(run.rows for run in sorted_runs), 1)
    eligible_counts = [
        n for n, total in totals if total >= fan_in * sorted_runs[n - 1].rows
    ]
    return sorted_runs[: max(eligible_counts, default=0)]


class BucketedTable:
    """A bucketed table stored under ``root``. Supports only one writer at a time.

    Runs are immutable. A journal tracks the active ones, so writes and compactions are atomic and
    do not affect running queries.
    """

    def __init__(self, spark: SparkSession, root: str, layout: BucketLayout):
        self.spark = spark
        self.root = root
        self.layout = layout
        self.journal = Journal(spark, f"{root}/journal")

    def buckets(self) -> dict[int, list[Run]]:
        """Return the active runs by bucket."""
        return _get_active_runs(self.journal)

    def rows(self, commit: int | None = None) -> DataFrame:
        """Return the current rows, optionally as of an earlier ``commit``."""
        return self._current(self._section(rejected=False, commit=commit))

    def revision(self, since: int, until: int | None = None) -> Revision:
        """Return snapshots of the buckets changed after commit ``since``, up to ``until``.

        ``until`` defaults to the latest commit. No other bucket is read, so an incremental
        consumer's cost scales with the new batches, not the table. The runs of commit ``since``
        must still exist.
        """
        until = (
            _open_journal(self.spark, self.root).last_commit()
            if until is None
            else until
        )
        if since > until:
            raise InvalidInput(f"commit {since} is later than commit {until}")
        old, new = (
            self._section(rejected=False, commit=commit) for commit in (since, until)
        )
        changed = {
            bucket for bucket in {*old, *new} if old.get(bucket) != new.get(bucket)
        }
        snapshots = (
            {bucket: runs[bucket] for bucket in changed & {*runs}}
            for runs in (old, new)
        )
        return Revision(*map(self._current, snapshots), until)

    def quarantine(self) -> DataFrame:
        """Return the rejected rows."""
        return self._read(self._section(rejected=True))

    def rivals(self, keys_df: DataFrame) -> DataFrame:
        """Read the stored rows in the buckets that these keys map to. No other files are listed."""
        buckets = self._section(rejected=False)
        addresses_df = keys_df.select(self.layout.address("false").alias("address"))
        matched = (
            addresses_df.select(self._bucket(buckets)).distinct().collect()
            if buckets
            else ()
        )
        return self._read({bucket: buckets.get(bucket, ()) for (bucket,) in matched})

    def append(self, df: DataFrame, tag: str = "run") -> None:
        """Commit rows with unique keys under ``tag``, then compact and split buckets as needed."""
        bucketed_df = self._addressed(df).withColumn(
            "bucket", self._bucket(self.buckets())
        )
        self._replace({}, bucketed_df, tag)
        self._tidy(lambda runs: select_runs_to_compact(runs, self.layout.fan_in))

    def compact(self) -> None:
        """Compact each bucket into one run. Buckets with only one run are not rewritten."""
        self._tidy(lambda runs: runs if len(runs) > 1 else ())

    def _tidy(self, select_runs: Callable[[Sequence[Run]], Sequence[Run]]) -> None:
        """Split oversized buckets and compact the selected runs of the others, in one job."""
        rewrites: dict[tuple[bool, int], dict[int, Sequence[Run]]] = defaultdict(dict)
        for bucket, runs in self.buckets().items():
            if (free_bits := self._after_split(runs)) is not None:
                rewrites[_is_rejected(bucket), free_bits][bucket] = runs
            elif selected_runs := select_runs(runs):
                rewrites[_is_rejected(bucket), _count_free_bits(bucket)][
                    bucket
                ] = selected_runs
        dfs = []
        for (rejected, free_bits), runs in rewrites.items():
            df = self._read(runs) if rejected else self.layout.current(self._read(runs))
            bucket = F.shiftright("address", free_bits)
            dfs.append(self._addressed(df).withColumn("bucket", bucket))
        if dfs:
            replaced = {
                bucket: old
                for runs in rewrites.values()
                for bucket, old in runs.items()
            }
            # Reuse the last tag so that an already committed batch still counts as committed.
            self._replace(
                replaced, reduce(DataFrame.unionByName, dfs), self.journal.last_tag()
            )
            # With clustered keys, a bucket produced by a split may still be oversized.
            self._tidy(select_runs)

    def _after_split(self, runs: Sequence[Run]) -> int | None:
        """Return the number of free bits after splitting a bucket, or None if it is not split."""
        n_rows = sum(run.rows for run in runs)
        varying_bits = (
            min(run.low for run in runs) ^ max(run.high for run in runs)
        ).bit_length()
        if n_rows <= self.layout.max_rows or not varying_bits:
            return None
        return max(0, varying_bits - (n_rows // self.layout.max_rows).bit_length())

    def _replace(self, old_runs: Runs, df: DataFrame, tag: str) -> None:
        """Write ``df`` as one run per ``bucket`` and commit those runs in place of ``old_runs``."""
        write_id = uuid.uuid4().hex[:16]
        folder = f"{self.root}/runs/{write_id}"
        df.hint("rebalance", "bucket").write.parquet(folder, partitionBy="bucket")
        written_df = self.spark.read.schema("address bigint, bucket bigint").parquet(
            folder
        )
        stats_df = written_df.groupBy("bucket").agg(
            F.count("*"), F.min("address"), F.max("address")
        )
        new_runs = {
            bucket: [Run(*stats, write_id)] for bucket, *stats in stats_df.collect()
        }
        active_runs, changes = self.buckets(), {}
        for bucket in {*old_runs, *new_runs}:
            retained = [
                run
                for run in active_runs.get(bucket, ())
                if run not in old_runs.get(bucket, ())
            ]
            changes[str(bucket)] = retained + new_runs.get(bucket, [])
        self.journal.commit(changes, tag)

    def _addressed(self, df: DataFrame) -> DataFrame:
        return df.withColumn("address", self.layout.address(self.layout.rejected))

    def _bucket(self, buckets: Iterable[int]) -> Column:
        """Return the bucket of an ``address``: its prefix, one bit longer per split ancestor."""
        ancestors = defaultdict(set)
        max_free_bits = self.layout.free_bits
        for bucket in buckets:
            for bits in range(_count_free_bits(bucket) + 1, max_free_bits + 1):
                ancestors[bits].add(f"{bucket >> (bits - _count_free_bits(bucket))}L")
        split_flags = [
            f"int(shiftright(address, {n}) IN ({', '.join(ancestors[n])}))"
            for n in ancestors
        ]
        return F.expr(
            f"shiftright(address, {' - '.join([str(max_free_bits), *split_flags])})"
        )

    def _section(self, rejected: bool, commit: int | None = None) -> Runs:
        buckets = _get_active_runs(self.journal, commit)
        return {b: runs for b, runs in buckets.items() if _is_rejected(b) == rejected}

    def _current(self, accepted_runs: Runs) -> DataFrame:
        """Read the current rows. Only buckets with several runs can hold superseded rows."""
        multi_run = {
            bucket: runs for bucket, runs in accepted_runs.items() if len(runs) > 1
        }
        df = self._read(
            {b: runs for b, runs in accepted_runs.items() if b not in multi_run}
        )
        return (
            df.unionByName(self.layout.current(self._read(multi_run)))
            if multi_run
            else df
        )

    def _read(self, runs: Runs) -> DataFrame:
        folders = [f"{self.root}/runs/{folder}" for folder in _get_run_folders(runs)]
        try:
            return read_parquet_folders(self.spark, folders, self.layout.schema)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            raise InvalidInput(
                f"a run has expired or is lost: {error.getMessage()}"
            ) from error


def list_runs(spark: SparkSession, folder: str, since: int = 0) -> DataFrame:
    """List the run folders of a stream's store, with their sizes and whether they are in use.

    Unused runs were compacted into newer ones or orphaned by an interrupted write. They may be
    expired when no writer is active and no query from before the compaction is still reading. The
    runs of commit ``since`` also count as in use, for a consumer that will request later changes.
    """
    journal = _open_journal(spark, folder)
    tree = list_files(spark, f"{folder}/runs")
    required_runs = _get_run_folders(
        _get_active_runs(journal, since)
    ) | _get_run_folders(_get_active_runs(journal))
    run_records = [{"run": run, "n_rows": n} for run, n in required_runs.items()]
    return (
        tree.files.filter(F.col("path").endswith(".parquet"))
        .groupBy(F.substring_index("path", "/", 2).alias("run"))
        .agg(F.count("*").alias("n_files"), F.sum("size").alias("n_bytes"))
        .join(
            create_settings_table(spark, run_records, "run string, n_rows bigint"),
            "run",
            "full",
        )
        .withColumn("run", F.concat(F.lit(f"{tree.root}/"), "run"))
        .withColumn("in_use", F.col("n_rows").isNotNull())
    )


def store_gate(spark: SparkSession, folder: str) -> ValidationResult:
    """Validate the active runs of a stream's store against their committed row counts.

    A scan would not detect a run with a missing file, or with an extra one from a bad copy.
    The executors read only the file footers. A run is either ``sound`` or fails validation as
    ``unreadable``, ``missing`` or ``miscounted``.
    """
    committed_counts = _get_run_folders(_get_active_runs(_open_journal(spark, folder)))
    run_records = [
        {"run": run, "n_committed": n} for run, n in committed_counts.items()
    ]
    actual_df = (
        count_values(list_files(spark, f"{folder}/runs"), (), F.lit(False))
        .filter(~F.col("path").rlike("/[_.]"))
        .groupBy(F.substring_index("path", "/", 2).alias("run"))
        .agg(
            F.sum("n_values").alias("n_found"),
            F.min(F.when(F.col("state") != SEARCHED, F.col("path"))).alias(
                "damaged_file"
            ),
        )
    )
    status = (
        F.when(F.isnotnull("damaged_file"), "unreadable")
        .when(F.isnull("n_found"), "missing")
        .when(F.col("n_found") != F.col("n_committed"), "miscounted")
        .otherwise("sound")
    )
    runs_df = create_settings_table(
        spark, run_records, "run string, n_committed bigint"
    ).join(actual_df, "run", "left")
    runs_df = stage(runs_df.withColumn("status", status))
    return ValidationResult(
        runs_df, {"damaged_runs": runs_df.filter("status != 'sound'")}
    )


def _open_journal(spark: SparkSession, folder: str) -> Journal:
    journal = Journal(spark, f"{folder}/journal")
    if journal.last_tag() is None:
        raise InvalidInput(f"no store at {folder}")
    return journal


def _get_active_runs(
    journal: Journal, commit: int | None = None
) -> dict[int, list[Run]]:
    entries = journal.entries() if commit is None else journal.entries_at(commit)
    return {int(bucket): list(map(Run._make, runs)) for bucket, runs in entries.items()}


def _get_run_folders(runs: Runs) -> dict[str, int]:
    """Map each run's folder to its row count."""
    return {
        f"{run.write}/bucket={bucket}": run.rows
        for bucket in runs
        for run in runs[bucket]
    }


def _count_free_bits(bucket: int) -> int:
    return _ADDRESS_BITS - bucket.bit_length()


def _is_rejected(bucket: int) -> bool:
    return bucket >> (bucket.bit_length() - 2) == 0b11
