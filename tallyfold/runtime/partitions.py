"""Size shuffle partitions by row count.

Spark sizes tasks by compressed bytes, but coded rows are up to a hundred times larger in memory.
With the default sizing, sort and aggregation tasks grow with the input and spill to disk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

# A few hundred megabytes in a sort or a hash table.
ROWS_PER_TASK = 1_000_000


def estimate_num_partitions(rows: DataFrame) -> int | None:
    """Return a partition count for ``rows``, at least one per core, or None if one task suffices.

    This triggers a count, so ``rows`` should be a scan of materialized data.
    """
    n_tasks = -(-rows.count() // ROWS_PER_TASK)
    return (
        max(n_tasks, rows.sparkSession.sparkContext.defaultParallelism)
        if n_tasks > 1
        else None
    )


def repartition_by_keys(
    rows: DataFrame, keys: Sequence[str], partitions: int | None = None
) -> DataFrame:
    """Hash-partition ``rows`` by ``keys``. Spark chooses the count unless ``partitions`` is set.

    Grouping by any superset of the keys then needs no further shuffle, and no partial aggregate is
    held in memory before this one. With fewer keys, adjacent rows in the shuffle are more similar
    and compress better.
    """
    return (
        rows.repartition(partitions, *keys) if partitions else rows.repartition(*keys)
    )
