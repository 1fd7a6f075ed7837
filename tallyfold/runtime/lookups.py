"""Join large tables to derived lookup tables whose size is only known once they are computed.

Spark cannot estimate that size. Without a hint, it would shuffle the large table before finding
out that the lookup is small, or broadcast a lookup that merely compresses well.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyfold.runtime.workspace import checkpoint

# Used unless the session sets a threshold. Spark's default is lower because it relies on estimates.
BROADCAST_LIMIT = "64m"

# Any key outside the 100 most frequent has less than one percent of the rows.
SALTED_KEYS = 100

_BYTES_PER_FIELD = 16
_BYTE_UNITS = {
    "": 1,
    "k": 1 << 10,
    "m": 1 << 20,
    "g": 1 << 30,
    "t": 1 << 40,
    "p": 1 << 50,
}


@dataclass(frozen=True)
class Lookup:
    """A materialized DataFrame and the metrics observed while writing it; see :func:`measure`."""

    rows: DataFrame
    max_rows: int
    max_text_bytes: int
    matching: int

    @property
    def fits_broadcast(self) -> bool:
        """Whether the measured size is within the session's broadcast threshold."""
        n_fields = self.max_rows * len(self.rows.columns)
        size_bytes = n_fields * _BYTES_PER_FIELD + self.max_text_bytes
        return size_bytes <= _get_broadcast_limit(self.rows.sparkSession)

    def narrowed(self, subset_df: DataFrame) -> Lookup:
        """Return a lookup of ``subset_df``, which must not exceed this row count or text size."""
        return replace(self, rows=subset_df)

    def hinted(self) -> DataFrame:
        """Return the DataFrame with a broadcast or sort-merge join hint, depending on its size."""
        return self.rows.hint("broadcast" if self.fits_broadcast else "merge")

    def join_to(
        self,
        large_df: DataFrame,
        on: Sequence[str],
        how: str,
        spread_by: Sequence[str] = (),
    ) -> DataFrame:
        """Join ``large_df`` to this lookup: ``inner``, ``left``, ``left_semi`` or ``left_anti``.

        If the lookup is too large to broadcast, the most frequent join keys of ``large_df`` are
        salted across all partitions, using whichever ``spread_by`` columns it contains.
        """
        spread_by = [column for column in spread_by if column in large_df.columns]
        if self.fits_broadcast or not spread_by:
            return large_df.join(self.hinted(), list(on), how)
        # Cast to string so that equal keys hash the same even if the two sides use different types.
        hash_sql = f"xxhash64({', '.join(f'string({column})' for column in on)})"
        hot_keys = (
            large_df.groupBy(F.expr(hash_sql))
            .count()
            .orderBy(F.desc("count"))
            .take(SALTED_KEYS)
        )
        hot_keys_sql = ", ".join(f"{key_hash}L" for key_hash, _ in hot_keys) or "NULL"
        n_partitions = large_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        n_salts = F.expr(f"IF({hash_sql} IN ({hot_keys_sql}), {n_partitions}, 1)")
        # The salt is deterministic, so a retried task sends each row to the same partition.
        # Its column name is longer than any other, so it cannot collide.
        salt_col = "salt".ljust(
            1 + max(map(len, [*large_df.columns, *self.rows.columns])), "_"
        )
        salted_df = large_df.withColumn(salt_col, F.pmod(F.hash(*spread_by), n_salts))
        replicated_df = self.rows.withColumn(
            salt_col, F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        return salted_df.join(replicated_df.hint("merge"), [*on, salt_col], how).drop(
            salt_col
        )


def measure(
    df: DataFrame,
    condition: str = "true",
    store: Callable[[DataFrame], DataFrame] = checkpoint,
) -> Lookup:
    """Materialize ``df``, measure its size and count rows matching ``condition`` in one job."""
    # A nested value takes about as much memory as its JSON representation.
    columns = [(f"`{name.replace('`', '``')}`", dtype) for name, dtype in df.dtypes]
    text_exprs = [name for name, dtype in columns if dtype in ("string", "binary")]
    text_exprs += [f"to_json({name})" for name, dtype in columns if "<" in dtype]
    text_bytes_sql = (
        " + ".join(f"nvl(octet_length({expr}), 0L)" for expr in text_exprs) or "0L"
    )
    observation = Observation()
    stored_df = store(
        df.observe(
            observation,
            F.expr("count(1) AS max_rows"),
            F.expr(f"coalesce(sum({text_bytes_sql}), 0) AS max_text_bytes"),
            F.expr(f"count(CASE WHEN {condition} THEN 1 END) AS matching"),
        )
    )
    return Lookup(stored_df, **observation.get)


def _get_broadcast_limit(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.adaptive.autoBroadcastJoinThreshold", None)
    setting = setting or spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold", BROADCAST_LIMIT
    )
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(number) * _BYTE_UNITS[unit]
