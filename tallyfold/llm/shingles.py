"""Word shingle sets, globally ordered by ascending corpus frequency.

A corpus has about as many shingles as words. To reduce shuffle cost, they are packed into one array
per batch and target partition, and shingles unique to one set are dropped as early as possible. If
a high partition count would make the arrays too small, a two-stage shuffle is used instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import isqrt

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.llm import batches
from tallyfold.llm.batches import (
    NOT_SPACE,
    TextBuffer,
    iter_chunks,
    flat,
    run_starts,
    splitmix64,
)
from tallyfold.llm.ordering import shuffle_partitions

# Target number of shingles that a task counts at a time.
SHINGLES_PER_PART = 2_000_000

# Hot shingles are spread across all partitions to avoid skew. Any other shingle accounts for less
# than 1/100,000 of all occurrences.
MAX_HOT_SHINGLES = 100_000

_BATCH_BYTES = 1 << 23
_REPEATS_IN_BATCH = 4
_PACKED_POSTINGS_SCHEMA = (
    "part int, sender int, values array<long>, set_ids array<long>"
)

# Token layout, from high to low bits: shingle frequency, partition id, index within the partition.
_NUMBER_BITS, _PART_BITS = 24, 26
_HOT_FREQUENCY = (1 << 63 - _PART_BITS - _NUMBER_BITS) - 1


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct hashes of each text's ``width``-word shingles.

    If a text has fewer than ``width`` words, they form a single shingle.
    """
    multipliers = splitmix64(np.arange(width)) | 1
    sets = []
    for chunk_slice in iter_chunks(texts):
        buffer = TextBuffer.of(pc.ascii_lower(texts[chunk_slice]))
        words = buffer.words(NOT_SPACE)
        # Pad each text with zeros so that shingles do not cross text boundaries.
        hashes = np.zeros(len(words.start) + width * (len(words.counts) + 1), np.int64)
        positions = np.arange(len(words.start)) + width * words.rows
        hashes[positions] = buffer.hashes(words.start, words.end)
        shingles = splitmix64(
            sum(
                multiplier * hashes[i : i - width]
                for i, multiplier in enumerate(multipliers)
            )
        )
        offsets = np.cumsum(words.counts + width) - words.counts - width
        counts = np.maximum(words.counts - width + 1, words.counts > 0)
        sets += [
            batches.distinct(shingles[offset : offset + count])
            for offset, count in zip(offsets, counts)
        ]
    return sets


def summarise_sets(texts: DataFrame, width: int) -> DataFrame:
    """Summarise the shingle sets of ``texts`` (``doc_id``, ``content``, ``text``) in one pass.

    The result has two row types. Document rows replace the text with its set's ``size`` and a
    ``set_id`` shared by identical sets. Shingle rows hold each ``shingle`` that occurs in several
    sets of a batch, with the number of those sets in ``seen``.
    """
    id_type = texts.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, content long, set_id long, size long, shingle long, seen long"
    return texts.mapInArrow(partial(_summarise_batches, width=width), schema)


def find_hot_shingles(summary: DataFrame, min_sets: int) -> np.ndarray:
    """Return the top shingles that occur in at least ``min_sets`` sets, by ascending frequency."""
    frequencies = (
        summary.where("seen > 0").groupBy("shingle").agg(F.sum("seen").alias("seen"))
    )
    ranked = frequencies.where(F.col("seen") >= min_sets).orderBy(
        F.desc("seen"), "shingle"
    )
    return ranked.limit(MAX_HOT_SHINGLES).toArrow()["shingle"].to_numpy()[::-1].copy()


def build_ordered_sets(
    texts: DataFrame, sets: DataFrame, hot: np.ndarray, width: int, max_fan_out: int
) -> DataFrame:
    """Return the ``sets`` that have at least ``needed`` shared shingles, with their ``tokens``.

    Tokens encode the shingles that occur in more than one set across the corpus, sorted by
    ascending frequency. If counting needs more than ``max_fan_out`` partitions, each shuffle runs
    in two stages, reducing each task's fan-out to the square root of the partition count.
    """
    spark = texts.sparkSession
    total_shingles = sets.agg(F.sum("size")).first()[0] or 0
    num_partitions = max(
        shuffle_partitions(spark), -(-total_shingles // SHINGLES_PER_PART)
    )
    partitions_per_group = isqrt(num_partitions) if num_partitions > max_fan_out else 1
    num_groups = -(-num_partitions // partitions_per_group)
    num_partitions = num_groups * partitions_per_group
    hot_broadcast = spark.sparkContext.broadcast(hot)

    def repartition_postings(table: pa.Table) -> pa.Table:
        shingles = flat(table["values"])
        set_ids = flat(table["set_ids"])
        partition_keys = _partition_keys(
            shingles, set_ids, pd.Index(hot_broadcast.value)
        )
        return _pack_by_partition(partition_keys % num_partitions, shingles, set_ids)

    def repartition_tokens(table: pa.Table) -> pa.Table:
        set_ids = flat(table["set_ids"])
        return _pack_by_partition(
            set_ids % num_partitions, flat(table["values"]), set_ids
        )

    # Salting by sender is retry-safe: a sender's output for a group does not depend on batching.
    salted_key = ["part", F.pmod("sender", partitions_per_group)]
    postings = texts.select("text").mapInArrow(
        partial(
            _emit_shingle_postings, width=width, hot=hot_broadcast, parts=num_groups
        ),
        _PACKED_POSTINGS_SCHEMA,
    )
    if partitions_per_group > 1:
        postings = postings.groupBy(salted_key).applyInArrow(
            repartition_postings, _PACKED_POSTINGS_SCHEMA
        )
    tokens = postings.groupBy("part").applyInArrow(
        lambda table: _count_shingles(table, hot_broadcast.value, num_groups),
        _PACKED_POSTINGS_SCHEMA,
    )
    if partitions_per_group > 1:
        tokens = tokens.groupBy(salted_key).applyInArrow(
            repartition_tokens, _PACKED_POSTINGS_SCHEMA
        )
    set_metadata = sets.select(
        F.pmod("set_id", num_partitions).cast("int").alias("part"),
        "set_id",
        "size",
        "copies",
        "needed",
    )
    return (
        tokens.groupBy("part")
        .cogroup(set_metadata.groupBy("part"))
        .applyInArrow(
            lambda left, right: _collect_set_tokens(left, right),
            "set_id long, size long, copies long, needed long, tokens array<long>",
        )
    )


def _set_ids(sets: list[np.ndarray]) -> np.ndarray:
    return splitmix64(np.array([shingle_set.sum() for shingle_set in sets], np.int64))


def _build_postings(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate ``sets`` and flatten them into parallel arrays of shingles and set ids."""
    ids, first_indices = np.unique(_set_ids(sets), return_index=True)
    shingles = np.concatenate(
        [np.empty(0, np.int64), *(sets[i] for i in first_indices)]
    )
    return shingles, np.repeat(ids, [len(sets[i]) for i in first_indices])


def _summarise_batches(
    rows: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in rows:
        for chunk_slice in iter_chunks(batch["text"], _BATCH_BYTES):
            sets = shingle_sets(batch["text"][chunk_slice], width)
            sizes = np.array([len(shingle_set) for shingle_set in sets], np.int64)
            shingles, counts = np.unique(_build_postings(sets)[0], return_counts=True)
            is_frequent = counts >= _REPEATS_IN_BATCH
            keys = {name: batch[name][chunk_slice] for name in ("doc_id", "content")}
            summaries = [
                pa.table({**keys, "set_id": _set_ids(sets), "size": sizes}),
                pa.table(
                    {"shingle": shingles[is_frequent], "seen": counts[is_frequent]}
                ),
            ]
            yield from pa.concat_tables(
                summaries, promote_options="default"
            ).to_batches()


def _partition_keys(
    shingles: np.ndarray, set_ids: np.ndarray, hot: pd.Index
) -> np.ndarray:
    """Return each posting's partition key: its shingle, or its set id if the shingle is ``hot``."""
    return np.where(hot.get_indexer(shingles) < 0, shingles, set_ids)


def _pack_by_partition(
    partition_ids: np.ndarray, values: np.ndarray, set_ids: np.ndarray, sender: int = 0
) -> pa.Table:
    """Pack values and set ids into one row per target partition."""
    # Downcast so that NumPy can use radix sort, which only applies to narrow integer types.
    order = np.argsort(
        partition_ids.astype(np.min_scalar_type(partition_ids.max(initial=0))),
        kind="stable",
    )
    partition_ids = partition_ids[order]
    offsets = np.flatnonzero(run_starts(partition_ids))
    counts = np.diff(offsets, append=len(partition_ids))
    return pa.table(
        {
            "part": partition_ids[offsets].astype(np.int32),
            "sender": np.full(len(offsets), sender, np.int32),
            "values": batches.to_list_array(counts, values[order]),
            "set_ids": batches.to_list_array(counts, set_ids[order]),
        }
    )


def _emit_shingle_postings(
    rows: Iterator[pa.RecordBatch], width: int, hot: Broadcast, parts: int
) -> Iterator[pa.RecordBatch]:
    hot_index = pd.Index(hot.value)
    sender = TaskContext.get().partitionId()
    emitted_ids: set[int] = set()
    for batch in rows:
        for chunk_slice in iter_chunks(batch["text"], _BATCH_BYTES):
            sets = shingle_sets(batch["text"][chunk_slice], width)
            ids = _set_ids(sets).tolist()
            shingles, set_ids = _build_postings(
                [s for s, set_id in zip(sets, ids) if set_id not in emitted_ids]
            )
            emitted_ids.update(ids)
            partition_keys = _partition_keys(shingles, set_ids, hot_index)
            yield from _pack_by_partition(
                partition_keys % parts, shingles, set_ids, sender
            ).to_batches()


def _count_shingles(table: pa.Table, hot: np.ndarray, parts: int) -> pa.Table:
    """Count one partition's shared shingles and encode them as tokens, partitioned by set id."""
    partition_id = table["part"][0].as_py()
    shingles = flat(table["values"])
    order = np.argsort(shingles)
    shingles = shingles[order]
    set_ids = flat(table["set_ids"])[order]
    is_run_start = run_starts(shingles)
    hot_rank = pd.Index(hot).get_indexer(shingles)
    is_repeated = ~(is_run_start & np.roll(is_run_start, -1)) | (hot_rank >= 0)
    # Deduplicate postings, since duplicate texts in different tasks emit the same set.
    postings = pd.DataFrame(
        {
            "shingle": shingles[is_repeated],
            "set_id": set_ids[is_repeated],
            "rank": hot_rank[is_repeated],
        }
    ).drop_duplicates(["shingle", "set_id"])
    postings["sets"] = postings.groupby("shingle", sort=False)["set_id"].transform(
        "size"
    )
    shared = postings[(postings["sets"] > 1) | (postings["rank"] >= 0)]
    shingles, set_ids, hot_rank, set_counts = shared.to_numpy(np.int64).T
    frequency = np.minimum(set_counts, _HOT_FREQUENCY - 1)
    # Assign indices after filtering so that tokens are independent of batching, even after a retry.
    shingle_index = np.cumsum(run_starts(shingles))
    regular_tokens = (
        (frequency << _PART_BITS | partition_id) << _NUMBER_BITS
    ) | shingle_index
    tokens = np.where(
        hot_rank < 0,
        regular_tokens,
        _HOT_FREQUENCY << _PART_BITS + _NUMBER_BITS | hot_rank,
    )
    by_set = np.argsort(set_ids, kind="stable")
    return _pack_by_partition(
        set_ids[by_set] % parts, tokens[by_set], set_ids[by_set], partition_id
    )


def _collect_set_tokens(table: pa.Table, sets: pa.Table) -> pa.Table:
    tokens, token_set_ids = flat(table["values"]), flat(table["set_ids"])
    order = np.argsort(token_set_ids)
    tokens, token_set_ids = tokens[order], token_set_ids[order]
    ids = sets["set_id"].to_numpy()
    starts = np.searchsorted(token_set_ids, ids, "left")
    ends = np.searchsorted(token_set_ids, ids, "right")
    eligible_indices = np.flatnonzero(ends - starts >= sets["needed"].to_numpy())
    sorted_tokens = pa.array(
        [np.sort(tokens[starts[i] : ends[i]]) for i in eligible_indices],
        pa.list_(pa.int64()),
    )
    return (
        sets.drop_columns("part")
        .take(eligible_indices)
        .append_column("tokens", sorted_tokens)
    )
