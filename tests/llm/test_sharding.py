"""Shards are evenly sized, contiguous and deterministic, and preserve the source distribution."""

from __future__ import annotations

from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyfold.errors import InvalidInput
from tallyfold.llm import repeats
from tallyfold.llm.jobs import shard_assignment
from tallyfold.llm.sharding import interleave_shards, write_shards
from tests.llm.support import CONFLICTING_COLUMN_NAMES, DOCS_SCHEMA, table
from tests.support import get_physical_plan, collect_rows

SOURCE_SIZES = {"hot": 700, "medium": 210, "rare": 14, None: 77}


@pytest.fixture(scope="module")
def docs(frame):
    sources = [source for source, count in SOURCE_SIZES.items() for _ in range(count)]
    return frame(
        DOCS_SCHEMA, *[(n, "text", "aa", source) for n, source in enumerate(sources)]
    )


def test_rows_are_sorted_by_fractional_rank_and_split_evenly(docs):
    rows = sorted(
        interleave_shards(docs, 7).collect(), key=lambda row: (row.shard, row.slot)
    )
    ranks = [
        ((r + 0.5) / n, not source, source)
        for source, n in SOURCE_SIZES.items()
        for r in range(n)
    ]
    assert [row.source for row in rows] == [source for _, _, source in sorted(ranks)]
    assert [(row.shard, row.slot) for row in rows] == [
        divmod(n, 143) for n in range(1001)
    ]
    for (_, source), count in Counter((row.shard, row.source) for row in rows).items():
        assert abs(count - SOURCE_SIZES[source] / 7) <= 1


def test_shard_assignment_depends_on_seed_not_partitioning(docs, settings):
    baseline = collect_rows(interleave_shards(docs, 5))
    assert collect_rows(interleave_shards(docs, 5, seed=1)) != baseline
    settings({"spark.sql.shuffle.partitions": "3"})
    settings({"spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"})
    assert collect_rows(interleave_shards(docs.repartition(5), 5)) == baseline


def test_heavily_duplicated_row_is_spread_across_shards_and_tasks(
    frame, with_clashes, as_if_large, monkeypatch
):
    monkeypatch.setattr(repeats, "REPEATS_PER_TASK", 20)
    docs = with_clashes(
        frame(
            DOCS_SCHEMA, *[(max(n, 0), "text", "aa", "web") for n in range(-399, 801)]
        )
    )
    sharded = (
        interleave_shards(docs, 4).withColumn("task", F.spark_partition_id()).collect()
    )
    assert {(row.shard, row.slot) for row in sharded} == {
        divmod(n, 300) for n in range(1200)
    }
    duplicates = [row for row in sharded if row.doc_id == 0]
    assert [row[:-3] for row in duplicates] == [
        (0, "text", "aa", "web", *CONFLICTING_COLUMN_NAMES)
    ] * 400
    assert max(Counter(row.shard for row in duplicates).values()) < 130
    assert max(Counter(row.task for row in duplicates).values()) < 300


def test_written_shards_are_in_slot_order(docs, tmp_path):
    write_shards(interleave_shards(docs, 3), str(tmp_path / "shards"))
    part_files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    assert pd.concat(map(pd.read_parquet, part_files)).slot.tolist() == list(range(334))


@pytest.mark.parametrize("shards", [3, 24])
def test_edge_case_rows_each_get_a_slot(odd_docs, collect_intact, shards):
    rows = collect_intact(interleave_shards(odd_docs, shards))
    sizes = Counter(row.shard for row in rows)
    assert max(sizes.values()) - min(sizes[shard] for shard in range(shards)) <= 1
    slots = {(shard, slot) for shard, size in sizes.items() for slot in range(size)}
    assert {(row.shard, row.slot) for row in rows} == slots


def test_handles_empty_input_and_rejects_zero_shards(no_docs):
    assert interleave_shards(no_docs, 4).collect() == []
    with pytest.raises(InvalidInput):
        interleave_shards(no_docs, 0)


def test_job_assigns_every_document_without_python_udfs(spark, corpus):
    result = shard_assignment(spark, corpus)
    assert "Python" not in get_physical_plan(result)
    joined = result.toPandas().merge(
        table(corpus, "documents"), on="doc_id", validate="1:1"
    )
    assert joined["size"].tolist() == [len(text.encode()) + 8 for text in joined.text]
    assert joined.groupby("shard").size().isin([41, 42]).sum() == 24
