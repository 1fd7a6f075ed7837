"""Tests for the shared checkpoint directory, broadcast size checks and concurrent actions."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallyfold.errors import InvalidInput
from tallyfold.runtime.concurrency import run_concurrently
from tallyfold.runtime.lookups import measure
from tallyfold.runtime.workspace import checkpoint, get_shared_folder, stage
from tallyfold.sources import tables
from tests.support import get_physical_plan, collect_rows


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    for materialize, pattern in ((checkpoint, "*/rdd-*"), (stage, "tallyfold/stage-*")):
        existing_paths = set(checkpoint_dir.glob(pattern))
        materialized_df = materialize(spark.range(3))
        assert len(set(checkpoint_dir.glob(pattern)) - existing_paths) == 1
        assert materialized_df.count() == 3


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InvalidInput, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_lookup_is_broadcast_only_below_size_threshold(spark, settings):
    settings({"spark.sql.adaptive.autoBroadcastJoinThreshold": "10k"})

    def get_join_plan(name_length: int) -> str:
        names_df = spark.range(10).selectExpr(
            "id", f"repeat('x', {name_length}) AS name"
        )
        lookup = measure(names_df, "id < 4")
        assert lookup.matching == 4
        return get_physical_plan(lookup.join_to(spark.range(10**9), ["id"], "left"))

    assert "BroadcastHashJoin" in get_join_plan(10)
    assert "SortMergeJoin" in get_join_plan(2000)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_shuffle_join_distributes_skewed_keys_without_changing_results(
    spark, as_if_large, how
):
    key_expr = (
        "CASE id % 5 WHEN 0 THEN id WHEN 1 THEN NULL WHEN 2 THEN NULL ELSE 0 END AS key"
    )
    skewed_df = spark.range(3000).selectExpr("id", key_expr)
    lookup_df = spark.range(0, 3000, 2).selectExpr("id AS key", "-id AS value")
    joined_df = measure(lookup_df).join_to(
        skewed_df, ["key"], how, spread_by=["id", "absent"]
    )
    assert collect_rows(joined_df) == collect_rows(
        skewed_df.join(lookup_df, "key", how)
    )
    rows_per_partition = collect_rows(joined_df.select(F.spark_partition_id()))
    assert max(rows_per_partition.values()) < 0.7 * rows_per_partition.total()


def test_oversized_lookup_table_is_not_broadcast(
    spark, census, as_if_large, monkeypatch
):
    def get_join_plan() -> str:
        labels_df = tables.TableReader(spark, census).lookup("code_labels")
        return get_physical_plan(
            spark.range(10).selectExpr("string(id) AS code").join(labels_df, "code")
        )

    assert "BroadcastHashJoin" in get_join_plan()
    monkeypatch.setattr(tables, "MAX_LOOKUP_BYTES", 100)
    assert "BroadcastHashJoin" not in get_join_plan()


def test_run_concurrently_raises_after_remaining_actions_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(5).count())]
        )
    assert results == [5]
