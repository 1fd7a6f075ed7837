"""Tests for the bucketed streaming sink: compaction, bucket splits and journal durability."""

from __future__ import annotations

import math
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tallyfold.sinks.buckets import (
    BucketedTable,
    BucketLayout,
    Run,
    select_runs_to_compact,
)
from tests.support import multiset, collect_rows

ID_LAYOUT = BucketLayout(
    "id bigint", position="id", rejected="id < 0", max_rows=40, fan_in=2
)


def stop(*_):
    raise RuntimeError("stopped")


@given(st.lists(st.integers(1, 10_000), min_size=1, max_size=200), st.integers(2, 8))
def test_write_amplification_and_run_count_are_logarithmic_in_bucket_size(
    batch_sizes, fan_in
):
    runs, rewritten_rows = [], 0
    for n, n_rows in enumerate(batch_sizes):
        runs.append(Run(n_rows, 0, 0, str(n)))
        while selected_runs := select_runs_to_compact(runs, fan_in):
            compacted = Run(sum(run.rows for run in selected_runs), 0, 0, f"{n} merged")
            runs = [compacted, *(run for run in runs if run not in selected_runs)]
            rewritten_rows += compacted.rows
    total_rows = sum(batch_sizes)
    assert rewritten_rows <= total_rows * math.log(total_rows, fan_in) + 1e-6
    assert len(runs) <= 1 + fan_in * math.log(total_rows)


def test_compaction_merges_small_runs_and_skips_large_runs():
    runs = [Run(n_rows, 0, 0, str(n)) for n, n_rows in enumerate([1000, 4, 1, 1, 1, 1])]
    assert select_runs_to_compact(runs, 4) == runs[2:]
    assert select_runs_to_compact(runs[:-1], 4) == []


def test_clustered_keys_are_retrievable_after_compaction_and_splits(
    spark, frame, tmp_path
):
    table = BucketedTable(spark, str(tmp_path), ID_LAYOUT)
    rng = random.Random(1)
    keys = [*range(-9, 100), *(1 << n for n in range(20, 60, 4))]
    rng.shuffle(keys)
    for start in range(0, len(keys), 20):
        table.append(frame("id bigint", *zip(keys[start : start + 20])))
        bucket_sizes = [
            sum(run.rows for run in runs) for runs in table.buckets().values()
        ]
        assert max(bucket_sizes) <= ID_LAYOUT.max_rows
    assert collect_rows(table.rows()) == multiset(*[[key] for key in keys if key >= 0])
    assert collect_rows(table.quarantine()) == multiset(*zip(range(-9, 0)))
    for key in (0, 63, 64, 99, 1 << 20, 1 << 56):
        candidates = collect_rows(table.rivals(frame("id bigint", [key])))
        assert (key,) in candidates and candidates.total() <= ID_LAYOUT.max_rows
