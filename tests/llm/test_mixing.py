"""Tests that mixtures meet their targets and are distributed across shards like a uniform shuffle."""

from __future__ import annotations

from collections import Counter
from math import comb

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyfold.errors import InvalidInput
from tallyfold.llm.jobs import source_mixture
from tallyfold.llm.mixing import (
    MixtureConfig,
    mix_documents,
    plan_mixture,
    source_targets,
)
from tallyfold.llm.splitting_tree import hypergeometric, split_quotas
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    generate_text,
    table,
)
from tests.support import multiset


def compute_reference_targets(
    sizes: dict, weights: dict, volume: float, max_epochs: float
) -> dict:
    """Compute targets by repeatedly capping sources and redistributing the excess."""
    targets: dict = {}
    while remaining := [
        source for source in sizes if source not in targets and weights.get(source)
    ]:
        rate = (volume * sum(sizes.values()) - sum(targets.values())) / sum(
            map(weights.get, remaining)
        )
        capped = {
            s: max_epochs * sizes[s]
            for s in remaining
            if rate * weights[s] > max_epochs * sizes[s]
        }
        targets |= capped or {source: rate * weights[source] for source in remaining}
    return dict.fromkeys(sizes, 0) | targets


@pytest.mark.parametrize("volume", [0.1, 1.5, 1.9, 5])
def test_redistributes_excess_until_no_source_exceeds_its_cap(frame, volume):
    sizes = {"Z": 10, "a": 1000, "b": 0, "c": 300, "é": 120, None: 700}
    sizes_df = frame("source string, size bigint", *sizes.items())
    for weights in [(3, 1, 2), {"a": 1, None: 2.5, "Z": 4, "absent": 9}]:
        weights_by_source = (
            weights if isinstance(weights, dict) else dict(zip(sizes, weights * 2))
        )
        targets_df = source_targets(sizes_df, MixtureConfig(weights, volume, 2)).select(
            "source", "target"
        )
        assert dict(targets_df.collect()) == pytest.approx(
            compute_reference_targets(sizes, weights_by_source, volume, 2)
        )


def test_samples_follow_hypergeometric_distribution(spark):
    def sample(successes, population, draws, num_samples):
        param_cols = [
            F.lit(value).cast("long") for value in (successes, population, draws)
        ]
        samples_df = spark.range(num_samples).select(
            hypergeometric(*param_cols, F.col("id"))
        )
        return np.array(samples_df.collect()).ravel()

    expected_pmf = [comb(7, k) * comb(13, 9 - k) / comb(20, 9) for k in range(8)]
    frequencies = np.bincount(sample(7, 20, 9, 20_000), minlength=8) / 20_000
    assert frequencies == pytest.approx(expected_pmf, abs=0.01)
    large_population_samples = sample(10**5, 10**10, 5 * 10**9, 300)
    assert large_population_samples.mean() == pytest.approx(50_000, abs=40)
    assert large_population_samples.std() == pytest.approx(158, rel=0.15)


@pytest.mark.parametrize(
    ("shards", "small_sources"), [(1, 0), (7, 0), (300, 0), (64, 5000)]
)
def test_split_quotas_assigns_each_block_once_and_balances_shards(
    frame, shards, small_sources
):
    quotas = [5000, 0, 3, 1200, *(n % 3 for n in range(small_sources))]
    runs = split_quotas(
        frame("source_no int, blocks bigint", *enumerate(quotas)), shards
    ).collect()
    assigned_blocks = [
        (r.source_no, r.first_draw + n) for r in runs for n in range(r.draws)
    ]
    assert sorted(assigned_blocks) == [
        (source, n) for source, quota in enumerate(quotas) for n in range(quota)
    ]
    shard_sizes = np.bincount([r.shard for r in runs], [r.draws for r in runs])
    assert len(shard_sizes) == shards and shard_sizes.max() - shard_sizes.min() <= 1


def test_multi_tier_split_matches_uniform_shuffle_variance(frame):
    quotas_df = frame("source_no int, blocks bigint", *[(n, 600) for n in range(20)])
    runs = split_quotas(quotas_df, 30, fan_out=6).collect()
    counts = np.zeros((20, 30))
    for run in runs:
        counts[run.source_no, run.shard] = run.draws
    assert set(counts.sum(axis=0)) == {400} and set(counts.sum(axis=1)) == {600}
    assert counts.var() == pytest.approx(
        400 * (1 / 20) * (19 / 20) * (11_600 / 11_999), rel=0.15
    )


def test_upsamples_whole_documents_and_interleaves_sources_within_shards(
    frame, settings
):
    rows = [
        (n, generate_text(n, 10), "aa", "big" if n % 4 else "small") for n in range(400)
    ]
    config = MixtureConfig({"big": 1, "small": 1}, 0.9, 3, block_words=10, min_shards=4)
    mixed_rows = mix_documents(frame(DOCS_SCHEMA, *rows), config, "draw").collect()
    assert {tuple(row[:4]) for row in mixed_rows} <= set(rows)
    assert Counter(row.source for row in mixed_rows) == {"big": 180, "small": 180}
    assert set(
        Counter(row.doc_id for row in mixed_rows if row.source == "small").values()
    ) == {1, 2}
    assert Counter(row.draw.shard for row in mixed_rows) == dict.fromkeys(range(4), 90)
    shard_sources = [row.source for row in mixed_rows if row.draw.shard == 0]
    assert sum(a != b for a, b in zip(shard_sources, shard_sources[1:])) > 30
    settings({"spark.sql.shuffle.partitions": "3"})
    settings({"spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"})
    assert multiset(
        *mix_documents(frame(DOCS_SCHEMA, *rows[::-1]), config, "draw").collect()
    ) == multiset(*mixed_rows)


def test_treats_edge_case_rows_as_separate_documents(odd_docs):
    two_epoch_config = MixtureConfig([1], volume=2, max_epochs=2)
    mixed_df = mix_documents(odd_docs, two_epoch_config)
    assert mixed_df.columns == odd_docs.columns
    non_blank_rows = [
        (*row, *CONFLICTING_COLUMN_NAMES)
        for row in EDGE_CASE_ROWS
        if (row[1] or "").strip()
    ]
    assert multiset(*mixed_df.collect()) == multiset(*non_blank_rows * 2)
    unsampled_df = (
        plan_mixture(odd_docs, two_epoch_config)
        .where("shard IS NULL")
        .select("doc_id", "size", "taken")
    )
    assert multiset(*unsampled_df.collect()) == multiset(
        (1, 0, 0), (2, 0, 0), (3, 0, 0), (None, 0, 0)
    )


def test_empty_input_returns_no_rows_and_invalid_config_raises(no_docs):
    assert mix_documents(no_docs, MixtureConfig([1])).collect() == []
    for invalid_args in [([],), ([-1],), ([1], 1, 1, 0)]:
        with pytest.raises(InvalidInput):
            MixtureConfig(*invalid_args)


def test_job_meets_word_count_target_for_each_source(spark, corpus):
    docs_pdf = table(corpus, "documents").set_index("doc_id")
    result_pdf = (
        source_mixture(spark, corpus).toPandas().set_index("doc_id").sort_index()
    )
    assert result_pdf["size"].tolist() == [
        len(text.encode().split()) for text in docs_pdf.sort_index().text
    ]
    assert result_pdf.taken.between(0, 2 * result_pdf["size"]).all()
    sources_pdf = result_pdf.groupby("source").agg(
        {"size": "sum", "target": "max", "taken": "sum"}
    )
    weights = dict(zip(sorted(sources_pdf.index), (3, 1, 2) * len(sources_pdf)))
    assert dict(sources_pdf.target) == pytest.approx(
        compute_reference_targets(dict(sources_pdf["size"]), weights, 1.5, 2)
    )
    assert (sources_pdf.taken - sources_pdf.target).abs().max() <= 0.5
