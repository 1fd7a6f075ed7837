"""Tests that each corpus pipeline stage is applied to the output of the previous stage."""

from __future__ import annotations

from dataclasses import replace

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallyfold.llm.jobs import read_table
from tallyfold.runtime.workspace import stage
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    generate_text,
    run_reference_sql,
    table,
)
from tests.support import make_arrow_table, multiset


@pytest.fixture(scope="module")
def kept(spark, corpus):
    """Return the input documents and each stage's output as pandas DataFrames, keyed by name."""
    docs_df = read_table(spark, corpus, "documents")
    results = {"documents": docs_df.toPandas()}
    for name, apply_stage in corpus_pipeline.STAGES:
        docs_df = stage(apply_stage(spark, docs_df, corpus))
        results[name] = docs_df.toPandas()
    return results


def run_reference_sql_on_docs(name, docs_pdf, corpus, data_dir):
    docs_pdf.to_parquet(data_dir / "documents.parquet")
    table(corpus, "benchmark").to_parquet(data_dir / "benchmark.parquet")
    return run_reference_sql(name, str(data_dir))


def test_stages_return_unchanged_documents(kept):
    columns = list(kept["documents"].columns)
    input_rows = set(kept["documents"].itertuples(index=False))
    for name, docs_pdf in kept.items():
        assert list(docs_pdf.columns) == columns + ["shard", "slot"] * (
            name == "sharding"
        )
        assert set(docs_pdf[columns].itertuples(index=False)) <= input_rows


def test_quality_stage_drops_low_quality_and_keeps_high_quality_documents(kept, corpus):
    labels_pdf = table(corpus, "labels")
    retention_rates = (
        labels_pdf.doc_id.isin(kept["quality"].doc_id)
        .groupby(labels_pdf.quality)
        .mean()
    )
    assert retention_rates[0] <= 0.05 and retention_rates[1] >= 0.99


def test_mixture_reaches_target_volume_and_is_sharded_evenly(kept):
    word_counts = {
        name: docs_pdf.text.str.split().str.len().sum()
        for name, docs_pdf in kept.items()
    }
    assert word_counts["mixing"] == pytest.approx(
        1.5 * word_counts["decontamination"], rel=0.02
    )
    assert kept["mixing"].doc_id.value_counts().max() == 2
    assert sorted(kept["sharding"].doc_id) == sorted(kept["mixing"].doc_id)
    shard_sizes = kept["sharding"].groupby("shard").slot.nunique()
    assert len(shard_sizes) == 24 and shard_sizes.max() - shard_sizes.min() <= 1


@pytest.mark.parametrize(
    ("rows", "ids"), [(EDGE_CASE_ROWS, {4, 5, 6, 9}), ((), set())], ids=["odd", "none"]
)
def test_pipeline_handles_edge_case_and_empty_corpora(spark, tmp_path, rows, ids):
    documents = make_arrow_table(DOCS_SCHEMA, rows)
    for name in (
        *CONFLICTING_COLUMN_NAMES,
        "quality",
        "clean",
        "word",
        "bits",
        "shard",
    ):
        documents = documents.append_column(name, documents["lang"])
    tables = {
        "documents": documents,
        "labels": make_arrow_table("doc_id bigint, quality int", []),
        "benchmark": make_arrow_table(
            "item_id bigint, text string", [(0, generate_text(8, 12))]
        ),
    }
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, tmp_path / f"{name}.parquet")
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.columns == [*documents.column_names, "slot"]
    assert {row.doc_id for row in result_df.collect()} == ids


@pytest.mark.parametrize(
    ("name", "staying"),
    [
        ("quality", [3, 4, 5, 6, 7, 8, 10]),
        ("near_duplicates", [0, 1, 2, 3, 4, 6, 7, 8, 9, 10]),
        ("decontamination", [0, 1, 2, 3, 4, 5, 6, 7, 9, 10]),
        ("mixing", [3, 4, 5, 6, 7, 8, 10] * 2),
        ("sharding", range(11)),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(
    spark, tmp_path, odd_docs, monkeypatch, name, staying
):
    monkeypatch.setattr(
        corpus_pipeline, "MIXTURE", replace(corpus_pipeline.MIXTURE, volume=2)
    )
    items = make_arrow_table("item_id bigint, text string", [(0, generate_text(8, 12))])
    pq.write_table(items, tmp_path / "benchmark.parquet")
    pq.write_table(
        make_arrow_table("doc_id bigint, quality int", []), tmp_path / "labels.parquet"
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, odd_docs, str(tmp_path))
    actual = result_df.drop("shard", "slot").collect()
    assert multiset(*actual) == multiset(
        *[(*EDGE_CASE_ROWS[n], *CONFLICTING_COLUMN_NAMES) for n in staying]
    )
