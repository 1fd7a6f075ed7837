"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the session, the previous stage's output and the data directory. Text is never
modified or truncated, and extra columns pass through; only ``shard`` and ``slot`` are overwritten.
Every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallyfold.llm.decontamination import decontaminate
from tallyfold.llm.jaccard import drop_near_duplicates
from tallyfold.llm.jobs import MIXTURE, SHARDS, read_table
from tallyfold.llm.mixing import sample_documents
from tallyfold.llm.quality import filter_by_quality, train_quality_model
from tallyfold.llm.sharding import interleave_shards, write_shards
from tallyfold.runtime.workspace import stage
from tallyfold.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier co-trained on the documents and their labels.

    Rows with null text or no words are also dropped. Null metadata is its own category, null IDs
    are unlabeled, and duplicate rows get the same result. Documents at the threshold are kept.
    """
    return filter_by_quality(
        docs, train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates.

    Identical rows and pairs exactly at the similarity threshold count as duplicates. Null IDs sort
    last. Text that is null or has no words never matches, so each distinct row with it is kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage.

    Rows are checked by text regardless of ID, so duplicates get the same result. Rows with null or
    empty text are kept.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to reach each source's target share of words.

    A null source is its own group. Rows with null text or no words are never sampled. Rows with
    null or duplicate IDs, including identical rows, count as separate documents. Ordering is left
    to the next stage.
    """
    return sample_documents(docs, MIXTURE)


def cut_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` so that every shard reflects the source mixture.

    All rows are kept, including those with nulls or empty text. A null source is its own group,
    each duplicate gets its own slot, and ties on position within a source are broken by source.
    """
    return interleave_shards(docs, SHARDS)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", remove_benchmark),
    ("mixing", mix_sources),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline on a data folder and write its shards to a new one."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="holds documents, labels and benchmark as Parquet"
    )
    parser.add_argument("shard_dir", help="a new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session(), args.data_dir), args.shard_dir)


if __name__ == "__main__":
    main()
