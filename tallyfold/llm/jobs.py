"""Jobs that run the operators with production settings on the tables in a data directory.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html). Each job returns a narrow report
with one row per document or page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.llm import identifiers
from tallyfold.llm.decontamination import mark_contamination
from tallyfold.llm.extraction import extract_main_text
from tallyfold.llm.fingerprints import (
    serialise_fingerprint,
    landmarks,
    fingerprint_similarity,
    with_fingerprint,
)
from tallyfold.llm.infilling import fill_in_middle, restore_texts
from tallyfold.llm.jaccard import link_documents
from tallyfold.llm.language import identify_languages, train_language_model
from tallyfold.llm.learning import binary_labels
from tallyfold.llm.manifest import audit_copy, build_manifest
from tallyfold.llm.mixing import MixtureConfig, plan_mixture
from tallyfold.llm.privacy import find_personal_data
from tallyfold.llm.quality import score_quality, train_quality_model
from tallyfold.llm.sharding import interleave_shards
from tallyfold.llm.simhash import as_hex, group_near_duplicates
from tallyfold.llm.toxicity import score_toxicity, train_toxicity

MIXTURE = MixtureConfig(weights=(3, 1, 2), volume=1.5, max_epochs=2)
SHARDS = 24


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory, including any extra columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return whether a document is in the 20% holdout split. Null ids are never held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each document's probability of high quality by co-training, with a ``keep`` flag."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality_model(docs, read_table(spark, data_dir, "labels"))
    return score_quality(docs, model, "score").selectExpr(
        "doc_id", "score", "score >= 0.5 AS keep"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each document's toxicity probability with a model trained without the holdout split.

    The labels supply the confirmed positives and the class prior; all other documents are
    unlabelled. Duplicate positive texts count once in the prior, as they do in training.
    """
    docs = read_table(spark, data_dir, "documents")
    labels = binary_labels(read_table(spark, data_dir, "labels"), "toxic").filter(
        ~held_out()
    )
    positives = labels.filter("label = 1")
    content_hashes = docs.select("doc_id", F.xxhash64("text").alias("content"))
    num_toxic = (
        content_hashes.join(positives, "doc_id").select("content").distinct().count()
    )
    prior = (num_toxic + 0.5) / (num_toxic + labels.filter("label = 0").count() + 2)
    model = train_toxicity(docs.filter(~held_out()), positives, prior)
    return score_toxicity(docs, model, "score").select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document adds to the mix, with its source's size and target."""
    plan = plan_mixture(read_table(spark, data_dir, "documents"), MIXTURE)
    report_cols = ("doc_id", "size", "source_size", "target")
    totals = plan.groupBy("key", "repeat", *report_cols, "source").agg(
        F.sum("taken").alias("taken")
    )
    return totals.select(*report_cols, "taken", "source")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the holdout split."""
    docs = read_table(spark, data_dir, "documents")
    return identify_languages(
        docs, train_language_model(docs.filter(~held_out()))
    ).select(
        "doc_id",
        held_out().alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's identifier counts by kind, digest and ``kind:start:end`` PII spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in identifiers.IDENTIFIER_KINDS
        ),
        F.sha2(format_spans(filter_spans(*identifiers.IDENTIFIER_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans("spans").alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items they match."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = F.array_join(F.sort_array(F.col("items").cast("array<string>")), ",")
    return mark_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's shingle count and the minimum id in its near-duplicate cluster."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return link_documents(docs, count_links=False).select(
        "doc_id", "n_shingles", "component_id"
    )


def similarity_report(edited_docs: DataFrame) -> DataFrame:
    """Report each document's similarity to its ``edited`` version and to the next document.

    The input has that column plus those of :func:`~tallyfold.llm.fingerprints.with_next_document`.
    Any two of the returned fingerprints can be compared later, without their texts.
    """
    anchors = F.col("anchors")
    doc_landmarks = F.col("marks")
    return (
        with_fingerprint(edited_docs, "edited")
        .withColumn("edited_marks", landmarks(anchors))
        .select(
            "doc_id",
            F.length("text").cast("long").alias("n_chars"),
            F.sha2("edited", 256).alias("edited_sha256"),
            "fingerprint",
            serialise_fingerprint(F.col("edited_marks")).alias("edited_fingerprint"),
            fingerprint_similarity(doc_landmarks, F.col("edited_marks")).alias(
                "near_edited"
            ),
            fingerprint_similarity(doc_landmarks, F.col("next_marks")).alias(
                "near_next"
            ),
        )
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's shard and slot, with its record size and checksum.

    Shards are balanced by row count, as recorded in ``law``. Changing the number of shards requires
    a full reshard, so ``grown_shard`` is null.
    """
    docs = read_table(spark, data_dir, "documents")
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    records = docs.select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 8).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        "source",
    )
    return interleave_shards(records, SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
        "source",
    )


def manifest_report(docs: DataFrame, copy: DataFrame) -> DataFrame:
    """Report each document's entry in the ``docs`` manifest, and whether ``copy`` matches it."""
    siblings = F.transform("proof", lambda level: F.concat(level.before, level.after))
    return audit_copy(build_manifest(docs), copy).select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(F.concat_ws("", siblings), 256).alias("proof_sha256"),
        F.col("version_root").alias("folded_root"),
        "verified",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash and the minimum id in its near-duplicate cluster."""
    grouped = group_near_duplicates(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return grouped.select(
        "doc_id", as_hex("fingerprint").alias("fingerprint"), "component_id"
    )


def infilled_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's FIM splits and form, with digests of its output and restored text."""
    docs = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id", "nvl(text, '') AS text"
    )
    rearranged = fill_in_middle(docs.withColumn("n", F.length("text").cast("long")))
    restored = restore_texts(
        rearranged.withColumn("output_sha256", F.sha2("text", 256))
    )
    return restored.select(
        *("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256"),
        F.sha2("text", 256).alias("restored_sha256"),
    )
