"""Detection of terms that reveal an entity, without cross-joining each text's entities and terms.

A long address list has as many terms as entities, so the number of pairs would be quadratic in its
length. Four optimisations avoid this without changing the result:

1. A term cannot disclose more than its own information content, so common terms are pruned first.
2. Entities that occur in exactly the same texts have the same risks, so one represents them all.
3. If a single text is enough for a term to reveal any of its entities, the term reveals the rarest.
   This needs one check per term and resolves most terms.
4. Any other revealing pair co-occurs in at least two texts. Candidate pairs can therefore be
   generated without the entity's longest text, which is only probed for those candidates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.llm.ordering import shuffle_partitions
from tallyfold.runtime.lookups import measure
from tallyfold.runtime.workspace import stage


@dataclass(frozen=True)
class DisclosureThreshold:
    """Checks on the document frequencies ``with_entity`` and ``with_term``, out of ``total``."""

    total: int
    max_disclosure: float
    min_texts: int

    @property
    def limit(self) -> Column:
        """The disclosure threshold for an entity, in bits."""
        return self.max_disclosure * self._information(F.col("with_entity"))

    @property
    def reach(self) -> Column:
        """An upper bound on what a term can disclose about any entity, in bits."""
        return self._information(F.col("with_term")) + 1e-6

    def is_met(self, n_docs: Column, n_texts: Column) -> Column:
        """Check whether the term reveals the entity, using pointwise mutual information (PMI).

        The pair co-occurs in ``n_docs`` documents, which have ``n_texts`` distinct texts.
        """
        marginal_bits = self._information(F.col("with_entity")) + self._information(
            F.col("with_term")
        )
        pmi = marginal_bits - self._information(n_docs)
        return (n_texts >= self.min_texts) & (pmi > 1e-9) & (pmi >= self.limit - 1e-9)

    def _information(self, count: Column) -> Column:
        return -F.log2(count / self.total)


def find_revealing_terms(
    entities: DataFrame,
    terms: DataFrame,
    frequencies: DataFrame,
    threshold: DisclosureThreshold,
) -> DataFrame:
    """Return the (``content``, ``term``) pairs where the term reveals an entity in the same text.

    The result may contain duplicates.

    Args:
        entities: One row per document and ``entity``, with the text's hash as ``content``.
        terms: The same per ``term``, for documents that contain an entity.
        frequencies: The document frequency of each ``term`` in the corpus, as ``with_term``.
    """
    representatives = stage(_select_representative_entities(entities))
    lowest_limit = representatives.agg(F.min(threshold.limit)).first()[0] or 0.0
    text_limits = representatives.groupBy("content", "copies").agg(
        F.min("with_entity").alias("with_entity"),
        F.min(threshold.limit).alias("lowest_limit"),
    )
    rare_terms = measure(
        frequencies.filter(threshold.reach >= lowest_limit), store=stage
    )
    occurrences = stage(
        rare_terms.join_to(terms, ["term"], "inner", spread_by=["content"]).distinct()
    )
    is_resolved = threshold.is_met(F.col("copies"), F.lit(1))
    flagged = stage(
        measure(text_limits)
        .join_to(occurrences, ["content"], "inner", spread_by=["term"])
        .filter(threshold.reach >= F.col("lowest_limit"))
        .select("content", "term", "with_term", is_resolved.alias("settled"))
    )
    term_status = flagged.groupBy("term").agg(
        F.expr("count(1) > 1 AND NOT bool_and(settled) AS open")
    )
    unresolved = measure(term_status.filter("open").select("term"))
    candidates = stage(
        unresolved.join_to(flagged.drop("settled"), ["term"], "left_semi", ["content"])
    )
    resolved = flagged.filter("settled").select("content", "term")
    return resolved.unionByName(
        _find_cooccurring_terms(representatives, candidates, threshold)
    )


def _select_representative_entities(entities: DataFrame) -> DataFrame:
    """Keep one ``entity`` per distinct set of texts, with each ``content`` and its ``copies``."""
    occurrences = stage(
        entities.groupBy("content", "entity").agg(F.count("*").alias("copies"))
    )
    representatives = (
        occurrences.groupBy("entity")
        .agg(
            F.sum("copies").alias("with_entity"),
            F.bit_xor(F.xxhash64("content")).alias("texts"),
        )
        .groupBy("texts", "with_entity")
        .agg(F.min("entity").alias("entity"))
        .drop("texts")
    )
    return measure(representatives).join_to(
        occurrences, ["entity"], "inner", spread_by=["content"]
    )


def _find_cooccurring_terms(
    entities: DataFrame, terms: DataFrame, threshold: DisclosureThreshold
) -> DataFrame:
    """Return occurrences of ``terms`` that reveal an entity by co-occurring in multiple texts."""
    term_counts = stage(entities.join(terms.groupBy("content").count(), "content"))
    longest = term_counts.groupBy("entity").agg(
        F.expr("max(struct(count, content, copies)) AS longest")
    )
    with_longest = measure(longest).join_to(
        term_counts.drop("count"), ["entity"], "inner", ["content"]
    )
    # Repartition so all tasks share the pair generation for a text, even if its terms are small.
    repartitioned = terms.repartition(
        shuffle_partitions(terms.sparkSession), "content", "term"
    )
    pairs = stage(
        measure(with_longest.filter("content != longest.content"))
        .join_to(repartitioned, ["content"], "inner", spread_by=["term"])
        .filter(threshold.reach >= threshold.limit)
    )
    n_docs = F.col("with_both")
    n_texts = F.col("texts")
    is_met_with_longest = threshold.is_met(
        n_docs + F.col("longest.copies"), n_texts + 1
    )
    revealing = measure(
        pairs.groupBy("entity", "term", "with_entity", "with_term", "longest")
        .agg(F.sum("copies").alias("with_both"), F.count("*").alias("texts"))
        .filter(is_met_with_longest)
        .withColumn("content", F.col("longest.content"))
        .join(
            terms.selectExpr("content", "term", "true AS found"),
            ["content", "term"],
            "left",
        )
        .filter(F.col("found") | threshold.is_met(n_docs, n_texts))
        .select("entity", "term", "content", "found"),
        store=stage,
    )
    in_shorter = revealing.join_to(
        pairs, ["entity", "term"], "left_semi", spread_by=["content"]
    )
    in_longest = revealing.rows.filter("found")
    return in_shorter.select("content", "term").unionByName(
        in_longest.select("content", "term")
    )
