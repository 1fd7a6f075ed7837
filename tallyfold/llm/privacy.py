"""Detect and redact personal data (PII) and the terms that could disclose it.

This follows Sánchez and Batet, "C-sanitized: a privacy model for document redaction and
sanitization" (2016). An entity's information content is ``-log p(entity)``, and the amount a term
discloses is their pointwise mutual information. All probabilities are estimated from the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.errors import require_columns
from tallyfold.llm import batches
from tallyfold.llm.batches import TextBuffer, iter_chunks
from tallyfold.llm.columns import join_annotations, row_key
from tallyfold.llm.disclosure import DisclosureThreshold, find_revealing_terms
from tallyfold.llm.identifiers import (
    PREFILTER_PATTERN,
    IDENTIFIER_KINDS,
    find_identifiers,
)
from tallyfold.runtime.lookups import measure
from tallyfold.runtime.workspace import stage

SPAN_KINDS = (*IDENTIFIER_KINDS, "name", "generalised", "removed")

_MENTIONS_DDL = "array<struct<kind: string, start: int, end: int, value: string>>"
_SPANS_DDL = "array<struct<kind: string, start: int, end: int>>"
_SPAN_ARROW_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int32(), "end": pa.int32()}
)
_MENTION_ARROW_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "value": pa.string()}
)


@dataclass(frozen=True)
class PrivacyPolicy:
    """Configuration for protected entities and disclosure thresholds.

    All detected identifiers and all ``names`` are protected entities. A term co-occurs with an
    entity if both appear in the same document. It is a disclosure risk if it reveals at least the
    fraction ``max_disclosure`` of the entity's information content in at least ``min_texts``
    distinct texts. The default of one covers cases such as a rare surname in a text with an
    address. A risky word is truncated to its first ``stem_letters`` characters, or removed if that
    stem is also a risk.
    """

    names: Sequence[str] = ()
    max_disclosure: float = 0.8
    min_texts: int = 1
    stem_letters: int = 3


def find_personal_data(
    docs: DataFrame, policy: PrivacyPolicy = PrivacyPolicy()
) -> DataFrame:
    """Add a ``spans`` array (``kind``, ``start``, ``end``) to ``docs`` (``doc_id``, ``text``).

    Offsets are in code points and ``end`` is exclusive. Spans are sorted in :data:`SPAN_KINDS`
    order, then by position; spans of different entity kinds may overlap. Every occurrence of a
    revealing word is marked in documents that contain the entity it reveals, so a document with no
    entities has no spans. Words are runs of letters, marks and numbers.

    Null and empty texts have no spans, and long texts are not truncated. The disclosure threshold
    is inclusive. Duplicate rows count towards the probabilities but only once towards
    ``min_texts``. Rows with null or duplicate ids each get the spans for their own text. Empty
    input returns no rows. An existing ``spans`` column is replaced; all other columns pass through.
    """
    return _with_spans(docs, policy, keep_texts_in_place=False)


def sanitise(docs: DataFrame, policy: PrivacyPolicy = PrivacyPolicy()) -> DataFrame:
    """Return the output of :func:`find_personal_data` with ``text`` redacted.

    Entities are replaced by their kind, e.g. ``[email]``, generalised words by their stem plus
    ``*``, and removed words by ``[removed]``. Overlapping spans share one replacement. Offsets in
    ``spans`` refer to the original text, and null texts stay null.
    """

    @F.arrow_udf("string")
    def redact(texts: pa.Array, spans: pa.Array) -> pa.Array:
        has_spans = pc.greater(pc.list_value_length(spans), 0)
        pairs = zip(
            texts.filter(has_spans).to_pylist(), spans.filter(has_spans).to_pylist()
        )
        redacted = [_redact_text(*pair, policy.stem_letters) for pair in pairs]
        return pc.replace_with_mask(texts, has_spans, pa.array(redacted, texts.type))

    annotated_docs = _with_spans(docs, policy, keep_texts_in_place=True)
    return annotated_docs.withColumn("text", redact("text", "spans"))


def _with_spans(
    docs: DataFrame, policy: PrivacyPolicy, *, keep_texts_in_place: bool
) -> DataFrame:
    require_columns(docs, ["doc_id", "text"], "the documents")
    join_key = row_key(docs, ["text"])

    @F.arrow_udf(_MENTIONS_DDL)
    def find_mentions(texts: pa.Array) -> pa.Array:
        return pa.array(
            _find_entities(texts, policy.names), pa.list_(_MENTION_ARROW_TYPE)
        )

    @F.arrow_udf(_SPANS_DDL)
    def find_word_spans(
        texts: pa.Array, mentions: pa.Array, risky_terms: pa.Array
    ) -> pa.Array:
        return pa.concat_arrays(
            [
                _find_revealing_spans(
                    texts[chunk],
                    mentions[chunk],
                    risky_terms[chunk],
                    policy.stem_letters,
                )
                for chunk in iter_chunks(texts)
            ]
        )

    def add_sort_key(span: Column) -> Column:
        kind_rank = F.array_position(F.lit(list(SPAN_KINDS)), span.kind)
        return F.struct(kind_rank.alias("place"), span.alias("span"))

    entity_docs = stage(
        docs.select(join_key.alias("key"), "text", find_mentions("text").alias("found"))
        .where(F.size("found") > 0)
        .select(
            "key",
            "key.content",
            "text",
            F.transform("found", lambda mention: mention.dropFields("value")).alias(
                "mentions"
            ),
            F.transform(
                "found", lambda mention: F.xxhash64(mention.kind, mention.value)
            ).alias("entities"),
        )
    )
    risks_by_text = _find_disclosure_risks(docs, entity_docs, policy).groupBy("content")
    risky_terms = risks_by_text.agg(F.collect_set("term").alias("risks"))
    spans = F.concat("mentions", find_word_spans("text", "mentions", "risks"))
    sorted_spans = F.sort_array(F.transform("spans", add_sort_key)).getField("span")
    spans_by_key = (
        measure(risky_terms)
        .join_to(entity_docs, ["content"], "left", spread_by=["key"])
        .select("key", spans.alias("spans"))
        .select("key", sorted_spans.alias("spans"))
        .dropDuplicates(["key"])
    )

    def build_output_columns(annotation: Column) -> dict[str, Column]:
        return {"spans": F.coalesce(annotation.spans, F.array())}

    return join_annotations(
        docs, join_key, spans_by_key, build_output_columns, rare=keep_texts_in_place
    )


def _find_disclosure_risks(
    docs: DataFrame, entity_docs: DataFrame, policy: PrivacyPolicy
) -> DataFrame:
    """Return (``content``, ``term``) pairs where the term risks disclosing an entity in that text."""

    @F.arrow_udf("array<long>")
    def get_term_hashes(texts: pa.Array) -> pa.Array:
        letters = policy.stem_letters
        return pa.concat_arrays(
            [_distinct_terms(texts[chunk], letters) for chunk in iter_chunks(texts)]
        )

    doc_frequencies = (
        docs.select("text")
        .mapInArrow(
            partial(_count_terms, letters=policy.stem_letters), "term long, texts long"
        )
        .groupBy("term")
        .agg(F.sum("texts").alias("with_term"))
    )
    return find_revealing_terms(
        entity_docs.select(
            "content", F.explode(F.array_distinct("entities")).alias("entity")
        ),
        entity_docs.select(
            "content", F.explode_outer(get_term_hashes("text")).alias("term")
        ),
        doc_frequencies,
        DisclosureThreshold(docs.count(), policy.max_disclosure, policy.min_texts),
    )


def _extract_terms(
    texts: pa.Array, letters: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the word count per text, and each word's start, end, hash and stem hash."""
    # Arrow lowercases one character at a time, so code point offsets are preserved.
    buffer = TextBuffer.of(pc.utf8_lower(texts))
    words = buffer.unicode_words()
    is_char_start = buffer.data & 0xC0 != 0x80
    byte_to_char = np.cumsum(is_char_start, dtype=np.int32) - 1
    start = byte_to_char[words.start]
    end = byte_to_char[words.end]
    stem_end = np.flatnonzero(is_char_start)[np.minimum(start + letters, end)]
    text_start = np.repeat(byte_to_char[buffer.bounds[:-1]], words.counts)
    word_hashes = buffer.hashes(words.start, words.end)
    stem_hashes = ~buffer.hashes(words.start, stem_end)
    return words.counts, [
        start - text_start,
        end - text_start,
        word_hashes,
        stem_hashes,
    ]


def _count_terms(
    rows: Iterator[pa.RecordBatch], letters: int
) -> Iterator[pa.RecordBatch]:
    """Yield the document frequency of each word and stem within each batch."""
    for batch in rows:
        partial_counts = []
        for chunk in iter_chunks(batch["text"]):
            counts, (_, _, *hashes) = _extract_terms(batch["text"][chunk], letters)
            texts = np.repeat(np.arange(len(counts)), counts)
            partial_counts += [
                batches.document_frequencies(texts, terms) for terms in hashes
            ]
        terms, texts = map(np.concatenate, zip(*partial_counts))
        totals = pd.Series(texts).groupby(terms, sort=False).sum()
        yield pa.record_batch(
            {"term": totals.index.to_numpy(), "texts": totals.to_numpy()}
        )


def _distinct_terms(texts: pa.Array, letters: int) -> pa.Array:
    """Return the distinct word and stem hashes for each text."""
    counts, (_, _, *hashes) = _extract_terms(texts, letters)
    term_ids, vocabulary = pd.factorize(np.concatenate(hashes))
    rows = np.tile(np.repeat(np.arange(len(texts)), counts), len(hashes))
    rows, term_ids = np.divmod(batches.distinct(rows << 32 | term_ids), 1 << 32)
    return batches.to_list_array(
        np.bincount(rows, minlength=len(texts)), vocabulary[term_ids]
    )


def _find_revealing_spans(
    texts: pa.Array, mentions: pa.Array, risky_terms: pa.Array, letters: int
) -> pa.Array:
    """Return each text's spans for words in ``risky_terms`` that do not overlap ``mentions``."""
    counts, (start, end, word_hashes, stem_hashes) = _extract_terms(texts, letters)
    is_risky_word, is_risky_stem = np.zeros((2, len(word_hashes)), bool)
    stops = np.cumsum(counts)
    for doc_slice, entities, terms in zip(
        map(slice, stops - counts, stops), mentions, risky_terms
    ):
        if not terms.is_valid:
            continue
        is_risky_word[doc_slice], is_risky_stem[doc_slice] = np.isin(
            [word_hashes[doc_slice], stem_hashes[doc_slice]], terms.values.to_numpy()
        )
        overlap_starts = np.searchsorted(
            end[doc_slice], entities.values.field("start"), "right"
        )
        overlap_stops = np.searchsorted(
            start[doc_slice], entities.values.field("end"), "left"
        )
        for lo, hi in zip(overlap_starts, overlap_stops):
            is_risky_word[doc_slice][lo:hi] = False
    kinds = np.where(
        (is_risky_stem | (end - start <= letters))[is_risky_word],
        "removed",
        "generalised",
    )
    spans = pa.StructArray.from_arrays(
        [kinds, start[is_risky_word], end[is_risky_word]], type=_SPAN_ARROW_TYPE
    )
    rows = np.repeat(np.arange(len(texts)), counts)[is_risky_word]
    return batches.to_list_array(np.bincount(rows, minlength=len(texts)), spans)


def _find_entities(
    texts: pa.Array, names: Sequence[str]
) -> list[list[tuple[str, int, int, str]]]:
    prefilter_hits = pc.match_substring_regex(texts, PREFILTER_PATTERN).to_pylist()
    mentions = [
        [*find_identifiers(text.as_py())] if hit else []
        for text, hit in zip(texts, prefilter_hits)
    ]
    if any(names):
        longest_first = sorted(filter(None, names), key=len, reverse=True)
        name_pattern = re.compile(
            rf"(?<!\w)(?:{'|'.join(map(re.escape, longest_first))})(?!\w)", re.I
        )
        for entities, text in zip(mentions, texts.fill_null("").to_pylist()):
            entities += [
                ("name", *match.span(), match[0].lower())
                for match in name_pattern.finditer(text)
            ]
    return mentions


def _redact_text(text: str, spans: list[dict], letters: int) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        kind, start = span["kind"], span["start"]
        if start >= cursor:
            replacement = (
                f"{text[start : start + letters]}*"
                if kind == "generalised"
                else f"[{kind}]"
            )
            parts += [text[cursor:start], replacement]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
