"""Document fingerprinting with closed syncmers.

A k-mer is a closed syncmer if the minimum of the shorter s-mers it contains is its first or last.
This depends only on the k-mer, so a passage yields the same anchors in every text containing it,
and any ``k - s`` consecutive k-mers include at least one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tallyfold.errors import InvalidInput, require_columns
from tallyfold.llm.columns import let, quoted
from tallyfold.llm.ordering import with_next_row

# Thai, Lao, Chinese and Japanese are written without spaces, so each character counts as a word.
WORD_PATTERN = r"[^\x00-\x20\u0E00-\u0EFF\u2E80-\u9FFF]+|[^\x00-\x20]"
CHARACTER_PATTERN = "(?s)."


@dataclass(frozen=True)
class SyncmerScheme:
    """The token pattern (``symbol``), and the k-mer and s-mer lengths in tokens.

    About 2 in ``k - s + 1`` k-mers are anchors. Tokenising with :data:`CHARACTER_PATTERN` also
    detects shorter passages, at about six times the cost.
    """

    k: int = 5
    s: int = 2
    symbol: str = WORD_PATTERN

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k - 1:
            raise InvalidInput(
                "a k-mer must be at least two symbols longer than its s-mers"
            )

    def anchors(self, text: Column) -> Column:
        """Return the anchors in order, each with a zero-based token ``offset`` and a ``hash``."""

        def select_anchors(token_hashes: Column) -> Column:
            def build_anchor(offset: Column) -> Column:
                kmer = F.slice(token_hashes, offset + 1, self.k)
                return F.struct(offset.alias("offset"), F.xxhash64(kmer).alias("hash"))

            return let(
                F.when(F.size(token_hashes) >= self.k, self._offsets(token_hashes)),
                lambda offsets: F.transform(
                    F.when(F.size(offsets) > 0, offsets).otherwise(F.lit([0])),
                    build_anchor,
                ),
            )

        tokens = F.regexp_extract_all(
            F.coalesce(text, F.lit("")), F.lit(self.symbol), 0
        )
        return let(F.transform(tokens, lambda token: F.xxhash64(token)), select_anchors)

    def _offsets(self, token_hashes: Column) -> Column:
        last_smer = self.k - self.s
        smer_hashes = F.transform(
            F.sequence(F.lit(0), F.size(token_hashes) - self.s),
            lambda offset: F.xxhash64(
                *(F.get(token_hashes, offset + i) for i in range(self.s))
            ),
        )

        def is_closed(hashes: Column, offset: Column) -> Column:
            edge_min = F.least(F.get(hashes, offset), F.get(hashes, offset + last_smer))
            return reduce(
                and_,
                (edge_min <= F.get(hashes, offset + i) for i in range(1, last_smer)),
            )

        starts = F.sequence(F.lit(0), F.size(token_hashes) - self.k)
        return let(
            smer_hashes, lambda hashes: F.filter(starts, lambda i: is_closed(hashes, i))
        )


def with_fingerprint(
    df: DataFrame,
    text_col: str = "text",
    output_col: str = "anchors",
    scheme: SyncmerScheme = SyncmerScheme(),
) -> DataFrame:
    """Add the anchors of each full text as ``output_col``, without a shuffle.

    A text too short to contain a syncmer becomes a single anchor, and null is treated as empty.
    Ties for the minimum s-mer favour the first or last position. Identical texts and duplicate rows
    get identical anchors, regardless of other columns. Empty input returns no rows.
    """
    return df.withColumn(output_col, scheme.anchors(quoted(text_col)))


def digest(anchors: Column) -> Column:
    """Hash a fingerprint to 32 hexadecimal digits, suitable only for equality checks."""
    halves = (
        F.lpad(F.hex(F.xxhash64(F.lit(seed), anchors)), 16, "0") for seed in (0, 1)
    )
    return F.lower(F.concat(*halves))


def landmarks(anchors: Column) -> Column:
    """Return the distinct landmarks: anchor hashes combined with the gap to the previous anchor.

    Two texts share a landmark when an anchor has the same position relative to its predecessor,
    regardless of the passage's absolute offset. Landmarks are 32-bit, which is enough for pairwise
    comparison: two texts with a million each have about 230 random collisions.
    """

    def build_landmark(anchor: Column, i: Column) -> Column:
        gap = F.coalesce(anchor.offset - F.get(anchors, i - 1).offset, F.lit(0))
        return anchor.hash.bitwiseXOR(gap.cast("long")).bitwiseAND(0xFFFFFFFF)

    return F.array_distinct(F.transform(anchors, build_landmark))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two texts' :func:`landmarks`, from 0 to 1."""
    return let(
        F.size(F.array_intersect(left, right)),
        lambda n_shared: n_shared / (F.size(left) + F.size(right) - n_shared),
    )


def serialise_fingerprint(landmark_hashes: Column) -> Column:
    """Serialise all of a text's :func:`landmarks` as space-separated hexadecimal for storage."""
    return F.array_join(
        F.transform(landmark_hashes, lambda landmark: F.hex(landmark)), " "
    )


def serialised_similarity(left: Column, right: Column) -> Column:
    """Compute :func:`fingerprint_similarity` of serialised fingerprints; null if either is null."""
    return fingerprint_similarity(F.split(left, " "), F.split(right, " "))


def with_next_document(
    docs: DataFrame, scheme: SyncmerScheme = SyncmerScheme()
) -> DataFrame:
    """Fingerprint each document and pair it with the next one in ``doc_id`` order.

    Returns ``doc_id``, ``text``, ``marks`` (its :func:`landmarks`) and ``fingerprint`` (see
    :func:`serialise_fingerprint`), plus the next document's ``next_text`` and ``next_marks``. The
    last document wraps around to the first.

    Null text is treated as empty and null ids sort last. Duplicate ids are ordered by the CRC-32 of
    their text, which also distributes them across tasks. Other columns are dropped, and empty input
    returns no rows.
    """
    require_columns(docs, ["doc_id", "text"], "the documents")
    sortable_id = F.col("doc_id").cast("string")
    if isinstance(docs.schema["doc_id"].dataType, IntegralType):
        sortable_id = F.expr("lpad(hex(bigint(doc_id) ^ shiftleft(1L, 63)), 16, '0')")
    checksum = F.lpad(F.hex(F.crc32("text")), 8, "0")
    sort_key = F.concat_ws(
        "\0", F.isnull("doc_id").cast("string"), sortable_id, checksum
    )

    def add_landmarks(df: DataFrame) -> DataFrame:
        with_anchors = with_fingerprint(df, scheme=scheme)
        return with_anchors.withColumn("marks", landmarks(F.col("anchors"))).drop(
            "anchors"
        )

    texts = docs.selectExpr("doc_id", "nvl(text, '') AS text")
    pairs = with_next_row(
        texts, sort_key, {"next_text": "text", "next_marks": "marks"}, add_landmarks
    )
    return pairs.withColumn("fingerprint", serialise_fingerprint(F.col("marks")))


def find_shared_passages(
    pairs: DataFrame,
    id_cols: Sequence[str],
    left_col: str,
    right_col: str,
    min_anchors: int = 3,
    scheme: SyncmerScheme = SyncmerScheme(),
) -> DataFrame:
    """Find the passages shared by two texts, given their anchors in ``left_col`` and ``right_col``.

    The n-th occurrence of an anchor in one text is matched with its n-th occurrence in the other,
    so repetitive texts cost no more than others. Nearby matches with the same offset difference are
    merged into a passage. Returns ``pair``, a struct of the ``id_cols`` that identify an input row,
    with each passage's ``left_start``, ``right_start`` and ``length`` in tokens and its number of
    ``anchors``.
    """
    pair_key = F.struct(*map(quoted, id_cols)).alias("pair")

    def explode_anchors(anchors_col: str, offset_col: str) -> DataFrame:
        occurrence = F.dense_rank().over(
            Window.partitionBy("pair", "hash").orderBy("offset")
        )
        anchors = pairs.select(pair_key, F.inline(quoted(anchors_col))).distinct()
        return anchors.withColumn("nth", occurrence).withColumnRenamed(
            "offset", offset_col
        )

    shift_window = Window.partitionBy("pair", "shift").orderBy("at")
    is_new_passage = F.col("at") - F.lag("at").over(shift_window) > scheme.k
    return (
        explode_anchors(left_col, "at")
        .join(explode_anchors(right_col, "to"), ["pair", "hash", "nth"])
        .withColumn("shift", F.col("to") - F.col("at"))
        .withColumn("apart", is_new_passage)
        .withColumn("passage", F.count_if("apart").over(shift_window))
        .groupBy("pair", "shift", "passage")
        .agg(
            F.min("at").alias("left_start"),
            F.min("to").alias("right_start"),
            (F.max("at") - F.min("at") + scheme.k).alias("length"),
            F.count("*").alias("anchors"),
        )
        .filter(F.col("anchors") >= min_anchors)
        .drop("shift", "passage")
    )
