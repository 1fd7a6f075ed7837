"""Detection and removal of benchmark contamination in training documents."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.errors import InvalidInput, require_choice, require_columns
from tallyfold.llm.columns import (
    ascii_lower,
    join_annotations,
    let,
    row_key,
    unique_column_name,
    word_count,
)
from tallyfold.runtime.lookups import measure
from tallyfold.runtime.workspace import checkpoint

# Every non-alphanumeric ASCII character separates words. They are listed individually because Java
# matches single characters with a lookup table, three times as fast as the equivalent ranges.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
WORD_PATTERN = f"[^{_SEPARATORS}]+"

# Broadcasting the hashes of this many windows takes about 100 MB.
WINDOWS_PER_SCAN = 2_000_000


def benchmark_windows(benchmark: DataFrame, width: int = 10) -> DataFrame:
    """Return each distinct ``window`` (a space-joined word n-gram) and the ``items`` containing it.

    An item with fewer than ``width`` words yields a single window, or none if it has no words.
    """
    require_columns(benchmark, ["item_id", "text"], "the benchmark")
    if width < 1:
        raise InvalidInput("a window needs at least one word")
    return (
        benchmark.select("item_id", _tokenize("text").alias("words"))
        .filter("size(words) > 0")
        .withColumn(
            "at",
            F.expr(f"explode(sequence(1, greatest(1, size(words) - {width - 1})))"),
        )
        .groupBy(F.array_join(F.slice("words", "at", width), " ").alias("window"))
        .agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    )


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 10,
    windows_per_scan: int = WINDOWS_PER_SCAN,
) -> DataFrame:
    """Add ``n_words``, ``hit_words`` and ``items`` to ``docs`` (``doc_id``, ``text``).

    ``hit_words`` lists the zero-based positions of the words covered by any matching benchmark
    window, and ``items`` lists the ids of the items containing those windows. Matching ignores
    ASCII case and punctuation.

    Window hashes are broadcast and probed on the map side at every position of every text. Only
    hash matches are shuffled, then verified against the window's words. A benchmark with more than
    ``windows_per_scan`` windows is processed in multiple scans, with the same result.

    On either side, null texts, empty texts and empty tables contribute no words. Long texts are not
    truncated. Rows with null or duplicate ids each get the result for their own text. An item with
    a null id still matches words but is not listed, and a duplicate item is listed once.
    """
    matches = _find_verified_matches(docs, benchmark, width, windows_per_scan)
    return join_annotations(
        docs.withColumn("n_words", word_count("text", WORD_PATTERN)),
        row_key(docs, ["text"]),
        matches,
        lambda match: {
            "hit_words": F.coalesce(match.hit_words, F.array()),
            "items": F.coalesce(match["items"], F.array()),
        },
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: str = "documents",
    width: int = 10,
    windows_per_scan: int = WINDOWS_PER_SCAN,
) -> DataFrame:
    """Remove the ``documents`` or ``spans`` that :func:`mark_contamination` flags in ``docs``.

    Words are removed with their trailing separators. All other text and all columns are preserved.
    """
    require_choice(remove, ["documents", "spans"], "thing to remove")
    matches = _find_verified_matches(docs, benchmark, width, windows_per_scan)
    clean_col = unique_column_name(docs, "clean")

    def build_columns(match: Column) -> dict[str, Column]:
        if remove == "spans":
            return {"text": _remove_words(match.hit_words), clean_col: F.lit(True)}
        return {clean_col: match.isNull()}

    flagged = join_annotations(
        docs, row_key(docs, ["text"]), matches.drop("items"), build_columns, rare=True
    )
    return flagged.filter(clean_col).drop(clean_col)


def _tokenize(text_col: str) -> Column:
    return F.regexp_extract_all(ascii_lower(text_col), F.lit(WORD_PATTERN), 0)


def _remove_words(positions: Column) -> Column:
    prefix = F.regexp_extract("text", f"^[{_SEPARATORS}]*", 0)
    tokens = F.regexp_extract_all("text", F.lit(f"{WORD_PATTERN}[{_SEPARATORS}]*"), 0)

    def concat_remaining(words: Column) -> Column:
        remaining_positions = F.array_except(
            F.sequence(F.lit(0), F.size(words) - 1), positions
        )
        return F.array_join(
            F.transform(remaining_positions, lambda i: F.get(words, i)), ""
        )

    return F.when(positions.isNull(), F.col("text")).otherwise(
        F.concat(prefix, let(tokens, concat_remaining))
    )


def _find_verified_matches(
    docs: DataFrame, benchmark: DataFrame, width: int, windows_per_scan: int
) -> DataFrame:
    """Return ``key``, ``hit_words`` and ``items`` for documents containing a benchmark window."""
    require_columns(docs, ["doc_id", "text"], "the documents")
    windows = measure(benchmark_windows(benchmark, width))
    hashes = windows.rows.select(F.split("window", " ").alias("words")).selectExpr(
        "xxhash64(words[0]) AS opener",
        "size(words) AS length",
        "xxhash64(words) AS hash",
    )
    n_scans = max(1, -(-windows.max_rows // windows_per_scan))
    candidates = reduce(
        DataFrame.unionByName,
        (
            checkpoint(
                _find_candidate_matches(
                    docs, hashes.filter(F.pmod("hash", n_scans) == i)
                )
            )
            for i in range(n_scans)
        ),
    )
    matched_positions = F.collect_list(F.expr("sequence(at, at + length - 1)"))
    return (
        windows.join_to(candidates, ["window"], "inner", spread_by=["key"])
        .groupBy("key")
        .agg(
            F.sort_array(F.array_distinct(F.flatten(matched_positions))).alias(
                "hit_words"
            ),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias(
                "items"
            ),
        )
    )


def _find_candidate_matches(docs: DataFrame, hashes: DataFrame) -> DataFrame:
    """Find the word n-grams whose hash is in ``hashes``, without a shuffle.

    Window lengths are looked up by first word, so short items add no cost at other positions.
    """
    ngram = F.expr("slice(words, at + 1, length)")
    return (
        docs.select(
            row_key(docs, ["text"]).alias("key"), _tokenize("text").alias("words")
        )
        # A non-outer explode would make Spark tokenise every text again to filter out empty arrays.
        .select("key", "words", F.posexplode_outer("words").alias("at", "word"))
        .withColumn("opener", F.xxhash64("word"))
        .join(F.broadcast(hashes.select("opener", "length").distinct()), "opener")
        .filter("at + length <= size(words)")
        .withColumn("hash", F.xxhash64(ngram))
        .join(F.broadcast(hashes.select("hash")), "hash", "left_semi")
        .select("key", "at", "length", F.array_join(ngram, " ").alias("window"))
    )
