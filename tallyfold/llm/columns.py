"""Column expressions and joins shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.runtime.lookups import measure

NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"

# Maximum number of rows, one 64-bit word each, in a broadcast bitmap of join keys.
_BITMAP_WORDS = 1 << 21


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: Column | str, pattern: str = NON_WHITESPACE_PATTERN) -> Column:
    """Count the matches of ``pattern`` in the text, returning 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(pattern)).cast("long")


def seeded_uniform(seed: int, *values: Column | str) -> Column:
    """Return a pseudorandom number in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *values), 11) / float(1 << 53)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in the body uses it."""
    return F.transform(F.array(value), body)[0]


def quoted(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def row_hash(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Hash ``columns``, or the whole row by default. All column types are supported."""
    values = [
        (
            quoted(name).cast("string")
            if "map<" in dtype or "variant" in dtype
            else quoted(name)
        )
        for name, dtype in df.dtypes
        if columns is None or name in columns
    ]
    return F.xxhash64(*values, *(value.isNull() for value in values))


def row_key(docs: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Build a join key that disambiguates null or duplicate ids with a hash of ``columns``."""
    return F.struct("doc_id", row_hash(docs, columns).alias("content"))


def join_annotations(
    docs: DataFrame,
    key: Column,
    annotations_df: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
    *,
    rare: bool = False,
) -> DataFrame:
    """Left-join annotations to ``docs`` and add the columns ``build_columns`` derives from them.

    ``annotations_df`` must be unique on its ``key`` column. Unmatched documents get a null
    annotation. If annotations are ``rare`` but too large to broadcast, ``docs`` is scanned twice to
    avoid a full shuffle.
    """
    key_col = unique_column_name(docs, "key")
    struct_col = unique_column_name(docs, "found")
    fields = [column for column in annotations_df.columns if column != "key"]
    lookup = measure(
        annotations_df.select(
            F.col("key").alias(key_col), F.struct(*fields).alias(struct_col)
        )
    )
    keyed = docs.withColumn(key_col, key)
    if rare and not lookup.fits_broadcast:
        candidates, unmatched = _split_by_bitmap(keyed, lookup.rows, key_col)
        joined = lookup.join_to(candidates, [key_col], "left")
        joined = joined.unionByName(unmatched, allowMissingColumns=True)
    else:
        joined = lookup.join_to(keyed, [key_col], "left")
    return joined.withColumns(dict(build_columns(F.col(struct_col)))).drop(
        key_col, struct_col
    )


def _split_by_bitmap(
    df: DataFrame, keys: DataFrame, key_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``keys`` on ``key_col`` and rows that cannot."""
    word_col = unique_column_name(df, "word")
    bits_col = unique_column_name(df, "bits")
    word_index = F.expr(f"pmod(shiftright(xxhash64({key_col}), 6), {_BITMAP_WORDS})")
    bit_mask = F.expr(f"shiftleft(1L, int(xxhash64({key_col}) & 63))")
    bitmap = keys.groupBy(word_index.alias(word_col)).agg(
        F.bit_or(bit_mask).alias(bits_col)
    )
    probed = df.withColumn(word_col, word_index).join(
        F.broadcast(bitmap), word_col, "left"
    )
    is_set = F.coalesce(bits_col, F.lit(0)).bitwiseAND(bit_mask) != 0
    return probed.filter(is_set).drop(word_col, bits_col), probed.filter(~is_set).drop(
        word_col, bits_col
    )


def fetch_documents(docs: DataFrame, selection: DataFrame) -> DataFrame:
    """Join each row of ``selection`` to its document, keeping its columns except ``key``.

    ``key`` is a :func:`row_key` over all columns. Duplicates in ``docs`` still yield only one row
    per selection row; each task deduplicates its documents before the shuffle.
    """
    key_col = unique_column_name(docs, "key")
    row_number_col = unique_column_name(docs, "number")
    deduplicated = (
        docs.withColumn(key_col, row_key(docs))
        .withColumn(
            row_number_col,
            F.row_number().over(Window.partitionBy(key_col).orderBy(key_col)),
        )
        .filter(F.col(row_number_col) == 1)
        .drop(
            row_number_col, *(column for column in selection.columns if column != "key")
        )
    )
    return deduplicated.join(
        selection.withColumnRenamed("key", key_col).hint("merge"), key_col
    ).drop(key_col)


def keep_first_per_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` to one row per group.

    ``groups`` holds each row's :func:`row_key` and its group's ``first`` key. Other group members
    are filtered out by key on the map side. Of the retained rows, only exact duplicates are
    shuffled, to keep one copy of each.
    """
    counts = groups.groupBy("key", F.expr("key = first AS stays")).count()
    duplicates = measure(counts.filter("count > 1 OR NOT stays").drop("count"), "stays")
    keep_col = unique_column_name(docs, "stays")
    flagged = join_annotations(
        docs,
        row_key(docs),
        duplicates.rows,
        lambda match: {keep_col: match.stays},
        rare=True,
    )
    unique_docs = flagged.filter(F.col(keep_col).isNull()).drop(keep_col)
    if not duplicates.matching:
        return unique_docs
    duplicate_docs = flagged.filter(F.col(keep_col)).drop(keep_col)
    return unique_docs.unionByName(
        fetch_documents(duplicate_docs, duplicates.rows.filter("stays").select("key"))
    )
