"""Identify the leaf areas in an edition's hierarchy, which cover the country exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.census import geography
from tallyfold.runtime.lookups import measure
from tallyfold.runtime.workspace import checkpoint


def find_leaves(nodes: DataFrame, source_tables: DataFrame) -> DataFrame:
    """Return the lowest-level current municipalities of each table in an area hierarchy.

    Candidates are the areas at one of the table's municipal levels and the capital's wards,
    excluding former areas. A candidate is a leaf unless it is the parent of another candidate: a
    city remains a leaf even if its ordinary wards are listed, but the capital's ward group does not.
    """
    default_levels = F.when(
        F.col("survey_year").between(*geography.EARLY_EDITIONS),
        F.lit(list(geography.EARLY_MUNICIPAL_LEVELS)),
    ).otherwise(F.lit(list(geography.MUNICIPAL_LEVELS)))
    editions = source_tables.select(
        "table_id",
        "survey_year",
        F.coalesce("muni_levels", default_levels).alias("levels"),
    )
    is_municipal = F.expr("array_contains(levels, nvl(level, 0))")
    is_capital_ward = F.col("parent_code") == geography.WARD_GROUP_CODE
    is_former_area = F.expr("nvl(name, '')").contains(geography.FORMER_AREA_MARKER)
    # Each candidate emits leaf=true for its own code and leaf=false for its parent's. Combining the
    # flags in one aggregation also deduplicates the areas that are repeated in every batch.
    leaf_flags_expr = """inline(array(
        named_struct('area_code', code, 'leaf', true),
        named_struct('area_code', parent_code, 'leaf', false)))"""
    return (
        nodes.join(editions, "table_id")
        .filter((is_municipal | is_capital_ward) & ~is_former_area)
        .selectExpr("table_id", "survey_year", leaf_flags_expr)
        .groupBy("table_id", "survey_year", "area_code")
        .agg(F.bool_and("leaf").alias("leaf"))
        .filter("leaf AND area_code IS NOT NULL")
        .drop("leaf")
    )


def mark_leaves(editions: DataFrame, leaves: DataFrame) -> DataFrame:
    """Add ``is_leaf``, indicating whether the row's area is a leaf of its source table.

    An area is a leaf of many tables, so membership is packed into bitmasks of 64 tables per row.
    These can be broadcast even when ``leaves`` is far too large, which avoids shuffling ``editions``.
    """
    leaves = checkpoint(leaves.select("table_id", "area_code").dropna())
    table_ids = sorted(
        table_id for (table_id,) in leaves.select("table_id").distinct().collect()
    )
    index_map = F.create_map(
        *[F.lit(x) for i, table in enumerate(table_ids) for x in (table, i)]
    )
    table_index = F.try_element_at(
        index_map.cast("map<string, int>"), F.col("table_id")
    )
    word_index = F.shiftright(table_index, 6).alias("leaf_word")
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), table_index % 64)
    bitmasks = measure(
        leaves.groupBy("area_code", word_index).agg(F.bit_or(bit).alias("leaf_bits"))
    )
    joined = bitmasks.join_to(
        editions.select("*", word_index), ["area_code", "leaf_word"], "left"
    )
    is_leaf = F.coalesce(F.col("leaf_bits").bitwiseAND(bit) != 0, F.lit(False))
    return joined.select(*editions.columns, is_leaf.alias("is_leaf"))
