"""Exact Jaccard similarity self-join of documents on word shingles, using prefix trees."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.errors import InvalidInput, require_columns
from tallyfold.llm import shingles
from tallyfold.llm.batches import flat
from tallyfold.llm.columns import keep_first_per_group, row_hash
from tallyfold.llm.components import connected_components
from tallyfold.llm.prefix_tree import OrderedSets, find_similar_sets
from tallyfold.runtime.lookups import measure
from tallyfold.runtime.workspace import stage

# The blocks to join each block with: either all those it is not already connected to, or only
# itself and its parent and children in a binary tree.
_ALL_BLOCKS = "sequence(0, IF(connected, loose, blocks) - 1)"
_ADJACENT_BLOCKS = """filter(
    array_distinct(array(block, (block - 1) div 2, 2 * block + 1, 2 * block + 2)),
    b -> b < blocks)"""


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their sets of ``width``-word shingles meet the Jaccard ``threshold``.

    The other settings only affect partitioning, never the result. A tree is capped at roughly
    ``sets_per_tree`` sets and ``tokens_per_tree`` tokens. A shingle shared by ``hot_sets`` sets is
    a hot key and is spread over all tasks. A task sends shingles directly to up to ``max_fan_out``
    destinations, enough for about a terabyte of text; beyond that they take an intermediate hop.
    """

    width: int = 5
    threshold: float = 0.75
    sets_per_tree: int = 512
    tokens_per_tree: int = 1 << 19
    hot_sets: int = 256
    max_fan_out: int = 1 << 16

    def __post_init__(self) -> None:
        if (
            not 0 < self.ratio <= 1
            or min(self.width, self.sets_per_tree, self.tokens_per_tree) < 1
        ):
            raise InvalidInput(
                "the threshold must be in (0, 1], and widths and sizes positive"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that boundary cases use exact integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


def link_documents(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    count_links: bool = True,
) -> DataFrame:
    """Return the match count and component of each row of ``docs`` (``doc_id``, ``text``).

    The columns are ``key``, ``doc_id``, ``n_shingles``, ``n_links`` (number of other rows matched),
    ``component_id`` (minimum id in the connected component) and ``first`` (that document's key).

    1. Identical shingle sets are deduplicated before the join.
    2. Shingles are counted over the corpus and sorted by ascending frequency. A set with too many
       shingles that occur in no other set cannot match, and is pruned.
    3. Matching sets must share a prefix token. Sets with such a token in common are grouped into
       the neighbourhood of their minimum set id, so near-duplicates are compared only a few times.
    4. Each neighbourhood is indexed in a prefix tree and self-joined. A large one is split into
       blocks, with one task per pair of blocks. Tasks emit only counts and a spanning forest,
       never the matching pairs.
    5. The forests are merged into connected components.

    Counting matches is quadratic in the number of distinct near-duplicates in a cluster. With
    ``count_links=False``, ``n_links`` is omitted and sets already known to be connected are not
    compared: the components are the same, and a large dense cluster takes linear time.

    Words are split on ASCII whitespace, and A to Z are lowercased. Shingles and sets are identified
    by 64-bit hashes. A text with fewer words than the shingle width is a single shingle. A text
    that is null or has no words matches nothing, and long texts are not truncated. The threshold is
    inclusive. Duplicate rows match each other. Null ids sort last, and sharing an id does not
    connect different texts. Empty input gives no rows, and all other input columns are
    dropped.
    """
    require_columns(docs, ["doc_id", "text"], "the documents")
    texts = docs.select("doc_id", row_hash(docs).alias("content"), "text")
    summary = stage(shingles.summarise_sets(texts, config.width))
    doc_sets = summary.filter("size IS NOT NULL").selectExpr(
        "struct(doc_id, content) AS key", "set_id", "size"
    )
    ratio = config.ratio
    distinct_sets = stage(
        doc_sets.filter("size > 0")
        .groupBy("set_id", "size")
        .agg(
            F.count("*").alias("copies"),
            F.expr("min(struct(key.doc_id IS NULL AS unnamed, key)) AS first"),
        )
        .withColumn(
            "needed",
            F.expr(
                f"(size * {ratio.numerator} + {ratio.denominator - 1}) div {ratio.denominator}"
            ),
        )
    )
    hot_shingles = shingles.find_hot_shingles(summary, config.hot_sets)
    ordered_sets = stage(
        shingles.build_ordered_sets(
            texts, distinct_sets, hot_shingles, config.width, config.max_fan_out
        )
    )
    candidates = _assign_neighbourhoods(ordered_sets)
    if count_links:
        forests = _search(
            _assign_blocks(candidates, config), ordered_sets, _ALL_BLOCKS, ratio
        )
        components = _merge_forests(forests)
    else:
        forests, components = _build_forests_and_components(
            candidates, ordered_sets, config
        )
    groups = measure(_summarise_groups(distinct_sets, forests, components))
    return groups.join_to(doc_sets, ["set_id"], "left", spread_by=["key"]).selectExpr(
        "key",
        "key.doc_id",
        "size AS n_shingles",
        *["nvl(n_links, 0) AS n_links"] * count_links,
        "nvl(first, key).doc_id AS component_id",
        "nvl(first, key) AS first",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row, the one with the minimum id, per component found by :func:`link_documents`.

    All input columns pass through, regardless of their names.
    """
    return keep_first_per_group(docs, link_documents(docs, config, count_links=False))


def _assign_neighbourhoods(ordered_sets: DataFrame) -> DataFrame:
    """Return a row per set and neighbourhood ``leader``, with its prefix tokens in ``entries``."""
    prefix_tokens = ordered_sets.selectExpr(
        "set_id",
        "size(tokens) AS length",
        "explode(slice(tokens, 1, int(size(tokens) - needed + 1))) AS token",
    )
    leaders = (
        prefix_tokens.groupBy("token")
        .agg(F.min("set_id").alias("leader"), F.count("*").alias("sets"))
        .filter("sets > 1")
        .drop("sets")
    )
    return stage(
        measure(leaders, store=stage)
        .join_to(prefix_tokens, ["token"], "inner", spread_by=["set_id"])
        .groupBy("leader", "set_id", "length")
        .agg(F.collect_list("token").alias("entries"))
    ).withColumn("connected", F.lit(False))


def _assign_blocks(candidates: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign each candidate set a ``block`` out of its neighbourhood's ``blocks``.

    Sets that are already ``connected`` go in the blocks after the ``loose`` (unconnected) ones.
    """

    def count_blocks(condition: Column) -> Column:
        by_sets = F.count_if(condition) / config.sets_per_tree
        by_tokens = F.sum(F.when(condition, F.col("length"))) / config.tokens_per_tree
        return F.ceil(F.greatest(by_sets, by_tokens))

    unconnected_blocks = count_blocks(~F.col("connected"))
    connected_blocks = count_blocks(F.col("connected"))
    block_counts = candidates.groupBy("leader").agg(
        unconnected_blocks.alias("loose"),
        (unconnected_blocks + connected_blocks).alias("blocks"),
    )
    block_expr = (
        "IF(connected, loose + pmod(set_id, blocks - loose), pmod(set_id, loose))"
    )
    return (
        measure(block_counts.filter("loose > 0"))
        .join_to(candidates, ["leader"], "inner", spread_by=["set_id"])
        .withColumn("block", F.expr(block_expr))
    )


def _search(
    blocked_sets: DataFrame,
    ordered_sets: DataFrame,
    other_blocks_expr: str,
    threshold: Fraction,
) -> DataFrame:
    """Join each block with those in ``other_blocks_expr``, using one tile per pair of blocks."""
    return stage(
        blocked_sets.join(ordered_sets.hint("merge"), "set_id")
        .withColumn("other", F.explode(F.expr(other_blocks_expr)))
        .selectExpr(
            "leader",
            "least(block, other) AS low",
            "greatest(block, other) AS high",
            *("block", "set_id", "size", "copies", "entries", "tokens"),
        )
        .groupBy("leader", "low", "high")
        .applyInArrow(
            lambda tile: _join_tile(tile, threshold),
            "set_id long, root long, links long",
        )
    )


def _merge_forests(forests: DataFrame) -> DataFrame:
    edges = forests.selectExpr("set_id AS a", "root AS b")
    return connected_components(edges).withColumnRenamed("node", "set_id")


def _build_forests_and_components(
    candidates: DataFrame, ordered_sets: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Build spanning forests and components, skipping comparisons that cannot merge components.

    The first pass joins each block with only a few others, which is enough to connect most of a
    near-duplicate cluster. The second compares the sets outside that component with all the rest.
    """
    blocked_sets = _assign_blocks(candidates, config)
    forests = _search(blocked_sets, ordered_sets, _ADJACENT_BLOCKS, config.ratio)
    components = _merge_forests(forests)
    large_neighbourhoods = blocked_sets.filter("blocks > 2").select(
        "leader", "set_id", "length", "entries"
    )
    if large_neighbourhoods.isEmpty():
        return forests, components
    with_components = stage(
        large_neighbourhoods.join(components, "set_id", "left").withColumn(
            "component", F.coalesce("component", "set_id")
        )
    )
    component_sizes = with_components.groupBy("leader", "component").count()
    largest_components = component_sizes.groupBy("leader").agg(
        F.expr("max(struct(count, component)).component AS largest")
    )
    flagged_sets = (
        measure(largest_components)
        .join_to(with_components, ["leader"], "inner", spread_by=["set_id"])
        .withColumn("connected", F.expr("component = largest"))
    )
    new_edges = _search(
        _assign_blocks(flagged_sets, config), ordered_sets, _ALL_BLOCKS, config.ratio
    )
    known_edges = components.selectExpr("set_id", "component AS root", "0L AS links")
    return forests.unionByName(new_edges), _merge_forests(
        known_edges.unionByName(new_edges)
    )


def _join_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return the match count and minimum connected set id of each matched set in a tile."""
    tile = tile.sort_by("set_id")
    ids, block, copies = (
        tile[name].to_numpy() for name in ("set_id", "block", "copies")
    )
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    sets = OrderedSets(
        [row.values.to_numpy() for row in tile["tokens"]], tile["size"].to_numpy()
    )
    build_rows = np.flatnonzero(block == low)
    probe_rows = np.flatnonzero(block == high)
    match_counts = np.zeros(len(ids), np.int64)
    root = np.arange(len(ids))
    entries = flat(tile["entries"])
    for build_row, matches in find_similar_sets(
        sets[build_rows], sets[probe_rows], threshold, entries
    ):
        build_row = build_rows[build_row]
        matches = probe_rows[matches]
        matches = matches[matches > build_row] if low == high else matches
        match_counts[build_row] += copies[matches].sum()
        match_counts[matches] += copies[build_row]
        merge_mask = np.zeros(len(ids), bool)
        merge_mask[root[matches]] = merge_mask[root[build_row]] = True
        root[merge_mask[root]] = merge_mask.argmax()
    return pa.table({"set_id": ids, "root": ids[root], "links": match_counts}).filter(
        match_counts > 0
    )


def _summarise_groups(
    distinct_sets: DataFrame, forests: DataFrame, components: DataFrame
) -> DataFrame:
    """Return ``n_links`` and the group's ``first`` document for sets with duplicates or matches."""
    match_summary = (
        forests.select("set_id", "links")
        .unionByName(components, allowMissingColumns=True)
        .groupBy("set_id")
        .agg(F.sum("links").alias("links"), F.min("component").alias("component"))
    )
    matched_sets = stage(
        distinct_sets.join(match_summary, "set_id", "left")
        .selectExpr(
            "set_id",
            "first",
            "nvl(component, set_id) AS component",
            "nvl(links, 0) + copies - 1 AS n_links",
        )
        .filter("n_links > 0")
    )
    representatives = measure(
        matched_sets.groupBy("component").agg(F.min("first").key.alias("first"))
    )
    joined = representatives.join_to(
        matched_sets.drop("first"), ["component"], "inner", spread_by=["set_id"]
    )
    return joined.drop("component")
