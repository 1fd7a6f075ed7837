"""SimHash near-duplicate detection that finds all fingerprint pairs within a Hamming distance."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyfold.errors import InvalidInput, require_columns
from tallyfold.llm import hamming
from tallyfold.llm.batches import run_starts
from tallyfold.llm.columns import keep_first_per_group, row_key
from tallyfold.llm.components import connected_components
from tallyfold.runtime.lookups import Lookup, measure
from tallyfold.runtime.workspace import stage

_SHINGLES_PER_CHUNK = 1 << 15
_SIGNATURE_COLUMNS = ("wildcard", "variant")
_TILE_COLUMNS = (*_SIGNATURE_COLUMNS, "tile")


@dataclass(frozen=True)
class SimHash:
    """SimHash settings: shingle ``width`` in words and maximum Hamming ``distance`` for a match.

    Fingerprints that share a signature are split into blocks of about ``block_size``. This only
    affects how the work is distributed, never the result.
    """

    width: int = 4
    distance: int = 4
    seed: int = 42
    block_size: int = 1 << 16

    def __post_init__(self) -> None:
        if not 0 <= self.distance < 64 or min(self.width, self.block_size) < 1:
            raise InvalidInput(
                "the distance must be under 64 bits, and widths and sizes positive"
            )


def fingerprint(text: Column, simhash: SimHash = SimHash()) -> Column:
    """Compute a text's 64-bit SimHash as the strict bitwise majority of its XXH64 shingle hashes."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        values = (_compute_fingerprint(data.as_py() or b"", simhash) for data in texts)
        return pa.array(values, pa.int64())

    return fingerprints(text.cast("binary"))


def as_hex(fingerprints: Column | str) -> Column:
    """Format a fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprints), 16, "0"))


def group_near_duplicates(docs: DataFrame, simhash: SimHash = SimHash()) -> DataFrame:
    """Return the fingerprint and duplicate group for each row of ``docs`` (``doc_id``, ``text``).

    The output columns are ``key``, ``doc_id``, ``fingerprint``, ``component_id`` (the smallest id
    in the connected component) and ``first`` (that document's key). Texts are read once and never
    shuffled, and fingerprints are deduplicated before the search.

    Texts are ASCII-lowercased and split on ASCII whitespace, and shingles are weighted by
    occurrence count. Tied bits are 0. A text shorter than the shingle width forms a single shingle,
    and long texts are not truncated. Null texts and texts without words get fingerprint 0, which
    is matched like any other. The distance threshold is inclusive, and duplicate rows match. Null
    ids sort last, and sharing an id does not connect different texts. Empty input returns no rows.
    All other input columns are dropped, regardless of name.
    """
    require_columns(docs, ["doc_id", "text"], "the documents")
    doc_fingerprints = stage(
        docs.select(
            row_key(docs).alias("key"),
            fingerprint(F.col("text"), simhash).alias("node"),
        )
    )
    nodes = stage(
        doc_fingerprints.groupBy("node").agg(
            F.count("*").alias("copies"),
            F.expr("min(struct(key.doc_id IS NULL AS unnamed, key)) AS first"),
        )
    )
    components = cluster_fingerprints(nodes.select("node"), simhash)
    roots = components.selectExpr("component AS node", "component").distinct()
    duplicate_nodes = stage(
        nodes.join(components.unionByName(roots), "node", "left")
        .filter("copies > 1 OR component IS NOT NULL")
        .selectExpr("node", "first", "nvl(component, node) AS component")
    )
    representatives = measure(
        duplicate_nodes.groupBy("component").agg(F.min("first").key.alias("first"))
    )
    groups = representatives.join_to(
        duplicate_nodes.drop("first"), ["component"], "inner", spread_by=["node"]
    )
    return (
        measure(groups.drop("component"))
        .join_to(doc_fingerprints, ["node"], "left", spread_by=["key"])
        .selectExpr(
            "key",
            "key.doc_id",
            "node AS fingerprint",
            "nvl(first, key).doc_id AS component_id",
            "nvl(first, key) AS first",
        )
    )


def drop_near_duplicates(docs: DataFrame, simhash: SimHash = SimHash()) -> DataFrame:
    """Keep only the row with the smallest id in each group from :func:`group_near_duplicates`."""
    return keep_first_per_group(docs, group_near_duplicates(docs, simhash))


def cluster_fingerprints(nodes: DataFrame, simhash: SimHash = SimHash()) -> DataFrame:
    """Cluster the distinct fingerprints in the ``node`` column into connected components.

    1. Index each fingerprint under 64 signatures, each a segment with one wildcard bit.
    2. Group fingerprints by signature and verify their Hamming distances. Each task emits only a
       spanning forest instead of all matching pairs.
    3. Split skewed signatures into blocks and search each block separately, which merges most of a
       near-duplicate group into one component. Then compare the fingerprints outside that
       component against every block, so that no match is missed.

    Returns the output of :func:`~tallyfold.llm.components.connected_components`.
    """
    postings = _explode_signatures(_explode_segments(nodes, simhash), simhash)
    skewed_signatures = _find_skewed_signatures(nodes, simhash)
    if not skewed_signatures.max_rows:
        return connected_components(
            _search(postings.selectExpr("*", "0L AS tile"), simhash)
        )
    with_block_counts = skewed_signatures.join_to(
        postings, _SIGNATURE_COLUMNS, "left", spread_by=["node"]
    )
    salted_postings = with_block_counts.selectExpr(
        "*", "pmod(xxhash64(node, wildcard), nvl(blocks, 1)) AS tile"
    )
    initial_components = connected_components(_search(salted_postings, simhash))
    skewed_postings = with_block_counts.filter("blocks IS NOT NULL").drop("blocks")
    cross_block_edges = _search(
        _build_cross_block_tiles(skewed_postings, initial_components, simhash), simhash
    )
    return connected_components(
        initial_components.toDF("a", "b").unionByName(cross_block_edges)
    )


def _compute_fingerprint(text: bytes, simhash: SimHash) -> int:
    words = text.lower().split()
    width = min(simhash.width, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(simhash.seed)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def _explode_segments(nodes: DataFrame, simhash: SimHash) -> DataFrame:
    """Explode each fingerprint into one row per ``segment``, with its masked ``value``."""
    masks = np.array(
        list(map(sum, hamming.split_bit_segments(simhash.distance))), np.uint64
    ).view(np.int64)
    values_sql = ", ".join(f"node & {mask}L" for mask in masks)
    return nodes.selectExpr(
        "node", f"posexplode(array({values_sql})) AS (segment, value)"
    )


def _explode_signatures(segments: DataFrame, simhash: SimHash) -> DataFrame:
    """Explode each segment into one signature per ``wildcard`` bit, cleared in its ``variant``."""
    bit_positions = [
        [bit.bit_length() - 1 for bit in bits]
        for bits in hamming.split_bit_segments(simhash.distance)
    ]
    return (
        segments.withColumn(
            "wildcard", F.explode(F.lit(bit_positions)[F.col("segment")])
        )
        .withColumn("variant", F.expr("value & ~shiftleft(1L, wildcard)"))
        .drop("segment", "value")
    )


def _find_skewed_signatures(nodes: DataFrame, simhash: SimHash) -> Lookup:
    """Return the number of ``blocks`` per signature for segment values that overflow one block.

    A signature covers two segment values, so any other has at most ``2 * block_size`` fingerprints.
    """
    counts = _explode_segments(nodes, simhash).groupBy("segment", "value").count()
    signatures = _explode_signatures(
        counts.filter(F.col("count") > simhash.block_size), simhash
    )
    num_blocks = F.ceil(F.sum("count") / simhash.block_size)
    return measure(
        signatures.groupBy(*_SIGNATURE_COLUMNS).agg(num_blocks.alias("blocks"))
    )


def _build_cross_block_tiles(
    skewed_postings: DataFrame, known: DataFrame, simhash: SimHash
) -> DataFrame:
    """For each signature, pair the blocks outside its largest component with all of its blocks."""
    with_components = stage(
        skewed_postings.join(known, "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
    )

    def count_blocks(row_count: Column) -> Column:
        return F.ceil(row_count / simhash.block_size)

    block_layouts = (
        with_components.groupBy(*_SIGNATURE_COLUMNS, "component")
        .count()
        .groupBy(*_SIGNATURE_COLUMNS)
        .agg(
            F.expr("max(struct(count, component)).component AS largest"),
            count_blocks(F.sum("count") - F.max("count")).alias("loose"),
            count_blocks(F.max("count")).alias("joined"),
        )
        .filter("loose > 0")
    )
    hash_expr = "xxhash64(node)"
    block_expr = f"IF(component = largest, loose + pmod({hash_expr}, joined), pmod({hash_expr}, loose))"
    other_blocks_expr = (
        "explode(sequence(0, IF(component = largest, loose, loose + joined) - 1))"
    )
    tile_expr = "shiftleft(least(block, other), 32) + greatest(block, other)"
    return (
        measure(block_layouts)
        .join_to(with_components, _SIGNATURE_COLUMNS, "inner", spread_by=["node"])
        .selectExpr(
            *_SIGNATURE_COLUMNS,
            "node",
            f"{block_expr} AS block",
            f"{other_blocks_expr} AS other",
        )
        .selectExpr(*_SIGNATURE_COLUMNS, "node", f"{tile_expr} AS tile")
    )


def _search(postings: DataFrame, simhash: SimHash) -> DataFrame:
    """Repartition postings by signature and tile, and return edges between matching fingerprints."""
    partitioned = postings.select(*_TILE_COLUMNS, "node").repartition(*_TILE_COLUMNS)
    partitioned = partitioned.sortWithinPartitions(
        "variant", "wildcard", "tile", "node"
    )
    return partitioned.mapInArrow(
        partial(_link_tiles, distance=simhash.distance), "a long, b long"
    )


def _link_tiles(
    batches: Iterator[pa.RecordBatch], distance: int
) -> Iterator[pa.RecordBatch]:
    first_wildcards = [
        bits[0].bit_length() - 1 for bits in hamming.split_bit_segments(distance)
    ]
    for (wildcard, *_, nodes), is_tile_start in _iter_complete_tiles(batches):
        # Fingerprints with an identical segment share all of its signatures. Comparing them under
        # the first wildcard is enough, so skip other tiles unless the wildcard bit has both values.
        tile_sizes = hamming.run_lengths(is_tile_start)
        set_bit_counts = np.add.reduceat(
            nodes >> wildcard & 1, np.flatnonzero(is_tile_start)
        )
        needs_search = (set_bit_counts % tile_sizes > 0) | np.isin(
            wildcard[is_tile_start], first_wildcards
        )
        candidates = nodes[np.repeat(needs_search, tile_sizes)].view(np.uint64)
        edges = hamming.find_spanning_edges(
            candidates, tile_sizes[needs_search], distance
        ).view(np.int64)
        yield pa.record_batch({"a": edges[:, 0], "b": edges[:, 1]})


def _iter_complete_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield sorted postings as arrays of shape (columns, postings), with a mask of tile starts.

    Each array combines several batches. The last tile may be incomplete, so it is carried over to
    the next array.
    """
    buffer = np.empty((len(_TILE_COLUMNS) + 1, 0), np.int64)
    while (
        new_arrays := [np.stack(batch.columns) for batch in islice(batches, 32)]
    ) or buffer.size:
        buffer = np.concatenate([buffer, *new_arrays], axis=1)
        is_tile_start = np.any(
            [run_starts(column) for column in buffer[: len(_TILE_COLUMNS)]], axis=0
        )
        end = np.flatnonzero(is_tile_start)[-1] if new_arrays else len(is_tile_start)
        if end:
            yield buffer[:, :end], is_tile_start[:end]
        buffer = buffer[:, end:]
