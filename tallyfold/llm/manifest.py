"""Versioned Merkle manifest of a corpus, with a single root and an inclusion proof per row.

Each source has a tree over its rows, and a top-level tree combines the sources' subroots. All trees
are partitioned into aligned blocks of a few levels, and a task processes one block at a time. The
block roots of one tier are the leaves of the next. Proofs propagate down through the same tiers, so
neither a large source nor the list of sources is ever collected in one place.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.errors import InvalidInput, require_columns
from tallyfold.llm import hash_tree
from tallyfold.llm.columns import quoted
from tallyfold.operators.ranking import add_row_number
from tallyfold.runtime import files
from tallyfold.runtime.lookups import measure
from tallyfold.runtime.workspace import stage

# Tombstone for the leaf of a deleted row. No row hashes to this digest.
EMPTY_LEAF_DIGEST = "0" * 64

_BLOCK_KEYS = ("tree", "block")
_PROOF_TYPE = "array<struct<before string, after string>>"
_PROOF_COLUMNS_SCHEMA = f"subroot string, root string, proof {_PROOF_TYPE}"
_SHAPE_FILE = "shape.json"


@dataclass(frozen=True)
class TreeShape:
    """Tree layout: the ``fields`` hashed into each leaf and the maximum children per node.

    A block spans ``block_levels`` levels. This only partitions the work and never affects digests.
    """

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    fan_out: int = 16
    block_levels: int = 2

    def __post_init__(self) -> None:
        if self.fan_out < 2 or self.block_levels < 1 or not self.fields:
            raise InvalidInput(
                "a tree needs fields, two children to a node and a level to a block"
            )

    def block_of(self, position: str) -> str:
        """Return a SQL expression for the index of the block containing zero-based ``position``."""
        return f"({position}) div {self.fan_out**self.block_levels}"


@dataclass(frozen=True)
class Manifest:
    """The digests and proofs needed to verify a corpus's contents later.

    Attributes:
        leaves: Each row's ``doc_id`` and ``leaf`` digest, with its source as ``tree``, its
            ``position`` in that tree and its ``block``.
        blocks: Each leaf block's ``proof``, source ``subroot`` and corpus ``root``.
    """

    shape: TreeShape
    leaves: DataFrame
    blocks: DataFrame

    def root(self) -> str | None:
        """Return the root digest of the corpus, or None if it is empty."""
        block = self.blocks.select("root").first()
        return block and block.root

    def write(self, path: str) -> None:
        """Write the manifest to a new directory. It is unreadable until the write completes."""
        self.leaves.write.parquet(f"{path}/leaves")
        self.blocks.write.parquet(f"{path}/blocks")
        shape = json.dumps(asdict(self.shape))
        files.write_text(self.leaves.sparkSession, f"{path}/{_SHAPE_FILE}", shape)

    @staticmethod
    def read(spark: SparkSession, path: str) -> Manifest:
        """Load a manifest from ``path``."""
        shape = TreeShape(**json.loads(files.read_text(spark, f"{path}/{_SHAPE_FILE}")))
        return Manifest(
            shape, *map(spark.read.parquet, [f"{path}/leaves", f"{path}/blocks"])
        )


def leaf_digest(fields: Sequence[str]) -> Column:
    """Hash a row's fields with SHA-256, encoding each as ``<bytes>:<value>``, or ``-`` if null."""
    parts = []
    for value in (quoted(name).cast("string") for name in fields):
        length_prefix = F.concat(F.octet_length(value).cast("string"), F.lit(":"))
        parts += [F.coalesce(length_prefix, F.lit("-")), value]
    return F.sha2(F.concat_ws("", *parts), 256)


def root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and its proof, which is sufficient to verify one row."""
    return F.aggregate(
        proof,
        leaf,
        lambda acc, level: F.sha2(F.concat(level.before, acc, level.after), 256),
    )


def build_manifest(docs: DataFrame, shape: TreeShape = TreeShape()) -> Manifest:
    """Hash every row of ``docs`` and build the Merkle trees. Only digests are shuffled.

    Leaves are sorted by ``doc_id`` within a source, and subroots by source. While a level has
    multiple nodes, each group of ``fan_out`` gets a parent, including a trailing group of one. A
    single leaf is its own subroot, and a single subroot is the root.

    A null source gets its own tree, and nulls sort first. Duplicate ids are ordered by leaf digest,
    and each duplicate row gets its own leaf. Null and empty text hash differently, and long text is
    hashed in full. Columns outside the configured fields are not hashed, regardless of name. An
    empty table has no root.
    """
    require_columns(docs, ["doc_id", "source", *shape.fields], "the documents")
    hashed = stage(
        docs.select(
            F.col("source").cast("string").alias("tree"),
            "doc_id",
            leaf_digest(shape.fields).alias("leaf"),
        )
    )
    leaves = stage(
        _assign_positions(
            add_row_number(hashed, ["tree"], ["doc_id", "leaf"], "number"), shape
        )
    )
    *lower_tiers, subroots = _build_tiers(leaves, shape)
    numbered = add_row_number(
        subroots.select("child", "leaf"), [], ["child.tree"], "number"
    )
    sources = stage(
        _assign_positions(
            numbered.withColumn("tree", F.lit(None).cast("string")), shape
        )
    )
    *upper_tiers, root_tier = _build_tiers(sources, shape)

    block_proofs = root_tier.selectExpr(
        "child.*",
        "string(NULL) AS subroot",
        "leaf AS root",
        f"CAST(array() AS {_PROOF_TYPE}) AS proof",
    )
    for tier in reversed([*lower_tiers, sources, *upper_tiers]):
        node_proofs = _apply_per_block(
            tier,
            block_proofs,
            partial(_compute_proofs, shape=shape),
            _PROOF_COLUMNS_SCHEMA,
        )
        subroot_col = "leaf" if tier is sources else "subroot"
        block_proofs = node_proofs.selectExpr(
            "child.*", f"{subroot_col} AS subroot", "root", "proof"
        )
    return Manifest(shape, leaves, stage(block_proofs))


def diff_manifest(manifest: Manifest, corpus_copy: DataFrame) -> DataFrame:
    """Return ``doc_id``, the expected ``leaf`` and the ``found`` digest for each mismatched row.

    ``leaf`` is null for added rows, and ``found`` is null for deleted rows. A row present on both
    sides always matches, regardless of duplicate counts. If several new rows share the id of a
    missing row, the smallest digest is its replacement and the others count as added.
    """
    require_columns(corpus_copy, ["doc_id", *manifest.shape.fields], "the copy")
    actual_leaves = corpus_copy.select(
        "doc_id", leaf_digest(manifest.shape.fields).alias("leaf")
    )
    unmatched = stage(
        manifest.leaves.selectExpr("doc_id", "leaf", "true AS listed")
        .unionByName(actual_leaves.withColumn("listed", F.lit(False)))
        .groupBy("doc_id", "leaf")
        .agg(F.bool_or("listed").alias("listed"), F.bool_and("listed").alias("lost"))
        .filter("lost OR NOT listed")
        .selectExpr("struct(doc_id) AS id", "leaf", "lost")
    )
    replacements = unmatched.groupBy("id").agg(
        F.expr("min(leaf) FILTER (WHERE NOT lost) AS found"),
        F.bool_or("lost").alias("replaces"),
    )
    return (
        measure(replacements)
        .join_to(unmatched, ["id"], "inner", spread_by=["leaf"])
        .filter("lost OR NOT (replaces AND leaf = found)")
        .selectExpr(
            "id.doc_id",
            "IF(lost, leaf, NULL) AS leaf",
            "IF(lost, found, leaf) AS found",
        )
    )


def audit_copy(manifest: Manifest, corpus_copy: DataFrame) -> DataFrame:
    """Verify a copy of the corpus against its manifest, returning one row per leaf.

    Adds ``subroot``, ``root`` and ``proof`` to the leaf columns. Each modified or deleted row
    produces a tree version with only that change: ``copied`` lists the version's new nodes from
    leaf to root, and all other nodes, including the proof, are shared with the original.
    ``version_root`` is computed from the actual row, and ``verified`` is true if it equals the root.

    Rows are matched as in :func:`diff_manifest`, which also reports added rows. Edge cases are
    handled as in :func:`build_manifest`.
    """
    changed = (
        diff_manifest(manifest, corpus_copy)
        .filter("leaf IS NOT NULL")
        .fillna(EMPTY_LEAF_DIGEST, ["found"])
    )
    change_lookup = measure(
        changed.select(F.struct("doc_id", "leaf").alias("row"), "found")
    )
    keyed = manifest.leaves.withColumn("row", F.struct("doc_id", "leaf"))
    joined = change_lookup.join_to(keyed, ["row"], "left", spread_by=["position"]).drop(
        "row"
    )
    added_schema = f"{_PROOF_COLUMNS_SCHEMA}, copied array<string>, version_root string"
    audited = _apply_per_block(
        joined,
        manifest.blocks,
        partial(_compute_version_roots, shape=manifest.shape),
        added_schema,
    )
    return audited.withColumn("verified", F.col("version_root") == F.col("root"))


def amend_manifest(manifest: Manifest, changes: DataFrame) -> Manifest:
    """Apply all ``changes`` in one batch and return the new manifest version.

    ``changes`` holds the accepted rows from :func:`diff_manifest`, e.g. after a redaction. Only the
    affected blocks are rebuilt, and only their ancestors are rehashed. The input stays valid.

    Leaf positions are preserved: a deleted row becomes ``EMPTY_LEAF_DIGEST``, and added or unknown
    rows are ignored. A change applies to every duplicate of its row; if a row has several changes,
    the smallest digest is used. Ids are matched null-safely and extra columns are ignored. If
    nothing changes, the input manifest is returned.
    """
    require_columns(changes, ["doc_id", "leaf", "found"], "the changes")
    row_key = F.struct("doc_id", "leaf").alias("row")
    block_key = F.struct(*_BLOCK_KEYS).alias("key")
    new_digest = F.coalesce(F.min("found"), F.lit(EMPTY_LEAF_DIGEST)).alias("found")
    change_lookup = measure(changes.groupBy(row_key).agg(new_digest))
    joined = change_lookup.join_to(
        manifest.leaves.select("*", row_key, block_key), ["row"], "left", ["position"]
    )
    changed_blocks = measure(joined.filter("found != leaf").select("key").distinct())
    if not changed_blocks.max_rows:
        return manifest
    roots = _amend_blocks(
        changed_blocks.join_to(joined, ["key"], "left_semi"), manifest.shape
    )
    block_proofs = manifest.blocks.select(block_key, "tree", "subroot", "proof")
    copied_nodes = _copy_ancestors(
        stage(
            roots.select(block_key, "old", "new").join(block_proofs, "key").drop("key")
        )
    )
    leaves = joined.withColumn("leaf", F.coalesce("found", "leaf")).select(
        manifest.leaves.columns
    )
    return Manifest(
        manifest.shape, leaves, stage(_update_proofs(manifest.blocks, copied_nodes))
    )


def _amend_blocks(leaves: DataFrame, shape: TreeShape) -> DataFrame:
    """Apply ``found`` digests by path copying and return each block's ``old`` and ``new`` root."""

    def amend_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        old = new = _build_block_tree(block, shape)
        for (path, _), digest in zip(
            hash_tree.leaves(old, (), ()), block["found"].to_pylist()
        ):
            if digest:
                new = hash_tree.copy_path(new, path, digest)[-1]
        key_row = block.select(_BLOCK_KEYS)[:1]
        return key_row.append_column("old", [[old.digest]]).append_column(
            "new", [[new.digest]]
        )

    by_block = leaves.select(*_BLOCK_KEYS, "position", "leaf", "found").groupBy(
        *_BLOCK_KEYS
    )
    return by_block.applyInArrow(
        amend_block, "tree string, block long, old string, new string"
    )


def _copy_ancestors(nodes: DataFrame) -> DataFrame:
    """Return the changed ``nodes`` and a rehashed copy of each ancestor.

    An ancestor's ``children`` column holds its concatenated child digests. Siblings share the same
    proof after the first level, so that suffix is the grouping key. Source trees vary in depth, so
    the deepest nodes are processed first.
    """
    nodes = nodes.withColumn("children", F.lit(None).cast("string"))
    copied_levels, parents = [nodes], nodes.limit(0)
    parent_sql = "struct(concat(proof[0].before, old, proof[0].after) AS children, tree, subroot)"
    overlay_sql = "(digests, edit) -> overlay(digests PLACING edit.new FROM edit.start)"
    for depth in range(nodes.agg(F.max(F.size("proof"))).first()[0], 0, -1):
        parents = stage(
            parents.unionByName(nodes.filter(F.size("proof") == depth))
            .groupBy(F.slice("proof", 2, depth).alias("beyond"))
            .agg(
                F.expr(f"min({parent_sql}) AS family"),
                F.expr(
                    "collect_list(struct(length(proof[0].before) + 1 AS start, new)) AS edits"
                ),
            )
            .withColumn(
                "children", F.expr(f"aggregate(edits, family.children, {overlay_sql})")
            )
            .selectExpr(
                "family.tree",
                "family.subroot",
                "sha2(family.children, 256) AS old",
                "sha2(children, 256) AS new",
                "beyond AS proof",
                "children",
            )
        )
        copied_levels.append(parents)
    return reduce(DataFrame.unionByName, copied_levels)


def _update_proofs(blocks: DataFrame, copied_nodes: DataFrame) -> DataFrame:
    """Update the proofs in ``blocks`` with ``copied_nodes``, leaving other levels unchanged."""

    def path_key(proof: Column | str) -> Column:
        return F.transform(proof, lambda level: F.length(level.before)).alias("route")

    source_key = F.struct("tree").alias("source")
    parents = measure(
        copied_nodes.filter("children IS NOT NULL").select(
            path_key("proof"), "children"
        )
    )
    subroots = measure(copied_nodes.filter("old = subroot").select(source_key, "new"))
    parent_proof = F.expr("slice(proof, height + 2, size(proof))")
    levels = blocks.selectExpr("*", "posexplode_outer(proof) AS (height, level)")
    levels = levels.select(
        *_BLOCK_KEYS, "subroot", "height", "level.*", path_key(parent_proof)
    )
    level_sql = """struct(
        nvl(left(children, length(before)), before) AS before,
        nvl(right(children, length(after)), after) AS after)"""
    collect_sql = f"collect_list(struct(height, {level_sql} AS level)) FILTER (WHERE height IS NOT NULL)"
    block_proofs = (
        parents.join_to(levels, ["route"], "left", spread_by=_BLOCK_KEYS)
        .groupBy(*_BLOCK_KEYS, "subroot")
        .agg(F.expr(f"sort_array({collect_sql}).level AS proof"))
    )
    root = F.lit(copied_nodes.filter("size(proof) = 0").first().new).alias("root")
    return subroots.join_to(
        block_proofs.select("*", source_key), ["source"], "left", ["block"]
    ).select(*_BLOCK_KEYS, F.coalesce("new", "subroot").alias("subroot"), root, "proof")


def _assign_positions(numbered: DataFrame, shape: TreeShape) -> DataFrame:
    """Replace the one-based ``number`` with a zero-based ``position`` and its ``block``."""
    block = shape.block_of("number - 1")
    return numbered.selectExpr(
        "* EXCEPT (number)", "number - 1 AS position", f"{block} AS block"
    )


def _build_tiers(nodes: DataFrame, shape: TreeShape) -> list[DataFrame]:
    """Compute block roots recursively, tier by tier, until each tree has a single root.

    Each root becomes a ``leaf`` in the next tier, with ``child`` identifying its original block.
    """

    def compute_block_root(block: pa.Table) -> pa.Table:
        digest = _build_block_tree(block.sort_by("position"), shape).digest
        return block.select(_BLOCK_KEYS)[:1].append_column("leaf", [[digest]])

    roots = (
        nodes.select(*_BLOCK_KEYS, "position", "leaf")
        .groupBy(*_BLOCK_KEYS)
        .applyInArrow(compute_block_root, "tree string, block long, leaf string")
        .selectExpr(
            "tree", "struct(tree, block) AS child", "leaf", "block + 1 AS number"
        )
    )
    tier = measure(_assign_positions(roots, shape), "position > 0")
    return [tier.rows, *(_build_tiers(tier.rows, shape) if tier.matching else ())]


def _apply_per_block(
    nodes: DataFrame, block_proofs: DataFrame, func: Callable, added_schema: str
) -> DataFrame:
    """Call ``func`` on each block's nodes and proof to append the columns in ``added_schema``."""
    input_schema = ", ".join(f"{name} {dtype}" for name, dtype in nodes.dtypes)
    cogrouped = nodes.groupBy(*_BLOCK_KEYS).cogroup(block_proofs.groupBy(*_BLOCK_KEYS))
    return cogrouped.applyInArrow(
        lambda block, above: func(block.sort_by("position"), above.to_pylist()[0]),
        f"{input_schema}, {added_schema}",
    )


def _build_block_tree(block: pa.Table, shape: TreeShape) -> hash_tree.Node:
    """Build a block's subtree. Only block 0 can be a whole tree and thus have fewer levels."""
    min_levels = shape.block_levels if block["block"][0].as_py() else 0
    return hash_tree.build(block["leaf"].to_pylist(), shape.fan_out, min_levels)


def _open(
    block: pa.Table, above: dict, shape: TreeShape
) -> tuple[hash_tree.Node, tuple, pa.Table]:
    """Rebuild a block's partial tree; return its root, leaf paths and the block with proofs."""
    subtree = _build_block_tree(block, shape)
    proof = [(level["before"], level["after"]) for level in above["proof"]]
    root, block_path = hash_tree.build_tree_from_proof(subtree, proof)
    paths, proofs = zip(*hash_tree.leaves(subtree, block_path, proof))
    for name in ("subroot", "root"):
        block = block.append_column(
            name, pa.array([above[name]] * len(block), pa.string())
        )
    level_type = pa.struct({"before": pa.string(), "after": pa.string()})
    return (
        root,
        paths,
        block.append_column("proof", pa.array(proofs, pa.list_(level_type))),
    )


def _compute_proofs(block: pa.Table, above: dict, shape: TreeShape) -> pa.Table:
    return _open(block, above, shape)[2]


def _compute_version_roots(block: pa.Table, above: dict, shape: TreeShape) -> pa.Table:
    root, paths, result = _open(block, above, shape)
    copied_paths = [
        (
            [node.digest for node in hash_tree.copy_path(root, path, digest)]
            if digest
            else []
        )
        for path, digest in zip(paths, block["found"].to_pylist())
    ]
    roots = [digests[-1] if digests else root.digest for digests in copied_paths]
    result = result.append_column(
        "copied", pa.array(copied_paths, pa.list_(pa.string()))
    )
    return result.append_column("version_root", [roots])
