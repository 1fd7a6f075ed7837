"""Tests the manifest against an in-memory reference Merkle tree that is rebuilt for every change."""

from __future__ import annotations

from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tallyfold.errors import InvalidInput
from tallyfold.llm import hash_tree, jobs
from tallyfold.llm.manifest import (
    EMPTY_LEAF_DIGEST,
    Manifest,
    TreeShape,
    amend_manifest,
    audit_copy,
    build_manifest,
    diff_manifest,
    root_from_proof,
)
from tests.llm.support import EDGE_CASE_ROWS, ReferenceManifest, compute_sha256, leaf_of
from tests.support import multiset, collect_rows

CORPUS_SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"


def make_corpus(sizes: dict) -> list[tuple]:
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return [
        (n * 7919 % 100_003, source, "aa", 6, f"Text {n}")
        for n, source in enumerate(sources)
    ]


def lowercase_some_texts(rows: list[tuple]) -> list[tuple]:
    return [(*row[:4], row[4] if row[0] % 5 else row[4].lower()) for row in rows]


def test_copy_path_shares_unchanged_nodes():
    root = hash_tree.build(list("abcdefghi"), 3, 0)
    leaf, parent, new_root = hash_tree.copy_path(root, (1, 2), "x")
    assert new_root == hash_tree.build(list("abcdexghi"), 3, 0)
    assert root == hash_tree.build(list("abcdefghi"), 3, 0)
    assert new_root.children[1] is parent and parent.children[2] is leaf
    assert all(new_root.children[n] is root.children[n] for n in (0, 2))
    assert all(parent.children[n] is root.children[1].children[n] for n in (0, 1))


def test_single_row_root_equals_known_leaf_digest(frame):
    docs_df = frame(CORPUS_SCHEMA, (12, "é", None, 0, ""))
    leaf = sha256("2:122:é-1:00:".encode()).hexdigest()
    assert collect_rows(jobs.manifest_report(docs_df, docs_df)) == multiset(
        (12, leaf, leaf, leaf, sha256().hexdigest(), leaf, True)
    )


def test_report_matches_reference_at_boundary_sizes(frame):
    sizes = {None: 1, "": 2, "B": 16, "a": 17, "é": 256, "￿": 257, "😀": 529}
    rows = make_corpus(sizes | {f"small {n}": 1 for n in range(10)})
    report_df = jobs.manifest_report(
        frame(CORPUS_SCHEMA, *rows).repartition(5),
        frame(CORPUS_SCHEMA, *lowercase_some_texts(rows)),
    )
    assert collect_rows(report_df) == multiset(
        *ReferenceManifest(rows).report(lowercase_some_texts(rows))
    )


def test_multi_tier_roots_match_reference_without_broadcast_joins(frame, as_if_large):
    rows = make_corpus({"hot": 28, "b": 9, "c": 1, "d": 3, "e": 4})
    manifest = build_manifest(
        frame(CORPUS_SCHEMA, *rows), TreeShape(fan_out=3, block_levels=1)
    )
    assert manifest.root() == ReferenceManifest(rows, 3).root
    assert max(collect_rows(manifest.leaves, "tree", "block").values()) == 3
    audit_df = audit_copy(manifest, frame(CORPUS_SCHEMA, *lowercase_some_texts(rows)))
    audit_rows = audit_df.withColumn(
        "folded", root_from_proof(F.col("leaf"), F.col("proof"))
    ).collect()
    audit_rows = {row.doc_id: row for row in audit_rows}
    for n, row in enumerate(lowercase_some_texts(rows)):
        actual = audit_rows[row[0]]
        assert (
            actual.version_root
            == ReferenceManifest([*rows[:n], row, *rows[n + 1 :]], 3).root
        )
        assert actual.folded == actual.root and actual.verified == (row == rows[n])
        assert len(actual.copied) == (0 if actual.verified else len(actual.proof) + 1)


def test_stored_manifest_detects_changed_deleted_and_added_rows(spark, frame, tmp_path):
    unchanged, changed, deleted, same_id_row = (
        (n, "web", None, 1, text) for n, text in zip((1, 2, 3, 1), "abcd")
    )
    build_manifest(
        frame(CORPUS_SCHEMA, unchanged, changed, deleted, same_id_row)
    ).write(f"{tmp_path}/manifest")
    manifest = Manifest.read(spark, f"{tmp_path}/manifest")
    moved = (2, "books", *changed[2:])
    added = (None, *unchanged[1:])
    edited_same_id_row = (*same_id_row[:4], "e")
    copy_df = frame(
        CORPUS_SCHEMA, unchanged, unchanged, moved, added, edited_same_id_row
    )
    assert collect_rows(diff_manifest(manifest, copy_df)) == multiset(
        (1, leaf_of(same_id_row), leaf_of(edited_same_id_row)),
        (2, leaf_of(changed), leaf_of(moved)),
        (3, leaf_of(deleted), None),
        (None, None, leaf_of(added)),
    )
    assert collect_rows(
        audit_copy(manifest, copy_df), "leaf", "found", "verified"
    ) == multiset(
        (leaf_of(unchanged), None, True),
        (leaf_of(same_id_row), leaf_of(edited_same_id_row), False),
        (leaf_of(changed), leaf_of(moved), False),
        (leaf_of(deleted), EMPTY_LEAF_DIGEST, False),
    )


def test_each_edge_case_row_has_a_leaf(odd_docs, no_docs):
    shape = TreeShape(fields=("doc_id", "source", "lang", "text"))
    docs_df = odd_docs.withColumns(
        dict.fromkeys(["leaf", "tree", "block", "root"], F.lit(0))
    )
    audit_rows = (
        audit_copy(build_manifest(docs_df, shape), docs_df)
        .orderBy("tree", "position")
        .collect()
    )
    reference = ReferenceManifest(
        [(n, source, lang, text) for n, text, lang, source in EDGE_CASE_ROWS]
    )
    assert [(row.leaf, row.root, row.verified) for row in audit_rows] == [
        (leaf_of(row), reference.root, True) for row in reference.rows
    ]
    for _, tree_rows in groupby(audit_rows, lambda row: row.tree):
        assert all(row.position == n for n, row in enumerate(tree_rows))
    empty_manifest = build_manifest(no_docs, shape)
    assert (
        empty_manifest.root() is None and audit_copy(empty_manifest, docs_df).isEmpty()
    )
    with pytest.raises(InvalidInput, match="n_chars"):
        build_manifest(no_docs)


def test_amended_manifest_matches_full_rebuild(frame, as_if_large):
    rows = make_corpus({"hot": 28, None: 9, "c": 1, "d": 3, "e": 4})
    updated_rows = [
        (*row[:4], "New") if row[1] == "c" else row
        for row in lowercase_some_texts(rows)
    ]
    original = build_manifest(
        frame(CORPUS_SCHEMA, *rows), TreeShape(fan_out=3, block_levels=1)
    )
    amended = amend_manifest(
        original, diff_manifest(original, frame(CORPUS_SCHEMA, *updated_rows))
    )
    siblings_hash_expr = "sha2(concat_ws('', transform(proof, level -> level.before || level.after)), 256)"
    report_df = audit_copy(amended, frame(CORPUS_SCHEMA, *rows)).selectExpr(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        siblings_hash_expr,
        "version_root",
        "verified",
    )
    assert collect_rows(report_df) == multiset(
        *ReferenceManifest(updated_rows, 3).report(rows)
    )
    assert original.root() == ReferenceManifest(rows, 3).root != amended.root()


def test_successive_amendments_handle_edge_case_changes(spark, frame, tmp_path):
    null_row = (None, None, None, None, None)
    duplicate_row = (1, None, "aa", 0, "")
    old_leaf = leaf_of(null_row)
    schema = "doc_id bigint, leaf string, found string, row int"
    manifest_v1 = build_manifest(
        frame(CORPUS_SCHEMA, null_row, duplicate_row, duplicate_row)
    )
    assert amend_manifest(manifest_v1, frame(schema)) is manifest_v1
    assert (
        amend_manifest(
            manifest_v1, frame(schema, (2, None, old_leaf), (2, old_leaf, None))
        )
        is manifest_v1
    )
    conflicting_updates = [(None, old_leaf, digit * 64) for digit in "baa"]
    amend_manifest(manifest_v1, frame(schema, *conflicting_updates)).write(
        f"{tmp_path}/second"
    )
    manifest_v2 = Manifest.read(spark, f"{tmp_path}/second")
    manifest_v3 = amend_manifest(
        manifest_v2, frame(schema, (1, leaf_of(duplicate_row), None))
    )
    assert manifest_v2.root() == compute_sha256("a" * 64, leaf_of(duplicate_row) * 2)
    assert (
        manifest_v3.root()
        == manifest_v3.blocks.first().subroot
        == compute_sha256("a" * 64, EMPTY_LEAF_DIGEST * 2)
    )
