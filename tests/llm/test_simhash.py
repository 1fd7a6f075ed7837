"""Check SimHash grouping against reference fingerprints and brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from xxhash import xxh64

from tallyfold.llm import hamming, jobs, simhash
from tallyfold.llm.simhash import (
    SimHash,
    drop_near_duplicates,
    group_near_duplicates,
    cluster_fingerprints,
)
from tests.llm.support import DOCS_SCHEMA, EDGE_CASE_ROWS, generate_text, table
from tests.support import multiset, collect_rows


def plain_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[n : n + 4]) for n in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes: list[int], edges) -> dict[int, int]:
    labels, edges = {node: node for node in nodes}, list(edges)
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def find_pairs_within_distance(
    fingerprints: list[int], distance: int = 4
) -> list[tuple[int, int]]:
    pairs = ((a, b) for n, a in enumerate(fingerprints) for b in fingerprints[:n])
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= distance]


def generate_fingerprint_cluster(
    rng: random.Random, size: int, bits: range, max_flips: int
) -> set[int]:
    """Generate fingerprints by flipping up to ``max_flips`` of the ``bits`` in an earlier one."""
    fingerprints = [rng.getrandbits(64)]
    for _ in range(size):
        flipped_bits = rng.sample(bits, rng.randint(1, max_flips))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << n for n in flipped_bits)
        )
    return set(fingerprints)


@settings(deadline=None)
@given(st.integers(), st.integers(0, 7), st.sampled_from([2, 30, 1024]))
def test_spanning_forest_matches_brute_force_components(
    seed, distance, large_bucket_threshold
):
    rng = random.Random(seed)
    cluster_specs = [
        (rng.randint(0, 150), range(rng.choice([9, 30, 64])), 9) for _ in range(3)
    ]
    buckets = [
        sorted(generate_fingerprint_cluster(rng, *spec)) for spec in cluster_specs
    ]
    buckets.append(
        [
            value
            for _ in range(150)
            for value in generate_fingerprint_cluster(rng, 2, range(64), 6)
        ]
    )
    values = sum(buckets, [])
    sizes = np.array(list(map(len, buckets)))
    with patch.object(hamming, "LARGE_BUCKET", large_bucket_threshold):
        edges = hamming.find_spanning_edges(
            np.array(values, np.uint64), sizes, distance
        )
    expected = [
        edge
        for bucket in buckets
        for edge in find_pairs_within_distance(bucket, distance)
    ]
    assert find_connected_components(
        values, edges.tolist()
    ) == find_connected_components(values, expected)


@pytest.mark.parametrize("free_bits", [14, 43], ids=["near copies", "strangers"])
def test_large_bucket_avoids_all_pairs_comparison(free_bits):
    values = np.unique(
        np.random.default_rng(0).integers(0, 1 << free_bits, 30_000, np.uint64)
    )
    with patch.object(np, "bitwise_count", wraps=np.bitwise_count) as popcount_spy:
        hamming.find_spanning_edges(values, np.array([len(values)]), 4)
    assert (
        sum(len(call.args[0]) for call in popcount_spy.call_args_list)
        < len(values) ** 2 / 100
    )


def test_job_matches_brute_force_on_sample_corpus(spark, corpus):
    docs = table(corpus, "documents").sort_values("doc_id", ascending=False)
    fingerprints = dict(zip(docs.doc_id, map(plain_fingerprint, docs.text)))
    values = list(set(fingerprints.values()))
    components = find_connected_components(values, find_pairs_within_distance(values))
    min_doc_ids = {components[value]: doc_id for doc_id, value in fingerprints.items()}
    assert len(min_doc_ids) < len(values) < len(fingerprints)
    assert collect_rows(jobs.simhash_groups(spark, corpus)) == multiset(
        *[
            (doc_id, f"{value:016x}", min_doc_ids[components[value]])
            for doc_id, value in fingerprints.items()
        ]
    )


@pytest.mark.parametrize("distance, block_size", [(4, 1 << 16), (4, 40), (1, 40)])
def test_clustering_matches_brute_force_with_skewed_signatures(
    frame, as_if_large, settings, distance, block_size
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rng = random.Random(1)
    values = (
        generate_fingerprint_cluster(rng, 200, range(30, 64), 6)
        | generate_fingerprint_cluster(rng, 200, range(64), 6)
        | {0, 2**64 - 1}
    )
    values = np.array(list(values), np.uint64).view(np.int64).tolist()
    nodes = frame("node bigint", *zip(values))
    result = cluster_fingerprints(
        nodes, SimHash(distance=distance, block_size=block_size)
    )
    expected = find_connected_components(
        values, find_pairs_within_distance(values, distance)
    )
    assert collect_rows(result) == multiset(
        *[pair for pair in expected.items() if pair[0] != pair[1]]
    )


def test_dense_cluster_is_split_without_cross_block_comparisons(spark, monkeypatch):
    tile_counts, original_search = [], simhash._search

    def search_spy(postings, config):
        tile_counts.append(
            postings.groupBy("wildcard", "variant", "tile").count().collect()
        )
        return original_search(postings, config)

    monkeypatch.setattr(simhash, "_search", search_spy)
    result = cluster_fingerprints(
        spark.range(1024).toDF("node"), SimHash(block_size=100)
    )
    assert collect_rows(result, "component") == {(0,): 1023}
    assert max(tile["count"] for tile in tile_counts[0]) <= 200 and not tile_counts[1]


def test_single_shingle_fingerprint_equals_its_hash_and_tied_bits_are_zero(frame):
    docs = frame(DOCS_SCHEMA, (1, " A\x0bÉ b "), (2, "a b c d e"))
    single_hash, first_hash, second_hash = (
        F.xxhash64(F.lit(x)) for x in ("a É b", "a b c d", "b c d e")
    )
    expected = F.when(F.col("doc_id") == 1, single_hash).otherwise(
        first_hash.bitwiseAND(second_hash)
    )
    assert docs.filter(simhash.fingerprint(F.col("text")) == expected).count() == 2


def test_groups_edge_case_rows(frame, odd_docs, no_docs):
    expected_ids = [1, 1, 1, 4, 5, 5, 6, 6, None, 1, 9]
    grouped = group_near_duplicates(
        odd_docs.withColumns({"node": F.lit(1), "first": F.lit(1)})
    )
    assert collect_rows(
        grouped.select("doc_id", simhash.as_hex("fingerprint"), "component_id")
    ) == multiset(
        *[
            (row[0], f"{plain_fingerprint(row[1]):016x}", n)
            for row, n in zip(EDGE_CASE_ROWS, expected_ids)
        ]
    )
    assert group_near_duplicates(no_docs).isEmpty()


def test_deduplication_keeps_one_row_per_group(frame):
    text = generate_text(1, 3000)
    other_text = generate_text(2, 50)
    rows = [
        (3, text),
        (2, text + " more"),
        (None, text.upper()),
        (7, other_text),
        (7, other_text),
    ]
    deduplicated = drop_near_duplicates(frame(DOCS_SCHEMA, *rows))
    assert collect_rows(deduplicated, "doc_id", "text") == multiset(
        (2, text + " more"), (7, other_text)
    )
