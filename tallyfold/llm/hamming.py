"""Deletion-variant signatures of 64-bit fingerprints, and near-duplicate search in their buckets.

If two fingerprints within Hamming distance ``d`` are split into ``d // 2 + 1`` segments, some
segment differs by at most one bit. They therefore match on that segment with one bit masked out.
"""

from __future__ import annotations

import numpy as np

from tallyfold.llm.batches import positions_within_groups, run_starts

ALL_BITS = (1 << 64) - 1

# Up to this size, comparing a bucket's members directly is cheaper than re-indexing them.
LARGE_BUCKET = 1024


def split_bit_segments(distance: int, bit_mask: int = ALL_BITS) -> list[list[int]]:
    """Split ``bit_mask`` into segments of nearly equal length, each a list of single-bit masks."""
    bits = [1 << n for n in range(64) if bit_mask >> n & 1]
    num_segments = distance // 2 + 1
    bounds = [len(bits) * n // num_segments for n in range(num_segments + 1)]
    return [bits[start:stop] for start, stop in zip(bounds, bounds[1:])]


def run_lengths(is_run_start: np.ndarray) -> np.ndarray:
    """Return the length of each run, given a boolean mask of run starts."""
    return np.diff(np.flatnonzero(is_run_start), append=len(is_run_start))


def find_spanning_edges(
    values: np.ndarray, sizes: np.ndarray, distance: int
) -> np.ndarray:
    """Return edges that give the same connected components as all matching pairs within buckets.

    ``values`` holds concatenated buckets of distinct fingerprints, with the given ``sizes``. A
    large bucket is re-indexed on the bits in which its members differ, if that saves comparisons.
    """
    edges, is_direct = [], sizes > 1
    starts = np.cumsum(sizes) - sizes
    for bucket in np.flatnonzero(sizes > LARGE_BUCKET):
        if sub_buckets := _split_bucket(
            values[starts[bucket] :][: sizes[bucket]], distance
        ):
            edges.append(find_spanning_edges(*sub_buckets, distance))
            is_direct[bucket] = False
    edges.append(
        _flood_fill_components(
            values[np.repeat(is_direct, sizes)], sizes[is_direct], distance
        )
    )
    return np.concatenate(edges)


def _split_bucket(
    values: np.ndarray, distance: int
) -> tuple[np.ndarray, np.ndarray] | None:
    """Split a bucket into sub-buckets, or return None if over a quarter of its pairs remain."""
    segments = split_bit_segments(
        distance, int(np.bitwise_or.reduce(values ^ values[0]))
    )
    members = []
    sizes = []
    pair_budget = len(values) ** 2 // 4
    for mask in (sum(segment) - bit for segment in segments for bit in segment or [0]):
        signatures = values & np.uint64(mask)
        order = np.argsort(signatures)
        counts = run_lengths(run_starts(signatures[order]))
        if (pair_budget := pair_budget - int(counts @ counts)) < 0:
            return None
        members.append(values[order[np.repeat(counts > 1, counts)]])
        sizes.append(counts[counts > 1])
    return np.concatenate(members), np.concatenate(sizes)


def _flood_fill_components(
    values: np.ndarray, sizes: np.ndarray, distance: int
) -> np.ndarray:
    """Return an edge from each matched fingerprint to its component's root within the bucket.

    The traversal is vectorised across buckets. Each step pops one visited member per bucket and
    compares it with the unvisited ones; a bucket with an empty stack starts a new component.
    Connected members are never compared, so a dense near-duplicate cluster takes near-linear time.
    """
    edges = [np.empty((0, 2), values.dtype)]
    stack, base = np.empty_like(values), np.cumsum(sizes) - sizes
    top, roots = base.copy(), values[base]
    while len(sizes):
        starts = np.cumsum(sizes) - sizes
        is_new_component = top == base
        top -= ~is_new_component
        roots = np.where(is_new_component, values[starts], roots)
        pivots = np.where(is_new_component, roots, stack[top])
        is_match = np.bitwise_count(values ^ np.repeat(pivots, sizes)) <= distance
        is_match[starts[is_new_component]] = False
        matches = np.flatnonzero(is_match)
        buckets = np.searchsorted(starts, matches, "right") - 1
        counts = np.bincount(buckets, minlength=len(sizes))
        edges.append(np.stack([values[matches], roots[buckets]], axis=1))
        stack[top[buckets] + positions_within_groups(counts)] = values[matches]
        is_match[starts[is_new_component]] = True
        values, sizes, top = (
            values[~is_match],
            sizes - counts - is_new_component,
            top + counts,
        )
        sizes, top, base, roots = (
            array[sizes > 0] for array in (sizes, top, base, roots)
        )
    return np.concatenate(edges)
