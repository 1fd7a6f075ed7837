"""A prefix tree over ordered sets for set similarity search."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from tallyfold.llm.batches import distinct

# Long edges are split into segments that double from this length, so probes can be pruned early.
_FIRST_STEP = 64

# Memory budget for the token-by-probe membership matrix.
_TABLE_BYTES = 1 << 24


@dataclass(frozen=True)
class OrderedSets:
    """Sets stored as ascending ``tokens``. ``sizes`` also counts elements unique to each set."""

    tokens: Sequence[np.ndarray]
    sizes: np.ndarray

    def __getitem__(self, indices: np.ndarray) -> OrderedSets:
        return OrderedSets([self.tokens[i] for i in indices], self.sizes[indices])


@dataclass(frozen=True)
class Node:
    """A tree node and the tokens on its incoming edge.

    ``ending`` holds the indices of the sets that end at this node. Across all sets in the subtree,
    ``least_size`` is the minimum size and ``longest_rest`` the maximum number of remaining tokens.
    """

    tokens: np.ndarray
    ending: np.ndarray
    ending_sizes: np.ndarray
    least_size: int
    longest_rest: int
    children: list[Node]


def build_tree(sets: OrderedSets) -> list[Node]:
    """Build a path-compressed prefix tree and return the children of its root."""
    sort_keys = [tokens.astype(">u8").tobytes() for tokens in sets.tokens]
    order = np.array(sorted(range(len(sort_keys)), key=sort_keys.__getitem__), np.int64)
    sets = sets[order]
    lengths = np.array([len(tokens) for tokens in sets.tokens])
    prefix_lengths = np.array(
        [_common_prefix_length(*pair) for pair in zip(sets.tokens, sets.tokens[1:])]
    )
    root_children: list[Node] = []
    stack = [(0, len(order), 0, root_children)] if len(order) else []
    while stack:
        start, stop, depth, siblings = stack.pop()
        branch_depth = (
            prefix_lengths[start : stop - 1].min()
            if stop - start > 1
            else lengths[start]
        )
        end_depth = min(branch_depth, 2 * depth + _FIRST_STEP)
        child_start = start + np.count_nonzero(lengths[start:stop] == end_depth)
        node = Node(
            tokens=sets.tokens[start][depth:end_depth],
            ending=order[start:child_start],
            ending_sizes=sets.sizes[start:child_start],
            least_size=int(sets.sizes[start:stop].min()),
            longest_rest=int(lengths[start:stop].max() - end_depth),
            children=[],
        )
        siblings.append(node)
        if child_start < stop:
            splits = (
                child_start
                + 1
                + np.flatnonzero(prefix_lengths[child_start : stop - 1] == end_depth)
            )
            bounds = [child_start, *splits, stop]
            stack += [
                (lo, hi, end_depth, node.children) for lo, hi in zip(bounds, bounds[1:])
            ]
    return root_children


def find_similar_sets(
    indexed: OrderedSets,
    probes: OrderedSets,
    threshold: Fraction,
    entry_tokens: np.ndarray,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(set index, probe indices)`` for pairs that meet the Jaccard ``threshold``.

    A pair is reported only if its first common token is in ``entry_tokens``, so searches with
    disjoint entry tokens never produce duplicate pairs.
    """
    vocabulary = distinct(np.concatenate([*indexed.tokens, *probes.tokens]))

    def encode_tokens(sets: OrderedSets) -> OrderedSets:
        return OrderedSets(
            [np.searchsorted(vocabulary, tokens) for tokens in sets.tokens], sets.sizes
        )

    tree = build_tree(encode_tokens(indexed))
    probes = encode_tokens(probes)
    is_entry = np.zeros(len(vocabulary), bool)
    is_entry[np.searchsorted(vocabulary, entry_tokens)] = True
    batch_size = max(1, _TABLE_BYTES // len(vocabulary))
    for start in range(0, len(probes.sizes), batch_size):
        batch_ids = np.arange(start, min(start + batch_size, len(probes.sizes)))
        for set_id, matched_ids in _traverse(
            tree, probes[batch_ids], threshold, is_entry
        ):
            yield set_id, batch_ids[matched_ids]


def _traverse(
    tree: list[Node], probes: OrderedSets, threshold: Fraction, is_entry: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Traverse the tree with all probes at once, reusing each prefix's overlap for its subtree."""
    probe_ids = np.arange(len(probes.sizes))
    lengths = np.array([len(tokens) for tokens in probes.tokens])
    token_probe_ids = np.repeat(probe_ids, lengths)
    token_ids = np.concatenate(probes.tokens)
    membership = np.zeros((len(is_entry), len(probe_ids)), bool)
    membership[token_ids, token_probe_ids] = True
    postings = token_probe_ids * len(is_entry) + token_ids
    ends = np.cumsum(lengths)

    def meets_threshold(overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        return threshold.denominator * overlap >= threshold.numerator * (
            size_sum - overlap
        )

    stack = [(node, probe_ids, np.zeros_like(probe_ids)) for node in tree]
    while stack:
        node, active_ids, overlap = stack.pop()
        if len(node.tokens):
            matches = membership[node.tokens][:, active_ids]
            edge_overlap = matches.sum(axis=0)
            is_eligible = (overlap > 0) | (edge_overlap == 0)
            newly_matched = np.flatnonzero(~is_eligible)
            is_eligible[newly_matched] = is_entry[
                node.tokens[matches[:, newly_matched].argmax(axis=0)]
            ]
            overlap = overlap + edge_overlap
            suffix_starts = np.searchsorted(
                postings, active_ids * len(is_entry) + node.tokens[-1], "right"
            )
            max_overlap = overlap + np.minimum(
                ends[active_ids] - suffix_starts, node.longest_rest
            )
            is_candidate = is_eligible & meets_threshold(
                max_overlap, probes.sizes[active_ids] + node.least_size
            )
            active_ids, overlap = active_ids[is_candidate], overlap[is_candidate]
        if not len(active_ids):
            continue
        for set_id, size in zip(node.ending, node.ending_sizes):
            matched_ids = active_ids[
                meets_threshold(overlap, probes.sizes[active_ids] + size)
            ]
            if len(matched_ids):
                yield set_id, matched_ids
        stack += [(child, active_ids, overlap) for child in node.children]


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:length] != right[:length])
    return mismatches[0] if len(mismatches) else length
