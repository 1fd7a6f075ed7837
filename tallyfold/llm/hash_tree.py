"""A persistent Merkle tree: updating a leaf copies its ancestors and shares every other node."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256
from itertools import batched
from typing import NamedTuple

# A Merkle proof: the concatenated left and right sibling digests at each level, bottom-up.
Proof = Sequence[tuple[str, str]]


class Node(NamedTuple):
    """An immutable node. One without children is a leaf or a placeholder for omitted subtrees."""

    digest: str
    children: tuple[Node, ...] = ()


def parent_of(children: Sequence[Node]) -> Node:
    """Create a parent node by hashing the concatenated digests of ``children``."""
    digests = "".join([child.digest for child in children])
    return Node(sha256(digests.encode()).hexdigest(), tuple(children))


def build(digests: Sequence[str], fan_out: int, min_levels: int) -> Node:
    """Build a tree bottom-up with at least ``min_levels`` above the leaves, and return its root."""
    nodes = list(map(Node, digests))
    while len(nodes) > 1 or min_levels > 0:
        nodes = list(map(parent_of, batched(nodes, fan_out)))
        min_levels -= 1
    return nodes[0]


def build_tree_from_proof(node: Node, proof: Proof) -> tuple[Node, tuple[int, ...]]:
    """Return the root and the path down to ``node``, with placeholders for the rest of the tree."""
    for left, right in proof:
        node = parent_of([Node(left), node, Node(right)])
    return node, (1,) * len(proof)


def leaves(
    node: Node, path: tuple[int, ...], proof: Proof
) -> Iterator[tuple[tuple, Proof]]:
    """Yield the path and proof of each leaf under ``node``, given the node's own path and proof."""
    if not node.children:
        yield path, proof
    digests = [child.digest for child in node.children]
    for index, child in enumerate(node.children):
        siblings = "".join(digests[:index]), "".join(digests[index + 1 :])
        yield from leaves(child, (*path, index), (siblings, *proof))


def copy_path(root: Node, path: Sequence[int], digest: str) -> list[Node]:
    """Set the leaf at ``path`` to ``digest`` by path copying. Return the new nodes, root last."""
    if not path:
        return [Node(digest)]
    index, children = path[0], root.children
    new_nodes = copy_path(children[index], path[1:], digest)
    return [
        *new_nodes,
        parent_of([*children[:index], new_nodes[-1], *children[index + 1 :]]),
    ]
