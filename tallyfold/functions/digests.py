"""Hash digests for change detection without storing or comparing full rows."""

from __future__ import annotations


def row_digest(*exprs: str) -> str:
    """Return SQL for a 64-bit hash of the expressions that is sensitive to null positions."""
    return f"xxhash64({', '.join(f'isnull({expr}), {expr}' for expr in exprs)})"


def group_digest(digest: str) -> str:
    """Return SQL for an order-independent XOR aggregate of row digests. Rows must be distinct."""
    return f"nvl(bit_xor({digest}), 0L)"
