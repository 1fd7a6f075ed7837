"""Append-only writers. New versions supersede old ones; nothing is overwritten or deleted."""
