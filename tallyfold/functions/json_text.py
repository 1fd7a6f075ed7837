"""Helpers for parsing large JSON strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_object_list(json_expr: str) -> str:
    """Return SQL that parses JSON as an array of objects, wrapping a single object in an array.

    Each object becomes a map, with nested values left as JSON strings. Non-object elements become
    null and keep their position. Only arrays containing such elements are parsed twice.
    """
    json_array = (
        f"IF(startswith({json_expr}, '{{'), concat('[', {json_expr}, ']'), {json_expr})"
    )
    per_element_fallback = f"""transform(
        from_json({json_array}, 'array<string>'), listed -> from_json(listed, 'map<string, string>'))"""
    return f"coalesce(from_json({json_array}, 'array<map<string, string>>'), {per_element_fallback})"


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so downstream filters do not re-evaluate it."""
    return F.explode_outer(F.array(expr))
