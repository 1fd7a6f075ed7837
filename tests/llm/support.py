"""Synthetic documents, plus non-Spark readers and reference implementations for corpus tests."""

from __future__ import annotations

import random
from hashlib import sha256
from itertools import groupby
from pathlib import Path

import duckdb
import pandas as pd

from tallyfold.plans.statements import load_statements

DOCS_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Names that the operators use for their own intermediate columns, and two that need quoting.
CONFLICTING_COLUMN_NAMES = """key KEY_ found piece sums rank place number size count label draw words hash salt host
    paths fixtures content repeat origin a.b back`tick""".split()


def generate_text(seed: int, num_words: int, letters: str = "abcdefghijklmnop") -> str:
    """Generate random words, deterministically for the same arguments."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(num_words)
    )


LONG_TEXT = generate_text(-1, 60_000)

# Nulls in every column, empty and very long texts, a duplicate row and a duplicate id.
EDGE_CASE_ROWS = (
    (1, None, "aa", "web"),
    (2, "", None, "web"),
    (3, " \n\t ", "aa", None),
    (4, LONG_TEXT, "aa", "books"),
    (5, generate_text(5, 40), "bb", "web"),
    (5, generate_text(5, 40), "bb", "web"),
    (6, generate_text(6, 40), "aa", None),
    (6, generate_text(7, 40), "bb", "web"),
    (None, generate_text(8, 40), "aa", "books"),
    (None, None, None, None),
    (9, "Ünïcödé 😀 文字 \x00 İ", "bb", ""),
)


def table(data_dir: str, name: str) -> pd.DataFrame:
    """Read a table from a data folder into a pandas DataFrame."""
    return pd.read_parquet(Path(data_dir, f"{name}.parquet"))


def run_reference_sql(name: str, data_dir: str) -> list[tuple]:
    """Run a job's reference SQL in DuckDB and return the rows."""
    connection = duckdb.connect()
    for view in ("documents", "benchmark"):
        connection.execute(f"CREATE VIEW {view} AS FROM '{data_dir}/{view}.parquet'")
    return connection.execute(load_statements()[name]).fetchall()


def compute_sha256(*parts: str) -> str:
    """Return the SHA-256 hex digest of the concatenated parts."""
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    """Return a row's leaf hash in the manifest's Merkle tree."""
    return compute_sha256(
        *("-" if x is None else f"{len(str(x).encode())}:{x}" for x in row)
    )


class ReferenceManifest:
    """An in-memory Merkle tree manifest. The first two fields of each row are its id and source."""

    def __init__(self, rows: list[tuple], fan_out: int = 16):
        def sort_key(row: tuple) -> tuple:
            return (
                row[1] is not None,
                row[1] or "",
                row[0] is not None,
                row[0] or 0,
                leaf_of(row),
            )

        self.rows = sorted(rows, key=sort_key)
        self.fan_out = fan_out
        rows_by_source = groupby(self.rows, lambda row: row[1])
        self.trees = [
            self._levels(list(map(leaf_of, group))) for _, group in rows_by_source
        ]
        self.top = self._levels([levels[-1][0] for levels in self.trees])
        (self.root,) = self.top[-1]

    def report(self, copied_rows: list[tuple]) -> list[tuple]:
        """Return the manifest verification report for a copy with the same unique ids."""
        leaves_by_id = {row[0]: leaf_of(row) for row in copied_rows}
        ids = (row[0] for row in self.rows)
        report = []
        for source_idx, levels in enumerate(self.trees):
            for (leaf_idx, leaf), doc_id in zip(enumerate(levels[0]), ids):
                node, siblings = leaves_by_id[doc_id], []
                for left, right in [
                    *self._path(levels, leaf_idx),
                    *self._path(self.top, source_idx),
                ]:
                    node = compute_sha256(*left, node, *right)
                    siblings = siblings + left + right
                proof_fields = leaf, levels[-1][0], self.root, compute_sha256(*siblings)
                report.append((doc_id, *proof_fields, node, node == self.root))
        return report

    def _levels(self, nodes: list[str]) -> list[list[str]]:
        starts = range(0, len(nodes), self.fan_out)
        parents = [compute_sha256(*nodes[i : i + self.fan_out]) for i in starts]
        return [nodes, *(self._levels(parents) if len(nodes) > 1 else ())]

    def _path(self, levels: list[list[str]], index: int):
        for nodes in levels[:-1]:
            start = index - index % self.fan_out
            yield nodes[start:index], nodes[index + 1 : start + self.fan_out]
            index //= self.fan_out
