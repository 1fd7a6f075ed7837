"""DuckDB reference queries, stored next to the jobs, that independently define expected results.

A query can reference another as a table by naming it in a ``-- uses:`` line.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from pathlib import Path

_PACKAGE = Path(__file__).resolve().parents[1]
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_statements(*extra_dirs: Path) -> dict[str, str]:
    """Load all queries, keyed by file stem, with their dependencies inlined as CTEs."""
    paths = [
        path
        for directory in (_PACKAGE, *extra_dirs)
        for path in directory.rglob("*.sql")
    ]
    sql_by_name = {
        path.stem: path.read_text(encoding="utf-8") for path in sorted(paths)
    }
    direct_deps = {
        name: re.findall(r"\w+", " ".join(_USES_PATTERN.findall(sql)))
        for name, sql in sql_by_name.items()
    }
    required_ctes: dict[str, list[str]] = {}
    for name in TopologicalSorter(direct_deps).static_order():
        required_ctes[name] = [
            *dict.fromkeys(
                cte for dep in direct_deps[name] for cte in required_ctes[dep]
            ),
            name,
        ]

    def build_query(name: str) -> str:
        cte_sql = ",\n".join(
            f"{cte} AS (\n{sql_by_name[cte]})" for cte in required_ctes[name]
        )
        return f"WITH {cte_sql}\nSELECT * FROM {name}"

    return {name: build_query(name) for name in sql_by_name}
