"""Resolve successor links to their terminal codes, for chains and cycles of any length.

A graph walk starts from every code. The first iteration follows ``HOPS_PER_ITERATION`` edges and
records the path, which resolves short chains and cycles and covers nearly all real data. Later
iterations use pointer jumping: each walk is extended by the walk that starts at its current node,
``HOPS_PER_ITERATION - 1`` times. A chain of ``n`` edges therefore takes about
``log(n) / log(HOPS_PER_ITERATION)`` iterations, and the row size stays constant.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.runtime.lookups import Lookup, measure
from tallyfold.runtime.workspace import checkpoint, stage

# Must be a power of two.
HOPS_PER_ITERATION = 8

_UNRESOLVED_SQL = "moving AND cycle IS NULL"

# A path contains a cycle if and only if it has fewer distinct codes than entries. The first
# repeated code follows the last new one and is the cycle's entry point.
_STEPS_TO_CYCLE_SQL = "array_position(visited, get(trail, size(visited))) - 1"
_SHORT_CYCLE_SQL = f"""
    CASE WHEN lead_in >= 0 THEN named_struct(
        'base_code', element_at(visited, -1),
        'steps', lead_in,
        'code', array_min(slice(visited, CAST(lead_in AS INT) + 1, {HOPS_PER_ITERATION})),
        'length', size(visited) - lead_in)
    END"""


def resolve_chains(edges: DataFrame, scope: Sequence[str] = ()) -> Lookup:
    """Traverse from every code until the successor is missing or has already been visited.

    Args:
        edges: One row per ``scope`` and ``code``, with a nullable ``successor``.
        scope: Columns that identify independent graphs, which are all traversed together.

    Returns:
        One row per input row. ``base_code`` is the last code of the walk. If the walk reaches a
        cycle, ``cycle_code`` is the cycle's minimum code, ``cycle_length`` is its number of codes
        and ``steps`` is the distance to it. Otherwise both cycle columns are null and ``steps`` is
        the distance to ``base_code``.
    """
    graph = measure(edges)
    walks = measure(_init_walks(graph, scope), _UNRESOLVED_SQL)
    # All but the last few codes on a long walk are also unresolved, which bounds its length.
    hops = HOPS_PER_ITERATION
    max_length = walks.matching + HOPS_PER_ITERATION
    while walks.matching and hops <= max_length:
        # A checkpoint is cheaper, but inherits the size estimate of its joins. The estimate grows
        # exponentially across iterations and soon stalls planning; staging to a table resets it.
        walks = measure(
            _advance_walks(walks, scope),
            _UNRESOLVED_SQL,
            checkpoint if hops == HOPS_PER_ITERATION else stage,
        )
        hops *= HOPS_PER_ITERATION
    if not walks.matching:
        return walks.narrowed(_select_walk_results(walks.rows, scope))
    terminated = _select_walk_results(walks.rows.filter("NOT moving"), scope)
    cyclic = _resolve_cycles(graph.rows, walks.rows.filter("moving"), scope)
    return measure(terminated.unionByName(cyclic), store=stage)


def _join_hops(walks: Lookup, scope: Sequence[str], *columns: str) -> DataFrame:
    """Self-join each walk ``h0`` to its continuations ``h1``, ``h2``... and select ``columns``."""
    select_exprs = [*[f"h0.{column}" for column in (*scope, "code")], *columns]
    if not walks.fits_broadcast:
        return _join_hops_by_doubling(walks.rows, scope).selectExpr(*select_exprs)
    joins = [
        f"LEFT JOIN {{ahead}} h{n} ON h{n - 1}.moving AND h{n}.code = h{n - 1}.tip"
        + "".join(f" AND h{n}.{column} = h0.{column}" for column in scope)
        for n in range(1, HOPS_PER_ITERATION)
    ]
    query = f"SELECT {', '.join(select_exprs)} FROM {{start}} h0 {' '.join(joins)}"
    return walks.rows.sparkSession.sql(query, start=walks.rows, ahead=walks.hinted())


def _join_hops_by_doubling(walks: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Build the structs ``h0``, ``h1``... in three shuffles, each doubling the hops per walk.

    Only active walks are shuffled. Those that converge on the same absorbing city are spread across
    all tasks to avoid skew.
    """
    paths = walks.selectExpr(*scope, "code", "array(struct(*)) AS hops")
    for level in range(HOPS_PER_ITERATION.bit_length() - 1):
        staged = measure(paths, store=stage)
        last_hop = f"get(hops, {2**level - 1})"
        next_hops = staged.narrowed(
            staged.rows.selectExpr(*scope, "code AS tip", "hops AS further")
        )
        active = staged.rows.filter(f"{last_hop}.moving").withColumn(
            "tip", F.expr(f"{last_hop}.tip")
        )
        extended = next_hops.join_to(
            active, [*scope, "tip"], "left", spread_by=["code"]
        )
        paths = staged.rows.filter(f"{last_hop}.moving IS NOT TRUE").unionByName(
            extended.selectExpr(
                *scope, "code", "concat(hops, nvl(further, array())) AS hops"
            )
        )
    return paths.selectExpr(
        *[f"get(hops, {n}) AS h{n}" for n in range(HOPS_PER_ITERATION)]
    )


def _get_hop_columns(column: str) -> list[str]:
    return [f"h{n}.{column}" for n in range(HOPS_PER_ITERATION)]


def _init_walks(graph: Lookup, scope: Sequence[str]) -> DataFrame:
    """Build the initial state of each walk.

    ``tip`` is the current node and ``least`` is the minimum code visited. ``moving`` is true until
    the walk reaches a code with no successor, and ``cycle`` describes the detected cycle, if any.
    """
    edges = graph.rows.selectExpr(
        "*", "successor AS tip", "successor IS NOT NULL AS moving"
    )
    path_sql = (
        f"array_compact(array(h0.code, {', '.join(_get_hop_columns('tip'))})) AS trail"
    )
    return (
        _join_hops(graph.narrowed(edges), scope, path_sql)
        .selectExpr("*", "array_distinct(trail) AS visited")
        .selectExpr("*", f"{_STEPS_TO_CYCLE_SQL} AS lead_in")
        .selectExpr(
            *scope,
            "code",
            "element_at(trail, -1) AS tip",
            "size(trail) - 1L AS steps",
            "array_min(trail) AS least",
            f"size(trail) > {HOPS_PER_ITERATION} AS moving",
            f"{_SHORT_CYCLE_SQL} AS cycle",
        )
    )


def _advance_walks(walks: Lookup, scope: Sequence[str]) -> DataFrame:
    """Extend active walks by a factor of ``HOPS_PER_ITERATION``. Terminated walks are unchanged."""
    return _join_hops(
        walks,
        scope,
        f"coalesce({', '.join(reversed(_get_hop_columns('tip')))}) AS tip",
        " + ".join(f"nvl({steps}, 0)" for steps in _get_hop_columns("steps"))
        + " AS steps",
        f"least({', '.join(_get_hop_columns('least'))}) AS least",
        f"h{HOPS_PER_ITERATION - 1}.moving IS TRUE AS moving",
        "h0.cycle",
    )


def _select_walk_results(walks: DataFrame, scope: Sequence[str]) -> DataFrame:
    return walks.selectExpr(
        *scope,
        "code",
        "nvl(cycle.base_code, tip) AS base_code",
        "nvl(cycle.steps, steps) AS steps",
        "cycle.code AS cycle_code",
        "cycle.length AS cycle_length",
    )


def _resolve_cycles(
    edges: DataFrame, cyclic_walks: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Resolve walks that are still active after exceeding the maximum acyclic path length.

    Their current nodes cover every code of every cycle, and a walk that started on a cycle has
    traversed all of it. Removing those codes' outgoing edges leaves acyclic chains that end at a
    cycle entry point. A walk's last code is the entry point's predecessor on the cycle.
    """
    join_keys = [*scope, "code"]
    cycle_nodes = cyclic_walks.selectExpr(
        *scope, "tip AS code", "true AS on_cycle"
    ).distinct()
    nodes = (
        cyclic_walks.select(*join_keys, "least")
        .join(edges, join_keys)
        .join(cycle_nodes, join_keys, "left")
    )
    members = nodes.filter("on_cycle").selectExpr(
        *scope, "successor AS entrance", "code AS base_code", "least AS cycle_code"
    )
    lengths = members.groupBy(*scope, "cycle_code").agg(
        F.count("*").alias("cycle_length")
    )
    acyclic_edges = nodes.selectExpr(
        *join_keys, "IF(on_cycle, NULL, successor) AS successor"
    )
    entry_points = resolve_chains(acyclic_edges, scope).rows.selectExpr(
        *join_keys, "base_code AS entrance", "steps"
    )
    cycles = measure(lengths).join_to(
        members, [*scope, "cycle_code"], "inner", ["entrance"]
    )
    resolved = measure(cycles).join_to(
        entry_points, [*scope, "entrance"], "inner", ["code"]
    )
    return resolved.drop("entrance")
