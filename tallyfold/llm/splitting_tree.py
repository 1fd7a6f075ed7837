"""Allocate source blocks to shards as a uniform random shuffle would, without shuffling blocks.

Each tree node is a range of shards with a block count per source. Its children have fixed
capacities and each source's blocks are assigned to random slots, so the counts per child follow a
multivariate hypergeometric distribution. A second tree bisects the sources: one half samples its
slots and the other takes the remainder. As a result, no row holds all sources or all shards.
The cost scales with the number of non-empty (shard, source) pairs, not the number of blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.llm.columns import let, seeded_uniform
from tallyfold.llm.ordering import shuffle_partitions
from tallyfold.runtime.workspace import stage

# Outcomes more than _TAIL_CUTOFF * (standard deviation + 1) from the mean have negligible
# probability at double precision.
_TAIL_CUTOFF = 12

# Maximum number of children per node, and of sources or source groups per row.
FAN_OUT = 64


def hypergeometric(
    successes: Column, total: Column, draws: Column, key: Column
) -> Column:
    """Sample the number of ``successes`` drawn without replacement from ``total`` items.

    Iterates over the outcomes in ascending order, derives each weight from the previous one, and
    selects one outcome by weighted reservoir sampling seeded with ``key``.
    """
    prob = successes / F.greatest(total, F.lit(1))
    margin = _TAIL_CUTOFF * (F.sqrt(draws * prob * (1 - prob)) + 1)
    lower = F.greatest(
        F.lit(0), draws - (total - successes), F.floor(draws * prob - margin)
    )
    upper = F.least(successes, draws, F.ceil(draws * prob + margin))

    def make_state(weight: Column, weight_sum: Column, selected: Column) -> Column:
        return F.struct(
            weight.alias("weight"), weight_sum.alias("seen"), selected.alias("kept")
        )

    def step(acc: Column, k: Column) -> Column:
        weight_sum = acc.seen + acc.weight
        ratio = (
            (successes - k)
            / (k + 1)
            * (draws - k)
            / (total - successes - draws + k + 1)
        )
        selected = F.when(
            seeded_uniform(0, key, k) * weight_sum < acc.weight, k
        ).otherwise(acc.kept)
        return make_state(acc.weight * ratio, weight_sum, selected)

    initial = make_state(F.lit(1.0), F.lit(0.0), lower)
    return F.aggregate(F.sequence(lower, upper), initial, step).kept


def multivariate_hypergeometric(
    counts: Column, total: Column, draws: Column, key: Column
) -> Column:
    """Sample the draws per category, as an array aligned with ``counts`` (which sum to ``total``)."""

    def make_state(population: Column, remaining: Column, drawn: Column) -> Column:
        return F.struct(
            population.alias("pool"), remaining.alias("wanted"), drawn.alias("drawn")
        )

    def step(acc: Column, count: Column) -> Column:
        drawn = hypergeometric(
            count, acc.pool, acc.wanted, F.xxhash64(key, F.size(acc.drawn))
        )
        return let(
            F.when((count > 0) & (acc.wanted > 0), drawn).otherwise(0),
            lambda k: make_state(
                acc.pool - count, acc.wanted - k, F.array_append(acc.drawn, k)
            ),
        )

    return F.aggregate(
        counts, make_state(total, draws, F.array().cast("array<bigint>")), step
    ).drawn


def split_quotas(
    quotas: DataFrame, num_shards: int, seed: int = 0, fan_out: int = FAN_OUT
) -> DataFrame:
    """Distribute ``quotas`` (zero-based ``source_no``, ``blocks``) across ``num_shards`` shards.

    Returns ``shard``, ``source_no``, ``first_draw`` and ``draws``: one row per non-empty range of a
    source's draws assigned to a shard. A source's ranges cover its quota exactly once, and shard
    totals differ by at most one block.
    """
    total, max_source_no = (
        n or 0 for n in quotas.agg(F.sum("blocks"), F.max("source_no")).first()
    )
    ranges = quotas.selectExpr(
        "0 AS shard", "source_no", "0L AS first_draw", "blocks AS draws"
    )
    ranges = ranges.filter("draws > 0")

    def offset_sql(shard: str) -> str:
        return f"({total // num_shards}L * {shard} + {total % num_shards}L * {shard} div {num_shards})"

    for span in _powers_below(num_shards, fan_out):
        children = f"sequence(shard, least(shard + {span * fan_out}L, {num_shards}) - 1, {span})"
        capacity = f"{offset_sql(f'least(child + {span}, {num_shards})')} - {offset_sql('child')}"
        capacities = F.expr(f"transform({children}, child -> {capacity})")
        ranges = (
            _allocate_blocks(
                ranges,
                capacities,
                max_source_no + 1,
                fan_out,
                F.xxhash64(F.lit(seed), F.lit(span)),
            )
            .selectExpr("*", "posexplode(rooms) AS (child, taken)")
            .filter("taken > 0")
            .selectExpr(
                f"shard + child * {span} AS shard",
                "member AS source_no",
                "aggregate(slice(rooms, 1, child), first_draw, (sum, n) -> sum + n) AS first_draw",
                "taken AS draws",
            )
        )
        ranges = stage(ranges) if span > 1 else ranges
    return ranges


def _powers_below(limit: int, base: int) -> list[int]:
    """Return the powers of ``base`` less than ``limit``, in descending order."""
    return [base**n for n in reversed(range(limit.bit_length())) if base**n < limit]


def _allocate_blocks(
    ranges: DataFrame, capacities: Column, num_sources: int, fan_out: int, key: Column
) -> DataFrame:
    """Allocate each source's blocks to the children of each node, given their ``capacities``.

    Allocation is top-down, from large source groups to their subgroups. In the result, ``member``
    is the source and ``rooms`` holds its block count per child.
    """
    allocated = None
    num_partitions = shuffle_partitions(ranges.sparkSession)
    for span in _powers_below(num_sources, fan_out) or [1]:
        groups = (
            ranges.groupBy("shard", F.expr(f"source_no div {span} AS member"))
            .agg(F.sum("draws").alias("draws"), F.min("first_draw").alias("first_draw"))
            .groupBy("shard", F.expr(f"member div {fan_out} AS group"))
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(member, draws, first_draw))) AS members"
                )
            )
        )
        if allocated is None:
            groups = groups.withColumn("rooms", capacities)
        else:
            parent_allocations = allocated.selectExpr(
                "shard", "member AS group", "rooms"
            )
            groups = groups.join(parent_allocations.hint("merge"), ["shard", "group"])
        depth = (min(fan_out, -(-num_sources // span)) - 1).bit_length()
        repartitioned = groups.repartition(num_partitions, "shard", "group")
        singletons = _bisect_groups(repartitioned, depth, F.xxhash64(key, F.lit(span)))
        allocated = singletons.select("shard", "rooms", F.inline("members"))
    return allocated


def _bisect_groups(groups: DataFrame, depth: int, key: Column) -> DataFrame:
    """Bisect each row's ``members`` and split its ``rooms``. Single-member rows are unchanged."""
    total, left_draws = (
        F.expr(f"aggregate({members}.draws, 0L, (sum, n) -> sum + n)")
        for members in ("members", "slice(members, 1, half)")
    )
    node_key = F.xxhash64(key, "shard", F.expr("members[0].member"), "half")
    drawn = multivariate_hypergeometric(F.col("rooms"), total, left_draws, node_key)
    split_sql = """inline(IF(half = 0, array(struct(members, rooms)), array(
        named_struct('members', slice(members, 1, half), 'rooms', drawn),
        named_struct(
            'members', slice(members, half + 1, size(members)),
            'rooms', zip_with(rooms, drawn, (room, taken) -> room - taken)))))"""
    for _ in range(depth):
        groups = (
            groups.withColumn("half", F.expr("int(size(members) div 2)"))
            .withColumn("drawn", F.when(F.col("half") > 0, drawn))
            .selectExpr("shard", split_sql)
        )
    return groups
