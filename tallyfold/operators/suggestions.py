"""Suggest successors for orphaned municipalities.

When a merger event is missing, the municipality that absorbed the orphan grows at the next census
by about the orphan's population. Three kinds of evidence identify a candidate:

- ``size``: within the orphan's prefecture, its unexplained jump is nearest to that population;
- ``code``: among municipalities with a jump, its code is nearest (neighbours have similar codes);
- ``notice``: a boundary notice dated between the two censuses mentions both on the same line.

The nearest-neighbour search is exact and returns the closest match on each side. It uses sorting
to avoid comparing each orphan with every municipality in its prefecture.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.census.geography import CENSUS_INTERVAL
from tallyfold.functions.areas import prefecture_prefix
from tallyfold.operators.fold import remap_to_base_code
from tallyfold.operators.notices import explode_notice_lines, parse_notices
from tallyfold.operators.ranking import add_row_number
from tallyfold.runtime.lookups import Lookup, measure
from tallyfold.runtime.workspace import checkpoint

DRAFT_KIND = "suggested"

# A gain is a jump if it exceeds this fraction of the previous population plus the square root of
# that population, which allows for counting noise.
JUMP_THRESHOLD_RATIO = 0.01

# Score weights for how well the gain fits the lost population, and for code and notice evidence.
FIT_WEIGHT = 0.6
CODE_WEIGHT = 0.25
NOTICE_WEIGHT = 0.15


def suggest_successors(
    orphans: DataFrame, populations: DataFrame, closure: Lookup, notices: DataFrame
) -> DataFrame:
    """Return draft overrides, ranked per orphan, with supporting evidence for manual review.

    An orphan with no evidence appears once, with a null successor. An orphan whose merger chain
    leads to a later orphan is omitted, because resolving the later one resolves both.

    Args:
        orphans: The result of :func:`~tallyfold.operators.area_audit.orphans`.
        populations: One ``amount`` per ``area_code`` and ``year``, aggregated to base-year
            boundaries using ``closure``.
    """
    unresolved = checkpoint(_select_unresolved_orphans(orphans))
    gains = measure(compute_excess_growth(populations))
    evidence = checkpoint(
        _find_nearest_jumps(unresolved, gains.rows)
        .unionByName(_find_notice_candidates(unresolved, notices, closure))
        .groupBy("old_code", "area_code", "year")
        .agg(
            F.array_join(F.array_sort(F.collect_set("evidence")), ", ").alias(
                "evidence"
            )
        )
    )
    candidates = gains.join_to(
        evidence, ["area_code", "year"], "inner", spread_by=["old_code"]
    )
    fit = F.expr("greatest(try_divide(least(gain, lost), greatest(gain, lost, 0)), 0)")
    score = (
        FIT_WEIGHT * fit
        + CODE_WEIGHT * F.col("evidence").contains("code").cast("int")
        + NOTICE_WEIGHT * F.col("evidence").contains("notice").cast("int")
    )
    drafts = unresolved.join(candidates, ["old_code", "year"], "left").select(
        "old_code",
        F.col("area_code").alias("successor_code"),
        "year",
        F.lit(DRAFT_KIND).alias("kind"),
        "area_name",
        F.col("lost").alias("lost_population"),
        F.col("gain").alias("unexplained_gain"),
        "evidence",
        F.round(score, 4).alias("score"),
    )
    return add_row_number(
        drafts, ["old_code"], [F.desc("score"), "successor_code"], "choice"
    )


def compute_excess_growth(populations: DataFrame) -> DataFrame:
    """Compute the ``gain`` over baseline growth and an ``is_jump`` flag per area and year.

    The baseline is the area's median growth ratio, which is robust to jumps. In an area's first
    year, its entire population counts as a gain.
    """
    area_window = Window.partitionBy("area_code")
    threshold = f"{JUMP_THRESHOLD_RATIO} * before + sqrt(before)"
    return (
        populations.filter("amount > 0")
        .withColumn(
            "before", F.lag("amount", default=0).over(area_window.orderBy("year"))
        )
        .withColumn(
            "usual", F.expr("median(try_divide(amount, before))").over(area_window)
        )
        .withColumn(
            "gain", F.expr("amount - CAST(round(before * nvl(usual, 1)) AS BIGINT)")
        )
        .selectExpr("area_code", "year", "gain", f"gain > {threshold} AS is_jump")
    )


def _select_unresolved_orphans(orphans: DataFrame) -> DataFrame:
    """Select orphans that need an override, with the population ``lost`` by census ``year``."""
    orphan_lookup = measure(orphans)
    endpoints = orphan_lookup.narrowed(
        orphan_lookup.rows.selectExpr("area_code AS base_code", "last_year AS end_year")
    )
    with_end_year = endpoints.join_to(
        orphan_lookup.rows, ["base_code"], "left", spread_by=["area_code"]
    )
    return with_end_year.filter("(last_year < end_year) IS NOT TRUE").selectExpr(
        "area_code AS old_code",
        "area_name",
        "nvl(last_population, 0) AS lost",
        f"CAST(last_year + {CENSUS_INTERVAL} AS SMALLINT) AS year",
    )


def _find_nearest_jumps(orphans: DataFrame, gains: DataFrame) -> DataFrame:
    """Find each orphan's nearest jumps by size and by code, within its prefecture and year.

    Orphans and jumps are sorted together with a running count of jumps. Each orphan gets the
    number of the preceding jump, and that number plus one identifies the following jump.
    """
    orphan_points = orphans.selectExpr(
        "old_code AS area_code", "year", "lost AS gain", "false AS is_jump"
    )
    points = (
        orphan_points.unionByName(gains.filter("is_jump"))
        .select("*", prefecture_prefix().alias("prefix"))
        .selectExpr("*", "stack(2, 'size', gain, 'code', 0L) AS (evidence, position)")
    )
    partition_cols = ["evidence", "prefix", "year"]
    numbered = add_row_number(
        points,
        partition_cols,
        ["position", "area_code", "is_jump"],
        "jump_no",
        "is_jump",
    )
    neighbours = numbered.filter("NOT is_jump").selectExpr(
        *partition_cols,
        "area_code AS old_code",
        "explode(array(jump_no, jump_no + 1)) AS jump_no",
    )
    jumps = measure(
        numbered.filter("is_jump").select(*partition_cols, "jump_no", "area_code")
    )
    matched = jumps.join_to(
        neighbours, [*partition_cols, "jump_no"], "inner", spread_by=["old_code"]
    )
    return matched.select("old_code", "area_code", "year", "evidence")


def _find_notice_candidates(
    orphans: DataFrame, notices: DataFrame, closure: Lookup
) -> DataFrame:
    """Find candidate successors in the notices from each orphan's census interval.

    Candidates are a line's parsed successor, regardless of position, and the last area on the
    line, even if the line describes no event.
    """
    parsed_events = parse_notices(notices).select("year", "successor_code", "old_code")
    mentions = (
        explode_notice_lines(notices)
        .selectExpr(
            "year AS notice_year", "try_element_at(codes, -1) AS area_code", "codes"
        )
        .selectExpr(
            "notice_year",
            "area_code",
            "explode(array_remove(codes, area_code)) old_code",
        )
        .union(parsed_events.filter("old_code <> successor_code"))
    )
    return (
        remap_to_base_code(mentions, closure)
        .join(orphans, "old_code")
        .filter(f"notice_year BETWEEN year - {CENSUS_INTERVAL} AND year")
        .selectExpr("old_code", "area_code", "year", "'notice' AS evidence")
    )
