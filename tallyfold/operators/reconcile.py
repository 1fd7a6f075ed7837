"""Reconcile independently counted facts that are expected to agree.

A rule sums two slices by shared keys and validates the difference. The rules are compiled into a
small routing table that maps each fact row to the sides it belongs to, so any number of rules takes
one scan and one aggregation, with no join between the two sides.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.errors import InvalidInput, require_choice, require_columns
from tallyfold.functions.areas import area_tier
from tallyfold.sources.tables import create_settings_table

MODES = ("equality", "bound", "conservation")
TIERS = ("nation", "prefecture", "municipal")

# Placeholder for all codes in a column that no slice references, since they are routed identically.
_OTHER_CODE_WILDCARD = "*"


@dataclass(frozen=True)
class FactSlice:
    """A filter for the rows of one family whose codes are in ``only`` and not in ``without``.

    It matches a single ``tier``, or all tiers if ``tier`` is ``None``.
    """

    family: str
    tier: str | None
    only: Mapping[str, Collection[str]] = field(default_factory=dict)
    without: Mapping[str, Collection[str]] = field(default_factory=dict)

    @property
    def tiers(self) -> Sequence[str]:
        """The tiers included in this slice."""
        return [self.tier] if self.tier else TIERS

    def admits(self, column: str, code: str) -> bool:
        """Return whether ``code`` passes this slice's filters on ``column``."""
        return code in self.only.get(column, [code]) and code not in self.without.get(
            column, ()
        )


@dataclass(frozen=True)
class Rule:
    """A check of the ``other`` slice against the reference slice ``hub``, per year and ``keys``.

    Attributes:
        keys: Fact columns to group by. Rows with a null in any of them are excluded.
        mode: ``equality`` expects equal sums; in ``known_years``, only the hub may be larger.
            ``conservation`` is the same but lets ``known_years`` differ in either direction.
            ``bound`` expects the other side to be at most the hub, and positive unless the hub is 0.
        first_year, out_of_scope: The other side does not cover years before ``first_year`` or in
            ``out_of_scope``, and must be empty for them.
        known_years: Years with an accepted difference.
        pins: The exact sum of absolute differences expected for each pinned year, so that a known
            discrepancy cannot mask a new one.
        causes: The name of the cause of the difference for each known or pinned year.
        by_year: If false, rows are aggregated across all years and the facts need no year column.
    """

    name: str
    keys: tuple[str, ...]
    hub: FactSlice
    other: FactSlice
    measure: str = "amount"
    mode: str = "equality"
    first_year: int | None = None
    out_of_scope: Collection[int] = ()
    known_years: Collection[int] = ()
    pins: Mapping[int, int] = field(default_factory=dict)
    causes: Mapping[int, str] = field(default_factory=dict)
    by_year: bool = True

    def __post_init__(self) -> None:
        require_choice(self.mode, MODES, "comparison mode")
        has_year_exceptions = (
            self.first_year or self.out_of_scope or self.known_years or self.pins
        )
        if has_year_exceptions and not self.by_year:
            raise InvalidInput(f"rule {self.name} has no year to make exceptions for")

    @property
    def sides(self) -> tuple[FactSlice, FactSlice]:
        """The ``(hub, other)`` pair of slices."""
        return self.hub, self.other


_STATUS_SQL = """
    CASE WHEN year < first_year OR array_contains(out_of_scope, year) THEN 'scope_out'
         WHEN mode = 'bound' THEN 'bound'
         WHEN pin IS NOT NULL OR array_contains(known_years, year) THEN 'known_diff'
         WHEN diff = 0 THEN 'match'
         ELSE 'mismatch'
    END"""
_OK_SQL = """
    CASE status
        WHEN 'scope_out' THEN other = 0
        WHEN 'bound' THEN diff >= 0 AND (other > 0 OR hub = 0)
        WHEN 'known_diff' THEN diff >= 0 OR mode = 'conservation'
        ELSE diff = 0
    END"""


def reconcile(facts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return both sums, ``diff``, ``status`` and ``ok`` for each rule and key on either side.

    Null or missing values count as 0. Key columns used only by other rules are null, as is the
    year for rules that do not group by year.
    """
    comparisons = _compare_sides(facts, rules)
    output_cols = [column for column in comparisons.columns if column != "pin"]
    pinned_rules = [rule for rule in rules if rule.pins]
    if pinned_rules:
        # Rescan only the slices of the pinned rules. At most one row per pin is broadcast.
        summary = summarise(facts, pinned_rules)
        observed = summary.filter("pin IS NOT NULL").select("rule", "year", "observed")
        comparisons = comparisons.join(
            F.broadcast(observed), ["rule", "year"], "left"
        ).withColumn(
            "ok", F.expr("ok AND (status <> 'known_diff' OR observed <=> pin)")
        )
    return comparisons.select(output_cols)


def summarise(facts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Summarise :func:`reconcile` results by rule, year and status, without storing per-key rows.

    The output has ``n_keys``, ``n_failed`` and ``max_abs_diff``, plus the year's ``pin`` and the
    ``observed`` sum of absolute differences. If those two differ, every key in that year fails.
    """
    pin_mismatch = "status = 'known_diff' AND sum(abs(diff)) <> max(pin)"
    return (
        _compare_sides(facts, rules)
        .groupBy("rule", "year", "status")
        .agg(
            F.count("*").alias("n_keys"),
            F.expr(f"IF({pin_mismatch}, count(*), count_if(NOT ok)) AS n_failed"),
            F.expr("max(abs(diff)) AS max_abs_diff"),
            F.max("pin").alias("pin"),
            F.expr("sum(abs(diff)) AS observed"),
        )
    )


def select_failures(comparisons: DataFrame) -> DataFrame:
    """Return the failed comparisons, ordered by descending absolute difference."""
    failures = comparisons.filter("NOT ok").drop("ok")
    return failures.orderBy(F.abs("diff").desc(), *failures.columns)


def _compare_sides(facts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Compare both sides per key and add the year's ``pin``; ``ok`` does not yet check the pin."""
    if not rules or len({rule.name for rule in rules}) < len(rules):
        raise InvalidInput("expected at least one rule, and no two with the same name")
    keys = list(dict.fromkeys(key for rule in rules for key in rule.keys))
    return (
        _sum_sides(facts, rules, keys)
        .join(_build_rule_criteria(facts.sparkSession, rules), "rule")
        .selectExpr("*", "hub - other AS diff", "pins[string(year)] AS pin")
        .withColumn("status", F.expr(_STATUS_SQL))
        .selectExpr(
            "rule",
            *keys,
            "year",
            "hub",
            "other",
            "diff",
            "status",
            f"{_OK_SQL} AS ok",
            "pin",
        )
    )


def _sum_sides(
    facts: DataFrame, rules: Sequence[Rule], keys: Sequence[str]
) -> DataFrame:
    """Route the facts to the matching sides of each rule and sum each side."""
    slices = [side for rule in rules for side in rule.sides]
    filter_codes: dict[str, list[str]] = {}
    for side in slices:
        for column, codes in (*side.only.items(), *side.without.items()):
            filter_codes[column] = sorted({*filter_codes.get(column, ()), *codes})
    measures = sorted({rule.measure for rule in rules})
    require_columns(facts, [*keys, *filter_codes, *measures], "the fact table")
    route_cols = {
        f"{column}_route": F.when(F.col(column).isin(codes), F.col(column)).otherwise(
            _OTHER_CODE_WILDCARD
        )
        for column, codes in filter_codes.items()
    }
    needs_year = any(rule.by_year for rule in rules)
    measure_cases = " ".join(
        f"WHEN '{measure}' THEN nvl({measure}, 0)" for measure in measures
    )
    return (
        facts.withColumns({"tier": area_tier(), **route_cols})
        .filter(_build_pushdown_filter(slices))
        .join(
            _build_routing_table(facts.sparkSession, rules, keys, filter_codes),
            ["family", "tier", *route_cols],
        )
        .filter(
            " AND ".join(f"({key} IS NOT NULL OR NOT by_{key})" for key in keys)
            or "true"
        )
        .selectExpr(
            "rule",
            *[f"IF(by_{key}, {key}, NULL) AS {key}" for key in keys],
            (
                "IF(by_year, year, NULL) AS year"
                if needs_year
                else "CAST(NULL AS SMALLINT) AS year"
            ),
            "is_hub",
            f"CASE measure {measure_cases} END AS figure",
        )
        .groupBy("rule", *keys, "year")
        .agg(
            F.expr("sum(IF(is_hub, figure, 0)) hub"),
            F.expr("sum(IF(is_hub, 0, figure)) other"),
        )
    )


def _build_routing_table(
    spark: SparkSession,
    rules: Sequence[Rule],
    keys: Sequence[str],
    filter_codes: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Build one row per rule, side, tier and matching combination of ``filter_codes``."""
    side_records = [
        {
            "family": side.family,
            "tier": tier,
            "rule": rule.name,
            "is_hub": is_hub,
            "measure": rule.measure,
            "by_year": rule.by_year,
            **{f"by_{key}": key in rule.keys for key in keys},
            **{
                f"{column}_route": [
                    c for c in (*codes, _OTHER_CODE_WILDCARD) if side.admits(column, c)
                ]
                for column, codes in filter_codes.items()
            },
        }
        for rule in rules
        for side, is_hub in zip(rule.sides, (True, False))
        for tier in side.tiers
    ]
    schema = [
        "family string, tier string, rule string, is_hub boolean, measure string, by_year boolean",
        *[f"by_{key} boolean" for key in keys],
        *[f"{column}_route array<string>" for column in filter_codes],
    ]
    routes = create_settings_table(spark, side_records, ", ".join(schema))
    for column in filter_codes:
        routes = routes.withColumn(f"{column}_route", F.explode(f"{column}_route"))
    # Safe to broadcast: the table's size depends only on the rules, not on the facts.
    return F.broadcast(routes)


def _build_pushdown_filter(slices: Sequence[FactSlice]) -> Column:
    """Build a scan predicate for each family on the columns that all of its slices filter by."""
    filters_by_family: dict[str, list[dict]] = {}
    for side in slices:
        filters_by_family.setdefault(side.family, []).append(
            {"tier": side.tiers, **side.only}
        )
    predicate = F.lit(False)
    for family, filters in filters_by_family.items():
        condition = F.col("family") == family
        for column in sorted(set.intersection(*map(set, filters))):
            condition &= F.col(column).isin(
                sorted({code for allowed in filters for code in allowed[column]})
            )
        predicate |= condition
    return predicate


def _build_rule_criteria(spark: SparkSession, rules: Sequence[Rule]) -> DataFrame:
    """Build a broadcast table of each rule's criteria for accepting a difference."""
    criteria = [
        {
            "rule": rule.name,
            "mode": rule.mode,
            "first_year": rule.first_year,
            "out_of_scope": list(rule.out_of_scope),
            "known_years": list(rule.known_years),
            "pins": dict(rule.pins),
        }
        for rule in rules
    ]
    schema = """
        rule string, mode string, first_year smallint, out_of_scope array<smallint>,
        known_years array<smallint>, pins map<string, bigint>"""
    return F.broadcast(create_settings_table(spark, criteria, schema))
