"""Report the known differences that the validation gates accept, with their reasons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.census.rules import CAUSES, DEFAULT_CAUSE
from tallyfold.functions.codes import matches, recode
from tallyfold.operators.reconcile import Rule


def find_rule_exceptions(
    summary: DataFrame, selected_rules: Sequence[Rule]
) -> DataFrame:
    """Return the years in a rule summary that are out of scope or have a known difference."""
    cause = F.when(F.col("status") == "scope_out", "not_covered")
    for rule in selected_rules:
        for year, cause_name in rule.causes.items():
            cause = cause.when(matches({"rule": rule.name, "year": year}), cause_name)
    return summary.filter("status IN ('scope_out', 'known_diff')").select(
        "rule",
        "year",
        "pin",
        "observed",
        F.expr("n_failed = 0 AS accepted"),
        cause.otherwise(DEFAULT_CAUSE).alias("cause"),
    )


def find_national_exceptions(conservation: DataFrame) -> DataFrame:
    """Return the years in which the national total may differ from the sum of municipalities."""
    return conservation.filter("allowed_diff <> 0").selectExpr(
        "concat('N_', family) AS rule",
        "year",
        "allowed_diff AS pin",
        "abs(diff) AS observed",
        "ok AS accepted",
        "'unassigned_residents' AS cause",
    )


def describe_exceptions(exceptions: DataFrame) -> DataFrame:
    """Add a human-readable ``reason`` column and sort the exceptions by rule and year."""
    template = "Rule %s makes an exception for %d because %s."
    reason = F.format_string(template, "rule", "year", recode("cause", CAUSES))
    return exceptions.withColumn("reason", reason).orderBy("rule", "year")
