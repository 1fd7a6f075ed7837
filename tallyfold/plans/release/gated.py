"""Write-audit-publish for series: build drafts, validate them and release only those that pass.

Under ``out_dir``, ``drafts`` is a regular build directory and ``released/<series>`` holds the
versions that passed. A series with multiple datasets has a subdirectory for each within one
version, so they are released atomically.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.census import classes, pins
from tallyfold.census.datasets import DATASET_SPECS
from tallyfold.census.geography import BASE_YEAR
from tallyfold.census.rules import ALL_RULES
from tallyfold.errors import require_choice
from tallyfold.functions.areas import is_municipal, is_nation
from tallyfold.functions.codes import recode
from tallyfold.gates import ValidationResult
from tallyfold.operators import sanity
from tallyfold.operators.panel import union_parts
from tallyfold.operators.reconcile import Rule, FactSlice, select_failures, reconcile
from tallyfold.plans.reconciliation.comparisons import with_rule_keys
from tallyfold.plans.series.build import build_series, get_dataset_root, list_datasets
from tallyfold.runtime.concurrency import run_concurrently
from tallyfold.runtime.workspace import new_scratch_path, stage
from tallyfold.sinks.publish import copy_dataset, open_dataset
from tallyfold.sinks.versions import VersionedFolder
from tallyfold.sources.tables import ALL_FACTS, TableReader, create_settings_table

_FOLDED_POPULATION = "population_series_publish"
_PRINTED_POPULATION = "population_raw_series"
_SUMMARY_SCHEMA = "dataset string, check_name string, findings bigint, passed boolean, released boolean"


def series_release_gate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    datasets: Sequence[str] = tuple(DATASET_SPECS),
    *,
    refresh: bool = False,
) -> ValidationResult:
    """Build series, validate the written drafts, release those that pass, and fail on the rest.

    A series that fails keeps its previous release. Series needed only for comparison are also
    built as drafts, but are neither validated nor released.
    """
    for name in datasets:
        require_choice(name, DATASET_SPECS, "dataset")
    reader, out_dir = TableReader(spark, data_dir), out_dir or new_scratch_path(
        spark, "release"
    )
    rules = [rule for rule in ALL_RULES if _get_series_for_side(rule.other) in datasets]
    required_series = {*datasets, *(_get_series_for_side(rule.hub) for rule in rules)}
    required_series |= (
        {_PRINTED_POPULATION} if _FOLDED_POPULATION in datasets else set()
    )
    build_results = build_series(
        spark, data_dir, sorted(required_series), f"{out_dir}/drafts", refresh=refresh
    )
    facts = union_parts(
        [_to_fact_schema(name, draft.rows) for name, draft in build_results.items()]
    )

    checks = _build_checks(facts, reader, datasets, rules)
    findings = dict(
        zip(
            checks,
            run_concurrently(spark, [partial(stage, df) for df in checks.values()]),
        )
    )
    finding_keys = union_parts(
        [df.select("dataset", "check_name") for df in findings.values()]
    )
    counts = {
        (name, check): n
        for name, check, n in finding_keys.groupBy(finding_keys.columns)
        .count()
        .collect()
    }
    failed = {name for name, _ in counts} | {
        name for name in datasets if build_results[name].errors
    }
    passed = [name for name in dict.fromkeys(datasets) if name not in failed]
    run_concurrently(
        spark, [partial(_release_dataset, spark, out_dir, name) for name in passed]
    )
    summary = [
        {
            "dataset": name,
            "check_name": check,
            "findings": counts.get((name, check), 0),
            "passed": (name, check) not in counts,
            "released": name in passed,
        }
        for name in dict.fromkeys(datasets)
        for check in _get_check_names(name)
    ]
    build_failures = list_datasets(
        {name: build_results[name] for name in datasets}
    ).blocking
    return ValidationResult(
        create_settings_table(spark, summary, _SUMMARY_SCHEMA),
        {**findings, **build_failures},
    )


def gated_release(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build, validate and release every series, and count the findings per series and check.

    This is the summary of :func:`series_release_gate` (``build-and-release``), which also lists the
    findings and fails if there are any.
    """
    return series_release_gate(spark, data_dir, out_dir).rows


def _get_series_for_side(side: FactSlice) -> str:
    """Return the name of the series that publishes one side of a rule."""
    return next(
        name
        for name, spec in DATASET_SPECS.items()
        if side.family in spec.families
        and (spec.mode == "fold" if side.tier == "municipal" else spec.tier == "long")
    )


def _get_check_names(name: str) -> list[str]:
    return [
        "negatives",
        "provenance",
        *["orphans"] * (DATASET_SPECS[name].mode == "fold"),
        *["conservation"] * (name == _FOLDED_POPULATION),
        *(rule.name for rule in ALL_RULES if _get_series_for_side(rule.other) == name),
    ]


def _to_fact_schema(name: str, series_df: DataFrame) -> DataFrame:
    """Map a published series' code and measure columns back to the common fact schema."""
    spec = DATASET_SPECS[name]
    family = spec.family(spec.families[0])
    code_cols = {code: f"{axis}_code" for code, axis in family.axes.items()}
    return series_df.selectExpr(
        f"'{name}' AS dataset",
        "family" if len(spec.families) > 1 else f"'{spec.families[0]}' AS family",
        "area_code",
        *[
            f"{code_cols.get(code, repr(classes.ALL))} AS {code}"
            for code in ALL_FACTS.categories
        ],
        "year",
        *[
            f"bigint({family.measures.get(measure, 'NULL')}) AS {measure}"
            for measure in ALL_FACTS.measures
        ],
    )


def _build_checks(
    facts: DataFrame,
    reader: TableReader,
    datasets: Sequence[str],
    rules: Sequence[Rule],
) -> Mapping[str, DataFrame]:
    """Build DataFrames of findings, each with the failing ``dataset`` and the ``check_name``."""
    is_remapped = F.col("dataset").isin(
        [name for name in DATASET_SPECS if DATASET_SPECS[name].mode == "fold"]
    )
    selected_facts = facts.filter(F.col("dataset").isin(list(datasets)))
    negatives = sanity.find_negative_values(
        selected_facts.withColumnRenamed("amount", "persons"),
        ["dataset", *ALL_FACTS.grain],
        ["persons", "members"],
        pins.KNOWN_NEGATIVE_VALUES,
    )
    dataset_families = [
        {"dataset": name, "family": f}
        for name in set(datasets)
        for f in DATASET_SPECS[name].families
    ]
    unknown_status_tables = reader.read("source_tables").filter(
        sanity.has_unknown_status()
    )
    grouped_by_area = selected_facts.filter(is_remapped).groupBy("dataset", "area_code")
    findings = {
        "negatives": negatives.filter("NOT pinned").drop("pinned"),
        "provenance": create_settings_table(
            reader.spark, dataset_families, "dataset string, family string"
        ).join(
            unknown_status_tables.select("family", "table_id", "data_status"), "family"
        ),
        "orphans": grouped_by_area.agg(
            F.sort_array(F.collect_set("year")).alias("years")
        ).filter(~F.array_contains("years", BASE_YEAR)),
    }
    if _FOLDED_POPULATION in datasets:
        findings["conservation"] = _find_conservation_failures(facts)
    findings = {
        name: df.withColumn("check_name", F.lit(name)) for name, df in findings.items()
    }
    if rules:
        compared_series = sorted(
            {_get_series_for_side(side) for rule in rules for side in rule.sides}
        )
        compared_facts = facts.filter(
            F.col("dataset").isin(compared_series) & (is_municipal() == is_remapped)
        )
        keyed_facts = with_rule_keys(
            compared_facts, rules, reader.lookup("code_labels")
        )
        rule_dataset = recode(
            "rule", {rule.name: _get_series_for_side(rule.other) for rule in rules}
        )
        failures = select_failures(reconcile(keyed_facts, rules)).withColumn(
            "dataset", rule_dataset
        )
        findings["failing_keys"] = failures.withColumnRenamed("rule", "check_name")
    return findings


def _find_conservation_failures(facts: DataFrame) -> DataFrame:
    """Find years in which remapped municipalities do not sum to the reported national total.

    A year with a pinned difference must differ by exactly that amount.
    """
    is_raw = F.col("dataset") == _PRINTED_POPULATION
    sign = F.when(~is_raw, -1).when(is_nation(), 1)
    total_population = F.when(F.col("sex_code") == classes.ALL, F.col("amount"))
    pinned_diffs = [
        F.when(F.col("year") == year, diff)
        for year, diff in pins.NATIONAL_DIFFERENCES.items()
    ]
    return (
        facts.filter(F.col("dataset").isin(_PRINTED_POPULATION, _FOLDED_POPULATION))
        .groupBy("year")
        .agg(
            F.bool_or(is_raw).alias("printed"),
            F.sum(sign * total_population).alias("diff"),
        )
        .filter(
            F.col("printed")
            & (F.coalesce("diff", F.lit(0)) != F.coalesce(*pinned_diffs, F.lit(0)))
        )
        .select(F.lit(_FOLDED_POPULATION).alias("dataset"), "year", "diff")
    )


def _release_dataset(spark: SparkSession, out_dir: str, name: str) -> None:
    versions = VersionedFolder(spark, f"{out_dir}/released/{name}")
    version = versions.begin()
    for path_segments in DATASET_SPECS[name].parts().values():
        draft = open_dataset(
            spark, get_dataset_root(f"{out_dir}/drafts", name, *path_segments)
        )
        copy_dataset(draft, "/".join([version.path, *path_segments]))
    versions.commit(version)
