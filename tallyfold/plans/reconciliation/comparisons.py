"""Jobs that run the reconciliation rules, individually or as a single release gate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.census import classes, rules
from tallyfold.census.geography import BASE_YEAR
from tallyfold.functions.areas import prefecture_prefix
from tallyfold.functions.codes import recode
from tallyfold.gates import ValidationResult
from tallyfold.operators.fold import with_base_code
from tallyfold.operators.labels import with_age_band
from tallyfold.operators.reconcile import Rule, select_failures, reconcile, summarise
from tallyfold.plans.geography.areas import load_base_code_lookup
from tallyfold.plans.quality.geography import national_conservation
from tallyfold.plans.reconciliation.exceptions import (
    describe_exceptions,
    find_national_exceptions,
    find_rule_exceptions,
)
from tallyfold.sources.tables import TableReader


def run_rules(
    spark: SparkSession,
    data_dir: str,
    selected_rules: Sequence[Rule],
    base_year: int = BASE_YEAR,
) -> DataFrame:
    """Run the given reconciliation rules against the fact tables."""
    facts = read_keyed_facts(spark, data_dir, selected_rules, base_year)
    return reconcile(facts, selected_rules).withColumnRenamed("town_code", "area_code")


def read_keyed_facts(
    spark: SparkSession,
    data_dir: str,
    selected_rules: Sequence[Rule],
    base_year: int = BASE_YEAR,
) -> DataFrame:
    """Read the facts that the given rules compare, deriving only the keys they need.

    Municipalities are compared on the boundaries of ``base_year``, because the families were not
    all tabulated on the same day and the long series use that year's prefecture boundaries.
    """
    reader = TableReader(spark, data_dir)
    facts = reader.facts(
        *sorted({side.family for rule in selected_rules for side in rule.sides})
    )
    if any({"town_code", "pref_code"} & set(rule.keys) for rule in selected_rules):
        facts = with_base_code(facts, load_base_code_lookup(spark, data_dir, base_year))
    return with_rule_keys(facts, selected_rules, reader.lookup("code_labels"))


def with_rule_keys(
    facts: DataFrame, selected_rules: Sequence[Rule], labels: DataFrame
) -> DataFrame:
    """Add the rules' key columns. Municipalities are keyed by ``base_code`` if that column exists."""
    keys = {key for rule in selected_rules for key in rule.keys}
    area_col = "base_code" if "base_code" in facts.columns else "area_code"
    facts = facts.withColumns(
        {"town_code": F.col(area_col), "pref_code": prefecture_prefix(area_col)}
    )
    if "age_band" in keys:
        facts = with_age_band(facts, labels)
    if "age3_code" in keys:
        age_class = recode("class_code", classes.AGE_CLASS_OF_BAND)
        is_five_year_band = F.col("family") == "age5year"
        facts = facts.withColumn(
            "age3_code",
            F.when(is_five_year_band, age_class).otherwise(F.col("class_code")),
        )
    return facts


def reconcile_age_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that both age tables' totals equal the population, per municipality, sex and year."""
    return run_rules(spark, data_dir, rules.AGE_TOTAL_RULES)


def reconcile_age_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that five-year bands roll up to the three separately published age classes."""
    return run_rules(spark, data_dir, rules.AGE_CLASS_RULES)


def reconcile_age_bands_pinned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check municipal age bands against the prefecture long series.

    Older years are checked against their pinned differences.
    """
    return run_rules(spark, data_dir, rules.AGE_BAND_RULES)


def reconcile_residents_pinned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that resident counts equal the population at the national level.

    Older years are checked against their pinned differences.
    """
    return run_rules(spark, data_dir, rules.RESIDENT_RULES)


def reconcile_nationals_bound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that nationals never exceed the population and are present in every populated area."""
    return run_rules(spark, data_dir, rules.NATIONALS_BOUND_RULES)


def reconcile_nationals_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that counts of nationals by age band and by sex sum to the reported totals.

    The comparison across sexes is reported under the all-sexes code.
    """
    return run_rules(spark, data_dir, rules.NATIONALS_SUM_RULES).fillna(
        {"sex_code": classes.ALL}
    )


def reconcile_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check municipal households and their members against the prefecture long series."""
    return run_rules(spark, data_dir, rules.HOUSEHOLD_RULES)


def reconcile_workers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check municipal industry, occupation and labour counts against the prefecture long series."""
    return run_rules(spark, data_dir, rules.WORKER_RULES)


def reconcile_nation_prefectures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the national total equals the sum of the prefectures in seven families."""
    return run_rules(spark, data_dir, rules.PREFECTURE_ROLLUP_RULES)


def crossfact_gate(
    spark: SparkSession,
    data_dir: str,
    dataset: str | None = None,
    base_year: int = BASE_YEAR,
) -> ValidationResult:
    """Run all rules, or those for the family named by ``dataset``, and fail on any failing key."""
    selected_rules = rules.get_rules(dataset)
    facts = read_keyed_facts(spark, data_dir, selected_rules, base_year)
    summary = summarise(facts, selected_rules)
    failures = select_failures(
        reconcile(facts, selected_rules).withColumnRenamed("town_code", "area_code")
    )
    return ValidationResult(
        summary.drop("pin", "observed"),
        {"failing_keys": failures},
        {
            "accepted_differences": describe_exceptions(
                find_rule_exceptions(summary, selected_rules)
            )
        },
    )


def crossfact_check(
    spark: SparkSession,
    data_dir: str,
    dataset: str | None = None,
    base_year: int = BASE_YEAR,
) -> DataFrame:
    """Summarise the reconciliation results by rule, year and status.

    This is the summary of :func:`crossfact_gate` (``check-crossfact``), which also lists the
    failing keys and the reasons for the accepted differences, and fails if any key does.
    """
    selected_rules = rules.get_rules(dataset)
    facts = read_keyed_facts(spark, data_dir, selected_rules, base_year)
    return summarise(facts, selected_rules).drop("pin", "observed")


def crossfact_failures(
    spark: SparkSession,
    data_dir: str,
    dataset: str | None = None,
    base_year: int = BASE_YEAR,
) -> DataFrame:
    """Return every key that fails a reconciliation rule, largest difference first."""
    return crossfact_gate(spark, data_dir, dataset, base_year).blocking["failing_keys"]


def accepted_differences(
    spark: SparkSession, data_dir: str, base_year: int = BASE_YEAR
) -> DataFrame:
    """List each allowed exception with its reason, observed difference and whether it still passes.

    The pinned difference between national and municipal totals is listed as rule ``N_<family>``.
    """
    summary = summarise(
        read_keyed_facts(spark, data_dir, rules.ALL_RULES, base_year), rules.ALL_RULES
    )
    conservation = national_conservation(spark, data_dir, base_year=base_year)
    return describe_exceptions(
        find_rule_exceptions(summary, rules.ALL_RULES).unionByName(
            find_national_exceptions(conservation)
        )
    )


def rebin_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebin municipal and long-series age bands into common bands, top-coded at 85 and over."""
    reader = TableReader(spark, data_dir)
    return (
        with_age_band(reader.facts("age5year"), reader.lookup("code_labels"))
        .filter("age_band IS NOT NULL")
        .groupBy("area_code", "sex_code", "nationality_code", "age_band", "year")
        .agg(F.sum("amount").alias("persons"))
    )
