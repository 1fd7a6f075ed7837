"""Build the public extracts and validate them against the municipality allow-list."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.census.geography import (
    AREA_CODE_COLUMNS,
    BASE_YEAR,
    PUBLIC_MUNICIPALITIES,
)
from tallyfold.functions.areas import area_tier, is_municipal, prefecture_prefix
from tallyfold.gates import ValidationResult
from tallyfold.operators.fold import with_base_code
from tallyfold.plans.geography.areas import load_base_code_lookup
from tallyfold.runtime.lookups import Lookup
from tallyfold.runtime.workspace import new_scratch_path, write_table
from tallyfold.sinks.versions import VersionedFolder
from tallyfold.sources.release_folder import (
    ReleasePolicy,
    count_forbidden_codes,
    find_forbidden_codes,
)
from tallyfold.sources.tables import ALL_FACTS, TableReader


def public_extract(
    facts: DataFrame, closure: Lookup, policy: ReleasePolicy
) -> DataFrame:
    """Return all national and prefecture facts, plus those of the allowed municipalities.

    Each municipality's counts include the areas that were merged into it.
    """
    is_public = ~is_municipal() | F.col("base_code").isin(list(policy.allowed))
    return (
        with_base_code(facts, closure)
        .filter(is_public)
        .withColumns({"tier": area_tier(), "area_code": F.col("base_code")})
        .groupBy("tier", *ALL_FACTS.grain)
        .agg(*ALL_FACTS.sums())
        .select(
            "family",
            "tier",
            "area_code",
            F.when(F.col("tier") == "prefecture", prefecture_prefix()).alias(
                "pref_code"
            ),
            *ALL_FACTS.categories,
            "year",
            *ALL_FACTS.measures,
        )
    )


def release_gate(
    spark: SparkSession,
    folder: str,
    allowed: Sequence[str] = PUBLIC_MUNICIPALITIES,
    columns: Sequence[str] = AREA_CODE_COLUMNS,
    with_csv: bool = False,
) -> ValidationResult:
    """Fail if any dataset in ``folder`` contains a municipality that is not on the allow-list."""
    return find_forbidden_codes(
        spark, folder, ReleasePolicy(allowed, columns, with_csv)
    )


def site_gate(
    spark: SparkSession,
    folder: str,
    allowed: Sequence[str] = PUBLIC_MUNICIPALITIES,
    columns: Sequence[str] = AREA_CODE_COLUMNS,
    with_csv: bool = False,
) -> ValidationResult:
    """Audit each site file before deployment, including hidden files, and fail on forbidden codes."""
    return count_forbidden_codes(
        spark, folder, ReleasePolicy(allowed, columns, with_csv)
    )


def dashboard_release(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    allowed: Sequence[str] = PUBLIC_MUNICIPALITIES,
    base_year: int = BASE_YEAR,
) -> DataFrame:
    """Write the public extracts, partitioned by family and tier, and return them as read back.

    The extracts are first staged outside ``out_dir`` and scanned for forbidden codes, so a rejected
    release leaves nothing in the served directory. Earlier versions are never deleted; any that
    violates a narrowed allow-list is logged as an error so that it can be expired.
    """
    closure = load_base_code_lookup(spark, data_dir, base_year)
    extract = public_extract(
        TableReader(spark, data_dir).facts(), closure, ReleasePolicy(allowed)
    )
    partition_cols = ["family", "tier"]
    draft_path = new_scratch_path(spark, "dashboard-draft")
    draft_df = write_table(
        extract.hint("rebalance", *partition_cols), draft_path, partition_cols
    )
    release_gate(spark, draft_path, allowed).require()
    releases = VersionedFolder(
        spark, f"{out_dir or new_scratch_path(spark, 'release')}/dashboard"
    )
    if releases.latest():
        release_gate(spark, releases.root, allowed).report()
    release = releases.begin()
    published_df = write_table(draft_df, release.path, partition_cols)
    releases.commit(release)
    return published_df
