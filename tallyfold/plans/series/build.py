"""Resumable entry point for building and publishing series.

Under ``out_dir``, ``sources`` holds the ingested downloads and conformed editions, ``datasets`` the
published versions and ``builds`` a record of each completed build.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.census.datasets import DATASET_SPECS, DatasetSpec
from tallyfold.census.geography import BASE_YEAR
from tallyfold.errors import require_choice
from tallyfold.facts import FactSpec
from tallyfold.gates import ValidationResult
from tallyfold.operators.panel import select_scope, union_parts
from tallyfold.operators.rollup import ROLLUP_LEVELS
from tallyfold.plans.geography.areas import load_base_code_lookup
from tallyfold.plans.series.assembly import (
    MERGER_MODES,
    MODES,
    Boundaries,
    assemble_family,
)
from tallyfold.plans.series.editions import Editions, load_editions
from tallyfold.runtime import files
from tallyfold.runtime.concurrency import run_concurrently
from tallyfold.runtime.partitions import estimate_num_partitions
from tallyfold.runtime.workspace import new_scratch_path
from tallyfold.sinks.publish import open_dataset, publish
from tallyfold.sinks.versions import VersionedFolder
from tallyfold.sources.catalog import Attribution, SourceTable, read_catalog
from tallyfold.sources.tables import TableReader


def build_series(
    spark: SparkSession,
    data_dir: str,
    datasets: Sequence[str] = tuple(DATASET_SPECS),
    out_dir: str | None = None,
    *,
    mode: str | None = None,
    base_year: int = BASE_YEAR,
    refresh: bool = False,
) -> dict[str, ValidationResult]:
    """Publish the named series as Parquet and CSV with their citations.

    To resume an interrupted build, call this again with the same arguments: datasets it already
    published are kept and the rest are built. Once a build completes, the next one republishes
    everything so that corrected merger events take effect.

    Args:
        mode: Overrides each series' default mode for combining municipal editions; see
            :func:`~tallyfold.plans.series.assembly.assemble_family`. Ignored for long series.
        refresh: Check the source tables already stored in ``out_dir`` for changes and reprocess
            those that changed.

    Returns:
        For each series, its rows read back from storage and any blocking validation findings.
    """
    for name in datasets:
        require_choice(name, DATASET_SPECS, "dataset")
    if mode is not None:
        require_choice(mode, MODES, "mode")
    tables = TableReader(spark, data_dir)
    out_dir = out_dir or new_scratch_path(spark, "build")
    modes = {name: DATASET_SPECS[name].mode_for(mode) for name in datasets}
    catalog = read_catalog(tables.read("source_tables"))
    targets = [
        _BuildTarget(
            name, family, modes[name], DATASET_SPECS[name].sources(catalog, family)
        )
        for name in modes
        for family in DATASET_SPECS[name].families
    ]
    sources = [table for target in targets for table in target.sources]

    def load_boundaries() -> Boundaries | None:
        if set(modes.values()).isdisjoint(MERGER_MODES):
            return None
        return Boundaries(base_year, load_base_code_lookup(spark, data_dir, base_year))

    editions, boundaries = run_concurrently(
        spark,
        [
            partial(load_editions, tables, out_dir, sources, refresh=refresh),
            load_boundaries,
        ],
    )
    build_versions = VersionedFolder(spark, f"{out_dir}/builds")
    build_version = build_versions.begin()
    context = _BuildContext(tables, out_dir, build_version.number, editions, boundaries)
    results = run_concurrently(
        spark, [partial(context.release, target) for target in targets]
    )
    summary = json.dumps({"modes": modes, "base_year": base_year}, indent=2)
    files.write_text(spark, f"{build_version.path}/build.json", summary)
    build_versions.commit(build_version)
    return {
        name: _union_results(
            [result for target, result in zip(targets, results) if target.name == name]
        )
        for name in modes
    }


def get_dataset_root(out_dir: str, *name_parts: str) -> str:
    """Return the root directory of a dataset's versions, given its series name and qualifiers."""
    return f"{out_dir}/datasets/{'-'.join(name_parts)}"


def list_datasets(results: Mapping[str, ValidationResult]) -> ValidationResult:
    """Summarize the counts, year range and checksum of each series from :func:`build_series`."""
    measure_dfs = [
        result.rows.selectExpr(
            f"'{name}' AS dataset",
            "area_code",
            "year",
            f"{FactSpec.of(result.rows).measures[0]} AS figure",
        )
        for name, result in results.items()
    ]
    summary_df = (
        union_parts(measure_dfs)
        .groupBy("dataset")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("area_code").alias("n_areas"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.expr("sum(nvl(figure, 0)) AS measure_sum"),
        )
    )
    blocking_findings = {
        f"{name}-{finding}": df
        for name, result in results.items()
        for finding, df in result.blocking.items()
    }
    return ValidationResult(summary_df, blocking_findings)


def build_gate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    datasets: Sequence[str] = tuple(DATASET_SPECS),
    mode: str | None = None,
    base_year: int = BASE_YEAR,
    refresh: bool = False,
) -> ValidationResult:
    """Build and publish series, and return a summary that fails validation if any was blocked."""
    results = build_series(
        spark,
        data_dir,
        datasets,
        out_dir,
        mode=mode,
        base_year=base_year,
        refresh=refresh,
    )
    return list_datasets(results)


def build_all_datasets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and publish every series, and summarize the counts and year range of each output."""
    return build_gate(spark, data_dir, out_dir).report()


@dataclass(frozen=True)
class _BuildTarget:
    """One family of one series, with its build mode and source tables."""

    name: str
    family: str
    mode: str
    sources: list[SourceTable]

    @property
    def series(self) -> DatasetSpec:
        return DATASET_SPECS[self.name]


@dataclass(frozen=True)
class _BuildContext:
    """State shared by all datasets in a build. A resumed build keeps its original ``number``."""

    tables: TableReader
    out_dir: str
    number: int
    editions: Editions
    boundaries: Boundaries | None

    def release(self, target: _BuildTarget) -> ValidationResult:
        """Publish each scope of a target, unless this build has already published them all."""
        spark, tag = self.tables.spark, self._tag(target)
        roots = [self._root(target, scope) for scope in target.series.scopes]
        if all(VersionedFolder(spark, root).ends_with(tag) for root in roots):
            result = ValidationResult(
                union_parts([open_dataset(spark, root).rows() for root in roots])
            )
        else:
            labels_df = self.tables.lookup("code_labels")
            num_partitions = estimate_num_partitions(self.editions.rows(target.sources))
            assembly_args = target.sources, target.series, target.mode
            assembled = assemble_family(
                self.editions,
                *assembly_args,
                labels_df,
                self.boundaries,
                num_partitions,
            )
            n_files = None if target.mode in ROLLUP_LEVELS else num_partitions
            publish_actions = [
                partial(self._publish, target, assembled, scope, n_files)
                for scope in target.series.scopes
            ]
            result = _union_results(run_concurrently(spark, publish_actions))
        if len(target.series.families) > 1:
            return replace(
                result, rows=result.rows.selectExpr(f"'{target.family}' AS family", "*")
            )
        return result

    def _publish(
        self,
        target: _BuildTarget,
        assembled: ValidationResult,
        scope: str,
        n_files: int | None,
    ) -> ValidationResult:
        attributes = {"mode": target.mode}
        if target.mode in MERGER_MODES:
            attributes["base_year"] = self.boundaries.year
        return publish(
            replace(assembled, rows=select_scope(assembled.rows, scope)),
            self._root(target, scope),
            Attribution.combine(
                self.editions.credits(target.sources), target.series.title
            ),
            attributes=attributes,
            credits=self.editions.descriptions(target.sources),
            n_files=n_files,
            tag=self._tag(target),
        )

    def _root(self, target: _BuildTarget, scope: str) -> str:
        """Return the dataset path, which includes non-default options so variants never collide."""
        name_parts = [target.name, *target.series.parts()[target.family, scope]]
        if target.mode != target.series.mode:
            name_parts.append(target.mode)
        if target.mode in MERGER_MODES and self.boundaries.year != BASE_YEAR:
            name_parts.append(str(self.boundaries.year))
        return get_dataset_root(self.out_dir, *name_parts)

    def _tag(self, target: _BuildTarget) -> str:
        """Return a version tag identifying this build and the exact source loads it reads."""
        load_paths = "\n".join(sorted(self.editions.folders(target.sources)))
        return (
            f"build{self.number}-{hashlib.sha256(load_paths.encode()).hexdigest()[:8]}"
        )


def _union_results(parts: Sequence[ValidationResult]) -> ValidationResult:
    """Union the rows of all parts and merge the blocking findings of those that failed."""
    failed_parts = [part for part in parts if part.errors]
    blocking_findings = {
        name: df for part in failed_parts for name, df in part.blocking.items()
    }
    return ValidationResult(
        union_parts([part.rows for part in parts]), blocking_findings
    )
