"""Combine a family's conformed editions into one labelled time series."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.census.datasets import DatasetSpec
from tallyfold.census.families import FactFamily
from tallyfold.facts import AREA_ATTRIBUTES, FactSpec
from tallyfold.functions.areas import is_current
from tallyfold.gates import ValidationResult
from tallyfold.operators import panel
from tallyfold.operators.conform import CONFORMED_SPEC
from tallyfold.operators.fold import crosswalk, fold
from tallyfold.operators.labels import join_labels
from tallyfold.operators.rollup import ROLLUP_LEVELS, roll_up
from tallyfold.operators.totals import add_remainder, add_missing_national_totals
from tallyfold.plans.series.editions import Editions
from tallyfold.runtime.lookups import Lookup
from tallyfold.sources.catalog import SourceTable, build_table_filter

# These modes keep areas at every level; the others start from the leaf areas.
UNION_MODES = ("union", "intersection", "grid")
MERGER_MODES = ("fold", "crosswalk")
MODES = (*UNION_MODES, *MERGER_MODES, *ROLLUP_LEVELS)


@dataclass(frozen=True)
class Boundaries:
    """A base year and the transitive closure of mergers that maps area codes to that year."""

    year: int
    closure: Lookup


def assemble_family(
    editions: Editions,
    sources: Sequence[SourceTable],
    dataset_spec: DatasetSpec,
    mode: str,
    labels_df: DataFrame,
    boundaries: Boundaries | None,
    num_partitions: int | None = None,
) -> ValidationResult:
    """Build one family of ``dataset_spec`` from the stored ``editions`` of its ``sources``.

    Editions that overlap each other or the preliminary count are rejected. The modes are:

    - ``union``: all areas from all editions, each on its own year's boundaries;
    - ``intersection``: the union, restricted to areas present in every year;
    - ``grid``: every combination of area and year, with nulls where the area did not exist;
    - ``fold``: leaf areas aggregated to ``boundaries``, using ``num_partitions`` if given;
    - ``crosswalk``: unaggregated leaf areas, mapped to their municipality on ``boundaries``;
    - ``prefecture`` and ``region``: leaf areas rolled up to that level.
    """
    family_name = sources[0].family
    family = dataset_spec.family(family_name)
    spec = family.spec
    editions_df = editions.rows(sources).filter(
        ~F.col("area_code").isin(list(dataset_spec.without_areas))
    )
    unique_key = spec.grain if _may_overlap(editions, sources, family) else None

    def select_facts(df: DataFrame) -> DataFrame:
        return df.withColumn("family", F.lit(family_name)).select(
            *spec.columns, "is_current"
        )

    is_confirmed = build_table_filter(
        [table for table in sources if table.data_status == panel.CONFIRMED]
    )
    confirmed_df = editions_df.filter(is_confirmed)
    if mode in UNION_MODES:
        confirmed_df = with_national_totals(confirmed_df, sources, family)
    else:
        confirmed_df = confirmed_df.filter("is_leaf")
    facts_df = select_facts(with_unknown_class(confirmed_df, sources, family))
    if unique_key:
        panel.require_unique(facts_df, unique_key)
    result = _apply_mode(facts_df, spec, mode, labels_df, boundaries, num_partitions)
    series_df = result.rows
    if dataset_spec.preliminary:
        series_df = panel.append_preliminary(
            series_df, select_facts(editions_df.filter(~is_confirmed)), unique_key
        )
    if mode == "crosswalk":
        series_df = crosswalk(
            series_df, boundaries.closure, spec, boundaries.year, named_by=facts_df
        )
    return replace(
        result,
        rows=present(
            series_df, family, dataset_spec.class_scheme or family_name, labels_df
        ),
    )


def present(
    facts_df: DataFrame,
    family: FactFamily,
    class_scheme: str,
    labels_df: DataFrame,
    leading_cols: Sequence[str] = (),
) -> DataFrame:
    """Rename fact columns to the published schema and add a label column after each code."""
    columns = [*leading_cols, "area_code", *AREA_ATTRIBUTES]
    for code_col, axis in family.axes.items():
        is_class = code_col == "class_code"
        label_cols = {axis: "label"}
        if is_class and family.is_tree:
            label_cols[f"{axis}_level"] = "level"
        facts_df = join_labels(
            facts_df,
            labels_df,
            F.lit(class_scheme if is_class else axis),
            code_col,
            **label_cols,
        )
        columns += [f"{code_col} AS {axis}_code", *label_cols]
    measure_exprs = [
        f"{measure} AS {name}" for measure, name in family.measures.items()
    ]
    optional_cols = [
        name
        for name in ("base_code", "base_name", "data_status")
        if name in facts_df.columns
    ]
    return facts_df.selectExpr(
        *columns, "year", *measure_exprs, "is_current", *optional_cols
    )


def with_national_totals(
    editions_df: DataFrame, sources: Sequence[SourceTable], family: FactFamily
) -> DataFrame:
    """Add national totals to municipal editions that do not report them."""
    if family.may_lack_nation and all(table.tier == "municipal" for table in sources):
        return add_missing_national_totals(editions_df, CONFORMED_SPEC)
    return editions_df


def with_unknown_class(
    editions_df: DataFrame, sources: Sequence[SourceTable], family: FactFamily
) -> DataFrame:
    """Derive the unknown class for tables flagged with ``derive_unknown`` in the catalog."""
    flagged_tables = [table for table in sources if table.derive_unknown]
    if family.unknown and flagged_tables:
        return add_remainder(
            editions_df,
            CONFORMED_SPEC,
            family.unknown,
            build_table_filter(flagged_tables),
        )
    return editions_df


def _may_overlap(
    editions: Editions, sources: Sequence[SourceTable], family: FactFamily
) -> bool:
    """Return whether any combination of codes and year is reported or derived more than once.

    If not, no area can have duplicate keys, so the uniqueness check and its shuffle can be skipped.
    """
    coverage = []
    for table in sources:
        table_coverage = editions.stored[table.table_id].coverage
        coverage += table_coverage
        if family.unknown and table.derive_unknown:
            totals = (
                codes
                for codes in table_coverage
                if codes["class_code"] == family.unknown.total
            )
            coverage += [
                codes | {"class_code": family.unknown.code} for codes in totals
            ]
    distinct_keys = {
        tuple(codes[column] for column in (*family.axes, "year")) for codes in coverage
    }
    return len(distinct_keys) < len(coverage)


def _apply_mode(
    facts_df: DataFrame,
    spec: FactSpec,
    mode: str,
    labels_df: DataFrame,
    boundaries: Boundaries | None,
    num_partitions: int | None,
) -> ValidationResult:
    if mode in ROLLUP_LEVELS:
        return roll_up(facts_df, labels_df, spec, mode)
    if mode == "fold":
        facts_df = fold(
            facts_df, boundaries.closure, spec, boundaries.year, num_partitions
        )
    elif mode == "intersection":
        facts_df = panel.balance_panel(facts_df, spec)
    elif mode == "grid":
        facts_df = panel.complete_grid(facts_df, spec).drop("observed")
        facts_df = facts_df.withColumn("is_current", is_current())
    return ValidationResult(facts_df)
