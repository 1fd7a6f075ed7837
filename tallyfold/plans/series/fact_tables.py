"""Build fact tables from source tables so quality gates and indicators can run on a fresh build."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyfold.census.families import FAMILIES
from tallyfold.functions.areas import is_municipal, is_nation
from tallyfold.operators.panel import union_parts
from tallyfold.plans.geography.areas import read_event_table
from tallyfold.plans.series.assembly import with_national_totals, with_unknown_class
from tallyfold.plans.series.editions import Editions, load_editions
from tallyfold.runtime.concurrency import run_concurrently
from tallyfold.runtime.workspace import new_scratch_path
from tallyfold.sinks.versions import VersionedFolder
from tallyfold.sources.catalog import SourceTable, build_table_filter, read_catalog
from tallyfold.sources.tables import SCHEMAS, TableReader, get_fact_table_name


def edition_facts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    facts_dir: str | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Write the facts from all source tables to a data directory and read them back.

    The merger events, catalog and code lists are also copied, so ``facts_dir`` can serve as the
    ``data_dir`` of any job that reads the fact tables. All tables are committed atomically as a new
    version, so an interrupted run changes nothing. Batches are pre-aggregated into batch 0. The
    conformed editions in ``out_dir`` are reused.
    """
    tables = TableReader(spark, data_dir)
    out_dir = out_dir or new_scratch_path(spark, "build")
    versions = VersionedFolder(spark, facts_dir or new_scratch_path(spark, "facts"))
    version = versions.begin()
    output_reader = TableReader(spark, version.path)
    catalog = read_catalog(tables.read("source_tables"))
    fact_sources = [
        t for t in catalog if t.family in FAMILIES and t.tier in ("municipal", "long")
    ]
    editions = load_editions(tables, out_dir, fact_sources, refresh=refresh)
    sources_by_family: dict[str, list[SourceTable]] = {}
    for table in fact_sources:
        sources_by_family.setdefault(table.family, []).append(table)
    facts_df = union_parts(
        [_family_facts(editions, sources) for sources in sources_by_family.values()]
    ).selectExpr(
        "*", "amount AS persons", "amount AS households", "members AS household_members"
    )
    output_dfs = {name: tables.read(name) for name in ("code_labels", "source_tables")}
    for name in ("merger_events", "event_overrides"):
        output_dfs[name] = read_event_table(tables, name)
    for name in ("person_facts", "household_facts"):
        family_filter = F.col("family").isin(
            [family for family in FAMILIES if get_fact_table_name(family) == name]
        )
        output_dfs[name] = facts_df.filter(family_filter).select(
            StructType.fromDDL(SCHEMAS[name]).names
        )
    write_actions = [
        partial(df.write.parquet, output_reader.path(name))
        for name, df in output_dfs.items()
    ]
    run_concurrently(spark, write_actions)
    versions.commit(version)
    return output_reader.facts()


def _family_facts(editions: Editions, sources: list[SourceTable]) -> DataFrame:
    """Return one family's leaf-area facts, plus prefecture and national totals where available.

    If the long series and a municipal edition both cover a year, the long series takes precedence.
    The exception is editions whose national total may be derived: they keep that total because the
    leaf areas must sum to it. Each row carries its source table's status, so an unknown status
    shows up in the provenance check.
    """
    family_name = sources[0].family
    family = FAMILIES[family_name]
    municipal_sources = [table for table in sources if table.tier == "municipal"]
    long_sources = [table for table in sources if table.tier == "long"]
    df = union_parts(
        [
            with_national_totals(editions.rows(group), group, family)
            for group in (municipal_sources, long_sources)
            if group
        ]
    )
    is_preferred = build_table_filter(municipal_sources) == (
        is_nation() & F.lit(family.may_lack_nation)
    )
    is_best_available = is_preferred == F.bool_or(is_preferred).over(
        Window.partitionBy(is_nation(), "year")
    )
    totals_df = (
        df.filter(~is_municipal())
        .withColumn("best", is_best_available)
        .filter("best")
        .drop("best")
    )
    leaves_df = editions.rows(sources).filter(is_municipal() & F.col("is_leaf"))
    status_exprs = [
        F.when(build_table_filter([table]), table.data_status) for table in sources
    ]
    return with_unknown_class(
        union_parts([leaves_df, totals_df]), sources, family
    ).withColumns(
        {
            "family": F.lit(family_name),
            "batch_id": F.lit(0).cast("bigint"),
            "data_status": F.coalesce(*status_exprs).cast("string"),
        }
    )
