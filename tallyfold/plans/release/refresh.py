"""Refresh a published series from revised sources and report the changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyfold.census.datasets import DATASET_SPECS
from tallyfold.errors import require_choice
from tallyfold.plans.ingest.downloads import get_download_folder
from tallyfold.plans.series.build import build_series, get_dataset_root
from tallyfold.sinks.download_store import DownloadStore
from tallyfold.sinks.publish import open_dataset
from tallyfold.sources.tables import TableReader

POPULATION_SERIES = "population_series_publish"

_KEY = ["area_code", "sex_code", "year"]


def take_in_revisions(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Ingest the downloads that have new pages and report which of them were revised.

    Nothing is published. The next build re-conforms only the tables whose values or dictionaries
    have changed.
    """
    store = DownloadStore(spark, get_download_folder(out_dir))
    previous_load = store.last_load()
    store.ingest(TableReader(spark, data_dir).read("cube_pages"), refresh=True)
    return store.changes(since=previous_load)


def refresh_series(
    spark: SparkSession, data_dir: str, out_dir: str, dataset: str = POPULATION_SERIES
) -> DataFrame:
    """Republish a population series from the latest pages and return the counts that changed.

    ``out_dir`` must contain an existing release, which stays readable until the new one is complete.
    ``change`` is ``added``, ``removed`` or ``revised``; changes to names or levels alone are ignored.
    Only the downloads with new pages are parsed, and only the tables they revise are conformed.
    """
    require_choice(
        dataset,
        [name for name in DATASET_SPECS if DATASET_SPECS[name].preliminary],
        "dataset",
    )
    previous_df = open_dataset(spark, get_dataset_root(out_dir, dataset)).rows()
    refreshed_df = build_series(spark, data_dir, [dataset], out_dir, refresh=True)[
        dataset
    ].require()

    def select_value_struct(release_df: DataFrame, alias: str) -> DataFrame:
        return release_df.selectExpr(
            *_KEY, f"struct(population, data_status) AS {alias}"
        )

    return (
        select_value_struct(previous_df, "before")
        .join(select_value_struct(refreshed_df, "after"), _KEY, "full")
        .filter(
            "before IS NULL OR after IS NULL OR before.population IS DISTINCT FROM after.population"
        )
        .selectExpr(
            *_KEY,
            "before.population AS population_before",
            "after.population AS population_after",
            "nvl(after.population, 0) - nvl(before.population, 0) AS diff",
            "nvl2(before, nvl2(after, 'revised', 'removed'), 'added') AS change",
            "nvl(after, before).data_status AS data_status",
        )
    )
