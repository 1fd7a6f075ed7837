"""One job per series. Each builds and publishes its series, then reads the rows back.

See :func:`~tallyfold.plans.series.build.build_series` for other modes and base years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyfold.gates import ValidationResult
from tallyfold.plans.series.build import build_series

# Jobs that build a series in a non-default mode.
VARIANTS = {
    "population_crosswalk_series": ("population_series_publish", "crosswalk"),
    "population_grid_series": ("population_series_publish", "grid"),
}


def series_gate(
    job: str, spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> ValidationResult:
    """Build and publish the series for ``job``, and return its rows and any blocking findings."""
    dataset, mode = VARIANTS.get(job, (job, None))
    return build_series(spark, data_dir, [dataset], out_dir, mode=mode)[dataset]


def _publish(
    job: str, spark: SparkSession, data_dir: str, out_dir: str | None
) -> DataFrame:
    return series_gate(job, spark, data_dir, out_dir).report()


def population_series_publish(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish municipal population by sex on current boundaries, plus the preliminary count."""
    return _publish("population_series_publish", spark, data_dir, out_dir)


def population_crosswalk_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish municipal population as reported, mapping each area to its current municipality."""
    return _publish("population_crosswalk_series", spark, data_dir, out_dir)


def population_grid_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish a full population grid by area, confirmed year and sex, plus preliminary counts."""
    return _publish("population_grid_series", spark, data_dir, out_dir)


def population_raw_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish population by sex for every area of every edition, on its own year's boundaries."""
    return _publish("population_raw_series", spark, data_dir, out_dir)


def age3_municipal_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish municipal population by three age classes and sex, deriving the unknown age class."""
    return _publish("age3_municipal_series", spark, data_dir, out_dir)


def age5_municipal_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish municipal population by five-year age band, sex and nationality."""
    return _publish("age5_municipal_series", spark, data_dir, out_dir)


def daynight_municipal_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish resident and daytime population by municipality."""
    return _publish("daynight_municipal_series", spark, data_dir, out_dir)


def households_municipal_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish municipal household counts by household type, with member counts where reported."""
    return _publish("households_municipal_series", spark, data_dir, out_dir)


def family_type_municipal_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish municipal household counts by family type, deriving the unknown type if missing."""
    return _publish("family_type_municipal_series", spark, data_dir, out_dir)


def labor_municipal_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish municipal population by labour status and sex."""
    return _publish("labor_municipal_series", spark, data_dir, out_dir)


def industry_municipal_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish municipal worker counts by industry and sex."""
    return _publish("industry_municipal_series", spark, data_dir, out_dir)


def occupation_municipal_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish municipal worker counts by the twelve occupation groups and sex."""
    return _publish("occupation_municipal_series", spark, data_dir, out_dir)


def population_prefecture_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish a century of prefecture population by sex, plus the preliminary count."""
    return _publish("population_prefecture_series", spark, data_dir, out_dir)


def daynight_prefecture_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish resident and daytime population by prefecture, rolled up from municipalities."""
    return _publish("daynight_prefecture_series", spark, data_dir, out_dir)


def age3_prefecture_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish a century of prefecture population by three age classes."""
    return _publish("age3_prefecture_series", spark, data_dir, out_dir)


def age5_long_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish a century of national and prefecture population by five-year age band and sex."""
    return _publish("age5_long_series", spark, data_dir, out_dir)


def households_long_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish national and prefecture household and member counts by household type."""
    return _publish("households_long_series", spark, data_dir, out_dir)


def family_type_long_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish national and prefecture household and member counts by family type."""
    return _publish("family_type_long_series", spark, data_dir, out_dir)


def labor_long_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish national and prefecture population by labour status and sex."""
    return _publish("labor_long_series", spark, data_dir, out_dir)


def industry_long_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish national and prefecture worker counts by industry and sex."""
    return _publish("industry_long_series", spark, data_dir, out_dir)


def occupation_long_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish national and prefecture workers by occupation, split by old or new classification."""
    return _publish("occupation_long_series", spark, data_dir, out_dir)
