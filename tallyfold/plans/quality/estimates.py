"""Job that compares preliminary census counts with a forecast from historical data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.census.geography import BASE_YEAR, CENSUS_INTERVAL
from tallyfold.operators.forecast import MAX_NATURAL_GROWTH, forecast_next_census
from tallyfold.operators.indicators import AREA_YEAR_KEY, totals
from tallyfold.plans.indicators.inputs import towns
from tallyfold.runtime.workspace import checkpoint


def population_estimate(
    spark: SparkSession,
    data_dir: str,
    base_year: int = BASE_YEAR,
    max_growth: float = MAX_NATURAL_GROWTH,
) -> DataFrame:
    """Return forecast and preliminary municipal populations for the census after ``base_year``.

    The forecast is fitted without the preliminary counts, so a large difference flags a count for
    review. Log growth beyond ``max_growth`` in one period is treated as a boundary change rather
    than a trend.
    """
    next_year = base_year + CENSUS_INTERVAL
    series = checkpoint(
        totals(towns(spark, data_dir, base_year, "population"), AREA_YEAR_KEY)
    )
    preliminary = series.filter(F.col("year") == next_year).selectExpr(
        "area_code", "amount AS counted"
    )
    return (
        forecast_next_census(series, base_year, max_growth)
        .join(preliminary, "area_code", "left")
        .selectExpr(
            "area_code",
            f"amount AS population_{base_year}",
            f"estimate AS estimate_{next_year}",
            f"counted AS preliminary_{next_year}",
        )
    )
