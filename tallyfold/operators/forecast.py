"""Forecast each area's next census count from the historical growth of all areas.

The model is a ridge regression, pooled over all areas and years, of an area's next log growth on
its own latest, recent and long-term growth. Fitting takes one aggregation, which returns a matrix
of a few dozen numbers regardless of the number of areas.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.census.geography import CENSUS_INTERVAL

FEATURES = ("constant", "latest", "recent", "lifelong")
RECENT_PERIODS = 3

# Log growth per period beyond this is an outlier: an unrecorded boundary change or missing data.
MAX_NATURAL_GROWTH = 0.25

# With little training data, the weights fall back to extrapolating the recent trend.
PRIOR_WEIGHTS = (0.0, 0.0, 1.0, 0.0)
PRIOR_STRENGTH = 0.01


def forecast_next_census(
    series: DataFrame, last_year: int, max_growth: float = MAX_NATURAL_GROWTH
) -> DataFrame:
    """Return the next census ``estimate`` for each area that was populated in ``last_year``.

    ``series`` has one ``amount`` per ``area_code`` and ``year``, on constant boundaries. Years
    after ``last_year`` are ignored. Periods whose absolute log growth exceeds ``max_growth`` are
    excluded from both training and prediction; pass infinity to include all periods.
    """
    features_df = build_growth_features(
        series.filter(F.col("year") <= last_year), max_growth
    )
    weights = fit_weights(features_df)
    predicted_growth = sum(
        F.col(feature) * weight for feature, weight in zip(FEATURES, weights)
    )
    return features_df.filter(F.col("year") == last_year).select(
        "area_code",
        "amount",
        (F.col("amount") * F.exp(predicted_growth)).alias("estimate"),
    )


def build_growth_features(
    series: DataFrame, max_growth: float = MAX_NATURAL_GROWTH
) -> DataFrame:
    """Build point-in-time growth features and the ``next_growth`` label for each positive count."""
    window = Window.partitionBy("area_code").orderBy("year")
    periods = (F.col("year") - F.lag("year").over(window)) / CENSUS_INTERVAL
    log_growth = F.log(F.col("amount") / F.lag("amount").over(window)) / periods
    long_term = F.coalesce(F.avg("growth").over(window), F.lit(0.0))
    recent = F.coalesce(
        F.avg("growth").over(window.rowsBetween(1 - RECENT_PERIODS, 0)), long_term
    )
    return (
        series.filter("amount > 0")
        .withColumn("growth", F.when(F.abs(log_growth) <= max_growth, log_growth))
        .withColumns(
            {
                "constant": F.lit(1.0),
                "latest": F.coalesce("growth", recent),
                "recent": recent,
                "lifelong": long_term,
                "next_growth": F.lead("growth").over(window),
            }
        )
    )


def fit_weights(features_df: DataFrame) -> list[float]:
    """Solve the normal equations for the weights of ``FEATURES``.

    The products are summed as decimals because floating-point sums are order-dependent and would
    make the estimates vary with the partitioning.
    """
    agg_exprs = [
        F.expr(f"nvl(sum(CAST({row} * {column} AS DECIMAL(18, 15))), 0)")
        for row in FEATURES
        for column in (*FEATURES, "next_growth")
    ]
    sums_row = features_df.filter("next_growth IS NOT NULL").agg(*agg_exprs).first()
    moments = np.array(sums_row, dtype=float).reshape(len(FEATURES), -1)
    gram = moments[:, :-1] + PRIOR_STRENGTH * np.eye(len(FEATURES))
    target = moments[:, -1] + PRIOR_STRENGTH * np.array(PRIOR_WEIGHTS)
    return np.linalg.solve(gram, target).tolist()
