"""Tests for population forecasts and successor suggestions, evaluated on held-out data."""

from __future__ import annotations

from statistics import median

import pytest
from pyspark.sql import functions as F

from tallyfold.operators.forecast import forecast_next_census
from tallyfold.plans.quality.estimates import population_estimate
from tallyfold.plans.quality.geography import orphan_successor_suggestions
from tests.support import multiset, collect_rows, write_census

SERIES_SCHEMA = "area_code string, year smallint, amount bigint"
YEARS = range(1980, 2030, 5)


def test_estimates_outperform_carry_forward_baseline(spark, large_census):
    towns = population_estimate(spark, large_census).collect()
    towns_with_actuals = [town for town in towns if town.preliminary_2025]

    def median_relative_error(column: str) -> float:
        return median(
            abs(town[column] / town.preliminary_2025 - 1) for town in towns_with_actuals
        )

    assert len(towns_with_actuals) > 100
    assert all(0 < town.estimate_2025 < 2 * town.population_2020 for town in towns)
    assert median_relative_error("estimate_2025") < min(
        0.03, median_relative_error("population_2020") / 2
    )


@pytest.fixture(scope="module")
def steady_towns(frame):
    trend_rows = [
        (f"{rate}%", year, round(1e6 * (1 + rate / 100) ** period))
        for rate in range(-8, 9)
        for period, year in enumerate(YEARS)
    ]
    level_shift_rows = [
        ("jumped", year, 1000 if year < 2020 else 3000) for year in YEARS
    ]
    sparse_rows = [
        ("new", 2020, 50),
        ("gaps", 1980, 50),
        ("gaps", 2015, None),
        ("gaps", 2020, 50),
    ]
    return frame(
        SERIES_SCHEMA,
        *trend_rows,
        *level_shift_rows,
        *sparse_rows,
        ("empty", 2020, 0),
        ("gone", 2015, 5),
    )


def test_forecast_extrapolates_trends_but_not_level_shifts(steady_towns):
    estimates = dict(
        forecast_next_census(steady_towns, 2020)
        .select("area_code", "estimate")
        .collect()
    )
    actuals = dict(
        steady_towns.filter("year = 2025").select("area_code", "amount").collect()
    )
    assert estimates == pytest.approx({**actuals, "new": 50, "gaps": 50}, rel=0.005)


def test_forecast_is_independent_of_future_data_and_partitioning(
    steady_towns, as_if_large
):
    altered = steady_towns.withColumn(
        "amount", F.expr("IF(year = 2025, 1, amount)")
    ).repartition(5)
    assert collect_rows(forecast_next_census(altered, 2020)) == collect_rows(
        forecast_next_census(steady_towns, 2020)
    )


def test_single_observation_is_carried_forward(frame):
    assert collect_rows(
        forecast_next_census(frame(SERIES_SCHEMA, ("A", 2020, 7)), 2020)
    ) == multiset(("A", 7, 7.0))


def test_each_evidence_type_produces_successor_suggestion(spark, tmp_path):
    def make_population_rows(code, *counts):
        base_row = {"family": "population", "sex_code": "0", "area_code": code}
        return [
            {**base_row, "year": y, "persons": n} for y, n in zip(YEARS[5:], counts)
        ]

    # This notice is synthetic test data.
    notice = ("01301", None, None, "2012-04-01", "甲町(01301)と丙市(02201)の境界変更")
    data_dir = write_census(
        tmp_path,
        person_facts=[
            *make_population_rows("01301", 400, 500),
            *make_population_rows("01309", 100),
            *make_population_rows("01302", 1000, 1000, 5000, 5000),
            *make_population_rows("01500", 1000, 1000, 1500, 1500),
            *make_population_rows("01600", 1000, 1000, 1000, 1500),
            *make_population_rows("02201", 1000, 1000, 1000, 1000),
            *make_population_rows("03301", 70),
        ],
        merger_events=[("01309", "01301", 2007)],
        boundary_notices=[notice],
    )
    suggestions = orphan_successor_suggestions(spark, data_dir)
    assert collect_rows(
        suggestions, "old_code", "choice", "successor_code", "year", "evidence"
    ) == multiset(
        ("01301", 1, "01500", 2015, "size"),
        ("01301", 2, "01302", 2015, "code"),
        ("01301", 3, "02201", 2015, "notice"),
        ("03301", 1, None, 2010, None),
    )
