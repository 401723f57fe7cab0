"""Side-by-side model fits, the model store, walk-forward folds, forecast intervals and the backtest."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.operators import  series_models
from panelcast.plans import series

MONDAY = dt.date(2013, 1, 7)


def walked(forest, row):
    total = forest.base[0]
    for node in forest.roots:
        while forest.left[node] != node:
            node = forest.left[node] + int(row[forest.feature[node]] > forest.threshold[node])
        total += forest.value[node]
    return total


def weekly(spark, values, filled=()):
    return spark.createDataFrame([(1, "f", MONDAY + dt.timedelta(weeks=i), float(v), i in filled) for i, v in enumerate(values)],
                                 "store_nbr long, family string, date date, sales_weekly double, filled boolean")


def test_intervals_of_a_repeating_and_a_short_series(spark):
    season = [50 + 40 * np.sin(i / 8) for i in range(52)]
    for weeks in (104, 156, 170):
        rows = series_models.forecast_intervals(weekly(spark, (season * 4)[:weeks])).collect()
        assert len(rows) == 24
        for r in rows:
            want = season[(weeks + r.step - 1) % 52]
            assert r.date == MONDAY + dt.timedelta(weeks=weeks + r.step - 1)
            assert r.lower <= r.forecast <= r.upper and r.forecast == pytest.approx(want, rel=0.01)
            assert max(r.forecast - r.lower, r.upper - r.forecast) <= max(0.01 * r.forecast, 0.01)
    short = series_models.forecast_intervals(weekly(spark, season)).collect()
    assert len(short) == 24 and all(r.forecast is r.lower is r.upper is None for r in short)


def test_most_actuals_lie_inside_their_interval(spark, small_dir):
    inside = F.avg(F.col("actual").between(F.col("lower"), F.col("upper")).cast("int")).alias("share")
    for r in series.forecast_intervals(spark, small_dir).where("forecast IS NOT NULL").groupBy("model").agg(inside).collect():
        assert r.share >= 0.85


def test_filled_weeks_are_no_actuals(spark):
    values = [20 + i % 52 for i in range(120)]
    cutoff = (MONDAY + dt.timedelta(weeks=112)).isoformat()
    rows = series_models.rolling_origin_backtest(weekly(spark, values, filled={114}), cutoff, (1, 3)).collect()
    weeks = {(r.horizon, (r.target_date - MONDAY).days // 7) for r in rows}
    assert weeks == {(1, i) for i in range(112, 120) if i != 114} | {(3, i) for i in range(115, 120)}


def test_series_without_a_model_have_a_status(spark):
    rng = np.random.default_rng(5)
    values = {"long": rng.random(130), "flat": np.ones(130), "short": rng.random(30)}
    rows = [(1, name, MONDAY + dt.timedelta(weeks=i), float(v)) for name, y in values.items() for i, v in enumerate(y)]
    fits = series_models.sarima_fit(spark.createDataFrame(rows, "store_nbr long, family string, date date, y double")).collect()
    assert {r.family: (r.status, r.resid is None) for r in fits} == {"long": ("ok", False), "flat": ("constant", True), "short": ("too_short", True)}
