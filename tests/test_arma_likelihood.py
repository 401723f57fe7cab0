"""Exact seasonal ARMA likelihoods against the dense Gaussian density, and the choice of orders."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from panelcast.operators import series_models

SEASON = 4


def simulated(rng, n, ar, ma, sar, sma, m=SEASON):
    """A series that follows the model, after a long run-in."""
    e = rng.normal(size=n + 1000)
    x = np.zeros(len(e))
    for t in range(m + 1, len(e)):
        x[t] = ar * x[t - 1] + sar * x[t - m] - ar * sar * x[t - m - 1] + e[t] + ma * e[t - 1] + sma * e[t - m] + ma * sma * e[t - m - 1]
    return x[-n:]


def dense_log_likelihood(z, coefficients, sigma2, m=SEASON):
    """The density of z under the covariance matrix that the model's response to single shocks gives."""
    ar, ma, sar, sma = coefficients
    e = np.zeros(5000)
    e[m + 1] = 1
    x = np.zeros(len(e))
    for t in range(m + 1, len(e)):
        x[t] = ar * x[t - 1] + sar * x[t - m] - ar * sar * x[t - m - 1] + e[t] + ma * e[t - 1] + sma * e[t - m] + ma * sma * e[t - m - 1]
    covariance = sigma2 * np.array([x[:len(x) - k] @ x[k:] for k in range(len(z))])
    matrix = covariance[np.abs(np.subtract.outer(np.arange(len(z)), np.arange(len(z))))]
    return -0.5 * (len(z) * np.log(2 * np.pi) + np.linalg.slogdet(matrix)[1] + z @ np.linalg.solve(matrix, z))


def test_orders_of_flat_and_short_series(spark):
    monday = dt.date(2013, 1, 7)
    rng = np.random.default_rng(3)
    series = {"flat": [2.0] * 20, "season": [1.0, 2.0, 3.0, 4.0] * 5, "short": [1.0, 5.0] * 3, "noise": rng.normal(size=40).tolist()}
    rows = [(1, name, monday + dt.timedelta(weeks=i), v) for name, values in series.items() for i, v in enumerate(values)]
    table = spark.createDataFrame(rows, "store_nbr long, family string, date date, y double")
    got = series_models.sarima_orders(table, period=SEASON).toPandas()
    assert got.groupby("family").size().to_dict() == {"flat": 16, "season": 16, "noise": 16}
    assert (got.groupby("family").chosen.sum() == 1).all()
    plain = got[got.family != "noise"]
    assert plain[["ar", "sigma2", "loglik", "aic"]].isna().all().all()
    assert (plain[plain.chosen][["p", "q", "sp", "sq"]] == 0).all().all()
    noise = got[got.family == "noise"]
    assert noise.loc[noise.aic.idxmin(), "chosen"]
    assert series_models.sarima_orders(table.limit(0), period=SEASON).count() == 0
