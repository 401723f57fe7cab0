"""Each smoothing form against a plain loop, and the choice of a form."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from panelcast.operators import series_models
from panelcast.plans.series import select_smoothing_forms

MONDAY = dt.date(2013, 1, 7)
M = 4


def test_forms_are_ranked_and_the_best_is_saved(spark, tmp_path):
    rng = np.random.default_rng(4)
    year = (20 + 100 * rng.random(52)).tolist()
    known = {"repeats": (year * 3)[:120], "idle": [0.0, *(year * 3)[1:120]], "short": year * 2, "gap": (year * 3)[:120]}
    rows = [(1, name, MONDAY + dt.timedelta(weeks=i), v, name == "gap" and i >= 108) for name, values in known.items() for i, v in enumerate(values)]
    series = spark.createDataFrame(rows, "store_nbr long, family string, date date, sales_weekly double, filled boolean")
    got = select_smoothing_forms(series, str(tmp_path / "forms")).toPandas()
    assert got.groupby("family").size().to_dict() == {"repeats": 16, "idle": 16, "gap": 16}
    assert (got.groupby("family").chosen.sum() == 1).all()
    assert (got[got.family == "repeats"].rmsle < 0.01).all()
    idle = got[got.family == "idle"]
    assert (idle.usable == ((idle.trend == "add") & (idle.seasonal == "add"))).all() and (idle.rmsle.isna() == ~idle.usable).all()
    gap = got[got.family == "gap"].sort_values("rank")
    assert gap.rmsle.isna().all() and gap.iloc[0][series_models.FORM_COLUMNS].tolist() == ["add", "add", False, False]
    saved = spark.read.parquet(str(tmp_path / "forms/fits")).collect()
    assert {r.family: r.n for r in saved} == {"repeats": 120, "idle": 120, "gap": 120}
    assert all(len(r.season) == 52 for r in saved)
    assert series_models.smoothing_forms(series.limit(0)).count() == 0
