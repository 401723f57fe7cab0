"""Job checks where no SQL states the result: brute-force recomputation in pandas,
exact round trips and rank bounds, on the table set with nulls and repeated keys
and on the smallest scale.

The cleaned daily table and the weekly panel these checks start from are
themselves compared with SQL in ``test_jobs_match_sql``.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from panelcast.plans import features, panel, profiling, sequences, series
from tests.conftest import data_root

TABLE_SETS = ["odd", "sf0.001"]
KEYS = ["store_nbr", "family"]


def _base(table_set: str) -> str:
    return os.path.join(data_root(), table_set)


@pytest.mark.parametrize("table_set", TABLE_SETS)
def test_approx_quantiles_lie_within_one_percent_of_rank(spark, table_set):
    base = _base(table_set)
    clean = panel.clean_daily_sales(spark, base).select("family", "sales").toPandas().dropna(subset=["sales"])
    got = profiling.approx_family_quantiles(spark, base).toPandas().set_index("family")
    assert set(got.index) == set(clean["family"])
    for fam, g in clean.groupby("family"):
        v = np.sort(g["sales"].to_numpy())
        n = len(v)
        assert got.loc[fam, "n"] == n
        # A rank slack of one row covers groups too small for 1 % of n to reach a whole rank.
        tol = max(0.01 * n, 1.0)
        for p, col in [(0.5, "p50"), (0.95, "p95"), (0.99, "p99")]:
            q = got.loc[fam, col]
            below, upto = np.searchsorted(v, q, "left"), np.searchsorted(v, q, "right")
            assert upto > below, (fam, col, q)
            assert below + 1 - tol <= p * n <= upto + tol, (fam, col, q, below, upto, n)


def test_stl_components_add_up_and_variance_shares_follow(spark):
    base = _base("odd")
    comp = series.stl_decompose(spark, base).toPandas()
    assert len(comp) > 0
    assert np.allclose(comp["trend"] + comp["seasonal"] + comp["resid"], comp["observed"])
    assert (comp.groupby(KEYS).size() >= 104).all()
    shares = series.variance_shares(spark, base).toPandas().set_index(KEYS).sort_index()
    var = comp.groupby(KEYS)[["observed", "trend", "seasonal", "resid"]].agg(lambda s: s.var(ddof=0)).sort_index()
    assert list(shares.index) == list(var.index)
    for part in ["trend", "seasonal", "resid"]:
        expected = 100.0 * var[part] / var["observed"].where(var["observed"] > 0)
        assert np.allclose(shares[f"{part}_pct"], expected, equal_nan=True)


@pytest.mark.parametrize("table_set", TABLE_SETS)
def test_feature_invariant_report_names_every_check(spark, table_set):
    got = features.feature_invariant_checks(spark, _base(table_set)).toPandas()
    assert sorted(got["check"]) == sorted([
        "lag_max", "promo_lag_negative", "rolling_std_null", "rolling_mean_negative", "calendar_range",
        "calendar_unit", "holiday_binary", "holiday_order", "type_flags_sum", "cluster_range"])
    assert (got["violations"] >= 0).all()
    assert (got["passed"] == (got["violations"] == 0)).all()
    # Features built from non-negative cleaned sales keep these invariants on any input.
    kept = got.set_index("check").loc[["promo_lag_negative", "rolling_std_null", "rolling_mean_negative",
                                       "calendar_range", "calendar_unit", "holiday_binary", "holiday_order"]]
    assert kept["passed"].all(), kept


def test_sequence_windows_hold_the_weekly_feature_table(spark, small_dir):
    """The last step of a window is the feature row of the week before its label, missing values as 0."""
    key = ["store_nbr", "family", "date"]
    table = features.model_feature_tables(spark, small_dir).select(*key, F.array(*[
        F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in features.MODEL_FEATURES]).alias("row"))
    before = F.lag("row").over(Window.partitionBy(*key[:2]).orderBy("date"))
    windows = sequences.sequence_dataset(spark, small_dir).where("set = 'test'")
    joined = windows.join(table.withColumn("before", before), key)
    apart = F.aggregate(F.zip_with(F.element_at("x", -1), "before", lambda a, b: F.abs(a - b)), F.lit(0.0), lambda s, v: s + v)
    assert joined.count() == windows.count() > 0
    assert joined.where(~(apart < 1e-6)).count() == 0
