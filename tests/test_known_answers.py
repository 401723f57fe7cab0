"""Known-answer tests of calendar, window, metric, encoder and kernel semantics."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from panelcast.functions.calendar import week_label, week_start
from panelcast.operators import  resample, windows
from panelcast.operators.clean import clean_daily_sales, latest_per_key


def test_week_label_tuesday_to_monday(spark):
    df = spark.createDataFrame([(i,) for i in range(8)], "i int").select(
        F.date_add(F.lit("2013-01-01").cast("date"), F.col("i")).alias("date"), F.lit(1.0).alias("sales"))
    out = {str(r.date): r.s for r in df.groupBy(week_label("date").alias("date")).agg(F.sum("sales").alias("s")).collect()}
    assert out == {"2013-01-07": 7.0, "2013-01-14": 1.0}


def test_week_start_for_holidays(spark):
    row = spark.range(1).select(week_start(F.lit("2013-01-01").cast("date")).alias("a"),
                                week_start(F.lit("2013-01-07").cast("date")).alias("b")).first()
    assert str(row.a) == "2012-12-31" and str(row.b) == "2013-01-07"


def test_rolling_mean_and_std(spark):
    vals = [10, 20, 0, 40, 50, 60]
    df = spark.createDataFrame([(1, "A", i, float(v)) for i, v in enumerate(vals)],
                               "store_nbr long, family string, i int, sales_weekly double") \
        .withColumn("date", F.date_add(F.lit("2020-01-06").cast("date"), F.col("i") * 7))
    rows = windows.add_rolling_features(df, windows=(4,)).orderBy("date").collect()
    assert [r.rolling_mean_4 for r in rows] == [None, 10, 15, 10, 17.5, 27.5]
    assert [round(r.rolling_std_4, 6) for r in rows] == [0, 0, 7.071068, 10, 17.078251, 22.173558]
    h = windows.horizon_target(df, 1).orderBy("date").collect()
    assert len(h) == 5
    assert [round(r.target_h1, 6) for r in h] == [3.044522, 0, 3.713572, 3.931826, 4.110874]


def test_fill_gaps_forward_then_back(spark):
    rows = [("2020-01-02", None), ("2020-01-03", 90.0), ("2020-01-06", 93.0), ("2020-01-03", 92.0)]
    df = spark.createDataFrame(rows, "date string, dcoilwtico double").withColumn("date", F.to_date("date"))
    out = resample.fill_gaps(df).orderBy("date").collect()
    assert [r.price for r in out] == [91.0, 91.0, 91.0, 91.0, 93.0]
    assert [r.filled for r in out] == [True, False, True, True, False]


def test_cleaning_is_idempotent_and_order_free(spark, odd_dir):
    from panelcast.sources.tables import read_table
    raw = read_table(spark, odd_dir, "daily_sales")
    once = clean_daily_sales(raw)
    twice = clean_daily_sales(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    shuffled = clean_daily_sales(raw.repartition(7).orderBy(F.rand(3)))
    assert once.exceptAll(shuffled).count() == 0
    assert latest_per_key(raw).count() == raw.select("date", "store_nbr", "family").distinct().count()


def test_chi2_tail_matches_closed_forms(spark):
    from panelcast.functions.distributions import chi2_sf, normal_cdf
    r = spark.range(1).select(chi2_sf(F.lit(1.516667), 2).alias("a"), chi2_sf(F.lit(3.0), 1).alias("b"),
                              normal_cdf(F.lit(1.0)).alias("c")).first()
    assert r.a == pytest.approx(math.exp(-1.516667 / 2), abs=1e-9)
    assert r.b == pytest.approx(math.erfc(math.sqrt(1.5)), abs=1e-6)
    assert r.c == pytest.approx(0.841345, abs=1e-6)


def test_exact_quantiles_equal_percentile_with_a_hot_group(spark):
    from panelcast.operators.profile import exact_quantiles
    rng = np.random.default_rng(1)
    rows = [(str(g), float(v) if rng.random() > 0.1 else None)
            for g in range(5) for v in rng.integers(0, 30, int(rng.integers(1, 400)))]
    rows += [("hot", 7.0)] * 3000 + [("hot", float(x)) for x in range(50)] + [("all_null", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(13)
    probs = {"p0": 0.0, "p25": 0.25, "p50": 0.5, "p95": 0.95, "p99": 0.99, "p100": 1.0}
    got = {r["g"]: r for r in exact_quantiles(df, "v", probs, ["g"]).collect()}
    expected = df.groupBy("g").agg(*[F.percentile("v", F.lit(p)).alias(k) for k, p in probs.items()]).collect()
    for r in expected:
        if r["g"] == "all_null":
            assert r["g"] not in got
            continue
        assert [got[r["g"]][k] for k in probs] == [r[k] for k in probs]
    whole = exact_quantiles(df, "v", probs).collect()[0]
    assert [whole[k] for k in probs] == list(df.agg(*[F.percentile("v", F.lit(p)) for p in probs.values()]).collect()[0])
    assert all(v is None for v in exact_quantiles(df.where("v < 0"), "v", probs).collect()[0])
