"""Plan checks: no Python in native jobs, filters reach the scan, one partitioning feeds the windows."""

from __future__ import annotations

import os

from tests.conftest import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_sales_are_cleaned_and_windowed_after_one_exchange(spark):
    from panelcast.plans import common, features
    base = os.path.join(data_root(), "sf0.001")
    for df in (common.weekly_panel_of(spark, base), features.daily_features(common.cleaned_sales(spark, base))):
        assert _plan(df).count("Exchange") == 1


def test_lag_features_use_two_exchanges_and_no_python(spark):
    from panelcast.plans import panel
    df = panel.weekly_lag_features(spark, os.path.join(data_root(), "sf0.001"))
    plan = _plan(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_scan_reads_only_needed_columns(spark):
    from panelcast.plans import profiling
    df = profiling.holiday_value_counts(spark, os.path.join(data_root(), "sf0.001"))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "description" not in plan.split("ReadSchema")[-1].split("\n")[0]


def test_table_and_family_quantiles_avoid_single_task_percentile(spark):
    from panelcast.plans import features, profiling
    base = os.path.join(data_root(), "sf0.001")
    for df in [profiling.describe_sales(spark, base), profiling.sales_box_stats(spark, base),
               features.family_median_encoding(spark, base)]:
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        assert "percentile(" not in plan and "median(" not in plan


def test_jobs_that_reread_the_weekly_panel_clean_sales_once(spark):
    from panelcast.plans import features, sequences, series
    base = os.path.join(data_root(), "sf0.001")
    for job in (features.family_median_encoding, features.library_feature_matrix, features.model_feature_tables,
                sequences.sequence_dataset, sequences.score_sequences, series.regular_series, series.stl_seasonality_study):
        assert "daily_sales" not in job(spark, base)._jdf.queryExecution().toString()


def test_split_keys_are_compared_in_one_grouping(spark, tmp_path):
    from panelcast.plans import profiling
    spark.sql("""SELECT * FROM VALUES (1L, 'both', DATE'2017-01-02'), (1L, 'both', DATE'2017-06-05'), (1L, 'old', DATE'2017-01-02'),
                 (1L, 'old', DATE'2017-01-03'), (2L, 'both', DATE'2017-01-02') AS t(store_nbr, family, date)""") \
        .write.parquet(str(tmp_path / "daily_sales.parquet"))
    spark.sql("SELECT 3L AS store_nbr, 'both' AS family").write.parquet(str(tmp_path / "forecast_requests.parquet"))
    found = profiling.split_key_differences(spark, str(tmp_path))
    assert "Join" not in _plan(found)
    assert {tuple(r) for r in found.select("level", "store_nbr", "family", "side").collect()} == {
        ("family", None, "old", "train_only"), ("series", 1, "old", "train_only"), ("series", 2, "both", "train_only"),
        ("series", 3, "both", "test_only")}
