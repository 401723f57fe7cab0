"""Per-series statistical jobs: stationarity, decomposition, Holt-Winters, seasonal ARIMA
and their rolling-origin backtest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.config import CUTOFF
from panelcast.operators import diagnostics, evaluate, profile, resample, series_models as S
from panelcast.plans.common import cutoff_lit, staged_weekly_panel
from panelcast.sources.staging import parquet_stage, stage_dir, write_stage


def regular_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each weekly series on every Monday of its span (forward-filled), with y = ln(1 + sales)."""
    return _regular(staged_weekly_panel(spark, base_dir))


def _regular(weekly: DataFrame) -> DataFrame:
    return resample.regularize_weekly(weekly).select("store_nbr", "family", "date", "sales_weekly", "filled", F.log1p("sales_weekly").alias("y"))


def adf_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """ADF test with constant and trend of every regular weekly series, with the differencing decision."""
    return S.adf_test(regular_series(spark, base_dir))


def stationarity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per series: weeks and filled weeks, ADF on levels and first differences, lag-52 ACF
    significance, and the chosen differencing order (0, 1, or 2 when neither
    test rejects; null for constant or too short series)."""
    reg = regular_series(spark, base_dir)
    lev = S.adf_test(reg).select("store_nbr", "family", "n", F.col("statistic").alias("adf_level"),
                                 F.col("pvalue").alias("p_level"))
    dif = S.adf_test(reg, diff=True).select("store_nbr", "family", F.col("statistic").alias("adf_diff"),
                                            F.col("pvalue").alias("p_diff"))
    filled = reg.groupBy("store_nbr", "family").agg(F.count_if("filled").alias("filled_weeks"))
    seas = diagnostics.seasonality_test(reg, "sales_weekly", lags=(52,)).select(
        "store_nbr", "family", F.col("r").alias("acf_52"), F.col("significant").alias("seasonal_52"))
    out = lev.join(dif, ["store_nbr", "family"], "left").join(filled, ["store_nbr", "family"], "left") \
        .join(seas, ["store_nbr", "family"], "left")
    d = F.when(F.col("p_level") <= 0.05, 0).when(F.col("p_diff") <= 0.05, 1) \
        .when(F.col("p_level").isNotNull() & F.col("p_diff").isNotNull(), 2)
    return out.withColumn("d", d).withColumn("seasonal_52", F.coalesce("seasonal_52", F.lit(False)))


def stl_decompose(spark: SparkSession, base_dir: str) -> DataFrame:
    """Robust STL (period 52) of every regular weekly series with two full years."""
    return S.stl_decompose(regular_series(spark, base_dir))


def variance_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each series' variance carried by its trend, seasonal and residual components."""
    return S.variance_shares(S.stl_decompose(regular_series(spark, base_dir)))


def stl_seasonality_study(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per series: STL variance shares, descriptive statistics and the count of anomalous weeks."""
    weekly = staged_weekly_panel(spark, base_dir)
    reg = _regular(weekly)
    shares = S.variance_shares(S.stl_decompose(reg))
    stats = reg.groupBy("store_nbr", "family").agg(
        F.avg("sales_weekly").alias("mean"), F.stddev_samp("sales_weekly").alias("std"),
        F.min("sales_weekly").alias("min"), F.percentile(F.col("sales_weekly"), F.lit(0.5)).alias("median"),
        F.max("sales_weekly").alias("max"))
    anomalies = profile.iqr_anomalies(weekly, ["store_nbr", "family"], "sales_weekly", 4.0) \
        .groupBy("store_nbr", "family").agg(F.count(F.lit(1)).alias("anomalous_weeks"))
    out = stats.join(shares, ["store_nbr", "family"], "left").join(anomalies, ["store_nbr", "family"], "left")
    return out.withColumn("anomalous_weeks", F.coalesce("anomalous_weeks", F.lit(0).cast("bigint")))


def _training(spark, base_dir):
    return regular_series(spark, base_dir).where(F.col("date") < cutoff_lit())


def holt_winters_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Additive Holt-Winters (season 52) per series on ln(1 + training sales): parameters, state, SSE, AIC."""
    return S.holt_winters_fit(_training(spark, base_dir))


def holt_winters_forecast(spark: SparkSession, base_dir: str, steps: int = 12) -> DataFrame:
    """Forecasts 1…12 weeks past the cutoff from each series' Holt-Winters state, original scale."""
    fc = S.holt_winters_forecast(S.holt_winters_fit(_training(spark, base_dir)), steps)
    return fc.select("store_nbr", "family", "step", F.greatest(F.expm1(F.least("forecast_log", F.lit(20.0))),
                                                               F.lit(0.0)).alias("forecast"))


def select_smoothing_forms(series: DataFrame, out_dir: str) -> DataFrame:
    """Rank the smoothing forms of each series; the best is refitted on all weeks and saved under ``out_dir``/fits."""
    ranked = parquet_stage(S.smoothing_forms(series), f"{out_dir}/ranking")
    write_stage(S.fit_smoothing(series, ranked.where("chosen")), f"{out_dir}/fits")
    return ranked


def smoothing_form_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    """The form of Holt-Winters smoothing that best forecasts the last 12 training weeks of each series."""
    out_dir = stage_dir(spark, "smoothing_form_selection")
    return select_smoothing_forms(parquet_stage(_training(spark, base_dir), f"{out_dir}/series"), out_dir)


def sarima_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seasonal ARIMA (1,1,0)(0,1,1)[52] per series on ln(1 + training sales): coefficients, AIC, BIC."""
    return S.sarima_fit(_training(spark, base_dir)).select(
        "store_nbr", "family", "n", "status", "phi", "theta", "sigma2", "aic", "bic")


def sarima_order_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders of each series' seasonal ARIMA model: sixteen candidates by exact likelihood, the least AIC chosen."""
    return S.sarima_orders(_training(spark, base_dir))


def sarima_forecast(spark: SparkSession, base_dir: str, steps: int = 12) -> DataFrame:
    """Forecasts 1…12 weeks past the cutoff from each fitted seasonal ARIMA model, original scale."""
    fc = S.sarima_forecast(S.sarima_fit(_training(spark, base_dir)), steps)
    return fc.select("store_nbr", "family", "step", F.greatest(F.expm1(F.least("forecast_log", F.lit(20.0))),
                                                               F.lit(0.0)).alias("forecast"))


def sarima_diagnostics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ljung-Box (lags 10, 20) and Jarque-Bera of each fitted model's residuals, with AIC and BIC."""
    fits = parquet_stage(S.sarima_fit(_training(spark, base_dir)), stage_dir(spark, "sarima-fits")).where(F.col("status") == "ok")
    res = fits.select("store_nbr", "family", F.posexplode("resid").alias("t", "resid")) \
        .withColumn("date", F.date_add(F.lit("2000-01-03").cast("date"), F.col("t") * 7))
    lb = diagnostics.ljung_box(res, "resid").groupBy("store_nbr", "family").pivot("lag", [10, 20]) \
        .agg(F.first("q").alias("q"), F.first("p").alias("p"))
    lb = lb.select("store_nbr", "family", F.col("10_q").alias("lb_q10"), F.col("10_p").alias("lb_p10"),
                   F.col("20_q").alias("lb_q20"), F.col("20_p").alias("lb_p20"))
    jb = diagnostics.jarque_bera(res, "resid").select("store_nbr", "family", "jb", F.col("p").alias("jb_p"))
    return fits.select("store_nbr", "family", "aic", "bic").join(lb, ["store_nbr", "family"], "left") \
        .join(jb, ["store_nbr", "family"], "left")


def statistical_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holt-Winters and seasonal ARIMA refitted at every holdout origin; metrics per model and horizon."""
    preds = S.rolling_origin_backtest(regular_series(spark, base_dir), CUTOFF)
    return evaluate.score(preds).select("model", "horizon", "n", "rmse", "mae", "mape", "smape", "mape_nz", "rmsle")


def forecast_intervals(spark: SparkSession, base_dir: str, steps: int = 12) -> DataFrame:
    """Forecasts 1…12 weeks past the training weeks with 95 percent intervals, beside what was sold then.

    Only sales before the cutoff reach the models, also where gaps are filled.
    """
    weekly = staged_weekly_panel(spark, base_dir)
    known = resample.regularize_weekly(weekly.where(F.col("date") < cutoff_lit()))
    actual = weekly.select("store_nbr", "family", "date", F.col("sales_weekly").alias("actual"))
    return S.forecast_intervals(known, steps).join(actual, ["store_nbr", "family", "date"], "left").select(
        "store_nbr", "family", "model", "step", "date", "forecast", "lower", "upper", "actual")
