"""Forecasts of the weeks to come: each horizon's best model, refitted on the whole history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.config import HORIZONS
from panelcast.functions.metrics import from_log_scale_prediction
from panelcast.operators import resample, series_models as S
from panelcast.plans.common import table, weekly_panel_of
from panelcast.plans.global_fits import FEATURES, KEYS, MODELS, fit_models, fold_rows, holdout_folds, predict_models
from panelcast.plans.models import horizon_comparison_report
from panelcast.plans.sequences import horizon_windows, next_windows, score_windows, train_sequence_model
from panelcast.sources.model_store import save_models
from panelcast.sources.staging import parquet_stage, stage_dir, write_stage

OUT = [*KEYS, "horizon", "model", "forecast"]


def complete_weeks(spark: SparkSession, base_dir: str, out_dir: str) -> str:
    """A folder of tables whose sales end with the last complete week, so that no later sale reaches any step."""
    sales = table(spark, base_dir, "daily_sales")
    last = F.date_sub(F.next_day(F.max("date"), "Mon"), 7)
    write_stage(sales.where(F.col("date") <= sales.select(last).scalar()), f"{out_dir}/daily_sales.parquet")
    for name in ("holiday_calendar", "shops"):
        write_stage(table(spark, base_dir, name), f"{out_dir}/{name}.parquet")
    return out_dir


def needed_models(ranking: list[tuple[int, int, str]]) -> dict[int, list[str]]:
    """For each horizon of (horizon, rank, model), the best models in order, up to the first that can forecast any series."""
    found: dict[int, list[str]] = {}
    for horizon, _, model in sorted(ranking):
        models = found.setdefault(horizon, [])
        if not set(models) & set(MODELS):
            models.append(model)
    return found


def _global_forecasts(spark, tables, out_dir, wanted) -> DataFrame:
    """The global models forecast from each series' last feature row."""
    rows = fold_rows(spark, tables, holdout_folds(tuple(wanted), "9999-12-31"))  # every labelled week trains
    last = rows.select(F.max("date")).scalar()
    fitted, names = None, tuple(sorted({m for models in wanted.values() for m in models}))
    for model in names:
        own = F.col("horizon").isin([h for h, models in wanted.items() if model in models])
        fit = fit_models(rows.where(own & (F.col("side") == "train")), (model,))
        fitted = fit if fitted is None else fitted.unionByName(fit)
    saved = save_models(fitted, FEATURES, f"{out_dir}/models/global")
    scored = predict_models(rows.where(F.col("date") == last), saved, names)
    return scored.select(*KEYS, "horizon", "model", from_log_scale_prediction("prediction").alias("forecast"))


def _series_forecasts(regular: DataFrame, out_dir: str, wanted: dict[str, list[int]]) -> list[DataFrame]:
    """Holt-Winters and seasonal ARIMA forecast from each series' fitted state."""
    found = []
    for model, fit, forecast in (("holt_winters", S.holt_winters_fit, S.holt_winters_forecast), ("sarima", S.sarima_fit, S.sarima_forecast)):
        if model in wanted:
            fits = parquet_stage(fit(regular), f"{out_dir}/models/{model}")
            found.append(forecast(fits, max(wanted[model])).where(F.col("step").isin(wanted[model])).select(
                *KEYS, F.col("step").alias("horizon"), F.lit(model).alias("model"), from_log_scale_prediction("forecast_log").alias("forecast")))
    return found


def forecast_next_weeks(spark: SparkSession, tables: str, out_dir: str, needed: dict[int, list[str]]) -> DataFrame:
    """Refit the ``needed`` models of each horizon on all of ``tables`` and forecast each series sold in its last week.

    Models are saved by name and horizon under ``out_dir``/models. A series takes the first model of
    its horizon's list that can forecast it.
    """
    weekly = parquet_stage(weekly_panel_of(spark, tables), f"{out_dir}/weekly")
    last = weekly.select(F.max("date")).scalar()
    active = weekly.where(F.col("date") == last).select(*KEYS, "date")
    by_model: dict[str, list[int]] = {}
    for horizon, models in needed.items():
        for model in models:
            by_model.setdefault(model, []).append(horizon)
    regular = resample.regularize_weekly(weekly.join(active.select(*KEYS), KEYS, "left_semi")).withColumn("y", F.log1p("sales_weekly"))
    found = _series_forecasts(regular, out_dir, by_model)
    shared = {h: [m for m in models if m in MODELS] for h, models in needed.items()}
    shared = {h: models for h, models in shared.items() if models}
    if shared:
        found.append(_global_forecasts(spark, tables, out_dir, shared))
    for horizon in by_model.get("sequence", []):
        path = f"{out_dir}/models/sequence/h{horizon}"
        train_sequence_model(horizon_windows(weekly, horizon), path)
        found.append(score_windows(next_windows(weekly), path).select(
            *KEYS, F.lit(horizon).alias("horizon"), F.lit("sequence").alias("model"), F.col("y_pred").alias("forecast")))
    forecasts = found[0].select(*OUT)
    for more in found[1:]:
        forecasts = forecasts.unionByName(more.select(*OUT))
    order = F.create_map(*[F.lit(v) for h, models in needed.items() for i, m in enumerate(models) for v in (f"{h} {m}", i)])
    place = F.element_at(order, F.concat_ws(" ", "horizon", "model"))
    best = forecasts.withColumn("place", place).where("place IS NOT NULL AND forecast IS NOT NULL AND NOT isnan(forecast)") \
        .groupBy(*KEYS, "horizon").agg(F.min_by(F.struct("model", "forecast"), "place").alias("best"))
    out = active.join(best, KEYS).select(*KEYS, F.col("horizon").cast("int").alias("horizon"),
                                         F.date_add("date", (F.col("horizon") * 7).cast("int")).alias("date"), "best.*")
    return parquet_stage(out, f"{out_dir}/forecasts")


def next_weeks_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast every active series 1, 3, 6 and 12 weeks ahead with the model that did best at that horizon."""
    out_dir = stage_dir(spark, "next_weeks_forecast")
    tables = complete_weeks(spark, base_dir, f"{out_dir}/tables")
    ranking = horizon_comparison_report(spark, tables).where("level = 'series'").select("horizon", "rank", "model").collect()
    return forecast_next_weeks(spark, tables, out_dir, needed_models([tuple(r) for r in ranking if r["horizon"] in HORIZONS]))
