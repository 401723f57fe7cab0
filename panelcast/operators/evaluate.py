"""Forecast evaluation: stand-in forecasts, metric tables, ranking, roll-ups, holdouts.

Every forecaster emits the same long layout —
``keys…, model, horizon, origin_date, target_date, y_true, y_pred`` on the original
scale — so one scoring layer serves all models.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.config import CUTOFF, HORIZONS, KEYS, SEED
from panelcast.functions import metrics as M
from panelcast.functions.columns import clip_lower
from panelcast.operators.windows import series_window
from panelcast.sources.staging import shared_dir

def stand_in_forecasts(weekly: DataFrame, horizons=HORIZONS, cutoff: str = CUTOFF, keys=KEYS,
                       value: str = "sales_weekly", season: int = 52) -> DataFrame:
    """Three simple forecasts of each target row t with week ≥ cutoff, at each horizon h.

    last = y[t−h]; seasonal = y[t−season]; mean4 = mean of y[t−h−3 … t−h] when all four
    exist. Shifts count rows. Predictions are floored at 0; rows without a prediction
    are dropped. All lags come from one window pass.
    """
    w = series_window(keys)
    needed = sorted({h + j for h in horizons for j in range(4)} | {season})
    base = weekly.select(*keys, "date", F.col(value).alias("y"),
                         *[F.lag(value, k).over(w).alias(f"_l{k}") for k in needed],
                         *[F.lag("date", h).over(w).alias(f"_o{h}") for h in horizons])
    test = base.where(F.col("date") >= F.lit(cutoff).cast("date"))
    rows = []
    for h in horizons:
        win = [F.col(f"_l{h + j}") for j in range(4)]
        mean4 = F.when(F.greatest(*[c.isNull().cast("int") for c in win]) == 0, sum(win) / 4.0)
        for name, pred in (("last", F.col(f"_l{h}")), ("seasonal", F.col(f"_l{season}")), ("mean4", mean4)):
            rows.append(F.struct(F.lit(name).alias("model"), F.lit(h).alias("horizon"),
                                 F.col(f"_o{h}").alias("origin_date"), pred.alias("p")))
    out = test.select(*keys, "date", "y", F.explode(F.array(*rows)).alias("_f"))
    out = out.where(F.col("_f.p").isNotNull() & F.col("y").isNotNull())
    return out.select(*keys, "_f.model", "_f.horizon", "_f.origin_date", F.col("date").alias("target_date"),
                      F.col("y").alias("y_true"), clip_lower(F.col("_f.p"), 0.0).alias("y_pred"))


def score(predictions: DataFrame, by=("model", "horizon")) -> DataFrame:
    """n and the six metrics per group of a long prediction table (original scale)."""
    return predictions.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), *M.all_metrics("y_true", "y_pred"))


def rank_models(metrics: DataFrame, metric: str = "rmsle", within: str = "horizon") -> DataFrame:
    """Rank per horizon: full-coverage models (n equals the largest n) first, then ``metric``
    ascending with nulls last, ties by model name. The window holds one row per model."""
    full = F.col("n") == F.max("n").over(Window.partitionBy(within))
    ranked = metrics.withColumn("_full", full)
    w = Window.partitionBy(within).orderBy(F.col("_full").desc(), F.col(metric).asc_nulls_last(), F.col("model"))
    return ranked.withColumn("rank", F.row_number().over(w)).drop("_full")


def metrics_wide(metrics: DataFrame, horizons=HORIZONS, names=("rmse", "mae", "rmsle"), digits: int = 4) -> DataFrame:
    """One row per model with columns ``h{h}_{metric}``, rounded."""
    piv = metrics.groupBy("model").pivot("horizon", list(horizons)).agg(
        *[F.first(m).alias(m) for m in names])
    cols = []
    for h in horizons:
        for m in names:
            src = f"{h}_{m}" if len(names) > 1 else str(h)
            cols.append(F.round(F.col(f"`{src}`"), digits).alias(f"h{h}_{m}"))
    return piv.select("model", *cols)


def metric_by_horizon(metrics: DataFrame, metric: str, horizons=HORIZONS) -> DataFrame:
    """One metric as a model × horizon matrix with columns h1, h3, …"""
    piv = metrics.groupBy("model").pivot("horizon", list(horizons)).agg(F.first(metric))
    return piv.select("model", *[F.col(f"`{h}`").alias(f"h{h}") for h in horizons])


def bottom_up(predictions: DataFrame, date_col: str = "origin_date", drop_first: bool = True,
              by=("model", "horizon")) -> DataFrame:
    """Sum actuals and predictions over series per date, optionally drop each group's first
    date, clip the summed prediction at 0, and score the totals."""
    tot = predictions.groupBy(*by, date_col).agg(F.sum("y_true").alias("y_true"), F.sum("y_pred").alias("y_pred"))
    if drop_first:
        first = F.min(date_col).over(Window.partitionBy(*by))
        tot = tot.withColumn("_first", first).where(F.col(date_col) > F.col("_first")).drop("_first")
    tot = tot.withColumn("y_pred", clip_lower("y_pred", 0.0))
    return tot.groupBy(*by).agg(F.count(F.lit(1)).alias("weeks"), M.rmse("y_true", "y_pred").alias("rmse"),
                                M.mae("y_true", "y_pred").alias("mae"), M.rmsle("y_true", "y_pred").alias("rmsle"))


def relative_rmse(predictions: DataFrame, normal_below: float = 2.0) -> DataFrame:
    out = predictions.agg(M.rmse("y_true", "y_pred").alias("rmse"), F.avg("y_true").alias("mean_actual"))
    rel = F.try_divide(F.col("rmse"), F.when(F.col("mean_actual") != 0, F.col("mean_actual")))
    return out.withColumn("relative_rmse", rel).withColumn("normal", F.col("relative_rmse") < normal_below)


def seeded_sample(df: DataFrame, key_cols, n: int, seed: int = SEED) -> DataFrame:
    """A repeatable sample of min(n, rows) rows: the n smallest hashes of (key, seed).

    Runs as a distributed top-n, so the choice does not depend on partitioning.
    """
    h = F.xxhash64(*[F.col(c) for c in key_cols], F.lit(seed))
    return df.withColumn("_h", h).orderBy("_h", *key_cols).limit(n).drop("_h")


def ordered_positions(df: DataFrame, order_cols) -> DataFrame:
    """Add ``_pos`` (1-based position in ``order_cols`` order) and ``_total`` without a global sort task.

    A distributed prefix sum: rows are range-partitioned by the order, each range's
    row count becomes an offset (one row per range), and rows are numbered within
    their range. The range-partitioned table is checkpointed to the session's
    checkpoint folder so every pass sees the same ranges.
    """
    shared_dir(df.sparkSession)  # registers a checkpoint folder where the session has none
    ranged = df.repartitionByRange(*order_cols).withColumn("_pid", F.spark_partition_id()).checkpoint()
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_c"))
    before = counts.withColumn("_before", F.coalesce(F.sum("_c").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    total = counts.select(F.sum("_c")).scalar()
    local = ranged.withColumn("_rn", F.row_number().over(Window.partitionBy("_pid").orderBy(*order_cols)))
    j = local.join(before.select("_pid", "_before"), "_pid")
    return j.withColumn("_pos", F.col("_before") + F.col("_rn")).withColumn("_total", total) \
        .drop("_pid", "_rn", "_before")


def tail_holdout(df: DataFrame, order_cols, frac: float = 0.1, flag: str = "validation") -> DataFrame:
    """Flag the last max(1, floor(frac·n)) rows in ``order_cols`` order."""
    pos = ordered_positions(df, order_cols)
    m = F.greatest(F.lit(1), F.floor(F.col("_total") * F.lit(frac)))
    return pos.withColumn(flag, F.col("_pos") > F.col("_total") - m).drop("_pos", "_total")
