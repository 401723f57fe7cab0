"""Per-series window features: row lags, trailing statistics, labels and differences.

All shifts count rows, not elapsed time, within ``Window.partitionBy(keys).orderBy(time)``.
Features built in one ``select`` share one sort and one Window node.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.config import HORIZONS, KEYS, LAGS, ROLLING_WINDOWS


def series_window(keys=KEYS, time: str = "date"):
    return Window.partitionBy(*keys).orderBy(time)


def lag_columns(value: str = "sales_weekly", lags=LAGS, keys=KEYS, time: str = "date",
                prefix: str = "lag_") -> list[Column]:
    w = series_window(keys, time)
    return [F.lag(value, k).over(w).alias(f"{prefix}{k}") for k in lags]


def rolling_columns(value: str = "sales_weekly", windows=ROLLING_WINDOWS, keys=KEYS, time: str = "date",
                    mean_name: str = "rolling_mean_{w}", std_name: str = "rolling_std_{w}") -> list[Column]:
    """Mean (null without values) and sample std (0 with fewer than two) of the previous w rows."""
    cols = []
    for w in windows:
        frame = series_window(keys, time).rowsBetween(-w, -1)
        cols.append(F.avg(value).over(frame).alias(mean_name.format(w=w)))
        cols.append(F.coalesce(F.stddev_samp(value).over(frame), F.lit(0.0)).alias(std_name.format(w=w)))
    return cols


def add_lag_features(df: DataFrame, value: str = "sales_weekly", lags=LAGS, keys=KEYS, time: str = "date",
                     promo: str | None = "onpromotion_weekly") -> DataFrame:
    """Add ``lag_k`` for each configured k, and ``onpromotion_lag1`` when ``promo`` is given."""
    cols = lag_columns(value, lags, keys, time)
    if promo:
        cols.append(F.lag(promo, 1).over(series_window(keys, time)).alias("onpromotion_lag1"))
    return df.select("*", *cols)


def add_rolling_features(df: DataFrame, value: str = "sales_weekly", windows=ROLLING_WINDOWS,
                         keys=KEYS, time: str = "date") -> DataFrame:
    return df.select("*", *rolling_columns(value, windows, keys, time))


def horizon_target(df: DataFrame, horizon: int, value: str = "sales_weekly", keys=KEYS,
                   time: str = "date", name: str | None = None) -> DataFrame:
    """``target`` = ln(1 + value h rows later) and its ``target_date``; unlabelled rows dropped."""
    w = series_window(keys, time)
    name = name or f"target_h{horizon}"
    out = df.select("*", F.log1p(F.lead(value, horizon).over(w)).alias(name),
                    F.lead(time, horizon).over(w).alias("target_date"))
    return out.where(F.col("target_date").isNotNull())


def horizon_labels_long(df: DataFrame, horizons=HORIZONS, value: str = "sales_weekly", keys=KEYS,
                        time: str = "date") -> DataFrame:
    """One row per (series row, horizon) that has a row h later: ``horizon, target_date, target``.

    All horizons are computed in one window pass and exploded, so the series is sorted once.
    """
    w = series_window(keys, time)
    leads = []
    for h in horizons:
        leads += [F.lead(time, h).over(w).alias(f"_d{h}"), F.log1p(F.lead(value, h).over(w)).alias(f"_t{h}")]
    wide = df.select(*df.columns, *leads)
    labels = F.array(*[F.struct(F.lit(h).alias("horizon"), F.col(f"_d{h}").alias("target_date"),
                                F.col(f"_t{h}").alias("target")) for h in horizons])
    out = wide.select(*df.columns, F.explode(labels).alias("_l"))
    return out.select(*df.columns, "_l.horizon", "_l.target_date", "_l.target") \
        .where(F.col("target_date").isNotNull())


def first_difference(df: DataFrame, value: str = "sales_weekly", keys=KEYS, time: str = "date",
                     out: str = "diff") -> DataFrame:
    """value − previous row's value; the first row of each series is dropped."""
    w = series_window(keys, time)
    return df.select("*", (F.col(value) - F.lag(value, 1).over(w)).alias(out),
                     F.row_number().over(w).alias("_rn")).where("_rn > 1").drop("_rn")


def seasonal_difference(df: DataFrame, period: int = 52, value: str = "sales_weekly", keys=KEYS,
                        time: str = "date", out: str | None = None) -> DataFrame:
    """value − value ``period`` rows earlier, 0 where either side is missing."""
    w = series_window(keys, time)
    out = out or f"diff_{period}"
    return df.select("*", F.coalesce(F.col(value) - F.lag(value, period).over(w), F.lit(0.0)).alias(out))


def drop_warmup_rows(df: DataFrame, lag_cols: list[str]) -> DataFrame:
    """Keep rows where every listed lag exists."""
    return df.dropna(subset=lag_cols)
