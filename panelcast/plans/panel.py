"""Jobs that clean daily sales and build weekly panels, totals and per-series windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.config import CUTOFF, HORIZONS, LAGS
from panelcast.operators import clean as clean_ops
from panelcast.operators import resample, windows
from panelcast.plans.common import (CLEAN_SALES_CTE, OIL_FILLED_CTE, WEEKLY_PANEL_CTE, cleaned_sales,
                                    cutoff_lit, table, weekly_panel_of)
from panelcast.sources.staging import csv_report, parquet_stage, stage_dir

KEY_COLS = ["store_nbr", "family", "date"]


def clean_daily_sales_table(spark: SparkSession, base_dir: str, out_path: str) -> tuple[DataFrame, DataFrame]:
    """Write the cleaned daily table to ``out_path`` (overwriting); return it and the cleaning report."""
    raw = table(spark, base_dir, "daily_sales")
    cleaned = parquet_stage(clean_ops.clean_daily_sales(raw), out_path)
    return cleaned, clean_ops.cleaning_report(raw)


def clean_daily_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned daily sales, staged in the session's shared folder with a report of what cleaning changed."""
    folder = stage_dir(spark, "clean_daily_sales")
    cleaned, report = clean_daily_sales_table(spark, base_dir, f"{folder}/table")
    csv_report(report, f"{folder}/report")
    return cleaned


CLEAN_DAILY_SALES_SQL = "WITH " + CLEAN_SALES_CTE + """
SELECT id, date, store_nbr, family, sales, onpromotion, ingested_at FROM clean_sales"""


def weekly_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly sales and promotion sums per store, family and week (Monday on or after the day)."""
    return weekly_panel_of(spark, base_dir).select(
        "store_nbr", "family", "date", "sales_weekly", "onpromotion_weekly")


WEEKLY_PANEL_SQL = "WITH " + WEEKLY_PANEL_CTE + " SELECT * FROM weekly_panel"


def dense_weekly_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every series on every week of the data span; absent weeks are 0 with observed = false."""
    return resample.dense_panel(weekly_panel_of(spark, base_dir))


DENSE_WEEKLY_PANEL_SQL = "WITH " + WEEKLY_PANEL_CTE + """,
weeks AS (
  SELECT CAST(unnest(generate_series(min(date)::TIMESTAMP, max(date)::TIMESTAMP, INTERVAL 7 DAY)) AS DATE) AS date
  FROM weekly_panel),
series AS (SELECT DISTINCT store_nbr, family FROM weekly_panel)
SELECT s.store_nbr, s.family, w.date,
       coalesce(p.sales_weekly, 0.0) AS sales_weekly,
       CAST(coalesce(p.onpromotion_weekly, 0) AS BIGINT) AS onpromotion_weekly,
       p.date IS NOT NULL AS observed
FROM series s CROSS JOIN weeks w
LEFT JOIN weekly_panel p ON p.store_nbr = s.store_nbr AND p.family = s.family AND p.date = w.date"""


def weekly_total_series_table(spark: SparkSession, base_dir: str, out_path: str) -> DataFrame:
    """Total weekly sales on an unbroken run of weeks, written to ``out_path`` (overwriting)."""
    return parquet_stage(resample.weekly_total(cleaned_sales(spark, base_dir)), out_path)


def weekly_total_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return weekly_total_series_table(spark, base_dir, f"{stage_dir(spark, 'weekly_total_series')}/table")


WEEKLY_TOTAL_SERIES_SQL = "WITH " + CLEAN_SALES_CTE + """,
totals AS (SELECT """ + "CAST(date + CAST((8 - isodow(date)) % 7 AS INTEGER) AS DATE)" + """ AS date,
                  sum(sales) AS sales FROM clean_sales GROUP BY 1),
weeks AS (SELECT CAST(unnest(generate_series(min(date)::TIMESTAMP, max(date)::TIMESTAMP, INTERVAL 7 DAY)) AS DATE) AS date
          FROM totals)
SELECT w.date, coalesce(t.sales, 0.0) AS sales FROM weeks w LEFT JOIN totals t USING (date)"""


def oil_gap_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily oil price on a full calendar: daily mean, forward-filled, back-filled at the start."""
    return resample.fill_gaps(table(spark, base_dir, "oil_prices"))


OIL_GAP_FILL_SQL = "WITH " + OIL_FILLED_CTE + " SELECT date, raw_price, price, filled FROM oil_filled"


def weekly_oil_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly mean of the gap-filled daily oil price."""
    return resample.weekly_mean(resample.fill_gaps(table(spark, base_dir, "oil_prices")))


WEEKLY_OIL_MEAN_SQL = "WITH " + OIL_FILLED_CTE + " SELECT date, oil_price FROM oil_weekly"


def regular_weekly_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each series on every Monday of its span, missing weeks forward-filled."""
    return resample.regularize_weekly(weekly_panel_of(spark, base_dir))


REGULAR_WEEKLY_SERIES_SQL = "WITH " + WEEKLY_PANEL_CTE + """,
grid AS (
  SELECT store_nbr, family,
         CAST(unnest(generate_series(min(date)::TIMESTAMP, max(date)::TIMESTAMP, INTERVAL 7 DAY)) AS DATE) AS date
  FROM weekly_panel GROUP BY store_nbr, family)
SELECT g.store_nbr, g.family, g.date,
       last_value(p.sales_weekly IGNORE NULLS) OVER (PARTITION BY g.store_nbr, g.family ORDER BY g.date
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sales_weekly,
       p.date IS NULL AS filled
FROM grid g LEFT JOIN weekly_panel p USING (store_nbr, family, date)"""


def weekly_lag_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row-shifted lags of weekly sales at the configured lags, and last week's promotions."""
    wp = weekly_panel_of(spark, base_dir)
    return windows.add_lag_features(wp).select(
        *KEY_COLS, "sales_weekly", *[f"lag_{k}" for k in LAGS], "onpromotion_lag1")


_SERIES_W = "OVER (PARTITION BY store_nbr, family ORDER BY date)"

WEEKLY_LAG_FEATURES_SQL = "WITH " + WEEKLY_PANEL_CTE + " SELECT store_nbr, family, date, sales_weekly, " + \
    ", ".join(f"lag(sales_weekly, {k}) {_SERIES_W} AS lag_{k}" for k in LAGS) + \
    f", lag(onpromotion_weekly, 1) {_SERIES_W} AS onpromotion_lag1 FROM weekly_panel"


def weekly_rolling_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trailing mean and sample std of weekly sales over the previous 4 and 12 rows."""
    wp = weekly_panel_of(spark, base_dir)
    return windows.add_rolling_features(wp).select(
        *KEY_COLS, "rolling_mean_4", "rolling_std_4", "rolling_mean_12", "rolling_std_12")


def _rolling_sql(w: int) -> str:
    frame = f"OVER (PARTITION BY store_nbr, family ORDER BY date ROWS BETWEEN {w} PRECEDING AND 1 PRECEDING)"
    return f"avg(sales_weekly) {frame} AS rolling_mean_{w}, coalesce(stddev_samp(sales_weekly) {frame}, 0.0) AS rolling_std_{w}"


WEEKLY_ROLLING_FEATURES_SQL = "WITH " + WEEKLY_PANEL_CTE + " SELECT store_nbr, family, date, " + \
    _rolling_sql(4) + ", " + _rolling_sql(12) + " FROM weekly_panel"


def horizon_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-scale targets h rows ahead for h in 1, 3, 6, 12; the feature date picks the split."""
    wp = weekly_panel_of(spark, base_dir).select(*KEY_COLS, "sales_weekly")
    out = windows.horizon_labels_long(wp, HORIZONS)
    return out.select(*KEY_COLS, "horizon", "target_date", "target",
                      F.when(F.col("date") < cutoff_lit(), "train").otherwise("test").alias("split"))


HORIZON_LABELS_SQL = "WITH " + WEEKLY_PANEL_CTE + ",\nlabelled AS (" + " UNION ALL ".join(
    f"SELECT store_nbr, family, date, {h} AS horizon, lead(date, {h}) {_SERIES_W} AS target_date, "
    f"ln(1 + lead(sales_weekly, {h}) {_SERIES_W}) AS target FROM weekly_panel" for h in HORIZONS) + """)
SELECT store_nbr, family, date, horizon, target_date, target,
       CASE WHEN date < DATE '""" + CUTOFF + """' THEN 'train' ELSE 'test' END AS split
FROM labelled WHERE target_date IS NOT NULL"""


def first_difference(spark: SparkSession, base_dir: str) -> DataFrame:
    """Week-over-week change of each weekly series; first row dropped."""
    return windows.first_difference(weekly_panel_of(spark, base_dir)).select(*KEY_COLS, "diff")


FIRST_DIFFERENCE_SQL = "WITH " + WEEKLY_PANEL_CTE + f""",
d AS (SELECT store_nbr, family, date, sales_weekly - lag(sales_weekly) {_SERIES_W} AS diff,
             row_number() {_SERIES_W} AS rn FROM weekly_panel)
SELECT store_nbr, family, date, diff FROM d WHERE rn > 1"""


def seasonal_difference(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change against 52 rows earlier in each series; 0 where no such row exists."""
    return windows.seasonal_difference(weekly_panel_of(spark, base_dir), 52).select(*KEY_COLS, "diff_52")


SEASONAL_DIFFERENCE_SQL = "WITH " + WEEKLY_PANEL_CTE + f"""
SELECT store_nbr, family, date, coalesce(sales_weekly - lag(sales_weekly, 52) {_SERIES_W}, 0.0) AS diff_52
FROM weekly_panel"""


def drop_warmup_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly rows with every configured lag available (warm-up rows of each series dropped)."""
    lagged = windows.add_lag_features(weekly_panel_of(spark, base_dir), promo=None)
    return windows.drop_warmup_rows(lagged, [f"lag_{k}" for k in LAGS]).select(*KEY_COLS, "sales_weekly", "lag_52")


DROP_WARMUP_ROWS_SQL = "WITH " + WEEKLY_PANEL_CTE + f""",
l AS (SELECT store_nbr, family, date, sales_weekly, lag(sales_weekly, 52) {_SERIES_W} AS lag_52 FROM weekly_panel)
SELECT * FROM l WHERE lag_52 IS NOT NULL"""


def weekly_split_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train and test weekly splits are non-empty and separated by the cutoff."""
    from panelcast.operators.quality import check_split
    wp = weekly_panel_of(spark, base_dir)
    return check_split(wp, CUTOFF)


WEEKLY_SPLIT_CHECK_SQL = "WITH " + WEEKLY_PANEL_CTE + """
SELECT count(*) FILTER (WHERE date < DATE '""" + CUTOFF + """') AS train_rows,
       count(*) FILTER (WHERE date >= DATE '""" + CUTOFF + """') AS test_rows,
       max(date) FILTER (WHERE date < DATE '""" + CUTOFF + """') AS train_max_week,
       min(date) FILTER (WHERE date >= DATE '""" + CUTOFF + """') AS test_min_week,
       coalesce(count(*) FILTER (WHERE date < DATE '""" + CUTOFF + """') > 0
         AND count(*) FILTER (WHERE date >= DATE '""" + CUTOFF + """') > 0
         AND max(date) FILTER (WHERE date < DATE '""" + CUTOFF + """') < DATE '""" + CUTOFF + """'
         AND min(date) FILTER (WHERE date >= DATE '""" + CUTOFF + """') >= DATE '""" + CUTOFF + """', false) AS passed
FROM weekly_panel"""
