"""Shared inputs of the jobs: raw tables, cleaned sales and the weekly panel.

The SQL constants here are DuckDB fragments (common table expressions) of the same
inputs, used by the test SQL of each job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.config import CUTOFF
from panelcast.operators.clean import clean_daily_sales
from panelcast.operators.resample import fill_gaps, weekly_aggregation, weekly_mean
from panelcast.sources.staging import parquet_stage, stage_dir
from panelcast.sources.tables import read_table


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def cleaned_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_daily_sales(table(spark, base_dir, "daily_sales"))


def weekly_panel_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return weekly_aggregation(cleaned_sales(spark, base_dir), colocate=False)  # cleaning has brought each series together


def staged_weekly_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """The weekly panel as a staged table, for jobs that read it more than once: the daily sales are cleaned only once."""
    return parquet_stage(weekly_panel_of(spark, base_dir), stage_dir(spark, "weekly-panel"))


def weekly_oil_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return weekly_mean(fill_gaps(table(spark, base_dir, "oil_prices")))


def cutoff_lit():
    from pyspark.sql import functions as F
    return F.lit(CUTOFF).cast("date")


# DuckDB: latest row per (date, store_nbr, family), values as stored.
LATEST_SALES_CTE = """
latest_sales AS (
  SELECT id, date, store_nbr, family, sales, onpromotion, ingested_at
  FROM (SELECT *, row_number() OVER (PARTITION BY date, store_nbr, family
                                     ORDER BY ingested_at DESC, id DESC) AS rn
        FROM daily_sales) ranked
  WHERE rn = 1
)"""

# DuckDB: cleaned daily sales (latest row per key, negatives set to 0).
CLEAN_SALES_CTE = LATEST_SALES_CTE + """,
clean_sales AS (
  SELECT id, date, store_nbr, family,
         CASE WHEN sales < 0 THEN 0.0 ELSE sales END AS sales,
         onpromotion, ingested_at
  FROM latest_sales
)"""

# DuckDB: the Monday on or after a date.
WEEK_OF = "CAST({d} + CAST((8 - isodow({d})) % 7 AS INTEGER) AS DATE)"

# DuckDB: weekly panel of the cleaned sales.
WEEKLY_PANEL_CTE = CLEAN_SALES_CTE + """,
weekly_panel AS (
  SELECT store_nbr, family, """ + WEEK_OF.format(d="date") + """ AS date,
         coalesce(sum(sales), 0.0) AS sales_weekly,
         CAST(coalesce(sum(onpromotion), 0) AS BIGINT) AS onpromotion_weekly
  FROM clean_sales
  GROUP BY 1, 2, 3
)"""

# DuckDB: gap-filled daily oil price and its weekly mean.
OIL_FILLED_CTE = """
oil_daily AS (
  SELECT date, avg(dcoilwtico) AS raw_price FROM oil_prices GROUP BY date
),
oil_calendar AS (
  SELECT CAST(d AS DATE) AS date
  FROM (SELECT unnest(generate_series(min(date)::TIMESTAMP, max(date)::TIMESTAMP, INTERVAL 1 DAY)) AS d
        FROM oil_prices) s
),
oil_filled AS (
  SELECT c.date, o.raw_price,
         coalesce(last_value(o.raw_price IGNORE NULLS) OVER (ORDER BY c.date
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                  (SELECT raw_price FROM oil_daily WHERE raw_price IS NOT NULL ORDER BY date LIMIT 1)) AS price,
         o.raw_price IS NULL AS filled
  FROM oil_calendar c LEFT JOIN oil_daily o USING (date)
),
oil_weekly AS (
  SELECT """ + WEEK_OF.format(d="date") + """ AS date, avg(price) AS oil_price
  FROM oil_filled GROUP BY 1
)"""
