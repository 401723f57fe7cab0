"""Feature jobs: holidays, oil, traffic, store and family encodings, calendar parts,
promotion features, scaling, and the two weekly feature pipelines."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.config import CUTOFF, LAGS, ROLLING_WINDOWS, STORE_TYPES, VOLUME_TIER_FAMILIES
from panelcast.functions import calendar as cal
from panelcast.functions.columns import log1p_clipped
from panelcast.operators import encoders, enrich, windows
from panelcast.operators.clean import SALES_KEY, SALES_ORDER, clean_daily_sales, latest_per_key, remove_duplicates
from panelcast.operators.quality import report_rows
from panelcast.operators.resample import fill_gaps, weekly_aggregation
from panelcast.plans.common import (CLEAN_SALES_CTE, OIL_FILLED_CTE, WEEK_OF, WEEKLY_PANEL_CTE, cleaned_sales,
                                    cutoff_lit, staged_weekly_panel, table, weekly_oil_of, weekly_panel_of)
from panelcast.sources.staging import csv_report, parquet_stage, stage_dir

KEY_COLS = ["store_nbr", "family", "date"]
C = CUTOFF
_SW = "OVER (PARTITION BY store_nbr, family ORDER BY date)"
WEEK_START = "CAST({d} - CAST((isodow({d}) - 1) AS INTEGER) AS DATE)"

EFFECTIVE_CTE = """
eff AS (SELECT * FROM holiday_calendar
        WHERE (type IN ('Holiday', 'Additional') AND NOT transferred) OR type = 'Transfer'),
hweeks AS (SELECT """ + WEEK_START.format(d="date") + """ AS date, 1 AS is_holiday,
                  max(CASE WHEN locale = 'National' THEN 1 ELSE 0 END) AS is_national,
                  max(CASE WHEN locale = 'Regional' THEN 1 ELSE 0 END) AS is_regional
           FROM eff GROUP BY 1)"""


def effective_holidays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar rows that count as days off: untransferred holidays and additional days, all transfers."""
    return enrich.effective_holidays(table(spark, base_dir, "holiday_calendar"))


EFFECTIVE_HOLIDAYS_SQL = """SELECT * FROM holiday_calendar
WHERE (type IN ('Holiday', 'Additional') AND NOT transferred) OR type = 'Transfer'"""


def store_holiday_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days off of each store: National ones, and those of its own state (Regional) or city (Local)."""
    return enrich.store_holidays(table(spark, base_dir, "shops"), table(spark, base_dir, "holiday_calendar"))


STORE_HOLIDAY_CALENDAR_SQL = "WITH e AS (" + EFFECTIVE_HOLIDAYS_SQL + """)
SELECT s.store_nbr, e.date, max(CAST(e.locale = 'National' AS INT)) AS is_national,
       max(CAST(e.locale = 'Regional' AS INT)) AS is_regional, max(CAST(e.locale = 'Local' AS INT)) AS is_local,
       count(DISTINCT e.description) AS holidays
FROM shops s JOIN e ON e.locale = 'National'
  OR (e.locale = 'Regional' AND lower(trim(e.locale_name)) = lower(trim(s.state)))
  OR (e.locale = 'Local' AND lower(trim(e.locale_name)) = lower(trim(s.city)))
GROUP BY s.store_nbr, e.date"""


def holiday_sales_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much more or less each family sells on national, regional and local days off than on usual days."""
    return enrich.holiday_effect(cleaned_sales(spark, base_dir), store_holiday_calendar(spark, base_dir))


HOLIDAY_SALES_EFFECT_SQL = "WITH " + CLEAN_SALES_CTE + ",\noff AS (" + STORE_HOLIDAY_CALENDAR_SQL + """),
usual AS (SELECT s.* FROM clean_sales s ANTI JOIN off USING (store_nbr, date) WHERE s.sales IS NOT NULL),
counted AS (
  SELECT s.store_nbr, s.family, s.date, any_value(s.sales) AS sales, avg(u.sales) AS expected,
         CASE WHEN any_value(o.is_national) = 1 THEN 'National' WHEN any_value(o.is_regional) = 1 THEN 'Regional' ELSE 'Local' END AS scope
  FROM clean_sales s JOIN off o USING (store_nbr, date)
  JOIN usual u ON u.store_nbr = s.store_nbr AND u.family = s.family AND u.date IN (s.date - 7, s.date + 7)
  WHERE s.sales IS NOT NULL GROUP BY 1, 2, 3)
SELECT family, scope, count(*) AS days, sum(sales) AS sales, sum(expected) AS expected,
       CASE WHEN sum(expected) <> 0 THEN sum(sales) / sum(expected) - 1 END AS lift
FROM counted GROUP BY 1, 2"""


def daily_national_holiday_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sales date flagged when it carries an untransferred National calendar row."""
    dates = table(spark, base_dir, "daily_sales").select("date").distinct()
    return enrich.daily_national_flag(dates, table(spark, base_dir, "holiday_calendar"))


DAILY_NATIONAL_HOLIDAY_FLAG_SQL = """
SELECT d.date, CASE WHEN EXISTS (SELECT 1 FROM holiday_calendar h WHERE h.date = d.date
                                 AND h.locale = 'National' AND NOT h.transferred) THEN 1 ELSE 0 END AS is_holiday
FROM (SELECT DISTINCT date FROM daily_sales) d"""


def weekly_oil_feature(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly mean of the gap-filled oil price on each panel row, with a min-max normalised copy."""
    wp = weekly_panel_of(spark, base_dir).select(*KEY_COLS)
    return enrich.add_oil_feature(wp, weekly_oil_of(spark, base_dir))


WEEKLY_OIL_FEATURE_SQL = "WITH " + WEEKLY_PANEL_CTE + ",\n" + OIL_FILLED_CTE + """,
j AS (SELECT p.store_nbr, p.family, p.date, o.oil_price FROM weekly_panel p LEFT JOIN oil_weekly o USING (date)),
b AS (SELECT min(oil_price) AS lo, max(oil_price) AS hi FROM j)
SELECT store_nbr, family, date, oil_price,
       CASE WHEN hi <> lo THEN (oil_price - lo) / (hi - lo) END AS oil_price_norm FROM j, b"""


def weekly_holiday_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly panel rows flagged for any, National and Regional effective holidays of their week."""
    wp = weekly_panel_of(spark, base_dir).select(*KEY_COLS)
    return enrich.add_holiday_features(wp, table(spark, base_dir, "holiday_calendar"))


WEEKLY_HOLIDAY_FLAGS_SQL = "WITH " + WEEKLY_PANEL_CTE + ",\n" + EFFECTIVE_CTE + """
SELECT p.store_nbr, p.family, p.date, coalesce(h.is_holiday, 0) AS is_holiday,
       coalesce(h.is_national, 0) AS is_national, coalesce(h.is_regional, 0) AS is_regional
FROM weekly_panel p LEFT JOIN hweeks h USING (date)"""


def weekly_transactions_feature(spark: SparkSession, base_dir: str) -> DataFrame:
    """ln(1 + the store's weekly transactions) on each weekly panel row."""
    wp = weekly_panel_of(spark, base_dir).select(*KEY_COLS)
    return enrich.add_transactions_feature(wp, table(spark, base_dir, "store_traffic"))


WEEKLY_TRANSACTIONS_FEATURE_SQL = "WITH " + WEEKLY_PANEL_CTE + """,
wt AS (SELECT store_nbr, """ + WEEK_OF.format(d="date") + """ AS date, sum(transactions) AS t
       FROM (SELECT DISTINCT * FROM store_traffic) s GROUP BY 1, 2)
SELECT p.store_nbr, p.family, p.date, ln(1 + wt.t) AS transactions_log
FROM weekly_panel p LEFT JOIN wt USING (store_nbr, date)"""


def store_type_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store cluster and one flag per store type A–E on each weekly panel row."""
    wp = weekly_panel_of(spark, base_dir).select(*KEY_COLS)
    return enrich.add_store_features(wp, table(spark, base_dir, "shops"))


STORE_TYPE_FEATURES_SQL = "WITH " + WEEKLY_PANEL_CTE + """
SELECT p.store_nbr, p.family, p.date, s.cluster, """ + ", ".join(
    f"CASE WHEN s.type = '{t}' THEN 1 ELSE 0 END AS store_type_{t}" for t in STORE_TYPES) + """
FROM weekly_panel p LEFT JOIN shops s USING (store_nbr)"""


def family_median_encoding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each family encoded by ln(1 + its median training weekly sales), applied to every row."""
    wp = staged_weekly_panel(spark, base_dir).select(*KEY_COLS, "sales_weekly")
    train = wp.where(F.col("date") < cutoff_lit())
    return enrich.add_group_median(wp, train).select(*KEY_COLS, "family_log_median")


FAMILY_MEDIAN_ENCODING_SQL = "WITH " + WEEKLY_PANEL_CTE + """,
m AS (SELECT family, ln(1 + median(sales_weekly)) AS family_log_median FROM weekly_panel
      WHERE date < DATE '""" + C + """' GROUP BY family)
SELECT p.store_nbr, p.family, p.date, m.family_log_median FROM weekly_panel p LEFT JOIN m USING (family)"""


def top_family_filter(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Weekly panel rows of the k families with the largest training sales."""
    wp = weekly_panel_of(spark, base_dir).select(*KEY_COLS, "sales_weekly")
    train = wp.select("family", F.when(F.col("date") < cutoff_lit(), F.col("sales_weekly")).alias("sales_weekly"))
    return enrich.filter_top_groups(wp, train, "family", "sales_weekly", k).select(*KEY_COLS, "sales_weekly")


TOP_FAMILY_FILTER_SQL = "WITH " + WEEKLY_PANEL_CTE + """,
t AS (SELECT family, sum(sales_weekly) FILTER (WHERE date < DATE '""" + C + """') AS s FROM weekly_panel GROUP BY family),
top AS (SELECT family FROM t ORDER BY s DESC NULLS LAST, family LIMIT 10)
SELECT store_nbr, family, date, sales_weekly FROM weekly_panel WHERE family IN (SELECT family FROM top)"""


def calendar_columns(time: str = "date", period: int = 52):
    wk = cal.iso_week(time)
    mo = F.month(time)
    return [F.year(time).alias("year"),
            cal.cyclic_sin(wk, period).alias("week_of_year_sin"), cal.cyclic_cos(wk, period).alias("week_of_year_cos"),
            cal.cyclic_sin(mo, 12).alias("month_sin"), cal.cyclic_cos(mo, 12).alias("month_cos")]


def weekly_calendar_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cyclic week-of-year and month encodings and the year of each weekly panel row."""
    wp = weekly_panel_of(spark, base_dir).select(*KEY_COLS)
    return wp.select(*KEY_COLS, *calendar_columns())


WEEKLY_CALENDAR_FEATURES_SQL = "WITH " + WEEKLY_PANEL_CTE + """
SELECT store_nbr, family, date, CAST(year(date) AS INTEGER) AS year,
       sin(2 * pi() * weekofyear(date) / 52) AS week_of_year_sin, cos(2 * pi() * weekofyear(date) / 52) AS week_of_year_cos,
       sin(2 * pi() * month(date) / 12) AS month_sin, cos(2 * pi() * month(date) / 12) AS month_cos
FROM weekly_panel"""


def date_part_columns(time: str = "date"):
    wk = cal.iso_week(time)
    return [F.year(time).alias("year"), F.month(time).alias("month"), wk.alias("week"),
            cal.day_of_week_monday0(time).alias("day_of_week"), F.dayofyear(time).alias("day_of_year"),
            cal.cyclic_sin(wk, 52).alias("week_sin"), cal.cyclic_cos(wk, 52).alias("week_cos")]


def daily_date_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar parts of every distinct sales date."""
    return table(spark, base_dir, "daily_sales").select("date").distinct().select("date", *date_part_columns())


_DATE_PARTS_SQL = """CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(weekofyear(date) AS INTEGER) AS week, CAST(isodow(date) - 1 AS INTEGER) AS day_of_week,
       CAST(dayofyear(date) AS INTEGER) AS day_of_year,
       sin(2 * pi() * weekofyear(date) / 52) AS week_sin, cos(2 * pi() * weekofyear(date) / 52) AS week_cos"""

DAILY_DATE_PARTS_SQL = "SELECT date, " + _DATE_PARTS_SQL + " FROM (SELECT DISTINCT date FROM daily_sales)"


def promotion_log_feature(spark: SparkSession, base_dir: str) -> DataFrame:
    """ln(1 + max(weekly promotions, 0)) per series and week."""
    wp = weekly_panel_of(spark, base_dir)
    return wp.select(*KEY_COLS, "onpromotion_weekly", log1p_clipped("onpromotion_weekly").alias("onpromotion_log1p"))


PROMOTION_LOG_FEATURE_SQL = "WITH " + WEEKLY_PANEL_CTE + """
SELECT store_nbr, family, date, onpromotion_weekly, ln(1 + greatest(onpromotion_weekly, 0)) AS onpromotion_log1p
FROM weekly_panel"""


def promotion_lag_winsorize(spark: SparkSession, base_dir: str, q: float = 0.99) -> DataFrame:
    """Last week's promotions capped at the training 99th percentile, in both splits."""
    wp = weekly_panel_of(spark, base_dir)
    lagged = wp.select(*KEY_COLS, F.lag("onpromotion_weekly", 1).over(windows.series_window()).alias("onpromotion_lag1"))
    cap = encoders.winsor_cap(lagged.where(F.col("date") < cutoff_lit()), "onpromotion_lag1", q)
    return lagged.select(*KEY_COLS, "onpromotion_lag1", cap.alias("cap"),
                         F.when(F.col("onpromotion_lag1") > cap, cap)
                         .otherwise(F.col("onpromotion_lag1").cast("double")).alias("onpromotion_lag1_capped"))


PROMOTION_LAG_WINSORIZE_SQL = "WITH " + WEEKLY_PANEL_CTE + f""",
l AS (SELECT store_nbr, family, date, lag(onpromotion_weekly, 1) {_SW} AS onpromotion_lag1 FROM weekly_panel),
c AS (SELECT quantile_cont(onpromotion_lag1, 0.99) AS cap FROM l WHERE date < DATE '{C}' AND onpromotion_lag1 IS NOT NULL)
SELECT store_nbr, family, date, onpromotion_lag1, cap,
       CASE WHEN onpromotion_lag1 > cap THEN cap ELSE CAST(onpromotion_lag1 AS DOUBLE) END AS onpromotion_lag1_capped
FROM l, c"""


def family_one_hot(spark: SparkSession, base_dir: str) -> DataFrame:
    """One flag per training family on each weekly row, in long form; unseen families get zeros."""
    wp = weekly_panel_of(spark, base_dir).select(*KEY_COLS)
    train = wp.where(F.col("date") < cutoff_lit())
    return encoders.one_hot_long(wp, train, "family", KEY_COLS)


FAMILY_ONE_HOT_SQL = "WITH " + WEEKLY_PANEL_CTE + """,
v AS (SELECT DISTINCT family AS category FROM weekly_panel WHERE date < DATE '""" + C + """')
SELECT p.store_nbr, p.family, p.date, v.category, CASE WHEN p.family = v.category THEN 1 ELSE 0 END AS flag
FROM weekly_panel p CROSS JOIN v"""


def family_volume_tier(spark: SparkSession, base_dir: str, members=VOLUME_TIER_FAMILIES) -> DataFrame:
    """Series flagged when their family belongs to the given high-volume set."""
    s = table(spark, base_dir, "daily_sales").select("store_nbr", "family").distinct()
    return s.select("store_nbr", "family", F.col("family").isin(*members).cast("int").alias("family_volume_tier"))


FAMILY_VOLUME_TIER_SQL = """SELECT store_nbr, family,
  CASE WHEN family IN (""" + ", ".join(f"'{m}'" for m in VOLUME_TIER_FAMILIES) + """) THEN 1 ELSE 0 END AS family_volume_tier
FROM (SELECT DISTINCT store_nbr, family FROM daily_sales)"""


def standard_scale_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """lag_1 and lag_52 standardised with training mean and population std."""
    wp = weekly_panel_of(spark, base_dir)
    lagged = windows.add_lag_features(wp, lags=(1, 52), promo=None).select(*KEY_COLS, "lag_1", "lag_52")
    stats = encoders.scaler_stats(lagged.where(F.col("date") < cutoff_lit()), ["lag_1", "lag_52"])
    return encoders.standard_scale(lagged, stats).select(*KEY_COLS, "lag_1_scaled", "lag_52_scaled")


STANDARD_SCALE_FEATURES_SQL = "WITH " + WEEKLY_PANEL_CTE + f""",
l AS (SELECT store_nbr, family, date, lag(sales_weekly, 1) {_SW} AS lag_1, lag(sales_weekly, 52) {_SW} AS lag_52
      FROM weekly_panel),
s AS (SELECT avg(lag_1) AS m1, CASE WHEN stddev_pop(lag_1) = 0 THEN 1.0 ELSE stddev_pop(lag_1) END AS s1,
             avg(lag_52) AS m52, CASE WHEN stddev_pop(lag_52) = 0 THEN 1.0 ELSE stddev_pop(lag_52) END AS s52
      FROM l WHERE date < DATE '{C}')
SELECT store_nbr, family, date, (lag_1 - m1) / s1 AS lag_1_scaled, (lag_52 - m52) / s52 AS lag_52_scaled FROM l, s"""


def holiday_overlap_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per split: weekly rows flagged national, regional and both."""
    wp = weekly_panel_of(spark, base_dir).select(*KEY_COLS)
    flagged = enrich.add_holiday_features(wp, table(spark, base_dir, "holiday_calendar"))
    split = F.when(F.col("date") < cutoff_lit(), "train").otherwise("test")
    counts = flagged.groupBy(split.alias("split")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("is_national") == 1).alias("national"),
        F.count_if(F.col("is_regional") == 1).alias("regional"),
        F.count_if((F.col("is_national") == 1) & (F.col("is_regional") == 1)).alias("both"))
    spine = spark.createDataFrame([("train",), ("test",)], "split string")
    out = spine.join(counts, "split", "left")
    return out.select("split", *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c)
                                 for c in ("rows", "national", "regional", "both")])


HOLIDAY_OVERLAP_COUNTS_SQL = "WITH " + WEEKLY_PANEL_CTE + ",\n" + EFFECTIVE_CTE + """,
f AS (SELECT CASE WHEN p.date < DATE '""" + C + """' THEN 'train' ELSE 'test' END AS split,
             coalesce(h.is_national, 0) AS n, coalesce(h.is_regional, 0) AS r
      FROM weekly_panel p LEFT JOIN hweeks h USING (date)),
s AS (SELECT 'train' AS split UNION ALL SELECT 'test')
SELECT s.split, count(f.split) AS rows, count(*) FILTER (WHERE f.n = 1) AS national,
       count(*) FILTER (WHERE f.r = 1) AS regional, count(*) FILTER (WHERE f.n = 1 AND f.r = 1) AS both
FROM s LEFT JOIN f USING (split) GROUP BY s.split"""


def enrich_daily_sales_table(spark: SparkSession, base_dir: str, out_path: str, clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cleaned daily sales, a staged table, with store attributes, filled oil, daily transactions and a national flag.

    Writes the enriched table to ``out_path`` (overwriting) and returns it with a
    report: stores missing from ``shops`` and whether the joins kept the row count.
    Traffic is summed per (date, store) after removing exact repeats so the join
    adds no rows. It comes first, as it moves all rows, which are narrow then.
    """
    shops = table(spark, base_dir, "shops")
    oil = fill_gaps(table(spark, base_dir, "oil_prices")).select("date", F.col("price").alias("oil_price"))
    traffic = remove_duplicates(table(spark, base_dir, "store_traffic")).groupBy("date", "store_nbr") \
        .agg(F.sum("transactions").alias("_tx"))
    hol = table(spark, base_dir, "holiday_calendar")
    nat = hol.where((F.col("locale") == "National") & ~F.col("transferred")).select("date").distinct() \
        .withColumn("_h", F.lit(1))
    j = clean.join(traffic, ["date", "store_nbr"], "left").join(shops, "store_nbr", "left") \
        .join(oil, "date", "left").join(nat, "date", "left")
    out = j.select("id", "date", "store_nbr", "family", "sales", "onpromotion", "city", "state", "type", "cluster",
                   "oil_price", F.coalesce("_tx", F.lit(0).cast("bigint")).alias("transactions"),
                   F.coalesce("_h", F.lit(0)).alias("is_holiday"))
    written = parquet_stage(out, out_path)
    missing = clean.select("store_nbr").distinct().join(shops.select("store_nbr"), "store_nbr", "left_anti")
    report = spark.range(1).select(
        clean.select(F.count(F.lit(1))).scalar().alias("input_rows"),
        written.select(F.count(F.lit(1))).scalar().alias("output_rows"),
        missing.select(F.count(F.lit(1))).scalar().alias("stores_missing_from_shops"),
    ).withColumn("row_count_kept", F.col("input_rows") == F.col("output_rows"))
    return written, report


def enrich_daily_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enriched daily sales, staged in the session's shared folder with a report of the joins."""
    folder = stage_dir(spark, "enrich_daily_sales")
    clean = parquet_stage(cleaned_sales(spark, base_dir).drop("ingested_at"), f"{folder}/cleaned")
    out, report = enrich_daily_sales_table(spark, base_dir, f"{folder}/table", clean)
    csv_report(report, f"{folder}/report")
    return out


ENRICH_DAILY_SALES_SQL = "WITH " + CLEAN_SALES_CTE + ",\n" + OIL_FILLED_CTE + """,
tx AS (SELECT date, store_nbr, sum(transactions) AS t FROM (SELECT DISTINCT * FROM store_traffic) s GROUP BY 1, 2),
nat AS (SELECT DISTINCT date FROM holiday_calendar WHERE locale = 'National' AND NOT transferred)
SELECT c.id, c.date, c.store_nbr, c.family, c.sales, c.onpromotion, s.city, s.state, s.type, s.cluster,
       o.price AS oil_price, CAST(coalesce(tx.t, 0) AS BIGINT) AS transactions,
       CASE WHEN nat.date IS NULL THEN 0 ELSE 1 END AS is_holiday
FROM clean_sales c LEFT JOIN shops s USING (store_nbr) LEFT JOIN oil_filled o USING (date)
LEFT JOIN tx USING (date, store_nbr) LEFT JOIN nat USING (date)"""


def prepare_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean and enrich daily sales in one run; returns what cleaning removed and the joins did not match.

    The cleaned table, the enriched table and this report are written to one folder. A
    failed check shows as ``passed`` = false and stops nothing.
    """
    folder = stage_dir(spark, "prepare_sales")
    raw = table(spark, base_dir, "daily_sales")
    cleaned = parquet_stage(clean_daily_sales(raw), f"{folder}/cleaned")
    enriched, _ = enrich_daily_sales_table(spark, base_dir, f"{folder}/enriched", cleaned)
    order = [*SALES_ORDER, *[c for c in raw.columns if c not in SALES_KEY + SALES_ORDER]]
    # Copies collapse before the rows of a key meet, so one shuffle serves both counts.
    removed = raw.groupBy(*SALES_KEY).agg(F.count("*").alias("rows"), F.collect_set(F.struct(*order)).alias("versions")) \
        .select("rows", F.size("versions").alias("different"), F.array_max("versions")["sales"].alias("kept_sales")) \
        .agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("rows_read"),
             F.coalesce(F.sum(F.col("rows") - F.col("different")), F.lit(0)).alias("repeats_dropped"),
             F.coalesce(F.sum(F.col("different") - 1), F.lit(0)).alias("restatements_dropped"),
             F.count_if(F.col("kept_sales") < 0).alias("negatives_clipped"))
    shops = table(spark, base_dir, "shops").select("store_nbr", F.lit(True).alias("shop")).distinct()
    traffic = table(spark, base_dir, "store_traffic").select("date", "store_nbr", F.lit(True).alias("traffic")).distinct()
    matched = cleaned.groupBy("date", "store_nbr").agg(F.count("*").alias("rows")) \
        .join(shops, "store_nbr", "left").join(traffic, ["date", "store_nbr"], "left") \
        .agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("rows_cleaned"),
             F.coalesce(F.sum(F.when(F.col("shop").isNull(), F.col("rows"))), F.lit(0)).alias("rows_without_shop"),
             F.count_distinct(F.when(F.col("shop").isNull(), F.col("store_nbr"))).alias("stores_without_shop"),
             F.coalesce(F.sum(F.when(F.col("traffic").isNull(), F.col("rows"))), F.lit(0)).alias("rows_without_traffic"))
    report = removed.join(matched).join(enriched.agg(F.count("*").alias("rows_enriched"))).select(  # one row each
        "rows_read", "repeats_dropped", "restatements_dropped", "negatives_clipped", "rows_cleaned", "rows_enriched",
        "rows_without_shop", "stores_without_shop", "rows_without_traffic",
        ((F.col("rows_enriched") == F.col("rows_cleaned")) & (F.col("rows_without_shop") == 0)).alias("passed"))
    return parquet_stage(report, f"{folder}/report")


PREPARE_SALES_SQL = """WITH enriched AS (""" + ENRICH_DAILY_SALES_SQL + """),
d AS (SELECT DISTINCT * FROM daily_sales),
k AS (SELECT *, row_number() OVER (PARTITION BY date, store_nbr, family ORDER BY ingested_at DESC, id DESC) AS rn FROM d),
c AS (SELECT * FROM k WHERE rn = 1),
r AS (SELECT (SELECT count(*) FROM daily_sales) AS rows_read,
  (SELECT count(*) FROM daily_sales) - (SELECT count(*) FROM d) AS repeats_dropped,
  (SELECT count(*) FROM k WHERE rn > 1) AS restatements_dropped,
  (SELECT count(*) FROM c WHERE sales < 0) AS negatives_clipped,
  (SELECT count(*) FROM c) AS rows_cleaned, (SELECT count(*) FROM enriched) AS rows_enriched,
  (SELECT count(*) FROM c ANTI JOIN shops USING (store_nbr)) AS rows_without_shop,
  (SELECT count(DISTINCT store_nbr) FROM c ANTI JOIN shops USING (store_nbr)) AS stores_without_shop,
  (SELECT count(*) FROM c ANTI JOIN store_traffic USING (date, store_nbr)) AS rows_without_traffic)
SELECT *, rows_enriched = rows_cleaned AND rows_without_shop = 0 AS passed FROM r"""


def daily_features(clean: DataFrame) -> DataFrame:
    """Per-series daily features: date parts, row lags, trailing statistics, seasonal difference."""
    keys = ("store_nbr", "family")
    w = windows.series_window(keys, "date")
    lags = [F.lag("sales", k).over(w).alias(f"sales_lag_{k}") for k in LAGS]
    roll = windows.rolling_columns("sales", ROLLING_WINDOWS, keys, "date",
                                   mean_name="sales_roll_{w}_mean", std_name="sales_roll_{w}_std")
    diff = F.coalesce(F.col("sales") - F.lag("sales", 52).over(w), F.lit(0.0)).alias("sales_diff_52")
    return clean.select("date", "store_nbr", "family", "sales", *date_part_columns(),
                                           *lags, *roll, diff)


def daily_feature_table_write(spark: SparkSession, base_dir: str, out_path: str) -> DataFrame:
    return parquet_stage(daily_features(cleaned_sales(spark, base_dir)), out_path)


def daily_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily features per series, written as a table in the shared folder (overwriting)."""
    return daily_feature_table_write(spark, base_dir, f"{stage_dir(spark, 'daily_feature_table')}/table")


def _daily_roll_sql(w):
    fr = f"OVER (PARTITION BY store_nbr, family ORDER BY date ROWS BETWEEN {w} PRECEDING AND 1 PRECEDING)"
    return f"avg(sales) {fr} AS sales_roll_{w}_mean, coalesce(stddev_samp(sales) {fr}, 0.0) AS sales_roll_{w}_std"


DAILY_FEATURE_TABLE_SQL = "WITH " + CLEAN_SALES_CTE + " SELECT date, store_nbr, family, sales, " + _DATE_PARTS_SQL + \
    ", " + ", ".join(f"lag(sales, {k}) {_SW} AS sales_lag_{k}" for k in LAGS) + ", " + \
    _daily_roll_sql(4) + ", " + _daily_roll_sql(12) + \
    f", coalesce(sales - lag(sales, 52) {_SW}, 0.0) AS sales_diff_52 FROM clean_sales"


# ---------------------------------------------------------------- feature pipelines

MODEL_FEATURES: tuple[str, ...] = (
    *[f"lag_{k}" for k in LAGS], "onpromotion_lag1", "rolling_mean_4", "rolling_std_4", "rolling_mean_12",
    "week_of_year_sin", "week_of_year_cos", "month_sin", "month_cos", "is_holiday", "is_national", "is_regional",
    "cluster", *[f"store_type_{t}" for t in STORE_TYPES], "family_log_median", "family_volume_tier")


def safe_name(value: str) -> str:
    return re.sub(r"[^0-9A-Za-z]+", "_", value).strip("_")


def history_features(weekly: DataFrame, keys=("store_nbr", "family")) -> DataFrame:
    """The features that a series' earlier weeks give: lags, last week's promotions, trailing statistics."""
    return weekly.select("*", *windows.lag_columns("sales_weekly", LAGS, keys),
                         F.lag("onpromotion_weekly", 1).over(windows.series_window(keys, "date")).alias("onpromotion_lag1"),
                         *windows.rolling_columns("sales_weekly", ROLLING_WINDOWS, keys))


def context_features(panel: DataFrame, holidays: DataFrame, shops: DataFrame) -> DataFrame:
    """The features that the calendar, the store and the family's name give; nothing here is fitted."""
    feats = enrich.add_holiday_features(panel.select("*", *calendar_columns()), holidays)
    return enrich.add_store_features(feats, shops) \
        .withColumn("family_volume_tier", F.col("family").isin(*VOLUME_TIER_FAMILIES).cast("int"))


def build_model_features(weekly: DataFrame, holidays: DataFrame, shops: DataFrame, cutoff: str = CUTOFF,
                         carry_history: bool = True, one_hot: bool = True) -> DataFrame:
    """The weekly feature table of the global models, with a ``split`` column.

    Steps: split at the cutoff; lags, promotion lag capped at the training 99th
    percentile, trailing statistics; calendar; effective-holiday weeks; store
    cluster and type flags; family one-hot flags over the training vocabulary;
    ln(1 + training median) per family; the volume-tier flag. With
    ``carry_history=False`` the windows restart at the cutoff, as when each split is
    built on its own; by default test rows see their training history.
    """
    c = F.lit(cutoff).cast("date")
    panel = weekly.withColumn("split", F.when(F.col("date") < c, "train").otherwise("test"))
    lagged = history_features(panel, ("store_nbr", "family") if carry_history else ("store_nbr", "family", "split"))
    train = lagged.where(F.col("split") == "train")
    cap = encoders.winsor_cap(train, "onpromotion_lag1", 0.99)
    lagged = lagged.withColumn("onpromotion_lag1", F.when(F.col("onpromotion_lag1") > cap, cap)
                               .otherwise(F.col("onpromotion_lag1").cast("double")))
    feats = context_features(lagged, holidays, shops)
    if one_hot:
        vocab = [r[0] for r in weekly.where(F.col("date") < c).select("family").distinct().collect()]
        names = {v: safe_name(v) for v in sorted(vocab)}
        if len(set(names.values())) != len(names):
            raise ValueError("family names collide after sanitising")
        feats = feats.select("*", *[(F.col("family") == v).cast("int").alias(f"family_{n}") for v, n in names.items()])
    return enrich.add_group_median(feats, weekly.where(F.col("date") < c), "family", "sales_weekly")


def model_feature_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly training and test feature tables of the global models, written as stage tables."""
    feats = build_model_features(staged_weekly_panel(spark, base_dir), table(spark, base_dir, "holiday_calendar"),
                                 table(spark, base_dir, "shops"))
    out = parquet_stage(feats, f"{stage_dir(spark, 'model_feature_tables')}/features", partition_by=("split",))
    flags = [c for c in out.columns if c.startswith("family_") and c not in MODEL_FEATURES]
    return out.select(*KEY_COLS, "split", "sales_weekly", *MODEL_FEATURES, *flags)


LIBRARY_FEATURES: tuple[str, ...] = (
    *[f"lag_{k}" for k in LAGS], "onpromotion_lag1", *[f"rolling_{s}_{w}" for w in ROLLING_WINDOWS for s in ("mean", "std")],
    "year", "week_of_year_sin", "week_of_year_cos", "month_sin", "month_cos", "onpromotion_log1p",
    "oil_price", "oil_price_norm", "is_holiday", "is_national", "is_regional", "transactions_log",
    "cluster", *[f"store_type_{t}" for t in STORE_TYPES])


def build_feature_matrix(weekly: DataFrame, oil_weekly: DataFrame, holidays: DataFrame, shops: DataFrame,
                         traffic: DataFrame, oil_min=None, oil_max=None) -> DataFrame:
    """The library pipeline: lags, trailing statistics, calendar, promotion log, oil, holiday,
    transactions and store features; warm-up rows (any lag missing) dropped."""
    f = windows.add_lag_features(weekly)
    f = windows.add_rolling_features(f)
    f = f.select("*", *calendar_columns(), log1p_clipped("onpromotion_weekly").alias("onpromotion_log1p"))
    f = enrich.add_oil_feature(f, oil_weekly, oil_min, oil_max)
    f = enrich.add_holiday_features(f, holidays)
    f = enrich.add_transactions_feature(f, traffic)
    f = enrich.add_store_features(f, shops)
    return windows.drop_warmup_rows(f, [f"lag_{k}" for k in LAGS])


def library_feature_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The library's weekly feature matrix over the whole panel."""
    f = build_feature_matrix(staged_weekly_panel(spark, base_dir), weekly_oil_of(spark, base_dir),
                             table(spark, base_dir, "holiday_calendar"), table(spark, base_dir, "shops"),
                             table(spark, base_dir, "store_traffic"))
    return f.select(*KEY_COLS, "sales_weekly", *LIBRARY_FEATURES)


def feature_invariant_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate weekly features against their invariants; one row per check with its violations."""
    wp = weekly_panel_of(spark, base_dir)
    f = windows.add_lag_features(wp)
    f = windows.add_rolling_features(f)
    f = f.select("*", *calendar_columns())
    f = enrich.add_holiday_features(f, table(spark, base_dir, "holiday_calendar"))
    shops = table(spark, base_dir, "shops")
    f = enrich.add_store_features(f, shops)
    f = f.join(shops.select("store_nbr", F.col("type").alias("_type")), "store_nbr", "left")
    max_sales = wp.select(F.max("sales_weekly")).scalar()
    lag_cols = [f"lag_{k}" for k in LAGS]
    any_of = lambda conds: F.coalesce(F.greatest(*[F.coalesce(c, F.lit(False)).cast("int") for c in conds]) == 1,
                                      F.lit(False))
    cal_pairs = [("week_of_year_sin", "week_of_year_cos"), ("month_sin", "month_cos")]
    flags = ["is_holiday", "is_national", "is_regional"]
    types = [f"store_type_{t}" for t in STORE_TYPES]
    checks = {
        "lag_max": any_of([F.col(c) > F.lit(1.01) * max_sales for c in lag_cols]),
        "promo_lag_negative": F.coalesce(F.col("onpromotion_lag1") < 0, F.lit(False)),
        "rolling_std_null": any_of([F.col(f"rolling_std_{w}").isNull() for w in ROLLING_WINDOWS]),
        "rolling_mean_negative": any_of([F.col(f"rolling_mean_{w}") < 0 for w in ROLLING_WINDOWS]),
        "calendar_range": any_of([F.abs(F.col(c)) > 1 for p in cal_pairs for c in p]),
        "calendar_unit": any_of([F.abs(F.pow(F.col(s), 2) + F.pow(F.col(c), 2) - 1) > 1e-9 for s, c in cal_pairs]),
        "holiday_binary": any_of([~F.col(c).isin(0, 1) for c in flags]),
        "holiday_order": any_of([F.col("is_national") > F.col("is_holiday"), F.col("is_regional") > F.col("is_holiday")]),
        "type_flags_sum": F.coalesce(F.col("_type").isin(*STORE_TYPES) & (sum(F.col(t) for t in types) != 1),
                                     F.lit(False)),
        "cluster_range": F.coalesce((F.col("cluster") < 1) | (F.col("cluster") > 17), F.lit(False)),
    }
    return report_rows(f, checks)
