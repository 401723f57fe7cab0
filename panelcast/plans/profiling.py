"""Profiling jobs: statistics, sparsity, histograms, totals, shares, counts and table passports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.config import CUTOFF
from panelcast.functions.calendar import week_label
from panelcast.functions.columns import safe_corr
from panelcast.operators import profile
from panelcast.operators.clean import SALES_KEY, latest_per_key, remove_duplicates
from panelcast.operators.resample import weekly_aggregation
from panelcast.plans.common import (CLEAN_SALES_CTE, OIL_FILLED_CTE, WEEK_OF, WEEKLY_PANEL_CTE, cleaned_sales,
                                    cutoff_lit, table, weekly_oil_of, weekly_panel_of)
from panelcast.sources.tables import RAW_TABLES

C = CUTOFF


def describe_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Descriptive statistics of cleaned daily sales and of their weekly sums."""
    clean = cleaned_sales(spark, base_dir)
    weekly = weekly_aggregation(clean, colocate=False)
    return profile.describe(clean, "sales", "daily_sales").unionByName(
        profile.describe(weekly, "sales_weekly", "weekly_sales"))


def _describe_sql(src: str, col: str, name: str) -> str:
    return f"""SELECT '{name}' AS name, count({col}) AS count, round(avg({col}), 2) AS mean,
  round(stddev_samp({col}), 2) AS std, round(min({col}), 2) AS min,
  round(quantile_cont({col}, 0.25), 2) AS q25, round(quantile_cont({col}, 0.5), 2) AS median,
  round(quantile_cont({col}, 0.75), 2) AS q75, round(max({col}), 2) AS max FROM {src}"""


DESCRIBE_SALES_SQL = "WITH " + WEEKLY_PANEL_CTE + "\n" + _describe_sql("clean_sales", "sales", "daily_sales") + \
    "\nUNION ALL\n" + _describe_sql("weekly_panel", "sales_weekly", "weekly_sales")


def sparsity_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """How sparse weekly sales are, with a flag when MAPE would be unreliable."""
    return profile.sparsity_profile(weekly_panel_of(spark, base_dir), "sales_weekly")


SPARSITY_PROFILE_SQL = "WITH " + WEEKLY_PANEL_CTE + """
SELECT avg(sales_weekly) AS mean, quantile_cont(sales_weekly, 0.5) AS median,
       quantile_cont(sales_weekly, 0.95) AS p95, quantile_cont(sales_weekly, 0.99) AS p99,
       100.0 * avg(CASE WHEN sales_weekly = 0 THEN 1.0 ELSE 0.0 END) AS zero_pct,
       100.0 * avg(CASE WHEN sales_weekly < 5 THEN 1.0 ELSE 0.0 END) AS below5_pct,
       100.0 * avg(CASE WHEN sales_weekly < 5 THEN 1.0 ELSE 0.0 END) > 20 AS mape_unreliable
FROM weekly_panel"""


def log_sales_histogram(spark: SparkSession, base_dir: str, bins: int = 80) -> DataFrame:
    """Equal-width histogram of ln(1 + sales) over positive cleaned daily sales."""
    raw = latest_per_key(table(spark, base_dir, "daily_sales"))
    vals = raw.where(F.col("sales") > 0).select(F.log1p("sales").alias("v"))
    return profile.histogram(vals, "v", bins)


LOG_SALES_HISTOGRAM_SQL = "WITH " + CLEAN_SALES_CTE + """,
v AS (SELECT ln(1 + sales) AS v FROM clean_sales WHERE sales > 0),
b AS (SELECT min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 80.0 AS w FROM v),
c AS (SELECT CAST(CASE WHEN b.w > 0 THEN least(floor((v.v - b.lo) / b.w), 79) ELSE 0 END AS INTEGER) AS bin,
             count(*) AS cnt FROM v, b GROUP BY 1)
SELECT CAST(s.bin AS INTEGER) AS bin, b.lo + s.bin * b.w AS lower, b.lo + (s.bin + 1) * b.w AS upper,
       CAST(coalesce(c.cnt, 0) AS BIGINT) AS count
FROM (SELECT range AS bin FROM range(80)) s CROSS JOIN b LEFT JOIN c ON c.bin = s.bin"""


def sales_box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot statistics of positive cleaned daily sales."""
    raw = latest_per_key(table(spark, base_dir, "daily_sales"))
    return profile.box_stats(raw.where(F.col("sales") > 0).select("sales"), "sales")


SALES_BOX_STATS_SQL = "WITH " + CLEAN_SALES_CTE + """,
v AS (SELECT sales AS v FROM clean_sales WHERE sales > 0),
q AS (SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3 FROM v),
w AS (SELECT min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS wl,
             max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS wh FROM v, q)
SELECT q1, median, q3, q3 - q1 AS iqr, wl AS whisker_low, wh AS whisker_high,
       (SELECT count(*) FROM v WHERE v < wl OR v > wh) AS outliers
FROM q, w"""


def _family_totals(spark, base_dir, where=None):
    clean = cleaned_sales(spark, base_dir)
    if where is not None:
        clean = clean.where(where)
    return profile.group_totals(clean, "family", {"sales": "total_sales", "onpromotion": "total_promotions"})


def family_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total sales and promotions per family; rank 1 is the smallest seller.

    The ranking window runs over one row per family, a vocabulary-sized table.
    """
    t = _family_totals(spark, base_dir)
    return t.withColumn("rank", F.row_number().over(Window.orderBy("total_sales", "family")))


FAMILY_TOTALS_SQL = "WITH " + CLEAN_SALES_CTE + """,
t AS (SELECT family, coalesce(sum(sales), 0.0) AS total_sales,
             CAST(coalesce(sum(onpromotion), 0) AS BIGINT) AS total_promotions FROM clean_sales GROUP BY family)
SELECT family, total_sales, total_promotions,
       CAST(row_number() OVER (ORDER BY total_sales, family) AS INTEGER) AS rank FROM t"""


def top_bottom_families(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The n families with the lowest and the n with the highest total sales."""
    t = _family_totals(spark, base_dir).select("family", "total_sales")
    bottom = profile.top_k(t, "total_sales", n, True, "family").withColumn("side", F.lit("bottom"))
    top = profile.top_k(t, "total_sales", n, False, "family").withColumn("side", F.lit("top"))
    return bottom.unionByName(top).select("side", F.col("position").cast("int"), "family", "total_sales")


TOP_BOTTOM_FAMILIES_SQL = "WITH " + CLEAN_SALES_CTE + """,
t AS (SELECT family, coalesce(sum(sales), 0.0) AS total_sales FROM clean_sales GROUP BY family),
r AS (SELECT 'bottom' AS side, row_number() OVER (ORDER BY total_sales ASC, family) AS position, family, total_sales FROM t
      UNION ALL
      SELECT 'top', row_number() OVER (ORDER BY total_sales DESC, family), family, total_sales FROM t)
SELECT side, CAST(position AS INTEGER) AS position, family, total_sales FROM r WHERE position <= 10"""


def top_family_coverage(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Share of training sales held by the k best-selling families."""
    t = _family_totals(spark, base_dir, F.col("date") < cutoff_lit()).select("family", "total_sales")
    top_sales = t.orderBy(F.col("total_sales").desc(), "family").limit(k).agg(F.sum("total_sales")).scalar()
    return t.agg(F.count(F.lit(1)).alias("families"),
                 F.coalesce(top_sales, F.lit(0.0)).alias("top_sales"),
                 F.coalesce(F.sum("total_sales"), F.lit(0.0)).alias("total_sales")) \
        .withColumn("coverage", F.try_divide(F.col("top_sales"), F.when(F.col("total_sales") != 0, F.col("total_sales"))))


TOP_FAMILY_COVERAGE_SQL = "WITH " + CLEAN_SALES_CTE + """,
t AS (SELECT family, coalesce(sum(sales), 0.0) AS total_sales FROM clean_sales
      WHERE date < DATE '""" + C + """' GROUP BY family),
r AS (SELECT *, row_number() OVER (ORDER BY total_sales DESC, family) AS rn FROM t)
SELECT count(*) AS families, coalesce(sum(total_sales) FILTER (WHERE rn <= 10), 0.0) AS top_sales,
       coalesce(sum(total_sales), 0.0) AS total_sales,
       CASE WHEN sum(total_sales) <> 0 THEN sum(total_sales) FILTER (WHERE rn <= 10) / sum(total_sales) END AS coverage
FROM r"""


STORE_TYPES = ["A", "B", "C", "D", "E"]


def family_store_type_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each family, the share of its sales made in each store type."""
    clean = cleaned_sales(spark, base_dir)
    shops = table(spark, base_dir, "shops").select("store_nbr", "type")
    joined = clean.join(shops, "store_nbr", "inner")
    return profile.share_pivot(joined, "family", "type", "sales", STORE_TYPES)


FAMILY_STORE_TYPE_SHARES_SQL = "WITH " + CLEAN_SALES_CTE + """,
j AS (SELECT c.family, s.type, c.sales FROM clean_sales c JOIN shops s USING (store_nbr)),
p AS (SELECT family, """ + ", ".join(
    f"coalesce(sum(sales) FILTER (WHERE type = '{t}'), 0.0) AS s_{t}" for t in STORE_TYPES) + """ FROM j GROUP BY family)
SELECT family, """ + ", ".join(
    f"CASE WHEN ({' + '.join('s_' + u for u in STORE_TYPES)}) <> 0 THEN s_{t} / ({' + '.join('s_' + u for u in STORE_TYPES)}) END AS share_{t}"
    for t in STORE_TYPES) + " FROM p"


def holiday_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequencies of holiday type, locale and the transferred flag."""
    return profile.value_counts(table(spark, base_dir, "holiday_calendar"), ["type", "locale", "transferred"])


HOLIDAY_VALUE_COUNTS_SQL = """
SELECT 'type' AS attribute, type AS value, count(*) AS count FROM holiday_calendar GROUP BY type
UNION ALL SELECT 'locale', locale, count(*) FROM holiday_calendar GROUP BY locale
UNION ALL SELECT 'transferred', CASE WHEN transferred THEN 'true' WHEN NOT transferred THEN 'false' END, count(*)
          FROM holiday_calendar GROUP BY transferred"""


def weekly_drivers(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Weekly totals of sales and promotions, of transactions, and the weekly oil mean."""
    clean = cleaned_sales(spark, base_dir)
    sales = clean.groupBy(week_label("date").alias("date")).agg(
        F.sum("sales").alias("sales"), F.sum("onpromotion").alias("promotions"))
    traffic = remove_duplicates(table(spark, base_dir, "store_traffic")) \
        .groupBy(week_label("date").alias("date")).agg(F.sum("transactions").alias("transactions"))
    return sales, traffic, weekly_oil_of(spark, base_dir)


def weekly_driver_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson r of weekly total sales with oil price, transactions and promotions on shared weeks."""
    sales, traffic, oil = weekly_drivers(spark, base_dir)
    oil_r = profile.aligned_correlation(sales, oil, "date", "sales", "oil_price").select(
        F.lit("oil").alias("driver"), "weeks", "r")
    tr_r = profile.aligned_correlation(sales, traffic, "date", "sales", "transactions").select(
        F.lit("transactions").alias("driver"), "weeks", "r")
    pr = sales.where(F.col("promotions").isNotNull()).agg(
        F.lit("promotions").alias("driver"), F.count(F.lit(1)).alias("weeks"),
        safe_corr("sales", "promotions").alias("r"))
    return oil_r.unionByName(tr_r).unionByName(pr)


_CORR = "CASE WHEN count(*) >= 2 AND stddev_samp({a}) > 0 AND stddev_samp({b}) > 0 " \
        "THEN covar_samp({a}, {b}) / (stddev_samp({a}) * stddev_samp({b})) END"

WEEKLY_DRIVERS_CTE = CLEAN_SALES_CTE + ",\n" + OIL_FILLED_CTE + """,
ws AS (SELECT """ + WEEK_OF.format(d="date") + """ AS date, sum(sales) AS sales, sum(onpromotion) AS promotions
       FROM clean_sales GROUP BY 1),
wt AS (SELECT """ + WEEK_OF.format(d="date") + """ AS date, sum(transactions) AS transactions
       FROM (SELECT DISTINCT * FROM store_traffic) t GROUP BY 1)"""

WEEKLY_DRIVER_CORRELATIONS_SQL = "WITH " + WEEKLY_DRIVERS_CTE + """
SELECT 'oil' AS driver, count(*) AS weeks, """ + _CORR.format(a="ws.sales", b="o.oil_price") + """ AS r
FROM ws JOIN oil_weekly o USING (date)
UNION ALL
SELECT 'transactions', count(*), """ + _CORR.format(a="ws.sales", b="wt.transactions") + """
FROM ws JOIN wt USING (date)
UNION ALL
SELECT 'promotions', count(*), """ + _CORR.format(a="sales", b="promotions") + """
FROM ws WHERE promotions IS NOT NULL"""


def _one_row(spark, **cols):
    return spark.range(1).select(*[c.alias(k) for k, c in cols.items()])


def duplicate_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per raw table: rows, distinct rows, rows whole-row deduplication removes; repeated sales keys."""
    frames = []
    for name in RAW_TABLES:
        df = table(spark, base_dir, name)
        rows = df.select(F.count(F.lit(1))).scalar()
        distinct = df.dropDuplicates().select(F.count(F.lit(1))).scalar()
        if name == "daily_sales":
            rep = df.dropDuplicates().groupBy(*SALES_KEY).count().where("count > 1") \
                .select(F.count(F.lit(1))).scalar()
        else:
            rep = F.lit(None).cast("bigint")
        frames.append(_one_row(spark, table_name=F.lit(name), rows=rows, distinct_rows=distinct,
                               removed=rows - distinct, repeated_keys=rep))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


DUPLICATE_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{n}' AS table_name, (SELECT count(*) FROM {n}) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {n})) AS distinct_rows,
       (SELECT count(*) FROM {n}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {n})) AS removed,
       """ + ("""(SELECT count(*) FROM (SELECT date, store_nbr, family FROM (SELECT DISTINCT * FROM daily_sales)
                 GROUP BY 1, 2, 3 HAVING count(*) > 1))""" if n == "daily_sales" else "CAST(NULL AS BIGINT)") +
    " AS repeated_keys" for n in RAW_TABLES)


def orphan_keys_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stores referenced by sales, traffic or requests with no row in the store table."""
    parts = []
    for name, col in (("daily_sales", "sales_rows"), ("store_traffic", "traffic_rows"),
                      ("forecast_requests", "request_rows")):
        c = table(spark, base_dir, name).groupBy("store_nbr").agg(F.count(F.lit(1)).alias("n"))
        parts.append(c.select("store_nbr", *[
            (F.col("n") if other == col else F.lit(0).cast("bigint")).alias(other)
            for other in ("sales_rows", "traffic_rows", "request_rows")]))
    allc = parts[0].unionByName(parts[1]).unionByName(parts[2]) \
        .groupBy("store_nbr").agg(*[F.sum(c).alias(c) for c in ("sales_rows", "traffic_rows", "request_rows")])
    shops = table(spark, base_dir, "shops").select("store_nbr")
    return allc.join(shops, "store_nbr", "left_anti")


ORPHAN_KEYS_REPORT_SQL = """
WITH s AS (SELECT store_nbr, count(*) AS n FROM daily_sales GROUP BY 1),
     t AS (SELECT store_nbr, count(*) AS n FROM store_traffic GROUP BY 1),
     r AS (SELECT store_nbr, count(*) AS n FROM forecast_requests GROUP BY 1),
     k AS (SELECT store_nbr FROM s UNION SELECT store_nbr FROM t UNION SELECT store_nbr FROM r)
SELECT k.store_nbr, coalesce(s.n, 0) AS sales_rows, coalesce(t.n, 0) AS traffic_rows, coalesce(r.n, 0) AS request_rows
FROM k LEFT JOIN s USING (store_nbr) LEFT JOIN t USING (store_nbr) LEFT JOIN r USING (store_nbr)
WHERE k.store_nbr NOT IN (SELECT store_nbr FROM shops WHERE store_nbr IS NOT NULL)"""

DATE_COLUMNS = {"daily_sales": "date", "forecast_requests": "date", "shops": None,
                "oil_prices": "date", "holiday_calendar": "date", "store_traffic": "date"}


def dataset_passport(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per raw table: rows, columns, date range and its most-null column with the null share."""
    out = None
    for name in RAW_TABLES:
        p = profile.passport(table(spark, base_dir, name), name, DATE_COLUMNS[name])
        out = p if out is None else out.unionByName(p)
    return out


def _passport_sql(name: str, cols: list[str], date_col: str | None) -> str:
    nulls = ", ".join(f"count(*) FILTER (WHERE \"{c}\" IS NULL) AS n{i}" for i, c in enumerate(cols))
    arg = "[" + ", ".join(f"{{'n': n{i}, 'neg': {-i}, 'name': '{c}'}}" for i, c in enumerate(cols)) + "]"
    dates = f"min({date_col}) AS first_date, max({date_col}) AS last_date" if date_col else \
        "CAST(NULL AS DATE) AS first_date, CAST(NULL AS DATE) AS last_date"
    return f"""SELECT '{name}' AS table_name, rows, {len(cols)} AS columns, first_date, last_date,
  list_max({arg}).name AS most_null_column,
  round(100.0 * list_max({arg}).n / rows, 2) AS null_pct
FROM (SELECT count(*) AS rows, {nulls}, {dates} FROM {name})"""


def _schema_cols(name):
    from panelcast.sources.tables import SCHEMAS
    return [f.name for f in SCHEMAS[name].fields]


DATASET_PASSPORT_SQL = "\nUNION ALL\n".join(_passport_sql(n, _schema_cols(n), DATE_COLUMNS[n]) for n in RAW_TABLES)


def missing_value_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null counts and percentages of every column of every raw table that has nulls."""
    out = None
    for name in RAW_TABLES:
        n = profile.null_counts(table(spark, base_dir, name)).where(F.col("null_count") > 0).select(
            F.lit(name).alias("table_name"), "column_name", "null_count",
            F.round(F.lit(100.0) * F.col("null_count") / F.col("rows"), 2).alias("null_pct"))
        out = n if out is None else out.unionByName(n)
    return out


MISSING_VALUE_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM (SELECT '{n}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) AS null_count, "
    f"round(100.0 * count(*) FILTER (WHERE \"{c}\" IS NULL) / count(*), 2) AS null_pct FROM {n}) WHERE null_count > 0"
    for n in RAW_TABLES for c in _schema_cols(n))


def eda_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row overview: size, span, coverage, zeros, oil gaps, two weekly correlations, holidays."""
    latest = latest_per_key(table(spark, base_dir, "daily_sales"))
    sales, traffic, oil = weekly_drivers(spark, base_dir)
    oil_prices = table(spark, base_dir, "oil_prices")
    hol = table(spark, base_dir, "holiday_calendar")
    base = latest.agg(
        F.count(F.lit(1)).alias("rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count_distinct("store_nbr").alias("stores"), F.count_distinct("family").alias("families"),
        F.try_divide(F.lit(100.0) * F.count_if(F.col("sales") == 0), F.count("sales")).alias("zero_pct"))
    corr_oil = profile.aligned_correlation(sales, oil, "date", "sales", "oil_price").select("r").scalar()
    corr_tr = profile.aligned_correlation(sales, traffic, "date", "sales", "transactions").select("r").scalar()
    return base.select(
        "rows", "first_date", "last_date", "stores", "families", "zero_pct",
        oil_prices.select(F.count_if(F.col("dcoilwtico").isNull())).scalar().alias("null_oil_days"),
        corr_oil.alias("corr_oil"), corr_tr.alias("corr_transactions"),
        hol.select(F.count(F.lit(1))).scalar().alias("holidays"),
        hol.select(F.count_if(F.col("transferred"))).scalar().alias("transferred"))


EDA_SUMMARY_SQL = "WITH " + WEEKLY_DRIVERS_CTE + """
SELECT (SELECT count(*) FROM clean_sales) AS rows,
       (SELECT min(date) FROM clean_sales) AS first_date, (SELECT max(date) FROM clean_sales) AS last_date,
       (SELECT count(DISTINCT store_nbr) FROM clean_sales) AS stores,
       (SELECT count(DISTINCT family) FROM clean_sales) AS families,
       (SELECT 100.0 * count(*) FILTER (WHERE sales = 0) / count(sales) FROM latest_sales) AS zero_pct,
       (SELECT count(*) FILTER (WHERE dcoilwtico IS NULL) FROM oil_prices) AS null_oil_days,
       (SELECT """ + _CORR.format(a="ws.sales", b="o.oil_price") + """ FROM ws JOIN oil_weekly o USING (date)) AS corr_oil,
       (SELECT """ + _CORR.format(a="ws.sales", b="wt.transactions") + """ FROM ws JOIN wt USING (date)) AS corr_transactions,
       (SELECT count(*) FROM holiday_calendar) AS holidays,
       (SELECT count(*) FILTER (WHERE transferred) FROM holiday_calendar) AS transferred"""


def late_arrival_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts by days between the sales date and the arrival date, with restatement counts.

    Copies are pre-aggregated per (key, arrival time) before the per-key window, so a
    key with many copies costs one row in the window.
    """
    raw = table(spark, base_dir, "daily_sales")
    per_arrival = raw.groupBy(*SALES_KEY, "ingested_at").agg(F.count(F.lit(1)).alias("n"))
    first = F.min("ingested_at").over(Window.partitionBy(*SALES_KEY))
    flagged = per_arrival.select(
        F.datediff(F.to_date("ingested_at"), F.col("date")).alias("lag_days"), "n",
        (F.col("ingested_at") > first).alias("restated"))
    total = raw.select(F.count(F.lit(1))).scalar()
    return flagged.groupBy(F.col("lag_days").cast("int").alias("lag_days")).agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("restated"), F.col("n")).otherwise(0)).alias("restated")) \
        .select("lag_days", "rows", (F.col("rows") / total).alias("share"), "restated")


LATE_ARRIVAL_PROFILE_SQL = """
WITH r AS (SELECT *, CAST(CAST(timezone('UTC', ingested_at) AS DATE) - date AS INTEGER) AS lag_days,
                  ingested_at > min(ingested_at) OVER (PARTITION BY date, store_nbr, family) AS restated
           FROM daily_sales)
SELECT lag_days, count(*) AS rows, count(*) / (SELECT count(*) FROM daily_sales) AS share,
       count(*) FILTER (WHERE restated) AS restated
FROM r GROUP BY lag_days"""


def approx_family_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p95 and p99 of daily sales per family with a mergeable sketch."""
    clean = cleaned_sales(spark, base_dir).where(F.col("sales").isNotNull())
    q = F.percentile_approx("sales", [0.5, 0.95, 0.99], accuracy)
    return clean.groupBy("family").agg(F.count("sales").alias("n"), q.alias("_q")).select(
        "family", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"))


def iqr_anomaly_weeks(spark: SparkSession, base_dir: str, k: float = 4.0) -> DataFrame:
    """Weeks of each series far outside its interquartile range, reported, not removed."""
    wp = weekly_panel_of(spark, base_dir)
    return profile.iqr_anomalies(wp, ["store_nbr", "family"], "sales_weekly", k).select(
        "store_nbr", "family", "date", "sales_weekly", "q1", "q3")


IQR_ANOMALY_WEEKS_SQL = "WITH " + WEEKLY_PANEL_CTE + """,
q AS (SELECT *, quantile_cont(sales_weekly, 0.25) OVER (PARTITION BY store_nbr, family) AS q1,
             quantile_cont(sales_weekly, 0.75) OVER (PARTITION BY store_nbr, family) AS q3 FROM weekly_panel)
SELECT store_nbr, family, date, sales_weekly, q1, q3 FROM q
WHERE sales_weekly < q1 - 4 * (q3 - q1) OR sales_weekly > q3 + 4 * (q3 - q1)"""


def split_key_differences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Families and series present on only one side of the train/test split."""
    known = table(spark, base_dir, "daily_sales").select(
        "store_nbr", "family", (F.col("date") < cutoff_lit()).alias("train"), (F.col("date") >= cutoff_lit()).alias("test"))
    asked = table(spark, base_dir, "forecast_requests").select("store_nbr", "family", F.lit(False).alias("train"), F.lit(True).alias("test"))
    sides = [F.coalesce(F.bool_or(c), F.lit(False)).alias(c) for c in ("train", "test")]
    series = known.unionByName(asked).groupBy("store_nbr", "family").agg(*sides)
    families = series.groupBy("family").agg(*sides).withColumn("store_nbr", F.lit(None).cast("bigint"))
    both = families.withColumn("level", F.lit("family")).unionByName(series.withColumn("level", F.lit("series")))
    return both.where("train <> test").select(
        "level", "store_nbr", "family", F.when(F.col("train"), "train_only").otherwise("test_only").alias("side"))


SPLIT_KEY_DIFFERENCES_SQL = """
WITH tr AS (SELECT DISTINCT store_nbr, family FROM daily_sales WHERE date < DATE '""" + C + """'),
     te AS (SELECT DISTINCT store_nbr, family FROM daily_sales WHERE date >= DATE '""" + C + """'
            UNION SELECT store_nbr, family FROM forecast_requests)
SELECT 'family' AS level, CAST(NULL AS BIGINT) AS store_nbr, family, 'train_only' AS side
  FROM (SELECT family FROM tr EXCEPT SELECT family FROM te)
UNION ALL SELECT 'family', NULL, family, 'test_only' FROM (SELECT family FROM te EXCEPT SELECT family FROM tr)
UNION ALL SELECT 'series', store_nbr, family, 'train_only' FROM (SELECT * FROM tr EXCEPT SELECT * FROM te)
UNION ALL SELECT 'series', store_nbr, family, 'test_only' FROM (SELECT * FROM te EXCEPT SELECT * FROM tr)"""
