"""Joins that enrich the panel with stores, oil, holidays and traffic.

Dimension tables (stores, weekly oil, holiday weeks, family statistics) are small by
construction — one row per store, per week of the span, per family — but no
broadcast is forced: adaptive execution measures each side at run time and turns
the join into a broadcast only when the measured side is under
``spark.sql.adaptive.autoBroadcastJoinThreshold``, falling back to a shuffle join
otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.config import STORE_TYPES
from panelcast.functions.calendar import week_label, week_start
from panelcast.operators.clean import remove_duplicates
from panelcast.operators.profile import exact_quantiles

# Calendar types that count as days off when not transferred; Transfer rows always count.
DAY_OFF_TYPES: tuple[str, ...] = ("Holiday", "Additional")
TRANSFER_TYPE = "Transfer"


def effective_holidays(holidays: DataFrame) -> DataFrame:
    """Untransferred Holiday/Additional rows plus every Transfer row."""
    t = F.col("type")
    return holidays.where((t.isin(*DAY_OFF_TYPES) & ~F.col("transferred")) | (t == TRANSFER_TYPE))


def store_holidays(shops: DataFrame, holidays: DataFrame) -> DataFrame:
    """One row per store and day off there, with a flag per locale and the number of holidays.

    Place names match without case and without white space at their ends. Each store asks
    for its country, state and city, so the match is a join on equal keys.
    """
    def name(c):
        return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))

    places = shops.select("store_nbr", F.explode(F.array(
        F.struct(F.lit("National").alias("locale"), F.lit("").alias("place")),
        F.struct(F.lit("Regional").alias("locale"), name("state").alias("place")),
        F.struct(F.lit("Local").alias("locale"), name("city").alias("place")))).alias("p")).select("store_nbr", "p.*")
    days = effective_holidays(holidays).withColumn(
        "place", F.when(F.col("locale") == "National", "").otherwise(name("locale_name")))
    return places.join(days, ["locale", "place"]).groupBy("store_nbr", "date").agg(
        *[F.max((F.col("locale") == locale).cast("int")).alias(f"is_{locale.lower()}")
          for locale in ("National", "Regional", "Local")], F.count_distinct("description").alias("holidays"))


def holiday_effect(sales: DataFrame, days_off: DataFrame) -> DataFrame:
    """What each family sells on days off, against the same weekday a week before and after.

    ``sales(store_nbr, family, date, sales)`` has one row per key; null sales are left out.
    ``days_off`` comes from ``store_holidays``. The expected sales are the mean of the neighbouring
    weeks' rows that are no days off themselves; days without any are left out. ``scope`` is the
    widest locale of the day. ``lift`` is null where nothing was expected.
    """
    key = ["store_nbr", "family", "date"]
    marked = sales.where("sales IS NOT NULL").select(*key, "sales").join(
        days_off.select("store_nbr", "date", F.when(F.col("is_national") == 1, "National").when(F.col("is_regional") == 1, "Regional")
                        .otherwise("Local").alias("scope")), ["store_nbr", "date"], "left")
    day = F.datediff("date", F.lit("1970-01-01").cast("date"))
    near = Window.partitionBy("store_nbr", "family", F.pmod(day, F.lit(7))).orderBy(day)
    plain = F.when(F.col("scope").isNull(), F.col("sales"))
    usual = F.avg(plain).over(near.rangeBetween(-7, 7))  # the day itself is a day off and does not count
    rows = marked.withColumn("expected", usual).where("scope IS NOT NULL AND expected IS NOT NULL")
    sums = rows.groupBy("family", "scope").agg(F.count(F.lit(1)).alias("days"), F.sum("sales").alias("sales"), F.sum("expected").alias("expected"))
    return sums.withColumn("lift", F.try_divide("sales", "expected") - 1)


def daily_national_flag(dates: DataFrame, holidays: DataFrame, time: str = "date") -> DataFrame:
    """1 on dates with an untransferred National row of any type, else 0."""
    nat = holidays.where((F.col("locale") == "National") & ~F.col("transferred")) \
        .select(F.col("date").alias(time)).distinct().withColumn("_h", F.lit(1))
    return dates.join(nat, time, "left").withColumn("is_holiday", F.coalesce("_h", F.lit(0))).drop("_h")


def holiday_weeks(holidays: DataFrame, align: str = "start") -> DataFrame:
    """Per week label: any, National and Regional effective-holiday flags.

    ``align="start"`` maps a holiday to the Monday on or before it; ``"containing"``
    to the label of the week holding it.
    """
    eff = effective_holidays(holidays)
    wk = week_start("date") if align == "start" else week_label("date")
    return eff.groupBy(wk.alias("date")).agg(
        F.lit(1).alias("is_holiday"),
        F.max((F.col("locale") == "National").cast("int")).alias("is_national"),
        F.max((F.col("locale") == "Regional").cast("int")).alias("is_regional"))


def add_holiday_features(panel: DataFrame, holidays: DataFrame, align: str = "start") -> DataFrame:
    hw = holiday_weeks(holidays, align)
    out = panel.join(hw, "date", "left")
    return out.select(*panel.columns, *[F.coalesce(c, F.lit(0)).alias(c)
                                        for c in ("is_holiday", "is_national", "is_regional")])


def add_oil_feature(panel: DataFrame, weekly_oil: DataFrame, oil_min=None, oil_max=None) -> DataFrame:
    """``oil_price`` by week and ``oil_price_norm`` = (x − lo) / (hi − lo), not clamped.

    Bounds default to the extremes over the joined rows; pass fitted training bounds
    to apply them to another split.
    """
    out = panel.join(weekly_oil.select("date", "oil_price"), "date", "left")
    lo = oil_min if oil_min is not None else out.select(F.min("oil_price")).scalar()
    hi = oil_max if oil_max is not None else out.select(F.max("oil_price")).scalar()
    lo = lo if hasattr(lo, "alias") else F.lit(lo)
    hi = hi if hasattr(hi, "alias") else F.lit(hi)
    return out.select(*panel.columns, "oil_price",
                      F.try_divide(F.col("oil_price") - lo, F.when(hi != lo, hi - lo)).alias("oil_price_norm"))


def weekly_transactions(traffic: DataFrame) -> DataFrame:
    """Transactions per store and week label, exact repeats counted once."""
    return remove_duplicates(traffic).groupBy("store_nbr", week_label("date").alias("date")) \
        .agg(F.sum("transactions").alias("transactions_weekly"))


def add_transactions_feature(panel: DataFrame, traffic: DataFrame) -> DataFrame:
    """``transactions_log`` = ln(1 + weekly transactions of the store); null when absent."""
    wt = weekly_transactions(traffic)
    out = panel.join(wt, ["store_nbr", "date"], "left")
    return out.select(*panel.columns, F.log1p("transactions_weekly").alias("transactions_log"))


def add_store_features(panel: DataFrame, shops: DataFrame, types=STORE_TYPES) -> DataFrame:
    """Numeric ``cluster`` and one ``store_type_X`` flag per listed type; absent stores get zeros."""
    s = shops.select("store_nbr", F.col("type").alias("_type"), F.col("cluster").alias("_cluster"))
    out = panel.join(s, "store_nbr", "left")
    return out.select(*panel.columns, F.col("_cluster").alias("cluster"),
                      *[F.coalesce((F.col("_type") == t).cast("int"), F.lit(0)).alias(f"store_type_{t}")
                        for t in types])


def add_group_median(panel: DataFrame, train: DataFrame, group: str = "family", value: str = "sales_weekly",
                     out: str = "family_log_median") -> DataFrame:
    """ln(1 + median of ``value`` per group in ``train``); groups unseen in training get null."""
    med = exact_quantiles(train, value, {"_median": 0.5}, [group]).select(group, F.log1p("_median").alias(out))
    return panel.join(med, group, "left")


def top_groups(train: DataFrame, group: str, value: str, k: int) -> DataFrame:
    """The k groups with the largest training totals (ties by name), as a k-row table."""
    totals = train.groupBy(group).agg(F.sum(value).alias("_t"))
    return totals.orderBy(F.col("_t").desc_nulls_last(), F.col(group).asc()).limit(k).select(group)


def filter_top_groups(df: DataFrame, train: DataFrame, group: str = "family", value: str = "sales_weekly",
                      k: int = 10) -> DataFrame:
    """Rows of the k groups with the most training sales (semi join on the k-row table)."""
    return df.join(top_groups(train, group, value, k), group, "left_semi")
