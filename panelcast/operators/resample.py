"""Resampling: daily facts to weekly panels, totals, calendars and gap filling.

Weekly panels are built so that one hash partitioning by series key serves the
weekly aggregate and every later per-series window: the cleaned daily rows are
repartitioned by the series keys once, and the weekly ``groupBy`` and the
``Window.partitionBy(keys)`` operators then need no further exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.config import KEYS
from panelcast.functions.calendar import week_label

def _week():
    return F.expr("INTERVAL 7 DAYS")


def _day():
    return F.expr("INTERVAL 1 DAY")


def weekly_aggregation(clean: DataFrame, keys=KEYS, time: str = "date",
                       values: dict[str, str] | None = None,
                       colocate: bool = True) -> DataFrame:
    """Sum daily values per series and week label (the Monday on or after the day).

    Null values are skipped; a week whose values are all null sums to 0. Only weeks
    with at least one row appear. With ``colocate`` the input is hash-partitioned by
    the series keys first, so later per-series windows reuse the partitioning.
    """
    values = values or {"sales": "sales_weekly", "onpromotion": "onpromotion_weekly"}
    df = clean.repartition(*keys) if colocate else clean
    aggs = []
    for src, dst in values.items():
        zero = F.lit(0.0) if dict(clean.dtypes)[src] in ("double", "float") else F.lit(0).cast("bigint")
        aggs.append(F.coalesce(F.sum(src), zero).alias(dst))
    return df.groupBy(*keys, week_label(time).alias(time)).agg(*aggs)


def week_spine(frame: DataFrame, time: str = "date") -> DataFrame:
    """Every week label from the first to the last label in ``frame`` (which holds labels)."""
    lo = frame.select(F.min(time)).scalar()
    hi = frame.select(F.max(time)).scalar()
    spark = frame.sparkSession
    return spark.range(1).select(F.explode(F.sequence(lo, hi, _week())).alias(time))


def dense_panel(weekly: DataFrame, keys=KEYS, time: str = "date",
                values: tuple[str, ...] = ("sales_weekly", "onpromotion_weekly")) -> DataFrame:
    """Every series on every week of the table's span; absent weeks get 0 and observed = false.

    The span bounds are scalar subqueries, so each series row expands its own
    calendar locally (no join with a global calendar).
    """
    lo = weekly.select(F.min(time)).scalar()
    hi = weekly.select(F.max(time)).scalar()
    series = weekly.select(*keys).distinct()
    grid = series.select(*keys, F.explode(F.sequence(lo, hi, _week())).alias(time))
    obs = weekly.select(*keys, time, *values, F.lit(True).alias("observed"))
    out = grid.join(obs, [*keys, time], "left")
    fills = []
    for v in values:
        zero = F.lit(0.0) if dict(weekly.dtypes)[v] in ("double", "float") else F.lit(0).cast("bigint")
        fills.append(F.coalesce(F.col(v), zero).alias(v))
    return out.select(*keys, time, *fills, F.coalesce("observed", F.lit(False)).alias("observed"))


def weekly_total(clean: DataFrame, value: str = "sales", time: str = "date",
                 out: str = "sales") -> DataFrame:
    """Weekly sum over all series on an unbroken run of week labels; empty weeks are 0."""
    totals = clean.groupBy(week_label(time).alias(time)).agg(F.sum(value).alias(out))
    spine = week_spine(totals, time)
    zero = F.lit(0.0) if dict(clean.dtypes)[value] in ("double", "float") else F.lit(0).cast("bigint")
    return spine.join(totals, time, "left").select(time, F.coalesce(F.col(out), zero).alias(out))


def fill_gaps(prices: DataFrame, value: str = "dcoilwtico", time: str = "date") -> DataFrame:
    """Daily series on a full calendar: daily mean, forward-filled, then back-filled at the start.

    Output: ``date, raw_price, price, filled``. The calendar has one row per day of
    the table's span, so its size is bounded by the span, not by the data volume; the
    fill window runs over that calendar.
    """
    daily = prices.groupBy(time).agg(F.avg(value).alias("raw_price"))
    lo = prices.select(F.min(time)).scalar()
    hi = prices.select(F.max(time)).scalar()
    cal = prices.sparkSession.range(1).select(F.explode(F.sequence(lo, hi, _day())).alias(time))
    joined = cal.join(daily, time, "left")
    w = Window.orderBy(time).rowsBetween(Window.unboundedPreceding, 0)
    first_valid = daily.where(F.col("raw_price").isNotNull()).select(F.min_by("raw_price", time)).scalar()
    return joined.select(
        time, "raw_price",
        F.coalesce(F.last("raw_price", ignorenulls=True).over(w), first_valid).alias("price"),
        F.col("raw_price").isNull().alias("filled"),
    )


def weekly_mean(filled: DataFrame, value: str = "price", time: str = "date", out: str = "oil_price") -> DataFrame:
    """Mean of a gap-filled daily value per week label, so filled days count."""
    return filled.groupBy(week_label(time).alias(time)).agg(F.avg(value).alias(out))


def regularize_weekly(weekly: DataFrame, keys=KEYS, time: str = "date", value: str = "sales_weekly") -> DataFrame:
    """Each series on every Monday of its own span; missing weeks forward-filled, ``filled`` marks them."""
    bounds = weekly.groupBy(*keys).agg(F.min(time).alias("_lo"), F.max(time).alias("_hi"))
    grid = bounds.select(*keys, F.explode(F.sequence("_lo", "_hi", _week())).alias(time))
    obs = weekly.select(*keys, time, value, F.lit(False).alias("filled"))
    out = grid.join(obs, [*keys, time], "left")
    w = Window.partitionBy(*keys).orderBy(time).rowsBetween(Window.unboundedPreceding, 0)
    return out.select(*keys, time, F.last(value, ignorenulls=True).over(w).alias(value),
                      F.coalesce("filled", F.lit(True)).alias("filled"))
