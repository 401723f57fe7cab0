"""Cleaning of raw daily facts: exact repeats, superseded restatements and returns.

The latest row per business key is picked with one aggregate. Daily sales first move to the
task of their series, so the weekly sums, lags and trailing statistics that follow
need no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.columns import clip_lower

SALES_KEY: tuple[str, ...] = ("date", "store_nbr", "family")
SALES_ORDER: tuple[str, ...] = ("ingested_at", "id")


def remove_duplicates(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Drop whole-row duplicates (or duplicates on ``subset``); nulls compare equal."""
    return df.dropDuplicates(subset) if subset else df.dropDuplicates()


def latest_per_key(df: DataFrame, keys=SALES_KEY, order=SALES_ORDER) -> DataFrame:
    """One row per key: the row with the largest ``order`` tuple (later arrival, then larger id).

    Exact repeats are equal in every column, so they collapse to the same winner.
    Output columns keep the input order.
    """
    keys, order = list(keys), list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_latest")
    out = df.groupBy(*keys).agg(packed)
    return out.select(*[F.col(c) if c in keys else F.col(f"_latest.{c}").alias(c) for c in df.columns])


def clip_negative(df: DataFrame, col: str = "sales", bound: float = 0.0) -> DataFrame:
    """Set values below ``bound`` to it; nulls stay null."""
    return df.withColumn(col, clip_lower(col, bound))


def clean_daily_sales(daily: DataFrame) -> DataFrame:
    """Cleaned daily facts, series by series: latest row per (date, store, family), negative sales set to 0."""
    return clip_negative(latest_per_key(daily.repartition("store_nbr", "family")), "sales")


def cleaning_report(daily: DataFrame) -> DataFrame:
    """Counts of what cleaning removes or changes, as one row.

    dropped_repeats: rows that are copies of another row (same id);
    dropped_restatements: distinct rows superseded by a later row of the same key;
    clipped_negatives: kept rows whose negative sales were set to 0.
    """
    per_id = daily.groupBy(*SALES_KEY, "id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(F.struct("ingested_at", "sales")).alias("_r"))
    per_key = per_id.groupBy(*SALES_KEY).agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.max(F.struct(F.col("_r.ingested_at"), F.col("id"), F.col("_r.sales").alias("sales"))).alias("_w"))
    return per_key.agg(
        F.sum("rows").alias("input_rows"),
        (F.sum("rows") - F.sum("distinct_rows")).alias("dropped_repeats"),
        (F.sum("distinct_rows") - F.count(F.lit(1))).alias("dropped_restatements"),
        F.count_if(F.col("_w.sales") < 0).alias("clipped_negatives"),
        F.count(F.lit(1)).alias("output_rows"),
    )
