"""Profiling aggregates: descriptive statistics, sparsity, histograms, box plots,
group totals and shares, value counts, correlations and table passports.

Quantiles over whole tables or large groups are exact and distributed
(``exact_quantiles``): no task ever holds all of a group's values, so one hot
group is no bottleneck. ``percentile_approx`` remains for fast sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.columns import safe_corr
from panelcast.sources.staging import shared_dir


def exact_quantiles(df: DataFrame, value: str, probs: dict[str, float], keys=()) -> DataFrame:
    """Exact quantiles of the non-null ``value`` per ``keys``, interpolated as ``percentile`` does.

    Spark's ``percentile`` merges one count per distinct value into a single task per
    group, which a whole table or a hot group outgrows. Here values are counted per
    (keys, value) first, so repeats collapse before the shuffle; the counts are
    range-partitioned by (keys, value) and checkpointed, and a prefix sum over the
    counts (partition offsets, then a running sum inside each partition) gives every
    distinct value its span [start, end) of 0-based ranks. Each quantile at
    position p·(n − 1) then reads the values whose spans hold its floor and ceiling.
    Returns one row per group with a column per entry of ``probs``.
    """
    shared_dir(df.sparkSession)  # registers a checkpoint folder where the session has none
    keys = list(keys)
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).cast("double").alias("_v")) \
        .agg(F.count(F.lit(1)).alias("_c"))
    ranged = counts.repartitionByRange(*keys, "_v").withColumn("_pid", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy("_pid", *keys).agg(F.sum("_c").alias("_s")).select(
        "_pid", *keys, F.coalesce(F.sum("_s").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_s").over(Window.partitionBy(*keys)).alias("_n"))
    running = Window.partitionBy("_pid", *keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    spans = ranged.select("*", F.sum("_c").over(running).alias("_run")).join(parts, ["_pid", *keys])
    spans = spans.withColumn("_end", F.col("_before") + F.col("_run")).withColumn("_start", F.col("_end") - F.col("_c"))
    pos = lambda p: F.lit(float(p)) * (F.col("_n") - 1)
    at = lambda r: F.max(F.when((F.col("_start") <= r) & (r < F.col("_end")), F.col("_v")))
    aggs = [F.max("_n").alias("_n")]
    for name, p in probs.items():
        aggs += [at(F.floor(pos(p))).alias(f"_{name}_lo"), at(F.ceil(pos(p))).alias(f"_{name}_hi")]
    out = spans.groupBy(*keys).agg(*aggs)
    cols = []
    for name, p in probs.items():
        x, lo, hi = pos(p), F.floor(pos(p)).cast("double"), F.ceil(pos(p)).cast("double")
        vlo, vhi = F.col(f"_{name}_lo"), F.col(f"_{name}_hi")
        cols.append(F.when(lo == hi, vlo).otherwise((hi - x) * vlo + (x - lo) * vhi).alias(name))
    return out.select(*keys, *cols)


def describe(df: DataFrame, col: str, name: str, digits: int = 2) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles, max of non-null values, rounded."""
    v = F.col(col)
    r = lambda c: F.round(c, digits)
    q = exact_quantiles(df, col, {"q25": 0.25, "median": 0.5, "q75": 0.75})
    return df.agg(
        F.lit(name).alias("name"),
        F.count(v).alias("count"),
        r(F.avg(v)).alias("mean"),
        r(F.stddev_samp(v)).alias("std"),
        r(F.min(v)).alias("min"),
        r(q.select("q25").scalar()).alias("q25"),
        r(q.select("median").scalar()).alias("median"),
        r(q.select("q75").scalar()).alias("q75"),
        r(F.max(v)).alias("max"),
    )


def sparsity_profile(df: DataFrame, col: str, small: float = 5.0, unreliable_pct: float = 20.0) -> DataFrame:
    """Mean, median, p95, p99, % zeros, % below ``small``; flags MAPE as unreliable."""
    v = F.col(col)
    q = exact_quantiles(df, col, {"median": 0.5, "p95": 0.95, "p99": 0.99})
    out = df.agg(
        F.avg(v).alias("mean"),
        q.select("median").scalar().alias("median"),
        q.select("p95").scalar().alias("p95"),
        q.select("p99").scalar().alias("p99"),
        (F.lit(100.0) * F.avg((v == 0).cast("double"))).alias("zero_pct"),
        (F.lit(100.0) * F.avg((v < small).cast("double"))).alias("below5_pct"),
    )
    return out.withColumn("mape_unreliable", F.col("below5_pct") > unreliable_pct)


def histogram(df: DataFrame, col: str, bins: int) -> DataFrame:
    """Equal-width bins between the min and max of ``col``; last bin closed; empty bins kept."""
    lo = df.select(F.min(col)).scalar()
    hi = df.select(F.max(col)).scalar()
    width = (hi - lo) / F.lit(float(bins))
    b = F.when(width > 0, F.least(F.floor((F.col(col) - lo) / width), F.lit(bins - 1))).otherwise(F.lit(0))
    counts = df.where(F.col(col).isNotNull()).groupBy(b.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    spine = df.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    out = spine.join(counts, "bin", "left")
    return out.select("bin", (lo + F.col("bin") * width).alias("lower"),
                      (lo + (F.col("bin") + 1) * width).alias("upper"),
                      F.coalesce("count", F.lit(0).cast("bigint")).alias("count"))


def box_stats(df: DataFrame, col: str, whisker: float = 1.5) -> DataFrame:
    """Quartiles, whiskers at the last values within ``whisker``·IQR, and the outlier count."""
    q = exact_quantiles(df, col, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    q1 = q.select("q1").scalar()
    q3 = q.select("q3").scalar()
    iqr = q3 - q1
    v = F.col(col)
    lo_fence = q1 - F.lit(whisker) * iqr
    hi_fence = q3 + F.lit(whisker) * iqr
    w = df.agg(F.min(F.when(v >= lo_fence, v)).alias("whisker_low"),
               F.max(F.when(v <= hi_fence, v)).alias("whisker_high"))
    wl = w.select("whisker_low").scalar()
    wh = w.select("whisker_high").scalar()
    outl = df.agg(F.count_if((v < wl) | (v > wh))).scalar()
    return q.select("q1", "median", "q3", (F.col("q3") - F.col("q1")).alias("iqr"),
                    wl.alias("whisker_low"), wh.alias("whisker_high"), outl.alias("outliers"))


def group_totals(df: DataFrame, group: str, values: dict[str, str]) -> DataFrame:
    aggs = []
    for src, dst in values.items():
        zero = F.lit(0.0) if dict(df.dtypes)[src] in ("double", "float") else F.lit(0).cast("bigint")
        aggs.append(F.coalesce(F.sum(src), zero).alias(dst))
    return df.groupBy(group).agg(*aggs)


def share_pivot(df: DataFrame, row: str, col: str, value: str, categories: list[str],
                prefix: str = "share_") -> DataFrame:
    """Per ``row``: each category's share of the row's total over the listed categories."""
    piv = df.groupBy(row).pivot(col, categories).agg(F.sum(value))
    total = sum((F.coalesce(F.col(f"`{c}`"), F.lit(0.0)) for c in categories), F.lit(0.0))
    return piv.select(row, *[
        F.when(total != 0, F.coalesce(F.col(f"`{c}`"), F.lit(0.0)) / total).alias(f"{prefix}{c}")
        for c in categories])


def value_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """Frequencies of each value of each listed column: ``attribute, value, count``."""
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("attribute"), F.col(c).cast("string").alias("value")) for c in cols])).alias("_v"))
    return stacked.groupBy("_v.attribute", "_v.value").agg(F.count(F.lit(1)).alias("count"))


def aligned_correlation(a: DataFrame, b: DataFrame, on: str, x: str, y: str) -> DataFrame:
    """Pearson r of two series on their shared keys, with the number of shared keys."""
    j = a.select(on, x).join(b.select(on, y), on, "inner")
    return j.agg(F.count(F.lit(1)).alias("weeks"), safe_corr(x, y).alias("r"))


def null_counts(df: DataFrame) -> DataFrame:
    """One row per column: ``column_name, position, null_count`` plus ``rows``, in one pass."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    return agg.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("position"), F.col(f"_n{i}").alias("null_count"))
        for i, c in enumerate(cols)])).alias("_c")).select(
        F.col("_rows").alias("rows"), "_c.column_name", "_c.position", "_c.null_count")


def passport(df: DataFrame, name: str, date_col: str | None) -> DataFrame:
    """rows, columns, date range and the column with the most nulls (earliest on ties)."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}") for i, c in enumerate(cols)]
    if date_col:
        aggs += [F.min(date_col).alias("first_date"), F.max(date_col).alias("last_date")]
    else:
        aggs += [F.lit(None).cast("date").alias("first_date"), F.lit(None).cast("date").alias("last_date")]
    a = df.agg(*aggs)
    worst = F.array_max(F.array(*[
        F.struct(F.col(f"_n{i}").alias("n"), F.lit(-i).alias("neg_pos"), F.lit(c).alias("name"))
        for i, c in enumerate(cols)]))
    return a.select(F.lit(name).alias("table_name"), "rows", F.lit(len(cols)).alias("columns"),
                    "first_date", "last_date", worst["name"].alias("most_null_column"),
                    F.round(F.try_divide(F.lit(100.0) * worst["n"], F.col("rows")), 2).alias("null_pct"))


def iqr_anomalies(df: DataFrame, keys, value: str, k: float = 4.0) -> DataFrame:
    """Rows strictly outside [q1 − k·IQR, q3 + k·IQR] of their series, with q1 and q3."""
    w = Window.partitionBy(*keys)
    out = df.select("*", F.percentile(F.col(value), F.lit(0.25)).over(w).alias("q1"),
                    F.percentile(F.col(value), F.lit(0.75)).over(w).alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    return out.where((F.col(value) < F.col("q1") - F.lit(k) * iqr) | (F.col(value) > F.col("q3") + F.lit(k) * iqr))


def top_k(df: DataFrame, by: str, k: int, ascending: bool, tie: str) -> DataFrame:
    """The k most extreme rows by ``by`` (ties by ``tie`` ascending), numbered 1…k.

    ``orderBy().limit()`` runs as a distributed top-k, so only k rows meet in one task.
    """
    order = [F.col(by).asc() if ascending else F.col(by).desc(), F.col(tie).asc()]
    top = df.orderBy(*order).limit(k)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)))
