"""Data-quality checks that report ``(check, violations, passed)`` rows instead of stopping.

Each check is one aggregate pass over its table; ``raise_on_failure`` turns a report
into an exception for pipelines that must stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class CheckFailed(AssertionError):
    pass


def check_split(panel: DataFrame, cutoff: str, time: str = "date") -> DataFrame:
    """Both sides of a time split are non-empty and max(train) < cutoff <= min(test)."""
    c = F.lit(cutoff).cast("date")
    t = F.col(time)
    agg = panel.agg(
        F.count_if(t < c).alias("train_rows"),
        F.count_if(t >= c).alias("test_rows"),
        F.max(F.when(t < c, t)).alias("train_max_week"),
        F.min(F.when(t >= c, t)).alias("test_min_week"),
    )
    passed = ((F.col("train_rows") > 0) & (F.col("test_rows") > 0)
              & (F.col("train_max_week") < c) & (F.col("test_min_week") >= c))
    return agg.withColumn("passed", F.coalesce(passed, F.lit(False)))


def report_rows(df: DataFrame, checks: dict[str, "F.Column"], label: str = "check") -> DataFrame:
    """Evaluate named violation conditions in one pass: one row per check with its count."""
    counts = df.agg(*[F.count_if(cond).alias(name) for name, cond in checks.items()])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias(label), F.col(name).alias("violations")) for name in checks])).alias("_c"))
    return stacked.select(f"_c.{label}", "_c.violations", (F.col("_c.violations") == 0).alias("passed"))


def raise_on_failure(report: DataFrame) -> DataFrame:
    failed = report.where(~F.col("passed")).collect()
    if failed:
        raise CheckFailed(f"failed checks: {[r.asDict() for r in failed]}")
    return report
