"""Fixed-length windows of past features for sequence models.

A sample for row i of a series holds the feature vectors of rows i−L … i−1, oldest
first, and the label of row i. Windows come from ``collect_list`` over a
``rowsBetween(-L, -1)`` frame of the series window, so each row carries at most L
vectors and no series is gathered whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.config import KEYS


def feature_vector(cols: list[str]) -> Column:
    """Array of the listed features as doubles, nulls as 0."""
    return F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in cols])


def sequence_windows(df: DataFrame, feature_cols: list[str], label: str, seq_len: int = 8, keys=KEYS,
                     time: str = "date", partition_extra: tuple[str, ...] = ()) -> DataFrame:
    """One sample per row with ``seq_len`` earlier rows: ``keys…, date, x, y``."""
    w = Window.partitionBy(*keys, *partition_extra).orderBy(time).rowsBetween(-seq_len, -1)
    out = df.select("*", F.collect_list(feature_vector(feature_cols)).over(w).alias("x"), F.col(label).alias("y"))
    return out.where(F.size("x") == seq_len)


def mark_last_samples(samples: DataFrame, k: int = 4, keys=KEYS, time: str = "date", flag: str = "validation"):
    """Flag the last k samples of each series."""
    w = Window.partitionBy(*keys).orderBy(F.col(time).desc())
    return samples.withColumn(flag, F.row_number().over(w) <= k)
