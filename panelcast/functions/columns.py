"""Null-safe scalar helpers.

``greatest`` and ``least`` skip nulls, which would turn a missing value into the
bound; these helpers clip with ``when`` so nulls stay null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clip_lower(c, bound: float = 0.0) -> Column:
    c = _col(c)
    return F.when(c < F.lit(bound), F.lit(bound)).otherwise(c)


def clip_upper(c, bound) -> Column:
    c = _col(c)
    b = bound if isinstance(bound, Column) else F.lit(bound)
    return F.when(c > b, b).otherwise(c)


def log1p_clipped(c) -> Column:
    """ln(1 + max(x, 0)); nulls stay null."""
    return F.log1p(clip_lower(c, 0.0))


def safe_corr(x, y) -> Column:
    """Pearson correlation as an aggregate; null with fewer than two rows or a constant side.

    ``corr`` raises under ANSI mode on a constant column, so the ratio is formed with
    ``try_divide``.
    """
    x, y = _col(x), _col(y)
    num = F.covar_samp(x, y)
    den = F.stddev_samp(x) * F.stddev_samp(y)
    return F.try_divide(num, F.when(den > 0, den))
