"""Week labels and calendar encodings as native Spark columns.

A retail week runs Tuesday to Monday and carries the date of its closing Monday,
so a Monday is its own label. Holidays, by contrast, map to the Monday on or
before them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_label(c) -> Column:
    """The Monday on or after a date: the label of the Tuesday-to-Monday week holding it."""
    return F.next_day(F.date_sub(_col(c), 1), "Mon")


def week_start(c) -> Column:
    """The Monday on or before a date."""
    return F.date_sub(F.next_day(_col(c), "Mon"), 7)


def cyclic_sin(c, period: float) -> Column:
    return F.sin(F.lit(2.0 * math.pi) * _col(c) / F.lit(float(period)))


def cyclic_cos(c, period: float) -> Column:
    return F.cos(F.lit(2.0 * math.pi) * _col(c) / F.lit(float(period)))


def iso_week(c) -> Column:
    return F.weekofyear(_col(c))


def day_of_week_monday0(c) -> Column:
    """Day of week with Monday = 0 … Sunday = 6."""
    return F.weekday(_col(c))
