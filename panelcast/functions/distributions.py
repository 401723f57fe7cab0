"""Closed-form distribution tails as Spark columns (no scipy needed).

* ``normal_cdf``: Φ via the error function, using the Abramowitz–Stegun 7.1.26
  rational approximation (absolute error below 1.5e-7).
* ``chi2_sf``: upper tail of the chi-square distribution. Even degrees of freedom use
  the exact finite Poisson sum; odd ones add the erfc term of the half-integer case.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Abramowitz and Stegun 7.1.26 coefficients for erf.
_AS_P = 0.3275911
_AS_A = (0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def erfc_nonneg(x: Column) -> Column:
    """erfc(x) for x ≥ 0."""
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(_AS_P) * x)
    poly = F.lit(_AS_A[4])
    for a in reversed(_AS_A[:4]):
        poly = poly * t + F.lit(a)
    poly = poly * t
    return poly * F.exp(-x * x)


def normal_cdf(c) -> Column:
    """Φ(z) = 0.5·erfc(−z/√2)."""
    z = _col(c)
    x = F.abs(z) / F.lit(math.sqrt(2.0))
    tail = F.lit(0.5) * erfc_nonneg(x)
    return F.when(z >= 0, F.lit(1.0) - tail).otherwise(tail)


def chi2_sf(q, df: int) -> Column:
    """P(X > q) for X ~ chi-square with ``df`` degrees of freedom (``df`` a Python int)."""
    q = _col(q)
    h = q / F.lit(2.0)
    if df % 2 == 0:
        total = F.lit(0.0)
        term = F.lit(1.0)
        for j in range(df // 2):
            if j > 0:
                term = term * h / F.lit(float(j))
            total = total + term
        return F.exp(-h) * total
    # odd df: erfc(sqrt(q/2)) + exp(-q/2) * sum_{j=1}^{(df-1)/2} (q/2)^(j-1/2) / Γ(j+1/2)
    out = erfc_nonneg(F.sqrt(h))
    for j in range(1, (df - 1) // 2 + 1):
        out = out + F.exp(-h + F.lit(j - 0.5) * F.log(h) - F.lit(math.lgamma(j + 0.5)))
    return F.when(q <= 0, F.lit(1.0)).otherwise(out)
