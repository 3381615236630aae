"""Statistical distribution functions.

Spark SQL has no error function, incomplete beta or inverse normal.  These
run as Arrow-batched pandas UDFs and are only applied to small result tables
(one row per tested pair or per residual), never to ticket-level rows.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

_STD_NORMAL = NormalDist()


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the regularised incomplete beta (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = tiny if abs(d) < tiny else d
    d = 1.0 / d
    h = d
    for m in range(1, 400):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def betainc_regularized(a: float, b: float, x: float) -> float:
    """I_x(a, b), the regularised incomplete beta function."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln_front = (
        math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    )
    front = math.exp(ln_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def t_two_sided_p(r: float | None, n: float | None) -> float | None:
    """Two-sided p of a correlation r over n points, t = r sqrt((n-2)/(1-r^2))."""
    if r is None or n is None or (isinstance(r, float) and math.isnan(r)) or n < 3:
        return None
    if abs(r) >= 1.0:
        return 0.0
    dof = n - 2.0
    t2 = r * r * dof / (1.0 - r * r)
    # P(|T| > t) = I_{dof/(dof+t^2)}(dof/2, 1/2)
    return betainc_regularized(dof / 2.0, 0.5, dof / (dof + t2))


def normal_two_sided_p(z: float | None) -> float | None:
    if z is None or (isinstance(z, float) and math.isnan(z)):
        return None
    return math.erfc(abs(z) / math.sqrt(2.0))


@pandas_udf(DoubleType())
def _t_p_udf(r: pd.Series, n: pd.Series) -> pd.Series:
    out = [t_two_sided_p(None if pd.isna(a) else float(a), None if pd.isna(b) else float(b))
           for a, b in zip(r, n)]
    return pd.Series(out, dtype="float64")


@pandas_udf(DoubleType())
def _normal_p_udf(z: pd.Series) -> pd.Series:
    return pd.Series([normal_two_sided_p(None if pd.isna(v) else float(v)) for v in z],
                     dtype="float64")


@pandas_udf(DoubleType())
def _normal_ppf_udf(p: pd.Series) -> pd.Series:
    vals = p.to_numpy(dtype="float64", na_value=np.nan)
    out = np.full(vals.shape, np.nan)
    ok = (vals > 0) & (vals < 1)
    out[ok] = [_STD_NORMAL.inv_cdf(v) for v in vals[ok]]
    return pd.Series(out)


def correlation_p_value(r: Column, n: Column) -> Column:
    """Two-sided Student-t p-value of a correlation coefficient (n - 2 dof)."""
    return F.when(r.isNotNull() & (n >= 3), _t_p_udf(r, n.cast("double")))


def normal_p_value(z: Column) -> Column:
    """Two-sided standard-normal p-value."""
    return F.when(z.isNotNull(), _normal_p_udf(z))


def normal_quantile(p: Column) -> Column:
    """Standard normal quantile (inverse CDF) of p in (0, 1)."""
    return _normal_ppf_udf(p)
