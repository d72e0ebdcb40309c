"""Distribution tails as Spark column expressions.

Spark ships Apache Commons Math; ``reflect`` calls its special functions from
SQL, so p-values are computed inside the plan, next to the statistic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"
_GAMMA = "org.apache.commons.math3.special.Gamma"
_ERF = "org.apache.commons.math3.special.Erf"


def _d(c) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def regularized_beta(x, a, b) -> Column:
    """I_x(a, b)."""
    return F.reflect(F.lit(_BETA), F.lit("regularizedBeta"), _d(x), _d(a), _d(b)).cast("double")


def t_two_sided(t, df) -> Column:
    """Two-sided tail of Student's t: I(df / (df + t^2); df/2, 1/2)."""
    tt, v = _d(t), _d(df)
    return F.when(tt.isNotNull() & v.isNotNull() & (v > 0),
                  regularized_beta(v / (v + tt * tt), v / 2.0, F.lit(0.5)))


def f_upper(f, d1, d2) -> Column:
    """Upper tail of the F distribution: I(d2 / (d2 + d1 f); d2/2, d1/2)."""
    ff, a, b = _d(f), _d(d1), _d(d2)
    return F.when(ff.isNotNull() & (a > 0) & (b > 0), regularized_beta(b / (b + a * ff), b / 2.0, a / 2.0))


def chi2_upper(x, k) -> Column:
    """Upper tail of chi-square with ``k`` degrees: Q(k/2, x/2)."""
    xx, kk = _d(x), _d(k)
    q = F.reflect(F.lit(_GAMMA), F.lit("regularizedGammaQ"), kk / 2.0, xx / 2.0).cast("double")
    return F.when(xx.isNotNull() & (kk > 0), q)


def normal_two_sided(z) -> Column:
    """Two-sided standard normal tail: erfc(|z| / sqrt 2)."""
    zz = _d(z)
    return F.when(zz.isNotNull(), F.reflect(F.lit(_ERF), F.lit("erfc"), F.abs(zz) / F.sqrt(F.lit(2.0))).cast("double"))
