"""Normal, Student t and F distribution functions as Spark columns.

Spark SQL has no ``erf`` or incomplete beta function, but every Spark distribution
ships Apache Commons Math, whose static special functions ``reflect`` can call. The
calls run in the JVM next to the data; no Python worker is involved. Arguments are
cast to double because ``reflect`` only accepts primitive types, and nulls are
guarded because the Java methods take primitives.

The t quantile at the end is a plain number for a fitted model, never computed for rows.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_ERF = "org.apache.commons.math3.special.Erf"
_BETA = "org.apache.commons.math3.special.Beta"
_SQRT2 = math.sqrt(2.0)


def _call(cls: str, method: str, *args: Column) -> Column:
    guard = None
    for a in args:
        cond = a.isNotNull() & ~F.isnan(a.cast("double"))
        guard = cond if guard is None else guard & cond
    value = F.reflect(F.lit(cls), F.lit(method), *[a.cast("double") for a in args]).cast("double")
    return F.when(guard, value)


def normal_cdf(x: Column) -> Column:
    """Standard normal CDF, Phi(x) = erfc(-x / sqrt 2) / 2."""
    return _call(_ERF, "erfc", -x.cast("double") / F.lit(_SQRT2)) / F.lit(2.0)


def normal_quantile(p: Column) -> Column:
    """Inverse standard normal CDF, sqrt 2 * erfInv(2p - 1), for 0 < p < 1."""
    p = p.cast("double")
    return F.when((p > 0) & (p < 1), _call(_ERF, "erfInv", p * F.lit(2.0) - F.lit(1.0)) * F.lit(_SQRT2))


def normal_two_sided_p(z: Column) -> Column:
    """P(|Z| >= |z|) = erfc(|z| / sqrt 2)."""
    return _call(_ERF, "erfc", F.abs(z.cast("double")) / F.lit(_SQRT2))


def _reg_beta(x: Column, a: Column, b: Column) -> Column:
    return _call(_BETA, "regularizedBeta", x, a, b)


def t_two_sided_p(t: Column, dof: Column) -> Column:
    """P(|T| >= |t|) for Student t with ``dof`` degrees of freedom."""
    t = t.cast("double")
    dof = dof.cast("double")
    return _reg_beta(dof / (dof + t * t), dof / F.lit(2.0), F.lit(0.5))


def t_upper_p(t: Column, dof: Column) -> Column:
    """One-sided upper tail P(T >= t)."""
    half = t_two_sided_p(t, dof) / F.lit(2.0)
    return F.when(t.cast("double") >= 0, half).otherwise(F.lit(1.0) - half)


def f_upper_p(f: Column, d1: Column, d2: Column) -> Column:
    """Upper tail P(F >= f) of the F(d1, d2) distribution."""
    f, d1, d2 = f.cast("double"), d1.cast("double"), d2.cast("double")
    return _reg_beta(d2 / (d2 + d1 * f), d2 / F.lit(2.0), d1 / F.lit(2.0))


def t_quantile(p: float, dof: float) -> float:
    """Student t quantile by Newton steps from the normal one (one value per fitted model).

    Above the median the distribution function is concave, so steps from below never overshoot.
    Beyond ten million degrees of freedom the quantile stays the same in its first six places.
    """
    if p < 0.5:
        return -t_quantile(1.0 - p, dof)
    dof = min(dof, 1e7)
    scale = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(dof * math.pi)
    nodes, weights = np.polynomial.legendre.leggauss(200)

    def density(x):
        return scale * np.exp(-(dof + 1) / 2 * np.log1p(x * x / dof))

    t = NormalDist().inv_cdf(p)
    for _ in range(100):
        below = 0.5 + t / 2 * (weights * density(t / 2 * (nodes + 1))).sum()
        step = (p - below) / density(t)
        t += step
        if step <= 1e-13 * t:
            break
    return float(t)
