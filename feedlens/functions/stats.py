"""Distribution functions as Spark column expressions.

Tail probabilities of result rows call the Commons Math special functions bundled with Spark
through ``try_reflect``; they run once per result row. The normal quantile needed once per
ranked value is Wichura's AS 241 algorithm written as plain arithmetic, so it stays in codegen.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPECIAL = "org.apache.commons.math3.special."


def _reflect(cls: str, method: str, *args: Column) -> Column:
    return F.try_reflect(F.lit(_SPECIAL + cls), F.lit(method), *[a.cast("double") for a in args]).cast("double")


def poly(x: Column, coefs: list[float] | tuple[float, ...]) -> Column:
    """c0 + c1 x + c2 x^2 + ... by Horner's rule."""
    acc = F.lit(float(coefs[-1]))
    for c in reversed(coefs[:-1]):
        acc = acc * x + F.lit(float(c))
    return acc


def normal_sf(z: Column) -> Column:
    """Upper tail P(Z > z) of the standard normal distribution."""
    return _reflect("Erf", "erfc", z / F.lit(math.sqrt(2.0))) / 2.0


def student_t_two_sided(t: Column, df: Column) -> Column:
    """Two-sided p-value P(|T| > |t|) of Student's t with ``df`` degrees of freedom."""
    x = df / (df + t * t)
    return _reflect("Beta", "regularizedBeta", x, df / 2.0, F.lit(0.5))


def t_pvalue(t: Column, df: Column, alternative: Column | str) -> Column:
    """p-value of a t statistic for 'two-sided', 'less' or 'greater' (first mean above the second)."""
    alt = F.lit(alternative) if isinstance(alternative, str) else alternative
    two = student_t_two_sided(t, df)
    greater = F.when(t > 0, two / 2.0).otherwise(1.0 - two / 2.0)
    return F.when(alt == "two-sided", two).when(alt == "greater", greater).otherwise(1.0 - greater)


# Wichura (1988), algorithm AS 241 (PPND16): rational approximations of the normal quantile.
_A = (3.387132872796366608, 133.14166789178437745, 1971.5909503065514427, 13731.693765509461125,
      45921.953931549871457, 67265.770927008700853, 33430.575583588128105, 2509.0809287301226727)
_B = (1.0, 42.313330701600911252, 687.1870074920579083, 5394.1960214247511077,
      21213.794301586595867, 39307.89580009271061, 28729.085735721942674, 5226.495278852545925)
_C = (1.42343711074968357734, 4.6303378461565452959, 5.7694972214606914055, 3.64784832476320460504,
      1.27045825245236838258, 0.24178072517745061177, 0.0227238449892691845833, 7.7454501427834140764e-4)
_D = (1.0, 2.05319162663775882187, 1.6763848301838038494, 0.68976733498510000455,
      0.14810397642748007459, 0.0151986665636164571966, 5.475938084995344946e-4, 1.05075007164441684324e-9)
_E = (6.6579046435011037772, 5.4637849111641143699, 1.7848265399172913358, 0.29656057182850489123,
      0.026532189526576123093, 0.0012426609473880784386, 2.71155556874348757815e-5, 2.01033439929228813265e-7)
_F = (1.0, 0.59983220655588793769, 0.13692988092273580531, 0.0148753612908506148525,
      7.868691311456132591e-4, 1.8463183175100546818e-5, 1.4215117583164458887e-7, 2.04426310338993978564e-15)


def normal_ppf(p: Column) -> Column:
    """Quantile of the standard normal distribution for 0 < p < 1 (AS 241, about 1e-16 relative)."""
    q = p - 0.5
    r_central = F.lit(0.180625) - q * q
    central = q * poly(r_central, _A) / poly(r_central, _B)
    r = F.sqrt(-F.log(F.when(q < 0, p).otherwise(1.0 - p)))
    near = poly(r - 1.6, _C) / poly(r - 1.6, _D)
    far = poly(r - 5.0, _E) / poly(r - 5.0, _F)
    tail = F.when(r <= 5.0, near).otherwise(far)
    return F.when(F.abs(q) <= 0.425, central).otherwise(F.when(q < 0, -tail).otherwise(tail))


def poisson_cdf(mean: float = 1.0, k_max: int = 12) -> list[float]:
    """Cumulative probabilities P(X <= k), k = 0..k_max, of a Poisson distribution."""
    out, term, total = [], math.exp(-mean), 0.0
    for k in range(k_max + 1):
        if k > 0:
            term *= mean / k
        total += term
        out.append(total)
    return out


def poisson_weight(u: Column, mean: float = 1.0, k_max: int = 12) -> Column:
    """Inverse-CDF draw of a Poisson(mean) weight from a uniform ``u`` in [0, 1).

    The weight is the number of k in 0..k_max whose cumulative probability is at or below u.
    """
    terms = [F.when(u >= F.lit(c), 1).otherwise(0) for c in poisson_cdf(mean, k_max)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total.cast("long")
