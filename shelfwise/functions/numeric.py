"""Rounding, safe division and the standard normal quantile as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rnd(c: Column, decimals: int) -> Column:
    """Round half to even at `decimals` places the way NumPy does: rint(x * 10^d) / 10^d.

    Spark's `bround` rounds the exact decimal value of the double instead, which
    disagrees on values such as 0.545 (NumPy 0.55, `bround` 0.54).
    """
    scale = float(10**decimals)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0 or NULL."""
    return F.try_divide(num, den)


def _horner(coefficients: list[float], x: Column) -> Column:
    """Evaluate a polynomial given highest power first, in Horner form."""
    acc = F.lit(coefficients[0])
    for a in coefficients[1:]:
        acc = acc * x + F.lit(a)
    return acc


# Wichura (1988), Algorithm AS 241 (PPND16), Applied Statistics 37(3): 477-484.
# Rational approximations of the standard normal quantile, coefficients listed
# highest power first.  Central region |p - 0.5| <= 0.425:
AS241_CENTRAL_NUM = [
    2.5090809287301226727e3, 3.3430575583588128105e4, 6.7265770927008700853e4,
    4.5921953931549871457e4, 1.3731693765509461125e4, 1.9715909503065514427e3,
    1.3314166789178437745e2, 3.3871328727963666080e0,
]
AS241_CENTRAL_DEN = [
    5.2264952788528545610e3, 2.8729085735721942674e4, 3.9307895800092710610e4,
    2.1213794301586595867e4, 5.3941960214247511077e3, 6.8718700749205790830e2,
    4.2313330701600911252e1, 1.0,
]
# Intermediate tail, r = sqrt(-log(min(p, 1 - p))) <= 5, evaluated at r - 1.6:
AS241_NEAR_NUM = [
    7.7454501427834140764e-4, 2.2723844989269184583e-2, 2.4178072517745061177e-1,
    1.2704582524523683826e0, 3.6478483247632045605e0, 5.7694972214606914055e0,
    4.6303378461565452959e0, 1.4234371107496835773e0,
]
AS241_NEAR_DEN = [
    1.0507500716444168432e-9, 5.4759380849953449460e-4, 1.5198666563616457197e-2,
    1.4810397642748007459e-1, 6.8976733498510000455e-1, 1.6763848301838038494e0,
    2.0531916266377588219e0, 1.0,
]
# Far tail, r > 5, evaluated at r - 5:
AS241_FAR_NUM = [
    2.0103343992922881327e-7, 2.7115555687434875782e-5, 1.2426609473880784386e-3,
    2.6532189526576123093e-2, 2.9656057182850489123e-1, 1.7848265399172913358e0,
    5.4637849111641143699e0, 6.6579046435011037772e0,
]
AS241_FAR_DEN = [
    2.0442631033899397856e-15, 1.4215117583164458887e-7, 1.8463183175100546818e-5,
    7.8686913114561325910e-4, 1.4875361290850614853e-2, 1.3692988092273580531e-1,
    5.9983220655588793769e-1, 1.0,
]


def normal_quantile(p: Column) -> Column:
    """Standard normal quantile (inverse CDF) of a probability column, fully JVM-side.

    NULL outside (0, 1).  Agrees with Python's `statistics.NormalDist().inv_cdf`,
    which implements the same algorithm.
    """
    q = p - F.lit(0.5)
    r_c = F.lit(0.180625) - q * q
    central = q * _horner(AS241_CENTRAL_NUM, r_c) / _horner(AS241_CENTRAL_DEN, r_c)
    r = F.sqrt(-F.log(F.when(q <= 0, p).otherwise(F.lit(1.0) - p)))
    near = _horner(AS241_NEAR_NUM, r - F.lit(1.6)) / _horner(AS241_NEAR_DEN, r - F.lit(1.6))
    far = _horner(AS241_FAR_NUM, r - F.lit(5.0)) / _horner(AS241_FAR_DEN, r - F.lit(5.0))
    tail = F.when(r <= 5.0, near).otherwise(far)
    signed_tail = F.when(q < 0, -tail).otherwise(tail)
    valid = (p > 0) & (p < 1)
    return F.when(valid, F.when(F.abs(q) <= 0.425, central).otherwise(signed_tail))
