"""The standard normal distribution function as a Spark column expression.

Neither Spark nor most SQL engines ship ``erf``. This uses the rational
approximation of Hart (1968) in the form published by West, "Better
approximations to cumulative normal functions" (2005): with a = min(|z|, 37),
the tail is exp(-a^2/2) * P(a) / Q(a), and Phi(z) is 1 - tail for z > 0 and
tail otherwise. Its absolute error is below 1e-15 over the whole real line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Numerator and denominator coefficients, constant term first (Hart 1968, via West 2005).
P = (
    220.206867912376,
    221.213596169931,
    112.079291497871,
    33.912866078383,
    6.37396220353165,
    0.700383064443688,
    0.0352624965998911,
)
Q = (
    440.413735824752,
    793.826512519948,
    637.333633378831,
    296.564248779674,
    86.7807322029461,
    16.064177579207,
    1.75566716318264,
    0.0883883476483184,
)


def _poly(coefficients: tuple[float, ...], x: Column) -> Column:
    acc = F.lit(coefficients[-1])
    for c in reversed(coefficients[:-1]):
        acc = acc * x + F.lit(c)
    return acc


def normal_cdf(z: Column) -> Column:
    """Phi(z); NULL when z is NULL, NaN when z is NaN."""
    a = F.least(F.abs(z), F.lit(37.0))
    tail = F.exp(-(a * a) / 2.0) * _poly(P, a) / _poly(Q, a)
    # NaN is larger than every number in Spark, so it has to be told apart first.
    return F.when(z.isNull() | F.isnan(z), z.cast("double")).when(z > 0, 1.0 - tail).otherwise(tail)


def standardised_cdf(x: Column, mean: Column, stddev: Column) -> Column:
    """Phi((x - mean) / stddev); NULL when x or stddev is NULL or stddev is 0."""
    return F.when(
        x.isNotNull() & stddev.isNotNull() & (stddev != 0), normal_cdf((x - mean) / stddev)
    )
