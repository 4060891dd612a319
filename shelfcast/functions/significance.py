"""P-values of the drift tests, computed in the JVM. A null statistic gives a null p-value."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, exp, lit, reflect, sequence, when

MIN_P_VALUE = 1e-12  # Smaller p-values are reported as 0.

# Below this x the Kolmogorov tail is 1 to double precision; above it, the series converges within this many terms.
_KOLMOGOROV_MIN_X = 0.15
_KOLMOGOROV_TERMS = 40

_GAMMA_CLASS = "org.apache.commons.math3.special.Gamma"  # Ships with Spark.


def kolmogorov_tail(x: Column) -> Column:
    """Return the upper tail of the Kolmogorov distribution: ``2 sum((-1)^(k-1) exp(-2 k^2 x^2))`` over k >= 1."""
    series_sum = aggregate(
        sequence(lit(1), lit(_KOLMOGOROV_TERMS)),
        lit(0.0),
        lambda acc, k: acc - 2 * F.pow(lit(-1.0), k) * exp(-2 * F.pow(k * x, 2)),
        _clamp_p_value,
    )
    return when(x < _KOLMOGOROV_MIN_X, 1.0).otherwise(series_sum)


def chi_square_tail(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Return the upper tail of the chi-square distribution, using the regularised incomplete gamma function."""
    tail = reflect(
        lit(_GAMMA_CLASS),
        lit("regularizedGammaQ"),
        degrees_of_freedom / 2.0,
        statistic / 2.0,
    )
    return when(statistic == 0, 1.0).when(
        statistic > 0, _clamp_p_value(tail.cast("double"))
    )


def normal_two_sided_tail(z: Column) -> Column:
    """Return the two-sided p-value of ``z`` under the standard normal distribution."""
    return chi_square_tail(z * z, lit(1))


def _clamp_p_value(p_value: Column) -> Column:
    return when(p_value < MIN_P_VALUE, 0.0).when(p_value > 1, 1.0).otherwise(p_value)
