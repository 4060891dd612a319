"""Drift tests and per-column test selection for a DataFrame with a ``side`` column (baseline or current)."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, greatest, lit, sqrt, struct, when

from shelfcast.functions.significance import (
    chi_square_tail,
    kolmogorov_tail,
    normal_two_sided_tail,
)
from shelfcast.functions.values import snap_to_zero
from shelfcast.operators.distributions import (
    ToSides,
    compare_distributions,
    drop_continuous_columns,
)

P_VALUE_THRESHOLD = 0.05
DISTANCE_THRESHOLD = 0.1
MIN_SCALE = 0.001  # Keeps the normalised distance finite when the baseline is constant.

MAX_CATEGORICAL_LEVELS = 5  # Numeric columns with at most this many distinct values are treated as categorical.

# Above this baseline size any change is statistically significant, so use a distance instead of a p-value.
SMALL_SAMPLE_THRESHOLD = 1000


class _DriftTest(NamedTuple):
    """A drift test defined as column expressions over the output of ``compare_distributions``."""

    statistic: Column
    p_value: Column | None = None

    @property
    def score(self) -> Column:
        return self.statistic if self.p_value is None else self.p_value

    @property
    def drifted(self) -> Column:
        if self.p_value is None:
            return coalesce(self.statistic >= DISTANCE_THRESHOLD, lit(False))
        return coalesce(self.p_value < P_VALUE_THRESHOLD, lit(False))

    def report(self, statistics: DataFrame, *extra_cols: Column | str) -> DataFrame:
        p_value_cols = [] if self.p_value is None else [self.p_value.alias("p_value")]
        return statistics.select(
            "column_name",
            "baseline_count",
            "current_count",
            *extra_cols,
            self.statistic.alias("statistic"),
            *p_value_cols,
            self.drifted.alias("drifted"),
        )

    def verdict(self, test_name: str) -> Column:
        return struct(
            lit(test_name).alias("test_name"),
            self.score.alias("score"),
            self.drifted.alias("drifted"),
        )


def kolmogorov_smirnov(df: DataFrame) -> DataFrame:
    """Compute the KS statistic (maximum CDF difference) and its asymptotic p-value for numeric columns."""
    return _ks().report(compare_distributions(df).filter("is_numeric"))


def wasserstein(df: DataFrame) -> DataFrame:
    """Compute the Wasserstein distance for numeric columns, normalised by the baseline standard deviation."""
    statistics = compare_distributions(df).filter("is_numeric")
    return _wasserstein().report(statistics, col("area").alias("distance"))


def chi_square(df: DataFrame) -> DataFrame:
    """Run a chi-square test of categorical counts against baseline proportions. A new level is always drift."""
    return _chi_square().report(_categorical_statistics(df), "levels", "new_levels")


def two_proportion_z(df: DataFrame) -> DataFrame:
    """Run a pooled two-proportion Z test on columns with at most two distinct values."""
    return _z_test().report(_categorical_statistics(df).filter("levels <= 2"), "levels")


def jensen_shannon(df: DataFrame) -> DataFrame:
    """Compute the Jensen-Shannon distance for categorical columns, using natural logarithms."""
    return _jensen_shannon().report(_categorical_statistics(df), "levels")


def column_drift(
    df: DataFrame, by: Sequence[str] = (), assign_sides: ToSides | None = None
) -> DataFrame:
    """Detect drift per column and ``by`` group, selecting the test by data type, cardinality and sample size."""
    is_small_sample = col("baseline_count") <= SMALL_SAMPLE_THRESHOLD
    test_result = (
        when(~_has_both_sides(), _DriftTest(lit(None).cast("double")).verdict("none"))
        .when(_is_continuous() & is_small_sample, _ks().verdict("ks"))
        .when(_is_continuous(), _wasserstein().verdict("wasserstein"))
        .when(~is_small_sample, _jensen_shannon().verdict("jensen_shannon"))
        .when(col("levels") <= 2, _z_test().verdict("z_test"))
        .otherwise(_chi_square().verdict("chi_square"))
    )
    return (
        compare_distributions(df, by, assign_sides)
        .withColumn("verdict", test_result)
        .select(
            *by, "column_name", "baseline_count", "current_count", "levels", "verdict.*"
        )
    )


def _categorical_statistics(df: DataFrame) -> DataFrame:
    return compare_distributions(
        drop_continuous_columns(df, MAX_CATEGORICAL_LEVELS), ordered=False
    ).filter(~_is_continuous())


def _is_continuous() -> Column:
    return expr(f"is_numeric AND levels > {MAX_CATEGORICAL_LEVELS}")


def _has_both_sides() -> Column:
    return expr("baseline_count > 0 AND current_count > 0")


def _ks() -> _DriftTest:
    effective_size = expr(
        "try_divide(double(baseline_count) * current_count, baseline_count + current_count)"
    )
    return _DriftTest(
        col("largest_gap"), kolmogorov_tail(col("largest_gap") * sqrt(effective_size))
    )


def _wasserstein() -> _DriftTest:
    return _DriftTest(col("area") / greatest("baseline_std", lit(MIN_SCALE)))


def _chi_square() -> _DriftTest:
    statistic = when(col("new_levels") == 0, snap_to_zero(col("chi_square")))
    p_value = coalesce(
        chi_square_tail(statistic, col("levels") - 1), when(_has_both_sides(), 0.0)
    )
    return _DriftTest(statistic, p_value)


def _z_test() -> _DriftTest:
    return _DriftTest(col("z"), normal_two_sided_tail(col("z")))


def _jensen_shannon() -> _DriftTest:
    return _DriftTest(expr("sqrt(IF(divergence < 0, 0, divergence))"))
