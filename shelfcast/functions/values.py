"""Helper expressions for null, non-finite and near-zero values, flags and rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, rint, spark_partition_id, when

from shelfcast.functions import sql_text

_MERGE_GROUPS = 1_000


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinities with null."""
    return expr(sql_text.finite_or_default(sql_text.quoted(column)))


def finite_sum(column: str) -> Column:
    """Aggregate function: the sum of the finite values, or 0 if there are none."""
    return coalesce(F.sum(finite_or_null(column)), lit(0))


def all_not_null(*columns: str) -> Column:
    """Check that all given columns are non-null. Unlike ``dropna``, this filter is pushed down to the Parquet scan."""
    return expr(
        " AND ".join(f"{sql_text.quoted(column)} IS NOT NULL" for column in columns)
        or "true"
    )


def snap_to_zero(value: Column) -> Column:
    """Replace values within ``ZERO_TOLERANCE`` of zero with 0 to remove floating-point noise."""
    return when(F.abs(value) <= sql_text.ZERO_TOLERANCE, 0.0).otherwise(value)


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true and 0 if it is false or null, so the mean is a proportion."""
    return when(condition, 1).otherwise(0)


def round_to_units(prediction: Column | str) -> Column:
    """Round a prediction to whole units, using half-even rounding."""
    return rint(prediction)


def merge_group() -> Column:
    """Return a grouping key for two-stage aggregation, so no single task has to merge all the sketches."""
    return (spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
