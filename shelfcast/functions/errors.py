"""Forecast error metrics. Arguments are the names of the actual and forecast columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, sqrt, try_divide, when

# Replaces an actual of 0 when a percentage error is required for every week.
ZERO_ACTUAL_SUBSTITUTE = 0.1


def squared_error(actual_col: str, forecast_col: str) -> Column:
    """Return ``(actual - forecast)^2``."""
    error = col(actual_col).cast("double") - col(forecast_col)
    return error * error


def relative_error(actual_col: str, forecast_col: str) -> Column:
    """Return ``(actual - forecast) / actual``: positive for an underestimate, null for an actual of 0."""
    return try_divide(col(actual_col) - col(forecast_col), col(actual_col))


def percentage_error(actual_col: str, forecast_col: str) -> Column:
    """Return the absolute percentage error."""
    return F.abs(relative_error(actual_col, forecast_col)) * 100


def replace_zero_actual(actual_col: str) -> Column:
    """Replace an actual of 0 with ``ZERO_ACTUAL_SUBSTITUTE``."""
    return when(col(actual_col) == 0, ZERO_ACTUAL_SUBSTITUTE).otherwise(col(actual_col))


def rmse(actual_col: str, forecast_col: str) -> Column:
    """Aggregate function: root mean squared error."""
    return sqrt(avg(squared_error(actual_col, forecast_col)))


def mape(actual_col: str, forecast_col: str) -> Column:
    """Aggregate function: mean absolute percentage error, excluding rows with an actual of 0."""
    return avg(percentage_error(actual_col, forecast_col))


def zero_actuals(actual_col: str) -> Column:
    """Aggregate function: the number of rows with an actual of 0, which ``mape`` skips."""
    return count_if(col(actual_col) == 0)
