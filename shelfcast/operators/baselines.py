"""Baseline forecasts in the long format shared by all methods: target week, series keys, forecast, method."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    lit,
    row_number,
    sqrt,
    struct,
    when,
)

from shelfcast.columns import CATEGORY, SERIES_KEYS, UNITS, WEEK
from shelfcast.functions.dates import add_weeks
from shelfcast.functions.errors import squared_error
from shelfcast.functions.values import all_not_null
from shelfcast.operators.labels import TRAIN, VALIDATION, add_target, split_by_time

LATEST_VALUE = "latest_value_forecast"
MOVING_AVERAGE = "ma_forecast"
MODEL = "model"
ACTUAL = "actual_value"

AVERAGE_WINDOW = 3
RANKING_DECIMALS = (
    6  # Round errors before ranking so floating-point noise does not break ties.
)


def moving_average(
    window_size: int = AVERAGE_WINDOW,
    value: str = UNITS,
    keys: Sequence[str] = SERIES_KEYS,
) -> Column:
    """Average the non-null values in the series' last ``window_size`` rows, including the current row."""
    if window_size < 1:
        raise ValueError(f"the window must hold at least one row, not {window_size}")
    return avg(value).over(
        Window.partitionBy(*keys).orderBy(WEEK).rowsBetween(1 - window_size, 0)
    )


def baseline_methods(
    window_size: int = AVERAGE_WINDOW, value: str = UNITS
) -> dict[str, Column]:
    """Return the latest-value and moving-average forecast expressions, keyed by method name."""
    return {
        LATEST_VALUE: col(value),
        MOVING_AVERAGE: moving_average(window_size, value),
    }


def build_forecasts(
    weekly: DataFrame,
    methods: dict[str, Column],
    keep: Sequence[str] = (),
    horizon: int = 1,
) -> DataFrame:
    """Build one forecast per input row and method, dated ``horizon`` weeks ahead, in a single pass."""
    forecasts = (
        struct(forecast.cast("double").alias("forecast"), lit(method).alias("method"))
        for method, forecast in methods.items()
    )
    return weekly.withColumn("forecasts", array(*forecasts)).select(
        add_weeks(WEEK, horizon).alias(WEEK), *SERIES_KEYS, inline("forecasts"), *keep
    )


def latest_value_forecasts(
    weekly: DataFrame, value: str = UNITS, horizon: int = 1
) -> DataFrame:
    """Use each row's value as the forecast for ``horizon`` weeks ahead."""
    return build_forecasts(weekly, {LATEST_VALUE: col(value)}, horizon=horizon)


def moving_average_forecasts(
    weekly: DataFrame,
    value: str = UNITS,
    horizon: int = 1,
    window_size: int = AVERAGE_WINDOW,
) -> DataFrame:
    """Use each row's moving average as the forecast for ``horizon`` weeks ahead."""
    return build_forecasts(
        weekly, {MOVING_AVERAGE: moving_average(window_size, value)}, horizon=horizon
    )


def score_average_windows(
    weekly: DataFrame, window_sizes: Sequence[int], split_date: date
) -> DataFrame:
    """Compute the moving average's training and validation RMSE per category and window size.

    ``is_best`` flags the window size with the lowest training RMSE. All sizes are scored in one pass.
    """
    candidates = (
        struct(
            lit(window_size).alias("window_size"),
            moving_average(window_size).alias("forecast"),
        )
        for window_size in window_sizes
    )
    labelled = add_target(weekly).withColumn("candidates", array(*candidates))
    with_split = split_by_time(
        labelled.filter(all_not_null(UNITS, "target")), split_date
    )
    squared_errors = {
        split: when(col("split") == split, squared_error("target", "forecast"))
        for split in (TRAIN, VALIDATION)
    }
    rank_window = Window.partitionBy(CATEGORY).orderBy(
        F.round("train_rmse", RANKING_DECIMALS), "window_size"
    )
    return (
        with_split.select(CATEGORY, "split", "target", inline("candidates"))
        .groupBy(CATEGORY, "window_size")
        .agg(
            *(
                count(error).alias(f"{split}_rows")
                for split, error in squared_errors.items()
            ),
            *(
                sqrt(avg(error)).alias(f"{split}_rmse")
                for split, error in squared_errors.items()
            ),
        )
        .filter("train_rows > 0")
        .withColumn("is_best", row_number().over(rank_window) == 1)
    )
