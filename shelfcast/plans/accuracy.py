"""Queries that generate baseline forecasts and evaluate forecast accuracy."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from shelfcast.columns import (
    CATEGORY_WEEK_KEYS,
    SERIES_KEYS,
    SERIES_WEEK_KEYS,
    UNITS,
    WEEK,
)
from shelfcast.functions.dates import DAYS_PER_WEEK
from shelfcast.functions.values import all_not_null
from shelfcast.operators import accuracy, baselines
from shelfcast.operators.baselines import ACTUAL
from shelfcast.operators.demand import sales_by
from shelfcast.operators.gaps import fill_sales
from shelfcast.operators.labels import add_target, is_validation, lead_in_series
from shelfcast.operators.orders import sold_items
from shelfcast.operators.reshape import union_by_name
from shelfcast.settings import MODELLING_PERIOD, SPLIT_DATE, Period
from shelfcast.sources.schemas import ISSUED_FORECASTS, WEEKLY_HISTORY
from shelfcast.sources.tables import read_shop_tables, read_table
from shelfcast.sources.workspace import materialize

CANDIDATE_WINDOWS = range(1, 13)


def latest_value_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use each week's units as the naive forecast for the next week."""
    return baselines.latest_value_forecasts(read_table(spark, data_dir, WEEKLY_HISTORY))


def moving_average_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next week with a three-week moving average."""
    return baselines.moving_average_forecasts(
        read_table(spark, data_dir, WEEKLY_HISTORY)
    )


def forecast_union(
    spark: SparkSession, data_dir: str, split_date: date = SPLIT_DATE
) -> DataFrame:
    """Union the holdout's baseline forecasts, issued forecasts and actuals into one long-format table."""
    issued, weekly = _read_forecasts_and_history(spark, data_dir)
    methods = {**baselines.baseline_methods(), ACTUAL: lead_in_series(UNITS, 1)}
    computed = baselines.build_forecasts(
        weekly.filter(is_validation(split_date)), methods, keep=[UNITS]
    )
    computed = computed.withColumn(
        "source_value", when(col("method") != ACTUAL, col(UNITS).cast("double"))
    )
    issued = issued.filter(
        is_validation(split_date + timedelta(weeks=1))
    )  # Forecasts are dated by target week.
    return union_by_name([computed, issued]).select(
        *SERIES_WEEK_KEYS, "method", "forecast", "source_value"
    )


def baseline_backtest(
    spark: SparkSession,
    data_dir: str,
    split_date: date = SPLIT_DATE,
    period: Period = MODELLING_PERIOD,
    *,
    sold: DataFrame | None = None,
) -> DataFrame:
    """Compute both baselines' holdout error metrics per series, directly from the raw orders.

    Pass the period's ``sold_items`` as ``sold`` to avoid recomputing them.
    """
    if sold is None:
        sold = sold_items(read_shop_tables(spark, data_dir), period)
    weekly = materialize(sales_by(sold, WEEK).select(*SERIES_WEEK_KEYS, UNITS))
    holdout = add_target(
        fill_sales(weekly, WEEK, DAYS_PER_WEEK).filter(is_validation(split_date)),
        name=ACTUAL,
    )
    forecasts = baselines.build_forecasts(
        holdout, baselines.baseline_methods(), keep=[ACTUAL]
    )
    return accuracy.compute_error_metrics(
        forecasts.filter(all_not_null(ACTUAL)), [*SERIES_KEYS, "method"]
    )


def tune_average_window(
    spark: SparkSession, data_dir: str, split_date: date = SPLIT_DATE
) -> DataFrame:
    """Score moving average windows of 1 to 12 weeks per category and flag the best on the training set."""
    weekly = read_table(spark, data_dir, WEEKLY_HISTORY)
    return baselines.score_average_windows(weekly, CANDIDATE_WINDOWS, split_date)


def forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each issued forecast with its actual value and its signed and absolute relative error."""
    return accuracy.add_errors(_pairs(spark, data_dir))


def method_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE and MAPE per series and method, replacing zero actuals with 0.1."""
    pairs = accuracy.replace_zero_actuals(_pairs(spark, data_dir))
    metrics = accuracy.compute_error_metrics(
        pairs, [*SERIES_KEYS, "method"], count_if("was_zero").alias("zero_actuals")
    )
    return metrics.select(
        *SERIES_KEYS, "method", "row_count", "rmse", "mape", "zero_actuals"
    )


def cumulative_mape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running mean absolute relative error per series and method to track accuracy degradation."""
    running_mape = accuracy.add_running_mape(
        accuracy.replace_zero_actuals(_pairs(spark, data_dir))
    )
    return running_mape.select(
        *SERIES_WEEK_KEYS, "method", "absolute_error", "historical_mape"
    )


def weekly_error_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics per week, category and method to identify weeks with poor forecasts."""
    totals = F.sum(ACTUAL).alias("actual_sum"), F.sum("forecast").alias("forecast_sum")
    return accuracy.compute_error_metrics(
        _pairs(spark, data_dir), [*CATEGORY_WEEK_KEYS, "method"], *totals
    )


def best_method_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' most accurate method and whether it beats the naive (previous week) forecast."""
    return accuracy.select_best_methods(*_read_forecasts_and_history(spark, data_dir))


def peak_demand_errors(
    spark: SparkSession, data_dir: str, split_date: date = SPLIT_DATE
) -> DataFrame:
    """Measure how much each method underforecasts when demand exceeds the training period's maximum."""
    return accuracy.compute_errors_by_regime(
        *_read_forecasts_and_history(spark, data_dir), split_date
    )


def _read_forecasts_and_history(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, ISSUED_FORECASTS), read_table(
        spark, data_dir, WEEKLY_HISTORY
    )


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return accuracy.join_actuals(*_read_forecasts_and_history(spark, data_dir))
