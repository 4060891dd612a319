"""Forecast accuracy metrics. A forecast-actual pair is a row with ``forecast``, ``method`` and ``actual_value``."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    dense_rank,
    grouping,
    row_number,
    unix_date,
    when,
)

from shelfcast.columns import CATEGORY, SERIES_KEYS, SERIES_WEEK_KEYS, UNITS, WEEK
from shelfcast.functions import errors
from shelfcast.functions.dates import DAYS_PER_WEEK
from shelfcast.functions.values import finite_or_null, flag, all_not_null
from shelfcast.operators.baselines import ACTUAL, RANKING_DECIMALS
from shelfcast.operators.labels import is_training, is_validation

NAIVE_MARGIN = (
    1e-6  # A method must improve RMSE by more than this to beat the naive forecast.
)


def join_actuals(
    forecasts: DataFrame, weekly: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Join deduplicated, finite forecasts to non-null actual units by series and week. Supports streaming."""
    valid = forecasts.filter(finite_or_null("forecast").isNotNull()).select(
        *SERIES_WEEK_KEYS, "method", "forecast"
    )
    actuals = weekly.filter(all_not_null(UNITS)).select(
        *SERIES_WEEK_KEYS, col(UNITS).alias(ACTUAL), *keep
    )
    return valid.distinct().join(actuals, list(SERIES_WEEK_KEYS))


def add_errors(pairs: DataFrame) -> DataFrame:
    """Add the error in units, and the signed and absolute errors relative to the actual value."""
    relative_error = errors.relative_error(ACTUAL, "forecast")
    return pairs.withColumns(
        {
            ACTUAL: col(ACTUAL).cast("double"),
            "error": col(ACTUAL) - col("forecast"),
            "signed_error": relative_error,
            "absolute_error": F.abs(relative_error),
        }
    )


def replace_zero_actuals(pairs: DataFrame) -> DataFrame:
    """Replace zero actuals so their percentage error is defined, and flag those rows with ``was_zero``."""
    return pairs.withColumns(
        {"was_zero": col(ACTUAL) == 0, ACTUAL: errors.replace_zero_actual(ACTUAL)}
    )


def compute_error_metrics(
    pairs: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute the row count, any ``extra_aggs``, RMSE, MAPE and the number of rows MAPE skipped, per group."""
    return pairs.groupBy(*keys).agg(
        count("*").alias("row_count"), *extra_aggs, *_error_aggregates()
    )


def add_running_mape(pairs: DataFrame) -> DataFrame:
    """Add ``historical_mape``: the cumulative MAPE per series and method, including the current week."""
    cumulative = (
        Window.partitionBy(*SERIES_KEYS, "method")
        .orderBy(WEEK)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return add_errors(pairs).withColumn(
        "historical_mape", avg("absolute_error").over(cumulative)
    )


def compute_run_metrics(pairs: DataFrame, run_keys: Sequence[str] = ()) -> DataFrame:
    """Compute each run's overall ``rmse`` and ``mape``, plus ``rmse_<category>`` and ``mape_<category>``."""
    grouping_sets = [[*run_keys], [*run_keys, CATEGORY]]
    metrics = pairs.groupingSets(grouping_sets, *run_keys, CATEGORY).agg(
        grouping(CATEGORY).alias("is_overall"),
        count("*").alias("row_count"),
        *_error_aggregates(),
    )
    return metrics.filter(f"is_overall = 1 OR {CATEGORY} IS NOT NULL").selectExpr(
        *run_keys,
        f"""stack(2,
            concat_ws('_', 'rmse', {CATEGORY}), rmse, row_count, 0L,
            concat_ws('_', 'mape', {CATEGORY}), mape, row_count - mape_skipped, mape_skipped
        ) AS (metric_name, metric_value, rows_used, rows_skipped)""",
    )


def select_best_methods(forecasts: DataFrame, weekly: DataFrame) -> DataFrame:
    """Select the lowest-RMSE method per series and compare it with the naive forecast (last week's units).

    For a fair comparison, only weeks forecast by all of the series' methods are scored.
    """
    series_window = Window.partitionBy(*SERIES_KEYS)
    previous_week = series_window.orderBy(unix_date(WEEK)).rangeBetween(
        -DAYS_PER_WEEK, -DAYS_PER_WEEK
    )
    with_naive = weekly.withColumn("naive", F.max(UNITS).over(previous_week)).filter(
        all_not_null("naive")
    )
    common_weeks = (
        join_actuals(forecasts, with_naive, keep=["naive"])
        .withColumn("method_no", dense_rank().over(series_window.orderBy("method")))
        .withColumn("method_count", F.max("method_no").over(series_window).cast("long"))
        .withColumn(
            "methods_that_week", count("*").over(Window.partitionBy(*SERIES_WEEK_KEYS))
        )
        .filter("methods_that_week = method_count")
    )
    scores = common_weeks.groupBy(*SERIES_KEYS, "method_count", "method").agg(
        count("*").alias("week_count"),
        errors.rmse(ACTUAL, "forecast").alias("best_rmse"),
        errors.rmse(ACTUAL, "naive").alias("naive_rmse"),
    )
    rank = row_number().over(
        series_window.orderBy(F.round("best_rmse", RANKING_DECIMALS), "method")
    )
    return (
        scores.withColumn("place", rank)
        .filter("place = 1")
        .select(
            *SERIES_KEYS,
            "method_count",
            "week_count",
            col("method").alias("best_method"),
            "best_rmse",
            "naive_rmse",
            (col("naive_rmse") - col("best_rmse") > NAIVE_MARGIN).alias("beats_naive"),
        )
    )


def compute_errors_by_regime(
    forecasts: DataFrame, weekly: DataFrame, split_date: date
) -> DataFrame:
    """Compute holdout errors per method for normal weeks, new series, and peaks above the training maximum.

    Tree models cannot extrapolate beyond their training range, so they underpredict peaks.
    """
    train_max = F.max(when(is_training(split_date), col(UNITS))).over(
        Window.partitionBy(*SERIES_KEYS)
    )
    holdout = weekly.withColumn("ceiling", train_max).filter(is_validation(split_date))
    regime = (
        when(col("ceiling").isNull(), "new_series")
        .when(col(ACTUAL) > col("ceiling"), "peak")
        .otherwise("normal")
    )
    return compute_error_metrics(
        join_actuals(forecasts, holdout, keep=["ceiling"]).withColumn("regime", regime),
        ["method", "regime"],
        avg(flag(col("forecast") < col(ACTUAL))).alias("under_share"),
        avg(ACTUAL).alias("actual_mean"),
        avg("forecast").alias("forecast_mean"),
    ).drop("mape", "mape_skipped")


def _error_aggregates() -> list[Column]:
    return [
        errors.rmse(ACTUAL, "forecast").alias("rmse"),
        errors.mape(ACTUAL, "forecast").alias("mape"),
        errors.zero_actuals(ACTUAL).alias("mape_skipped"),
    ]
