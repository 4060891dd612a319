"""Model features: national context, lags and running means.

All windows are partitioned by series, which has at most one row per date, so partition size is bounded.
They share the same partitioning and ordering, so Spark plans a single shuffle and sort.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff

from shelfcast.columns import (
    CATEGORY_WEEK_KEYS,
    LAGS,
    NATIONAL_SUFFIX,
    SALES_MEASURES,
    SERIES_KEYS,
    TREND_INPUTS,
    WEEK,
    lag_name,
)
from shelfcast.functions.dates import DAYS_PER_WEEK
from shelfcast.functions.sql_text import over, quoted, snap_to_zero
from shelfcast.operators.reshape import nullify_non_finite


def add_national_context(weekly: DataFrame, national: DataFrame) -> DataFrame:
    """Left join the national measures by category and week, suffixed with ``_national``."""
    suffixed_cols = (
        name if name in CATEGORY_WEEK_KEYS else name + NATIONAL_SUFFIX
        for name in national.columns
    )
    return weekly.join(national.toDF(*suffixed_cols), list(CATEGORY_WEEK_KEYS), "left")


def add_trend_features(
    weekly: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = SERIES_KEYS,
    lags: Sequence[int] = LAGS,
    skip_nulls: bool = False,
) -> DataFrame:
    """Add row-based lags, the running mean and the relative deviation from that mean for each column.

    By default the running mean divides by the cumulative row count and is null where the value is null. With
    ``skip_nulls`` it averages only non-null values. This suits gap-filled series, whose empty weeks would
    otherwise dilute mean freight or weight.
    """
    cumulative_window = over(
        keys, WEEK, "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    )
    window_exprs = [f"count(*) {cumulative_window} AS rows_so_far"]
    features = []
    for column in dict.fromkeys(columns):
        value = quoted(column)
        running_col = quoted(f"{column}_so_far")
        for lag in lags:
            lag_col = quoted(lag_name(column, lag))
            window_exprs.append(f"lag({value}, {lag}) {over(keys, WEEK)} AS {lag_col}")
            features.append(f"double({lag_col}) AS {lag_col}")
        window_exprs.append(
            f"{'avg' if skip_nulls else 'sum'}(double({value})) {cumulative_window} AS {running_col}"
        )
        mean = snap_to_zero(
            running_col
            if skip_nulls
            else f"IF({value} IS NULL, NULL, {running_col} / rows_so_far)"
        )
        relative_diff = snap_to_zero(f"try_divide({value} - {mean}, {mean})")
        features.append(f"{mean} AS {quoted(column + '_historical_mean')}")
        features.append(f"{relative_diff} AS {quoted(column + '_historical_diff')}")
    return weekly.selectExpr("*", *window_exprs).selectExpr(
        *map(quoted, weekly.columns), *features
    )


def add_calendar_lags(
    weekly: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = SERIES_KEYS,
    lags: Sequence[int] = LAGS,
) -> DataFrame:
    """Add calendar-week lags for each column, which stay aligned even if the series has missing weeks.

    A missing week means no sales, so its sales measures are 0, or null if it precedes the table's first week.
    """
    features = []
    for column in dict.fromkeys(columns):
        for lag in lags:
            lag_days = lag * DAYS_PER_WEEK
            lag_window = over(
                keys,
                WEEK,
                f"RANGE BETWEEN {lag_days} PRECEDING AND {lag_days} PRECEDING",
            )
            value = f"double(max({quoted(column)}) {lag_window})"
            if column in SALES_MEASURES:
                value = f"IF(days_covered >= {lag_days}, coalesce({value}, 0), NULL)"
            features.append(f"{value} AS {quoted(lag_name(column, lag))}")
    days_covered = datediff(WEEK, weekly.agg(F.min(WEEK)).scalar())
    return (
        weekly.withColumn("days_covered", days_covered)
        .selectExpr("*", *features)
        .drop("days_covered")
    )


def model_data(
    weekly: DataFrame, national: DataFrame, skip_nulls: bool = False
) -> DataFrame:
    """Return the week and the 153 features: series keys, local and national measures, and 98 trend features."""
    measures = add_national_context(
        nullify_non_finite(weekly), nullify_non_finite(national)
    )
    return add_trend_features(measures, TREND_INPUTS, skip_nulls=skip_nulls)
