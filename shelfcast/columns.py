"""Shared column names, and the names of derived measures and features."""

from typing import NamedTuple

PURCHASED_AT = "order_purchase_timestamp"
DAY = "order_purchase_original_date"
WEEK = "order_purchase_date"  # The Monday on or before the purchase, despite the name.
MONTH = "order_purchase_month"

CATEGORY = "product_category_name"
STATE = "customer_state"
CITY = "customer_city"

# A series is one category in one city. City names are not unique across states, so the state is part of the key.
SERIES_KEYS = (CATEGORY, STATE, CITY)
SERIES_WEEK_KEYS = (WEEK, *SERIES_KEYS)
CATEGORY_WEEK_KEYS = (WEEK, CATEGORY)

UNITS = "sales_amount_sum"  # The demand to forecast.


class Measure(NamedTuple):
    """An aggregation over order lines, defined by a source column and an aggregate function."""

    source: str
    function: str

    @property
    def name(self) -> str:
        return f"{self.source}_{self.function}"


# Aggregate functions for each order line column (26 measures in total).
MEASURE_FUNCTIONS = {
    "year": ("min",),
    "month": ("min",),
    "day_of_month": ("max",),
    "flag_holiday": ("max",),
    "flag_approved_order": ("mean",),
    "flag_new_client": ("mean",),
    "daytime_in_minutes": ("mean", "median", "min", "max"),
    "sales_amount": ("sum", "mean", "median", "min", "max"),
    "sales_value": ("sum", "mean", "median", "min", "max"),
    "freight": ("mean", "median", "min", "max"),
    "product_weight_g": ("mean", "median"),
}
MEASURES = tuple(
    Measure(source, function)
    for source, functions in MEASURE_FUNCTIONS.items()
    for function in functions
)
MEASURE_NAMES = tuple(measure.name for measure in MEASURES)
MEDIAN_SOURCES = tuple(
    measure.source for measure in MEASURES if measure.function == "median"
)

# Measures that are 0 rather than null in a week without orders.
SALES_MEASURES = tuple(
    m.name for m in MEASURES if m.source in ("sales_amount", "sales_value")
)

NATIONAL_SUFFIX = "_national"

# Measures used to derive lag and running-mean features.
LOCAL_TREND_INPUTS = (
    "sales_amount_sum",
    "sales_value_sum",
    "flag_approved_order_mean",
    "flag_new_client_mean",
    "daytime_in_minutes_mean",
    "sales_amount_mean",
    "freight_mean",
    "product_weight_g_mean",
)
NATIONAL_TREND_INPUTS = (
    "flag_approved_order_mean_national",
    "flag_new_client_mean_national",
    "daytime_in_minutes_mean_national",
    "sales_amount_mean_national",
    "freight_mean_national",
    "product_weight_g_mean_national",
)
TREND_INPUTS = LOCAL_TREND_INPUTS + NATIONAL_TREND_INPUTS
LAGS = (1, 2, 3, 4, 12)


def lag_name(column: str, lag: int) -> str:
    """Return ``<column>_lag`` for a lag of 1, otherwise ``<column>_lag<n>``."""
    return f"{column}_lag" if lag == 1 else f"{column}_lag{lag}"


def target_name(horizon: int) -> str:
    """Return the label column name for a forecast ``horizon`` weeks ahead."""
    return f"target_{horizon}_semana"


def _trend_feature_names(column: str) -> list[str]:
    return [
        *(lag_name(column, lag) for lag in LAGS),
        f"{column}_historical_mean",
        f"{column}_historical_diff",
    ]


NATIONAL_MEASURES = tuple(name + NATIONAL_SUFFIX for name in MEASURE_NAMES)
TREND_FEATURES = tuple(
    name for column in TREND_INPUTS for name in _trend_feature_names(column)
)
NUMERIC_FEATURES = MEASURE_NAMES + NATIONAL_MEASURES + TREND_FEATURES
FEATURES = SERIES_KEYS + NUMERIC_FEATURES
