"""Reference DuckDB SQL for ``shelfcast.plans.accuracy``. ``y`` is the actual value and ``p`` is the forecast."""

from shelfcast.plans.demand_sql import ROW_KEYS, SERIES_KEYS, SOLD_ITEMS, date_spine
from shelfcast.plans.features_sql import SERIES_WINDOW, NEXT_UNITS, SPLIT

RMSE = "sqrt(avg((y - p) ^ 2))"
MAPE = "100 * avg(abs((y - p) / nullif(y, 0)))"
ERROR_METRICS = (
    f"{RMSE} AS rmse, {MAPE} AS mape, count(*) FILTER (y = 0) AS mape_skipped"
)

PAIRS = f"""
SELECT DISTINCT {ROW_KEYS}, method, forecast AS p, sales_amount_sum AS y
FROM issued_forecasts JOIN weekly_history USING ({ROW_KEYS})
WHERE isfinite(forecast) AND sales_amount_sum IS NOT NULL
"""
_NONZERO_PAIRS = f"SELECT * REPLACE (if(y = 0, 0.1, y::DOUBLE) AS y), y = 0 AS was_zero FROM ({PAIRS})"
_NEXT_WEEK = f"order_purchase_date + 7 AS order_purchase_date, {SERIES_KEYS}"


def moving_average(window_size: int = 3) -> str:
    """Return the SQL expression for the mean units over a series' trailing ``window_size`` rows."""
    return (
        f"avg(sales_amount_sum) OVER ({SERIES_WINDOW} ROWS {window_size - 1} PRECEDING)"
    )


LATEST_VALUE_FORECAST_SQL = f"""
SELECT {_NEXT_WEEK}, sales_amount_sum::DOUBLE AS forecast, 'latest_value_forecast' AS method FROM weekly_history
"""

MOVING_AVERAGE_FORECAST_SQL = f"""
SELECT {_NEXT_WEEK}, {moving_average()} AS forecast, 'ma_forecast' AS method FROM weekly_history
"""

FORECAST_UNION_SQL = f"""
WITH holdout AS (FROM weekly_history WHERE order_purchase_date >= '2018-05-08')
SELECT {_NEXT_WEEK}, 'latest_value_forecast' AS method, sales_amount_sum::DOUBLE AS forecast,
       sales_amount_sum::DOUBLE AS source_value
FROM holdout
UNION ALL SELECT {_NEXT_WEEK}, 'ma_forecast', {moving_average()}, sales_amount_sum FROM holdout
UNION ALL SELECT {_NEXT_WEEK}, 'actual_value', {NEXT_UNITS}, NULL FROM holdout
UNION ALL SELECT {ROW_KEYS}, method, forecast, NULL FROM issued_forecasts WHERE order_purchase_date >= '2018-05-15'
"""

BASELINE_BACKTEST_SQL = f"""
WITH sold AS ({SOLD_ITEMS}), weekly AS (
    SELECT {ROW_KEYS}, count(price) AS sales_amount_sum
    FROM ({date_spine("sold", "order_purchase_date", 7)}) LEFT JOIN sold USING ({ROW_KEYS})
    GROUP BY ALL
), holdout AS (
    SELECT {SERIES_KEYS}, {NEXT_UNITS} AS y, sales_amount_sum::DOUBLE AS latest_value_forecast,
           {moving_average()} AS ma_forecast
    FROM weekly
    WHERE order_purchase_date >= '2018-05-08'
)
SELECT {SERIES_KEYS}, method, count(*) AS row_count, {ERROR_METRICS}
FROM holdout UNPIVOT (p FOR method IN (latest_value_forecast, ma_forecast))
WHERE y IS NOT NULL
GROUP BY ALL
"""

_WINDOW_FORECASTS = "UNION ALL".join(f"""
    SELECT product_category_name, {window_size} AS window_size, {SPLIT} AS split, {NEXT_UNITS} AS y,
           {moving_average(window_size)} AS p
    FROM weekly_history
    QUALIFY sales_amount_sum IS NOT NULL AND y IS NOT NULL
    """ for window_size in range(1, 13))

TUNE_AVERAGE_WINDOW_SQL = f"""
SELECT *, 1 = row_number() OVER (PARTITION BY product_category_name ORDER BY round(train_rmse, 6), window_size)
       AS is_best
FROM (
    SELECT product_category_name, window_size, count(*) FILTER (split = 'train') AS train_rows,
           count(*) FILTER (split = 'validation') AS validation_rows,
           sqrt(avg((y - p) ^ 2) FILTER (split = 'train')) AS train_rmse,
           sqrt(avg((y - p) ^ 2) FILTER (split = 'validation')) AS validation_rmse
    FROM ({_WINDOW_FORECASTS})
    GROUP BY ALL
)
WHERE train_rows > 0
"""

FORECAST_ERRORS_SQL = f"""
SELECT {ROW_KEYS}, method, p AS forecast, y::DOUBLE AS actual_value, y - p AS error,
       (y - p) / nullif(y, 0) AS signed_error, abs(signed_error) AS absolute_error
FROM ({PAIRS})
"""

METHOD_METRICS_SQL = f"""
SELECT {SERIES_KEYS}, method, count(*) AS row_count, {RMSE} AS rmse, {MAPE} AS mape,
       count(*) FILTER (was_zero) AS zero_actuals
FROM ({_NONZERO_PAIRS})
GROUP BY ALL
"""

CUMULATIVE_MAPE_SQL = f"""
SELECT {ROW_KEYS}, method, abs((y - p) / y) AS absolute_error,
       avg(absolute_error) OVER (PARTITION BY {SERIES_KEYS}, method ORDER BY order_purchase_date)
       AS historical_mape
FROM ({_NONZERO_PAIRS})
"""

WEEKLY_ERROR_TREND_SQL = f"""
SELECT order_purchase_date, product_category_name, method, count(*) AS row_count,
       sum(y)::BIGINT AS actual_sum, sum(p) AS forecast_sum, {ERROR_METRICS}
FROM ({PAIRS})
GROUP BY ALL
"""

BEST_METHOD_PER_SERIES_SQL = f"""
WITH common AS (
    SELECT *, count(DISTINCT method) OVER (PARTITION BY {SERIES_KEYS}) AS method_count
    FROM ({PAIRS}) JOIN (SELECT {_NEXT_WEEK}, sales_amount_sum AS naive FROM weekly_history) USING ({ROW_KEYS})
    WHERE naive IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY {ROW_KEYS}) = method_count
)
SELECT {SERIES_KEYS}, method_count, count(*) AS week_count, method AS best_method, {RMSE} AS best_rmse,
       sqrt(avg((y - naive) ^ 2)) AS naive_rmse, naive_rmse - best_rmse > 1e-6 AS beats_naive
FROM common
GROUP BY {SERIES_KEYS}, method_count, method
QUALIFY row_number() OVER (PARTITION BY {SERIES_KEYS} ORDER BY round(best_rmse, 6), method) = 1
"""

PEAK_DEMAND_ERRORS_SQL = f"""
WITH ceilings AS (
    SELECT {SERIES_KEYS}, max(sales_amount_sum) AS ceiling
    FROM weekly_history
    WHERE order_purchase_date < '2018-05-01'
    GROUP BY ALL
)
SELECT method, CASE WHEN y > ceiling THEN 'peak' WHEN y <= ceiling THEN 'normal' ELSE 'new_series' END AS regime,
       count(*) AS row_count, avg((p < y)::INT) AS under_share, avg(y) AS actual_mean, avg(p) AS forecast_mean,
       {RMSE} AS rmse
FROM ({PAIRS}) LEFT JOIN ceilings USING ({SERIES_KEYS})
WHERE order_purchase_date >= '2018-05-08'
GROUP BY ALL
"""
