"""DuckDB SQL equivalents of the queries in ``shelfcast.plans.features``."""

from shelfcast.columns import (
    LAGS,
    LOCAL_TREND_INPUTS,
    MEASURE_NAMES,
    NUMERIC_FEATURES,
    TREND_INPUTS,
    lag_name,
)
from shelfcast.plans.demand_sql import (
    ROW_KEYS,
    SERIES_KEYS,
    WEEKLY_DEMAND_FILLED_SQL,
    WEEKLY_NATIONAL_DEMAND_SQL,
    finite,
)

SERIES_WINDOW = f"PARTITION BY {SERIES_KEYS} ORDER BY order_purchase_date"
NEXT_UNITS = f"(lead(sales_amount_sum) OVER ({SERIES_WINDOW}))::DOUBLE"
SPLIT = """CASE WHEN order_purchase_date < '2018-05-01' THEN 'train'
                WHEN order_purchase_date >= '2018-05-08' THEN 'validation' END"""


def snap_to_zero(expr: str) -> str:
    """Wrap a SQL expression so that values within 1e-9 of zero become exactly zero."""
    return f"CASE WHEN abs({expr}) <= 1e-9 THEN 0 ELSE {expr} END"


def _running_mean_features(column: str, skip_nulls: bool) -> str:
    all_rows_mean = f"CASE WHEN {column} IS NOT NULL THEN sum({column}) OVER series / row_number() OVER series END"
    mean_col = f"{column}_historical_mean"
    return f"""{snap_to_zero(f"avg({column}) OVER series" if skip_nulls else all_rows_mean)} AS {mean_col},
               {snap_to_zero(f"({column} - {mean_col}) / nullif({mean_col}, 0)")} AS {column}_historical_diff"""


def _model_data(weekly_sql: str, national_sql: str, skip_nulls: bool) -> str:
    local_exprs = (f"{finite(f'w.{name}')} AS {name}" for name in MEASURE_NAMES)
    national_exprs = (
        f"{finite(f'n.{name}')} AS {name}_national" for name in MEASURE_NAMES
    )
    trend_exprs = []
    for column in TREND_INPUTS:
        trend_exprs += [
            f"(lag({column}, {lag}) OVER series)::DOUBLE AS {lag_name(column, lag)}"
            for lag in LAGS
        ]
        trend_exprs.append(_running_mean_features(column, skip_nulls))
    return f"""
    SELECT *, {", ".join(trend_exprs)}
    FROM (
        SELECT {ROW_KEYS}, {", ".join(local_exprs)}, {", ".join(national_exprs)}
        FROM ({weekly_sql}) w LEFT JOIN ({national_sql}) n USING (order_purchase_date, product_category_name)
    )
    WINDOW series AS ({SERIES_WINDOW})
    """


BUILD_MODEL_DATA_SQL = _model_data(
    "FROM weekly_history", "FROM national_history", skip_nulls=False
)

TRAINING_SET_FROM_ORDERS_SQL = f"""
SELECT *, {NEXT_UNITS} AS target_1_semana, {SPLIT} AS split
FROM ({_model_data(WEEKLY_DEMAND_FILLED_SQL, WEEKLY_NATIONAL_DEMAND_SQL, skip_nulls=True)})
QUALIFY split IS NOT NULL
"""


def _calendar_lag(column: str, lag: int) -> str:
    expr = finite(f"back{lag}.{column}")
    expr = f"coalesce({expr}, 0)" if column.startswith("sales_") else expr
    is_in_range = f"w.order_purchase_date - {7 * lag} >= (SELECT min(order_purchase_date) FROM weekly_history)"
    return (
        f"(CASE WHEN {is_in_range} THEN {expr} END)::DOUBLE AS {lag_name(column, lag)}"
    )


def _join_lagged_week(lag: int) -> str:
    join_condition = " AND ".join(
        f"back{lag}.{key} = w.{key}" for key in SERIES_KEYS.split(", ")
    )
    return f"""LEFT JOIN weekly_history back{lag}
               ON {join_condition} AND back{lag}.order_purchase_date = w.order_purchase_date - {7 * lag}"""


CALENDAR_LAG_FEATURES_SQL = f"""
SELECT w.order_purchase_date, w.product_category_name, w.customer_state, w.customer_city,
       {", ".join(_calendar_lag(column, lag) for column in LOCAL_TREND_INPUTS for lag in LAGS)}
FROM weekly_history w
{" ".join(map(_join_lagged_week, LAGS))}
"""

HISTORICAL_TREND_SQL = f"""
SELECT {ROW_KEYS}, {", ".join(_running_mean_features(column, True) for column in LOCAL_TREND_INPUTS)}
FROM (SELECT {ROW_KEYS}, {", ".join(f"{finite(c)} AS {c}" for c in LOCAL_TREND_INPUTS)} FROM weekly_history)
WINDOW series AS ({SERIES_WINDOW})
"""

MULTI_HORIZON_TARGETS_SQL = "UNION ALL".join(f"""
    SELECT {ROW_KEYS}, {horizon} AS horizon, lead(order_purchase_date, {horizon}) OVER ({SERIES_WINDOW}) AS target_week,
           (lead(sales_amount_sum, {horizon}) OVER ({SERIES_WINDOW}))::DOUBLE AS target,
           CASE WHEN order_purchase_date < '2018-05-01' THEN 'train'
                WHEN order_purchase_date >= DATE '2018-05-01' + {7 * horizon} THEN 'validation'
                ELSE 'gap' END AS split
    FROM weekly_history
    """ for horizon in (1, 2, 3, 4))

TARGET_AND_SPLIT_SQL = f"""
SELECT DATE '2018-05-01' AS split_date, {SPLIT} AS split, {ROW_KEYS}, sales_amount_sum,
       {NEXT_UNITS} AS target_1_semana
FROM weekly_history
QUALIFY split IS NOT NULL
"""

SNAPSHOT_BACKFILL_SQL = f"""
SELECT split_date, if(order_purchase_date < split_date, 'train', 'validation') AS split,
       count(*) AS row_count, count(label) AS labelled_rows, count(DISTINCT ({SERIES_KEYS})) AS series_count,
       min(order_purchase_date) AS first_week, max(order_purchase_date) AS last_week,
       coalesce(sum(label), 0) AS label_sum
FROM (
    SELECT *, unnest(['2018-04-24', '2018-05-01', '2018-05-08', '2018-05-15']::DATE[]) AS split_date
    FROM (SELECT {ROW_KEYS}, {NEXT_UNITS} AS label FROM weekly_history)
)
WHERE order_purchase_date - split_date NOT BETWEEN 0 AND 6
GROUP BY ALL
"""

ENCODE_FEATURES_SQL = f"""
WITH cells AS (
    SELECT split, feature, value, feature IN ('product_category_name', 'customer_state', 'customer_city') AS is_text,
           bool_or(split = 'train') OVER (PARTITION BY feature, value) AS is_seen
    FROM (SELECT {SPLIT} AS split, COLUMNS(* EXCLUDE order_purchase_date)::VARCHAR FROM ({BUILD_MODEL_DATA_SQL}))
    UNPIVOT INCLUDE NULLS (value FOR feature IN ({SERIES_KEYS}, {", ".join(NUMERIC_FEATURES)}))
)
SELECT feature, if(is_text, 'categorical', 'numeric') AS kind,
       count(*) FILTER (split = 'train' AND value IS NULL) AS train_nulls,
       count(*) FILTER (split = 'validation' AND value IS NULL) AS validation_nulls,
       if(is_text, count(DISTINCT value) FILTER (split = 'train'), NULL) AS train_levels,
       if(is_text, count(*) FILTER (split = 'validation' AND NOT is_seen), NULL) AS unseen_rows
FROM cells
GROUP BY feature, is_text
"""
