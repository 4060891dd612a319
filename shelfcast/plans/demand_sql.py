"""DuckDB SQL equivalents of the queries in ``shelfcast.plans.demand``, and their shared CTEs."""

from shelfcast.columns import MEASURE_NAMES, MEASURES, SALES_MEASURES

SERIES_KEYS = "product_category_name, customer_state, customer_city"
ROW_KEYS = f"order_purchase_date, {SERIES_KEYS}"
HAS_SERIES = "product_category_name IS NOT NULL AND customer_state IS NOT NULL AND customer_city IS NOT NULL"
IN_PERIOD = "order_purchase_timestamp::DATE BETWEEN '2017-01-01' AND '2018-08-31'"
NATIONAL_HOLIDAYS = (
    "('01-01', '04-21', '05-01', '09-07', '10-12', '11-02', '11-15', '12-25')"
)


def finite(expr: str) -> str:
    """Wrap a SQL expression so that NaN and infinite values become null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


ORDER_ITEM_ROLLUP_SQL = f"""
SELECT order_id, product_id, count({finite("price")}) AS sales_amount,
       coalesce(sum({finite("price")}), 0) AS sales_value,
       coalesce(sum({finite("freight_value")}), 0) AS freight
FROM shop_order_items
WHERE order_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY ALL
"""

ORDER_FACT_SQL = f"""
SELECT order_id, product_id, customer_id, order_status, order_purchase_timestamp,
       order_purchase_timestamp::DATE AS order_purchase_original_date,
       date_trunc('week', order_purchase_timestamp)::DATE AS order_purchase_date,
       date_trunc('month', order_purchase_timestamp)::DATE AS order_purchase_month,
       sales_amount, sales_value, freight, {finite("product_weight_g")} AS product_weight_g, {SERIES_KEYS}
FROM shop_orders
LEFT JOIN ({ORDER_ITEM_ROLLUP_SQL}) USING (order_id)
LEFT JOIN shop_products USING (product_id)
LEFT JOIN shop_customers USING (customer_id)
"""

HOLIDAY_CALENDAR_SQL = f"""
WITH years AS (
    SELECT unnest(generate_series(min(year(order_purchase_timestamp)), max(year(order_purchase_timestamp)))) AS y
    FROM shop_orders
), dates AS (
    SELECT (y || '-' || month_day)::DATE AS holiday_date, NULL AS name, true AS is_national
    FROM (SELECT y, unnest(list_value{NATIONAL_HOLIDAYS}) AS month_day FROM years)
    UNION ALL
    SELECT order_purchase_date, holiday, false FROM extra_holidays JOIN years ON year(order_purchase_date) = y
)
SELECT holiday_date,
       CASE WHEN bool_or(is_national) THEN 'national' ELSE coalesce(min(name), 'unnamed') END AS holiday,
       bool_or(is_national) AS is_national, date_trunc('week', holiday_date)::DATE AS week_start
FROM dates
GROUP BY holiday_date
"""

_CALENDAR_PARTS = """
year(order_purchase_timestamp)::INT AS year, month(order_purchase_timestamp)::INT AS month,
day(order_purchase_timestamp)::INT AS day_of_month
"""
_MINUTE = "(hour(order_purchase_timestamp) * 60 + minute(order_purchase_timestamp))::INT AS daytime_in_minutes"

ORDER_CALENDAR_FEATURES_SQL = f"""
WITH calendar AS ({HOLIDAY_CALENDAR_SQL})
SELECT order_id, order_purchase_timestamp::DATE AS order_purchase_original_date,
       date_trunc('week', order_purchase_timestamp)::DATE AS order_purchase_date,
       date_trunc('month', order_purchase_timestamp)::DATE AS order_purchase_month,
       {_CALENDAR_PARTS}, dayname(order_purchase_timestamp) AS weekday, {_MINUTE},
       coalesce(on_day.holiday, 'missing') AS holiday, (on_day.holiday IS NOT NULL)::INT AS flag_holiday,
       (on_monday.holiday IS NOT NULL)::INT AS flag_holiday_week_start
FROM shop_orders
LEFT JOIN calendar on_day ON on_day.holiday_date = order_purchase_timestamp::DATE
LEFT JOIN calendar on_monday ON on_monday.holiday_date = date_trunc('week', order_purchase_timestamp)
"""

FLAGGED_ORDER_FACT_SQL = f"""
SELECT order_id, product_id, customer_id, {ROW_KEYS}, {_CALENDAR_PARTS}, {_MINUTE},
       CASE WHEN order_status IN ('canceled', 'unavailable') THEN 0 ELSE 1 END AS flag_approved_order,
       CASE WHEN strftime(order_purchase_original_date, '%m-%d') IN {NATIONAL_HOLIDAYS}
              OR order_purchase_original_date IN (SELECT e.order_purchase_date FROM extra_holidays e)
            THEN 1 ELSE 0 END AS flag_holiday,
       (customer_id IS NOT NULL AND {HAS_SERIES} AND 1 = row_number() OVER (
           PARTITION BY customer_id, {SERIES_KEYS} ORDER BY order_purchase_timestamp, order_id, product_id
       ))::INT AS flag_new_client,
       sales_amount, sales_value, freight, product_weight_g
FROM ({ORDER_FACT_SQL})
WHERE {IN_PERIOD}
"""

_SUMS = {
    "sales_amount_sum": "coalesce(sum(sales_amount), 0)::BIGINT",
    "sales_value_sum": "coalesce(sum(sales_value), 0)",
}
_MEASURES = ", ".join(
    f"{_SUMS.get(m.name, f'{m.function}({m.source})')} AS {m.name}" for m in MEASURES
)

WEEKLY_DEMAND_SQL = f"SELECT {ROW_KEYS}, {_MEASURES} FROM ({FLAGGED_ORDER_FACT_SQL}) WHERE {HAS_SERIES} GROUP BY ALL"

WEEKLY_NATIONAL_DEMAND_SQL = f"""
SELECT order_purchase_date, product_category_name, {_MEASURES}
FROM ({FLAGGED_ORDER_FACT_SQL})
WHERE product_category_name IS NOT NULL
GROUP BY ALL
"""

DEMAND_SUMMARY_SQL = (
    f"SELECT count(*) AS row_count, {_MEASURES} FROM ({FLAGGED_ORDER_FACT_SQL})"
)


def date_spine(table: str, date_col: str, step_days: int) -> str:
    """Build SQL for a date spine per series, spanning the table's date range in ``step_days`` increments."""
    return f"""
    SELECT unnest(generate_series((SELECT min({date_col}) FROM {table}), (SELECT max({date_col}) FROM {table}),
                                  INTERVAL {step_days} DAY))::DATE AS {date_col}, {SERIES_KEYS}
    FROM (SELECT DISTINCT {SERIES_KEYS} FROM {table})
    """


def _aggregate_over_week(function: str, template: str) -> str:
    return f"{function}({', '.join(template.format(f'order_purchase_date + {offset}') for offset in range(7))})::INT"


def _fill_week_gaps(weekly_sql: str, holiday_flag_expr: str) -> str:
    calendar_exprs = {
        "year_min": _aggregate_over_week("least", "year({})"),
        "month_min": _aggregate_over_week("least", "month({})"),
        "day_of_month_max": _aggregate_over_week("greatest", "day({})"),
    }
    measure_exprs = {
        **{name: finite(name) for name in MEASURE_NAMES},
        **{
            name: f"CASE WHEN is_stored THEN {name} ELSE {expr} END"
            for name, expr in calendar_exprs.items()
        },
        **{name: f"coalesce({finite(name)}, 0)" for name in SALES_MEASURES},
        "flag_holiday_max": holiday_flag_expr,
    }
    return f"""
    WITH weekly AS (SELECT *, true AS is_stored FROM ({weekly_sql}))
    SELECT {ROW_KEYS}, {", ".join(f"{expr} AS {name}" for name, expr in measure_exprs.items())},
           is_stored IS NULL AS is_filled
    FROM (SELECT * FROM weekly FULL JOIN ({date_spine("weekly", "order_purchase_date", 7)}) USING ({ROW_KEYS})) grid
    """


_HOLIDAY_WEEK = f"""greatest(
    {_aggregate_over_week("greatest", f"strftime({{}}, '%m-%d') IN {NATIONAL_HOLIDAYS}")},
    EXISTS (FROM extra_holidays e WHERE e.order_purchase_date - grid.order_purchase_date BETWEEN 0 AND 6)::INT)
"""

WEEKLY_DEMAND_FILLED_SQL = _fill_week_gaps(WEEKLY_DEMAND_SQL, _HOLIDAY_WEEK)

_BEST_SELLERS = f"""
SELECT * FROM ({WEEKLY_DEMAND_SQL})
WHERE customer_city = 'sao paulo' AND product_category_name IN
      ('cama_mesa_banho', 'beleza_saude', 'esporte_lazer', 'informatica_acessorios', 'moveis_decoracao')
"""

PREPARE_WEEKLY_DEMAND_SQL = (
    f"SELECT * EXCLUDE is_filled FROM ({_fill_week_gaps(_BEST_SELLERS, _HOLIDAY_WEEK)})"
)

OBSERVED_WEEKLY_DEMAND_SQL = f"""
SELECT * REPLACE (
    (strftime(order_purchase_date, '%m-%d') IN {NATIONAL_HOLIDAYS}
     OR EXISTS (FROM extra_holidays e WHERE e.order_purchase_date = w.order_purchase_date))::INT AS flag_holiday_max)
FROM ({_BEST_SELLERS}) w
"""

FILL_WEEK_GAPS_SQL = _fill_week_gaps(
    "FROM weekly_history",
    """CASE WHEN is_stored THEN flag_holiday_max ELSE (
           SELECT coalesce(max(h.flag_holiday_max), 0) FROM weekly_history h
           WHERE h.order_purchase_date = grid.order_purchase_date) END""",
)

SOLD_ITEMS = f"""
SELECT order_purchase_timestamp::DATE AS order_purchase_original_date,
       date_trunc('week', order_purchase_timestamp)::DATE AS order_purchase_date, {SERIES_KEYS},
       {finite("price")} AS price, {finite("freight_value")} AS freight_value
FROM shop_order_items
JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id) JOIN shop_customers USING (customer_id)
WHERE {IN_PERIOD} AND {HAS_SERIES}
"""

DAILY_DEMAND_FILLED_SQL = f"""
WITH sold AS ({SOLD_ITEMS})
SELECT order_purchase_original_date, {SERIES_KEYS}, count(price) AS sales_amount_sum,
       coalesce(sum(price), 0) AS sales_value_sum, count(order_purchase_date) = 0 AS is_filled
FROM ({date_spine("sold", "order_purchase_original_date", 1)})
LEFT JOIN sold USING (order_purchase_original_date, {SERIES_KEYS})
GROUP BY ALL
"""

EXPORT_SERIES_SQL = f"""
SELECT row_number() OVER (ORDER BY order_purchase_date, customer_state) AS row_no,
       order_purchase_date, customer_state,
       count(price) AS sales_amount_sum, coalesce(sum(price), 0) AS sales_value_sum
FROM ({SOLD_ITEMS})
WHERE product_category_name = 'informatica_acessorios' AND customer_city = 'sao paulo'
GROUP BY order_purchase_date, customer_state
"""
