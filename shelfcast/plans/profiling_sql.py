"""DuckDB SQL equivalents of the ``shelfcast.plans.profiling`` queries."""

from shelfcast.plans.demand_sql import (
    HAS_SERIES,
    IN_PERIOD,
    ORDER_FACT_SQL,
    ROW_KEYS,
    SERIES_KEYS,
    SOLD_ITEMS,
    finite,
    date_spine,
)


def _null_counts(table: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, column_name, (SELECT count(*) FROM {table}) AS row_count,
           (count(*) OVER ())::INT AS column_count, null_count,
           null_count / (SELECT nullif(count(*), 0) FROM {table}) AS null_share
    FROM (UNPIVOT (
        SELECT count(*) - count(CASE WHEN typeof(COLUMNS(*)) <> 'DOUBLE' THEN COLUMNS(*)
                                     WHEN isfinite(try_cast(COLUMNS(*)::VARCHAR AS DOUBLE)) THEN COLUMNS(*) END)
        FROM {table}
    ) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
    """


NULL_PROFILE_SQL = f"WITH order_fact AS ({ORDER_FACT_SQL})" + "UNION ALL".join(
    map(
        _null_counts,
        [
            "shop_orders",
            "shop_order_items",
            "shop_products",
            "shop_customers",
            "order_fact",
        ],
    )
)

INTEGRITY_REPORT_SQL = "UNION ALL".join(
    f"""
    SELECT '{check_name}' AS check_name, count(*) AS checked_rows,
           count(*) FILTER (NOT EXISTS (FROM {related_table} o WHERE o.{join_key} = t.{join_key})) AS failed_rows,
           failed_rows / nullif(checked_rows, 0) AS failed_share
    FROM {table} t
    """
    for check_name, table, join_key, related_table in [
        ("orders_without_items", "shop_orders", "order_id", "shop_order_items"),
        ("orders_without_customer", "shop_orders", "customer_id", "shop_customers"),
        ("items_without_order", "shop_order_items", "order_id", "shop_orders"),
        ("items_without_product", "shop_order_items", "product_id", "shop_products"),
        ("products_without_sales", "shop_products", "product_id", "shop_order_items"),
        ("customers_without_orders", "shop_customers", "customer_id", "shop_orders"),
    ]
)

JOIN_RECONCILIATION_SQL = f"""
SELECT CASE WHEN i.order_id IS NULL OR i.product_id IS NULL THEN 'null_id'
            WHEN o.order_id IS NULL THEN 'unknown_order'
            WHEN ({IN_PERIOD}) IS NOT TRUE THEN 'outside_period'
            WHEN product_category_name IS NULL THEN 'no_category'
            WHEN customer_state IS NULL OR customer_city IS NULL THEN 'no_place'
            ELSE 'kept' END AS outcome,
       count(*) AS item_rows, count({finite("price")}) AS sales_amount,
       coalesce(sum({finite("price")}), 0) AS sales_value, coalesce(sum({finite("freight_value")}), 0) AS freight
FROM shop_order_items i
LEFT JOIN shop_orders o ON o.order_id = i.order_id
LEFT JOIN shop_products p ON p.product_id = i.product_id
LEFT JOIN shop_customers c ON c.customer_id = o.customer_id
GROUP BY ALL
"""

OUTLIER_PROFILE_SQL = "UNION ALL".join(
    f"""
    SELECT '{column}' AS column_name, len(v) AS value_count, v[1] AS min_value,
           v[ceil(len(v) / 4)::INT] AS q1, v[ceil(len(v) / 2)::INT] AS q2, v[ceil(3 * len(v) / 4)::INT] AS q3,
           v[-1] AS max_value, list_avg(v) AS mean_value,
           len(list_filter(v, lambda x: q1 - 1.5 * (q3 - q1) - x > 1e-6)) AS low_outliers,
           len(list_filter(v, lambda x: x - (q3 + 1.5 * (q3 - q1)) > 1e-6)) AS high_outliers
    FROM (SELECT coalesce(list({column} ORDER BY {column}), []) AS v FROM {table} WHERE isfinite({column}))
    """
    for table, column in [
        ("shop_order_items", "price"),
        ("shop_order_items", "freight_value"),
        ("shop_products", "product_weight_g"),
    ]
)

COLUMN_CARDINALITY_SQL = f"WITH fact AS ({ORDER_FACT_SQL})" + "UNION ALL".join(
    f"""
    SELECT '{column}' AS column_name, count({column}) AS value_count, count(DISTINCT {column}) AS distinct_count
    FROM fact
    """
    for column in [
        "order_id",
        "product_id",
        "customer_id",
        "order_status",
        *SERIES_KEYS.split(", "),
    ]
)

TOP_VALUE_SHARES_SQL = f"""
SELECT column_name,
       (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, column_value))::INT AS value_rank,
       column_value, count(*) AS value_count,
       count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS value_share
FROM (UNPIVOT ({ORDER_FACT_SQL}) ON order_status, {SERIES_KEYS} INTO NAME column_name VALUE column_value)
GROUP BY column_name, column_value
QUALIFY value_rank <= 10
"""

WEEKLY_RECORD_COUNTS_SQL = f"""
SELECT order_purchase_date, count(DISTINCT order_id) AS order_count, count(*) AS record_count
FROM ({ORDER_FACT_SQL})
WHERE order_purchase_date IS NOT NULL
GROUP BY ALL
"""

DAILY_DEMAND_SERIES_SQL = f"""
SELECT order_purchase_original_date, {SERIES_KEYS}, count(*) AS line_count,
       sum(sales_amount)::BIGINT AS units_sum, avg(sales_amount) AS units_mean,
       stddev_samp(sales_amount) AS units_stddev
FROM ({ORDER_FACT_SQL})
WHERE order_purchase_timestamp IS NOT NULL AND {HAS_SERIES}
GROUP BY ALL
"""

TOP_CATEGORIES_BY_CITY_SQL = f"""
SELECT customer_state, customer_city,
       (row_number() OVER (place ORDER BY count(*) DESC, product_category_name))::INT AS category_rank,
       product_category_name, count(*) AS units, count(*) / sum(count(*)) OVER place AS unit_share
FROM ({SOLD_ITEMS})
WHERE price IS NOT NULL
GROUP BY {SERIES_KEYS}
WINDOW place AS (PARTITION BY customer_state, customer_city)
QUALIFY category_rank <= 5
"""

SERIES_COVERAGE_SQL = f"""
WITH observed AS (
    SELECT {SERIES_KEYS}, min(order_purchase_date) AS first_week, max(order_purchase_date) AS last_week,
           (last_week - first_week)::INT AS span_days, count(*) AS row_count,
           count(*) FILTER (sales_amount_sum = 0) AS zero_weeks,
           count(*) FILTER (sales_amount_sum IS NULL) AS null_weeks
    FROM weekly_history
    GROUP BY {SERIES_KEYS}
), missing AS (
    FROM ({date_spine("weekly_history", "order_purchase_date", 7)}) ANTI JOIN weekly_history USING ({ROW_KEYS})
)
SELECT *, missing_weeks = 0 AND null_weeks = 0 AS is_complete
FROM (
    SELECT observed.*, count(order_purchase_date) AS missing_weeks,
           count(*) FILTER (order_purchase_date BETWEEN first_week AND last_week) AS inner_gaps
    FROM observed LEFT JOIN missing USING ({SERIES_KEYS})
    GROUP BY ALL
)
"""
