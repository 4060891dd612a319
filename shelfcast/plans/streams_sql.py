"""DuckDB SQL equivalents of the ``shelfcast.plans.streams`` queries, run in batch over the full input."""

from shelfcast.plans.accuracy_sql import ERROR_METRICS, PAIRS
from shelfcast.plans.corrections_sql import UPSERT_ORDERS_SQL
from shelfcast.plans.demand_sql import ROW_KEYS, SOLD_ITEMS
from shelfcast.plans.drift_sql import DRIFT_GAUGES_SQL

STREAM_DRIFT_SQL = DRIFT_GAUGES_SQL

STREAM_WEEKLY_DEMAND_SQL = f"""
SELECT {ROW_KEYS}, count(*) AS item_rows, count(price) AS sales_amount_sum,
       coalesce(sum(price), 0) AS sales_value_sum, coalesce(sum(freight_value), 0) AS freight_sum
FROM ({SOLD_ITEMS})
GROUP BY ALL
"""

STREAM_ORDER_UPSERT_SQL = f"SELECT * EXCLUDE change FROM ({UPSERT_ORDERS_SQL})"

STREAM_FORECAST_ACCURACY_SQL = f"""
SELECT product_category_name, method, count(*) AS row_count, max(order_purchase_date) AS last_week,
       {ERROR_METRICS}
FROM ({PAIRS})
GROUP BY ALL
"""
