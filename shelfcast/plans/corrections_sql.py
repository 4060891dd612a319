"""DuckDB SQL equivalents of the queries in ``shelfcast.plans.corrections``."""

from shelfcast.plans.demand_sql import WEEKLY_DEMAND_SQL

ORDER_FIELDS = (
    "order_id, customer_id, order_status, order_purchase_timestamp, order_note"
)

_CSV_LINE_PATTERN = ",".join(['("(?:[^"]|"")*"|[^",]*)'] * 5)

PARSE_ORDER_FEED_SQL = f"""
WITH matched AS (
    SELECT *, regexp_extract(csv_line, '^{_CSV_LINE_PATTERN}$', ['a', 'b', 'c', 'd', 'e']) AS m FROM order_feed
), unquoted AS (
    SELECT *, list_transform([m.a, m.b, m.c, m.d, m.e], lambda field:
        nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')) AS f
    FROM matched
), judged AS (
    SELECT *, try_strptime(f[4], '%Y-%m-%d %H:%M:%S') AS bought,
           CASE WHEN coalesce(csv_line, '') = '' THEN 'blank'
                WHEN NOT regexp_full_match(csv_line, '{_CSV_LINE_PATTERN}') THEN 'malformed'
                WHEN f[1] = 'order_id' THEN 'header'
                WHEN f[1] IS NULL THEN 'missing_id'
                WHEN f[4] IS DISTINCT FROM bought::VARCHAR THEN 'bad_timestamp'
                ELSE 'ok' END AS verdict
    FROM unquoted
)
SELECT feed_id, verdict, if(verdict = 'ok', f[1], NULL) AS order_id, if(verdict = 'ok', f[2], NULL) AS customer_id,
       if(verdict = 'ok', f[3], NULL) AS order_status,
       if(verdict = 'ok', bought, NULL) AS order_purchase_timestamp, if(verdict = 'ok', f[5], NULL) AS order_note
FROM judged
"""

UPSERT_ORDERS_SQL = f"""
WITH winners AS (
    FROM ({PARSE_ORDER_FEED_SQL}) JOIN order_feed USING (feed_id)
    WHERE verdict = 'ok'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC, feed_id DESC) = 1
)
SELECT {ORDER_FIELDS}, if(order_id IN (SELECT order_id FROM shop_orders), 'updated', 'inserted') AS change, feed_id
FROM winners
UNION ALL
SELECT {ORDER_FIELDS}, 'kept', NULL FROM shop_orders ANTI JOIN winners USING (order_id)
"""

REFRESH_WEEKLY_DEMAND_SQL = f"""
WITH merged AS ({UPSERT_ORDERS_SQL})
FROM (WITH shop_orders AS (FROM merged) {WEEKLY_DEMAND_SQL})
"""
