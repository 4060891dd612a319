"""Incrementally update the orders and weekly sales tables from the order feed and item streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from shelfcast.columns import SERIES_WEEK_KEYS, WEEK
from shelfcast.functions.dates import month_label
from shelfcast.functions.values import finite_sum
from shelfcast.jobs.corrections import (
    MONTH_PARTITION,
    accept_lines,
    merge_lines,
    open_orders,
)
from shelfcast.operators.orders import sales_totals, sold_items
from shelfcast.operators.reshape import filter_by_batch_keys
from shelfcast.settings import MODELLING_PERIOD, Period
from shelfcast.sources.partitioned import PartitionedTable
from shelfcast.sources.schemas import (
    BIGINT,
    CUSTOMERS,
    DOUBLE,
    ITEMS,
    ORDER_FEED,
    ORDERS,
    PRODUCTS,
    STRING,
    define_series_table,
)
from shelfcast.sources.tables import ShopTables, read_table, read_table_stream
from shelfcast.sources.workspace import materialize
from shelfcast.streaming.runner import upsert_totals, start_stream

WEEKLY_SALES = define_series_table(
    "weekly_sales",
    item_rows=BIGINT,
    sales_amount_sum=BIGINT,
    sales_value_sum=DOUBLE,
    freight_sum=DOUBLE,
    batch_id=BIGINT,
    purchase_month=STRING,
)


def merge_arriving_orders(
    spark: SparkSession,
    source: str,
    output: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start a stream that upserts the order feed into the orders table. Older records never overwrite newer ones."""
    orders_table = open_orders(spark, source, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_lines(orders_table, accept_lines(batch_df, output, batch_id=batch_id))

    feed_df = read_table_stream(spark, source, ORDER_FEED, files_per_batch)
    return start_stream(feed_df, "orders", output, process_batch, interval)


def total_arriving_items(
    spark: SparkSession,
    source: str,
    output: str,
    period: Period = MODELLING_PERIOD,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start a stream that aggregates item rows into ``weekly_sales``: units, value and freight per week and series.

    The output table is the only state, so late items are always counted. Each micro-batch is joined to the current
    orders, products and customers in a batch plan, where Spark can split skewed keys. Orders and customers are
    first filtered to the batch's join keys, so shuffle size scales with the batch rather than the full history.
    """
    weekly_sales = PartitionedTable(spark, output, WEEKLY_SALES, MONTH_PARTITION)

    def process_batch(items_df: DataFrame, batch_id: int) -> None:
        orders_df, products_df, customers_df = (
            read_table(spark, source, t) for t in (ORDERS, PRODUCTS, CUSTOMERS)
        )
        orders_df = materialize(
            filter_by_batch_keys(orders_df.drop("order_status"), items_df, "order_id")
        )
        customers_df = filter_by_batch_keys(customers_df, orders_df, "customer_id")
        totals_df = (
            sold_items(
                ShopTables(orders_df, items_df, products_df, customers_df), period
            )
            .groupBy(*SERIES_WEEK_KEYS)
            .agg(
                count("*").alias("item_rows"),
                *sales_totals(),
                finite_sum("freight_value").alias("freight_sum")
            )
            .withColumn(MONTH_PARTITION, month_label(WEEK))
        )
        upsert_totals(weekly_sales, totals_df, SERIES_WEEK_KEYS, batch_id)

    return start_stream(
        read_table_stream(spark, source, ITEMS, files_per_batch),
        "sales",
        output,
        process_batch,
        interval,
    )
