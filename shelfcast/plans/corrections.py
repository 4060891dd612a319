"""Queries over the feed of late-arriving orders and corrections."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs.corrections import merge_orders, refresh_demand, sort_feed
from shelfcast.operators.feed import FEED_FIELDS
from shelfcast.sources.workspace import new_run_dir


def parse_order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed line's validation verdict, with typed order fields for valid lines."""
    return sort_feed(spark, data_dir, new_run_dir(spark, "feed")).select(
        "feed_id", "verdict", *FEED_FIELDS
    )


def upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the stored orders and return the latest version of each order."""
    orders = merge_orders(spark, data_dir, new_run_dir(spark, "orders"))
    return orders.select(*FEED_FIELDS, "change", "feed_id")


def refresh_weekly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the weeks affected by the feed and return the updated weekly demand table."""
    return refresh_demand(spark, data_dir, new_run_dir(spark, "refresh"))
