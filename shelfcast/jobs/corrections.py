"""Merge late-arriving orders and corrections from the feed into the orders and weekly demand tables.

Both tables are partitioned by month, and only the affected partitions are rewritten.
"""

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shelfcast.columns import PURCHASED_AT, SERIES_KEYS, SERIES_WEEK_KEYS, WEEK
from shelfcast.functions.dates import month_label
from shelfcast.operators import feed
from shelfcast.operators.measures import LineVersions, OrderLines
from shelfcast.operators.orders import build_flagged_order_fact, sold_items
from shelfcast.operators.reshape import broadcast_if_small, union_by_name
from shelfcast.session import run_in_parallel
from shelfcast.settings import MODELLING_PERIOD, Period
from shelfcast.sources.partitioned import PartitionedTable
from shelfcast.sources.schemas import (
    BIGINT,
    CUSTOMERS,
    EXTRA_HOLIDAYS,
    ITEMS,
    ORDER_FEED,
    ORDERS_BY_WEEK,
    ORDERS_WITH_NOTES,
    PRODUCTS,
    STRING,
    TIMESTAMP,
)
from shelfcast.sources.tables import (
    table_exists,
    read_extra_holidays,
    read_or_empty,
    read_shop_tables,
    read_table,
    list_table_files,
    table_path,
    write_table,
)
from shelfcast.sources.workspace import materialize, materialize_with_count

MONTH_PARTITION = "purchase_month"

ACCEPTED_LINES = "accepted_feed_lines"
REJECTED_LINES = "refused_feed_lines"
INCLUDED_FILES = "weekly_demand_files"
CURRENT_ORDERS = ORDERS_WITH_NOTES.extended(
    "current_orders",
    change=STRING,
    feed_id=BIGINT,
    received_at=TIMESTAMP,
    purchase_month=STRING,
)
CURRENT_WEEKLY_DEMAND = ORDERS_BY_WEEK.extended(
    "current_weekly_demand", purchase_month=STRING
)

_STATES = ("holds_before", "holds_after")


def sort_feed(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Parse the order feed into typed and quarantine tables. Returns every line with its validation result."""
    parsed = materialize(feed.parse_feed(read_table(spark, source, ORDER_FEED)))
    _write_feed_lines(parsed, output)
    return parsed


def merge_orders(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Merge the order feed into the orders table, initialized from the export. Returns the merged table."""
    orders, accepted = _load_orders_and_accepted_lines(spark, source, output)
    merge_lines(orders, accepted)
    return orders.read()


def refresh_demand(
    spark: SparkSession, source: str, output: str, period: Period = MODELLING_PERIOD
) -> DataFrame:
    """Merge the order feed and incrementally refresh weekly demand, with the same result as a full rebuild.

    A manifest tracks the processed input files. Only series with changed orders or new item files are rebuilt.
    A different period, or any other change to the item, product, customer or holiday files, forces a full rebuild.

    The weekly table is written first. Changes stay pending until the orders and the manifest are also written,
    so a run interrupted at any point can safely be retried.
    """
    # List files before reading the tables, so a file that arrives in between is reprocessed rather than missed.
    input_files = materialize(_list_input_files(spark, source, period))
    shop = read_shop_tables(spark, source)
    extra_holidays = read_extra_holidays(spark, source)
    orders, accepted = _load_orders_and_accepted_lines(spark, source, output)
    changes = materialize(feed.get_pending_changes(orders.read(), accepted))
    merged = shop._replace(orders=feed.apply_changes(orders.read(), changes))
    weekly = PartitionedTable(spark, output, CURRENT_WEEKLY_DEMAND, MONTH_PARTITION)

    manifest = read_or_empty(
        spark, table_path(output, INCLUDED_FILES), input_files.schema
    )
    new_files = input_files.exceptAll(manifest)
    is_item_file = col("table_name") == ITEMS.name
    if (
        weekly.is_created()
        and manifest.exceptAll(input_files)
        .union(new_files.filter(~is_item_file))
        .isEmpty()
    ):
        changed_dfs = [
            sold_items(
                shop._replace(orders=feed.get_changed_order_versions(changes)), period
            )
        ]
        if late_files := [row.path for row in new_files.collect()]:
            changed_dfs.append(
                sold_items(
                    merged._replace(items=read_table(spark, source, ITEMS, late_files)),
                    period,
                )
            )
        stale_series = _find_stale_series(changed_dfs)
        history = OrderLines(
            build_flagged_order_fact(merged, extra_holidays, period).join(
                stale_series, list(SERIES_KEYS), "left_semi"
            )
        )
    else:
        write_table(input_files.limit(0), output, INCLUDED_FILES)
        # Join the raw tables once, and reuse the result for the initial build and to find and rebuild stale series.
        versions = shop._replace(
            orders=feed.get_all_order_versions(orders.read(), changes)
        )
        joined = LineVersions(
            build_flagged_order_fact(versions, extra_holidays, period, keep=_STATES),
            _STATES,
        )
        weekly.create(
            _add_month_partition(
                joined.lines("holds_before").measures(SERIES_WEEK_KEYS), WEEK
            )
        )
        stale_series = _find_stale_series([joined.changed_weeks()])
        history = joined.lines("holds_after")

    _rebuild_series(weekly, stale_series, history)
    _store_changes(orders, changes)
    write_table(input_files, output, INCLUDED_FILES)
    return weekly.read().drop(MONTH_PARTITION)


def open_orders(spark: SparkSession, source: str, output: str) -> PartitionedTable:
    """Open the orders table in ``output``, creating it from the export in ``source`` on first use."""
    orders = PartitionedTable(spark, output, CURRENT_ORDERS, MONTH_PARTITION)
    if not orders.is_created():
        orders.create(
            _add_month_partition(
                feed.add_feed_metadata(read_table(spark, source, ORDERS_WITH_NOTES))
            )
        )
    return orders


def accept_lines(lines: DataFrame, output: str, **partition: object) -> DataFrame:
    """Parse raw feed lines, write the accepted and rejected tables, and return the accepted lines."""
    return _write_feed_lines(materialize(feed.parse_feed(lines)), output, **partition)


def merge_lines(orders: PartitionedTable, accepted: DataFrame) -> None:
    """Merge accepted feed lines into the orders table. Handles out-of-order and duplicate lines."""
    _store_changes(
        orders, materialize(feed.get_pending_changes(orders.read(), accepted))
    )


def _load_orders_and_accepted_lines(
    spark: SparkSession, source: str, output: str
) -> tuple[PartitionedTable, DataFrame]:
    ingest_feed = partial(accept_lines, read_table(spark, source, ORDER_FEED), output)
    orders, accepted = run_in_parallel(
        spark, [partial(open_orders, spark, source, output), ingest_feed]
    )
    return orders, accepted


def _write_feed_lines(parsed: DataFrame, output: str, **partition: object) -> DataFrame:
    write_table(feed.filter_rejected_lines(parsed), output, REJECTED_LINES, **partition)
    return write_table(
        feed.filter_accepted_lines(parsed), output, ACCEPTED_LINES, **partition
    )


def _store_changes(orders: PartitionedTable, changes: DataFrame) -> None:
    months = orders.partitions_of(
        _add_month_partition(feed.get_changed_order_versions(changes))
    )
    orders.replace(
        months, _add_month_partition(feed.apply_changes(orders.read(months), changes))
    )


def _list_input_files(spark: SparkSession, source: str, period: Period) -> DataFrame:
    """List the input files for weekly demand, excluding orders, each tagged with its table name and the period."""
    tables = [
        ITEMS,
        PRODUCTS,
        CUSTOMERS,
        *([EXTRA_HOLIDAYS] if table_exists(spark, source, EXTRA_HOLIDAYS) else []),
    ]
    listings = (
        list_table_files(spark, source, table).withColumn("table_name", lit(table.name))
        for table in tables
    )
    return union_by_name(listings).withColumns(
        {name: lit(day) for name, day in asdict(period).items()}
    )


def _find_stale_series(changed_dfs: list[DataFrame]) -> DataFrame:
    """Return the series that gain or lose changed orders or late items, each with its earliest affected week.

    Later weeks are also stale, because a customer's first purchase may have changed. Earlier weeks are unaffected.
    """
    affected_weeks = union_by_name(df.select(*SERIES_WEEK_KEYS) for df in changed_dfs)
    first_weeks = affected_weeks.groupBy(*SERIES_KEYS).agg(
        F.min(WEEK).alias("stale_from")
    )
    return broadcast_if_small(*materialize_with_count(first_weeks))


def _rebuild_series(
    weekly: PartitionedTable, stale_series: DataFrame, history: OrderLines
) -> None:
    """Recompute and overwrite stale weeks. The new-client flag requires the full history of each stale series."""
    is_stale = col(WEEK) >= col("stale_from")

    def filter_stale_weeks(rows: DataFrame) -> DataFrame:
        return (
            rows.join(stale_series, list(SERIES_KEYS))
            .filter(is_stale)
            .drop("stale_from")
        )

    rebuilt = materialize(
        _add_month_partition(
            history.measures(SERIES_WEEK_KEYS, filter_stale_weeks), WEEK
        )
    )
    months = weekly.partitions_of(
        rebuilt.unionByName(filter_stale_weeks(weekly.read()))
    )
    unchanged = (
        weekly.read(months)
        .join(stale_series, list(SERIES_KEYS), "left")
        .filter(~is_stale.eqNullSafe(True))
    )
    weekly.replace(months, rebuilt.unionByName(unchanged.drop("stale_from")))


def _add_month_partition(rows: DataFrame, date_col: str = PURCHASED_AT) -> DataFrame:
    return rows.withColumn(MONTH_PARTITION, month_label(date_col))
