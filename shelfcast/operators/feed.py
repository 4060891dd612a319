"""Parse and upsert the feed of late-arriving orders and corrections. Each raw CSV line is a full order record."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    get,
    lit,
    row_number,
    struct,
    transform,
    when,
)

from shelfcast.columns import PURCHASED_AT
from shelfcast.functions.csv_text import (
    field_text,
    is_well_formed,
    split_fields,
    parse_strict_timestamp,
)
from shelfcast.operators.reshape import filter_by_batch_keys
from shelfcast.sources.schemas import ORDERS

OK = "ok"

# The fields of a feed line, in order.
FEED_FIELDS = ("order_id", "customer_id", "order_status", PURCHASED_AT, "order_note")

KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"


def parse_feed(feed: DataFrame) -> DataFrame:
    """Add each line's validation ``verdict`` and, if it is ``ok``, its five typed fields. Bad lines never fail the job.

    Rejected lines are marked ``blank``, ``malformed``, ``header``, ``missing_id`` or ``bad_timestamp``.
    """
    line = col("csv_line")
    fields = when(
        is_well_formed(line, len(FEED_FIELDS)),
        transform(split_fields(line), field_text),
    )
    raw_fields = {name: get("fields", index) for index, name in enumerate(FEED_FIELDS)}
    typed_fields = {
        **raw_fields,
        PURCHASED_AT: parse_strict_timestamp(raw_fields[PURCHASED_AT]),
    }
    validation_status = (
        when(line.isNull() | (line == ""), "blank")
        .when(col("fields").isNull(), "malformed")
        .when(raw_fields["order_id"] == "order_id", "header")
        .when(raw_fields["order_id"].isNull(), "missing_id")
        .when(
            raw_fields[PURCHASED_AT].isNotNull() & typed_fields[PURCHASED_AT].isNull(),
            "bad_timestamp",
        )
        .otherwise(OK)
    )
    return (
        feed.withColumn("fields", fields)
        .withColumn("verdict", validation_status)
        .withColumns(
            {name: when(is_ok(), value) for name, value in typed_fields.items()}
        )
        .drop("fields")
    )


def is_ok() -> Column:
    """Return a predicate matching the ``parse_feed`` rows that passed validation."""
    return col("verdict") == OK


def filter_accepted_lines(parsed: DataFrame) -> DataFrame:
    """Return the valid, typed orders from ``parse_feed`` with their feed ID and arrival time."""
    return parsed.filter(is_ok()).select("feed_id", "received_at", *FEED_FIELDS)


def filter_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the raw lines rejected by ``parse_feed``, with the reason in ``verdict``."""
    return parsed.filter(~is_ok()).select(
        "feed_id", "received_at", "file_name", "csv_line", "verdict"
    )


def get_latest_lines(accepted: DataFrame) -> DataFrame:
    """Return the latest line per order by ``received_at``, breaking ties by highest ``feed_id``.

    Spark keeps one line per order in each task before the shuffle, so frequently resent orders cause no skew.
    """
    newest_first = Window.partitionBy("order_id").orderBy(
        desc("received_at"), desc("feed_id")
    )
    return (
        accepted.withColumn("age", row_number().over(newest_first))
        .filter("age = 1")
        .drop("age")
    )


def add_feed_metadata(orders: DataFrame) -> DataFrame:
    """Initialise the feed lineage columns on exported orders, marking them as unchanged with no source line."""
    return orders.select(
        *FEED_FIELDS,
        lit(KEPT).alias("change"),
        lit(None).cast("long").alias("feed_id"),
        lit(None).cast("timestamp_ntz").alias("received_at"),
    )


def get_pending_changes(orders: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return each order's latest line if it is newer than the stored version, dropping stale and duplicate lines.

    Each row has its ``change`` type and the ``previous`` version of the order, null for a new order.
    ``previous`` omits ``order_note``, by far the widest column, so that it is pruned from the scan.
    """
    matched_orders = filter_by_batch_keys(
        orders.drop("order_note"), accepted, "order_id"
    )
    previous = matched_orders.select("order_id", struct("*").alias("previous"))
    is_newer = "previous.feed_id IS NULL OR (received_at, feed_id) > (previous.received_at, previous.feed_id)"
    was_exported = col("previous.change").isin(KEPT, UPDATED)
    return (
        get_latest_lines(accepted)
        .join(previous, "order_id", "left")
        .filter(is_newer)
        .withColumn("change", when(was_exported, UPDATED).otherwise(INSERTED))
    )


def apply_changes(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert ``get_pending_changes`` rows into ``orders``. Each change overwrites every field, even with nulls."""
    columns = [*FEED_FIELDS, "change", "feed_id", "received_at"]
    return (
        orders.join(changes, "order_id", "left_anti")
        .select(*columns)
        .union(changes.select(*columns))
    )


def get_changed_order_versions(changes: DataFrame) -> DataFrame:
    """Return the before and after versions of the orders from ``get_pending_changes``, without ``order_note``."""
    before = changes.filter("previous IS NOT NULL").select("previous.*")
    return before.select(*ORDERS.schema.names).union(
        changes.select(*ORDERS.schema.names)
    )


def get_all_order_versions(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Return all orders before and after ``apply_changes``, without ``order_note``. Unchanged orders appear once.

    ``holds_before`` and ``holds_after`` flag whether a row is valid before and after the upsert.
    """
    changed_ids = changes.select("order_id", lit(True).alias("is_changed")).distinct()
    existing = orders.join(changed_ids, "order_id", "left").selectExpr(
        *ORDERS.schema.names,
        "true AS holds_before",
        "is_changed IS NULL AS holds_after",
    )
    return existing.union(changes.selectExpr(*ORDERS.schema.names, "false", "true"))
