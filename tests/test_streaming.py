"""Test that each stream matches its batch result despite out-of-order rows, a restart and a replayed micro-batch."""

import random
from collections.abc import Callable
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from shelfcast.jobs.corrections import CURRENT_ORDERS, REJECTED_LINES
from shelfcast.jobs.monitor import DRIFT_GAUGES, publish_gauges
from shelfcast.jobs.register import register_saved_model
from shelfcast.jobs.score import score_table, score_uploads
from shelfcast.operators.feed import FEED_FIELDS
from shelfcast.plans import streams_sql
from shelfcast.plans.corrections_sql import PARSE_ORDER_FEED_SQL
from shelfcast.sources import schemas
from shelfcast.sources.schemas import Table
from shelfcast.sources.tables import read_table, table_path
from shelfcast.streaming import accuracy, drift, orders, runner
from tests.support import (
    Stop,
    assert_matches_sql,
    assert_same_rows,
    append_data_file,
    connect_duckdb,
    read_stored_rows,
)

# These inputs are partitioned, as large tables would be; the others are flat directories of files.
PARTITION_COLUMNS = {
    schemas.VALIDATION_SNAPSHOTS.name: "split_date",
    schemas.ISSUED_FORECASTS.name: "method",
}


@pytest.fixture
def run_with_a_stop(spark, data_dir, source, output, monkeypatch) -> Callable:
    """Run a job on part of its input, fail it before the batch commits, then append the rest and restart it."""

    def start_failing_stream(stream, name, directory, handle_batch, interval):
        def handle_batch_then_fail(batch_df, batch_id):
            handle_batch(batch_df, batch_id)
            raise Stop

        return runner.start_stream(
            stream, name, directory, handle_batch_then_fail, interval
        )

    def append_rows(table: Table, rows: list[dict]) -> None:
        partition_col = PARTITION_COLUMNS.get(table.name)
        if partition_col is None:
            append_data_file(source, table, rows)
            return
        for value in {row[partition_col] for row in rows}:
            append_data_file(
                source,
                table,
                [row for row in rows if row[partition_col] == value],
                **{partition_col: value},
            )

    def run(
        job,
        streaming_tables: list[Table],
        static_tables: tuple[Table, ...] = (),
        is_late=None,
        **options,
    ) -> None:
        rng = random.Random(5)
        late_rows = []
        for table in streaming_tables:
            rows = read_stored_rows(data_dir, table.name)
            flagged_rows = [
                (is_late(row) if is_late else rng.random() < 0.5, row) for row in rows
            ]
            append_rows(table, [row for late, row in flagged_rows if not late])
            late_rows.append([row for late, row in flagged_rows if late])
        for table in static_tables:
            Path(table_path(source, table.name)).symlink_to(
                table_path(data_dir, table.name)
            )

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="Stop"
        ):
            patch.setattr(f"{job.__module__}.start_stream", start_failing_stream)
            job(spark, source, output, interval=None, **options).awaitTermination()
        for table, rows in zip(streaming_tables, late_rows):
            append_rows(table, rows)
        # The first restart replays the failed batch; the second processes any remaining input.
        for _ in range(2):
            job(spark, source, output, interval=None, **options).awaitTermination()

    return run


def test_weekly_sales(spark, data_dir, output, run_with_a_stop):
    run_with_a_stop(
        orders.total_arriving_items,
        [schemas.ITEMS],
        (schemas.ORDERS, schemas.PRODUCTS, schemas.CUSTOMERS),
    )
    totals_df = read_table(spark, output, orders.WEEKLY_SALES).drop(
        "batch_id", "purchase_month"
    )
    assert_matches_sql(totals_df, streams_sql.STREAM_WEEKLY_DEMAND_SQL, data_dir)


def test_order_feed(spark, data_dir, output, run_with_a_stop):
    run_with_a_stop(
        orders.merge_arriving_orders, [schemas.ORDER_FEED], (schemas.ORDERS,)
    )
    merged_df = read_table(spark, output, CURRENT_ORDERS).select(
        *FEED_FIELDS, "feed_id"
    )
    assert_matches_sql(merged_df, streams_sql.STREAM_ORDER_UPSERT_SQL, data_dir)
    assert_same_rows(
        [
            (row["feed_id"], row["verdict"])
            for row in read_stored_rows(output, REJECTED_LINES)
        ],
        connect_duckdb(data_dir)
        .sql(
            f"SELECT feed_id, verdict FROM ({PARSE_ORDER_FEED_SQL}) WHERE verdict <> 'ok'"
        )
        .fetchall(),
    )


def test_forecast_accuracy(spark, data_dir, output, run_with_a_stop):
    run_with_a_stop(
        accuracy.track_accuracy, [schemas.ISSUED_FORECASTS, schemas.WEEKLY_HISTORY]
    )
    metrics_df = read_table(spark, output, accuracy.METHOD_ACCURACY)
    assert_matches_sql(metrics_df, streams_sql.STREAM_FORECAST_ACCURACY_SQL, data_dir)


def test_late_snapshot_rows_update_drift_for_both_adjacent_pairs(
    spark, data_dir, output, run_with_a_stop
):
    def is_late(row: dict) -> bool:
        return (
            row["split_date"] == date(2018, 5, 8)
            and row["order_purchase_date"].month > 6
        )

    run_with_a_stop(drift.watch_drift, [schemas.VALIDATION_SNAPSHOTS], is_late=is_late)
    assert_matches_sql(
        read_table(spark, output, DRIFT_GAUGES), streams_sql.STREAM_DRIFT_SQL, data_dir
    )


def test_running_stream_ingests_new_files(spark, source, output):
    append_data_file(source, schemas.ORDERS_WITH_NOTES, [("o", "ana", "new")])
    query = orders.merge_arriving_orders(spark, source, output, interval="1 second")
    try:
        for feed_id, day, status in [(1, 2, "shipped"), (2, 1, "paid")]:
            append_data_file(
                source,
                schemas.ORDER_FEED,
                [(feed_id, datetime(2018, 6, day), "f.csv", f"o,ana,{status},,")],
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert read_table(spark, output, CURRENT_ORDERS).select(
        "order_status", "feed_id"
    ).collect() == [("shipped", 1)]
