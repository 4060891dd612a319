"""Update the drift gauges as snapshots arrive, either in a snapshot store or as rows of a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from shelfcast.jobs.monitor import DRIFT_GAUGES, MODEL_GAUGES, refresh_gauges
from shelfcast.settings import SNAPSHOT_INTERVAL
from shelfcast.sources import files
from shelfcast.sources.schemas import VALIDATION_SNAPSHOTS, Table
from shelfcast.sources.snapshots import PUBLISHED_SNAPSHOTS
from shelfcast.sources.tables import (
    table_exists,
    read_table_stream,
    table_path,
    write_partitions,
)
from shelfcast.streaming.runner import start_stream

HOURLY = "1 hour"


def watch_drift(
    spark: SparkSession,
    source: str,
    output: str,
    model: str | None = None,
    interval: str | None = HOURLY,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start a stream that refreshes the drift gauges for each changed pair of snapshots, hourly by default.

    ``source`` is a snapshot store, or a directory whose ``validation_snapshots`` table receives rows. Exact tests
    need the full snapshot, so rows are persisted by split date; a late row only causes the two pairs that contain
    it to be reprocessed. If ``model`` is given, its predictions are tested instead of any logged ones.
    """
    if table_exists(spark, source, PUBLISHED_SNAPSHOTS):
        return _start_snapshot_stream(
            spark, source, output, DRIFT_GAUGES, model, interval, files_per_batch
        )
    received_dir = files.join(output, "received")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        path = table_path(received_dir, VALIDATION_SNAPSHOTS.name)
        write_partitions(
            batch_df.withColumn("batch_id", lit(batch_id)),
            path,
            "split_date",
            "batch_id",
        )
        _refresh_affected_pairs(
            spark, batch_df, received_dir, output, DRIFT_GAUGES, model
        )

    snapshots_df = read_table_stream(
        spark, source, VALIDATION_SNAPSHOTS, files_per_batch
    )
    return start_stream(snapshots_df, "drift", output, process_batch, interval)


def watch_model(
    spark: SparkSession,
    source: str,
    output: str,
    model: str,
    interval: str | None = HOURLY,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start a stream that scores a store's new or rewritten snapshots and updates ``model_gauges``, hourly by default.

    Each refresh uses the current Production model for the store's target. No model is retrained.
    """
    return _start_snapshot_stream(
        spark, source, output, MODEL_GAUGES, model, interval, files_per_batch
    )


def _start_snapshot_stream(
    spark: SparkSession,
    store_dir: str,
    output: str,
    gauge_table: Table,
    model: str | None,
    interval: str | None,
    files_per_batch: int | None,
) -> StreamingQuery:
    """Stream the store's log of completed writes, so no micro-batch sees features without their labels."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        _refresh_affected_pairs(spark, batch_df, store_dir, output, gauge_table, model)

    published_df = read_table_stream(
        spark, store_dir, PUBLISHED_SNAPSHOTS, files_per_batch
    )
    return start_stream(published_df, gauge_table.name, output, process_batch, interval)


def _refresh_affected_pairs(
    spark: SparkSession,
    changed_df: DataFrame,
    source: str,
    output: str,
    gauge_table: Table,
    model: str | None,
) -> None:
    date_rows = (
        changed_df.select("split_date").distinct().dropna().collect()
    )  # Safe to collect: one row per date.
    if date_rows:
        current_dates = sorted(
            {
                day
                for (split_date,) in date_rows
                for day in (split_date, split_date + SNAPSHOT_INTERVAL)
            }
        )
        refresh_gauges(spark, source, output, gauge_table, current_dates, model)
