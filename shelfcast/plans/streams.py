"""Queries that run a streaming job over all available input and return its output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import zeroifnull
from pyspark.sql.streaming import StreamingQuery

from shelfcast.functions.errors import rmse
from shelfcast.jobs.corrections import CURRENT_ORDERS, MONTH_PARTITION
from shelfcast.jobs.monitor import DRIFT_GAUGES, MODEL_GAUGES
from shelfcast.jobs.register import register_saved_model
from shelfcast.jobs.score import UPLOAD_PREDICTIONS
from shelfcast.jobs.split import store_snapshots
from shelfcast.jobs.train import model_folder, train_model
from shelfcast.operators.baselines import ACTUAL
from shelfcast.operators.feed import FEED_FIELDS
from shelfcast.plans.features import BACKFILL_DATES
from shelfcast.plans.modelling import train_default_model
from shelfcast.settings import SPLIT_DATE
from shelfcast.sources import files
from shelfcast.sources.schemas import Table
from shelfcast.sources.tables import read_or_empty, table_path
from shelfcast.sources.workspace import new_run_dir
from shelfcast.streaming.accuracy import METHOD_ACCURACY, track_accuracy
from shelfcast.streaming.drift import watch_drift, watch_model
from shelfcast.streaming.orders import (
    WEEKLY_SALES,
    merge_arriving_orders,
    total_arriving_items,
)
from shelfcast.streaming.scoring import score_arriving_uploads


def stream_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the uploads and score every row of the valid ones with the saved model."""
    model = train_default_model(spark, data_dir)
    return _run_stream_to_completion(
        spark, data_dir, score_arriving_uploads, UPLOAD_PREDICTIONS, model=model
    ).drop("file_name")


def stream_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all snapshot rows and return the drift gauges."""
    return _run_stream_to_completion(spark, data_dir, watch_drift, DRIFT_GAUGES)


def stream_model_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill four weekly snapshots, train and register a model, and return its monitoring gauges."""
    run_dir = new_run_dir(spark, "monitor")
    snapshot_dir = files.join(run_dir, "snapshots")
    store_snapshots(spark, data_dir, snapshot_dir, BACKFILL_DATES)
    holdout_rmse = (
        train_model(spark, data_dir, run_dir)
        .agg(zeroifnull(rmse(ACTUAL, "forecast")))
        .first()[0]
    )
    register_saved_model(
        spark, model_folder(run_dir), run_dir, SPLIT_DATE, holdout_rmse
    )
    return _run_stream_to_completion(
        spark, snapshot_dir, watch_model, MODEL_GAUGES, model=run_dir
    )


def stream_weekly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all order items and return weekly units, sales value and freight per series."""
    return _run_stream_to_completion(
        spark, data_dir, total_arriving_items, WEEKLY_SALES
    ).drop("batch_id", MONTH_PARTITION)


def stream_order_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order feed and return the orders table after all upserts."""
    return _run_stream_to_completion(
        spark, data_dir, merge_arriving_orders, CURRENT_ORDERS
    ).select(*FEED_FIELDS, "feed_id")


def stream_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all forecasts and actuals and return accuracy metrics per method and category."""
    return _run_stream_to_completion(spark, data_dir, track_accuracy, METHOD_ACCURACY)


def _run_stream_to_completion(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., StreamingQuery],
    output_table: Table,
    **options: object
) -> DataFrame:
    output_dir = new_run_dir(spark, "stream")
    job(spark, data_dir, output_dir, interval=None, **options).awaitTermination()
    return read_or_empty(
        spark, table_path(output_dir, output_table.name), output_table.schema
    )
