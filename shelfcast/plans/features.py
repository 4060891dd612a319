"""Queries that turn weekly series into features, labels and stored snapshots."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import LOCAL_TREND_INPUTS, SERIES_WEEK_KEYS, UNITS, target_name
from shelfcast.jobs.forecast import HORIZONS, labelled_from_orders
from shelfcast.jobs.prepare import read_model_data
from shelfcast.jobs.split import label_model_data, store_snapshots
from shelfcast.jobs.train import encode_model_data
from shelfcast.operators.features import add_calendar_lags, add_trend_features
from shelfcast.operators.labels import split_by_time, build_targets_by_horizon
from shelfcast.operators.reshape import nullify_non_finite
from shelfcast.settings import SNAPSHOT_INTERVAL, SPLIT_DATE
from shelfcast.sources.schemas import WEEKLY_HISTORY
from shelfcast.sources.snapshots import SNAPSHOT_KEY, SnapshotStore
from shelfcast.sources.tables import read_table
from shelfcast.sources.workspace import new_run_dir

BACKFILL_DATES = tuple(
    SPLIT_DATE + weeks * SNAPSHOT_INTERVAL for weeks in (-1, 0, 1, 2)
)


def build_model_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the weekly history with national measures and trends, returning the week and 153 features."""
    return read_model_data(spark, data_dir)


def training_set_from_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features, labels and the train/validation split for each gap-filled series from raw orders."""
    labelled_df = labelled_from_orders(spark, data_dir).withColumnRenamed(
        "target", target_name(1)
    )
    return split_by_time(labelled_df, SPLIT_DATE)


def calendar_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lag features by calendar week, so offsets stay correct when a series has missing weeks."""
    return add_calendar_lags(
        _read_trend_inputs(spark, data_dir), LOCAL_TREND_INPUTS
    ).drop(*LOCAL_TREND_INPUTS)


def historical_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each weekly value with the running mean of its series, ignoring nulls."""
    trends_df = add_trend_features(
        _read_trend_inputs(spark, data_dir),
        LOCAL_TREND_INPUTS,
        lags=(),
        skip_nulls=True,
    )
    return trends_df.drop(*LOCAL_TREND_INPUTS)


def multi_horizon_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build labels one to four rows ahead, each with a train/validation gap equal to its horizon."""
    return build_targets_by_horizon(
        read_table(spark, data_dir, WEEKLY_HISTORY), HORIZONS, SPLIT_DATE
    )


def target_and_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the split job and return the keys, units and label of the stored snapshot."""
    store = SnapshotStore(spark, new_run_dir(spark, "snapshots"))
    store_snapshots(spark, data_dir, store.folder, [SPLIT_DATE])
    snapshot_df = store.read([SPLIT_DATE]).select(*SNAPSHOT_KEY, UNITS, "target")
    return snapshot_df.withColumnRenamed("target", target_name(1))


def snapshot_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill four weekly snapshots, rewrite the third to simulate a rerun, and summarize the stored snapshots."""
    snapshot_dir = new_run_dir(spark, "snapshots")
    labelled_df = label_model_data(spark, data_dir)
    store_snapshots(spark, data_dir, snapshot_dir, BACKFILL_DATES, labelled=labelled_df)
    return store_snapshots(
        spark, data_dir, snapshot_dir, [BACKFILL_DATES[2]], labelled=labelled_df
    )


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the model data as numeric vectors, and report nulls and unseen levels per feature."""
    return encode_model_data(spark, data_dir, new_run_dir(spark, "encoding"))


def _read_trend_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return nullify_non_finite(
        read_table(spark, data_dir, WEEKLY_HISTORY).select(
            *SERIES_WEEK_KEYS, *LOCAL_TREND_INPUTS
        )
    )
