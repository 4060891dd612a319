"""Queries that monitor model predictions on the current and previous validation snapshots."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import SERIES_WEEK_KEYS, UNITS
from shelfcast.jobs.monitor import log_metrics, monitor
from shelfcast.jobs.split import import_snapshots
from shelfcast.operators import residuals
from shelfcast.operators.ordering import take_first_rows
from shelfcast.operators.reshape import nullify_non_finite
from shelfcast.operators.sides import mark_overlap, pair_dates, select_snapshot_sides
from shelfcast.plans.drift import load_snapshot_sides
from shelfcast.plans.modelling import train_default_model
from shelfcast.settings import SPLIT_DATE
from shelfcast.sources.schemas import VALIDATION_SNAPSHOTS
from shelfcast.sources.snapshots import MissingSnapshotError, read_validation_sets
from shelfcast.sources.tables import create_empty_df
from shelfcast.sources.workspace import new_run_dir

PREVIEW_ROWS = 5


def preview_rows(
    spark: SparkSession, data_dir: str, split_date: date = SPLIT_DATE
) -> DataFrame:
    """Return the first five rows of the current snapshot, ordered by week and series."""
    current_df = read_validation_sets(spark, data_dir, [split_date])
    return take_first_rows(
        current_df.select(*SERIES_WEEK_KEYS, UNITS, "prediction", "target"),
        SERIES_WEEK_KEYS,
        PREVIEW_ROWS,
    )


def snapshot_pair_scan(
    spark: SparkSession, data_dir: str, split_date: date = SPLIT_DATE
) -> DataFrame:
    """Import the logged snapshots, read back the current and previous ones, and flag keys present in both."""
    snapshot_dir = new_run_dir(spark, "snapshots")
    try:
        import_snapshots(spark, data_dir, snapshot_dir)
        snapshots_df = read_validation_sets(spark, snapshot_dir, pair_dates(split_date))
    except MissingSnapshotError:
        snapshots_df = create_empty_df(spark, VALIDATION_SNAPSHOTS.schema)
    sides_df = select_snapshot_sides(snapshots_df, split_date)
    selected_df = sides_df.select(
        "side", "split_date", *SERIES_WEEK_KEYS, UNITS, "prediction", "target"
    )
    return mark_overlap(nullify_non_finite(selected_df))


def log_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log each split date's overall and per-category RMSE and MAPE, and return the logged metrics."""
    return log_metrics(spark, data_dir, new_run_dir(spark, "metrics"))


def regression_quality(
    spark: SparkSession, data_dir: str, split_date: date = SPLIT_DATE
) -> DataFrame:
    """Compute regression error metrics for the current and previous snapshots."""
    return residuals.quality(_load_residuals(spark, data_dir, split_date))


def residual_series(
    spark: SparkSession, data_dir: str, split_date: date = SPLIT_DATE
) -> DataFrame:
    """Compare predicted and actual demand by week."""
    return residuals.weekly_residuals(_load_residuals(spark, data_dir, split_date))


def error_histogram(
    spark: SparkSession, data_dir: str, split_date: date = SPLIT_DATE
) -> DataFrame:
    """Compute a 20-bin error histogram, using the same bin edges for both snapshots."""
    return residuals.histogram(_load_residuals(spark, data_dir, split_date))


def error_quantiles(
    spark: SparkSession, data_dir: str, split_date: date = SPLIT_DATE
) -> DataFrame:
    """Compare error quantiles with normal quantiles (Q-Q) to show skew and heavy tails."""
    return residuals.compute_qq_quantiles(_load_residuals(spark, data_dir, split_date))


def error_segments(
    spark: SparkSession, data_dir: str, split_date: date = SPLIT_DATE
) -> DataFrame:
    """Summarize errors for the bottom 5% of residuals (underestimates), the top 5% (overestimates) and the rest."""
    return residuals.summarize_segment_errors(
        residuals.add_segments(_load_residuals(spark, data_dir, split_date))
    )


def error_bias_by_feature(
    spark: SparkSession, data_dir: str, split_date: date = SPLIT_DATE
) -> DataFrame:
    """Summarize each feature by error segment to show where the model under- or overestimates."""
    return residuals.summarize_segment_features(
        residuals.add_segments(_load_residuals(spark, data_dir, split_date))
    )


def monitor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monitoring job with the saved model and return its summary for each snapshot."""
    return monitor(
        spark,
        data_dir,
        new_run_dir(spark, "monitor"),
        train_default_model(spark, data_dir),
    )


def _load_residuals(spark: SparkSession, data_dir: str, split_date: date) -> DataFrame:
    return residuals.add_residuals(load_snapshot_sides(spark, data_dir, split_date))
