"""Queries that detect drift in the logged validation snapshots and the weekly history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import CATEGORY, NUMERIC_FEATURES
from shelfcast.jobs.alerts import update_alerts
from shelfcast.jobs.monitor import publish_gauges
from shelfcast.operators import drift
from shelfcast.operators.gauges import estimate_cdf_gaps
from shelfcast.operators.labels import is_training, is_validation
from shelfcast.operators.restatements import detect_restatements
from shelfcast.operators.sides import union_sides, select_snapshot_sides
from shelfcast.settings import SPLIT_DATE
from shelfcast.sources.schemas import WEEKLY_HISTORY
from shelfcast.sources.snapshots import read_validation_sets
from shelfcast.sources.tables import read_table
from shelfcast.sources.workspace import new_run_dir


def drift_ks(
    spark: SparkSession, data_dir: str, split_date: date = SPLIT_DATE
) -> DataFrame:
    """Run the two-sample Kolmogorov-Smirnov test on each numeric column."""
    return drift.kolmogorov_smirnov(load_snapshot_sides(spark, data_dir, split_date))


def drift_wasserstein(
    spark: SparkSession, data_dir: str, split_date: date = SPLIT_DATE
) -> DataFrame:
    """Compute the Wasserstein distance for each numeric column, normalized by the baseline standard deviation."""
    return drift.wasserstein(load_snapshot_sides(spark, data_dir, split_date))


def drift_chi_square(
    spark: SparkSession, data_dir: str, split_date: date = SPLIT_DATE
) -> DataFrame:
    """Run the chi-square test on each string or low-cardinality column."""
    return drift.chi_square(load_snapshot_sides(spark, data_dir, split_date))


def drift_z_test(
    spark: SparkSession, data_dir: str, split_date: date = SPLIT_DATE
) -> DataFrame:
    """Run the two-proportion Z-test on each column with at most two distinct values."""
    return drift.two_proportion_z(load_snapshot_sides(spark, data_dir, split_date))


def drift_jensen_shannon(
    spark: SparkSession, data_dir: str, split_date: date = SPLIT_DATE
) -> DataFrame:
    """Compute the Jensen-Shannon distance for each string or low-cardinality column."""
    return drift.jensen_shannon(load_snapshot_sides(spark, data_dir, split_date))


def column_drift_report(
    spark: SparkSession, data_dir: str, split_date: date = SPLIT_DATE
) -> DataFrame:
    """Report drift for each column, selecting the test by data type, cardinality and sample size."""
    return drift.column_drift(load_snapshot_sides(spark, data_dir, split_date))


def drift_by_category(
    spark: SparkSession, data_dir: str, split_date: date = SPLIT_DATE
) -> DataFrame:
    """Report column drift per category to locate the source of a distribution shift."""
    return drift.column_drift(
        load_snapshot_sides(spark, data_dir, split_date), by=[CATEGORY]
    )


def train_validation_drift(
    spark: SparkSession, data_dir: str, split_date: date = SPLIT_DATE
) -> DataFrame:
    """Test the weekly measures for drift between the training and validation sets."""
    weekly_df = read_table(spark, data_dir, WEEKLY_HISTORY)
    train_df = weekly_df.filter(is_training(split_date))
    validation_df = weekly_df.filter(is_validation(split_date))
    return drift.column_drift(union_sides(train_df, validation_df))


def drift_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish gauge metrics for each snapshot's share of drifted columns relative to the previous week."""
    return publish_gauges(spark, data_dir, new_run_dir(spark, "gauges"))


def drift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the alert job and return when column-level and dataset-level drift started and resolved."""
    return update_alerts(spark, data_dir, new_run_dir(spark, "alerts"))


def snapshot_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect input values that changed between consecutive snapshots for the same week and series."""
    return detect_restatements(
        read_validation_sets(spark, data_dir), [*NUMERIC_FEATURES, "target"]
    )


def approx_numeric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the maximum CDF difference per numeric column and snapshot pair using sketches."""
    return estimate_cdf_gaps(read_validation_sets(spark, data_dir))


def load_snapshot_sides(
    spark: SparkSession, data_dir: str, split_date: date
) -> DataFrame:
    """Load the current snapshot for ``split_date`` and the baseline snapshot from one week earlier."""
    return select_snapshot_sides(read_validation_sets(spark, data_dir), split_date)
