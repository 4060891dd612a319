"""Label generation and the time-based train/validation split."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, col, inline, lead, lit, struct, when

from shelfcast.columns import SERIES_KEYS, UNITS, WEEK

TRAIN = "train"
VALIDATION = "validation"
GAP = "gap"


def lead_in_series(
    column: str, horizon: int, keys: Sequence[str] = SERIES_KEYS
) -> Column:
    """Return the column's value ``horizon`` rows ahead in the series. One row is one week after gap filling."""
    if horizon < 1:
        raise ValueError(f"the horizon must be at least 1, not {horizon}")
    return lead(column, horizon).over(Window.partitionBy(*keys).orderBy(WEEK))


def add_target(
    weekly: DataFrame,
    column: str = UNITS,
    horizon: int = 1,
    name: str = "target",
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Add the label: the value of ``column`` ``horizon`` rows ahead, or null if that is past the end of the series."""
    return weekly.withColumn(name, lead_in_series(column, horizon, keys).cast("double"))


def is_training(split_date: date) -> Column:
    """Return a predicate matching weeks before the split date."""
    return col(WEEK) < split_date


def is_validation(split_date: date, horizon: int = 1) -> Column:
    """Return a predicate matching rows at least ``horizon`` weeks after the split date, to avoid label leakage."""
    return col(WEEK) >= split_date + timedelta(weeks=horizon)


def split_name(split_date: date, horizon: int = 1) -> Column:
    """Return the row's split: ``train``, ``validation`` or ``gap``."""
    return (
        when(is_training(split_date), TRAIN)
        .when(is_validation(split_date, horizon), VALIDATION)
        .otherwise(GAP)
    )


def split_by_time(labelled: DataFrame, split_date: date, horizon: int = 1) -> DataFrame:
    """Add ``split`` and drop rows in the gap between training and validation. Unlabelled rows are kept."""
    filtered = labelled.filter(
        is_training(split_date) | is_validation(split_date, horizon)
    )
    return filtered.withColumn("split", split_name(split_date, horizon))


def build_targets_by_horizon(
    weekly: DataFrame, horizons: Sequence[int], split_date: date, column: str = UNITS
) -> DataFrame:
    """Return one row per input row and horizon, with its target, target week and split."""
    labels = (
        struct(
            lit(horizon).alias("horizon"),
            lead_in_series(WEEK, horizon).alias("target_week"),
            lead_in_series(column, horizon).cast("double").alias("target"),
            split_name(split_date, horizon).alias("split"),
        )
        for horizon in horizons
    )
    return weekly.withColumn("labels", array(*labels)).select(
        WEEK, *SERIES_KEYS, inline("labels")
    )
