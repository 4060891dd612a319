"""Combine the baseline and current monitoring datasets into one DataFrame, labelled by a ``side`` column."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, lit, when

from shelfcast.columns import SERIES_WEEK_KEYS
from shelfcast.settings import SNAPSHOT_INTERVAL

BASELINE = "baseline"
CURRENT = "current"


def pair_dates(current_date: date) -> list[date]:
    """Return the split dates of the baseline and current snapshots."""
    return [current_date - SNAPSHOT_INTERVAL, current_date]


def all_pair_dates(current_dates: Iterable[date]) -> list[date]:
    """Return the sorted, deduplicated ``pair_dates`` of several snapshots."""
    return sorted(
        {
            split_date
            for current_date in current_dates
            for split_date in pair_dates(current_date)
        }
    )


def union_sides(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Union two DataFrames with the same columns, labelling each row with its ``side``."""
    return baseline.withColumn("side", lit(BASELINE)).unionByName(
        current.withColumn("side", lit(CURRENT))
    )


def select_snapshot_sides(snapshots: DataFrame, current_date: date) -> DataFrame:
    """Select the snapshots for ``current_date`` and the previous week in one scan, labelled by ``side``."""
    side = when(col("split_date") == current_date, CURRENT).otherwise(BASELINE)
    return snapshots.filter(
        col("split_date").isin(pair_dates(current_date))
    ).withColumn("side", side)


def mark_overlap(sides: DataFrame) -> DataFrame:
    """Add ``in_both``: whether the same week and series appears on both sides. Overlapping rows mask drift."""
    return sides.withColumn(
        "in_both", count("*").over(Window.partitionBy(*SERIES_WEEK_KEYS)) > 1
    )
