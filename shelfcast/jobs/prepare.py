"""Data preparation and feature engineering jobs that transform raw orders into model data."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import DAY
from shelfcast.operators.demand import weekly_demand_tables
from shelfcast.operators.features import model_data
from shelfcast.session import run_in_parallel
from shelfcast.settings import BEST_SELLERS, MODELLING_PERIOD, Period, Selection
from shelfcast.sources.schemas import (
    MODEL_DATA,
    NATIONAL_HISTORY,
    NATIONAL_ORDERS_BY_WEEK,
    ORDERS_BY_WEEK,
    WEEKLY_HISTORY,
)
from shelfcast.sources.tables import (
    table_exists,
    read_extra_holidays,
    read_shop_tables,
    read_table,
    write_table,
)


def prepare_demand(
    spark: SparkSession,
    source: str,
    output: str,
    period: Period = MODELLING_PERIOD,
    categories: Sequence[str] | None = BEST_SELLERS.categories,
    cities: Sequence[str] | None = BEST_SELLERS.cities,
    fill_gaps: bool = True,
    holiday_on: str = DAY,
) -> DataFrame:
    """Aggregate the raw shop tables into local and national weekly demand series.

    Writes ``orders_by_week`` and ``national_orders_by_week``, and returns the former. A rerun overwrites both.
    """
    demand = weekly_demand_tables(
        read_shop_tables(spark, source),
        read_extra_holidays(spark, source),
        period,
        Selection(categories, cities),
        fill_gaps,
        holiday_on,
    )
    local_df, _ = run_in_parallel(
        spark,
        [
            partial(write_table, demand.local, output, ORDERS_BY_WEEK.name),
            partial(write_table, demand.national, output, NATIONAL_ORDERS_BY_WEEK.name),
        ],
    )
    return local_df


def build_features(
    spark: SparkSession, source: str, output: str, skip_nulls: bool = True
) -> DataFrame:
    """Add national, lag and running mean features to the prepared series, and write ``model_data``."""
    weekly_df = read_table(spark, source, ORDERS_BY_WEEK)
    national_df = read_table(spark, source, NATIONAL_ORDERS_BY_WEEK)
    return write_table(
        model_data(weekly_df, national_df, skip_nulls), output, MODEL_DATA.name
    )


def read_model_data(spark: SparkSession, source: str) -> DataFrame:
    """Read ``model_data`` if it exists, otherwise compute the features from the weekly and national history."""
    if table_exists(spark, source, MODEL_DATA):
        return read_table(spark, source, MODEL_DATA)
    return model_data(
        read_table(spark, source, WEEKLY_HISTORY),
        read_table(spark, source, NATIONAL_HISTORY),
    )
