"""The review: five reports for a split date and period, stored by date, and their headline figures."""

from collections.abc import Callable
from datetime import date
from functools import partial
from inspect import signature

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfcast.columns import PURCHASED_AT, SERIES_WEEK_KEYS
from shelfcast.functions.dates import is_in_period
from shelfcast.operators.orders import sold_items
from shelfcast.plans.accuracy import baseline_backtest, peak_demand_errors
from shelfcast.plans.drift import drift_by_category, train_validation_drift
from shelfcast.plans.profiling import top_categories_by_city
from shelfcast.session import run_in_parallel
from shelfcast.settings import MODELLING_PERIOD, SPLIT_DATE, WORKFLOW_SPLIT_DATE, Period
from shelfcast.sources.schemas import BIGINT, DATE, DOUBLE, STRING, Table, build_schema
from shelfcast.sources.tables import (
    read_or_empty,
    read_shop_tables,
    table_path,
    write_table,
)
from shelfcast.sources.workspace import new_run_dir, materialize_as_parquet

# Each report's query, and the aggregate over its rows that is its headline.
HEADLINE_METRICS = {
    drift_by_category: "count_if(drifted)",
    train_validation_drift: "count_if(drifted)",
    baseline_backtest: "avg(rmse)",
    peak_demand_errors: "sum(IF(regime = 'peak', row_count, 0))",
    top_categories_by_city: "sum(units)",
}
REPORTS = {query.__name__: query for query in HEADLINE_METRICS}

REVIEW_HEADLINES = Table(
    "review_headlines",
    build_schema(split_date=DATE, report=STRING, row_count=BIGINT, headline=DOUBLE),
)

FULL_HISTORY_PERIOD = Period(date(2016, 10, 1), date(2018, 10, 31))


def review_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headlines of two stored reviews: the standard one, and a later one over the whole history."""
    output = new_run_dir(spark, "review")
    sold = store_sold_items(spark, data_dir, MODELLING_PERIOD, FULL_HISTORY_PERIOD)
    store_review(spark, data_dir, output, sold=sold)
    return store_review(
        spark, data_dir, output, WORKFLOW_SPLIT_DATE, FULL_HISTORY_PERIOD, sold=sold
    )


def store_sold_items(spark: SparkSession, source: str, *periods: Period) -> DataFrame:
    """Join the raw tables once for all reports on these periods, and keep the columns that those need."""
    span = Period(
        min(period.first_day for period in periods),
        max(period.last_day for period in periods),
    )
    sold = sold_items(read_shop_tables(spark, source), span)
    return materialize_as_parquet(
        sold.select(PURCHASED_AT, *SERIES_WEEK_KEYS, "price"), "sold-items"
    )


def store_review(
    spark: SparkSession,
    source: str,
    output: str,
    split_date: date = SPLIT_DATE,
    period: Period = MODELLING_PERIOD,
    report: str | None = None,
    *,
    sold: DataFrame | None = None,
) -> DataFrame:
    """Store all reports, or the named one, under the split date, and return the headlines of all stored reviews.

    Each report's rows carry the period as ``first_day`` and ``last_day``. Other split dates stay as they are.
    Several reviews in one program can share ``sold``, the result of ``store_sold_items`` for all their periods.
    """
    settings = {"split_date": split_date, "period": period}
    if sold is None and not report:
        sold = store_sold_items(spark, source, period)
    if sold is not None:
        settings["sold"] = sold.filter(is_in_period(PURCHASED_AT, period))

    def store(query: Callable[..., DataFrame]) -> None:
        rows = query(
            spark,
            source,
            **{
                name: settings[name]
                for name in settings.keys() & signature(query).parameters
            },
        )
        rows = rows.withColumns(
            {"first_day": lit(period.first_day), "last_day": lit(period.last_day)}
        )
        stored = write_table(rows, output, query.__name__, split_date=split_date)
        headline = stored.selectExpr(
            "count(*)", f"IF(count(*) > 0, double({HEADLINE_METRICS[query]}), NULL)"
        )
        headline = headline.toDF("row_count", "headline")
        write_table(
            headline,
            output,
            REVIEW_HEADLINES.name,
            split_date=split_date,
            report=query.__name__,
        )

    run_in_parallel(
        spark,
        (
            partial(store, query)
            for query in ([REPORTS[report]] if report else HEADLINE_METRICS)
        ),
    )
    return read_or_empty(
        spark, table_path(output, REVIEW_HEADLINES.name), REVIEW_HEADLINES.schema
    )
