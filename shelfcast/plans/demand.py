"""Queries that build the order fact table and daily and weekly demand from the raw shop tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfcast.columns import CATEGORY_WEEK_KEYS, DAY, MONTH, SERIES_WEEK_KEYS, WEEK
from shelfcast.jobs.ingest import export_weekly_series
from shelfcast.jobs.prepare import prepare_demand
from shelfcast.operators import demand, gaps, holidays, measures, orders
from shelfcast.settings import MODELLING_PERIOD, Period
from shelfcast.sources.schemas import ITEMS, ORDERS, WEEKLY_HISTORY
from shelfcast.sources.tables import read_extra_holidays, read_shop_tables, read_table
from shelfcast.sources.workspace import materialize, new_run_dir


def order_item_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units, sales value and freight by order and product."""
    return orders.roll_up_items(read_table(spark, data_dir, ITEMS))


def order_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join orders to items, products and customers, preserving every order."""
    return orders.order_fact(read_shop_tables(spark, data_dir))


def holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the national and extra holidays for the years spanned by the orders."""
    return holidays.holiday_calendar(
        read_table(spark, data_dir, ORDERS), read_extra_holidays(spark, data_dir)
    )


def order_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calendar features per order, with holiday flags for the purchase date and the week start (Monday)."""
    calendar_df = holiday_calendar(spark, data_dir).withColumnRenamed(
        "holiday_date", "order_purchase_date"
    )
    orders_df = orders.add_calendar_features(
        orders.add_purchase_dates(read_table(spark, data_dir, ORDERS))
    )
    flagged_df = holidays.add_holiday(orders_df, calendar_df, DAY)
    return holidays.add_holiday(
        flagged_df, calendar_df, WEEK, suffix="_week_start"
    ).select(
        *(
            "order_id",
            DAY,
            WEEK,
            MONTH,
            "year",
            "month",
            "day_of_month",
            "weekday",
            "daytime_in_minutes",
        ),
        *("holiday", "flag_holiday", "flag_holiday_week_start"),
    )


def flagged_order_fact(
    spark: SparkSession, data_dir: str, period: Period = MODELLING_PERIOD
) -> DataFrame:
    """Return the order lines in the modelling period with approval, holiday and new-client flags."""
    return orders.flag_new_clients(
        _load_flagged_order_fact(spark, data_dir, period)
    ).select(
        *("order_id", "product_id", "customer_id", *SERIES_WEEK_KEYS),
        *("year", "month", "day_of_month", "daytime_in_minutes"),
        *("flag_approved_order", "flag_holiday", "flag_new_client"),
        *("sales_amount", "sales_value", "freight", "product_weight_g"),
    )


def weekly_demand(
    spark: SparkSession, data_dir: str, period: Period = MODELLING_PERIOD
) -> DataFrame:
    """Aggregate the 26 demand measures by week, category and location."""
    return measures.OrderLines(
        _load_flagged_order_fact(spark, data_dir, period)
    ).measures(SERIES_WEEK_KEYS)


def weekly_national_demand(
    spark: SparkSession, data_dir: str, period: Period = MODELLING_PERIOD
) -> DataFrame:
    """Aggregate the 26 demand measures by week and category across all locations."""
    return measures.OrderLines(
        _load_flagged_order_fact(spark, data_dir, period)
    ).measures(CATEGORY_WEEK_KEYS)


def demand_summary(
    spark: SparkSession, data_dir: str, period: Period = MODELLING_PERIOD
) -> DataFrame:
    """Compute the order line count and the 26 demand measures over the whole modelling period."""
    order_lines = measures.OrderLines(_load_flagged_order_fact(spark, data_dir, period))
    return order_lines.measures([]).select(
        lit(order_lines.row_count).cast("long").alias("row_count"), "*"
    )


def approx_weekly_medians(
    spark: SparkSession, data_dir: str, period: Period = MODELLING_PERIOD
) -> DataFrame:
    """Approximate the five national weekly medians in a single pass using quantile sketches."""
    tables = orders.filter_to_period(read_shop_tables(spark, data_dir), period)
    order_lines_df = orders.add_calendar_features(
        orders.order_lines(tables.orders, tables.items, tables.products)
    )
    return measures.approximate_medians(order_lines_df, CATEGORY_WEEK_KEYS)


def weekly_demand_filled(
    spark: SparkSession, data_dir: str, period: Period = MODELLING_PERIOD
) -> DataFrame:
    """Return gap-filled weekly series for all categories and locations."""
    return gaps.fill_weeks(
        materialize(weekly_demand(spark, data_dir, period)),
        read_extra_holidays(spark, data_dir),
    )


def daily_demand_filled(
    spark: SparkSession, data_dir: str, period: Period = MODELLING_PERIOD
) -> DataFrame:
    """Return gap-filled daily units and sales value for all categories and locations."""
    daily_df = materialize(
        demand.sales_by(
            orders.sold_items(read_shop_tables(spark, data_dir), period), DAY
        )
    )
    return gaps.fill_sales(daily_df, DAY, step_days=1)


def fill_week_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add missing weeks to the weekly history and fill missing sales with zero."""
    return gaps.repair_weeks(read_table(spark, data_dir, WEEKLY_HISTORY))


def prepare_weekly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the preparation job for the best sellers and return their stored weekly series."""
    return prepare_demand(spark, data_dir, new_run_dir(spark, "prepare"))


def observed_weekly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the preparation job without gap filling, joining holidays on the week start (Monday)."""
    return prepare_demand(
        spark, data_dir, new_run_dir(spark, "prepare"), fill_gaps=False, holiday_on=WEEK
    )


def export_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the weekly sales of computer accessories in Sao Paulo as CSV, and return the rows."""
    output_dir = new_run_dir(spark, "export")
    return export_weekly_series(
        spark, data_dir, output_dir, "informatica_acessorios", "sao paulo"
    )


def _load_flagged_order_fact(
    spark: SparkSession, data_dir: str, period: Period
) -> DataFrame:
    return orders.build_flagged_order_fact(
        read_shop_tables(spark, data_dir), read_extra_holidays(spark, data_dir), period
    )
