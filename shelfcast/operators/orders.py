"""Build the flagged order-line fact table from the raw shop tables.

The product and customer tables grow over time, so no join here uses a broadcast hint: Spark broadcasts a side
while it is small and shuffles it otherwise. Both sides of every join are read directly from a shuffle, which
lets adaptive query execution split a skewed product, customer or order key across many tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_format,
    dayofmonth,
    lit,
    month,
    pmod,
    row_number,
    to_date,
    when,
    year,
)

from shelfcast.columns import (
    CATEGORY,
    CITY,
    DAY,
    MONTH,
    PURCHASED_AT,
    SERIES_KEYS,
    WEEK,
)
from shelfcast.functions.dates import (
    minute_of_day,
    month_start,
    week_start,
    is_in_period,
)
from shelfcast.functions.values import finite_or_null, finite_sum, flag, all_not_null
from shelfcast.operators.holidays import add_holiday
from shelfcast.settings import MODELLING_PERIOD, Period, Selection
from shelfcast.sources.tables import ShopTables

# Statuses of orders that were not approved. They still count as demand.
REJECTED_STATUSES = ("unavailable", "canceled")

_PURCHASE_ORDER = (PURCHASED_AT, "order_id", "product_id")
_CLIENT_SALTS = 65_536


def roll_up_items(items: DataFrame) -> DataFrame:
    """Aggregate units, value and freight per order and product. A unit is an item row with a finite price."""
    return (
        items.filter(all_not_null("order_id", "product_id"))
        .groupBy("order_id", "product_id")
        .agg(
            count(finite_or_null("price")).alias("sales_amount"),
            finite_sum("price").alias("sales_value"),
            finite_sum("freight_value").alias("freight"),
        )
    )


def add_purchase_dates(orders: DataFrame) -> DataFrame:
    """Add the purchase date, its week start (Monday) and its month start."""
    return orders.withColumns(
        {
            DAY: to_date(PURCHASED_AT),
            WEEK: week_start(PURCHASED_AT),
            MONTH: month_start(PURCHASED_AT),
        }
    )


def add_calendar_features(orders: DataFrame) -> DataFrame:
    """Add the year, month, day of the month, weekday name and minute of the day of the purchase."""
    return orders.withColumns(
        {
            "year": year(PURCHASED_AT),
            "month": month(PURCHASED_AT),
            "day_of_month": dayofmonth(PURCHASED_AT),
            "weekday": date_format(to_date(PURCHASED_AT), "EEEE"),
            "daytime_in_minutes": minute_of_day(PURCHASED_AT),
        }
    )


def filter_to_period(shop: ShopTables, period: Period) -> ShopTables:
    """Return the shop tables with orders filtered to those purchased in the period."""
    return shop._replace(orders=shop.orders.filter(is_in_period(PURCHASED_AT, period)))


def is_selected(selection: Selection) -> Column:
    """Return a predicate matching rows in both the selected categories and the selected cities."""
    condition = lit(True)
    for column, allowed_values in (
        (CATEGORY, selection.categories),
        (CITY, selection.cities),
    ):
        if allowed_values is not None:
            condition &= col(column).isin(list(allowed_values))
    return condition


def order_lines(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per order and product, with purchase dates. An empty order gets one row with a null product."""
    products = products.withColumn(
        "product_weight_g", finite_or_null("product_weight_g")
    )
    lines = roll_up_items(items).join(products, "product_id", "left")
    return add_purchase_dates(orders.join(lines, "order_id", "left"))


def order_fact(shop: ShopTables, keep: Sequence[str] = ()) -> DataFrame:
    """Enrich order lines with the customer's location. Unmatched products and customers have null attributes.

    ``keep`` lists additional order columns to include in the output.
    """
    orders = shop.orders.join(shop.customers, "customer_id", "left")
    return order_lines(orders, shop.items, shop.products).select(
        "order_id",
        "product_id",
        "customer_id",
        "order_status",
        PURCHASED_AT,
        DAY,
        WEEK,
        MONTH,
        "sales_amount",
        "sales_value",
        "freight",
        "product_weight_g",
        *SERIES_KEYS,
        *keep,
    )


def sold_items(shop: ShopTables, period: Period = MODELLING_PERIOD) -> DataFrame:
    """Return the period's item rows that belong to a series, with their purchase dates and series keys.

    Totals need no roll-up per order and product, so using these rows avoids a shuffle of the largest table.
    """
    orders = filter_to_period(shop, period).orders.join(shop.customers, "customer_id")
    items = shop.items.join(shop.products, "product_id").join(orders, "order_id")
    return add_purchase_dates(items.filter(all_not_null(*SERIES_KEYS)))


def sales_totals() -> list[Column]:
    """Return aggregate expressions for units sold and sales value over item rows."""
    return [
        count(finite_or_null("price")).alias("sales_amount_sum"),
        finite_sum("price").alias("sales_value_sum"),
    ]


def flag_new_clients(fact: DataFrame) -> DataFrame:
    """Add ``flag_new_client``: 1 on a customer's first line in each category, 0 otherwise or if a key is null.

    The data can be heavily skewed towards one customer, so lines are first ranked within salted partitions.
    Only the first line of each partition takes part in the final ranking.
    """
    salted = fact.withColumn(
        "salt", pmod(F.hash("order_id", "product_id"), lit(_CLIENT_SALTS))
    )
    purchase_window = Window.partitionBy("customer_id", CATEGORY, "salt").orderBy(
        *_PURCHASE_ORDER
    )
    is_first = row_number().over(purchase_window) == 1
    with_unsalted_candidates = salted.withColumn("salt", when(~is_first, col("salt")))
    is_new = is_first & col("salt").isNull() & all_not_null("customer_id", *SERIES_KEYS)
    return with_unsalted_candidates.withColumn("flag_new_client", flag(is_new)).drop(
        "salt"
    )


def build_flagged_order_fact(
    shop: ShopTables,
    extra_holidays: DataFrame,
    period: Period = MODELLING_PERIOD,
    holiday_on: str = DAY,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build the period's order fact table with calendar features and the approval and holiday flags.

    ``holiday_on`` is the date column to look up in the holiday calendar: the purchase day, or ``WEEK`` to
    flag whole weeks that begin with a holiday.
    """
    lines = add_calendar_features(order_fact(filter_to_period(shop, period), keep))
    is_rejected = col("order_status").isin(*REJECTED_STATUSES)
    return add_holiday(
        lines.withColumn("flag_approved_order", 1 - flag(is_rejected)),
        extra_holidays,
        holiday_on,
    )
