from datetime import date, datetime, timedelta

import pytest

from shelfcast.columns import CATEGORY, DAY, MONTH, WEEK
from shelfcast.operators import orders
from shelfcast.sources.schemas import CUSTOMERS, EXTRA_HOLIDAYS, ITEMS, ORDERS, PRODUCTS
from shelfcast.sources.tables import ShopTables
from tests.support import column, create_df

NOON = datetime(2018, 3, 6, 12)


def make_shop_tables(spark, order_rows, item_rows=()) -> ShopTables:
    return ShopTables(
        create_df(spark, ORDERS, order_rows),
        create_df(spark, ITEMS, item_rows),
        create_df(
            spark,
            PRODUCTS,
            [
                ("ball", "toys", 300.0),
                ("doll", "toys", 200.0),
                ("pan", "kitchen", 900.0),
            ],
        ),
        create_df(
            spark, CUSTOMERS, [("ana", "SP", "sao paulo"), ("bia", None, "sao paulo")]
        ),
    )


def test_roll_up_items_counts_one_unit_per_priced_row(spark):
    item_rows = [("o", "ball", 10.0, 1.0)] * 2 + [
        ("o", "doll", None, 2.0),
        ("o", "pan", float("nan"), None),
    ]
    aggregated_df = orders.roll_up_items(
        create_df(spark, ITEMS, [*item_rows, (None, "ball", 5.0, 1.0)])
    )
    assert sorted(aggregated_df.collect()) == [
        ("o", "ball", 2, 20.0, 2.0),
        ("o", "doll", 0, 0.0, 2.0),
        ("o", "pan", 0, 0.0, 0.0),
    ]


def test_weeks_start_on_monday(spark):
    order_rows = [
        ("a", None, None, datetime(2017, 1, 1, 23, 59, 59)),
        ("b", None, None, datetime(2018, 5, 7)),
    ]
    calendar_df = orders.add_calendar_features(
        orders.add_purchase_dates(create_df(spark, ORDERS, order_rows))
    )
    assert sorted(
        calendar_df.select(DAY, WEEK, MONTH, "weekday", "daytime_in_minutes").collect()
    ) == [
        (date(2017, 1, 1), date(2016, 12, 26), date(2017, 1, 1), "Sunday", 1439),
        (date(2018, 5, 7), date(2018, 5, 7), date(2018, 5, 1), "Monday", 0),
    ]


def test_order_fact_keeps_one_row_for_order_without_items(spark):
    (row,) = orders.flag_new_clients(
        orders.order_fact(make_shop_tables(spark, [("o", "ana", "paid", NOON)]))
    ).collect()
    assert (row.order_id, row.product_id, row[CATEGORY], row.flag_new_client) == (
        "o",
        None,
        None,
        0,
    )


def test_only_exact_canceled_and_unavailable_statuses_are_unapproved(spark):
    statuses = ["delivered", "canceled", "unavailable", None, "Canceled"]
    tables = make_shop_tables(
        spark,
        [
            (str(order_id), "ana", status, NOON)
            for order_id, status in enumerate(statuses)
        ],
    )
    order_fact_df = orders.build_flagged_order_fact(
        tables, create_df(spark, EXTRA_HOLIDAYS, [])
    )
    assert column(order_fact_df, "flag_approved_order", "order_id") == [1, 0, 0, 1, 1]


@pytest.mark.parametrize(("holiday_on", "flags"), [(DAY, [0, 1, 1]), (WEEK, [1, 0, 0])])
def test_holidays_match_on_purchase_date_or_week_start(spark, holiday_on, flags):
    days = [datetime(2017, 5, 3), datetime(2017, 9, 7), NOON]
    tables = make_shop_tables(
        spark,
        [(str(order_id), "ana", "paid", day) for order_id, day in enumerate(days)],
    )
    holidays_df = create_df(
        spark, EXTRA_HOLIDAYS, [(NOON.date(), "fair"), (NOON.date(), None)]
    )
    assert (
        column(
            orders.build_flagged_order_fact(tables, holidays_df, holiday_on=holiday_on),
            "flag_holiday",
            "order_id",
        )
        == flags
    )


def test_high_volume_customer_is_flagged_new_once_per_category(spark, many_tasks):
    order_rows = [
        (f"o{i:03}", "ana", "paid", NOON - timedelta(days=i // 2)) for i in range(300)
    ]
    order_rows.append(("x", "bia", "paid", NOON))
    item_rows = [
        (order[0], product, 1.0, 0.0)
        for order in order_rows
        for product in ("ball", "doll", "pan")
    ]
    flagged_df = orders.flag_new_clients(
        orders.order_fact(make_shop_tables(spark, order_rows, item_rows))
    )
    new_client_df = flagged_df.filter("flag_new_client = 1").select(
        "order_id", "product_id"
    )
    assert sorted(new_client_df.collect()) == [("o298", "ball"), ("o298", "pan")]
