from datetime import date, datetime
from pathlib import Path

import pytest

from shelfcast.columns import CITY, UNITS, WEEK
from shelfcast.jobs import corrections
from shelfcast.settings import Period
from shelfcast.sources import partitioned
from shelfcast.sources.schemas import (
    CUSTOMERS,
    ITEMS,
    ORDER_FEED,
    ORDERS_WITH_NOTES,
    PRODUCTS,
)
from shelfcast.sources.tables import table_path
from tests.support import Stop, append_data_file, executed_plans, stop

# Week, city, units and new client ratio after "o1" is reassigned to Bia and "late" is inserted.
EXPECTED_REFRESHED_ROWS = [
    (date(2018, 1, 1), "santos", 1, 1.0),
    (date(2018, 3, 5), "sao paulo", 1, 1.0),
    (date(2018, 4, 2), "santos", 1, 0.0),
    (date(2018, 5, 7), "sao paulo", 1, 0.0),
]
EXPECTED_MERGED_ROWS = [
    ("late", "inserted", 3),
    ("o0", "kept", None),
    ("o1", "updated", 1),
    ("o2", "kept", None),
]


@pytest.fixture
def shop(source) -> str:
    orders = [
        ("o0", "bia", "paid", datetime(2018, 1, 2), None),
        ("o1", "ana", "paid", datetime(2018, 2, 6), "call first"),
        ("o2", "ana", "paid", datetime(2018, 3, 6), None),
    ]
    append_data_file(source, ORDERS_WITH_NOTES, orders)
    append_data_file(
        source,
        ITEMS,
        [(order_id, "ball", 10.0, 1.0) for order_id in ("o0", "o1", "o2", "late")],
    )
    append_data_file(source, PRODUCTS, [("ball", "toys", 300.0)])
    append_data_file(
        source, CUSTOMERS, [("ana", "SP", "sao paulo"), ("bia", "SP", "santos")]
    )
    feed_rows = [
        (1, datetime(2018, 6, 2), "f.csv", "o1,bia,paid,2018-04-03 10:00:00,"),
        (2, datetime(2018, 6, 1), "f.csv", "o1,ana,canceled,2018-02-06 00:00:00,older"),
        (3, datetime(2018, 6, 1), "f.csv", "late,ana,paid,2018-05-08 10:00:00,"),
        (4, datetime(2018, 6, 3), "f.csv", "o2,broken"),
    ]
    append_data_file(source, ORDER_FEED, feed_rows)
    return source


def refresh(spark, source_dir, output_dir) -> list:
    weekly_df = corrections.refresh_demand(spark, source_dir, output_dir)
    return sorted(weekly_df.select(WEEK, CITY, UNITS, "flag_new_client_mean").collect())


def merge(spark, source_dir, output_dir) -> list:
    return sorted(
        corrections.merge_orders(spark, source_dir, output_dir)
        .select("order_id", "change", "feed_id")
        .collect()
    )


def list_data_files(output_dir: str, table_name: str) -> set[Path]:
    return set(
        Path(table_path(output_dir, table_name)).glob("purchase_month=*/*/*.parquet")
    )


def test_merge_recovers_from_write_failure_and_is_idempotent(
    spark, shop, output, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(partitioned, "write_partitions", stop)
        merge(spark, shop, output)
    assert merge(spark, shop, output) == EXPECTED_MERGED_ROWS
    files_before = list_data_files(output, corrections.CURRENT_ORDERS.name)
    assert merge(spark, shop, output) == EXPECTED_MERGED_ROWS
    assert list_data_files(output, corrections.CURRENT_ORDERS.name) == files_before


def test_refresh_recovers_from_failure_between_table_writes(
    spark, shop, output, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(corrections, "_store_changes", stop)
        refresh(spark, shop, output)
    assert refresh(spark, shop, output) == EXPECTED_REFRESHED_ROWS
    files_before = list_data_files(output, corrections.CURRENT_WEEKLY_DEMAND.name)
    assert refresh(spark, shop, output) == EXPECTED_REFRESHED_ROWS
    assert (
        list_data_files(output, corrections.CURRENT_WEEKLY_DEMAND.name) == files_before
    )


def test_correction_rewrites_only_affected_month_partitions(spark, shop, output):
    refresh(spark, shop, output)
    files_before = list_data_files(output, corrections.CURRENT_WEEKLY_DEMAND.name)
    append_data_file(
        shop, ORDER_FEED, [(5, datetime(2018, 6, 9), "g.csv", "late,ana,paid,,")]
    )
    assert refresh(spark, shop, output) == EXPECTED_REFRESHED_ROWS[:-1]
    replaced_files = files_before - list_data_files(
        output, corrections.CURRENT_WEEKLY_DEMAND.name
    )
    assert {path.parents[1].name for path in replaced_files} == {
        "purchase_month=2018-05"
    }


def test_refresh_counts_late_arriving_items_and_products(spark, shop, output):
    refresh(spark, shop, output)
    files_before = list_data_files(output, corrections.CURRENT_WEEKLY_DEMAND.name)
    append_data_file(
        shop, ITEMS, [("late", "ball", 10.0, 1.0), ("o0", "kite", 5.0, 1.0)]
    )
    expected_with_late_item = [
        *EXPECTED_REFRESHED_ROWS[:-1],
        (date(2018, 5, 7), "sao paulo", 2, 0.0),
    ]
    assert refresh(spark, shop, output) == expected_with_late_item
    replaced_files = files_before - list_data_files(
        output, corrections.CURRENT_WEEKLY_DEMAND.name
    )
    assert {path.parents[1].name for path in replaced_files} == {
        "purchase_month=2018-05"
    }

    append_data_file(shop, PRODUCTS, [("kite", "toys", 50.0)])
    assert refresh(spark, shop, output) == [
        (date(2018, 1, 1), "santos", 2, 0.5),
        *expected_with_late_item[1:],
    ]


def test_initial_build_and_refresh_join_items_only_once(spark, shop, output):
    with executed_plans(spark) as plans:
        assert refresh(spark, shop, output) == EXPECTED_REFRESHED_ROWS
    assert sum("price:double" in plan for plan in plans) == 1


def test_initial_refresh_counts_duplicate_orders_and_skips_null_keys(
    spark, shop, output
):
    orders = [
        ("o0", "bia", "paid", datetime(2018, 1, 2), None),
        ("o1", "ana", "paid", datetime(2018, 2, 6), None),
        ("anonymous", None, "paid", datetime(2018, 1, 2), None),
        ("undated", "bia", None, None, ""),
    ]
    append_data_file(shop, ORDERS_WITH_NOTES, orders)
    append_data_file(
        shop,
        ITEMS,
        [(order_id, "ball", 10.0, 1.0) for order_id in ("anonymous", "undated", None)]
        + [("o2", None)],
    )
    duplicate_order_rows = [
        (date(2018, 1, 1), "santos", 2, 0.5),
        (date(2018, 4, 2), "santos", 2, 0.0),
    ]
    assert refresh(spark, shop, output) == sorted(
        [*duplicate_order_rows, EXPECTED_REFRESHED_ROWS[1], EXPECTED_REFRESHED_ROWS[3]]
    )


def test_refresh_returns_empty_table_for_period_without_orders(spark, shop, output):
    assert corrections.refresh_demand(
        spark, shop, output, Period(date(2001, 1, 1), date(2001, 1, 31))
    ).isEmpty()
