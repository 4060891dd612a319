"""Tests for rerunning the gauge, alert and review jobs after snapshots are added, updated or removed."""

from datetime import date, datetime

import pytest

from shelfcast.jobs import alerts
from shelfcast.jobs.monitor import publish_gauges
from shelfcast.operators.restatements import detect_restatements
from shelfcast.plans.review import REPORTS, store_review, store_sold_items
from shelfcast.settings import Period
from shelfcast.sources.schemas import (
    CUSTOMERS,
    DATE,
    DOUBLE,
    ITEMS,
    ORDERS,
    PRODUCTS,
    STRING,
    define_series_table,
)
from shelfcast.sources.snapshots import MissingSnapshotError, SnapshotStore
from shelfcast.sources.tables import table_path
from tests.support import (
    assert_same_rows,
    column,
    append_data_file,
    create_df,
    stop,
    read_stored_rows,
)

ROWS = define_series_table(
    "rows", split_date=DATE, split=STRING, price=DOUBLE, label=DOUBLE
)


def may(day: int) -> date:
    return date(2018, 5, day)


def write_price_snapshots(
    store: SnapshotStore, min_price_by_day: dict[int, int]
) -> None:
    """Write a 30-city snapshot for each day, with prices incrementing from that day's minimum."""
    rows = [
        (
            date(2018, 6, 4),
            "toys",
            "SP",
            f"town {city_index}",
            may(day),
            "validation",
            min_price + city_index,
            1.0,
        )
        for day, min_price in min_price_by_day.items()
        for city_index in range(30)
    ]
    store.write(
        create_df(store.spark, ROWS, rows), [*map(may, min_price_by_day)], "label"
    )


def test_withdrawing_snapshot_removes_its_gauges(spark, source, output):
    def publish_and_get_days(*current_date: date) -> list[int]:
        return sorted(
            row.split_date.day
            for row in publish_gauges(spark, source, output, *current_date).collect()
        )

    with pytest.raises(MissingSnapshotError):
        publish_and_get_days()
    store = SnapshotStore(spark, source)
    write_price_snapshots(store, {1: 0, 8: 0, 15: 0, 22: 0})
    assert publish_and_get_days() == [8, 15, 22]
    store.withdraw(may(1))
    store.withdraw(may(22))
    assert publish_and_get_days(may(8)) == [15, 22]
    assert publish_and_get_days() == [15]


def test_alert_is_opened_extended_and_resolved_idempotently(
    spark, source, output, monkeypatch
):
    def run_alert_job() -> list:
        return [
            row[:6] for row in alerts.update_alerts(spark, source, output).collect()
        ]

    store = SnapshotStore(spark, source)
    write_price_snapshots(store, {1: 0, 8: 100})
    assert run_alert_job() == [("price", may(8), may(8), 1, None, "ks")]
    write_price_snapshots(store, {15: 200, 22: 200})
    assert run_alert_job() == [("price", may(8), may(15), 2, may(22), "ks")]
    with monkeypatch.context() as patch:
        patch.setattr(alerts, "snapshot_verdicts", stop)
        assert run_alert_job() == [("price", may(8), may(15), 2, may(22), "ks")]
    store.withdraw(may(1))
    assert run_alert_job() == [("price", may(15), may(15), 1, may(22), "ks")]


def test_alert_is_resolved_by_passing_check_but_not_by_missing_check(spark):
    checks = [
        (may(day), "price", "ks", day / 100, day != 22) for day in (1, 15, 22, 29)
    ]
    assert sorted(
        alerts.build_drift_alerts(
            create_df(spark, alerts.DRIFT_CHECKS, checks)
        ).collect()
    ) == [
        ("price", may(1), may(15), 2, may(22), "ks", 0.01),
        ("price", may(29), may(29), 1, None, "ks", 0.29),
    ]


def test_restatements_are_counted_only_for_matching_keys(spark):
    price_pairs = [
        (1, 1),
        (2, 4),
        (2, 8),
        (0, 5),
        (3, None),
        (3, float("inf")),
        (float("nan"), 1),
        (None, None),
    ]
    rows = [
        (date(2018, 6, 4), "toys", "SP", f"town {city_index}", may(day), None, price)
        for city_index, pair in enumerate(price_pairs)
        for day, price in zip((1, 8), pair)
    ]
    rows += [
        (date(2018, 6, 4), "toys", "SP", "elsewhere", may(day), None, 7)
        for day in (15, 29)
    ]
    assert_same_rows(
        detect_restatements(create_df(spark, ROWS, rows), ["price"]),
        [(may(8), "price", 8, 2, 1, 3, 3.0), (may(15), "price", 0, 0, 0, 0, None)],
    )


def test_review_overwrites_only_its_split_date_partition(spark, tiny_dir, output):
    report = "top_categories_by_city"
    no_sales_period = Period(date(2001, 1, 1), date(2001, 1, 1))
    for day in (1, 8):
        store_review(spark, tiny_dir, output, may(day), report=report)
    summary_df = store_review(spark, tiny_dir, output, may(8), no_sales_period, report)
    stored_rows = read_stored_rows(output, report)
    assert column(summary_df, "row_count", "split_date") == [len(stored_rows), 0]
    assert column(summary_df, "headline", "split_date") == [
        sum(row["units"] for row in stored_rows),
        None,
    ]
    assert {(row["first_day"], row["last_day"]) for row in stored_rows} == {
        (date(2017, 1, 1), date(2018, 8, 31))
    }


@pytest.mark.parametrize("report", ["baseline_backtest", "top_categories_by_city"])
def test_reviews_filter_shared_sold_items_by_period(spark, source, output, report):
    orders = [
        ("first", "ana", "paid", datetime(2018, 5, 1)),
        *[("twice", "ana", "paid", datetime(2018, 5, 14))] * 2,
        ("just in", "ana", None, datetime(2018, 5, 22, 23, 59, 59)),
        ("just out", "ana", "paid", datetime(2018, 5, 23)),
        ("anonymous", None, "paid", datetime(2018, 5, 15)),
        ("nowhere", "bia", "paid", datetime(2018, 5, 15)),
        ("undated", "ana", "paid", None),
        (None, "ana", "paid", datetime(2018, 5, 15)),
    ]
    items = [
        ("ball", 10.0),
        ("ball", float("nan")),
        ("kite", None),
        ("unknown", 1.0),
        (None, 1.0),
    ]
    append_data_file(source, ORDERS, orders)
    append_data_file(
        source, ITEMS, [(order[0], *item) for order in orders for item in items]
    )
    append_data_file(
        source, PRODUCTS, [("ball", "toys"), ("ball", "toys"), ("kite", "")]
    )
    append_data_file(source, CUSTOMERS, [("ana", "SP", "santos"), ("bia", "SP", None)])
    no_sales_period = Period(may(2), may(3))
    periods = [Period(may(1), may(22)), Period(may(14), may(31)), no_sales_period]
    sold_items = store_sold_items(spark, source, *periods)
    report_kwargs = {"split_date": may(1)} if report == "baseline_backtest" else {}
    for period in periods:
        store_review(spark, source, output, may(1), period, report, sold=sold_items)
        stored_df = spark.read.parquet(
            table_path(output, report, split_date=may(1))
        ).drop("first_day", "last_day")
        assert stored_df.isEmpty() == (period == no_sales_period)
        assert_same_rows(
            stored_df, REPORTS[report](spark, source, period=period, **report_kwargs)
        )
