"""Test how the queries handle ties, boundaries and nulls, using small hand-calculated examples."""

import math
from datetime import date, datetime, timedelta

import pytest

from shelfcast.columns import CITY, SERIES_WEEK_KEYS, UNITS, WEEK
from shelfcast.plans import accuracy, features, modelling, monitoring, profiling
from shelfcast.sources import schemas
from tests.support import assert_same_rows, append_data_file

SANTOS_KEY = ("toys", "SP", "santos")
NEW_TOWN_KEY = ("toys", "SP", "new town")


def week(offset: int) -> date:
    """Return a week's start date: offset 0 is the last training week, 1 the gap and 2 the first holdout week."""
    return date(2018, 4, 30) + timedelta(weeks=offset)


def make_series_week_row(offset: int, series_key: tuple, **values: object) -> dict:
    return dict(zip(SERIES_WEEK_KEYS, (week(offset), *series_key)), **values)


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    source_dir = str(tmp_path_factory.mktemp("worked"))
    units_by_week = {-2: 2, -1: 4, 0: 6, 1: 8, 2: 6, 3: 10, 4: 0, 6: None}
    history = [
        make_series_week_row(
            offset, SANTOS_KEY, sales_amount_sum=units, freight_mean=1.5
        )
        for offset, units in units_by_week.items()
    ]
    append_data_file(
        source_dir,
        schemas.WEEKLY_HISTORY,
        [*history, make_series_week_row(3, NEW_TOWN_KEY, sales_amount_sum=5)],
    )
    forecasts = [
        (2, 3, "a"),
        (2, 3, "a"),
        (3, 8, "a"),
        (4, 0.2, "a"),
        (2, 9, "b"),
        (3, 12, "b"),
        (4, math.nan, "b"),
    ]
    forecasts = [(week(offset), *SANTOS_KEY, *rest) for offset, *rest in forecasts]
    append_data_file(
        source_dir,
        schemas.ISSUED_FORECASTS,
        [*forecasts, (week(3), *NEW_TOWN_KEY, 5, "a")],
    )

    orders = [
        ("sunday", "ana", "paid", datetime(2017, 1, 1)),
        ("last", "ana", "paid", datetime(2018, 8, 31, 23, 59, 59)),
        ("too late", "ana", "Paid", datetime(2018, 9, 1)),
        ("nowhere", "bia", "new", datetime(2018, 8, 27)),
        ("empty", None, None, datetime(2018, 8, 26, 23)),
        ("undated", "ana", "new", None),
    ]
    items = [
        ("sunday", "ball", 2.0, 1.0),
        ("sunday", "ball", 2.0, None),
        ("sunday", "kite", None, 1.0),
    ]
    items += [
        (order_id, "ball", 3.0, 0.5)
        for order_id in ("last", "too late", "nowhere", "unknown", None)
    ]
    append_data_file(source_dir, schemas.ORDERS, orders)
    append_data_file(
        source_dir, schemas.ITEMS, [*items, ("last", "unlisted", 7.0, 0.0)]
    )
    append_data_file(
        source_dir,
        schemas.PRODUCTS,
        [("ball", "toys"), ("kite", "toys"), ("pen", "office"), ("ink", "art")],
    )
    append_data_file(
        source_dir,
        schemas.ITEMS,
        [("last", "pen", 1.0, 0.0), ("last", "ink", 1.0, 0.0)],
    )
    append_data_file(
        source_dir,
        schemas.CUSTOMERS,
        [("ana", "SP", "santos"), ("bia", None, "santos")],
    )

    scored_rows = [
        (2, "b", 5, 9, 1),
        (2, "b", 1, 0, 2),
        (2, "a", 2, 2, math.inf),
        (3, "c", 9, 3, 8),
        (3, "d", 1, None, 9),
    ]
    append_data_file(
        source_dir,
        schemas.VALIDATION_SNAPSHOTS,
        [
            make_series_week_row(
                offset,
                ("toys", str(prediction), city),
                split_date=date(2018, 5, 1),
                prediction=prediction,
                target=target,
                freight_mean=freight,
            )
            for offset, city, prediction, target, freight in scored_rows
        ],
    )
    runs = [
        ("b", "tuning", 2.0),
        ("a", "tuning", 2.0),
        ("c", "tuning", math.nan),
        ("d", "reports", 1.0),
    ]
    append_data_file(
        source_dir,
        schemas.TRIAL_RUNS,
        [
            (
                run_id,
                run_type,
                date(2018, 5, 1),
                *[None] * 6,
                [("rmse_toys", rmse), ("mape_toys", 0.5)],
            )
            for run_id, run_type, rmse in runs
        ],
    )
    return source_dir


def test_calendar_lags_fill_missing_week_with_zero_sales_and_null_freight(
    spark, tables
):
    lags_df = features.calendar_lag_features(spark, tables).filter(
        f"{WEEK} IN ('{week(-1)}', '{week(6)}')"
    )
    assert_same_rows(
        lags_df.select(
            WEEK,
            f"{UNITS}_lag",
            f"{UNITS}_lag3",
            "freight_mean_lag",
            "freight_mean_lag2",
        ),
        [(week(-1), 2.0, None, 1.5, None), (week(6), 0.0, 10.0, None, 1.5)],
    )


def test_forecast_union_starts_moving_average_at_holdout(spark, tables):
    forecasts_df = accuracy.forecast_union(spark, tables).filter(
        f"{CITY} = 'santos' AND {WEEK} <= '{week(4)}'"
    )
    baselines_and_actuals = [
        ("latest_value_forecast", 6.0, 10.0),
        ("ma_forecast", 6.0, 8.0),
        ("actual_value", 10.0, 0.0),
    ]
    expected = [
        (week(offset), method, value)
        for method, *values in [
            *baselines_and_actuals,
            ("a", 8.0, 0.2),
            ("b", 12.0, math.nan),
        ]
        for offset, value in zip((3, 4), values)
    ]
    assert_same_rows(forecasts_df.select(WEEK, "method", "forecast"), expected)


def test_cumulative_mape_deduplicates_forecasts_and_treats_zero_sales_as_one_tenth(
    spark, tables
):
    mape_df = accuracy.cumulative_mape(spark, tables).filter(
        f"method = 'a' AND {CITY} = 'santos'"
    )
    assert_same_rows(
        mape_df.select(WEEK, "absolute_error", "historical_mape"),
        [(week(2), 0.5, 0.5), (week(3), 0.2, 0.35), (week(4), 1.0, 1.7 / 3)],
    )


def test_best_method_compares_common_weeks_and_breaks_ties_by_name(spark, tables):
    expected = (
        *SANTOS_KEY,
        2,
        2,
        "a",
        math.sqrt((9 + 4) / 2),
        math.sqrt((4 + 16) / 2),
        True,
    )
    assert_same_rows(accuracy.best_method_per_series(spark, tables), [expected])


def test_demand_equal_to_training_maximum_is_not_a_peak(spark, tables):
    assert_same_rows(
        accuracy.peak_demand_errors(spark, tables).filter("method = 'a'"),
        [
            ("a", "normal", 2, 0.5, 3.0, 1.6, math.sqrt(9.04 / 2)),
            ("a", "peak", 1, 1.0, 10.0, 8.0, 2.0),
            ("a", "new_series", 1, 0.0, 5.0, 5.0, 0.0),
        ],
    )


def test_average_window_is_tuned_on_training_weeks(spark, tables):
    assert_same_rows(
        accuracy.tune_average_window(spark, tables).filter("window_size <= 2"),
        [
            ("toys", 1, 3, 2, 2.0, math.sqrt((16 + 100) / 2), True),
            (
                "toys",
                2,
                3,
                2,
                math.sqrt((4 + 9 + 9) / 3),
                math.sqrt((9 + 64) / 2),
                False,
            ),
        ],
    )


def test_coverage_distinguishes_missing_zero_and_null_weeks(spark, tables):
    assert_same_rows(
        profiling.series_coverage(spark, tables),
        [
            (*SANTOS_KEY, week(-2), week(6), 56, 8, 1, 1, 1, 1, False),
            (*NEW_TOWN_KEY, week(3), week(3), 0, 1, 0, 0, 8, 0, False),
        ],
    )


def test_join_reconciliation_attributes_dropped_items_to_first_failed_check(
    spark, tables
):
    dropped_rows = [
        (outcome, 1, 1, 3.0, 0.5)
        for outcome in ("null_id", "unknown_order", "outside_period", "no_place")
    ]
    expected = [
        *dropped_rows,
        ("no_category", 1, 1, 7.0, 0.0),
        ("kept", 6, 5, 9.0, 2.5),
    ]
    assert_same_rows(profiling.join_reconciliation(spark, tables), expected)


def test_top_value_shares_exclude_nulls(spark, tables):
    assert_same_rows(
        profiling.top_value_shares(spark, tables)
        .filter("column_name = 'product_category_name'")
        .drop("column_name"),
        [(1, "toys", 5, 5 / 7), (2, "art", 1, 1 / 7), (3, "office", 1, 1 / 7)],
    )


def test_top_categories_count_priced_units_in_period_and_break_ties_by_name(
    spark, tables
):
    expected_ranking = [(1, "toys", 3, 0.6), (2, "art", 1, 0.2), (3, "office", 1, 0.2)]
    assert_same_rows(
        profiling.top_categories_by_city(spark, tables),
        [("SP", "santos", *row) for row in expected_ranking],
    )


def test_weeks_end_on_sunday_and_order_without_items_counts_as_one_record(
    spark, tables
):
    expected = [
        (date(2016, 12, 26), 1, 2),
        (date(2018, 8, 20), 1, 1),
        (date(2018, 8, 27), 3, 6),
    ]
    assert_same_rows(profiling.weekly_record_counts(spark, tables), expected)


def test_daily_stddev_is_null_for_single_order_line(spark, tables):
    assert_same_rows(
        profiling.daily_demand_series(spark, tables).filter(
            "product_category_name = 'toys'"
        ),
        [
            (date(2017, 1, 1), *SANTOS_KEY, 2, 2, 1.0, math.sqrt(2)),
            (date(2018, 8, 31), *SANTOS_KEY, 1, 1, 1.0, None),
            (date(2018, 9, 1), *SANTOS_KEY, 1, 1, 1.0, None),
        ],
    )


def test_residuals_skip_unlabelled_rows_and_percentage_error_skips_zero_targets(
    spark, tables
):
    assert_same_rows(
        monitoring.residual_series(spark, tables),
        [
            ("current", week(2), 3, 8 / 3, 11 / 3, -1.0, 5 / 3, 100 * (4 / 9) / 2),
            ("current", week(3), 1, 9.0, 3.0, 6.0, 6.0, 200.0),
        ],
    )


def test_error_bias_by_feature_skips_infinities_and_breaks_ties_by_value(spark, tables):
    bias_df = monitoring.error_bias_by_feature(spark, tables).filter(
        f"feature IN ('freight_mean', '{CITY}')"
    )
    assert_same_rows(
        bias_df.drop("side"),
        [
            ("under", "freight_mean", 1, 1.0, None),
            ("majority", "freight_mean", 1, 2.0, None),
            ("over", "freight_mean", 1, 8.0, None),
            ("under", CITY, 1, None, "b"),
            ("majority", CITY, 2, None, "a"),
            ("over", CITY, 1, None, "c"),
        ],
    )


def test_best_run_per_category_selects_trial_with_finite_rmse_and_breaks_ties_by_id(
    spark, tables
):
    assert_same_rows(
        modelling.best_run_per_category(spark, tables),
        [(date(2018, 5, 1), "toys", 2, "a", 2.0)],
    )
