import pytest

from shelfcast.functions.values import round_to_units
from shelfcast.operators import residuals
from shelfcast.operators.accuracy import compute_error_metrics, compute_run_metrics
from tests.support import column, create_df

ACTUAL_FORECAST_SCHEMA = (
    "product_category_name string, actual_value double, forecast double"
)


def make_residuals_df(spark, targets, predictions):
    rows = [("current", *pair) for pair in zip(targets, predictions)]
    return residuals.add_residuals(
        create_df(spark, "side string, target double, prediction double", rows)
    )


def test_round_to_units_rounds_half_to_even(spark):
    predictions_df = create_df(spark, "p double", [(0.5,), (1.5,), (2.5,), (2.51,)])
    assert column(
        predictions_df.withColumn("units", round_to_units("p")), "units", "p"
    ) == [0, 2, 2, 3]


def test_rmse_and_mape_use_row_level_errors(spark):
    forecasts_df = create_df(
        spark,
        ACTUAL_FORECAST_SCHEMA,
        [("toys", 10, 8), ("toys", 20, 25), ("toys", 40, 40)],
    )
    assert tuple(compute_error_metrics(forecasts_df, []).first()) == pytest.approx(
        (3, 3.109126, 15, 0)
    )


def test_run_metrics_count_rows_excluded_from_mape(spark):
    forecasts_df = create_df(
        spark, ACTUAL_FORECAST_SCHEMA, [("toys", 10, 10), ("toys", 20, 20), ("", 0, 3)]
    )
    assert {
        name: tuple(values)
        for name, *values in compute_run_metrics(forecasts_df).collect()
    } == {
        "rmse": (3**0.5, 3, 0),
        "mape": (0, 2, 1),
        "rmse_toys": (0, 2, 0),
        "mape_toys": (0, 2, 0),
        "rmse_": (3, 1, 0),
        "mape_": (None, 0, 1),
    }


def test_bias_lowers_r_squared(spark):
    assert residuals.quality(
        make_residuals_df(spark, [1, 2, 3], [11, 12, 13])
    ).first().r2 == pytest.approx(-149)


def test_r_squared_is_null_for_constant_target(spark):
    assert (
        residuals.quality(make_residuals_df(spark, [0.1] * 3, [1, 2, 3])).first().r2
        is None
    )


def test_constant_residuals_fall_in_first_bin_and_same_segment(spark):
    residuals_df = make_residuals_df(spark, [1, 2, None], [3, 4, 5])
    assert (
        column(residuals.histogram(residuals_df), "row_count", "bin") == [2] + [0] * 19
    )
    assert column(residuals.add_segments(residuals_df), "segment") == ["under", "under"]
