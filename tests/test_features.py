from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfcast.columns import UNITS, WEEK
from shelfcast.jobs.prepare import read_model_data
from shelfcast.operators.baselines import moving_average_forecasts
from shelfcast.operators.features import add_trend_features, model_data
from shelfcast.operators.labels import add_target, split_by_time
from shelfcast.sources.schemas import (
    BIGINT,
    MODEL_DATA,
    NATIONAL_HISTORY,
    WEEKLY_HISTORY,
    define_series_table,
)
from shelfcast.sources.tables import read_table
from tests.support import assert_same_rows, column, create_df

UNITS_BY_WEEK = define_series_table("units", sales_amount_sum=BIGINT)
UNITS_WITH_NULL = dict(enumerate([0, 4, None, 8, 3]))


def make_series_df(
    spark, units_by_week: dict[int, int | None], first_week: date = date(2018, 1, 1)
):
    rows = [
        (first_week + timedelta(weeks=week), "toys", "SP", "town", units)
        for week, units in units_by_week.items()
    ]
    return create_df(spark, UNITS_BY_WEEK, reversed(rows))


@pytest.mark.parametrize(
    ("skip_nulls", "means", "distances"),
    [
        (False, [0, 2, None, 3, 3], [None, 1, None, 5 / 3, 0]),
        (True, [0, 2, 2, 4, 3.75], [None, 1, None, 1, -0.2]),
    ],
)
def test_running_means(spark, skip_nulls, means, distances):
    trends_df = add_trend_features(
        make_series_df(spark, UNITS_WITH_NULL), [UNITS, UNITS], skip_nulls=skip_nulls
    )
    assert column(trends_df, f"{UNITS}_historical_mean", WEEK) == means
    assert column(trends_df, f"{UNITS}_historical_diff", WEEK) == pytest.approx(
        distances
    )
    assert column(trends_df, f"{UNITS}_lag2", WEEK) == [None, None, 0, 4, None]


def test_moving_average_skips_nulls_and_forecasts_next_week(spark):
    forecasts_df = moving_average_forecasts(make_series_df(spark, UNITS_WITH_NULL))
    assert column(forecasts_df, "forecast", WEEK) == [0, 2, 2, 6, 5.5]
    assert min(column(forecasts_df, WEEK)) == date(2018, 1, 8)


@pytest.mark.parametrize(
    ("horizon", "first_validation_week"),
    [(1, date(2018, 5, 14)), (2, date(2018, 5, 21))],
)
def test_train_validation_gap_grows_with_horizon(spark, horizon, first_validation_week):
    weekly_df = make_series_df(
        spark, dict.fromkeys(range(4), 1), first_week=date(2018, 4, 30)
    )
    first_weeks_df = (
        split_by_time(weekly_df, date(2018, 5, 1), horizon)
        .groupBy("split")
        .agg(F.min(WEEK))
    )
    assert dict(first_weeks_df.collect()) == {
        "train": date(2018, 4, 30),
        "validation": first_validation_week,
    }


def test_add_target_rejects_zero_horizon(spark):
    with pytest.raises(ValueError, match="horizon"):
        add_target(make_series_df(spark, UNITS_WITH_NULL), horizon=0)


def test_features_do_not_leak_future_data_or_depend_on_row_order(spark, tiny_dir):
    weekly_df = read_table(spark, tiny_dir, WEEKLY_HISTORY)
    national_df = read_table(spark, tiny_dir, NATIONAL_HISTORY)
    is_before_cutoff = col(WEEK) < date(2018, 1, 1)
    pre_cutoff_features_df = model_data(
        weekly_df.filter(is_before_cutoff).repartition(5),
        national_df.filter(is_before_cutoff),
    )
    assert_same_rows(
        pre_cutoff_features_df,
        model_data(weekly_df, national_df).filter(is_before_cutoff),
    )


def test_model_data_matches_declared_schema(spark, tiny_dir):
    assert (
        read_model_data(spark, tiny_dir).schema.simpleString()
        == MODEL_DATA.schema.simpleString()
    )
    assert len(MODEL_DATA.schema) == 154
