"""Benchmark the model against the two baseline forecasts on the selected series."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from shelfcast.columns import SERIES_KEYS, SERIES_WEEK_KEYS, UNITS
from shelfcast.functions.values import round_to_units
from shelfcast.jobs.forecast import labelled_from_orders
from shelfcast.models.boosting import TreeSettings, fit_model
from shelfcast.operators.accuracy import (
    add_running_mape,
    compute_error_metrics,
    join_actuals,
    replace_zero_actuals,
)
from shelfcast.operators.baselines import (
    ACTUAL,
    LATEST_VALUE,
    MODEL,
    MOVING_AVERAGE,
    build_forecasts,
    baseline_methods,
)
from shelfcast.operators.labels import is_training, is_validation
from shelfcast.settings import (
    BEST_SELLERS,
    MODELLING_PERIOD,
    SPLIT_DATE,
    Period,
    Selection,
)
from shelfcast.sources.tables import write_table
from shelfcast.sources.workspace import materialize

TOP_FEATURES = 10

_COLUMN_PREFIXES = {LATEST_VALUE: "latest", MOVING_AVERAGE: "ma", MODEL: "model"}


def compare_methods(
    spark: SparkSession,
    source: str,
    output: str,
    period: Period = MODELLING_PERIOD,
    categories: Sequence[str] | None = BEST_SELLERS.categories,
    cities: Sequence[str] | None = BEST_SELLERS.cities,
    split_date: date = SPLIT_DATE,
    trees: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Train a model from raw orders and compare it with both baselines on each selected series' holdout set.

    Writes all forecasts with the actuals, the running MAPE and the top feature importances.
    Returns one row per series with each method's RMSE and MAPE, computed with zero actuals replaced by 0.1.
    """
    labelled_df = materialize(
        labelled_from_orders(spark, source, period, Selection(categories, cities))
    )
    model = fit_model(labelled_df.filter(is_training(split_date)), trees)
    write_table(model.feature_importances(TOP_FEATURES), output, "feature_importance")

    methods = {
        **baseline_methods(),
        MODEL: round_to_units("prediction"),
        ACTUAL: col("target"),
    }
    holdout_df = model.predict(labelled_df.filter(is_validation(split_date)))
    forecasts_df = write_table(
        build_forecasts(holdout_df, methods), output, "method_forecasts"
    )

    is_actual = col("method") == ACTUAL
    actuals_df = forecasts_df.filter(is_actual).withColumnRenamed("forecast", UNITS)
    eval_df = replace_zero_actuals(
        join_actuals(forecasts_df.filter(~is_actual), actuals_df)
    )
    running_mape_df = add_running_mape(eval_df).select(
        *SERIES_WEEK_KEYS,
        "method",
        "forecast",
        ACTUAL,
        "absolute_error",
        "historical_mape",
    )
    metrics_df = compute_error_metrics(
        write_table(running_mape_df, output, "running_mape"), [*SERIES_KEYS, "method"]
    )
    return metrics_df.groupBy(*SERIES_KEYS).agg(
        F.max("row_count").alias("row_count"),
        *(
            F.max(when(col("method") == method, col(metric))).alias(
                f"{prefix}_{metric}"
            )
            for method, prefix in _COLUMN_PREFIXES.items()
            for metric in ("rmse", "mape")
        ),
    )
