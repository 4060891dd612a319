"""Evaluate a saved model on the holdout set, against both baselines and on peaks above the training range."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, when

from shelfcast.columns import SERIES_KEYS, UNITS
from shelfcast.functions.values import all_not_null, round_to_units
from shelfcast.jobs.prepare import read_model_data
from shelfcast.jobs.register import load_model
from shelfcast.operators.accuracy import (
    NAIVE_MARGIN,
    compute_error_metrics,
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
from shelfcast.operators.labels import add_target, is_training, is_validation
from shelfcast.operators.ordering import exact_quantiles
from shelfcast.settings import SPLIT_DATE
from shelfcast.sources.schemas import STRING, build_schema
from shelfcast.sources.tables import create_small_df, write_table

METRICS = ("rmse", "mape")


def count_baseline_wins(
    spark: SparkSession,
    source: str,
    output: str,
    model: str,
    split_date: date = SPLIT_DATE,
) -> DataFrame:
    """Write per-series holdout errors for all methods, and count the series where the model beats each baseline.

    The model and both baselines are evaluated on the same weeks, with zero actuals replaced by 0.1.
    """
    holdout_df = add_target(read_model_data(spark, source), name=ACTUAL).filter(
        is_validation(split_date)
    )
    baselines = baseline_methods()
    scored_df = load_model(spark, model).predict(
        holdout_df.withColumns(baselines).filter(all_not_null(UNITS, ACTUAL))
    )
    methods = {
        MODEL: round_to_units("prediction"),
        **{name: col(name) for name in baselines},
    }
    eval_df = replace_zero_actuals(build_forecasts(scored_df, methods, keep=[ACTUAL]))
    errors_df = compute_error_metrics(eval_df, [*SERIES_KEYS, "method"]).drop(
        "mape_skipped"
    )
    return compare_with_baselines(write_table(errors_df, output, "series_errors"))


def compare_with_baselines(errors_df: DataFrame) -> DataFrame:
    """Count the model's wins, losses and ties per baseline and metric, with both methods' exact median errors."""
    long_df = errors_df.unpivot(
        [*SERIES_KEYS, "method"], list(METRICS), "metric", "figure"
    )
    medians_df = exact_quantiles(long_df, ["method", "metric"], "figure", parts=2)
    is_model = col("method") == MODEL

    delta = col("figure") - F.max(when(is_model, col("figure"))).over(
        Window.partitionBy(*SERIES_KEYS, "metric")
    )
    agg_exprs = {
        "series_count": count("*"),
        "model_wins": count_if(col("lead") > NAIVE_MARGIN),
        "model_losses": count_if(col("lead") < -NAIVE_MARGIN),
        "ties": count_if(F.abs("lead") <= NAIVE_MARGIN),
    }
    counts = long_df.withColumn("lead", delta).groupBy("method", "metric")
    counts = counts.agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    model_median = F.max(when(is_model, col("quantile"))).over(
        Window.partitionBy("metric")
    )
    summary_df = counts.join(
        medians_df.withColumn("model_median", model_median), ["method", "metric"]
    )

    grid = [
        {"method": method, "metric": metric}
        for method in (LATEST_VALUE, MOVING_AVERAGE)
        for metric in METRICS
    ]
    return (
        create_small_df(
            errors_df.sparkSession, grid, build_schema(method=STRING, metric=STRING)
        )
        .join(summary_df, ["method", "metric"], "left")
        .fillna(0, list(agg_exprs))
        .selectExpr(
            "method AS baseline",
            "metric",
            *agg_exprs,
            "quantile AS baseline_median",
            "model_median"
        )
    )


def measure_peak_shortfall(
    spark: SparkSession,
    source: str,
    output: str,
    model: str,
    split_date: date = SPLIT_DATE,
) -> DataFrame:
    """Write each series' forecast shortfall for holdout weeks that exceed its maximum training label."""
    labelled_df = add_target(read_model_data(spark, source))
    training_label = when(is_training(split_date), col("target"))
    global_max = labelled_df.agg(F.max(training_label)).first()[0]
    with_max_df = labelled_df.withColumn(
        "training_max", F.max(training_label).over(Window.partitionBy(*SERIES_KEYS))
    )
    scored_df = load_model(spark, model).predict(
        with_max_df.filter(is_validation(split_date) & all_not_null("target"))
    )
    return write_table(
        compute_peak_shortfalls(scored_df, global_max), output, "peak_shortfall"
    )


def compute_peak_shortfalls(
    scored_df: DataFrame, global_max: float | None
) -> DataFrame:
    """Compute the mean shortfall of the rounded forecast per series, separately for peak and non-peak weeks.

    A peak week has ``target`` above ``training_max``. ``global_max`` is the maximum training label across all series.
    """
    target = col("target")
    is_peak = (target > col("training_max")).eqNullSafe(True)
    shortfall = target - round_to_units("prediction")
    return scored_df.groupBy(*SERIES_KEYS).agg(
        count("*").alias("row_count"),
        F.max("training_max").alias("training_max"),
        count_if(is_peak).alias("peak_weeks"),
        count_if(is_peak & (target > lit(global_max))).alias("record_weeks"),
        avg(when(is_peak, target)).alias("peak_mean"),
        count_if(is_peak & (shortfall > 0)).alias("under_weeks"),
        avg(when(is_peak, shortfall)).alias("peak_shortfall"),
        avg(when(~is_peak, shortfall)).alias("other_shortfall"),
    )
