"""Residual analysis for the regression report, comparing the baseline and current sides."""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    expr,
    posexplode,
    stddev_samp,
    struct,
    try_divide,
    var_pop,
    when,
)

from shelfcast.columns import WEEK
from shelfcast.functions import errors, sql_text
from shelfcast.functions.values import finite_or_null, snap_to_zero
from shelfcast.operators.ordering import exact_quantiles
from shelfcast.operators.reshape import (
    melt,
    melt_numbers,
    column_name_at_position,
    numeric_columns,
    union_by_name,
    text_columns,
)

HISTOGRAM_BINS = 20
TAIL_PARTS = 20  # The bottom and top 5% of errors count as severe underestimates and overestimates.


def add_residuals(sides: DataFrame) -> DataFrame:
    """Filter to rows with a finite prediction and target, and add ``error`` (prediction minus target).

    The other functions in this module take the result as input.
    """
    valid_rows = sides.filter(
        finite_or_null("prediction").isNotNull() & finite_or_null("target").isNotNull()
    )
    return valid_rows.withColumn("error", col("prediction") - col("target"))


def quality(residuals: DataFrame) -> DataFrame:
    """Compute regression metrics per side.

    Includes the mean and standard deviation of the signed, absolute and percentage errors, plus RMSE and
    R-squared. Prediction bias lowers R-squared.
    """
    abs_error = F.abs("error")
    unexplained_ratio = try_divide(
        avg(errors.squared_error("target", "prediction")), var_pop("target")
    )
    return residuals.groupBy("side").agg(
        count("*").alias("row_count"),
        *_snap_columns_to_zero(
            mean_error=avg("error"),
            error_std=stddev_samp("error"),
            mae=avg(abs_error),
            abs_error_std=stddev_samp(abs_error),
            max_abs_error=F.max(abs_error),
            rmse=errors.rmse("target", "prediction"),
            mape=errors.mape("target", "prediction"),
            ape_std=stddev_samp(errors.percentage_error("target", "prediction")),
        ),
        errors.zero_actuals("target").alias("mape_skipped"),
        *_snap_columns_to_zero(
            r2=when(F.min("target") < F.max("target"), 1 - unexplained_ratio)
        ),
    )


def weekly_residuals(residuals: DataFrame) -> DataFrame:
    """Compute the mean prediction, mean target and error metrics per side and week."""
    return residuals.groupBy("side", WEEK).agg(
        count("*").alias("row_count"),
        *_snap_columns_to_zero(
            prediction_mean=avg("prediction"),
            target_mean=avg("target"),
            mean_error=avg("error"),
            mae=avg(F.abs("error")),
            mape=errors.mape("target", "prediction"),
        ),
    )


def histogram(residuals: DataFrame, num_bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Count each side's errors in equal-width bins shared by both sides, including empty bins."""
    bounds = residuals.agg(
        struct(F.min("error").alias("low"), F.max("error").alias("high"))
    ).scalar()
    bin_sql = f"int(least({num_bins}, 1 + coalesce(floor(try_divide({num_bins} * (error - low), high - low)), 0)))"
    counts = (
        residuals.select("side", "error", bounds.alias("bounds"))
        .select("side", "error", "bounds.*")
        .withColumn("bin", expr(bin_sql))
        .groupBy("side", "low", "high")
        .agg(
            count("*").alias("side_rows"),
            expr(
                sql_text.array(
                    f"count_if(bin = {index + 1})" for index in range(num_bins)
                )
            ).alias("counts"),
        )
    )
    return counts.select(
        "*", posexplode("counts").alias("bins_before", "row_count")
    ).select(
        "side",
        (col("bins_before") + 1).alias("bin"),
        *_snap_columns_to_zero(
            bin_start=expr(f"low + bins_before * (high - low) / {num_bins}"),
            bin_end=expr(f"low + (bins_before + 1) * (high - low) / {num_bins}"),
        ),
        "row_count",
        (col("row_count") / col("side_rows")).alias("row_share"),
    )


def compute_qq_quantiles(residuals: DataFrame) -> DataFrame:
    """Pair each side's exact error percentiles (1 to 99) with standard normal quantiles for a Q-Q plot."""
    normal_quantiles = sql_text.array(
        f"{quantile!r}D" for quantile in NormalDist().quantiles(100)
    )
    return exact_quantiles(residuals, ["side"], "error", parts=100).select(
        "side",
        col("cut").alias("pct"),
        *_snap_columns_to_zero(error_quantile=col("quantile")),
        expr(f"element_at({normal_quantiles}, cut) AS normal_quantile"),
    )


def add_segments(residuals: DataFrame) -> DataFrame:
    """Add each side's tail thresholds and ``segment``: ``under`` or ``over`` in the tails, else ``majority``."""
    thresholds = (
        exact_quantiles(residuals, ["side"], "error", TAIL_PARTS)
        .groupBy("side")
        .agg(F.min("quantile").alias("low_cut"), F.max("quantile").alias("high_cut"))
    )
    segment = (
        when(col("error") <= col("low_cut") + sql_text.ZERO_TOLERANCE, "under")
        .when(col("error") >= col("high_cut") - sql_text.ZERO_TOLERANCE, "over")
        .otherwise("majority")
    )
    return residuals.join(broadcast(thresholds), "side").withColumn(
        "segment", segment
    )  # One threshold row per side.


def summarize_segment_errors(segmented: DataFrame) -> DataFrame:
    """Return the thresholds and error count, mean and standard deviation per side and ``add_segments`` segment."""
    return segmented.groupBy("side", "segment").agg(
        *_snap_columns_to_zero(low_cut=F.max("low_cut"), high_cut=F.max("high_cut")),
        count("*").alias("row_count"),
        *_snap_columns_to_zero(mean_error=avg("error"), error_std=stddev_samp("error")),
    )


def summarize_segment_features(segmented: DataFrame) -> DataFrame:
    """Return each feature's mean (numeric) or mode (string) per side and ``add_segments`` segment."""
    keys = ["side", "segment"]
    excluded = [*keys, "prediction", "target", "error", "low_cut", "high_cut"]
    numeric_features = numeric_columns(segmented, excluded)
    text_features = text_columns(segmented, excluded)
    means = (
        melt_numbers(segmented, keys, numeric_features)
        .groupBy(*keys, "position")
        .agg(
            count("value").alias("value_count"),
            *_snap_columns_to_zero(mean_value=avg("value")),
        )
        .select(
            *keys,
            column_name_at_position(numeric_features).alias("feature"),
            "value_count",
            "mean_value",
        )
    )
    modes = (
        melt(segmented, keys, text_features, "string")
        .groupBy(*keys, "position", "value")
        .agg(count("value").alias("copies"))
        .groupBy(*keys, "position")
        .agg(
            F.sum("copies").alias("value_count"),
            expr("min_by(value, (-copies, value)) AS top_value"),
        )
        .select(
            *keys,
            column_name_at_position(text_features).alias("feature"),
            "value_count",
            "top_value",
        )
    )
    return union_by_name([means, modes])


def _snap_columns_to_zero(**columns: Column) -> list[Column]:
    return [snap_to_zero(column).alias(name) for name, column in columns.items()]
