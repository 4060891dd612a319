"""Drift metrics over the snapshot history, comparing each snapshot with the previous week's as its baseline."""

from collections.abc import Collection, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    date_add,
    explode,
    explode_outer,
    expr,
    lit,
    when,
)

from shelfcast.functions import sql_text
from shelfcast.functions.values import finite_or_null, flag, merge_group
from shelfcast.operators.drift import column_drift
from shelfcast.operators.reshape import column_name_at_position, numeric_columns
from shelfcast.operators.sides import BASELINE, CURRENT, all_pair_dates
from shelfcast.settings import SNAPSHOT_INTERVAL
from shelfcast.sources.workspace import materialize

DATASET_DRIFT_SHARE = 50  # Minimum percentage of drifted columns to flag dataset drift.

# The CDF gap estimate is off by at most 1 / points, plus a rank error of about 0.001 for each side's sketch.
GAP_GRID_POINTS = 100
GAP_SKETCH_SIZE = 2_000


def dataset_drift(drift_results: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``column_drift`` results into two gauges: the percentage of drifted columns and a 0/1 drift flag."""
    drift_pct = 100 * count_if("drifted") / count("*")
    return drift_results.groupBy(*by).agg(
        count("*").cast("int").alias("column_count"),
        count_if("drifted").cast("int").alias("drifted_columns"),
        expr(
            "int(count_if(drifted AND column_name != 'prediction')) AS drifted_inputs"
        ),
        expr("bool_or(drifted AND column_name = 'prediction') AS prediction_drifted"),
        drift_pct.alias("drift_share"),
        flag(drift_pct >= DATASET_DRIFT_SHARE).alias("dataset_drift"),
    )


def snapshot_verdicts(
    snapshots: DataFrame, current_dates: Collection[date]
) -> DataFrame:
    """Run ``column_drift`` for each of ``current_dates`` against the previous week, melting each snapshot once."""
    assign_sides = partial(_expand_to_pairs, current_dates=current_dates)
    return column_drift(
        filter_snapshot_pairs(snapshots, current_dates), ["split_date"], assign_sides
    )


def compute_snapshot_gauges(
    snapshots: DataFrame, current_dates: Collection[date] | None = None
) -> DataFrame:
    """Compute drift gauges for each snapshot with a previous-week baseline, optionally only for ``current_dates``.

    Also returns both snapshots' row counts and the current mean target and prediction, if those columns exist.
    """
    mean_cols = [name for name in ("target", "prediction") if name in snapshots.columns]
    selected = (
        snapshots
        if current_dates is None
        else filter_snapshot_pairs(snapshots, current_dates)
    )
    means = (avg(finite_or_null(name)).alias(f"{name}_mean") for name in mean_cols)
    summaries = materialize(
        selected.groupBy("split_date").agg(count("*").alias("current_rows"), *means)
    )
    baselines = summaries.select(
        date_add("split_date", SNAPSHOT_INTERVAL.days).alias("split_date"),
        col("split_date").alias("baseline_date"),
        col("current_rows").alias("baseline_rows"),
    )
    gauges = dataset_drift(
        snapshot_verdicts(snapshots, _get_paired_dates(summaries, current_dates)),
        ["split_date"],
    )
    # All three DataFrames have one row per date, so broadcasting is safe.
    return gauges.join(broadcast(summaries), "split_date").join(
        broadcast(baselines), "split_date"
    )


def filter_snapshot_pairs(
    snapshots: DataFrame, current_dates: Collection[date]
) -> DataFrame:
    """Filter to the snapshots for ``current_dates`` and their previous-week baselines."""
    return snapshots.filter(col("split_date").isin(all_pair_dates(current_dates)))


def estimate_cdf_gaps(snapshots: DataFrame) -> DataFrame:
    """Estimate the maximum CDF difference (KS statistic) per snapshot pair and numeric column.

    Each snapshot's column is approximated by evenly spaced quantiles from a sketch. Raw values are never
    shuffled or sorted, so this can screen far more data than the exact tests.
    """
    columns = numeric_columns(snapshots)
    grids = materialize(_build_quantile_grids(snapshots, columns))
    points = _expand_to_pairs(grids, _get_paired_dates(grids)).withColumn(
        "point", explode_outer("points")
    )
    # The default RANGE frame includes all tied points, matching the definition of a CDF.
    cdf_window = Window.partitionBy("split_date", "position").orderBy("point")
    cdf_gap = (
        F.abs(F.sum(when(col("side") == BASELINE, 1).otherwise(-1)).over(cdf_window))
        / GAP_GRID_POINTS
    )
    count_exprs = [
        f"max(IF(side = '{side}', value_count, NULL)) AS {side}_count"
        for side in (BASELINE, CURRENT)
    ]
    return (
        points.withColumn("gap", cdf_gap)
        .groupBy(
            "split_date",
            "position",
            column_name_at_position(columns).alias("column_name"),
        )
        .agg(
            *map(expr, count_exprs),
            when(F.min("value_count") > 0, F.max("gap")).alias("gap_estimate"),
        )
        .drop("position")
    )


def _build_quantile_grids(snapshots: DataFrame, columns: list[str]) -> DataFrame:
    """Compute the exact ``value_count`` and approximate quantile ``points`` per snapshot and column (KLL sketches)."""
    probabilities = sql_text.array(
        f"{(index + 0.5) / GAP_GRID_POINTS}D" for index in range(GAP_GRID_POINTS)
    )
    values = (
        f"double({sql_text.finite_or_default(sql_text.quoted(column))})"
        for column in columns
    )
    sketches = sql_text.array(
        f"kll_sketch_agg_double({value}, {GAP_SKETCH_SIZE})" for value in values
    )
    return (
        snapshots.groupBy("split_date", merge_group())
        .agg(expr(f"{sketches} AS sketches"))
        .selectExpr("split_date", "posexplode(sketches) AS (position, sketch)")
        .groupBy("split_date", "position")
        .agg(expr(f"kll_merge_agg_double(sketch, {GAP_SKETCH_SIZE}) AS sketch"))
        .selectExpr(
            "split_date",
            "position",
            "kll_sketch_get_n_double(sketch) AS value_count",
            f"IF(value_count > 0, kll_sketch_get_quantile_double(sketch, {probabilities}), NULL) AS points",
        )
    )


def _get_paired_dates(
    snapshots: DataFrame, subset: Collection[date] | None = None
) -> list[date]:
    """Return the split dates that have a previous-week snapshot. Only distinct dates are collected to the driver."""
    dates = {
        day for (day,) in snapshots.select("split_date").distinct().dropna().collect()
    }
    return sorted(
        day
        for day in dates
        if day - SNAPSHOT_INTERVAL in dates and (subset is None or day in subset)
    )


def _expand_to_pairs(
    snapshots: DataFrame, current_dates: Collection[date]
) -> DataFrame:
    """Emit each row once per snapshot pair it is in, with its ``side`` and the pair's current ``split_date``."""
    offset_days = when(col("side") == BASELINE, SNAPSHOT_INTERVAL.days).otherwise(0)
    return (
        snapshots.withColumn("side", explode(lit([BASELINE, CURRENT])))
        .withColumn("split_date", date_add("split_date", offset_days))
        .filter(col("split_date").isin(list(current_dates)))
    )
