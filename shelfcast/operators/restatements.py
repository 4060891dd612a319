"""Detect values restated between snapshots for the same week and series: upstream changes rather than drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    date_add,
    explode,
    expr,
    lit,
    sequence,
    try_divide,
)

from shelfcast.columns import SERIES_WEEK_KEYS
from shelfcast.functions import sql_text
from shelfcast.operators.ordering import exact_quantiles
from shelfcast.operators.reshape import column_name_at_position
from shelfcast.settings import SNAPSHOT_INTERVAL
from shelfcast.sources.workspace import materialize

_COUNTS = {
    "lost_values": "count_if(current IS NULL)",
    "gained_values": "count_if(baseline IS NULL)",
    "changed_values": "count_if(current != baseline)",
}


def detect_restatements(snapshots: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compare matching rows of each snapshot and the previous week's, if there is one, per numeric column.

    Counts values that became null, became non-null or changed, treating non-finite values as null, and computes
    the exact median current-to-baseline ratio of the changed values. Only differing cells are kept after the join.
    """
    array_sql = sql_text.array(
        f"double({sql_text.finite_or_default(sql_text.quoted(name))})"
        for name in columns
    )
    next_split_date = date_add("split_date", SNAPSHOT_INTERVAL.days).alias("split_date")
    current = snapshots.selectExpr(
        "split_date", *SERIES_WEEK_KEYS, f"{array_sql} AS currents"
    )
    baseline = current.select(
        next_split_date, *SERIES_WEEK_KEYS, col("currents").alias("baselines")
    )
    # Force a sort-merge join: Spark estimates an array's size as one element and could broadcast the full history.
    matched = current.join(baseline.hint("merge"), ["split_date", *SERIES_WEEK_KEYS])
    differences = materialize(
        matched.selectExpr(
            "split_date",
            "posexplode(arrays_zip(baselines, currents)) AS (position, cell)",
        )
        .selectExpr(
            "split_date",
            "position",
            "cell.baselines AS baseline",
            "cell.currents AS current",
        )
        .filter("NOT baseline <=> current")
    )

    keys = ["split_date", "position"]
    counts = differences.groupBy(*keys).agg(
        *(expr(sql).alias(name) for name, sql in _COUNTS.items())
    )
    ratios = differences.withColumn("ratio", try_divide("current", "baseline"))
    medians = exact_quantiles(ratios, keys, "ratio", parts=2).withColumnRenamed(
        "quantile", "median_ratio"
    )
    matched_counts = matched.groupBy("split_date").agg(count("*").alias("shared_rows"))
    dates = snapshots.select("split_date").distinct()
    # Safe to broadcast: each aggregate has one row per date, or per date and column.
    return (
        dates.join(dates.select(next_split_date), "split_date", "left_semi")
        .withColumn("position", explode(sequence(lit(0), lit(len(columns) - 1))))
        .join(broadcast(matched_counts), "split_date", "left")
        .join(broadcast(counts), keys, "left")
        .join(broadcast(medians), keys, "left")
        .fillna(0, ["shared_rows", *_COUNTS])
        .select(
            "split_date",
            column_name_at_position(columns).alias("column_name"),
            "shared_rows",
            *_COUNTS,
            "median_ratio",
        )
    )
