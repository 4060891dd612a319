"""Running totals, row numbers and exact quantiles over groups too large for one task.

A window over a whole group would sort it in a single task. Instead, rows are range-partitioned into balanced,
ordered partitions. Each is summed independently and offset by the total of the preceding partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lead,
    lit,
    row_number,
    spark_partition_id,
)

from shelfcast.functions.values import all_not_null
from shelfcast.sources.workspace import materialize


def add_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Add ``<col>_so_far`` (including the current row) and ``<col>_total`` for ``sum_cols``, grouped by ``keys``.

    Also adds ``next_value``, the first ``order_by`` column of the group's next row. ``keys`` must not be null,
    and together with ``order_by`` they must uniquely identify a row.
    """
    # Range boundaries are sampled, so materialize to give both downstream reads the same partitions.
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "slice", spark_partition_id()
        )
    )

    group_window = Window.partitionBy(*keys)
    ordered_partitions = group_window.orderBy("slice")
    preceding_partitions = ordered_partitions.rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        partitioned.groupBy(*keys, "slice")
        .agg(
            F.min(order_by[0]).alias("first_value"),
            *(F.sum(c).alias(c) for c in sum_cols),
        )
        .select(
            *keys,
            "slice",
            lead("first_value").over(ordered_partitions).alias("next_value"),
            *(
                coalesce(F.sum(c).over(preceding_partitions), lit(0)).alias(
                    f"{c}_so_far"
                )
                for c in sum_cols
            ),
            *(F.sum(c).over(group_window).alias(f"{c}_total") for c in sum_cols),
        )
    )

    partition_window = Window.partitionBy(*keys, "slice").orderBy(*order_by)
    cumulative_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # The hint makes the join share the window's shuffle, and stops Spark broadcasting an input it underestimates.
    return partitioned.join(offsets.hint("shuffle_hash"), [*keys, "slice"]).withColumns(
        {
            "next_value": coalesce(
                lead(order_by[0]).over(partition_window), col("next_value")
            ),
            **{
                f"{c}_so_far": col(f"{c}_so_far") + F.sum(c).over(cumulative_window)
                for c in sum_cols
            },
        }
    )


def add_row_numbers(df: DataFrame, order_by: Sequence[str], name: str) -> DataFrame:
    """Prepend a global 1-based row number, ordered by ``order_by``, which must uniquely identify a row."""
    numbered = add_running_totals(
        df.withColumns({"whole": lit(0), "rows": lit(1)}), ["whole"], order_by, ["rows"]
    )
    return numbered.select(col("rows_so_far").alias(name), *df.columns)


def take_first_rows(df: DataFrame, order_by: Sequence[str], limit: int) -> DataFrame:
    """Return the first ``limit`` rows by ``order_by``, numbered in ``row_no``. Each task emits only its local top N."""
    top_rows = df.orderBy(*order_by).limit(limit)
    return top_rows.select(
        row_number().over(Window.orderBy(*order_by)).alias("row_no"), "*"
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    parts: int,
    interpolate: bool = True,
) -> DataFrame:
    """Compute the exact quantiles that divide the column's non-null values into equal ``parts``, per group.

    Returns one ``quantile`` for each ``cut`` from 1 to ``parts - 1``. For n sorted values, it is at zero-based
    position ``cut / parts * (n - 1)``, linearly interpolated if needed. Without ``interpolate`` it is
    the value at position ``ceil(cut / parts * n) - 1`` (nearest rank).
    """
    counts = (
        df.filter(all_not_null(column))
        .groupBy(*keys, col(column).cast("double").alias("value"))
        .agg(count("*").alias("copies"))
    )
    # Each distinct value spans sorted positions ``first`` to ``last``. Only cuts near that range are checked.
    ranked = add_running_totals(counts, keys, ["value"], ["copies"]).selectExpr(
        *keys,
        "value",
        "copies_total AS n",
        "copies_so_far - copies AS first",
        "copies_so_far - 1 AS last",
    )
    cuts = f"sequence(greatest((first - 1) * {parts} DIV n, 1), least((last + 2) * {parts} DIV n + 1, {parts - 1}))"
    position = (
        f"cut * (n - 1) / {parts}" if interpolate else f"ceil(cut * n / {parts}) - 1"
    )
    return (
        ranked.withColumn("cut", expr(f"explode(CAST({cuts} AS array<int>))"))
        .withColumn("at", expr(position))
        .filter("ceil(at) >= first AND floor(at) <= last")
        .groupBy(*keys, "cut")
        .agg(
            expr(
                "least(min(value) + (max(value) - min(value)) * max(at - floor(at)), max(value)) AS quantile"
            )
        )
    )
