"""Exact statistics that compare each column's baseline and current distributions.

All columns are melted and counted by value in one pass, so the number of Spark jobs does not grow with the
column count and repeated values aggregate to one row. Nulls, NaN and infinities are excluded from all statistics.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, expr

from shelfcast.operators.ordering import add_running_totals
from shelfcast.operators.reshape import (
    broadcast_if_small,
    melt,
    melt_numbers,
    column_name_at_position,
    numeric_columns,
    union_by_name,
    text_columns,
)
from shelfcast.operators.sides import BASELINE, CURRENT
from shelfcast.sources.workspace import materialize, materialize_with_count

# Intermediate terms per distinct value. These and the statistics derived from them are null if a side is empty.
_VALUE_TERMS = {
    "baseline_share": "try_divide(baseline, baseline_total)",
    "current_share": "try_divide(current, current_total)",
    "pooled_share": "try_divide(baseline + current, baseline_total + current_total)",
    "expected": "nullif(try_divide(baseline, baseline_total) * current_total, 0)",
    "inverse_sizes": "try_divide(1, baseline_total) + try_divide(1, current_total)",
}
_DIVERGENCE = "IF({0} = 0, 0 * {1}, {0} * ln(2 * {0} / ({0} + {1})))"
_STATISTICS = {
    "baseline_count": "sum(baseline)",
    "current_count": "sum(current)",
    "levels": "count_if(baseline + current > 0)",
    "new_levels": "count_if(baseline = 0 AND current > 0)",
    "chi_square": "sum(pow(current - expected, 2) / expected)",
    "z": """max(abs(baseline_share - current_share)
                / coalesce(nullif(sqrt(pooled_share * (1 - pooled_share) * inverse_sizes), 0), 1))""",
    "divergence": f"""sum({_DIVERGENCE.format("baseline_share", "current_share")}
                        + {_DIVERGENCE.format("current_share", "baseline_share")}) / 2""",
}

# Terms and statistics that require sorting each column's values.
_ORDERED_TERMS = {
    "cdf_gap": "abs(try_divide(baseline_so_far, baseline_total) - try_divide(current_so_far, current_total))",
    "deviation": "number - try_divide(baseline_sum_total, baseline_total)",
}
_ORDERED_STATISTICS = {
    "largest_gap": "max(cdf_gap)",
    "area": "sum(cdf_gap * coalesce(next_value - number, 0))",
    "baseline_std": "sqrt(sum(IF(baseline > 0, baseline_share * deviation * deviation, 0)))",
}

# Emits each row once per comparison it belongs to, with its ``side`` and that comparison's ``by`` keys.
ToSides = Callable[[DataFrame], DataFrame]


def compare_distributions(
    df: DataFrame,
    by: Sequence[str] = (),
    assign_sides: ToSides | None = None,
    ordered: bool = True,
) -> DataFrame:
    """Compute all test statistics, with one row per numeric or string column and ``by`` group.

    Returns both sides' value counts, the number of distinct ``levels`` and of those new in the current side,
    ``chi_square``, the two-proportion ``z`` and the Jensen-Shannon ``divergence``. If ``ordered``, also sorts the
    values to compute the ``largest_gap`` and ``area`` between the empirical CDFs, and ``baseline_std``.

    With ``assign_sides``, the input has no ``side`` column. Sides are assigned after aggregation, so each row
    is melted once regardless of how many comparisons it is in. Rows with a null ``by`` key are excluded.
    """
    numeric_cols = numeric_columns(df, by)
    text_cols = text_columns(df, [*by, "side"])
    keys = [*by, "position"]
    counts = _count_values(df, by, numeric_cols, text_cols, assign_sides)
    terms, statistics = _VALUE_TERMS, _STATISTICS
    if ordered:
        counts = counts.withColumn("baseline_sum", expr("number * baseline"))
        counts = add_running_totals(
            counts, keys, ["number", "text"], [BASELINE, CURRENT, "baseline_sum"]
        )
        terms, statistics = terms | _ORDERED_TERMS, statistics | _ORDERED_STATISTICS
    else:
        counts = materialize(counts)
        totals = counts.groupBy(*keys).agg(
            *(F.sum(side).alias(f"{side}_total") for side in (BASELINE, CURRENT))
        )
        counts = counts.join(broadcast_if_small(*materialize_with_count(totals)), keys)
    return (
        counts.selectExpr("*", *(f"{sql} AS {name}" for name, sql in terms.items()))
        .groupBy(*keys)
        .agg(*(expr(f"{sql} AS {name}") for name, sql in statistics.items()))
        .select(
            *by,
            column_name_at_position(numeric_cols + text_cols).alias("column_name"),
            (col("position") < len(numeric_cols)).alias("is_numeric"),
            *statistics,
        )
    )


def drop_continuous_columns(df: DataFrame, max_levels: int) -> DataFrame:
    """Drop numeric columns whose cardinality is well above ``max_levels``, before a categorical test.

    An approximate distinct count avoids shuffling the values. It is nearly exact at low cardinality, and the
    wide margin means it only errs by keeping extra columns, which the exact count filters out later.
    """
    numeric_cols = numeric_columns(df)
    estimates = (
        melt_numbers(df, [], numeric_cols)
        .groupBy("position")
        .agg(approx_count_distinct("value"))
    )
    return df.drop(
        *(
            numeric_cols[position]
            for position, count in estimates.collect()
            if count > 10 * max_levels
        )
    )


def _count_values(
    df: DataFrame,
    by: Sequence[str],
    numeric_cols: list[str],
    text_cols: list[str],
    assign_sides: ToSides | None,
) -> DataFrame:
    """Count rows per column, value and side. Missing values get a zero-count row, preserving all-null columns."""
    id_cols = by if assign_sides else [*by, "side"]
    counts = [
        _count_per_side(
            melt_numbers(df, id_cols, numeric_cols), by, assign_sides
        ).withColumnRenamed("value", "number"),
        _count_per_side(melt(df, id_cols, text_cols, "string"), by, assign_sides)
        .withColumnRenamed("value", "text")
        .withColumn("position", expr(f"position + {len(numeric_cols)}")),
    ]
    if not by:
        # Add zero-count rows so every column is reported even when both sides are empty.
        positions = df.sparkSession.range(
            len(numeric_cols) + len(text_cols), numPartitions=1
        )
        counts.append(
            positions.selectExpr(
                "int(id) AS position", f"0L AS {BASELINE}", f"0L AS {CURRENT}"
            )
        )
    return union_by_name(counts)


def _count_per_side(
    melted: DataFrame, by: Sequence[str], assign_sides: ToSides | None
) -> DataFrame:
    keys, count_sql = [
        *by,
        "position",
        "value",
    ], "count(IF(side = '{side}', value, NULL))"
    if assign_sides:
        melted = assign_sides(
            melted.groupBy(*keys).agg(F.count("value").alias("copies"))
        )
        count_sql = "sum(IF(side = '{side}', copies, 0))"
    return melted.groupBy(*keys).agg(
        *(expr(count_sql.format(side=side)).alias(side) for side in (BASELINE, CURRENT))
    )
