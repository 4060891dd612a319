"""Check scoring data against the feature ranges and levels seen in training."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, size

from shelfcast.columns import FEATURES
from shelfcast.functions import sql_text
from shelfcast.functions.sql_text import quoted
from shelfcast.functions.values import flag
from shelfcast.models.encoding import FeatureEncoding
from shelfcast.operators.reshape import melt_numbers

RANGE_MARGIN = 1e-6  # Values within this tolerance of a bound count as in range.


def compare_with_training(
    scoring_df: DataFrame,
    train_df: DataFrame,
    passthrough_columns: Sequence[str],
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Count each row's features that are missing, below or above their training range, or have an unseen level.

    ``train_df`` is scanned several times, so materialize it first. One range per feature is collected to the driver.
    """
    encoding = FeatureEncoding.fit(train_df, features)
    min_max_df = (
        melt_numbers(train_df, [], encoding.numbers)
        .groupBy("position")
        .agg(F.min("value"), F.max("value"))
    )
    ranges = {position: bounds for position, *bounds in min_max_df.dropna().collect()}

    def count_out_of_range(bound_index: int, distance_sql: str) -> Column:
        bounds = (
            f"{ranges[index][bound_index]!r}D" if index in ranges else "double(NULL)"
            for index in range(len(encoding.numbers))
        )
        distances = f"zip_with(numbers, {sql_text.array(bounds)}, (number, bound) -> {distance_sql})"
        return expr(
            f"size(filter({distances}, distance -> distance > {RANGE_MARGIN}D))"
        )

    numeric_array_sql = sql_text.array(
        f"double({quoted(name)})" for name in encoding.numbers
    )
    packed_df = scoring_df.selectExpr(
        *map(quoted, [*passthrough_columns, *encoding.texts]),
        f"{numeric_array_sql} AS numbers",
    )
    encoded_df, code_columns = encoding.add_level_codes(packed_df)
    non_empty_checks = [col(quoted(name)) != "" for name in encoding.texts]
    numeric_null_count = size(F.filter("numbers", lambda value: value.isNull()))
    unseen_flags = (
        flag(has_value & isnull(code_column))
        for has_value, code_column in zip(non_empty_checks, code_columns)
    )
    return encoded_df.select(
        *passthrough_columns,
        sum(
            (1 - flag(has_value) for has_value in non_empty_checks), numeric_null_count
        ).alias("empty_features"),
        count_out_of_range(0, "bound - number").alias("below_range"),
        count_out_of_range(1, "number - bound").alias("above_range"),
        sum(unseen_flags, lit(0)).alias("unseen_levels"),
    ).withColumn("is_outside", expr("below_range + above_range + unseen_levels > 0"))
