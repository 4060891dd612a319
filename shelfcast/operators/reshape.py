"""Unpivot wide tables to long format, so that a single aggregation covers any number of columns."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from shelfcast.functions import sql_text
from shelfcast.functions.sql_text import quoted
from shelfcast.sources.workspace import materialize_with_count

BROADCAST_ROWS = 200_000

_WIDE_MELT_THRESHOLD = 100  # With at least this many columns, exploding a row costs far more than shuffling it.


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) and f.name not in exclude
    ]


def text_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the names of the string columns."""
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, StringType) and f.name not in exclude
    ]


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    return df.selectExpr(
        *(
            (
                f"{sql_text.finite_or_default(quoted(field.name))} AS {quoted(field.name)}"
                if isinstance(field.dataType, DoubleType | FloatType)
                else quoted(field.name)
            )
            for field in df.schema
        )
    )


def melt(
    df: DataFrame, keep: Sequence[str], columns: Sequence[str], value_type: str
) -> DataFrame:
    """Unpivot to one row per input row and column, with ``keep``, ``position`` (in ``columns``) and ``value``.

    Positions are cheaper to hash and shuffle than names. Use ``column_name_at_position`` to restore the names
    after aggregating.
    """
    array_sql = sql_text.array(
        f"CAST({quoted(column)} AS {value_type})" for column in columns
    )
    # Packing in a separate projection keeps the row narrow, so the explode and aggregation use whole-stage codegen.
    packed = df.selectExpr(
        *map(quoted, keep), f"CAST({array_sql} AS array<{value_type}>) AS cells"
    )
    if len(columns) >= _WIDE_MELT_THRESHOLD:
        packed = _ensure_parallelism(packed)
    return packed.selectExpr(
        *map(quoted, keep), "posexplode(cells) AS (position, value)"
    )


def melt_numbers(
    df: DataFrame, keep: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot numeric columns with ``melt``, replacing NaN and infinite values with null."""
    return melt(df, keep, columns, "double").withColumn(
        "value", expr(sql_text.finite_or_default("value"))
    )


def column_name_at_position(columns: Sequence[str]) -> Column:
    """Map a melted row's ``position`` back to its column name."""
    return expr(
        f"CAST({sql_text.array(map(sql_text.literal, columns))} AS array<string>)[position]"
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``row_count`` is at most ``BROADCAST_ROWS``. Intended for narrow DataFrames."""
    return broadcast(df) if row_count <= BROADCAST_ROWS else df


def filter_by_batch_keys(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Semi-join a large table to the keys in ``batch``, broadcasting small key sets to avoid shuffling the table."""
    return table.join(
        broadcast_if_small(*materialize_with_count(batch.select(key).distinct())),
        key,
        "left_semi",
    )


def _ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition if the DataFrame has too few input files to use all cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parallelism) if 0 < len(df.inputFiles()) < parallelism else df
