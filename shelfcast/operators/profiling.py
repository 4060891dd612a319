"""Data quality profiling for the raw tables and the order fact table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    lit,
    row_number,
    try_divide,
    when,
)

from shelfcast.columns import CATEGORY, CITY, PURCHASED_AT, STATE, WEEK
from shelfcast.functions.dates import week_start, is_in_period
from shelfcast.functions.sql_text import literal, quoted
from shelfcast.functions.values import (
    finite_or_null,
    finite_sum,
    merge_group,
    all_not_null,
)
from shelfcast.operators.ordering import exact_quantiles
from shelfcast.operators.reshape import (
    melt,
    column_name_at_position,
    union_by_name,
    nullify_non_finite,
)
from shelfcast.settings import MODELLING_PERIOD, Period
from shelfcast.sources.tables import ShopTables

SKETCH_BITS = 15  # 2^15 registers give a standard error of 0.6% on a distinct count.

IQR_MULTIPLIER = (
    1.5  # Distance from a quartile to its Tukey fence, in interquartile ranges.
)
FENCE_TOLERANCE = 1e-6


def null_counts(df: DataFrame) -> DataFrame:
    """Return the count and share of null or non-finite values per column, with the table's dimensions."""
    counts = _aggregate_per_column(
        nullify_non_finite(df),
        df.columns,
        row_count="count(*)",
        column_count=str(len(df.columns)),
        null_count="count(*) - count({column})",
    )
    return counts.withColumn("null_share", try_divide("null_count", "row_count"))


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return exact non-null and distinct value counts per column."""
    return _aggregate_per_column(
        df,
        columns,
        value_count="count({column})",
        distinct_count="count(DISTINCT {column})",
    )


def distinct_estimates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Approximate ``distinct_counts`` with HyperLogLog in a single scan, shuffling only the sketches."""
    # Hashing first lets the sketch accept any type and count empty strings, which it would otherwise ignore.
    sketch_sql = (
        f"hll_sketch_agg(IF({{0}} IS NULL, NULL, xxhash64({{0}})), {SKETCH_BITS})"
    )
    summary_sql = f"struct(count({{0}}) AS known, {sketch_sql} AS sketch) AS {{0}}"
    return _aggregate_per_column(
        df.groupBy(merge_group()).agg(
            *(expr(summary_sql.format(quoted(column))) for column in columns)
        ),
        columns,
        value_count="coalesce(sum({column}.known), 0)",
        distinct_estimate="hll_sketch_estimate(hll_union_agg({column}.sketch))",
    )


def top_values(df: DataFrame, columns: Sequence[str], top_n: int = 10) -> DataFrame:
    """Return each column's most frequent values, with their share of its non-null rows."""
    counts = (
        melt(df, [], columns, "string")
        .filter(all_not_null("value"))
        .groupBy("position", "value")
        .agg(count("*").alias("value_count"))
    )
    totals = counts.groupBy("position").agg(F.sum("value_count").alias("total"))
    # Filtering on the rank alone lets Spark keep only each task's top N rows before the shuffle.
    rank = row_number().over(
        Window.partitionBy("position").orderBy(desc("value_count"), "value")
    )
    top_counts = counts.withColumn("value_rank", rank).filter(
        col("value_rank") <= top_n
    )
    return top_counts.join(
        broadcast(totals), "position"
    ).select(  # Safe to broadcast: one row per column.
        column_name_at_position(columns).alias("column_name"),
        "value_rank",
        col("value").alias("column_value"),
        "value_count",
        (col("value_count") / col("total")).alias("value_share"),
    )


def outlier_counts(tables_by_column: dict[str, DataFrame]) -> DataFrame:
    """Return the range, exact quartiles, mean and IQR outlier counts of each column's finite values."""
    column_dfs = [
        table.select(
            lit(column).alias("column_name"),
            finite_or_null(column).cast("double").alias("value"),
        )
        for column, table in tables_by_column.items()
    ]
    names = column_dfs[0].sparkSession.sql(
        "SELECT explode(?) AS column_name", [array(*map(lit, tables_by_column))]
    )
    values = union_by_name(
        [*column_dfs, names]
    )  # Include the names so columns of empty tables still get a row.
    quartiles = (
        exact_quantiles(values, ["column_name"], "value", parts=4, interpolate=False)
        .groupBy("column_name")
        .pivot("cut", [1, 2, 3])
        .max("quantile")
        .toDF("column_name", "q1", "q2", "q3")
    )
    fence_offset = IQR_MULTIPLIER * (col("q3") - col("q1")) + FENCE_TOLERANCE
    return (
        values.join(
            broadcast(quartiles), "column_name", "left"
        )  # Safe to broadcast: one row per column.
        .groupBy("column_name")
        .agg(
            count("value").alias("value_count"),
            F.min("value").alias("min_value"),
            *(F.max(quartile).alias(quartile) for quartile in ("q1", "q2", "q3")),
            F.max("value").alias("max_value"),
            avg("value").alias("mean_value"),
            count_if(col("value") < col("q1") - fence_offset).alias("low_outliers"),
            count_if(col("value") > col("q3") + fence_offset).alias("high_outliers"),
        )
    )


def check_referential_integrity(shop: ShopTables) -> DataFrame:
    """Count unmatched rows in both directions for each of the three foreign keys between the raw tables."""
    checks = [
        _check_join_key(
            "order_id", orders_without_items=shop.orders, items_without_order=shop.items
        ),
        _check_join_key(
            "product_id",
            items_without_product=shop.items,
            products_without_sales=shop.products,
        ),
        _check_join_key(
            "customer_id",
            orders_without_customer=shop.orders,
            customers_without_orders=shop.customers,
        ),
    ]
    return union_by_name(checks).withColumn(
        "failed_share", try_divide("failed_rows", "checked_rows")
    )


def reconcile_items(shop: ShopTables, period: Period = MODELLING_PERIOD) -> DataFrame:
    """Aggregate all item rows by outcome: kept in a weekly series, or the first join or filter that drops them."""
    orders = shop.orders.join(shop.customers, "customer_id", "left").select(
        "order_id",
        coalesce(is_in_period(PURCHASED_AT, period), lit(False)).alias("in_period"),
        all_not_null(STATE, CITY).alias("has_place"),
    )
    outcome = (
        when(~all_not_null("order_id", "product_id"), "null_id")
        .when(col("in_period").isNull(), "unknown_order")
        .when(~col("in_period"), "outside_period")
        .when(col(CATEGORY).isNull(), "no_category")
        .when(~col("has_place"), "no_place")
        .otherwise("kept")
    )
    return (
        shop.items.join(shop.products, "product_id", "left")
        .join(orders, "order_id", "left")
        .groupBy(outcome.alias("outcome"))
        .agg(
            count("*").alias("item_rows"),
            count(finite_or_null("price")).alias("sales_amount"),
            finite_sum("price").alias("sales_value"),
            finite_sum("freight_value").alias("freight"),
        )
    )


def order_totals(shop: ShopTables) -> DataFrame:
    """Return each order's note, delivery location and item totals, to reconcile a load with the source system."""
    totals = (
        shop.items.join(shop.products, "product_id", "left")
        .groupBy("order_id")
        .agg(
            count("*").alias("item_rows"),
            finite_sum("price").alias("price_total"),
            finite_sum("product_weight_g").alias("weight_total"),
        )
    )
    orders = shop.orders.join(shop.customers, "customer_id", "left").select(
        "order_id",
        "customer_id",
        "order_status",
        PURCHASED_AT,
        "order_note",
        CITY,
        "customer_postcode",
    )
    return orders.join(totals, "order_id", "left").fillna(
        0, ["item_rows", "price_total", "weight_total"]
    )


def records_per_week(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Count orders and order fact rows per week."""
    items_by_order = items.filter(all_not_null("order_id", "product_id")).groupBy(
        "order_id"
    )
    return (
        orders.filter(all_not_null(PURCHASED_AT))
        .join(
            items_by_order.agg(count_distinct("product_id").alias("lines")),
            "order_id",
            "left",
        )
        .groupBy(week_start(PURCHASED_AT).alias(WEEK))
        .agg(
            count("*").alias("order_count"),
            F.sum(coalesce("lines", lit(1))).alias("record_count"),
        )
    )


def _aggregate_per_column(
    df: DataFrame, columns: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return one row per column from a single aggregation. ``aggregates`` are SQL templates using ``{column}``."""

    def build_struct_sql(column: str) -> str:
        fields = (
            f"{sql.format(column=quoted(column))} AS {name}"
            for name, sql in aggregates.items()
        )
        return f"struct({literal(column)} AS column_name, {', '.join(fields)})"

    return df.selectExpr(
        f"array({', '.join(map(build_struct_sql, columns))}) AS profile"
    ).selectExpr("inline(profile)")


def _check_join_key(key: str, **tables_by_check: DataFrame) -> DataFrame:
    """Count unmatched rows on both sides of a join, using a single shuffle of per-key counts to avoid skew."""
    left_check, right_check = tables_by_check
    tagged = union_by_name(
        table.select(key, lit(1).alias(check))
        for check, table in tables_by_check.items()
    )
    key_counts = tagged.groupBy(key).agg(
        *(count(check).alias(check) for check in tables_by_check)
    )
    return _aggregate_per_column(
        key_counts.withColumn(
            "is_linked",
            expr(f"{key} IS NOT NULL AND {left_check} > 0 AND {right_check} > 0"),
        ),
        list(tables_by_check),
        checked_rows="coalesce(sum({column}), 0)",
        failed_rows="coalesce(sum({column}) FILTER (WHERE NOT is_linked), 0)",
    ).withColumnRenamed("column_name", "check_name")
