"""Data profiling queries to run before modelling: data quality, volume and sales by location."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfcast.columns import CATEGORY, CITY, SERIES_KEYS, STATE
from shelfcast.operators import demand, gaps, profiling
from shelfcast.operators.orders import order_fact, sold_items
from shelfcast.operators.reshape import union_by_name
from shelfcast.settings import MODELLING_PERIOD, Period
from shelfcast.sources.schemas import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PRODUCTS,
    SHOP_TABLES,
    WEEKLY_HISTORY,
)
from shelfcast.sources.tables import read_all_columns, read_shop_tables, read_table


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report table sizes and missing values for every stored column of the raw tables and the order fact table."""
    tables = {
        table.name: read_all_columns(spark, data_dir, table) for table in SHOP_TABLES
    }
    tables["order_fact"] = order_fact(read_shop_tables(spark, data_dir))
    return _union_table_profiles(
        {name: profiling.null_counts(df) for name, df in tables.items()}
    )


def integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity of the raw tables, e.g. orders without items and unsold products."""
    return profiling.check_referential_integrity(read_shop_tables(spark, data_dir))


def join_reconciliation(
    spark: SparkSession, data_dir: str, period: Period = MODELLING_PERIOD
) -> DataFrame:
    """Reconcile raw item rows with the weekly series, grouping dropped rows by reason."""
    return profiling.reconcile_items(read_shop_tables(spark, data_dir), period)


def outlier_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles and outlier counts for price, freight and weight."""
    items_df = read_table(spark, data_dir, ITEMS)
    products_df = read_table(spark, data_dir, PRODUCTS)
    return profiling.outlier_counts(
        {"price": items_df, "freight_value": items_df, "product_weight_g": products_df}
    )


def column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts for the ID and categorical columns of the order fact table."""
    columns = ["order_id", "product_id", "customer_id", "order_status", *SERIES_KEYS]
    return profiling.distinct_counts(
        order_fact(read_shop_tables(spark, data_dir)), columns
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts for the ID and categorical columns of the raw tables."""
    shop_tables = read_shop_tables(spark, data_dir)
    return _union_table_profiles(
        {
            ORDERS.name: profiling.distinct_estimates(
                shop_tables.orders, ["order_id", "customer_id", "order_status"]
            ),
            ITEMS.name: profiling.distinct_estimates(
                shop_tables.items, ["order_id", "product_id"]
            ),
            PRODUCTS.name: profiling.distinct_estimates(
                shop_tables.products, ["product_id", CATEGORY]
            ),
            CUSTOMERS.name: profiling.distinct_estimates(
                shop_tables.customers, ["customer_id", STATE, CITY]
            ),
        }
    )


def top_value_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent statuses, categories, states and cities in the order fact table."""
    return profiling.top_values(
        order_fact(read_shop_tables(spark, data_dir)), ["order_status", *SERIES_KEYS]
    )


def weekly_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders and order lines per week over the full history to identify low-volume periods."""
    return profiling.records_per_week(
        read_table(spark, data_dir, ORDERS), read_table(spark, data_dir, ITEMS)
    )


def daily_demand_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily summary statistics of units per order line to show how noisy daily demand is."""
    return demand.daily_line_units(order_fact(read_shop_tables(spark, data_dir)))


def top_categories_by_city(
    spark: SparkSession,
    data_dir: str,
    period: Period = MODELLING_PERIOD,
    *,
    sold: DataFrame | None = None
) -> DataFrame:
    """Return the five best-selling categories in each city.

    Pass the period's precomputed ``sold_items`` as ``sold`` to avoid recomputing them.
    """
    if sold is None:
        sold = sold_items(read_shop_tables(spark, data_dir), period)
    return demand.top_categories(sold)


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the date range and missing week counts of each series in the weekly history."""
    return gaps.series_coverage(read_table(spark, data_dir, WEEKLY_HISTORY))


def _union_table_profiles(profiles: dict[str, DataFrame]) -> DataFrame:
    return union_by_name(
        df.select(lit(name).alias("table_name"), "*") for name, df in profiles.items()
    )
