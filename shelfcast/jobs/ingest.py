"""Ingest CSV files into typed Parquet tables, and export tables to CSV."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import STATE, WEEK
from shelfcast.operators.ordering import add_row_numbers
from shelfcast.operators.orders import is_selected, sales_totals, sold_items
from shelfcast.session import run_in_parallel
from shelfcast.settings import MODELLING_PERIOD, Period, Selection
from shelfcast.sources.csv_files import csv_path, read_csv, write_csv
from shelfcast.sources.schemas import (
    OPTIONAL_EXPORT_COLUMNS,
    SHOP_TABLES,
    Table,
    build_schema,
)
from shelfcast.sources.tables import (
    ShopTables,
    read_all_columns,
    read_shop_tables,
    write_table,
)
from shelfcast.sources.workspace import materialize


def ingest_exports(
    spark: SparkSession,
    source: str,
    output: str,
    line_breaks_in_fields: bool | None = None,
) -> ShopTables:
    """Load the shop's four CSV exports into typed tables.

    Each export is a file or directory at ``<source>/<table name>.csv``. All headers are validated before
    anything is written. Columns not used for forecasting are preserved. Setting ``line_breaks_in_fields``
    skips the scan that detects multiline fields.
    """

    def read_export(table: Table) -> DataFrame:
        path = csv_path(source, table.name)
        return read_csv(
            spark, path, table.schema, OPTIONAL_EXPORT_COLUMNS, line_breaks_in_fields
        )

    exports = run_in_parallel(
        spark, (partial(read_export, table) for table in SHOP_TABLES)
    )
    write_tasks = (
        partial(write_table, df, output, table.name)
        for df, table in zip(exports, SHOP_TABLES)
    )
    return ShopTables(*run_in_parallel(spark, write_tasks))


def export_table(spark: SparkSession, source: str, output: str, table: str) -> None:
    """Export a table to CSV files with headers in ``<output>/<table>.csv``."""
    write_csv(
        read_all_columns(spark, source, Table(table, build_schema())), output, table
    )


def export_weekly_series(
    spark: SparkSession,
    source: str,
    output: str,
    category: str,
    city: str,
    period: Period = MODELLING_PERIOD,
) -> DataFrame:
    """Export weekly units and sales value for one category and city to CSV, sorted by week for charting."""
    sales = sold_items(read_shop_tables(spark, source), period).filter(
        is_selected(Selection([category], [city]))
    )
    weekly = sales.groupBy(WEEK, STATE).agg(*sales_totals())
    numbered = materialize(
        add_row_numbers(weekly, [WEEK, STATE], "row_no").orderBy("row_no")
    )
    write_csv(numbered, output, "weekly_series")
    return numbered
