"""Batch readers, stream readers and writers for tables stored as ``<name>.parquet`` in a directory."""

from collections.abc import Collection, Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from shelfcast.session import run_in_parallel
from shelfcast.sources import files
from shelfcast.sources.csv_files import csv_path, read_csv
from shelfcast.sources.schemas import (
    EXTRA_HOLIDAYS,
    OPTIONAL_EXPORT_COLUMNS,
    SHOP_TABLES,
    Table,
    require_columns,
)
from shelfcast.sources.workspace import materialize


class ShopTables(NamedTuple):
    """The shop's four raw tables. Each row of ``items`` is one unit sold."""

    orders: DataFrame
    items: DataFrame
    products: DataFrame
    customers: DataFrame


def table_path(folder: str, name: str, **partition: object) -> str:
    """Return the path of a table or one of its partitions."""
    return files.join(
        folder,
        f"{name}.parquet",
        *(f"{column}={value}" for column, value in partition.items()),
    )


def table_exists(spark: SparkSession, folder: str, table: Table) -> bool:
    """Return whether the table exists in ``folder`` as Parquet or CSV."""
    return any(
        files.exists(spark, path_fn(folder, table.name))
        for path_fn in (table_path, csv_path)
    )


def resolve_table_path(spark: SparkSession, folder: str, table: Table) -> str:
    """Return the path to ``<name>.parquet``, falling back to ``<name>.csv`` if only the CSV exists."""
    parquet = table_path(folder, table.name)
    csv = csv_path(folder, table.name)
    return (
        csv
        if not files.exists(spark, parquet) and files.exists(spark, csv)
        else parquet
    )


def read_table(
    spark: SparkSession, folder: str, table: Table, only_files: Sequence[str] = ()
) -> DataFrame:
    """Read a table, or a subset of its files, and conform it to the declared schema."""
    return read_all_columns(spark, folder, table, only_files).to(table.schema)


def read_all_columns(
    spark: SparkSession, folder: str, table: Table, only_files: Sequence[str] = ()
) -> DataFrame:
    """Read all stored columns. Declared columns are validated, because Spark would fill a missing one with nulls."""
    path = resolve_table_path(spark, folder, table)
    if path == csv_path(folder, table.name):
        return read_csv(
            spark, list(only_files) or path, table.schema, OPTIONAL_EXPORT_COLUMNS
        )
    df = (
        spark.read.option("basePath", path).parquet(*only_files)
        if only_files
        else spark.read.parquet(path)
    )
    require_columns(df.columns, table.schema.names, path)
    return df


def list_table_files(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """List the ``path``, ``modified`` time and ``length`` of a table's data files without opening them."""
    files_df = spark.read.option("recursiveFileLookup", True).load(
        resolve_table_path(spark, folder, table), "binaryFile"
    )
    return files_df.selectExpr(
        "path", "unix_millis(modificationTime) AS modified", "length"
    )


def read_table_stream(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table's Parquet files with its declared schema, validating any existing files first.

    Spark discovers partition columns when the stream starts, so a partitioned table needs at least one file by then.
    """
    path = table_path(folder, table.name)
    if any(
        name.endswith(".parquet") or "=" in name
        for name in files.list_directory(spark, path)
    ):
        read_table(spark, folder, table)
    if not files.is_directory(spark, path):
        # A glob pattern lets the source be a single file or a directory that does not exist yet.
        path = table_path(folder, "{" + table.name + "}")
    return (
        create_file_stream_reader(spark, files_per_batch)
        .load(path, "parquet", table.schema)
        .select(*table.schema.names)
    )


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Create a file stream reader that accepts late files. By default, Spark skips those more than a week old."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_shop_tables(spark: SparkSession, folder: str) -> ShopTables:
    """Read the four raw shop tables from ``folder``."""
    return ShopTables(
        *run_in_parallel(
            spark, (partial(read_table, spark, folder, table) for table in SHOP_TABLES)
        )
    )


def read_extra_holidays(spark: SparkSession, folder: str) -> DataFrame:
    """Read the user's movable and local holidays, or return an empty DataFrame if the optional table is missing."""
    if table_exists(spark, folder, EXTRA_HOLIDAYS):
        return read_table(spark, folder, EXTRA_HOLIDAYS)
    return create_empty_df(spark, EXTRA_HOLIDAYS.schema)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimiser can prune from any query plan."""
    return spark.range(0).select().to(schema.toNullable()).limit(0)


def create_small_df(
    spark: SparkSession, rows: list[dict], schema: StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow, which avoids starting Python workers on the executors."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def write_table(
    df: DataFrame, folder: str, name: str, **partition: object
) -> DataFrame:
    """Overwrite a table, or only the given partition.

    Returns a DataFrame backed by the written files, so downstream steps do not recompute it.
    """
    path = table_path(folder, name, **partition)
    output_df = df.drop(*partition) if partition else df
    output_df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(output_df.schema).parquet(path)


def write_partitions(df: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite only the partitions present in ``df``, using dynamic partition overwrite."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
        path, partitionBy=list(partition_by)
    )


def overwrite_split_dates(
    df: DataFrame,
    folder: str,
    table: Table,
    split_dates: Collection[date] | None = None,
) -> DataFrame:
    """Overwrite the given split dates (all by default) with ``df`` and return the whole table."""
    spark = df.sparkSession
    path = table_path(folder, table.name)
    existing_dates = {
        day
        for (day,) in read_or_empty(spark, path, table.schema)
        .select("split_date")
        .distinct()
        .collect()
    }
    stale_dates = (
        existing_dates if split_dates is None else existing_dates & set(split_dates)
    )
    empty_df = create_empty_df(spark, table.schema)
    # Materialize the new rows before removing any old ones, so a failed computation leaves the table unchanged.
    if stale_dates:
        df = materialize(df)
        stale_dates -= {day for (day,) in df.select("split_date").distinct().collect()}
    write_partitions(df.to(table.schema), path, "split_date")
    run_in_parallel(
        spark,
        (
            partial(write_table, empty_df, folder, table.name, split_date=day)
            for day in stale_dates
        ),
    )
    return read_or_empty(spark, path, table.schema)


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table maintained by this library, or return an empty DataFrame if it has not been written yet."""
    if not files.exists(spark, path):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)
