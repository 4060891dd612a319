"""Shared helpers for test tables, DuckDB queries and order-independent row comparison."""

import math
import os
import time
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.sources.schemas import Table
from shelfcast.sources.tables import create_small_df, table_path

RELATIVE_TOLERANCE = 1e-9
ABSOLUTE_TOLERANCE = 2e-9

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def get_test_data_dir(scale: str) -> str:
    """Return the test data directory for the given scale."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


class Stop(Exception):
    """Raised by a test to simulate a job being killed mid-run."""


def stop(*_args: object, **_kwargs: object) -> None:
    """Raise ``Stop`` to abort the calling job. Can be used as a stub for any function."""
    raise Stop


def create_df(
    spark: SparkSession, schema: Table | str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Create a DataFrame from rows using a table definition or DDL schema. Omitted columns are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema.schema
    return create_small_df(spark, _as_dicts(schema, rows), schema)


def append_data_file(
    data_dir: Path | str,
    table: Table,
    rows: Iterable[tuple | dict],
    **partition: object,
) -> None:
    """Append rows to a table, or one of its partitions, as a new Parquet file."""
    path = Path(table_path(data_dir, table.name, **partition))
    path.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        _as_dicts(table.schema, rows), to_arrow_schema(table.schema)
    )
    temp_path = (
        path / "_unfinished"
    )  # Spark ignores this name, so a running stream never reads a partial file.
    pq.write_table(arrow_table.drop_columns(list(partition)), temp_path)
    temp_path.rename(path / f"{uuid.uuid4().hex}.parquet")


def read_stored_rows(data_dir: Path | str, table_name: str) -> list[dict]:
    """Read a stored table's rows without using Spark."""
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def column(df: DataFrame, name: str, *order_by: str) -> list:
    """Collect a column's values, sorted by the ``order_by`` columns."""
    return [
        row[name]
        for row in sorted(df.collect(), key=lambda row: [row[key] for key in order_by])
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's current physical plan, or its final plan if already executed."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list populated on exit with every Spark SQL plan run in the block, including checkpoints and writes."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    tag = uuid.uuid4().hex
    plans = []
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    spark.sparkContext.setJobDescription(tag)
    start_ms = time.time() * 1000
    try:
        yield plans
    finally:
        spark.sparkContext.setJobDescription(None)
    listener_bus.waitUntilEmpty(120_000)
    executions_desc = status_store.executionsList().reverseIterator()
    while (
        executions_desc.hasNext()
        and (execution := executions_desc.next()).submissionTime() > start_ms - 30_000
    ):
        if execution.description() == tag:
            plans.insert(0, execution.physicalPlanDescription())


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "**" / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame's columns, types and rows match the DuckDB result for ``sql``."""
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(sql)
        assert df.dtypes == [
            (name, SPARK_TYPES[str(dtype)])
            for name, dtype in zip(relation.columns, relation.types)
        ]
        actual, expected = df.toArrow(), pa.table(relation)
    assert actual.num_rows == expected.num_rows
    double_cols = [name for name, dtype in df.dtypes if dtype == "double"]
    sort_keys = [
        (name, "ascending") for name in sorted(df.columns, key=double_cols.__contains__)
    ]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for name in df.columns:
        if name in double_cols:
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name],
                expected[name],
                RELATIVE_TOLERANCE,
                ABSOLUTE_TOLERANCE,
                err_msg=name,
            )
        else:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows in any order, within floating-point tolerance."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        differences = [
            pair
            for pair in zip(actual_row, expected_row, strict=True)
            if pair[0] != pair[1] and not _is_close(*pair)
        ]
        assert not differences, f"{differences} in {actual_row}"


def _as_dicts(schema: StructType, rows: Iterable[tuple | dict]) -> list[dict]:
    return [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]


def _sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [
            value for value in row if not isinstance(value, float) and value is not None
        ]
        rounded_floats = [
            round(value, 6)
            for value in row
            if isinstance(value, float) and math.isfinite(value)
        ]
        return repr(exact_values), rounded_floats, repr(row)

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _is_close(actual: object, expected: object) -> bool:
    if not (isinstance(actual, float) and isinstance(expected, float)):
        return False
    return np.isclose(
        actual, expected, RELATIVE_TOLERANCE, ABSOLUTE_TOLERANCE, equal_nan=True
    )
