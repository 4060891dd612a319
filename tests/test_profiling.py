import pytest

from shelfcast.operators.profiling import (
    distinct_estimates,
    null_counts,
    outlier_counts,
)
from shelfcast.plans.profiling import approx_column_cardinality
from tests.support import connect_duckdb, create_df


def test_approximate_cardinalities_are_within_tolerance(spark, awkward_dir):
    connection = connect_duckdb(awkward_dir)
    estimates = approx_column_cardinality(spark, awkward_dir).collect()
    assert len(estimates) == 10
    for table, column, value_count, estimate in estimates:
        exact_counts = connection.sql(
            f"SELECT count({column}), count(DISTINCT {column}) FROM {table}"
        )
        [(non_null_count, distinct_count)] = exact_counts.fetchall()
        assert value_count == non_null_count
        assert estimate == pytest.approx(distinct_count, rel=0.05, abs=2)


def test_distinct_estimates_handle_high_cardinality_empty_strings_and_nulls(spark):
    df = spark.range(500_000).selectExpr("id", "'' AS empty", "string(NULL) AS nothing")
    estimates = [
        row.distinct_estimate for row in distinct_estimates(df, df.columns).collect()
    ]
    assert estimates == [pytest.approx(500_000, rel=0.05), 1, 0]


def test_null_ratio_is_null_for_empty_table(spark):
    assert null_counts(create_df(spark, "price double", [])).collect() == [
        ("price", 0, 1, 0, None)
    ]


def test_outlier_counts_include_all_null_and_empty_columns(spark):
    dfs_by_column = {
        "price": create_df(spark, "price double", [(None,)]),
        "weight": create_df(spark, "weight double", []),
    }
    assert sorted(outlier_counts(dfs_by_column).collect()) == [
        (name, 0, *[None] * 6, 0, 0) for name in dfs_by_column
    ]
