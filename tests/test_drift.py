import math
import random
from datetime import date

import pytest
from pyspark.sql.functions import lit

from shelfcast.functions.significance import (
    chi_square_tail,
    kolmogorov_tail,
    normal_two_sided_tail,
)
from shelfcast.operators import drift
from shelfcast.operators.distributions import compare_distributions
from shelfcast.operators.gauges import estimate_cdf_gaps, dataset_drift
from shelfcast.operators.sides import union_sides
from shelfcast.plans import drift_sql
from shelfcast.plans.drift import approx_numeric_drift, column_drift_report
from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    create_df,
    get_test_data_dir,
)

MIXED_TYPE_SCHEMA = "continuous double, binary int, level string, unknown double"


def make_mixed_type_rows(num_rows: int, shift: float = 0) -> list[tuple]:
    rng = random.Random(num_rows)
    return [
        (
            rng.gauss(shift, 1),
            int(rng.gauss(shift, 1) > 0),
            "abc"[(rng.gauss(shift, 1) > 0) + (rng.random() > 0.5)],
        )
        for _ in range(num_rows)
    ]


def test_numeric_drift_statistics_for_known_shift(spark):
    combined_df = union_sides(spark.range(1, 5), spark.range(3, 7))
    assert drift.kolmogorov_smirnov(combined_df).first().statistic == 0.5
    assert drift.wasserstein(combined_df).first()[3:5] == pytest.approx((2, 1.788854))


def test_categorical_drift_statistics_for_known_shift(spark):
    baseline_df, current_df = (
        create_df(
            spark, "level string", [("a",)] * a_count + [("b",)] * (100 - a_count)
        )
        for a_count in (50, 80)
    )
    row = compare_distributions(union_sides(baseline_df, current_df)).first()
    assert (row.chi_square, row.z, row.divergence**0.5) == pytest.approx(
        (36, 4.447496, 0.225104), abs=1e-6
    )


@pytest.mark.parametrize(
    ("count", "tests"),
    [
        (1000, ["z_test", "ks", "chi_square"]),
        (1001, ["jensen_shannon", "wasserstein", "jensen_shannon"]),
    ],
)
def test_column_drift_selects_statistical_test_and_flags_only_shifted_data(
    spark, many_tasks, count, tests
):
    baseline_df = create_df(spark, MIXED_TYPE_SCHEMA, make_mixed_type_rows(count))
    identical_df = union_sides(baseline_df, baseline_df).withColumn("case", lit("same"))
    shifted_df = union_sides(
        baseline_df, create_df(spark, MIXED_TYPE_SCHEMA, make_mixed_type_rows(800, 1))
    ).withColumn("case", lit("shifted"))
    drift_df = drift.column_drift(identical_df.union(shifted_df), by=["case"])
    assert [(row.test_name, row.drifted) for row in sorted(drift_df.collect())] == [
        *((test_name, False) for test_name in [*tests, "none"]),
        *((test_name, test_name != "none") for test_name in [*tests, "none"]),
    ]
    drift_metrics = sorted(dataset_drift(drift_df, ["case"]).collect())
    assert drift_metrics == [
        ("same", 4, 0, 0, False, 0, 0),
        ("shifted", 4, 3, 3, False, 75, 1),
    ]


def test_column_drift_reports_columns_for_empty_input(spark):
    empty_df = create_df(spark, MIXED_TYPE_SCHEMA, [])
    assert {
        row[1:] for row in drift.column_drift(union_sides(empty_df, empty_df)).collect()
    } == {(0, 0, 0, "none", None, False)}


def test_drift_report_matches_sql_for_large_partitioned_snapshots(spark, many_tasks):
    large_data_dir = get_test_data_dir("sf0.1")
    assert_matches_sql(
        column_drift_report(spark, large_data_dir),
        drift_sql.COLUMN_DRIFT_REPORT_SQL,
        large_data_dir,
    )


def test_p_values_match_closed_forms_and_statistical_tables(spark):
    cases = [
        (normal_two_sided_tail(lit(1.959964)), 0.05),
        (normal_two_sided_tail(lit(7.0)), math.erfc(7 / math.sqrt(2))),
        (normal_two_sided_tail(lit(8.0)), 0),
        (chi_square_tail(lit(9.0), lit(2)), math.exp(-4.5)),
        (chi_square_tail(lit(124.342113), lit(100)), 0.05),
        (chi_square_tail(lit(1e13), lit(5000)), 0),
        (chi_square_tail(lit(0.0), lit(0)), 1),
        (kolmogorov_tail(lit(1.3580986)), 0.05),
        (kolmogorov_tail(lit(0.151)), 1),
        (kolmogorov_tail(lit(0.0)), 1),
    ]
    actual = spark.range(1).select(*(p_value for p_value, _ in cases)).first()
    assert list(actual) == pytest.approx(
        [expected for _, expected in cases], rel=1e-6, abs=0
    )


def test_approximate_cdf_gaps_are_within_tolerance(spark, awkward_dir):
    exact_rows = (
        connect_duckdb(awkward_dir).sql(drift_sql.EXACT_NUMERIC_GAPS_SQL).fetchall()
    )
    approx_rows = approx_numeric_drift(spark, awkward_dir).collect()
    assert {row[:4]: row[4] for row in approx_rows} == pytest.approx(
        {row[:4]: row[4] for row in exact_rows}, abs=0.02
    )


def test_approximate_cdf_gaps_for_large_snapshots_with_many_ties(spark):
    snapshots_df = spark.range(600_000).selectExpr(
        "date_add(DATE'2018-04-24', int(id % 2) * 7) AS split_date",
        "id + 60000 * (id % 2) AS shifted",
        "int(id < 200000 + 150000 * (id % 2)) AS tied",
    )
    gaps = {
        (row.split_date, row.column_name): row.gap_estimate
        for row in estimate_cdf_gaps(snapshots_df).collect()
    }
    assert gaps == pytest.approx(
        {(date(2018, 5, 1), "shifted"): 0.1, (date(2018, 5, 1), "tied"): 0.25}, abs=0.02
    )
