import random
from itertools import accumulate

import numpy as np
import pytest

from shelfcast.operators.ordering import (
    exact_quantiles,
    add_row_numbers,
    add_running_totals,
)
from tests.support import assert_same_rows, create_df

pytestmark = pytest.mark.usefixtures("many_tasks")

RNG = random.Random(3)
GROUPS = {
    "wide": [RNG.gauss(0, 1e6) for _ in range(3000)],
    "narrow": [1e9 + RNG.random() for _ in range(500)],
    "tied": [float(RNG.random() < 0.7) for _ in range(1000)],
    **{
        f"just {count}": [RNG.random() for _ in range(count)]
        for count in (1, 2, 3, 4, 5, 99, 100, 101)
    },
}


@pytest.mark.parametrize(
    ("parts", "method"), [(2, "linear"), (100, "linear"), (4, "inverted_cdf")]
)
def test_exact_quantiles_match_numpy(spark, parts, method):
    rows = [(key, value) for key, values in GROUPS.items() for value in [*values, None]]
    values_df = create_df(spark, "key string, value double", [*rows, ("empty", None)])
    assert_same_rows(
        exact_quantiles(
            values_df, ["key"], "value", parts, interpolate=method == "linear"
        ),
        [
            (
                key,
                quantile_index,
                float(np.quantile(group, quantile_index / parts, method=method)),
            )
            for key, group in GROUPS.items()
            for quantile_index in range(1, parts)
        ],
    )


def test_running_totals_split_large_group_into_balanced_partitions(spark):
    weights = [RNG.randrange(10) for _ in range(4000)]
    df = create_df(
        spark,
        "key int, value int, weight bigint",
        [(0, *row) for row in enumerate(weights)],
    )
    totals_pdf = (
        add_running_totals(df, ["key"], ["value"], ["weight"])
        .toPandas()
        .sort_values("value")
    )
    assert list(totals_pdf.weight_so_far) == list(accumulate(weights))
    assert set(totals_pdf.weight_total) == {sum(weights)}
    assert list(totals_pdf.next_value.dropna()) == list(range(1, 4000))
    assert totals_pdf["slice"].value_counts().max() < 4000 / 4


def test_row_numbers_are_consecutive_across_partitions(spark):
    numbered_df = add_row_numbers(
        spark.range(1000).selectExpr("1000 - id AS value"), ["value"], "row_no"
    )
    assert sorted(numbered_df.collect()) == [
        (row_no, row_no) for row_no in range(1, 1001)
    ]
