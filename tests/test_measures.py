import math
from datetime import date

import pytest

from shelfcast.columns import CATEGORY, MEDIAN_SOURCES, WEEK
from shelfcast.operators.orders import build_flagged_order_fact
from shelfcast.plans import demand_sql
from shelfcast.plans.demand import approx_weekly_medians
from tests.support import connect_duckdb

LINE_SCHEMA = """
    customer_id string, daytime_in_minutes int, sales_value double, product_weight_g double,
    order_purchase_date date, product_category_name string, customer_state string, customer_city string,
    year int, month int, day_of_month int, flag_holiday int, flag_approved_order int,
    sales_amount bigint, freight double
"""
SHARED_VALUES = (
    date(2017, 5, 15),
    "toys",
    "SP",
    "sao paulo",
    2017,
    5,
    20,
    0,
    1,
    1,
    5.0,
)


def test_approx_weekly_medians_rank_error_is_within_one_percent(spark, awkward_dir):
    list_aggs_sql = ", ".join(
        f"list({name} ORDER BY {name}) FILTER ({name} IS NOT NULL)"
        for name in MEDIAN_SOURCES
    )
    groups = connect_duckdb(awkward_dir).sql(
        f"""SELECT {WEEK}, {CATEGORY}, count(*), {list_aggs_sql} FROM ({demand_sql.FLAGGED_ORDER_FACT_SQL})
            WHERE {CATEGORY} IS NOT NULL GROUP BY ALL"""
    )
    estimates = approx_weekly_medians(spark, awkward_dir).collect()
    for estimate, group in zip(
        sorted(estimates), sorted(groups.fetchall()), strict=True
    ):
        assert estimate[:3] == group[:3]
        for median, values in zip(estimate[3:], group[3:]):
            if values:
                lower = values[math.ceil(0.49 * len(values)) - 1]
                upper = values[int(0.51 * len(values))]
                assert (
                    lower - 1e-9 <= median <= upper + 1e-9
                )  # Floating-point line totals depend on summation order.
            else:
                assert median is None
