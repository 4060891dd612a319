"""Test the physical plan properties that let the jobs scale to large and skewed data."""

import re

from shelfcast.jobs.corrections import refresh_demand
from shelfcast.jobs.monitor import publish_gauges
from shelfcast.jobs.prepare import prepare_demand, read_model_data
from shelfcast.models.encoding import MISSING_VALUE_SENTINEL, FeatureEncoding
from shelfcast.operators.labels import add_target
from shelfcast.operators.orders import order_fact, sold_items
from shelfcast.plans import accuracy, drift, features, monitoring, profiling, review
from shelfcast.session import session_settings
from shelfcast.sources.tables import ShopTables, read_shop_tables
from tests.support import column, executed_plans, create_df, get_physical_plan

# Lower Spark's size thresholds so that the small test tables get the same plans as large ones.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
}
FULL_PLAN_TEXT_CONF = {"spark.sql.maxMetadataStringLength": "2000"}


def test_order_fact_uses_skew_joins_for_hot_product_and_customer_keys(spark):
    ids_df = spark.range(0, 60_000, 1, 8)
    skewed_id = "md5(string(IF(id % 3 = 0, 0, id)))"
    unique_id = "md5(string(id))"
    shop = ShopTables(
        ids_df.selectExpr(
            f"{unique_id} AS order_id",
            f"{skewed_id} AS customer_id",
            "'paid' AS order_status",
            "TIMESTAMP_NTZ'2018-01-01' AS order_purchase_timestamp",
        ),
        ids_df.selectExpr(
            f"{unique_id} AS order_id",
            f"{skewed_id} AS product_id",
            "1D AS price",
            "0D AS freight_value",
        ),
        ids_df.selectExpr(
            f"{unique_id} AS product_id",
            "'toys' AS product_category_name",
            "1D AS product_weight_g",
        ),
        ids_df.selectExpr(
            f"{unique_id} AS customer_id",
            "'SP' AS customer_state",
            "'santos' AS customer_city",
        ),
    )
    # Don't force skew join optimization: sessions created outside the library must get the same plan.
    with session_settings(
        spark,
        {**LARGE_SCALE_CONF, "spark.sql.adaptive.forceOptimizeSkewedJoin": "false"},
    ):
        fact_df = order_fact(shop)
        assert len(fact_df.collect()) == 60_000
    assert set(
        re.findall(r"SortMergeJoin\(skew=true\) \[(\w+)", get_physical_plan(fact_df))
    ) == {"product_id", "customer_id"}


def test_sold_items_pushes_down_date_filter_and_prunes_note_column(spark, tiny_dir):
    with session_settings(spark, FULL_PLAN_TEXT_CONF):
        plan = get_physical_plan(sold_items(read_shop_tables(spark, tiny_dir)))
    assert "GreaterThanOrEqual(order_purchase_timestamp,2017-01-01" in plan
    assert "order_note" not in plan


def test_regression_quality_prunes_columns_and_pushes_down_date_filter(spark, tiny_dir):
    with session_settings(spark, FULL_PLAN_TEXT_CONF):
        plan = get_physical_plan(monitoring.regression_quality(spark, tiny_dir))
    assert "ReadSchema: struct<split_date:date,prediction:double,target:double>" in plan
    assert "In(split_date, [2018-04-24,2018-05-01])" in plan


def test_features_and_label_share_one_shuffle_and_sort(spark, tiny_dir):
    plan = get_physical_plan(add_target(read_model_data(spark, tiny_dir)))
    assert (plan.count("Exchange hashpartitioning"), plan.count("Sort [")) == (1, 1)


def test_average_window_tuning_scans_input_once(spark, tiny_dir):
    assert (
        get_physical_plan(accuracy.tune_average_window(spark, tiny_dir)).count(
            "FileScan"
        )
        == 1
    )


def test_top_values_are_limited_before_shuffle(spark, tiny_dir):
    assert re.search(
        r"WindowGroupLimit .*, 10, Partial",
        get_physical_plan(profiling.top_value_shares(spark, tiny_dir)),
    )


def find_table_scans(table_name: str, plans: list[str]) -> list[str]:
    lines = (
        line
        for plan in plans
        for line in plan.split("== Initial Plan ==")[0].splitlines()
    )
    return [line for line in lines if "FileScan" in line and table_name in line]


def test_prepare_demand_scans_order_lines_once_per_table_with_filter_pushdown(
    spark, tiny_dir, output
):
    with executed_plans(spark) as plans:
        prepare_demand(spark, tiny_dir, output)
    scans = [
        scan
        for scan in find_table_scans("order-lines", plans)
        if "struct<>" not in scan
    ]
    (first_purchases_scan,) = (scan for scan in scans if "customer_id" in scan)
    assert len(scans) == 3 and "sales_value" not in first_purchases_scan
    assert sum("EqualTo(customer_city,sao paulo)" in scan for scan in scans) == 1


def test_initial_refresh_skips_order_line_copy_and_computes_first_purchases_once(
    spark, tiny_dir, output
):
    with executed_plans(spark) as plans:
        refresh_demand(spark, tiny_dir, output)
    scans = find_table_scans("line-versions", plans)
    assert not find_table_scans("order-lines", plans)
    assert len(scans) == 4 and sum("customer_id" in scan for scan in scans) == 1


def test_review_reports_join_raw_tables_once(spark, tiny_dir):
    with executed_plans(spark) as plans:
        assert review.review_reports(spark, tiny_dir).count() == 10
    assert (
        len(find_table_scans("shop_order_items", plans))
        == len(find_table_scans("shop_orders", plans))
        == 1
    )


def test_backfill_computes_features_once_for_both_writes(spark, tiny_dir):
    with executed_plans(spark) as plans:
        assert features.snapshot_backfill(spark, tiny_dir).count() == 8
    assert len(find_table_scans("weekly_history", plans)) == 1
    assert sum("features.parquet" in plan and "Append" in plan for plan in plans) == 2


def test_publish_gauges_unpivots_each_snapshot_once(spark, tiny_dir, output):
    with executed_plans(spark) as plans:
        publish_gauges(spark, tiny_dir, output)
    assert (
        sum(
            "year_min" in scan
            for scan in find_table_scans("validation_snapshots", plans)
        )
        == 1
    )


def test_restatements_never_broadcast_snapshot_rows(spark, tiny_dir):
    with executed_plans(spark) as plans:
        drift.snapshot_restatements(spark, tiny_dir).collect()
    assert set(re.findall(r"(\w+Join) .*customer_city", "\n".join(plans))) == {
        "SortMergeJoin"
    }


def test_chi_square_drift_avoids_global_sort(spark, tiny_dir):
    with executed_plans(spark) as plans:
        drift.drift_chi_square(spark, tiny_dir).collect()
    assert plans and not any("rangepartitioning" in plan for plan in plans)


def test_numeric_encoding_avoids_interpreted_lambda(spark):
    prices = [2.5, None, float("nan"), float("-inf")]
    df = create_df(
        spark, "target long, price double", list(enumerate(prices))
    ).repartition(2)
    encoded_df = FeatureEncoding.fit(df, ["price"]).transform(df)
    assert [vector[0] for vector in column(encoded_df, "features", "target")] == [
        2.5,
        *[MISSING_VALUE_SENTINEL] * 3,
    ]
    assert "lambdafunction" not in get_physical_plan(encoded_df)
