from datetime import date
from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pytest

from shelfcast.columns import SERIES_WEEK_KEYS, UNITS
from shelfcast.jobs.prepare import prepare_demand
from shelfcast.plans.demand_sql import WEEKLY_DEMAND_SQL, WEEKLY_NATIONAL_DEMAND_SQL
from shelfcast.plans.features import BACKFILL_DATES, snapshot_backfill
from shelfcast.sources.csv_files import write_csv
from shelfcast.sources.partitioned import PartitionedTable
from shelfcast.sources.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    ITEMS,
    NATIONAL_HISTORY,
    NATIONAL_ORDERS_BY_WEEK,
    STRING,
    WEEKLY_HISTORY,
    SchemaError,
    Table,
    define_series_table,
    build_schema,
)
from shelfcast.sources.snapshots import MissingSnapshotError, SnapshotStore
from shelfcast.sources.tables import read_table, write_table
from shelfcast.sources.workspace import new_run_dir, get_checkpoint_dir
from tests.support import (
    Stop,
    assert_matches_sql,
    append_data_file,
    executed_plans,
    create_df,
    get_physical_plan,
    stop,
    read_stored_rows,
)

AMOUNTS = Table("amounts", build_schema(amount=BIGINT, month=STRING))
SPLIT_ROWS = define_series_table(
    "rows", split_date=DATE, split=STRING, feature=DOUBLE, label=DOUBLE
)
FIRST, SECOND = date(2018, 5, 1), date(2018, 5, 8)


def open_amounts_table(spark, output) -> PartitionedTable:
    return PartitionedTable(spark, output, AMOUNTS, "month")


@pytest.fixture
def amounts(spark, output) -> PartitionedTable:
    table = open_amounts_table(spark, output)
    table.create(
        create_df(spark, AMOUNTS, [(1, "2018-01"), (2, "2018-02"), (3, "2018-03")])
    )
    return table


def test_replace_can_empty_a_partition_and_preserves_other_partitions(spark, amounts):
    original_files = set(Path(amounts.path, "month=2018-03").rglob("*"))
    amounts.replace(
        ["2018-01", "2018-02", "2018-04"],
        create_df(spark, AMOUNTS, [(5, "2018-02"), (6, "2018-04")]),
    )
    assert sorted(amounts.read().collect()) == [
        (3, "2018-03"),
        (5, "2018-02"),
        (6, "2018-04"),
    ]
    assert set(Path(amounts.path, "month=2018-03").rglob("*")) == original_files


@pytest.mark.parametrize(("stopped_at", "amount"), [(1, 1), (2, 1), (3, 11)])
def test_interrupted_replace_is_atomic_and_leaves_no_orphan_data(
    spark, output, amounts, stopped_at, amount
):
    publish, call_counter = amounts._publish, count(1)
    amounts._publish = lambda *args, **kwargs: (
        stop if next(call_counter) == stopped_at else publish
    )(*args, **kwargs)
    with pytest.raises(Stop):
        amounts.replace(
            ["2018-01"],
            amounts.read(["2018-01"]).selectExpr("amount + 10 AS amount", "month"),
        )
    reopened = open_amounts_table(spark, output)
    assert reopened.read(["2018-01"]).collect() == [(amount, "2018-01")]
    reopened.replace(["2018-02"], create_df(spark, AMOUNTS, [(12, "2018-02")]))
    assert sorted(
        row["amount"] for row in read_stored_rows(output, AMOUNTS.name)
    ) == sorted([amount, 12, 3])


@pytest.mark.parametrize("partition", ["2018-01/../../elsewhere", "", None])
def test_replace_rejects_invalid_partition_name_without_writing(
    spark, amounts, partition
):
    original_files = set(Path(amounts.path).rglob("*"))
    with pytest.raises(ValueError, match="partition names"):
        amounts.replace([partition], create_df(spark, AMOUNTS, [(9, partition)]))
    assert set(Path(amounts.path).rglob("*")) == original_files


def test_replace_writes_partition_once(spark, amounts):
    with executed_plans(spark) as plans:
        amounts.replace(
            ["2018-01"],
            amounts.read(["2018-01"]).selectExpr("amount + 10 AS amount", "month"),
        )
    assert sum("FileScan" in plan for plan in plans) == 1


def make_split_df(spark, split_date: date, *splits: str):
    rows = [
        (date(2018, 1, 1), "toys", "SP", f"town {n}", split_date, split, n, -n)
        for n, split in enumerate(splits, 1)
    ]
    return create_df(spark, SPLIT_ROWS, rows)


def test_backfill_preserves_duplicates_and_null_keys_and_omits_empty_splits(
    spark, source
):
    first_week = date(2018, 1, 1)
    last_week = date(2018, 1, 8)
    sales = [
        (first_week, "santos", 1),
        *[(last_week, "santos", 2)] * 2,
        (first_week, None, 3),
        (last_week, None, 4),
        (last_week, "", None),
    ]
    rows = [
        dict(zip((*SERIES_WEEK_KEYS, UNITS), (week, "toys", "SP", city, units)))
        for week, city, units in sales
    ]
    append_data_file(source, WEEKLY_HISTORY, rows)
    append_data_file(source, NATIONAL_HISTORY, [])
    summary_rows = snapshot_backfill(spark, source).collect()
    assert sorted(summary_rows) == [
        (split_date, "train", 6, 3, 2, first_week, last_week, 8.0)
        for split_date in BACKFILL_DATES
    ]


def test_snapshot_overwrite_replaces_all_splits_and_preserves_other_dates(
    spark, output
):
    store = SnapshotStore(spark, output)
    for split_date in (FIRST, SECOND):
        store.write(
            make_split_df(spark, split_date, "train", "validation"),
            [split_date],
            "label",
        )
    store.write(make_split_df(spark, SECOND, "validation"), [SECOND], "label")
    stored_df = store.read([FIRST, SECOND]).select(
        "split_date", "split", "feature", "target"
    )
    assert sorted(stored_df.collect()) == [
        (FIRST, "train", 1, -1),
        (FIRST, "validation", 2, -2),
        (SECOND, "validation", 1, -1),
    ]
    assert all(
        str(SECOND) in path
        for path in store.read([SECOND, date(2019, 1, 1)]).inputFiles()
    )
    assert "label" not in spark.read.parquet(f"{output}/features.parquet").columns


def test_partially_written_snapshot_is_treated_as_missing(spark, output, monkeypatch):
    store = SnapshotStore(spark, output)
    store.write(make_split_df(spark, FIRST, "train"), [FIRST], "label")
    monkeypatch.setattr(store, "_write_part", stop)
    with pytest.raises(Stop):
        store.write(make_split_df(spark, FIRST, "train"), [FIRST], "label")
    with pytest.raises(MissingSnapshotError):
        store.read([FIRST])


def test_read_table_rejects_missing_required_columns(spark, source):
    write_table(
        create_df(spark, "order_id string, price double, colour string", []),
        source,
        ITEMS.name,
    )
    with pytest.raises(
        SchemaError, match="shop_order_items.* product_id, freight_value"
    ):
        read_table(spark, source, ITEMS)


def test_read_table_casts_compatible_types_and_drops_extra_columns(spark, source):
    stored_df = spark.sql(
        "SELECT 'red' AS colour, 7 AS product_id, 1 AS order_id, 9.95 AS price, 2 AS freight_value"
    )
    write_table(stored_df, source, ITEMS.name)
    assert read_table(spark, source, ITEMS).collect() == [("1", "7", 9.95, 2.0)]


def test_read_table_falls_back_to_csv_when_parquet_is_missing(spark, source):
    items_df = create_df(spark, ITEMS, [("007", "", 9.95, None)])
    write_csv(items_df, source, ITEMS.name)
    assert read_table(spark, source, ITEMS).collect() == items_df.collect()


def test_prepare_demand_rerun_overwrites_both_tables(spark, tiny_dir, output):
    prepare_demand(spark, tiny_dir, output)
    local_demand_df = prepare_demand(
        spark, tiny_dir, output, categories=None, cities=None, fill_gaps=False
    )
    assert_matches_sql(local_demand_df, WEEKLY_DEMAND_SQL, tiny_dir)
    assert_matches_sql(
        read_table(spark, output, NATIONAL_ORDERS_BY_WEEK),
        WEEKLY_NATIONAL_DEMAND_SQL,
        tiny_dir,
    )


def test_run_dir_is_under_configured_checkpoint_dir(spark):
    assert new_run_dir(spark, "test").startswith(spark.conf.get("spark.checkpoint.dir"))


def test_checkpoint_dir_is_required_on_a_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_snapshot_joins_labels_to_features_without_broadcast(spark, output):
    store = SnapshotStore(spark, output)
    rows = [
        (date(2018, 1, 1), "toys", "SP", f"town {n}", FIRST, "train", n, 2.0 * n)
        for n in (1.0, 2.0)
    ]
    store.write(create_df(spark, SPLIT_ROWS, rows), [FIRST], "label")
    snapshot_df = store.read([FIRST]).select("feature", "target")
    assert sorted(snapshot_df.collect()) == [(1, 2), (2, 4)]
    assert "Broadcast" not in get_physical_plan(snapshot_df)
