"""Drift alert job. An alert opens when a column or the whole dataset starts to drift, and resolves when it stops."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lead, max_by, min_by

from shelfcast.operators.gauges import dataset_drift, snapshot_verdicts
from shelfcast.operators.reshape import union_by_name
from shelfcast.settings import SNAPSHOT_INTERVAL
from shelfcast.sources.schemas import BOOLEAN, DATE, DOUBLE, STRING, Table, build_schema
from shelfcast.sources.snapshots import read_validation_sets
from shelfcast.sources.tables import (
    read_or_empty,
    overwrite_split_dates,
    create_small_df,
    table_path,
    write_table,
)
from shelfcast.sources.workspace import materialize

# One result per check and column. ``made_from`` is a checksum of the two snapshots that were compared.
DRIFT_CHECKS = Table(
    "drift_checks",
    build_schema(
        split_date=DATE,
        column_name=STRING,
        test_name=STRING,
        score=DOUBLE,
        drifted=BOOLEAN,
        made_from=STRING,
    ),
)
DRIFT_ALERTS = "drift_alerts"


def update_alerts(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Check each snapshot for drift against the previous week's, and update ``drift_alerts``.

    Results are persisted, and only new or changed snapshot pairs are tested. Alerts are rebuilt from
    all stored results, so a rerun does not create duplicates.
    """
    snapshots = read_validation_sets(spark, source)
    checksum = expr("concat_ws(':', count(*), bit_xor(xxhash64(*)))")
    checksums = dict(
        snapshots.groupBy("split_date").agg(checksum).dropna().collect()
    )  # One row per split date.
    pair_checksums = {
        day: f"{checksums[day - SNAPSHOT_INTERVAL]} {checksums[day]}"
        for day in checksums
        if day - SNAPSHOT_INTERVAL in checksums
    }
    checks = read_or_empty(
        spark, table_path(output, DRIFT_CHECKS.name), DRIFT_CHECKS.schema
    )
    stored_checksums = dict(
        checks.select("split_date", "made_from").distinct().collect()
    )
    stale_dates = {day for day, _ in pair_checksums.items() ^ stored_checksums.items()}
    if stale_dates:
        column_results = materialize(
            snapshot_verdicts(snapshots, stale_dates & pair_checksums.keys())
        )
        dataset_results = dataset_drift(column_results, ["split_date"]).selectExpr(
            "split_date",
            "'dataset' AS column_name",
            "'share' AS test_name",
            "drift_share AS score",
            "dataset_drift = 1 AS drifted",
        )
        lineage = [
            {"split_date": day, "made_from": pair_checksum}
            for day, pair_checksum in pair_checksums.items()
        ]
        lineage = create_small_df(
            spark, lineage, build_schema(split_date=DATE, made_from=STRING)
        )
        drift_results = union_by_name([column_results, dataset_results]).join(
            lineage, "split_date"
        )
        checks = overwrite_split_dates(drift_results, output, DRIFT_CHECKS, stale_dates)
    return write_table(build_drift_alerts(checks), output, DRIFT_ALERTS)


def build_drift_alerts(checks: DataFrame) -> DataFrame:
    """Return one alert per run of consecutive checks in which a column drifted, with the test that triggered it."""
    window = Window.partitionBy("column_name").orderBy("split_date")
    with_run_ids = checks.withColumns(
        {
            "calm_checks": count_if(~col("drifted")).over(window),
            "next_check": lead("split_date").over(window),
        }
    )
    return (
        with_run_ids.filter("drifted")
        .groupBy("column_name", "calm_checks")
        .agg(
            F.min("split_date").alias("opened_on"),
            F.max("split_date").alias("last_seen"),
            count("*").cast("int").alias("check_count"),
            max_by("next_check", "split_date").alias("resolved_on"),
            min_by("test_name", "split_date").alias("test_name"),
            min_by("score", "split_date").alias("score"),
        )
        .drop("calm_checks")
    )
