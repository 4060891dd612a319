"""Monitoring jobs for the full drift and regression report, drift gauges and holdout metric logging."""

from dataclasses import asdict
from datetime import date, datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from shelfcast.functions.errors import rmse
from shelfcast.functions.values import finite_or_null, round_to_units
from shelfcast.jobs.register import load_model
from shelfcast.operators import residuals
from shelfcast.operators.accuracy import compute_run_metrics
from shelfcast.operators.baselines import ACTUAL
from shelfcast.operators.drift import column_drift
from shelfcast.operators.gauges import dataset_drift, compute_snapshot_gauges
from shelfcast.operators.selection import REPORTS
from shelfcast.operators.sides import (
    CURRENT,
    all_pair_dates,
    pair_dates,
    select_snapshot_sides,
)
from shelfcast.session import run_in_parallel
from shelfcast.settings import SPLIT_DATE, Target
from shelfcast.sources import files
from shelfcast.sources.run_log import record_run
from shelfcast.sources.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    STRING,
    Table,
    build_schema,
)
from shelfcast.sources.snapshots import (
    PUBLISHED_SNAPSHOTS,
    MissingSnapshotError,
    read_validation_sets,
    get_validation_target,
)
from shelfcast.sources.tables import (
    create_empty_df,
    table_exists,
    read_or_empty,
    overwrite_split_dates,
    table_path,
    write_partitions,
    write_table,
)
from shelfcast.sources.workspace import materialize

DRIFT_GAUGES = Table(
    "drift_gauges",
    build_schema(
        split_date=DATE,
        baseline_date=DATE,
        current_rows=BIGINT,
        baseline_rows=BIGINT,
        column_count=INT,
        drifted_columns=INT,
        drift_share=DOUBLE,
        dataset_drift=INT,
    ),
)
MODEL_GAUGES = Table(
    "model_gauges",
    build_schema(
        split_date=DATE,
        baseline_date=DATE,
        current_rows=BIGINT,
        baseline_rows=BIGINT,
        target_mean=DOUBLE,
        prediction_mean=DOUBLE,
        drifted_inputs=INT,
        prediction_drifted=BOOLEAN,
        drift_share=DOUBLE,
        dataset_drift=INT,
    ),
)
RUN_METRICS = Table(
    "run_metrics",
    build_schema(
        split_date=DATE,
        metric_name=STRING,
        metric_value=DOUBLE,
        rows_used=BIGINT,
        rows_skipped=BIGINT,
    ),
)


def report_folder(output: str, current_date: date, target: Target) -> str:
    """Return the report directory for a target and date."""
    return files.join(output, "reports", target.name, current_date.isoformat())


def monitor(
    spark: SparkSession,
    source: str,
    output: str,
    model: str,
    current_date: date = SPLIT_DATE,
) -> DataFrame:
    """Score the validation sets for a date and the previous week, and write a drift and regression report.

    Writes the report tables to ``<output>/reports/<target>/<date>`` and adds a run log entry. Returns a summary
    with one row each for the baseline and current snapshots.
    """
    target = get_validation_target(spark, source, pair_dates(current_date))
    folder = report_folder(output, current_date, target)
    snapshots = select_snapshot_sides(
        read_validation_sets(spark, source, pair_dates(current_date)), current_date
    )
    predictions = write_table(
        load_model(spark, model, target).predict(snapshots), folder, "scored_rows"
    )
    scored = residuals.add_residuals(predictions)
    drift_results, *_ = run_in_parallel(
        spark,
        [
            lambda: write_table(column_drift(predictions), folder, "column_drift"),
            lambda: write_table(
                residuals.quality(scored), folder, "regression_quality"
            ),
            lambda: write_table(
                residuals.weekly_residuals(scored), folder, "residual_series"
            ),
            lambda: write_table(residuals.histogram(scored), folder, "error_histogram"),
            lambda: write_table(
                residuals.compute_qq_quantiles(scored), folder, "error_quantiles"
            ),
            partial(_write_segment_tables, scored, folder),
        ],
    )
    record_run(
        output,
        f"report-{target.name}-{current_date}",
        compute_run_metrics(
            _add_actual_and_forecast(scored.filter(col("side") == CURRENT))
        ),
        experiment=REPORTS,
        split_date=current_date,
        started_at=datetime.now(timezone.utc).replace(tzinfo=None).isoformat(),
        report_path=folder,
        **asdict(target),
    )
    return _build_summary(predictions, drift_results)


def publish_gauges(
    spark: SparkSession,
    source: str,
    output: str,
    current_date: date | None = None,
    model: str | None = None,
) -> DataFrame:
    """Reload the snapshots and write drift gauges for every split date, or only for ``current_date``.

    If ``model`` is given, its predictions are tested instead of any stored in the snapshots. Gauges are deleted
    for dates whose snapshot pair is no longer complete.
    """
    return refresh_gauges(
        spark,
        source,
        output,
        DRIFT_GAUGES,
        [current_date] if current_date else None,
        model,
    )


def refresh_gauges(
    spark: SparkSession,
    source: str,
    output: str,
    table: Table,
    current_dates: list[date] | None,
    model: str | None,
) -> DataFrame:
    """Overwrite a gauge table's rows for ``current_dates`` (all dates if None) and return the full table."""
    split_dates = None if current_dates is None else all_pair_dates(current_dates)
    try:
        snapshots = read_validation_sets(spark, source, split_dates)
    except MissingSnapshotError:
        if not table_exists(spark, source, PUBLISHED_SNAPSHOTS):
            raise
        return overwrite_split_dates(
            create_empty_df(spark, table.schema), output, table, current_dates
        )
    if model:
        loaded_model = load_model(
            spark, model, get_validation_target(spark, source, split_dates)
        )
        snapshots = materialize(loaded_model.predict(snapshots))
    return overwrite_split_dates(
        compute_snapshot_gauges(snapshots, current_dates), output, table, current_dates
    )


def log_metrics(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Log the overall and per-category holdout errors of each split date's stored predictions."""
    scored = _add_actual_and_forecast(
        residuals.add_residuals(read_validation_sets(spark, source))
    )
    path = table_path(output, RUN_METRICS.name)
    write_partitions(compute_run_metrics(scored, ["split_date"]), path, "split_date")
    return read_or_empty(spark, path, RUN_METRICS.schema)


def _add_actual_and_forecast(scored: DataFrame) -> DataFrame:
    return scored.withColumns(
        {ACTUAL: col("target"), "forecast": round_to_units("prediction")}
    )


def _write_segment_tables(scored: DataFrame, folder: str) -> None:
    segmented = residuals.add_segments(scored)
    write_table(residuals.summarize_segment_errors(segmented), folder, "error_segments")
    write_table(
        residuals.summarize_segment_features(segmented), folder, "error_bias_by_feature"
    )


def _build_summary(predictions: DataFrame, drift_results: DataFrame) -> DataFrame:
    error = col("prediction") - col("target")
    snapshot_metrics = (
        predictions.withColumn("target", finite_or_null("target"))
        .groupBy("side", "split_date")
        .agg(
            count("*").alias("row_count"),
            count("target").alias("labelled_rows"),
            avg("target").alias("target_mean"),
            avg(error).alias("mean_error"),
            avg(F.abs(error)).alias("mae"),
            rmse("target", "prediction").alias("rmse"),
        )
    )
    gauges = dataset_drift(drift_results).first()
    gauge_names = (
        "drifted_inputs",
        "prediction_drifted",
        "drift_share",
        "dataset_drift",
    )
    return snapshot_metrics.withColumns(
        {name: lit(gauges[name]) for name in gauge_names}
    )
