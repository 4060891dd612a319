"""Queries that fit, tune, select and apply the demand model."""

from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfcast.columns import SERIES_WEEK_KEYS, WEEK
from shelfcast.functions.dates import add_weeks
from shelfcast.functions.values import round_to_units
from shelfcast.jobs import forecast, register, score, study, train, verdict
from shelfcast.jobs.split import store_snapshots
from shelfcast.jobs.tune import tune
from shelfcast.jobs.workflow import run_workflow, score_validation_rows
from shelfcast.operators.baselines import ACTUAL, MOVING_AVERAGE, moving_average
from shelfcast.operators.reshape import union_by_name
from shelfcast.operators.selection import best_runs_by_category
from shelfcast.operators.uploads import infer_column_types
from shelfcast.settings import NEXT_WEEKS_UNITS, WORKFLOW_SPLIT_DATE, Target
from shelfcast.sources import files
from shelfcast.sources.schemas import SCORE_UPLOADS, TRIAL_RUNS
from shelfcast.sources.tables import read_table
from shelfcast.sources.workspace import new_run_dir

RETRAIN_DATES = (date(2018, 5, 1), date(2018, 6, 1), date(2018, 7, 1), date(2018, 8, 1))
TRIALS_PER_BATCH = 5
UNITS_AND_REVENUE = (NEXT_WEEKS_UNITS, Target("sales_value_sum", 2))

_TRIAL_COLUMNS = (
    *("trial", "split_date", "depth", "iterations", "min_data_in_leaf"),
    *("train_rows", "validation_rows", "rmse", "mape", "is_best"),
)


def train_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save one model on the weekly history, and forecast its holdout weeks in whole units."""
    return train.train_model(spark, data_dir, new_run_dir(spark, "train"))


def top_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's top ten features by importance."""
    return register.load_model(
        spark, train_default_model(spark, data_dir)
    ).feature_importances(study.TOP_FEATURES)


def batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every row of the model data with the saved model and return unrounded predictions."""
    return score.score_table(
        spark,
        data_dir,
        new_run_dir(spark, "score"),
        train_default_model(spark, data_dir),
    )


def validate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each uploaded feature file for scoring and report any rejection reasons."""
    return score.check_uploads(spark, data_dir, new_run_dir(spark, "uploads"))


def infer_upload_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer whether each column in the uploaded files is numeric or text."""
    return infer_column_types(read_table(spark, data_dir, SCORE_UPLOADS))


def upload_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the features outside the training range for each row of the valid uploads."""
    return score.check_upload_ranges(spark, data_dir, new_run_dir(spark, "ranges"))


def score_uploaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every row of the valid uploads with the saved model."""
    model_path = train_default_model(spark, data_dir)
    return score.score_uploads(
        spark, data_dir, new_run_dir(spark, "score"), model_path
    ).drop("file_name")


def tune_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 15 trials across the search space and return their hyperparameters and holdout errors."""
    return _tune(spark, data_dir, wave_size=None).select(*_TRIAL_COLUMNS)


def adaptive_parameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 15 trials in three batches, using earlier holdout errors to select hyperparameters for later batches."""
    return _tune(spark, data_dir, wave_size=TRIALS_PER_BATCH).select(
        "wave", *_TRIAL_COLUMNS
    )


def select_and_register_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the best logged trial for each split date in a new model registry."""
    registry_df = register.register_best_models(
        spark, data_dir, new_run_dir(spark, "registry")
    )
    return registry_df.drop(*asdict(NEXT_WEEKS_UNITS))


def best_run_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best logged trial for each split date and category."""
    return best_runs_by_category(read_table(spark, data_dir, TRIAL_RUNS))


def walk_forward_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain at four monthly cutoffs, evaluating each model against simple baselines on the following month."""
    return train.walk_forward(
        spark, data_dir, new_run_dir(spark, "retrain"), RETRAIN_DATES
    )


def multi_horizon_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast one to four weeks ahead on the holdout set, using one model per horizon."""
    return forecast.forecast_horizons(spark, data_dir, new_run_dir(spark, "horizons"))


def next_week_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next week's units for each category and location from the raw orders."""
    return forecast.forecast_next_week(spark, data_dir, new_run_dir(spark, "forecast"))


def compare_forecast_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the holdout errors of the model and both baselines for each best seller."""
    return study.compare_methods(spark, data_dir, new_run_dir(spark, "study"))


def model_baseline_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the series where the saved model outperforms each baseline by RMSE and by MAPE; report median errors."""
    model_path = train_default_model(spark, data_dir)
    return verdict.count_baseline_wins(
        spark, data_dir, new_run_dir(spark, "verdict"), model_path
    )


def model_peak_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure underprediction per series, separately for peaks above the maximum training label and other weeks."""
    model_path = train_default_model(spark, data_dir)
    return verdict.measure_peak_shortfall(
        spark, data_dir, new_run_dir(spark, "verdict"), model_path
    )


def all_model_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end workflow and return the validation weeks scored by the promoted model."""
    return run_workflow(spark, data_dir, new_run_dir(spark, "workflow"))


def multi_target_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the workflow for units (1 week ahead) and revenue (2 weeks ahead); forecast with both Production models."""
    output_dir = new_run_dir(spark, "workflow")
    for target in UNITS_AND_REVENUE:
        run_workflow(spark, data_dir, output_dir, target=target)
    return union_by_name(
        production_forecasts(spark, output_dir, target) for target in UNITS_AND_REVENUE
    )


def production_forecasts(
    spark: SparkSession,
    output_dir: str,
    target: Target,
    split_date: date = WORKFLOW_SPLIT_DATE,
) -> DataFrame:
    """Return a workflow's validation weeks with forecasts from both baselines and the target's Production model."""
    return score_validation_rows(spark, output_dir, split_date, target).select(
        *(lit(value).alias(name) for name, value in asdict(target).items()),
        *SERIES_WEEK_KEYS,
        add_weeks(WEEK, target.horizon).alias("forecast_week"),
        col("target").alias(ACTUAL),
        col(target.target_column).cast("double").alias("latest_forecast"),
        moving_average(value=target.target_column).alias(MOVING_AVERAGE),
        round_to_units("prediction").alias("forecast"),
        "run_id",
    )


def train_default_model(spark: SparkSession, data_dir: str) -> str:
    """Run the training job with default settings and return the saved model's path."""
    output_dir = new_run_dir(spark, "train")
    train.train_model(spark, data_dir, output_dir)
    return train.model_folder(output_dir)


def _tune(spark: SparkSession, data_dir: str, wave_size: int | None) -> DataFrame:
    output_dir = new_run_dir(spark, "tune")
    snapshot_dir = files.join(output_dir, "snapshots")
    store_snapshots(spark, data_dir, snapshot_dir)
    return tune(spark, snapshot_dir, output_dir, wave_size=wave_size)
