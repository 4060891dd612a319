"""Model selection job and model registry."""

import hashlib
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfcast.models.boosting import DemandModel, load_model_target
from shelfcast.operators.selection import TUNING, best_runs
from shelfcast.settings import NEXT_WEEKS_UNITS, Target
from shelfcast.sources.partitioned import PartitionedTable
from shelfcast.sources.run_log import RUN_LOG
from shelfcast.sources.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    INT,
    STRING,
    TRIAL_RUNS,
    Table,
    build_schema,
)
from shelfcast.sources.tables import table_exists, read_all_columns, create_small_df

PRODUCTION = "Production"
ARCHIVED = "Archived"

MODEL_REGISTRY = Table(
    "model_registry",
    build_schema(
        split_date=DATE,
        version=INT,
        stage=STRING,
        run_id=STRING,
        model_path=STRING,
        depth=INT,
        iterations=INT,
        min_data_in_leaf=INT,
        rmse=DOUBLE,
        candidates=BIGINT,
        target_column=STRING,
        horizon=INT,
    ),
)


def register_best_models(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Register the best trial for each split date in the run log, and promote the latest to Production."""
    return register_winners(
        read_all_columns(spark, source, TRIAL_RUNS).to(RUN_LOG.schema), output
    )


def register_winners(runs_df: DataFrame, output: str) -> DataFrame:
    """Upsert the best runs in ``runs_df`` into the registry in ``output``, and return the registry.

    New runs get incrementing versions in split date order; an already registered run keeps its version. Each
    target has one Production version: the most recently registered run of its latest split date across the
    registry. Backfilling an older date therefore leaves the Production model unchanged.
    """
    spark = runs_df.sparkSession
    registry = _get_registry_table(spark, output)
    # Safe to collect at any log size: there is one best run per target and date, and only best runs are registered.
    selected_runs = sorted(best_runs(runs_df).collect())
    if selected_runs:
        entries = {entry.run_id: entry.asDict() for entry in registry.read().collect()}
        production = {
            _target_from_entry(entry): entry
            for entry in entries.values()
            if entry["stage"] == PRODUCTION
        }
        for run in selected_runs:
            entry = entries.setdefault(run.run_id, {"version": len(entries) + 1})
            entry.update(run.asDict())
            if (
                run.split_date
                >= production.get(_target_from_entry(entry), entry)["split_date"]
            ):
                production[_target_from_entry(entry)] = entry
        for entry in entries.values():
            entry["stage"] = (
                PRODUCTION
                if entry is production[_target_from_entry(entry)]
                else ARCHIVED
            )
        registry.replace(
            [PRODUCTION, ARCHIVED],
            create_small_df(spark, list(entries.values()), MODEL_REGISTRY.schema),
        )
    return registry.read()


def register_saved_model(
    spark: SparkSession, model: str, output: str, split_date: date, rmse: float
) -> DataFrame:
    """Register a model that was trained without tuning, given its split date and holdout RMSE."""
    run = {
        "run_id": hashlib.sha256(f"{model} {split_date}".encode()).hexdigest()[:32],
        "experiment": TUNING,
    }
    run |= {
        "split_date": split_date,
        "rmse": rmse,
        "model_path": model,
        **asdict(load_model_target(spark, model)),
    }
    return register_winners(create_small_df(spark, [run], RUN_LOG.schema), output)


def get_production_entry(
    spark: SparkSession, base_dir: str, target: Target = NEXT_WEEKS_UNITS
) -> dict:
    """Return the registry entry for the target's Production model."""
    for entry in _get_registry_table(spark, base_dir).read([PRODUCTION]).collect():
        if _target_from_entry(entry.asDict()) == target:
            return entry.asDict()
    raise LookupError(f"{base_dir} has no model for {target.name} in {PRODUCTION}")


def load_model(
    spark: SparkSession, path: str, target: Target = NEXT_WEEKS_UNITS
) -> DemandModel:
    """Load the target's Production model if ``path`` contains a registry, otherwise the model saved at ``path``."""
    if table_exists(spark, path, MODEL_REGISTRY):
        path = get_production_entry(spark, path, target)["model_path"]
    model = DemandModel.load(spark, path)
    if model.target != target:
        raise LookupError(
            f"the model in {path} predicts {model.target.name}, not {target.name}"
        )
    return model


def _get_registry_table(spark: SparkSession, base_dir: str) -> PartitionedTable:
    return PartitionedTable(spark, base_dir, MODEL_REGISTRY, partition_by="stage")


def _target_from_entry(entry: dict) -> Target:
    return Target(entry["target_column"], entry["horizon"])
