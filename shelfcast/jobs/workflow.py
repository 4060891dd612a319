"""End-to-end workflow, from raw orders to a registered and monitored model."""

import json
import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfcast.columns import SERIES_WEEK_KEYS
from shelfcast.jobs.monitor import monitor
from shelfcast.jobs.prepare import build_features, prepare_demand
from shelfcast.jobs.register import get_production_entry, register_winners
from shelfcast.jobs.split import store_snapshots
from shelfcast.jobs.tune import TRIALS, tune
from shelfcast.models.boosting import DemandModel
from shelfcast.models.search import SearchSpace
from shelfcast.operators.sides import pair_dates
from shelfcast.settings import (
    BEST_SELLERS,
    MODELLING_PERIOD,
    NEXT_WEEKS_UNITS,
    SNAPSHOT_INTERVAL,
    WORKFLOW_SPLIT_DATE,
    Period,
    Target,
)
from shelfcast.sources import files
from shelfcast.sources.run_log import read_runs
from shelfcast.sources.schemas import EXTRA_HOLIDAYS, SHOP_TABLES
from shelfcast.sources.snapshots import SnapshotStore, read_validation_sets

STAGES = ("prepare", "features", "split", "tune", "register", "monitor")
SHARED_STAGES = STAGES[:2]  # Shared by all targets.

log = logging.getLogger(__name__)


def run_workflow(
    spark: SparkSession,
    source: str,
    output: str,
    stage: str | None = None,
    split_date: date = WORKFLOW_SPLIT_DATE,
    period: Period = MODELLING_PERIOD,
    categories: Sequence[str] | None = BEST_SELLERS.categories,
    cities: Sequence[str] | None = BEST_SELLERS.cities,
    trials: int = TRIALS,
    space: SearchSpace = SearchSpace(),
    target: Target = NEXT_WEEKS_UNITS,
) -> DataFrame | None:
    """Run the prepare, features, split, tune, register and monitor stages, resuming at the first incomplete one.

    A completed stage is skipped as long as its settings, the raw files and its upstream stages are unchanged.
    Passing ``stage`` runs only that stage, even if it is complete, and invalidates the downstream stages. A full
    run returns the validation weeks scored by the target's Production model.

    Runs for multiple targets can share an output directory. They then share the model data, the run log and the
    registry, while each has its own snapshots, Production model and reports.
    """
    workflow = _Workflow(
        spark,
        source,
        output,
        split_date,
        period,
        categories,
        cities,
        trials,
        space,
        target,
    )
    if stage is not None:
        workflow.run(stage)
        return None
    for stage_name in STAGES:
        if workflow.is_finished(stage_name):
            log.info("Stage %s is already finished", stage_name)
        else:
            workflow.run(stage_name)
    scored_df = score_validation_rows(spark, output, split_date, target)
    return scored_df.select(
        *SERIES_WEEK_KEYS, target.target_column, "target", "prediction", "run_id"
    )


def snapshot_folder(output: str, target: Target) -> str:
    """Return the workflow's snapshot directory for a target."""
    return files.join(output, "snapshots", target.name)


def score_validation_rows(
    spark: SparkSession, output: str, split_date: date, target: Target
) -> DataFrame:
    """Score the validation set with the target's Production model, adding ``prediction`` and ``run_id``."""
    entry = get_production_entry(spark, output, target)
    val_df = read_validation_sets(spark, snapshot_folder(output, target), [split_date])
    return (
        DemandModel.load(spark, entry["model_path"])
        .predict(val_df)
        .withColumn("run_id", lit(entry["run_id"]))
    )


@dataclass(frozen=True)
class _Workflow:
    """Workflow runner with one method per stage. Writes each stage's completion marker to ``<output>/stages``."""

    spark: SparkSession
    source: str
    output: str
    split_date: date
    period: Period
    categories: Sequence[str] | None
    cities: Sequence[str] | None
    trials: int
    space: SearchSpace
    target: Target

    @property
    def snapshots(self) -> str:
        return snapshot_folder(self.output, self.target)

    def prepare(self) -> None:
        prepare_demand(
            self.spark,
            self.source,
            self.output,
            self.period,
            self.categories,
            self.cities,
        )

    def features(self) -> None:
        build_features(self.spark, self.output, self.output)

    def split(self) -> None:
        store_snapshots(
            self.spark,
            self.output,
            self.snapshots,
            pair_dates(self.split_date),
            self.target,
        )

    def tune(self) -> list[str]:
        runs_df = tune(
            self.spark,
            self.snapshots,
            self.output,
            self.split_date,
            self.trials,
            space=self.space,
        )
        return [run.run_id for run in runs_df.select("run_id").collect()]

    def register(self) -> None:
        # Use only trials from the latest tuning: older trials for the same date were evaluated on different data.
        run_ids = self._receipt("tune")["result"]
        register_winners(
            read_runs(self.spark, self.output).filter(col("run_id").isin(run_ids)),
            self.output,
        )

    def monitor(self) -> None:
        if SnapshotStore(self.spark, self.snapshots).has(
            self.split_date - SNAPSHOT_INTERVAL
        ):
            monitor(
                self.spark, self.snapshots, self.output, self.output, self.split_date
            )
        else:
            log.warning(
                "No report: there is no snapshot a week before %s", self.split_date
            )

    def run(self, stage: str) -> None:
        if stage not in STAGES:
            raise ValueError(
                f"unknown stage {stage!r}; the stages are {', '.join(STAGES)}"
            )
        incomplete_stages = [
            upstream
            for upstream in STAGES[: STAGES.index(stage)]
            if not self._receipt(upstream)
        ]
        if incomplete_stages:
            raise ValueError(
                f"stage {stage} needs these stages first: {', '.join(incomplete_stages)}"
            )
        log.info("Running stage %s", stage)
        files.write_json(self.spark, self._receipt_path(stage), {})
        result = getattr(self, stage)()
        completion_marker = {
            "id": uuid.uuid4().hex,
            "made_from": self._made_from(stage),
            "result": result,
        }
        files.write_json(self.spark, self._receipt_path(stage), completion_marker)

    def is_finished(self, stage: str) -> bool:
        return self._receipt(stage).get("made_from") == self._made_from(stage)

    def _made_from(self, stage: str) -> str:
        """Build a stage's cache key from its settings and either the raw file fingerprint or the upstream marker id."""
        stage_settings = {
            "prepare": [self.source, self.period, self.categories, self.cities],
            "split": [self.split_date],
            "tune": [self.trials, self.space],
        }
        if stage == STAGES[0]:
            table_names = ",".join(
                table.name for table in (*SHOP_TABLES, EXTRA_HOLIDAYS)
            )
            input_version = files.fingerprint(
                self.spark, files.join(self.source, "{" + table_names + "}.*")
            )
        else:
            input_version = self._receipt(STAGES[STAGES.index(stage) - 1]).get("id")
        return json.dumps([stage_settings.get(stage), input_version], default=str)

    def _receipt(self, stage: str) -> dict:
        return files.read_json(self.spark, self._receipt_path(stage)) or {}

    def _receipt_path(self, stage: str) -> str:
        marker_name = stage if stage in SHARED_STAGES else f"{stage}-{self.target.name}"
        return files.join(self.output, "stages", f"{marker_name}.json")
