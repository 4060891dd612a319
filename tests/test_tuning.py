from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from shelfcast.jobs.register import (
    load_model,
    get_production_entry,
    register_best_models,
)
from shelfcast.plans import features_sql, modelling
from shelfcast.sources.schemas import TRIAL_RUNS
from tests.support import append_data_file, connect_duckdb, stop


def test_default_tuning_covers_search_space_and_beats_mean_baseline(spark, data_dir):
    trials = sorted(modelling.tune_model(spark, data_dir).collect())
    assert [trial.trial for trial in trials] == list(range(1, 16))
    assert all(
        1 <= t.depth <= 20 and 10 <= t.iterations <= 50 and 1 <= t.min_data_in_leaf <= 4
        for t in trials
    )
    assert max(trial.depth * trial.iterations for trial in trials) > 400
    (best_trial,) = (trial for trial in trials if trial.is_best)
    assert (
        best_trial == min(trials, key=lambda trial: trial.rmse)
        and best_trial.train_rows >= 1000
    )
    [(baseline_rmse,)] = (
        connect_duckdb(data_dir)
        .sql(
            f"""WITH labelled AS (SELECT split, target_1_semana AS y FROM ({features_sql.TARGET_AND_SPLIT_SQL}))
            SELECT sqrt(avg((y - (SELECT avg(y) FROM labelled WHERE split = 'train')) ^ 2))
            FROM labelled WHERE split = 'validation'"""
        )
        .fetchall()
    )
    assert (
        best_trial.rmse
        <= max(trials, key=lambda trial: trial.depth).rmse
        < 0.75 * baseline_rmse
    )


def test_registry_adds_only_new_best_runs_and_keeps_one_in_production(
    spark, source, output
):
    def log_and_register(*runs: tuple) -> list:
        rows = [
            (
                run_id,
                "tuning",
                date(2018, 5, day),
                datetime(2018, 9, 1),
                2,
                10,
                1,
                rmse,
                1.0,
                [],
                "somewhere",
            )
            for run_id, day, rmse in runs
        ]
        append_data_file(source, TRIAL_RUNS, rows)
        return sorted(
            register_best_models(spark, source, output)
            .select("version", "run_id", "stage")
            .collect()
        )

    assert log_and_register(("failed", 1, float("nan"))) == []
    registry = log_and_register(("b", 8, 2.0), ("a", 8, 2.0), ("c", 1, 1.0))
    assert registry == [(1, "c", "Archived"), (2, "a", "Production")]
    assert log_and_register() == registry
    assert log_and_register(("d", 8, 1.5)) == [
        (1, "c", "Archived"),
        (2, "a", "Archived"),
        (3, "d", "Production"),
    ]
    assert get_production_entry(spark, output)["run_id"] == "d"
