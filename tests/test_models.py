import math
import random

import pytest

from shelfcast.models.boosting import DemandModel, TrainingSet, TreeSettings
from shelfcast.models.encoding import FeatureEncoding
from shelfcast.operators import reshape
from shelfcast.session import session_settings
from shelfcast.sources.schemas import SchemaError
from tests.support import column, create_df, get_physical_plan

ROWS = "row_no int, town string, signal double, noise int, target double"
FEATURES = ["town", "signal", "noise"]
SMALL_TREE_SETTINGS = TreeSettings(depth=3, iterations=4)
EDGE_CASE_ROWS = [
    (0, "nowhere", 0.9, 1),
    (1, None, None, None),
    (2, "big", math.nan, 1),
    (3, "big", math.inf, 1),
]


def make_synthetic_rows(seed: int) -> list[tuple]:
    """Generate rows with a noisy target: +20 if signal > 0.5, +10 if town is "big" and +40 if signal is null."""
    rng = random.Random(seed)
    rows = []
    for row_no in range(600):
        town = rng.choice(["big", "small", ""])
        signal = rng.choice([None, 0.1, 0.2, 0.8, 0.9])
        target = (
            10 * (town == "big")
            + (40 if signal is None else 20 * (signal > 0.5))
            + rng.gauss(0, 1)
        )
        rows.append((row_no, town, signal, rng.randrange(100), target))
    return rows


@pytest.fixture(scope="module")
def model(spark) -> DemandModel:
    return TrainingSet.from_rows(
        create_df(spark, ROWS, make_synthetic_rows(1) + EDGE_CASE_ROWS), FEATURES
    ).fit(SMALL_TREE_SETTINGS)


def test_model_recovers_synthetic_signal_on_holdout_set(spark, model):
    predictions_df = model.predict(create_df(spark, ROWS, make_synthetic_rows(2)))
    assert (
        predictions_df.selectExpr("sqrt(avg(pow(target - prediction, 2)))").first()[0]
        < 1.2
    )
    importances_df = model.feature_importances()
    assert column(importances_df, "feature", "importance_rank") == [
        "signal",
        "town",
        "noise",
    ]
    assert sum(column(importances_df, "importance")) == pytest.approx(100)


def test_encoding_handles_missing_values_and_unseen_categories(spark, model):
    vectors = column(
        model.encoding.transform(create_df(spark, ROWS, EDGE_CASE_ROWS)),
        "features",
        "row_no",
    )
    assert all(
        len(vector) == 3 and all(map(math.isfinite, vector)) for vector in vectors
    )
    assert vectors[0][0] == vectors[1][0] == model.encoding.mean_label
    assert vectors[2] == vectors[3]


def test_predictions_match_after_reload_and_column_reordering(spark, model, output):
    df = create_df(spark, ROWS, make_synthetic_rows(2)[4:] + EDGE_CASE_ROWS)
    model.save(output)
    reloaded_predictions_df = DemandModel.load(spark, output).predict(
        df.select(*reversed(df.columns))
    )
    assert column(reloaded_predictions_df, "prediction", "row_no") == column(
        model.predict(df), "prediction", "row_no"
    )


def test_fit_is_invariant_to_row_order_and_partitioning(spark, model):
    shuffled_df = create_df(spark, ROWS, reversed(make_synthetic_rows(1))).repartition(
        5
    )
    refitted_model = TrainingSet.from_rows(shuffled_df, FEATURES).fit(
        SMALL_TREE_SETTINGS
    )
    assert column(
        refitted_model.predict(shuffled_df), "prediction", "row_no"
    ) == pytest.approx(column(model.predict(shuffled_df), "prediction", "row_no"))


def test_predict_raises_schema_error_listing_invalid_columns(spark, model):
    df = create_df(spark, ROWS, EDGE_CASE_ROWS)
    with pytest.raises(SchemaError, match="lacks required columns: signal"):
        model.predict(df.drop("signal"))
    with pytest.raises(
        SchemaError, match=r"town \(must be text\), noise \(must be a number\)"
    ):
        model.predict(df.selectExpr("1 AS town", "signal", "string(noise) AS noise"))


def test_training_requires_labelled_rows(spark):
    with pytest.raises(ValueError, match="no labelled rows"):
        TrainingSet.from_rows(create_df(spark, ROWS, EDGE_CASE_ROWS), FEATURES)


def test_shallow_and_deep_models_differ_only_in_logged_hyperparameters(spark, model):
    deep_model = TrainingSet.from_rows(
        create_df(spark, ROWS, make_synthetic_rows(1)), FEATURES
    ).fit(TreeSettings(20, 3, 1))
    shallow_params, deep_params = (
        {param.name: value for param, value in m.trees.extractParamMap().items()}
        for m in (model, deep_model)
    )
    differences = {
        name for name in shallow_params if shallow_params[name] != deep_params[name]
    } - {"checkpointInterval"}
    assert differences == {"maxDepth", "maxIter", "minInstancesPerNode"}
    predictions_df = deep_model.predict(create_df(spark, ROWS, make_synthetic_rows(2)))
    assert (
        predictions_df.selectExpr("sqrt(avg(pow(target - prediction, 2)))").first()[0]
        < 1.6
    )


def test_predictions_are_clipped_at_zero_not_at_min_label(spark):
    # Two features each reduce a label of 100 by 40 and never co-occur in the training data.
    rows = [
        (0, "a", 0.0, 0, 100.0),
        (1, "a", 1.0, 0, 60.0),
        (2, "a", 0.0, 1, 60.0),
    ] * 20
    both_features_df = create_df(spark, ROWS, [(0, "a", 1.0, 1)])
    train_df = create_df(spark, ROWS, rows)
    for label_offset, expected in ((0, pytest.approx(45, abs=14)), (59, 0)):
        training_set = TrainingSet.from_rows(
            train_df.withColumn("target", train_df.target - label_offset), FEATURES
        )
        assert (
            training_set.fit(TreeSettings(1, 8, 1))
            .predict(both_features_df)
            .first()
            .prediction
            == expected
        )


def test_encoding_shuffles_only_on_high_cardinality_column(spark, monkeypatch):
    monkeypatch.setattr(reshape, "BROADCAST_ROWS", 50)
    df = spark.range(200).selectExpr(
        "string(id % 3) AS category", "string(id) AS city", "id", "1D AS target"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(
            FeatureEncoding.fit(df, ["category", "city", "id"]).transform(df)
        )
    assert "hashpartitioning(city" in plan and "hashpartitioning(category" not in plan
