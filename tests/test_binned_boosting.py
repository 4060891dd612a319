"""Tests for gradient boosting on binned rows, using Spark's GBTRegressor as the reference."""

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml.regression import GBTRegressor
from pyspark.sql.functions import xxhash64

from shelfcast.models import binned_boosting, block_jobs, boosting, encoding
from shelfcast.models.boosting import MODEL_SEED, DemandModel, TrainingSet, TreeSettings
from shelfcast.models.trees import (
    Block,
    add_level,
    find_best_splits,
    grow_branches,
    compute_histograms,
    create_empty_nodes,
    route_to_leaves,
    to_bins,
)
from shelfcast.sources.workspace import distribute_library
from tests.support import column, stop


def make_training_set(
    spark, row_count: int, target_expr: str = "40 * a * b + 9 * c + 5 * rand(4)"
) -> TrainingSet:
    df = spark.range(0, row_count, 1, 2).selectExpr(
        "id", "rand(1) AS a", "int(7 * rand(2)) AS b", "randn(3) AS c"
    )
    return TrainingSet.from_rows(
        df.selectExpr("*", f"{target_expr} AS target"), ["a", "b", "c"]
    )


def get_fitted_values(trees, training: TrainingSet) -> list[float]:
    return column(trees.transform(training.vectors), "prediction", "target")


def assert_matches_reference_regressor(
    trees, training: TrainingSet, params: TreeSettings
) -> None:
    expected = GBTRegressor(
        labelCol="target",
        maxDepth=params.depth,
        maxIter=params.iterations,
        minInstancesPerNode=params.min_data_in_leaf,
        seed=MODEL_SEED,
    ).fit(training.vectors)
    assert get_fitted_values(trees, training) == pytest.approx(
        get_fitted_values(expected, training)
    )
    assert list(trees.featureImportances) == pytest.approx(
        list(expected.featureImportances.toArray()), abs=1e-4
    )


@pytest.fixture(scope="module")
def training(spark) -> TrainingSet:
    return make_training_set(spark, 500)


def test_small_nodes_do_not_trigger_one_job_per_level(spark, training):
    sc = spark.sparkContext
    params = TreeSettings(20, 3, 1)
    sc.setLocalProperty("spark.jobGroup.id", "deep fit")
    try:
        model = training.fit(params)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup("deep fit")) < 10
    assert_matches_reference_regressor(model.trees, training, params)


def test_branches_grown_in_parallel_match_reference_regressor(spark, monkeypatch):
    monkeypatch.setattr(binned_boosting, "MOST_BLOCK_ROWS", 2_500)
    training = make_training_set(spark, 12_000)
    params = TreeSettings(9, 2, 3)
    assert_matches_reference_regressor(training.fit(params).trees, training, params)


def test_deep_and_shallow_models_round_trip_when_overwriting_same_path(
    spark, training, output
):
    for params in (TreeSettings(8, 2, 1), TreeSettings(1, 1, 1)):
        model = training.fit(params)
        model.save(output)
        loaded = DemandModel.load(spark, output)
        assert get_fitted_values(loaded.trees, training) == get_fitted_values(
            model.trees, training
        )
        assert (
            loaded.feature_importances().collect()
            == model.feature_importances().collect()
        )


def test_single_row_produces_trees_without_splits(spark):
    training = make_training_set(spark, 1, "7")
    assert get_fitted_values(training.fit(TreeSettings(8, 2, 1)).trees, training) == [7]


def test_subsequent_fits_reuse_binned_rows(training, monkeypatch):
    training.fit(TreeSettings(6, 1, 1))
    monkeypatch.setattr(binned_boosting.BinnedRows, "from_vectors", stop)
    assert len(training.fit(TreeSettings(12, 2, 2)).trees.members) == 2


def test_large_training_set_uses_binning_for_shallow_trees(spark, monkeypatch):
    monkeypatch.setattr(boosting, "LARGE_TRAINING_ROWS", 600)
    monkeypatch.setattr(binned_boosting, "MOST_BLOCK_ROWS", 300)
    training = make_training_set(spark, 600)
    params = TreeSettings(4, 3, 20)
    with monkeypatch.context() as patch:
        patch.setattr(GBTRegressor, "fit", stop)
        model = training.fit(params)
    assert_matches_reference_regressor(model.trees, training, params)


def test_deep_tree_on_single_block_uses_multiple_tasks(spark):
    sc = spark.sparkContext
    training = make_training_set(spark, 12_000)
    params = TreeSettings(10, 2, 3)
    training.fit(TreeSettings(6, 1, 1))
    sc.setLocalProperty("spark.jobGroup.id", "shared branches")
    try:
        model = training.fit(params)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("shared branches"))
    assert max(tracker.getStageInfo(max(job.stageIds)).numTasks for job in jobs) == 3
    assert_matches_reference_regressor(model.trees, training, params)


def test_shallow_trees_do_not_recache_rows_per_tree(spark, monkeypatch):
    monkeypatch.setattr(boosting, "LARGE_TRAINING_ROWS", 600)
    monkeypatch.setattr(binned_boosting, "MOST_BLOCK_ROWS", 300)
    training = make_training_set(spark, 600)
    params = TreeSettings(1, 12, 20)
    persisted_rdds, original_persist = [], RDD.persist
    monkeypatch.setattr(
        RDD,
        "persist",
        lambda rdd, level: persisted_rdds.append(rdd) or original_persist(rdd, level),
    )
    model = training.fit(params)
    assert [rdd.is_cached for rdd in persisted_rdds] == [False, False]
    assert_matches_reference_regressor(model.trees, training, params)


@pytest.mark.parametrize("min_rows", [1, 4, 200])
def test_branch_splits_match_full_histogram_splits(min_rows):
    rng = np.random.default_rng(1)
    bins = rng.integers(0, [[1], [2], [5], [34], [34], [34]], (6, 3_000), np.uint8)
    bins[4] = (
        33 - bins[3]
    )  # Mirror feature 3 so the two features tie on gain at every split.
    residuals = bins[3] * (bins[1] + 0.1) + rng.normal(size=3_000)
    expected = create_empty_nodes(1)
    nodes = np.zeros(1, np.intp)
    actual = grow_branches(expected, nodes, bins, residuals, 14, min_rows)
    while len(nodes):
        histograms = compute_histograms(
            bins, residuals, route_to_leaves(expected, bins), nodes
        )
        expected, nodes = add_level(
            expected,
            nodes,
            *find_best_splits(expected[nodes], histograms, min_rows),
            14,
        )
    assert np.array_equal(actual["moments"], expected["moments"])
    assert np.array_equal(actual[actual["gain"] > 0], expected[expected["gain"] > 0])


def test_shallow_tree_runs_one_stage_per_level(spark, monkeypatch):
    monkeypatch.setattr(boosting, "LARGE_TRAINING_ROWS", 600)
    monkeypatch.setattr(binned_boosting, "MOST_BLOCK_ROWS", 100)
    sc = spark.sparkContext
    training = make_training_set(spark, 600)
    params = TreeSettings(2, 2, 20)
    training.fit(TreeSettings(1, 1, 1))
    sc.setLocalProperty("spark.jobGroup.id", "shallow fit")
    try:
        model = training.fit(params)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert_matches_reference_regressor(model.trees, training, params)
    tracker = sc.statusTracker()
    assert [
        len(tracker.getJobInfo(job_id).stageIds)
        for job_id in tracker.getJobIdsForGroup("shallow fit")
    ] == [1] * 4


def test_shallow_trees_use_small_chunks_and_match_full_block_results(
    spark, monkeypatch
):
    def make_random_block(seed: int) -> Block:
        rng = np.random.default_rng(seed)
        bins = rng.integers(0, 32, (150, 40_000), np.uint8)
        return Block(
            bins, bins[3] * (bins[70] + 0.1) + rng.normal(size=40_000), np.zeros(40_000)
        )

    distribute_library(spark)
    blocks = spark.sparkContext.parallelize([1, 2], 2).map(make_random_block)
    config = block_jobs.BoostingConfig(3, 0.1, 3, 20, 2)
    persisted_rdds, original_persist = [], RDD.persist
    monkeypatch.setattr(
        RDD,
        "persist",
        lambda rdd, level: persisted_rdds.append(rdd) or original_persist(rdd, level),
    )
    trees, gains = block_jobs.boost(blocks, 80_000, 150, config)
    chunk_sizes = persisted_rdds[-1].map(lambda chunk: chunk.bins.nbytes).collect()
    assert max(chunk_sizes) <= 2_000_000 and sum(chunk_sizes) == 150 * 80_000

    monkeypatch.setattr(block_jobs, "_strips", lambda block: [block])
    expected_trees, expected_gains = block_jobs.boost(blocks, 80_000, 150, config)
    assert np.array_equal(np.concatenate(trees), np.concatenate(expected_trees))
    assert np.array_equal(gains, expected_gains)


def test_binned_fit_skips_vector_conversion_and_preserves_row_order(spark, monkeypatch):
    df = spark.range(200).selectExpr(
        "string(id % 7) AS town", "rand(1) AS a", "double(id) AS target"
    )
    with monkeypatch.context() as patch:
        patch.setattr(encoding, "array_to_vector", stop)
        training = TrainingSet.from_rows(df, ["town", "a"])
        patch.setattr(boosting, "array_to_vector", stop)
        training.fit(TreeSettings(6, 1, 1))
    expected_df = training.encoding.transform(df).orderBy(
        xxhash64("town", "target", "features")
    )
    assert (
        training.vectors.collect() == expected_df.select("features", "target").collect()
    )


def test_value_equal_to_threshold_falls_in_lower_bin():
    vectors = np.array([-1e30, 0.5, 0.6, 2.0, 2.1, np.nan]).repeat(2).reshape(-1, 2)
    assert to_bins(vectors, [np.array([0.5, 2.0]), np.empty(0)]).tolist() == [
        [0, 0, 1, 1, 2, 2],
        [0] * 6,
    ]
