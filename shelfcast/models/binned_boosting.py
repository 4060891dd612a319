"""Gradient boosting over partitions of binned rows, for training jobs too expensive for ``GBTRegressor``.

``GBTRegressor`` shuffles a full histogram from every task for every node, even one with only two rows. Here,
histograms are aggregated across tasks only for large nodes. The rows are then shuffled once, so that each small
node's subtree is built in a single task (Panda et al., "PLANET: Massively Parallel Learning of Tree Ensembles",
2009). The loss, step size, thresholds and split criterion match ``GBTRegressor``, and there is no row or feature
subsampling.
"""

import io
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from shelfcast.models import trees
from shelfcast.models.block_jobs import BoostingConfig, boost, build_balanced_blocks
from shelfcast.sources import files
from shelfcast.sources.workspace import distribute_library

THRESHOLD_SAMPLE_ROWS = 10_000

# A block holds one task's rows, at one byte per value. The number of blocks depends only on the row count.
MIN_BLOCK_ROWS = 80_000
MOST_BLOCK_ROWS = 250_000
MAX_SMALL_BLOCKS = 12

_NODES_FILE = "nodes.npz"


@dataclass(frozen=True)
class BinnedTrees:
    """A fitted ensemble stored as arrays, with the regressor holding its params. Used like a ``GBTRegressionModel``."""

    regressor: GBTRegressor
    thresholds: list[np.ndarray]
    members: list[np.ndarray]
    gains: np.ndarray

    @property
    def featureImportances(self) -> DenseVector:
        """Each feature's share of the total split gain."""
        return DenseVector(self.gains / (self.gains.sum() or 1))

    def extractParamMap(self) -> dict:
        """Return the params used for training."""
        return self.regressor.extractParamMap()

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column computed from ``features``."""
        distribute_library(df.sparkSession)
        broadcast_model = df.sparkSession.sparkContext.broadcast(
            (self.thresholds, self.members)
        )

        @arrow_udf("double")
        def predict(vectors: pa.Array) -> pa.Array:
            thresholds, ensemble = broadcast_model.value
            bins = _to_bins(vectors, thresholds)
            return pa.array(
                sum(
                    tree["value"][trees.route_to_leaves(tree, bins)]
                    for tree in ensemble
                )
            )

        return df.withColumn("prediction", predict(vector_to_array("features")))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the params and trees, overwriting any existing model."""
        self.regressor.write().overwrite().save(folder)
        buffer = io.BytesIO()
        np.savez_compressed(buffer, self.gains, *self.thresholds, *self.members)
        files.write_bytes(spark, files.join(folder, _NODES_FILE), buffer.getvalue())

    @staticmethod
    def is_saved(spark: SparkSession, folder: str) -> bool:
        """Return whether the folder contains a saved ``BinnedTrees`` model."""
        return files.exists(spark, files.join(folder, _NODES_FILE))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "BinnedTrees":
        """Load a model written by ``save``."""
        gains, *arrays = np.load(
            io.BytesIO(files.read_bytes(spark, files.join(folder, _NODES_FILE)))
        ).values()
        return cls(
            GBTRegressor.load(folder), arrays[: len(gains)], arrays[len(gains) :], gains
        )


@dataclass(frozen=True)
class BinnedRows:
    """Binned training data with one block per partition, reusable across multiple fits."""

    thresholds: list[np.ndarray]
    blocks: RDD
    row_count: int

    @classmethod
    def from_vectors(cls, df: DataFrame, row_count: int, seed: int) -> "BinnedRows":
        """Bin the ``features`` arrays using thresholds from a sample of about ``THRESHOLD_SAMPLE_ROWS`` rows."""
        distribute_library(df.sparkSession)
        fraction = min(1.0, THRESHOLD_SAMPLE_ROWS / row_count)
        sample = (
            _sample_threshold_rows(df.select("features"), fraction, seed)
            .toArrow()[0]
            .combine_chunks()
        )
        thresholds = [
            trees.find_thresholds(
                values, fraction * row_count, min(trees.NUM_BINS, row_count) - 1
            )
            for values in sample.flatten().to_numpy().reshape(len(sample), -1).T
        ]
        num_small_blocks = min(MAX_SMALL_BLOCKS, row_count // MIN_BLOCK_ROWS)
        num_blocks = max(num_small_blocks, math.ceil(row_count / MOST_BLOCK_ROWS))
        serialized = df.select("features", "target").mapInArrow(
            partial(_serialize_binned_batches, thresholds), "bins binary, labels binary"
        )
        blocks = build_balanced_blocks(serialized.rdd, num_blocks)
        blocks.checkpoint()
        blocks.count()
        return cls(thresholds, blocks, row_count)

    def fit(self, regressor: GBTRegressor) -> BinnedTrees:
        """Fit an ensemble with squared error loss, using the regressor's depth, tree count, leaf size and step size."""
        config = BoostingConfig(
            regressor.getMaxIter(),
            regressor.getStepSize(),
            regressor.getMaxDepth(),
            regressor.getMinInstancesPerNode(),
            regressor.getCheckpointInterval(),
        )
        ensemble, gains = boost(
            self.blocks, self.row_count, len(self.thresholds), config
        )
        return BinnedTrees(regressor, self.thresholds, ensemble, gains)


def _sample_threshold_rows(
    features_df: DataFrame, fraction: float, seed: int
) -> DataFrame:
    """Sample the same rows as ``GBTRegressor`` for this seed, so that both implementations use the same thresholds."""
    spark = features_df.sparkSession
    sample_seed = getattr(spark._jvm, "org.apache.spark.util.random.XORShiftRandom")(
        seed
    ).nextInt()
    encoder = (
        spark._jsparkSession.implicits().newDoubleArrayEncoder()
    )  # A Row encoder would box every value.
    sampled = (
        getattr(features_df._jdf, "as")(encoder)
        .rdd()
        .sample(False, fraction, sample_seed)
    )
    return DataFrame(spark._jsparkSession.createDataset(sampled, encoder).toDF(), spark)


def _to_bins(vectors: pa.Array, thresholds: list[np.ndarray]) -> np.ndarray:
    return trees.to_bins(
        vectors.flatten().to_numpy().reshape(len(vectors), len(thresholds)), thresholds
    )


def _serialize_binned_batches(
    thresholds: list[np.ndarray], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bins = _to_bins(batch[0], thresholds)
        labels = batch[1].cast(pa.float64(), safe=False).to_numpy()
        yield pa.record_batch({"bins": [bins.tobytes()], "labels": [labels.tobytes()]})
