"""A global gradient-boosted regressor trained across all series."""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from threading import Lock

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import greatest, lit, xxhash64

from shelfcast.columns import FEATURES
from shelfcast.functions.sql_text import quoted
from shelfcast.functions.values import finite_or_null
from shelfcast.models.binned_boosting import BinnedRows, BinnedTrees
from shelfcast.models.encoding import FeatureEncoding
from shelfcast.models.trees import NUM_BINS
from shelfcast.settings import NEXT_WEEKS_UNITS, Target
from shelfcast.sources import files
from shelfcast.sources.schemas import DOUBLE, INT, STRING, build_schema
from shelfcast.sources.tables import create_small_df
from shelfcast.sources.workspace import materialize

MODEL_SEED = 56

# GBTRegressor has per-node overhead in every task, so trees of at least this depth are trained on binned rows.
DEEP_TREE_LEVELS = 6

# Row count threshold for binned training: GBTRegressor caches four bytes per value and scans all rows at every level.
LARGE_TRAINING_ROWS = 100_000

# Every level of every tree is one Spark job, so tasks must be large enough to amortize launch overhead and small
# enough for their rows to stay cached. Spark samples split points per task, so the task count must depend only
# on the row count, or the model would vary with the cluster.
MIN_ROWS_PER_TASK = 5_000
MAX_ROWS_PER_TASK = 200_000
MAX_SMALL_TASKS = 32

_IMPORTANCES_SCHEMA = build_schema(
    importance_rank=INT, feature=STRING, importance=DOUBLE
)


@dataclass(frozen=True)
class TreeSettings:
    """Ensemble hyperparameters: maximum tree depth, number of trees, and minimum rows per leaf.

    The defaults were tuned on the last eight training weeks of the weekly history: depths of three and five
    performed worse, and ten more trees gained less than half a percent.
    """

    depth: int = 4
    iterations: int = 40
    min_data_in_leaf: int = 20

    @property
    def passes(self) -> int:
        """Number of passes over the training data: one per level of each tree."""
        return self.depth * self.iterations


@dataclass(frozen=True)
class DemandModel:
    """A fitted tree ensemble with its feature encoding and prediction target."""

    encoding: FeatureEncoding
    trees: GBTRegressionModel | BinnedTrees
    target: Target

    def predict(self, df: DataFrame) -> DataFrame:
        """Validate the input schema, then add or replace the unrounded, non-negative ``prediction`` column."""
        return self.predict_encoded(
            self.encoding.transform(df.drop("prediction"))
        ).drop("features")

    def predict_encoded(self, encoded_df: DataFrame) -> DataFrame:
        """Add ``prediction`` to rows that already have a ``features`` vector."""
        # The ensemble can predict below the smallest label, which would mean negative demand for slow-moving items.
        return self.trees.transform(encoded_df).withColumn(
            "prediction", greatest("prediction", lit(0.0))
        )

    def feature_importances(self, top_n: int | None = None) -> DataFrame:
        """Rank features by their percentage of the total split gain, optionally limited to the ``top_n``."""
        importances = zip(
            self.encoding.features, self.trees.featureImportances.toArray().tolist()
        )
        ranked = sorted(importances, key=lambda item: (-item[1], item[0]))[:top_n]
        rows = [
            {
                "importance_rank": rank,
                "feature": feature,
                "importance": 100 * importance,
            }
            for rank, (feature, importance) in enumerate(ranked, start=1)
        ]
        return create_small_df(
            self.encoding.level_codes.sparkSession, rows, _IMPORTANCES_SCHEMA
        )

    def save(self, folder: str) -> None:
        """Save the trees, level codes, feature list and target, overwriting any existing model."""
        spark = self.encoding.level_codes.sparkSession
        path = files.join(folder, "trees")
        if isinstance(self.trees, BinnedTrees):
            self.trees.save(spark, path)
        else:
            self.trees.write().overwrite().save(path)
        self.encoding.save(folder)
        files.write_json(spark, files.join(folder, "target.json"), asdict(self.target))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "DemandModel":
        """Load a model written by ``save``."""
        encoding = FeatureEncoding.load(spark, folder)
        path = files.join(folder, "trees")
        trees = (
            BinnedTrees.load(spark, path)
            if BinnedTrees.is_saved(spark, path)
            else GBTRegressionModel.load(path)
        )
        return cls(encoding, trees, load_model_target(spark, folder))


@dataclass(frozen=True)
class TrainingSet:
    """Labelled training data, encoded once and reusable across model fits."""

    encoding: FeatureEncoding
    arrays: DataFrame
    target: Target
    _binned_by_seed: dict[int, BinnedRows] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )
    _binning: Lock = field(default_factory=Lock, init=False, repr=False, compare=False)

    @classmethod
    def from_rows(
        cls,
        rows: DataFrame,
        features: Sequence[str] = FEATURES,
        target: Target = NEXT_WEEKS_UNITS,
    ) -> "TrainingSet":
        """Encode materialized rows with a finite ``target``. Only the last of three scans reads numeric features."""
        labelled_df = rows.filter(finite_or_null("target").isNotNull())
        encoding = FeatureEncoding.fit(labelled_df, features)
        row_count = encoding.labelled_rows
        if not row_count:
            raise ValueError("there are no labelled rows to train on")
        small_task_count = min(MAX_SMALL_TASKS, row_count // MIN_ROWS_PER_TASK)
        partition_count = max(
            small_task_count, math.ceil(row_count / MAX_ROWS_PER_TASK)
        )
        # Hashing each row's keys and vector gives even partitions regardless of input order and partitioning.
        # A dense vector hashes as its type, 1, followed by its values.
        key_columns = (
            quoted(name) for name in rows.columns if name not in encoding.numbers
        )
        row_hash = xxhash64(*key_columns, lit(1), "features")
        hashed_df = encoding.add_arrays(labelled_df).select(
            "features", "target", row_hash.alias("place")
        )
        arrays_df = (
            hashed_df.repartition(partition_count, "place")
            .sortWithinPartitions("place", "target")
            .drop("place")
        )
        return cls(encoding, materialize(arrays_df), target)

    @property
    def vectors(self) -> DataFrame:
        """The training data with ``features`` converted to the ML vectors that ``GBTRegressor`` requires."""
        return self.arrays.withColumn("features", array_to_vector("features"))

    def fit(
        self, params: TreeSettings = TreeSettings(), seed: int = MODEL_SEED
    ) -> DemandModel:
        """Fit one model on all rows."""
        regressor = GBTRegressor(
            labelCol="target",
            maxDepth=params.depth,
            maxIter=params.iterations,
            minInstancesPerNode=params.min_data_in_leaf,
            seed=seed,
            maxBins=NUM_BINS,
        )
        use_binned = (
            params.depth >= DEEP_TREE_LEVELS
            or self.encoding.labelled_rows >= LARGE_TRAINING_ROWS
        )
        trees = (
            self._binned(seed).fit(regressor)
            if use_binned
            else regressor.fit(self.vectors)
        )
        return DemandModel(self.encoding, trees, self.target)

    def _binned(self, seed: int) -> BinnedRows:
        """Return the binned rows, cached per seed and shared by concurrent fits."""
        with self._binning:
            if seed not in self._binned_by_seed:
                self._binned_by_seed[seed] = BinnedRows.from_vectors(
                    self.arrays, self.encoding.labelled_rows, seed
                )
            return self._binned_by_seed[seed]


def fit_model(
    rows: DataFrame,
    params: TreeSettings = TreeSettings(),
    target: Target = NEXT_WEEKS_UNITS,
) -> DemandModel:
    """Fit the feature encoding and trees on the labelled subset of ``rows``."""
    return TrainingSet.from_rows(rows, target=target).fit(params)


def load_model_target(spark: SparkSession, folder: str) -> Target:
    """Load the prediction target of the model saved in ``folder``."""
    return Target(**files.read_json(spark, files.join(folder, "target.json")))
