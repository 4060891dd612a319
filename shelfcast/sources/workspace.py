"""The shared checkpoint directory, where intermediate results are stored so that they survive executor loss."""

import atexit
import io
import shutil
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_apps_with_library: set[str] = set()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the session names in ``spark.checkpoint.dir``.

    Where none is set, a session on one machine gets a temporary folder for the life of the process. On a
    cluster that would not be shared, so the setting is required there.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="shelfcast-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_run_dir(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory for the output of one run."""
    return files.join(get_checkpoint_dir(spark), f"{label}-{uuid.uuid4().hex}")


def distribute_library(spark: SparkSession) -> None:
    """Ship this package to the executors, once per application, so that Python tasks can import it."""
    sc = spark.sparkContext
    if sc.applicationId in _apps_with_library:
        return
    package_dir = Path(__file__).resolve().parents[1]
    if (
        package_dir.is_dir()
    ):  # Otherwise it was imported from an archive, which the executors already have.
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.write(module, module.relative_to(package_dir.parent))
        path = files.qualify_path(spark, new_run_dir(spark, package_dir.name) + ".zip")
        files.write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(path)
    _apps_with_library.add(sc.applicationId)


class Scratch:
    """A context manager for a scratch directory under the checkpoint directory, deleted on exit."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._spark = spark
        self._folder = new_run_dir(spark, label)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.remove()

    def path(self, *parts: str) -> str:
        """Return a path inside the scratch directory."""
        return files.join(self._folder, *parts)

    def remove(self, *parts: str) -> None:
        """Recursively delete a scratch path without waiting for the ``with`` block to end."""
        file_system, hadoop_path = files.get_filesystem_and_path(
            self._spark, self.path(*parts)
        )
        file_system.delete(hadoop_path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame, truncating its lineage so that it can be reused without recomputation."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and return it with its row count, which downstream steps use to choose a plan."""
    materialized_df = materialize(df)
    return materialized_df, materialized_df.count()


def materialize_as_parquet(df: DataFrame, label: str) -> DataFrame:
    """Materialize a large DataFrame as Parquet, so later reads benefit from column pruning and predicate pushdown."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
