"""The snapshot store: point-in-time training and validation sets for each split date.

Features and labels are stored separately to prevent target leakage, and are joined on week and
series::

    <store>/features.parquet/split_date=2018-05-01/split=train/
    <store>/labels.parquet/split_date=2018-05-01/split=train/

A manifest per date marks the snapshot as complete and records its label. Each write then appends its dates to the
``published_snapshots`` table, which streaming jobs consume.
"""

from collections.abc import Collection, Iterable
from dataclasses import asdict
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfcast.columns import SERIES_WEEK_KEYS
from shelfcast.session import run_in_parallel
from shelfcast.settings import NEXT_WEEKS_UNITS, Target
from shelfcast.sources import files
from shelfcast.sources.schemas import DATE, VALIDATION_SNAPSHOTS, Table, build_schema
from shelfcast.sources.tables import (
    create_empty_df,
    table_exists,
    read_table,
    create_small_df,
    table_path,
)

SNAPSHOT_KEY = ("split_date", "split", *SERIES_WEEK_KEYS)

PUBLISHED_SNAPSHOTS = Table("published_snapshots", build_schema(split_date=DATE))


class MissingSnapshotError(LookupError):
    """Raised when none of the requested split dates has a complete snapshot."""


class SnapshotStore:
    """Snapshots stored under one directory. Writing a split date overwrites only that date."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def write(
        self,
        df: DataFrame,
        split_dates: Collection[date],
        label_col: str,
        target: Target = NEXT_WEEKS_UNITS,
    ) -> None:
        """Write snapshots for the given dates. ``df`` must have ``split_date``, ``split``, features and ``label_col``.

        The input is scanned once for the features and once for the labels, regardless of the number of dates.
        """
        datasets = {
            "features": df.drop(label_col),
            "labels": df.select(*SNAPSHOT_KEY, label_col),
        }
        # Invalidate each snapshot until both its features and its labels are written.
        for day in split_dates:
            self.withdraw(day)
        run_in_parallel(
            self.spark,
            (
                partial(self._write_part, *item, split_dates)
                for item in datasets.items()
            ),
        )
        schemas = {
            name: dataset.schema.jsonValue() for name, dataset in datasets.items()
        }
        manifest = {"label": label_col, "target": asdict(target), **schemas}
        for day in split_dates:
            files.write_json(self.spark, self._manifest_path(day), manifest)
        published_df = create_small_df(
            self.spark,
            [{"split_date": day} for day in split_dates],
            PUBLISHED_SNAPSHOTS.schema,
        )
        published_df.coalesce(1).write.mode("append").parquet(
            table_path(self.folder, PUBLISHED_SNAPSHOTS.name)
        )

    def withdraw(self, split_date: date) -> None:
        """Invalidate a snapshot by clearing its manifest."""
        files.write_json(self.spark, self._manifest_path(split_date), None)

    def target(self, split_dates: Iterable[date]) -> Target:
        """Return the target definition shared by the given snapshots."""
        return Target(**next(iter(self._manifests(split_dates).values()))["target"])

    def has(self, split_date: date) -> bool:
        """Return whether a complete snapshot exists for the split date."""
        return self._manifest(split_date) is not None

    def split_dates(self) -> list[date]:
        """List the split dates of all complete snapshots."""
        file_names = files.list_directory(
            self.spark, files.join(self.folder, "manifests")
        )
        return [
            day
            for day in (date.fromisoformat(name.split(".")[0]) for name in file_names)
            if self.has(day)
        ]

    def read_labels(self, split_dates: Iterable[date]) -> DataFrame:
        """Read the keys and the label, renamed to ``target``, skipping split dates that have no snapshot."""
        return self._read_part("labels", split_dates)

    def read(self, split_dates: Iterable[date]) -> DataFrame:
        """Read the features joined to their label, renamed to ``target``. Only the requested partitions are scanned."""
        split_dates = list(split_dates)
        features_df = self._read_part("features", split_dates)
        # Force a sort-merge join: labels compress so well that Spark would otherwise broadcast millions of rows.
        return features_df.join(
            self.read_labels(split_dates).hint("merge"), list(SNAPSHOT_KEY), "left"
        )

    def _write_part(
        self, name: str, df: DataFrame, split_dates: Collection[date]
    ) -> None:
        empty_df = create_empty_df(self.spark, df.drop("split_date").schema)
        for existing_path in self._folders(name, split_dates):
            writer = empty_df.write.mode("overwrite").option(
                "partitionOverwriteMode", "static"
            )
            writer.parquet(existing_path, partitionBy="split")
        df.write.mode("append").parquet(
            table_path(self.folder, name), partitionBy=["split_date", "split"]
        )

    def _read_part(self, name: str, split_dates: Iterable[date]) -> DataFrame:
        manifests = self._manifests(split_dates)
        latest_manifest = manifests[max(manifests)]
        paths = self._folders(name, manifests)
        schema = StructType.fromJson(latest_manifest[name])
        reader = self.spark.read.schema(schema).option(
            "basePath", table_path(self.folder, name)
        )
        df = reader.parquet(*paths) if paths else create_empty_df(self.spark, schema)
        return df.withColumnRenamed(latest_manifest["label"], "target")

    def _folders(self, name: str, split_dates: Iterable[date]) -> list[str]:
        paths = (table_path(self.folder, name, split_date=day) for day in split_dates)
        return [path for path in paths if files.exists(self.spark, path)]

    def _manifests(self, split_dates: Iterable[date]) -> dict[date, dict]:
        requested = {day: self._manifest(day) for day in split_dates}
        manifests = {day: manifest for day, manifest in requested.items() if manifest}
        if not manifests:
            raise MissingSnapshotError(
                f"{self.folder} has no snapshot for {[str(day) for day in requested]}"
            )
        labels = {
            (manifest["label"], *manifest["target"].values())
            for manifest in manifests.values()
        }
        if len(labels) > 1:
            raise ValueError(
                f"snapshots with different labels cannot be read together: {sorted(labels)}"
            )
        return manifests

    def _manifest(self, split_date: date) -> dict | None:
        return files.read_json(self.spark, self._manifest_path(split_date))

    def _manifest_path(self, split_date: date) -> str:
        return files.join(self.folder, "manifests", f"{split_date}.json")


def read_validation_sets(
    spark: SparkSession, source: str, split_dates: list[date] | None = None
) -> DataFrame:
    """Read validation rows with ``split_date`` and ``target``, optionally filtered to the given split dates.

    ``source`` is a snapshot store, or a directory with logged sets in a single ``validation_snapshots`` table.
    """
    if table_exists(spark, source, VALIDATION_SNAPSHOTS):
        df = read_table(spark, source, VALIDATION_SNAPSHOTS)
        return (
            df if split_dates is None else df.filter(df["split_date"].isin(split_dates))
        )
    store = SnapshotStore(spark, source)
    df = store.read(store.split_dates() if split_dates is None else split_dates)
    return df.filter("split = 'validation'").drop("split")


def get_validation_target(
    spark: SparkSession, source: str, split_dates: list[date] | None = None
) -> Target:
    """Return the target definition for ``read_validation_sets``. Logged sets use next week's units."""
    store = SnapshotStore(spark, source)
    available_dates = [
        day for day in split_dates or store.split_dates() if store.has(day)
    ]
    return store.target(available_dates) if available_dates else NEXT_WEEKS_UNITS
