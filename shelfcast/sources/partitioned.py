"""Partitioned Parquet tables that support atomic, in-place partition overwrites."""

import re
from collections.abc import Collection
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfcast.functions.values import flag
from shelfcast.session import run_in_parallel
from shelfcast.sources import files
from shelfcast.sources.schemas import INT, Table
from shelfcast.sources.tables import (
    create_empty_df,
    read_or_empty,
    table_path,
    write_partitions,
)


class _Manifest(NamedTuple):
    """A table version: each partition's active slot, and the partitions whose inactive slot may need cleanup."""

    number: int
    slots: dict[str, int]
    untidy: list[str]


class PartitionedTable:
    """A single-writer table partitioned by a low-cardinality string column, such as a month.

    Each partition has two slots. New data is written once, to the inactive slots, and committed atomically through
    a manifest, so an interrupted write leaves either the old version or the new one. The previous slots are then
    cleared so that any Parquet reader can read the directory directly; only ``read`` is safe during a write.
    """

    def __init__(
        self, spark: SparkSession, folder: str, table: Table, partition_by: str
    ) -> None:
        self.spark = spark
        self.path = table_path(folder, table.name)
        self.schema = table.schema
        self.partition_by = partition_by
        self._stored_schema = table.extended(table.name, slot=INT).schema

    def is_created(self) -> bool:
        """Return whether the table has a committed version."""
        return self._manifest().number > 0

    def create(self, rows: DataFrame) -> None:
        """Create or overwrite the whole table with ``rows``, which must not be derived from this table."""
        self._placed(rows, {}).write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).parquet(self.path, partitionBy=[self.partition_by, "slot"])
        self._publish({}, untidy=[])

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the committed rows, optionally filtered to the given partitions."""
        stored_df = read_or_empty(self.spark, self.path, self._stored_schema)
        active_df = stored_df.filter(
            col("slot") == self._slot(self._manifest().slots)
        ).drop("slot")
        return (
            active_df
            if partitions is None
            else active_df.filter(col(self.partition_by).isin(list(partitions)))
        )

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition values in ``rows``."""
        return [row[0] for row in rows.select(self.partition_by).distinct().collect()]

    def replace(self, partitions: Collection[str], rows: DataFrame) -> None:
        """Atomically overwrite ``partitions`` with ``rows``, which may be derived from this table."""
        # Partition values become part of the paths being overwritten, so guard against path traversal.
        if invalid := [
            partition
            for partition in partitions
            if not re.fullmatch(r"[\w-]+", partition or "")
        ]:
            raise ValueError(
                f"partition names may hold only letters, digits, hyphens and underscores: {invalid}"
            )
        self._empty_idle_slots()
        if not partitions:
            return
        old_slots = self._manifest().slots
        new_slots = old_slots | {
            partition: 1 - old_slots.get(partition, 0) for partition in partitions
        }
        self._publish(old_slots, untidy=partitions)
        write_partitions(
            self._placed(rows, new_slots), self.path, self.partition_by, "slot"
        )
        self._publish(new_slots, untidy=partitions)
        self._empty_idle_slots()

    def _empty_idle_slots(self) -> None:
        _, slots, dirty_partitions = self._manifest()
        if not dirty_partitions:
            return
        empty_df = create_empty_df(self.spark, self.schema).drop(self.partition_by)

        def clear_inactive_slot(partition: str) -> None:
            path = files.join(
                self.path,
                f"{self.partition_by}={partition}",
                f"slot={1 - slots.get(partition, 0)}",
            )
            if files.exists(self.spark, path):
                empty_df.write.mode("overwrite").parquet(path)

        run_in_parallel(
            self.spark,
            (partial(clear_inactive_slot, partition) for partition in dirty_partitions),
        )
        self._publish(slots, untidy=[])

    def _slot(self, slots: dict[str, int]) -> Column:
        return flag(
            col(self.partition_by).isin(
                [partition for partition, slot in slots.items() if slot]
            )
        )

    def _placed(self, rows: DataFrame, slots: dict[str, int]) -> DataFrame:
        """Assign slots and rebalance into a few evenly sized files per partition; large partitions span many tasks."""
        slotted_df = rows.select(*self.schema.names, self._slot(slots).alias("slot"))
        return slotted_df.hint("rebalance", self.partition_by)

    def _manifest(self) -> _Manifest:
        manifests = (
            files.read_json(self.spark, self._manifest_path(index)) for index in (0, 1)
        )
        return max(
            (_Manifest(**manifest) for manifest in manifests if manifest),
            default=_Manifest(0, {}, []),
        )

    def _publish(self, slots: dict[str, int], untidy: Collection[str]) -> None:
        manifest = _Manifest(self._manifest().number + 1, slots, sorted(untidy))
        files.write_json(
            self.spark, self._manifest_path(manifest.number), manifest._asdict()
        )

    def _manifest_path(self, version: int) -> str:
        """Return a version's manifest path. Two files alternate, so one stays intact if a write is interrupted."""
        return files.join(self.path, f"_MANIFEST_{version % 2}")
