"""Shared helpers for the streaming jobs: trigger setup and idempotent upserts of running totals.

Spark replays an interrupted micro-batch with the same rows and batch ID. Every job writes idempotently, which
gives exactly-once results. The stream's checkpoint is stored in the output directory, because the checkpoint
and the output are only valid together.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from shelfcast.sources import files
from shelfcast.sources.partitioned import PartitionedTable
from shelfcast.sources.workspace import materialize


def start_stream(
    stream_df: DataFrame,
    name: str,
    output: str,
    process_batch: Callable[[DataFrame, int], object],
    interval: str | None,
) -> StreamingQuery:
    """Start a query triggered every ``interval`` (e.g. ``"1 hour"``); without one, process available data and stop."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.option(
        "checkpointLocation", files.join(output, "checkpoints", name)
    ).start()


def upsert_totals(
    table: PartitionedTable,
    batch_totals_df: DataFrame,
    keys: Sequence[str],
    batch_id: int,
) -> None:
    """Add a micro-batch's totals, one row per key, to the table's running totals.

    Each stored row records the ID of the last batch applied to it, so a replayed batch is not double-counted.
    """
    keys = [*keys, table.partition_by]
    measure_cols = [name for name in batch_totals_df.columns if name not in keys]
    batch_totals_df = materialize(
        batch_totals_df.withColumn("batch_id", lit(batch_id).cast("long"))
    )
    partitions = table.partitions_of(batch_totals_df)
    existing_df = table.read(partitions)
    unapplied_df = batch_totals_df.join(
        existing_df.filter(col("batch_id") >= batch_id), keys, "left_anti"
    )
    merged_df = (
        existing_df.unionByName(unapplied_df)
        .groupBy(*keys)
        .agg(
            *(F.sum(name).alias(name) for name in measure_cols),
            F.max("batch_id").alias("batch_id")
        )
    )
    table.replace(partitions, merged_df)
