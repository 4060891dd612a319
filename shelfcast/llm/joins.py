"""Many-to-one lookup joins for skewed data, where a single hot key may account for a third of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    lit,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

from shelfcast.functions.sql_text import quoted
from shelfcast.operators.reshape import text_columns
from shelfcast.session import session_settings
from shelfcast.sources.workspace import materialize

BROADCAST_BYTES = 16 << 20

_BYTES_PER_CELL = 16


def salt(df: DataFrame, *columns: str) -> Column:
    """Hash ``columns`` to a salt below the shuffle partition count. The salt is deterministic across retries."""
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pmod(xxhash64(*map(quoted, columns)), lit(num_salts))


def materialize_by(df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Materialize ``df`` partitioned and sorted by ``join_keys``, so joins on them shuffle only the other side."""
    # Disable AQE because a checkpoint does not retain the output partitioning of an adaptive plan.
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        return materialize(df.repartition(*join_keys).sortWithinPartitions(*join_keys))


def salted_join(
    rows: DataFrame, table: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left-join a lookup table with unique keys, using salting to spread each key's rows across all tasks.

    Lookup rows are replicated only for the salts that occur with their key, so rare keys add no overhead.
    ``rows`` is read twice, and should be narrow and materialized.
    """
    salted_df = rows.withColumn("salt", salt(rows, *rows.columns))
    replicated_df = (
        salted_df.select(*join_keys, "salt").distinct().join(table, list(join_keys))
    )
    return salted_df.join(replicated_df, [*join_keys, "salt"], "left").drop("salt")


def lookup_join(
    rows: DataFrame, table: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left-join a lookup table, broadcasting it if its measured size is small and using ``salted_join`` otherwise."""
    table = materialize(table)
    text_sizes = (
        zeroifnull(octet_length(quoted(name))) for name in text_columns(table)
    )
    size_bytes = table.agg(
        zeroifnull(F.sum(sum(text_sizes, lit(_BYTES_PER_CELL * len(table.columns)))))
    ).first()[0]
    if size_bytes <= BROADCAST_BYTES:
        return rows.join(broadcast(table), list(join_keys), "left")
    return salted_join(rows, table, join_keys)
