"""Skew-safe exact deduplication in three aggregation stages, each of which compares full texts.

1. Each task pre-aggregates identical texts within each input batch.
2. Partial groups are merged by digest and salt. Skewed digests get many salts, so no task receives all duplicates.
3. The per-salt results for skewed digests are merged globally. All other digests have a single salt and are
   final after stage 2, so their text is shuffled only once.

Digests are only used for partitioning, so a hash collision never merges different texts.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    dense_rank,
    desc_nulls_last,
    lit,
    octet_length,
    posexplode,
    row_number,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from shelfcast.llm.tables import null_to_empty, text_hash
from shelfcast.llm.workers import prepare_workers
from shelfcast.sources.workspace import materialize

NUM_SALTS = 256

# A digest is skewed if its duplicates account for more than 1/N of all bytes, so fewer than N can be skewed.
MOST_HEAVY_DIGESTS = 100_000

_BYTES_PER_ROW = 64


def find_exact_duplicates(
    documents: DataFrame,
    salts: int = NUM_SALTS,
    digest: Callable[[str], Column] = xxhash64,
) -> DataFrame:
    """Group identical texts and mark the row with the largest ``doc_id`` in each group as kept.

    Each output row has ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``text_hash``.

    Texts are compared in full without normalization, and null is treated as empty. Duplicate rows each count
    towards the group size, and exactly one row per group is kept. Null ids sort lowest. Other columns are
    ignored, and empty input yields empty output.
    """
    prepare_workers(documents.sparkSession)
    texts = documents.select("doc_id", null_to_empty().alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()

    # Salt by partition id, so a row goes to the same shuffle partition however a retried task splits its batches.
    preaggregated_df = (
        texts.mapInArrow(_preaggregate_batches, f"text string, ids array<{id_type}>")
        .select(
            "text",
            sort_array("ids", asc=False).alias("ids"),
            digest("text").alias("digest"),
        )
        .join(broadcast(_find_skewed_digests(texts, digest)), "digest", "left")
        .withColumn(
            "salt", when(col("is_heavy"), spark_partition_id() % salts).otherwise(0)
        )
        .withColumns({"keep_id": col("ids")[0], "group_size": size("ids")})
    )

    variant = dense_rank().over(Window.partitionBy("digest", "salt").orderBy("text"))
    salted_df = _merge_partial_groups(
        preaggregated_df.repartition("digest", "salt").withColumn("variant", variant),
        "digest",
        "salt",
        "text",
    )
    join_keys = ["digest", "salt", "variant"]
    merge_result = struct("keep_id", "group_size", "wins")
    salted_df = materialize(
        salted_df.select(
            *join_keys,
            "ids",
            sha2("text", 256).alias("text_sha256"),
            text_hash(),
            merge_result.alias("in_salt"),
            when(col("is_heavy") & col("wins"), col("text")).alias("text"),
        )
    )

    skewed_groups_df = salted_df.filter(col("text").isNotNull()).select(
        *join_keys, "text", "in_salt.*"
    )
    global_df = _merge_partial_groups(skewed_groups_df, "digest", "text").select(
        *join_keys, merge_result.alias("overall")
    )

    final_result = coalesce("overall", "in_salt")
    exploded_df = salted_df.join(global_df, join_keys, "left").select(
        "*", posexplode("ids").alias("place", "doc_id")
    )
    return exploded_df.select(
        "doc_id",
        final_result["keep_id"].alias("keep_id"),
        final_result["group_size"].alias("group_size"),
        ((col("place") == 0) & col("in_salt.wins") & final_result["wins"]).alias(
            "kept"
        ),
        "text_sha256",
        "text_hash",
    )


def _preaggregate_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = (
            pa.table(batch)
            .group_by("text", use_threads=False)
            .aggregate([("doc_id", "list")])
        )
        yield from groups.select(["text", "doc_id_list"]).rename_columns(
            ["text", "ids"]
        ).to_batches()


def _merge_partial_groups(groups_df: DataFrame, *keys: str) -> DataFrame:
    """Compute ``keep_id`` and ``group_size`` across partial groups with equal keys, flagging one as ``wins``."""
    rank_window = Window.partitionBy(*keys).orderBy(desc_nulls_last("keep_id"))
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return groups_df.withColumns(
        {
            "wins": row_number().over(rank_window) == 1,
            "keep_id": F.max("keep_id").over(unbounded_window),
            "group_size": F.sum("group_size").over(unbounded_window),
        }
    )


def _find_skewed_digests(
    texts: DataFrame, digest: Callable[[str], Column]
) -> DataFrame:
    size_bytes = F.sum(octet_length("text").cast("long") + _BYTES_PER_ROW).alias(
        "bytes"
    )
    stats_df = materialize(
        texts.groupBy(digest("text").alias("digest")).agg(
            count("*").alias("copies"), size_bytes
        )
    )
    total_bytes = stats_df.agg(zeroifnull(F.sum("bytes"))).first()[0]
    skewed_df = stats_df.filter(
        (col("copies") > 1) & (col("bytes") > total_bytes / MOST_HEAVY_DIGESTS)
    )
    return skewed_df.select("digest", lit(True).alias("is_heavy"))
