"""SimHash near-duplicate detection using covering locality-sensitive hashing (LSH).

See Pagh, "Locality-sensitive Hashing without False Negatives", 2016. Each bit mask in a fixed family defines one
hash table. For any two fingerprints within the maximum Hamming distance, at least one mask excludes all differing
bits, so the pair shares a bucket. Oversized buckets are split with a second covering family over the excluded
bits, which also introduces no false negatives.
"""

import random
from collections.abc import Iterator
from functools import partial
from itertools import cycle, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    posexplode,
    struct,
    when,
    xxhash64,
)

from shelfcast.functions import sql_text
from shelfcast.llm.components import connected_components
from shelfcast.llm.joins import lookup_join, salted_join
from shelfcast.llm.tables import null_to_empty, text_hash
from shelfcast.llm.workers import positions_within_groups, prepare_workers, split_words
from shelfcast.sources.workspace import materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4

# Larger buckets are split. At distance 4, a sub-bucket varies in at most 16 bits, capping it at 65,536 fingerprints.
LARGE_BUCKET_THRESHOLD = 4096

_MAX_SUPPORTED_DISTANCE = 6
_SMALL_BUCKET_THRESHOLD = 64
_SHINGLE_BATCH_SIZE = 1 << 17


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    large_bucket_threshold: int = LARGE_BUCKET_THRESHOLD,
) -> DataFrame:
    """Cluster documents transitively by linking fingerprints within Hamming distance ``max_distance``.

    A fingerprint bit is set if it is set in more than half of the XXH64 hashes of the text's word shingles, after
    ASCII lowercasing. Returns one row per input row with ``doc_id``, ``text_hash``, ``fingerprint``,
    ``component_id`` (the smallest id in the cluster) and ``kept`` (true for the cluster's first document). Only
    distinct fingerprints are compared.

    A text shorter than ``shingle_words`` forms a single shingle. A null text or one with no words has fingerprint
    0 and is clustered as usual. Null ids sort last, and rows with the same id and text get the same result.
    Other columns are ignored, and empty input produces empty output.
    """
    if shingle_words < 1 or not 0 <= max_distance <= _MAX_SUPPORTED_DISTANCE:
        raise ValueError(
            f"shingles need a word, and the distance must be from 0 to {_MAX_SUPPORTED_DISTANCE}"
        )

    @arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(_compute_fingerprints(texts, shingle_words).view(np.int64))

    prepare_workers(documents.sparkSession)
    hashed_docs = materialize(
        documents.select(
            "doc_id", text_hash(), fingerprint(null_to_empty()).alias("fingerprint")
        )
    )
    sort_key = struct(isnull("doc_id").alias("has_no_id"), "doc_id", "text_hash")
    first_docs = materialize(
        hashed_docs.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    links = find_near_duplicate_links(
        first_docs.select("fingerprint"), max_distance, large_bucket_threshold
    )
    components = materialize(
        connected_components(links).withColumnRenamed("node", "fingerprint")
    )
    canonical_docs = (
        first_docs.join(components, "fingerprint")
        .groupBy("root")
        .agg(F.min("first").alias("leader"))
    )
    canonical_lookup = first_docs.join(
        salted_join(components, canonical_docs, ["root"]), "fingerprint", "left"
    )
    canonical_lookup = canonical_lookup.select(
        "fingerprint", coalesce("leader", "first").alias("leader")
    )
    return salted_join(hashed_docs, canonical_lookup, ["fingerprint"]).select(
        "doc_id",
        "text_hash",
        "fingerprint",
        col("leader.doc_id").alias("component_id"),
        (sort_key == col("leader")).alias("kept"),
    )


def find_near_duplicate_links(
    fingerprints: DataFrame,
    max_distance: int,
    large_bucket_threshold: int = LARGE_BUCKET_THRESHOLD,
) -> DataFrame:
    """Link distinct fingerprints, giving the same connected components as all pairs within ``max_distance``.

    Each bucket emits fewer links than it has fingerprints.
    """
    masks = build_covering_masks(max_distance)
    split_masks_sql = sql_text.array(
        _long_array(build_covering_masks(max_distance, mask)) for mask in masks
    )

    def bucket_key(mask_col: str) -> Column:
        return xxhash64(mask_col, col("fingerprint").bitwiseAND(col(mask_col))).alias(
            "bucket"
        )

    bucketed = fingerprints.select(
        "fingerprint", posexplode(expr(_long_array(masks))).alias("table", "mask")
    )
    bucketed = bucketed.select("*", bucket_key("mask"))
    large_buckets = (
        bucketed.groupBy("bucket")
        .agg(count("*").alias("crowd"))
        .filter(col("crowd") > large_bucket_threshold)
    )
    final_masks = when(isnull("crowd"), array("mask")).otherwise(
        expr(split_masks_sql)[col("table")]
    )
    return (
        lookup_join(bucketed, large_buckets, ["bucket"])
        .withColumn("final_mask", explode(final_masks))
        .select(bucket_key("final_mask"), "fingerprint")
        .repartition("bucket")
        .sortWithinPartitions("bucket", "fingerprint")
        .mapInArrow(partial(_link_buckets, max_distance), "one long, other long")
    )


def build_covering_masks(max_distance: int, base_mask: int = 0) -> list[int]:
    """Build masks such that any ``max_distance`` bits outside ``base_mask`` are all unset in at least one mask.

    Each free bit is assigned a nonzero binary vector of length ``max_distance + 1``. There is one mask per nonzero
    vector, selecting the bits whose assigned vector has an odd dot product with it. Since ``max_distance`` vectors
    cannot span the space, some nonzero vector is orthogonal to all of them over GF(2).
    """
    vectors = range(1, 2 << max_distance)
    free_bits = (bit for bit in range(FINGERPRINT_BITS) if not base_mask >> bit & 1)
    bit_vectors = list(
        zip(free_bits, cycle(random.Random(HASH_SEED).sample(vectors, len(vectors))))
    )
    return [
        base_mask
        | sum(
            1 << bit
            for bit, bit_vector in bit_vectors
            if (bit_vector & vector).bit_count() % 2
        )
        for vector in vectors
    ]


def _long_array(masks: list[int]) -> str:
    return sql_text.array(
        f"{mask}L" for mask in np.array(masks, np.uint64).view(np.int64)
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = split_words(pc.ascii_lower(texts))
    word_bytes = words.values.cast(pa.binary())
    shingle_counts = np.where(
        words.counts > 0, np.maximum(words.counts - shingle_words + 1, 1), 0
    )
    text_ends = np.cumsum(words.counts)
    shingle_starts = np.repeat(
        text_ends - words.counts, shingle_counts
    ) + positions_within_groups(shingle_counts)
    shingle_limits = np.repeat(text_ends, shingle_counts)

    hashes = np.empty(len(shingle_starts), np.uint64)
    for start in range(0, len(shingle_starts), _SHINGLE_BATCH_SIZE):
        batch_slice = slice(start, start + _SHINGLE_BATCH_SIZE)
        word_indices = (
            shingle_starts[batch_slice] + offset for offset in range(shingle_words)
        )
        columns = (
            word_bytes.take(pa.array(idx, mask=idx >= shingle_limits[batch_slice]))
            for idx in word_indices
        )
        shingles = pc.binary_join_element_wise(
            *columns, b" ", null_handling="skip"
        ).to_numpy(zero_copy_only=False)
        hashes[batch_slice] = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)),
            np.uint64,
            len(shingles),
        )

    nonempty_idx = np.flatnonzero(shingle_counts)
    hash_offsets = (np.cumsum(shingle_counts) - shingle_counts)[nonempty_idx]
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in range(
        FINGERPRINT_BITS // 2
    ):  # Count two bits per pass, one in each 32-bit half of the sum.
        packed_counts = np.add.reduceat(hashes >> bit & (1 << 32 | 1), hash_offsets)
        for position, bit_counts in (
            (bit, packed_counts & 0xFFFFFFFF),
            (bit + 32, packed_counts >> 32),
        ):
            fingerprints[nonempty_idx] |= (
                2 * bit_counts > shingle_counts[nonempty_idx]
            ).astype(np.uint64) << position
    return fingerprints


def _link_buckets(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit links within each bucket of a sorted partition. A bucket may span batch boundaries."""

    def build_link_batch(
        fingerprints: np.ndarray, bounds: np.ndarray
    ) -> pa.RecordBatch:
        candidates = _find_candidate_buckets(fingerprints, bounds, max_distance)
        pairs = [
            pair
            for i in candidates
            for pair in _find_spanning_links(
                fingerprints[bounds[i] : bounds[i + 1]], max_distance
            )
        ]
        return pa.record_batch(
            list(np.array(pairs, np.uint64).reshape(-1, 2).view(np.int64).T),
            ["one", "other"],
        )

    buckets, fingerprints = np.empty(0, np.int64), np.empty(0, np.uint64)
    for batch in batches:
        buckets = np.append(buckets, batch["bucket"].to_numpy())
        fingerprints = np.append(
            fingerprints, batch["fingerprint"].to_numpy().view(np.uint64)
        )
        bounds = np.append(0, np.flatnonzero(buckets[1:] != buckets[:-1]) + 1)
        yield build_link_batch(fingerprints, bounds)
        buckets, fingerprints = buckets[bounds[-1] :], fingerprints[bounds[-1] :]
    yield build_link_batch(fingerprints, np.array([0, len(fingerprints)]))


def _find_candidate_buckets(
    fingerprints: np.ndarray, bounds: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the indices of buckets that are large or contain a near-duplicate pair.

    With billions of fingerprints, most buckets hold only a few chance collisions. This vectorized check rules
    them out in bulk.
    """
    sizes = np.diff(bounds)
    bucket_ids = np.repeat(np.arange(len(sizes)), sizes)
    is_candidate = sizes > _SMALL_BUCKET_THRESHOLD
    idx = np.arange(len(bucket_ids))
    for offset in range(1, _SMALL_BUCKET_THRESHOLD):
        idx = idx[
            ~is_candidate[bucket_ids[idx]]
            & (idx + offset < bounds[bucket_ids[idx] + 1])
        ]
        is_near = (
            np.bitwise_count(fingerprints[idx] ^ fingerprints[idx + offset])
            <= max_distance
        )
        is_candidate[bucket_ids[idx[is_near]]] = True
    return np.flatnonzero(is_candidate)


def _find_spanning_links(
    unvisited: np.ndarray, max_distance: int
) -> Iterator[tuple[np.uint64, np.uint64]]:
    """Traverse each connected component in a bucket and link its fingerprints to the traversal root."""
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            is_near = np.bitwise_count(unvisited ^ frontier.pop()) <= max_distance
            neighbors = unvisited[is_near]
            unvisited = unvisited[~is_near]
            frontier.extend(neighbors)
            yield from zip(repeat(root), neighbors)
