"""Distributed aggregation of n-gram counts using compressed blocks.

Most n-grams in a corpus occur once, so one row per n-gram would make the shuffle many times larger than the text.
Instead, each task pre-aggregates its input and sends one block to each shard. N-grams are hash partitioned, and
a frequent word or phrase adds only one record per block, so it does not cause skew.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCKS_SCHEMA = "shard int, records long, block binary"

Records = list[np.ndarray]  # Columnar layout: one unsigned integer array per field.

# Each task aggregates its buffered records at this size to bound memory usage.
RECORD_BATCH_SIZE = 1_000_000

# The multipliers of the SplitMix64 generator.
_GOLDEN_RATIO = 0x9E3779B97F4A7C15
_FIRST_MIXER = 0xBF58476D1CE4E5B9
_SECOND_MIXER = 0x94D049BB133111EB


def hash_ngrams(word_columns: Iterable[np.ndarray]) -> np.ndarray:
    """Compute uniformly distributed 64-bit n-gram hashes from one array of word ids per n-gram position."""
    word_columns = iter(word_columns)
    hashes = next(word_columns).astype(np.uint64)
    for word_ids in word_columns:
        hashes *= _GOLDEN_RATIO
        hashes += word_ids
    for shift, mixer in ((30, _FIRST_MIXER), (27, _SECOND_MIXER)):
        hashes ^= hashes >> shift
        hashes *= mixer
    return hashes


def shard_slices(hashes: np.ndarray, shard_bits: int) -> Iterator[tuple[int, slice]]:
    """Partition sorted hashes by their leading bits, returning (shard id, slice) for each non-empty shard."""
    shard_ids = hashes >> 1 >> (63 - shard_bits)
    bounds = [
        0,
        *(np.flatnonzero(shard_ids[1:] != shard_ids[:-1]) + 1).tolist(),
        len(hashes),
    ]
    return (
        (int(shard_ids[start]), slice(start, end))
        for start, end in pairwise(bounds)
        if start < end
    )


class NgramCountSpec(NamedTuple):
    """Record layout (``words`` word ids, then ``counts`` counts) and partitioning (2 ** ``shard_bits`` shards)."""

    words: int
    counts: int
    shard_bits: int

    def total(
        self,
        df: DataFrame,
        extract_records: Callable[[pa.RecordBatch], Iterable[Records]],
    ) -> DataFrame:
        """Extract records from each batch of ``df`` and sum their counts by n-gram. Returns one block per shard."""
        num_shards = 1 << self.shard_bits
        empty_blocks = df.sparkSession.range(num_shards, numPartitions=1).selectExpr(
            "int(id)", "0L", "binary('')"
        )
        blocks = df.mapInArrow(
            partial(self._deal, extract_records), BLOCKS_SCHEMA
        ).union(empty_blocks)
        return blocks.repartitionById(num_shards, "shard").mapInArrow(
            self._sum_shard, BLOCKS_SCHEMA
        )

    def unpack(self, blocks: pa.RecordBatch) -> Iterator[Records]:
        """Decompress each block into its records."""
        blocks_with_counts = zip(
            blocks["block"].to_pylist(), blocks["records"].to_pylist()
        )
        return (
            _decompress(block, record_count, self.words + self.counts)
            for block, record_count in blocks_with_counts
        )

    def _deal(
        self,
        extract_records: Callable[[pa.RecordBatch], Iterable[Records]],
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunks in _batch_records(
            records for batch in batches for records in extract_records(batch)
        ):
            records, hashes = self._sum(chunks)
            slices = shard_slices(hashes, self.shard_bits)
            yield _serialize_shards(
                {
                    shard: [field[row_slice] for field in records]
                    for shard, row_slice in slices
                }
            )

    def _sum_shard(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_ids: set[int] = set()

        def read_records() -> Iterator[Records]:
            for blocks in batches:
                shard_ids.update(blocks["shard"].to_pylist())
                yield from self.unpack(blocks)

        totals: list[Records] = []
        for chunks in _batch_records(read_records()):
            totals = [self._sum(chunks + totals)[0]]
        yield _serialize_shards(dict(zip(shard_ids, totals, strict=True)))

    def _sum(self, chunks: list[Records]) -> tuple[Records, np.ndarray]:
        """Sum counts by n-gram across chunks. Returns the aggregated records and their hashes, sorted by hash."""
        records = [np.concatenate(field) for field in zip(*chunks)]
        hashes = hash_ngrams(records[: self.words])
        order = np.argsort(hashes)
        hashes = hashes[order]
        last_in_group = np.flatnonzero(
            np.append(hashes[1:] != hashes[:-1], len(hashes) > 0)
        )
        unique_idx = order[last_in_group]
        running_totals = (
            np.cumsum(field[order], dtype=np.int64)[last_in_group]
            for field in records[self.words :]
        )
        sums = [
            narrowed(np.diff(running_total, prepend=0))
            for running_total in running_totals
        ]
        return [field[unique_idx] for field in records[: self.words]] + sums, hashes[
            last_in_group
        ]


def narrowed(numbers: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest unsigned dtype that holds them."""
    return numbers.astype(np.min_scalar_type(int(numbers.max(initial=0))))


def _batch_records(chunks: Iterable[Records]) -> Iterator[list[Records]]:
    buffer, record_count = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        record_count += len(chunk[0])
        if record_count >= RECORD_BATCH_SIZE:
            yield buffer
            buffer, record_count = [], 0
    if buffer:
        yield buffer


def _serialize_shards(records_by_shard: dict[int, Records]) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "shard": pa.array(records_by_shard.keys(), pa.int32()),
            "records": pa.array(
                [len(records[0]) for records in records_by_shard.values()], pa.int64()
            ),
            "block": pa.array(map(_compress, records_by_shard.values()), pa.binary()),
        }
    )


def _compress(records: Records) -> bytes:
    """Encode records as a header of per-field byte widths followed by zstd-compressed byte planes.

    Records are sorted by the first field, which is delta encoded.
    """
    order = np.argsort(records[0])
    fields = [
        np.diff(records[0][order], prepend=np.uint8(0)),
        *(field[order] for field in records[1:]),
    ]
    widths = [(int(field.max(initial=1)).bit_length() + 7) // 8 for field in fields]
    planes = [
        (field >> 8 * i).astype(np.uint8)
        for field, width in zip(fields, widths)
        for i in range(width)
    ]
    return bytes(widths) + pa.compress(np.concatenate(planes), "zstd", asbytes=True)


def _decompress(block: bytes, record_count: int, field_count: int) -> Records:
    if not record_count:
        return [np.empty(0, np.uint8)] * field_count
    widths = block[:field_count]
    payload = pa.decompress(block[field_count:], record_count * sum(widths), "zstd")
    planes = iter(np.frombuffer(payload, np.uint8).reshape(-1, record_count))
    deltas, *other_fields = (
        sum(
            next(planes).astype(np.min_scalar_type(256**width - 1)) << 8 * i
            for i in range(width)
        )
        for width in widths
    )
    return [narrowed(np.cumsum(deltas, dtype=np.uint64)), *other_fields]
