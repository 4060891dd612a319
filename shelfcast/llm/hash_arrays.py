"""N-gram counts stored as sharded, sorted hash arrays that are written by tasks and memory-mapped by workers.

Each eight-byte entry packs the n-gram's hash, minus its shard bits, with a rank in the low bits that indexes the
shard's small table of distinct count tuples (Pauls and Klein, "Faster and Smaller N-Gram Language Models",
2011). A shard file contains the number of entries, the sorted entries, and the distinct count tuples.
"""

import fcntl
import hashlib
import shutil
import uuid
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from shelfcast.llm.tallies import NgramCountSpec, hash_ngrams, shard_slices

_MAX_MAPPED_SHARDS = 16_384


class CountsOfCounts(NamedTuple):
    """The sum of a table's first count field, and the number of n-grams with a count of 1, 2, 3, 4 and 5+."""

    total: int
    once: int
    twice: int
    three_times: int
    four_times: int
    more_often: int


class LookupResult(NamedTuple):
    """Each n-gram's unique id (``numbers``) and its column index into ``counts`` (``kinds``).

    Missing n-grams have id -1 and zero counts.
    """

    numbers: np.ndarray
    kinds: np.ndarray
    counts: np.ndarray


class HashArrays(NamedTuple):
    """A sharded n-gram count table, stored in a directory accessible to all executors."""

    folder: str
    tally: NgramCountSpec

    def write(self, blocks: DataFrame) -> CountsOfCounts:
        """Write the aggregated counts. Shard writes are atomic and idempotent, so task retries are safe."""
        schema = ", ".join(f"{name} long" for name in CountsOfCounts._fields)
        return CountsOfCounts(
            *blocks.mapInArrow(self._write_shards, schema).groupBy().sum().first()
        )

    def find(self, hashes: np.ndarray) -> LookupResult:
        """Look up n-grams by their hashes."""
        ngram_ids = np.full(len(hashes), -1)
        count_indices = np.zeros(len(hashes), np.intp)
        count_chunks = [np.zeros((1, self.tally.counts))]
        offset = 1
        # Search in sorted order so each shard is read in a single sequential pass.
        sort_order = np.argsort(hashes)
        hashes = hashes[sort_order]
        for shard, shard_slice in shard_slices(hashes, self.tally.shard_bits):
            shard_data = _load_shard(self._path(shard))
            size = int(shard_data[0])
            if not size:
                continue
            entries = shard_data[1 : 1 + size]
            distinct_counts = shard_data[1 + size :].reshape(-1, self.tally.counts)
            lookup_keys = self._entry_keys(hashes[shard_slice], len(distinct_counts))
            positions = np.minimum(np.searchsorted(entries, lookup_keys), size - 1)
            ranks = entries[positions] ^ lookup_keys
            found = ranks < len(distinct_counts)
            input_indices = sort_order[shard_slice][found]
            ngram_ids[input_indices] = positions[found] << self.tally.shard_bits | shard
            codes, unique_ranks = pd.factorize(ranks[found])
            count_indices[input_indices] = offset + codes
            count_chunks.append(distinct_counts[unique_ranks])
            offset += len(unique_ranks)
        return LookupResult(ngram_ids, count_indices, np.concatenate(count_chunks).T)

    def _path(self, shard: int) -> str:
        return f"{self.folder}/shard-{shard}.bin"

    def _entry_keys(self, hashes: np.ndarray, num_distinct_counts: int) -> np.ndarray:
        rank_bits = num_distinct_counts.bit_length()
        return hashes << self.tally.shard_bits >> rank_bits << rank_bits

    def _write_shards(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for blocks in batches:
            for shard, records in zip(
                blocks["shard"].to_pylist(), self.tally.unpack(blocks)
            ):
                words, counts = records[: self.tally.words], records[self.tally.words :]
                ranks, count_hashes = pd.factorize(hash_ngrams(counts))
                row_by_rank = np.empty(len(count_hashes), np.intp)
                row_by_rank[ranks] = np.arange(len(ranks))
                entries = np.sort(
                    self._entry_keys(hash_ngrams(words), len(count_hashes))
                    | ranks.astype(np.uint64)
                )
                distinct_counts = np.column_stack(
                    [field[row_by_rank] for field in counts]
                ).ravel()
                header = np.array([len(entries)], np.uint64)
                _publish(
                    self._path(shard),
                    np.concatenate([header, entries, distinct_counts], dtype="<u8"),
                )

                frequencies = np.bincount(
                    np.minimum(counts[0], 5).astype(np.intp), minlength=6
                )
                summary = CountsOfCounts(
                    int(counts[0].sum()), *frequencies[1:].tolist()
                )
                yield pa.RecordBatch.from_pylist([summary._asdict()])


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    return fs.FileSystem.from_uri(quote(uri.replace("s3a://", "s3://"), safe=":/@"))


def _publish(uri: str, content: np.ndarray) -> None:
    file_system, path = _locate(uri)
    file_system.create_dir(path.rpartition("/")[0])
    temp_path = f"{path}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path) as stream:
        stream.write(content)
    file_system.move(temp_path, path)


@lru_cache(_MAX_MAPPED_SHARDS)
def _load_shard(uri: str) -> np.ndarray:
    """Memory-map a shard, first downloading it to the executor's disk if it is in remote storage."""
    file_system, path = _locate(uri)
    return _map_file(path if file_system.type_name == "local" else _fetch_shard(uri))


def _fetch_shard(uri: str) -> str:
    """Cache a shard on the executor and return its path. Workers share one copy, on disk and in the page cache."""
    local_path = Path(
        SparkFiles.getRootDirectory(), hashlib.sha256(uri.encode()).hexdigest()
    )
    with local_path.with_suffix(".lock").open("w") as lock:
        fcntl.flock(lock, fcntl.LOCK_EX)
        if not local_path.exists():
            file_system, path = _locate(uri)
            temp_path = local_path.with_suffix(".part")
            with file_system.open_input_stream(path) as remote, temp_path.open(
                "wb"
            ) as local:
                shutil.copyfileobj(remote, local)
            temp_path.rename(local_path)
    return str(local_path)


def _map_file(path: str) -> np.ndarray:
    """Memory-map a file. The mapping outlives the file handle, so mapped shards hold no file descriptors."""
    with pa.memory_map(path) as mapped:
        return np.frombuffer(mapped.read_buffer(), "<u8")
