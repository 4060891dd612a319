"""Order-preserving packing of documents into training sequences, with cuts chosen by dynamic programming.

Documents are sorted by id to form one token stream, which is cut into windows to minimize padding plus cut
penalties. For parallelism and bounded memory, the stream is first split at document boundaries into runs of a
few million tokens, and each run is solved exactly. The overhead is less than one sequence per run. Runs depend
only on the data, so the result is the same on any cluster.
"""

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    floor,
    inline,
    lit,
    make_valid_utf8,
    octet_length,
    rpad,
    sort_array,
    struct,
    when,
)

from shelfcast.llm.bpe import END_ID, Encoder
from shelfcast.llm.merges import Vocabulary
from shelfcast.llm.tables import null_to_empty, text_hash
from shelfcast.llm.workers import from_bytes, positions_within_groups, prepare_workers
from shelfcast.operators.ordering import add_running_totals

# A shard is the range of the stream packed by one task. Only shard boundaries are collected to the driver.
MAX_SHARDS = 200_000

ID_TYPE = np.dtype("<u4")

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_MIN_ID = np.iinfo(np.int64).min


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings. Penalties are measured in padding tokens; cuts between documents have none."""

    window: int = 2048
    separator_id: int = 1
    sentence_penalty: int = 16
    mid_sentence_penalty: int = 128
    shard_bytes: int = 16 << 20
    run_tokens: int = 8 << 20

    @property
    def long_sentence(self) -> int:
        """Token interval between candidate cuts in long sentences, which could otherwise pack poorly or not fit."""
        return max(1, self.window // 16)


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    packing: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize documents, append the separator to each, and pack them. Returns one row per document piece.

    A piece holds ``length`` of the ``doc_tokens`` tokens of ``doc_id``, beginning at ``start`` and stored in
    ``ids`` as little-endian 32-bit integers. It is placed at ``offset`` in ``sequence_id``. Sequence ids increase
    monotonically but are not consecutive. Every token is in exactly one piece, and the texts are shuffled once.

    A null or empty text yields only the separator, and a long text spans as many sequences as it needs. Null ids
    sort first, and rows with duplicate ids are all packed, ordered by text. If one id fills several shards, its
    texts are first hash-partitioned across them. Other columns are ignored, and empty input gives empty output.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    texts = documents.select(
        col("doc_id").cast("long"), make_valid_utf8(null_to_empty()).alias("text")
    )
    shards = _Shards.of(texts, packing.shard_bytes)

    @arrow_udf("int")
    def assign_shard(doc_ids: pa.Array, hashes: pa.Array) -> pa.Array:
        return pa.array(
            shards.find(doc_ids.fill_null(_MIN_ID).to_numpy(), hashes.to_numpy()),
            pa.int32(),
        )

    return (
        texts.withColumn("shard", assign_shard("doc_id", text_hash()))
        .repartitionById(len(shards.last_ids) + 1, "shard")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(partial(_pack_shard, vocabulary, packing), _PIECES_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, window: int = PackingConfig.window, padding_id: int = 0
) -> DataFrame:
    """Concatenate pieces into rows of ``sequence_id``, ``n_tokens``, ``doc_ids``, ``offsets`` and ``ids``.

    ``ids`` is padded to the window size unless ``n_tokens`` is a power of two, as those rows are batched unpadded.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded_length = (
        when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(window).cast("int")
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        rpad(
            ids,
            padded_length * ID_TYPE.itemsize,
            lit(np.array(padding_id, ID_TYPE).tobytes()),
        ).alias("ids"),
    )


def find_optimal_cuts(
    positions: list[int], penalties: list[int], window: int
) -> list[int]:
    """Select minimum-cost cuts at most one window apart from ascending positions, including the first and last.

    Total padding is the window count times the window size, minus the token count. Each cut therefore costs one
    window plus its penalty, and its predecessor is the cheapest reachable cut. A monotonic queue finds that cut in
    constant time. Ties go to the latest cut, which fills earlier windows first.
    """
    predecessors = [0]
    reachable = deque([(0, positions[0] + window, 0)])
    for index in range(1, len(positions)):
        while reachable[0][1] < positions[index]:
            reachable.popleft()
        cost, _, predecessor = reachable[0]
        cost += window + penalties[index]
        predecessors.append(predecessor)
        while reachable[-1][0] >= cost:
            reachable.pop()
        reachable.append((cost, positions[index] + window, index))
    cut_indices = [len(positions) - 1]
    while cut_indices[-1]:
        cut_indices.append(predecessors[cut_indices[-1]])
    return [positions[index] for index in reversed(cut_indices)]


class _Shards(NamedTuple):
    """Shard boundaries: the last id of each non-final shard, and that id's byte range in units of shard size."""

    last_ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: DataFrame, shard_bytes: int) -> "_Shards":
        """Compute boundaries that split the texts into shards of equal byte size."""
        sizes = texts.groupBy(lit(0).alias("whole"), "doc_id").agg(
            F.sum(octet_length("text") + 1).alias("bytes")
        )
        shard_size = f"greatest({shard_bytes}, bytes_total DIV {MAX_SHARDS} + 1)"
        start = expr(f"(bytes_so_far - bytes) / {shard_size}")
        end = expr(f"bytes_so_far / {shard_size}")
        boundary = struct(coalesce("doc_id", lit(_MIN_ID)).alias("last_id"), start, end)
        per_shard = inline(
            array_repeat(boundary, (floor(end) - floor(start)).cast("int"))
        )
        bounds = (
            add_running_totals(sizes, ["whole"], ["doc_id"], ["bytes"])
            .select(per_shard)
            .toArrow()
            .sort_by("last_id")
        )
        return cls(*(column.to_numpy() for column in bounds.columns))

    def find(self, doc_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Return each row's shard. If an id ends several shards, its rows are spread over its byte range by hash."""
        shard, last_shard = (
            np.searchsorted(self.last_ids, doc_ids, side) for side in ("left", "right")
        )
        is_skewed = last_shard - shard > 1
        start = self.starts[shard[is_skewed]]
        end = self.ends[shard[is_skewed]]
        shard[is_skewed] = np.floor(
            start + (end - start) * (hashes[is_skewed] % 2**32 / 2**32)
        )
        return shard


def _pack_shard(
    vocabulary: Vocabulary, packing: PackingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokens = vocabulary.tokens.to_pylist()
    ends_line, ends_with_terminator, starts_word = (
        np.array([*map(bool, map(re.compile(pattern.encode()).search, tokens))])
        for pattern in (r"(\n|。|！|？)\Z", r"""[.!?]["')\]]*\Z""", r"\A ")
    )
    n_sequences = 0
    for shard, doc_ids, ids in _iter_token_runs(
        Encoder(vocabulary), batches, packing.run_tokens
    ):
        doc_bounds = np.append(0, np.flatnonzero(ids == END_ID) + 1)
        ends_sentence = ends_line[ids[:-1]] | (
            ends_with_terminator[ids[:-1]] & starts_word[ids[1:]]
        )
        sentence_ends = np.flatnonzero(ends_sentence & (ids[1:] != END_ID)) + 1
        cuts = np.array(
            find_optimal_cuts(
                *_find_candidate_cuts(doc_bounds, sentence_ends, packing),
                packing.window,
            )
        )

        ids[doc_bounds[1:] - 1] = packing.separator_id
        piece_bounds = np.union1d(doc_bounds, cuts)
        doc_idx, seq_idx = (
            np.searchsorted(bounds, piece_bounds[:-1], side="right") - 1
            for bounds in (doc_bounds, cuts)
        )
        yield pa.record_batch(
            {
                "doc_id": pa.array(doc_ids, pa.int64()).take(doc_idx),
                "start": piece_bounds[:-1] - doc_bounds[doc_idx],
                "length": np.diff(piece_bounds),
                "doc_tokens": np.diff(doc_bounds)[doc_idx],
                "sequence_id": (shard << 32) + n_sequences + seq_idx,
                "offset": piece_bounds[:-1] - cuts[seq_idx],
                "ids": from_bytes(
                    ids.astype(ID_TYPE), piece_bounds * ID_TYPE.itemsize
                ).cast(pa.binary()),
            }
        )
        n_sequences += len(cuts) - 1


def _iter_token_runs(
    encoder: Encoder, batches: Iterator[pa.RecordBatch], run_tokens: int
) -> Iterator[tuple[int, list[int | None], np.ndarray]]:
    """Yield (shard number, document ids, token ids) for each run in a shard. A run ends on reaching ``run_tokens``."""
    doc_ids, token_arrays, n_tokens = [], [], 0
    for batch in batches:
        ids = encoder.encode_texts(batch["text"])
        encoded_docs = np.split(ids, np.flatnonzero(ids == END_ID) + 1)
        for shard, doc_id, tokens in zip(
            batch["shard"].to_pylist(), batch["doc_id"].to_pylist(), encoded_docs
        ):
            doc_ids.append(doc_id)
            token_arrays.append(tokens)
            n_tokens += len(tokens)
            if n_tokens >= run_tokens:
                yield shard, doc_ids, np.concatenate(token_arrays)
                doc_ids, token_arrays, n_tokens = [], [], 0
    if token_arrays:
        yield shard, doc_ids, np.concatenate(token_arrays)


def _find_candidate_cuts(
    doc_bounds: np.ndarray, sentence_ends: np.ndarray, packing: PackingConfig
) -> tuple[list[int], list[int]]:
    """Return a run's candidate cut positions and their penalties."""
    natural_cuts = np.union1d(doc_bounds, sentence_ends)
    n_inner = (np.diff(natural_cuts) - 1) // packing.long_sentence
    inner_cuts = (
        np.repeat(natural_cuts[:-1], n_inner)
        + (positions_within_groups(n_inner) + 1) * packing.long_sentence
    )
    positions = np.sort(np.append(natural_cuts, inner_cuts))
    penalties = np.full(len(positions), packing.mid_sentence_penalty)
    penalties[np.searchsorted(positions, sentence_ends)] = packing.sentence_penalty
    penalties[np.searchsorted(positions, doc_bounds)] = 0
    return positions.tolist(), penalties.tolist()
