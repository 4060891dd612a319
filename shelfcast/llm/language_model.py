"""An interpolated modified Kneser-Ney n-gram model, trained in Spark and scored from memory-mapped arrays.

See Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling", 1998. Texts are split
into ASCII-lowercased words, padded with start markers and terminated by one end token. No n-grams are pruned.

The highest-order n-grams are counted from the texts, and each lower order is aggregated from the one above it.
Lower-order tables store each n-gram's continuation count (distinct preceding words) and its context statistics:
the total count of its extensions, and how many of them have a count of 1, 2 and 3+. Neither the counts nor the
model are ever collected or broadcast.
"""

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, octet_length, zeroifnull

from shelfcast.llm.hash_arrays import CountsOfCounts, HashArrays
from shelfcast.llm.tables import add_fields, null_to_empty
from shelfcast.llm.tallies import (
    BLOCKS_SCHEMA,
    Records,
    NgramCountSpec,
    hash_ngrams,
    narrowed,
)
from shelfcast.llm.workers import prepare_workers, split_words
from shelfcast.session import session_settings
from shelfcast.sources import files
from shelfcast.sources.workspace import Scratch, new_run_dir

ORDER = 3
TOKENS_PER_SHARD = 1_000_000

# Discounts for counts of 1, 2 and 3+, used when an order's counts of counts give no valid estimate.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_START, _UNKNOWN = 0, 1  # Reserved token ids; vocabulary ids start after these.
_TEXT_BYTES_PER_NEW_WORD = 32
_SCORES_SCHEMA = (
    "n_tokens long, n_known long, base_score double, score double, perplexity double"
)

# Each shuffle's output is written before the next starts, so its files need not wait for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class LanguageModel:
    """References to a model's count tables and their counts of counts: the vocabulary first, then each order."""

    tables: tuple[HashArrays, ...]
    summaries: tuple[CountsOfCounts, ...]

    @property
    def train_tokens(self) -> int:
        """The number of tokens in the training data."""
        return self.summaries[0].total

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        model_dir: str | None = None,
        order: int = ORDER,
        tokens_per_shard: int = TOKENS_PER_SHARD,
    ) -> "LanguageModel":
        """Train on the full ``text`` of every row and save to ``model_dir`` (default: a new shared directory).

        A null or empty text contributes only the end token, and duplicate rows are each counted. With empty
        input, every token is unknown and has probability 1. Other columns are ignored.
        """
        if order < 1:
            raise ValueError("the order must be at least 1")
        spark = documents.sparkSession
        prepare_workers(spark)
        model_dir = files.qualify_path(
            spark, model_dir or new_run_dir(spark, "language-model")
        )
        # Workers cache memory-mapped shards by path, so a new model must never reuse an old model's paths.
        arrays_dir = files.join(model_dir, uuid.uuid4().hex)
        texts = documents.select(null_to_empty().alias("text"))

        def get_shard_bits(num_records: float) -> int:
            return max(math.ceil(num_records / tokens_per_shard) - 1, 0).bit_length()

        text_bytes = texts.agg(zeroifnull(F.sum(octet_length("text")))).first()[0]
        vocab = HashArrays(
            f"{arrays_dir}/words",
            NgramCountSpec(1, 1, get_shard_bits(text_bytes / _TEXT_BYTES_PER_NEW_WORD)),
        )
        with session_settings(spark, _SHUFFLE_CLEANUP_CONF), Scratch(
            spark, "ngram-counts"
        ) as scratch:
            summaries = {
                vocab: vocab.write(vocab.tally.total(texts, _emit_unigram_records))
            }
            num_tokens = summaries[vocab].total
            vocab_size = sum(summaries[vocab][1:])
            specs = [
                NgramCountSpec(
                    n,
                    1 if n == order else 5,
                    get_shard_bits(num_tokens if n > 1 else vocab_size),
                )
                for n in range(1, order + 1)
            ]

            def checkpoint_blocks(blocks: DataFrame, spec: NgramCountSpec) -> DataFrame:
                blocks.write.parquet(scratch.path(str(spec.words)), compression="none")
                return spark.read.schema(BLOCKS_SCHEMA).parquet(
                    scratch.path(str(spec.words))
                )

            # Each order's blocks are used to build the next lower order and its own arrays, then deleted.
            tables = [
                HashArrays(f"{arrays_dir}/order-{spec.words}", spec) for spec in specs
            ]
            blocks = checkpoint_blocks(
                specs[-1].total(
                    texts, partial(_emit_highest_order_records, vocab, order)
                ),
                specs[-1],
            )
            for table in reversed(tables):
                current_blocks = blocks
                if table.tally.words > 1:
                    lower_spec = specs[table.tally.words - 2]
                    blocks = checkpoint_blocks(
                        lower_spec.total(
                            current_blocks,
                            partial(_emit_lower_order_records, table.tally),
                        ),
                        lower_spec,
                    )
                summaries[table] = table.write(current_blocks)
                scratch.remove(str(table.tally.words))

        tables = [vocab, *tables]
        manifest = [
            [table.folder.removeprefix(model_dir), table.tally, summaries[table]]
            for table in tables
        ]
        files.write_json(spark, files.join(model_dir, "model.json"), manifest)
        return cls(tuple(tables), tuple(map(summaries.get, tables)))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "LanguageModel":
        """Load the model most recently saved to ``model_dir`` by ``train``."""
        model_dir = files.qualify_path(spark, model_dir)
        manifest = files.read_json(spark, files.join(model_dir, "model.json"))
        if manifest is None:
            raise FileNotFoundError(f"{model_dir} holds no language model")
        tables = tuple(
            HashArrays(model_dir + subdir, NgramCountSpec(*spec))
            for subdir, spec, _ in manifest
        )
        return cls(
            tables, tuple(CountsOfCounts(*summary) for _, _, summary in manifest)
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``score`` (the log10 probability of the full ``text``) and ``perplexity``, without a shuffle.

        Also adds ``n_tokens``, ``n_known`` (in-vocabulary tokens) and ``base_score``, the log10 probability
        under a unigram model with add-one smoothing. All out-of-vocabulary words map to a single unknown token.

        A null or empty text is scored as just the end token. Every row is retained and scored independently.
        Other columns pass through, unless an output column of the same name overwrites them.
        """

        @arrow_udf(_SCORES_SCHEMA)
        def score_batch(texts: pa.Array) -> pa.Array:
            return self._score_texts(texts)

        prepare_workers(documents.sparkSession)
        return add_fields(documents, score_batch(null_to_empty()))

    def _score_texts(self, texts: pa.Array) -> pa.Array:
        vocab, *tables = self.tables
        token_ids, word_counts, lengths = _encode_tokens(texts, vocab, len(tables))
        positions = np.flatnonzero(token_ids != _START)
        vocab_size = sum(self.summaries[0][1:]) + 1

        probability = np.full(len(positions), 1 / vocab_size)
        total, n1, n2, *n3_plus = self.summaries[1]
        context_stats = np.array([[total], [n1], [n2], [sum(n3_plus)]])
        context_idx = 0
        for n, (table, summary) in enumerate(zip(tables, self.summaries[1:]), start=1):
            discount = np.array([0, *discounts(summary)])
            # For an unseen context, back off to the lower-order probability.
            scale = 1 / np.maximum(context_stats[0], 1)
            backoff_mass = np.where(
                context_stats[0] > 0, discount[1:] @ context_stats[1:], 1
            )
            _, count_indices, counts = table.find(
                hash_ngrams(np.roll(token_ids, lag) for lag in reversed(range(n)))
            )
            discounted = counts[0] - discount[np.minimum(counts[0], 3).astype(int)]
            probability = (
                discounted[count_indices[positions]]
                + backoff_mass[context_idx] * probability
            ) * scale[context_idx]
            context_stats = counts[1:]
            context_idx = count_indices[positions - 1]

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, np.cumsum(lengths) - lengths)

        score = sum_per_text(np.log10(probability))
        results = {
            "n_tokens": lengths,
            "n_known": sum_per_text((word_counts > 0).astype(np.int64)),
            "base_score": sum_per_text(
                np.log10((word_counts + 1) / (self.train_tokens + vocab_size))
            ),
            "score": score,
            "perplexity": 10 ** (-score / lengths),
        }
        return pa.record_batch(results).to_struct_array()


def discounts(summary: CountsOfCounts) -> tuple[float, ...]:
    """Estimate the Kneser-Ney discounts for counts of 1, 2 and 3+ from an order's counts of counts."""
    frequencies = dict(enumerate(summary[1:5], start=1))
    if not all(frequencies.values()):
        return FALLBACK_DISCOUNTS
    base_discount = frequencies[1] / (frequencies[1] + 2 * frequencies[2])
    estimates = tuple(
        k - (k + 1) * base_discount * frequencies[k + 1] / frequencies[k]
        for k in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokenize a batch and return distinct token hashes, each token's index into them, and token counts per text."""
    words = split_words(pc.ascii_lower(texts))
    encoded = words.values.dictionary_encode()
    end_token = b""  # Words are never empty, so this cannot collide with one.
    distinct = [
        *encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False),
        end_token,
    ]
    indices = np.insert(
        encoded.indices.to_numpy(), np.cumsum(words.counts), len(distinct) - 1
    )
    return (
        np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)),
        indices,
        words.counts + 1,
    )


def _encode_tokens(
    texts: pa.Array, words: HashArrays, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return token ids with start markers before each text, each token's training count, and each text's length."""
    hashes, indices, lengths = _tokens(texts)
    lookup = words.find(hash_ngrams([hashes]))
    vocab_ids = narrowed(lookup.numbers + _UNKNOWN + 1)
    token_ids = np.insert(
        vocab_ids[indices], np.repeat(np.cumsum(lengths) - lengths, order - 1), _START
    )
    return token_ids, lookup.counts[0][lookup.kinds][indices], lengths


def _emit_unigram_records(batch: pa.RecordBatch) -> Iterator[Records]:
    hashes, indices, _ = _tokens(batch["text"])
    yield [hashes, narrowed(np.bincount(indices, minlength=len(hashes)))]


def _emit_highest_order_records(
    words: HashArrays, order: int, batch: pa.RecordBatch
) -> Iterator[Records]:
    token_ids, _, _ = _encode_tokens(batch["text"], words, order)
    positions = np.flatnonzero(token_ids != _START)
    yield [
        *(token_ids[positions - lag] for lag in reversed(range(order))),
        np.ones(len(positions), np.uint8),
    ]


def _emit_lower_order_records(
    longer: NgramCountSpec, blocks: pa.RecordBatch
) -> Iterator[Records]:
    """For each n-gram, emit a continuation count for its suffix and context statistics for its prefix."""
    for records in longer.unpack(blocks):
        words = records[: longer.words]
        count = records[longer.words]
        seen, n1, n2, n3_plus = map(
            narrowed, (count > 0, count == 1, count == 2, count > 2)
        )
        zero = np.zeros_like(seen)
        yield [*words[1:], seen, zero, zero, zero, zero]
        yield [*words[:-1], zero, count, n1, n2, n3_plus]
