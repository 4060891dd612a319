"""Streaming byte-level BPE encoder with bounded lookahead, and its incremental decoder.

The encoder emits token ids as soon as no later byte can change them: at a word boundary or, within a long word,
once the merge list's lookahead is exceeded. Its state is therefore a few hundred bytes plus a fixed-size cache,
regardless of text or word length. The ids match those of the tokenizers library without added special tokens.
"""

import codecs
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from shelfcast.llm.merges import Vocabulary
from shelfcast.llm.tables import null_to_empty
from shelfcast.llm.word_cuts import END_OF_TEXT, StreamingPreTokenizer
from shelfcast.llm.workers import as_bytes, from_bytes, prepare_workers

END_ID = -1  # Sentinel id that the encoder emits for ``END_OF_TEXT``.

CHUNK_SIZE = 5 << 20
_CACHE_BYTES = 3 << 20


class Encoder:
    """Streaming encoder for UTF-8 texts, each terminated by ``END_OF_TEXT``. Chunks may end at any byte."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._cutter = StreamingPreTokenizer(list(vocabulary.special))
        self._open_word = b""
        special_tokens = {**vocabulary.special, END_OF_TEXT: END_ID}
        self._known_words = pa.array(special_tokens.keys(), pa.large_binary())
        self._known_ids = pa.array(
            [[token_id] for token_id in special_tokens.values()], pa.list_(pa.int32())
        )

    @property
    def held_bytes(self) -> int:
        """Number of buffered input bytes not yet emitted as tokens."""
        return len(self._open_word) + len(self._cutter.held)

    def feed(self, chunk: bytes) -> np.ndarray:
        """Consume a chunk and return the token ids that later input can no longer change."""
        ready_bytes, boundaries = self._cutter.feed(chunk)
        data = self._open_word + ready_bytes
        offsets = np.append(0, boundaries + len(self._open_word))
        if data.endswith(END_OF_TEXT):
            offsets = np.append(offsets, len(data))
        stable_ids, self._open_word = self._vocabulary.stable_prefix(
            data[offsets[-1] :]
        )
        return np.append(
            self._ids_of(from_bytes(data, offsets)), np.array(stable_ids, np.int32)
        )

    def encode_texts(self, texts: pa.Array) -> np.ndarray:
        """Encode complete texts into a flat array of token ids, with ``END_ID`` after each text."""
        data, offsets = as_bytes(texts)
        stream = np.insert(data, offsets[1:], END_OF_TEXT[0])
        chunk_starts = range(0, len(stream) + 1, CHUNK_SIZE)
        return np.concatenate(
            [
                self.feed(stream[start : start + CHUNK_SIZE].tobytes())
                for start in chunk_starts
            ]
        )

    def _ids_of(self, words: pa.Array) -> np.ndarray:
        """Encode each distinct word once. The cache keeps the first words seen, which include the frequent ones."""
        num_cached = len(self._known_words)
        dict_array = pa.concat_arrays([self._known_words, words]).dictionary_encode()
        ids = pa.concat_arrays(
            [
                self._known_ids,
                self._vocabulary.merge_words(dict_array.dictionary[num_cached:]),
            ]
        )
        num_to_cache = (
            np.searchsorted(as_bytes(dict_array.dictionary)[1], _CACHE_BYTES) - 1
        )
        self._known_words, self._known_ids = (
            dict_array.dictionary[:num_to_cache],
            ids[:num_to_cache],
        )
        return ids.take(dict_array.indices[num_cached:]).flatten().to_numpy()


class Decoder:
    """Incremental decoder from token ids to text. Buffers at most three bytes of an incomplete UTF-8 character."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._tokens = vocabulary.tokens
        self.unfinished = b""

    def feed(self, ids: np.ndarray) -> str:
        """Decode ids and return the completed characters. Unknown ids are skipped, and invalid bytes become U+FFFD."""
        valid_ids = ids[(ids >= 0) & (ids < len(self._tokens))]
        return self._advance(
            as_bytes(self._tokens.take(valid_ids))[0].tobytes(), is_final=False
        )

    def finish(self) -> str:
        """Flush the buffer at the end of a text. An incomplete character becomes U+FFFD."""
        return self._advance(b"", is_final=True)

    def _advance(self, data: bytes, is_final: bool) -> str:
        data = self.unfinished + data
        text, bytes_consumed = codecs.utf_8_decode(data, "replace", is_final)
        self.unfinished = data[bytes_consumed:]
        return text


def encode(documents_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize the full ``text`` into an ``ids`` column without a shuffle.

    Null or empty text yields no ids, invalid UTF-8 is treated as U+FFFD, and special token strings map to their ids.
    Every row is kept and encoded independently. An existing ``ids`` column is overwritten; others are preserved.
    """

    @arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary)
        for texts in batches:
            ids = encoder.encode_texts(texts)
            end_offsets = np.flatnonzero(ids == END_ID) - np.arange(len(texts))
            yield pa.ListArray.from_arrays(
                np.append(0, end_offsets).astype(np.int32), ids[ids != END_ID]
            )

    prepare_workers(documents_df.sparkSession)
    return documents_df.withColumn("ids", encode_udf(make_valid_utf8(null_to_empty())))


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids``, including special tokens, into a ``decoded`` column without a shuffle.

    A null or empty array yields an empty string, and null or unknown ids are skipped. Every row is kept and
    decoded independently. An existing ``decoded`` column is overwritten; others are preserved.
    """

    @arrow_udf("string")
    def decode_udf(batch: pa.Array) -> pa.Array:
        decoder = Decoder(vocabulary)

        def decode_ids(ids: np.ndarray) -> str:
            chunks = [
                decoder.feed(ids[start : start + CHUNK_SIZE])
                for start in range(0, len(ids), CHUNK_SIZE)
            ]
            return "".join(chunks) + decoder.finish()

        end_offsets = np.cumsum(pc.list_value_length(batch).fill_null(0).to_numpy())
        ids = batch.flatten().fill_null(END_ID).to_numpy()
        return pa.array(map(decode_ids, np.split(ids, end_offsets)[:-1]), pa.string())

    prepare_workers(encoded_df.sparkSession)
    return encoded_df.withColumn("decoded", decode_udf("ids"))
