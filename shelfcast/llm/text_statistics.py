"""Per-document text counts and the derived ratios used by the quality filters."""

import string

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, greatest, lit

from shelfcast.llm.tables import add_fields, null_to_empty
from shelfcast.llm.workers import as_bytes, prepare_workers, split_words

# Maps each count column to its character class.
CHARACTER_COUNTS = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_exclamations": "!",
    "n_punctuation": ".,;:?",
}
COUNTS = (
    "n_words",
    "word_chars",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_echo_words",
    *CHARACTER_COUNTS,
)

# Each signal is a ratio of two counts, so it is comparable across text lengths. Word length is deliberately
# excluded: a filter trained on it would reject entire languages.
SIGNALS = {
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "exclamation_share": ("n_exclamations", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "echo_word_share": ("n_echo_words", "n_words"),
}


def add_statistics(documents: DataFrame) -> DataFrame:
    """Add the ``COUNTS`` and ``SIGNALS`` columns for ``text`` without a shuffle, replacing any with the same name.

    ``word_chars`` counts the code points in words. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts
    those that duplicate an earlier line. ``n_repeat_words`` counts words in trigrams that occur more than once in
    the text, and ``n_echo_words`` counts words equal to the previous word. All values are 0 for null or empty
    text.
    """
    prepare_workers(documents.sparkSession)
    counts = arrow_udf(_count, ", ".join(f"{name} long" for name in COUNTS))(
        null_to_empty()
    )
    ratios = {
        name: col(numer) / greatest(col(denom), lit(1))
        for name, (numer, denom) in SIGNALS.items()
    }
    return add_fields(documents, counts).withColumns(ratios)


def _count(texts: pa.Array) -> pa.Array:
    def count_per_text(
        text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices, weights, minlength=len(texts)).astype(np.int64)

    words = split_words(texts)
    word_ids = _factorize_per_text(words.values, words.owner)
    # Word ids are not shared between texts, so a trigram that crosses a text boundary is never a duplicate.
    bigram_ids = pd.factorize(word_ids[:-1] * len(word_ids) + word_ids[1:])[0]
    is_dup_trigram = (
        pd.Series(bigram_ids[:-1] * len(word_ids) + word_ids[2:])
        .duplicated(keep=False)
        .to_numpy()
    )
    in_dup_trigram = np.zeros(len(word_ids), bool)
    for offset in range(3):
        in_dup_trigram[offset : offset + len(is_dup_trigram)] |= is_dup_trigram

    split_lines = pc.split_pattern(texts, "\n")
    lines = split_lines.flatten()
    has_word = pc.and_not(
        pc.greater(pc.binary_length(lines), 0), pc.ascii_is_space(lines)
    )
    line_text_indices = pc.list_parent_indices(split_lines).filter(has_word).to_numpy()
    is_dup_line = (
        pd.Series(_factorize_per_text(lines.filter(has_word), line_text_indices))
        .duplicated()
        .to_numpy()
    )

    counts = [
        words.counts,
        count_per_text(words.owner, pc.utf8_length(words.values).to_numpy()),
        count_per_text(line_text_indices),
        count_per_text(line_text_indices[is_dup_line]),
        count_per_text(words.owner[in_dup_trigram]),
        count_per_text(words.owner[1:][word_ids[1:] == word_ids[:-1]]),
    ]

    data, offsets = as_bytes(texts)
    class_lookup = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(CHARACTER_COUNTS.values(), start=1):
        class_lookup[list(characters.encode())] = class_id
    byte_classes = class_lookup[data]
    for class_id in range(1, len(CHARACTER_COUNTS) + 1):
        counts.append(
            np.diff(np.searchsorted(np.flatnonzero(byte_classes == class_id), offsets))
        )
    return pa.StructArray.from_arrays(counts, COUNTS)


def _factorize_per_text(values: pa.Array, text_indices: np.ndarray) -> np.ndarray:
    """Encode each distinct (text, value) pair as a unique integer id below ``len(values)``."""
    return pd.factorize(
        text_indices * len(values) + values.dictionary_encode().indices.to_numpy()
    )[0]
