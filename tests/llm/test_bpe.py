"""Test the streaming BPE encoder and decoder against the tokenizers library."""

import os
import random
import string
from hashlib import sha256
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfcast.llm.bpe import END_ID, Decoder, Encoder, decode, encode
from shelfcast.llm.merges import Vocabulary, compute_lookahead_bytes
from shelfcast.llm.queries import (
    TOKENIZER_FILE,
    load_default_vocabulary,
    token_round_trip,
)
from shelfcast.llm.word_cuts import END_OF_TEXT
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import column, connect_duckdb, create_df

VOCABULARY = load_default_vocabulary()
REFERENCE_TOKENIZER = Tokenizer.from_file(
    os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
)

TEXT_FRAGMENTS = [*"  \n\t\r'stdm1!é中😀²\x00\x1c\x85\u00a0\u3000\u0301\u1c89\u088f"]
TEXT_FRAGMENTS += ["re", "ve", "ll", "<|endoftext|>", "<|"]


def library_ids(text):
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


def encode_in_chunks(text, chunk_size):
    """Encode text in chunks and return the token IDs and the encoder's peak buffer size in bytes."""
    encoder = Encoder(VOCABULARY)
    data = text.encode() + END_OF_TEXT
    ids = []
    peak_bytes = 0
    for start in range(0, len(data), chunk_size):
        ids += encoder.feed(data[start : start + chunk_size]).tolist()
        peak_bytes = max(peak_bytes, encoder.held_bytes)
    assert ids.pop() == END_ID and encoder.held_bytes == 0
    return ids, peak_bytes


def test_encoding_matches_reference_for_edge_case_character_combinations():
    rng = random.Random(0)
    texts = [
        "".join(parts)
        for size in range(4)
        for parts in product(TEXT_FRAGMENTS, repeat=size)
    ]
    texts += ["".join(rng.choices(TEXT_FRAGMENTS, k=12)) for _ in range(3000)]
    expected = [
        token_id
        for encoded in REFERENCE_TOKENIZER.encode_batch(texts)
        for token_id in (*encoded.ids, END_ID)
    ]
    assert Encoder(VOCABULARY).encode_texts(pa.array(texts)).tolist() == expected


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=4), min_size=20, max_size=60
    ),
    st.integers(1, 40),
)
def test_encoding_is_independent_of_chunk_boundaries(parts, chunk_size):
    assert encode_in_chunks("".join(parts), chunk_size)[0] == library_ids(
        "".join(parts)
    )


@pytest.mark.parametrize(
    "alphabet", [string.ascii_lowercase, "a", "=-", " ", "0123456789", "ÃÂ", "日本語の"]
)
def test_buffer_is_bounded_by_lookahead_for_very_long_word(alphabet):
    text = "".join(random.Random(0).choices(alphabet, k=9000)) + " end"
    ids, peak_bytes = encode_in_chunks(text, 701)
    assert ids == encode_in_chunks(text, 100_000)[0] == library_ids(text)
    assert peak_bytes <= VOCABULARY.longest_undecided + 32 < 300


def test_lookahead_equals_merge_chain_span():
    # When the pairs of "abcdefg" merge right to left, the first token depends on the last letter.
    letters = [bytes([letter]) for letter in b"abcdefg"]
    assert compute_lookahead_bytes(list(pairwise(letters))[::-1]) == 6
    assert compute_lookahead_bytes(list(pairwise(letters))) == 1
    with pytest.raises(ValueError, match="before the merge"):
        compute_lookahead_bytes([(b"ab", b"a"), (b"a", b"b")])


@pytest.mark.parametrize("seed", range(15))
def test_tokens_before_lookahead_window_are_stable(seed):
    rng = random.Random(seed)
    subwords = [b"a", b"b", b"c"]
    merges = []
    while len(merges) < 10:
        left, right = rng.choices(subwords[:6], k=2)
        if left + right not in subwords:
            merges.append((left, right))
            subwords.append(left + right)
    tokens = [bytes([byte]) for byte in range(256)] + subwords[3:]
    vocabulary = Vocabulary(tokens, merges, {})
    word = bytes(rng.choices(b"abc", k=200))
    *prefixes, full_ids = vocabulary.merge_words(
        pa.array([word[:size] for size in range(1, 201)])
    ).to_pylist()

    expected = [bytes([byte]) for byte in word]
    for pair in merges:
        while pair in (pairs := list(pairwise(expected))):
            expected[pairs.index(pair) : pairs.index(pair) + 2] = [b"".join(pair)]
    assert [tokens[token_id] for token_id in full_ids] == expected
    for size, ids in enumerate(prefixes, start=1):
        n_stable = sum(
            np.cumsum([len(tokens[token_id]) for token_id in ids])
            <= size - vocabulary.lookahead
        )
        assert ids[:n_stable] == full_ids[:n_stable]


def test_incremental_decoding_matches_reference_for_invalid_utf8():
    rng = random.Random(0)
    decoder = Decoder(VOCABULARY)
    for _ in range(300):
        ids = rng.choices(
            [*range(94, 256), *library_ids("é 中😀<|endoftext|>") * 20, 60_000], k=12
        )
        parts = []
        for token_id in ids:
            parts.append(decoder.feed(np.array([token_id])))
            assert len(decoder.unfinished) <= 3
        assert "".join(parts) + decoder.finish() == REFERENCE_TOKENIZER.decode(
            ids, skip_special_tokens=False
        )


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_edge_case_duplicate_and_long_rows_round_trip(spark):
    paragraph = " " + generate_text(random.Random(0), 1000)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, paragraph * 1200]
    df = with_conflicting_columns(
        create_df(spark, "doc_id long, text string", [(None, text) for text in texts]),
        "ids",
    )
    result = decode(encode(df, VOCABULARY), VOCABULARY).toArrow().to_pylist()
    assert [row["decoded"] for row in result] == [text or "" for text in texts]
    assert [row["ids"] for row in result] == [
        *map(library_ids, texts[:-1]),
        library_ids(paragraph) * 1200,
    ]
    assert {row["salt"] for row in result} == {"mine"}
    assert decode(encode(df.limit(0), VOCABULARY), VOCABULARY).count() == 0


def test_null_ids_are_skipped(spark):
    df = create_df(
        spark, "place int, ids array<int>", [(0, None), (1, [None, 64, -5]), (2, [])]
    )
    assert column(decode(df, VOCABULARY), "decoded", "place") == ["", "a", ""]


def test_query_digests_match_reference_tokenizer(spark, data_dir):
    def compute_digests(doc_id, text):
        ids = library_ids(text)
        return (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    rows = (
        connect_duckdb(data_dir)
        .sql("SELECT doc_id, text FROM documents ORDER BY doc_id")
        .fetchall()
    )
    assert sorted(token_round_trip(spark, data_dir).collect()) == [
        compute_digests(*row) for row in rows
    ]
