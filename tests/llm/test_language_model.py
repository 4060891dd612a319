"""Test the Kneser-Ney model against a dictionary-based reference implementation."""

import math
import random
import zlib
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pytest
from pyarrow import fs

from shelfcast.llm import hash_arrays
from shelfcast.llm.language_model import FALLBACK_DISCOUNTS, LanguageModel, discounts
from shelfcast.llm.queries import language_model_scores
from shelfcast.llm.queries_sql import WORD_COUNT_SCORES_SQL
from shelfcast.llm.tables import DOCUMENTS
from shelfcast.sources.schemas import BOOLEAN
from shelfcast.sources.workspace import get_checkpoint_dir
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support import (
    Stop,
    assert_matches_sql,
    append_data_file,
    connect_duckdb,
    create_df,
    stop,
)

START, END = object(), object()

RNG = random.Random(0)
TRAINING_TEXTS = [
    *(generate_text(RNG, RNG.randint(1, 120)) for _ in range(150)),
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS,
]
HELD_OUT_TEXTS = [*(generate_text(RNG, 50) for _ in range(10)), "never seen words"]


class ReferenceNgramModel:
    def __init__(self, texts, order):
        self.order = order
        tables = [Counter(ngram for text in texts for ngram in self.grams(text))]
        while len(tables) < order:
            tables.append(Counter(ngram[1:] for ngram in tables[-1]))
        self.outcomes = len(tables[-1]) + 1
        self.following = defaultdict(dict)
        self.discounts = {}
        for table in tables:
            for ngram, count in table.items():
                self.following[ngram[:-1]][ngram[-1]] = count
            n = Counter(table.values())
            y = n[1] / (n[1] + 2 * n[2])
            self.discounts[len(ngram)] = [
                0,
                1 - 2 * y * n[2] / n[1],
                2 - 3 * y * n[3] / n[2],
                3 - 4 * y * n[4] / n[3],
            ]

    def grams(self, text):
        tokens = [*[START] * (self.order - 1), *tokenize_words(text), END]
        return zip(*(tokens[start:] for start in range(self.order)))

    def probability(self, ngram):
        if not ngram:
            return 1 / self.outcomes
        backoff_prob = self.probability(ngram[1:])
        counts = self.following[ngram[:-1]]
        discount = self.discounts[len(ngram)]
        if not counts:
            return backoff_prob
        count = counts.get(ngram[-1], 0)
        discount_mass = sum(discount[min(freq, 3)] for freq in counts.values())
        return (count - discount[min(count, 3)] + discount_mass * backoff_prob) / sum(
            counts.values()
        )

    def score(self, text):
        return sum(math.log10(self.probability(ngram)) for ngram in self.grams(text))


@pytest.fixture(scope="module")
def model_folder(tmp_path_factory):
    return str(tmp_path_factory.mktemp("language") / "a model")


@pytest.fixture(scope="module")
def model(spark, model_folder):
    return LanguageModel.train(
        documents(spark, TRAINING_TEXTS), model_folder, tokens_per_shard=700
    )


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_reference_model(spark, model, order):
    trained = (
        model
        if order == 3
        else LanguageModel.train(documents(spark, TRAINING_TEXTS), order=order)
    )
    assert FALLBACK_DISCOUNTS not in map(discounts, trained.summaries[1:])
    reference = ReferenceNgramModel(TRAINING_TEXTS, order)
    texts = [*TRAINING_TEXTS[:5], *HELD_OUT_TEXTS, *EDGE_CASE_TEXTS]
    rows = sorted(trained.score(documents(spark, texts)).collect())
    assert [row.score for row in rows] == pytest.approx(
        [*map(reference.score, texts)], rel=1e-10
    )
    assert rows[0].perplexity == pytest.approx(
        10 ** (-rows[0].score / (len(tokenize_words(texts[0])) + 1))
    )


def test_reference_model_probabilities_sum_to_one_per_context():
    reference = ReferenceNgramModel(TRAINING_TEXTS, 3)
    vocabulary = [*reference.following[()], "unknown"]
    for context in [(START, START), ("ro", "ro"), ("unknown", "mi")]:
        assert sum(
            reference.probability((*context, word)) for word in vocabulary
        ) == pytest.approx(1)


def test_training_writes_reloadable_sorted_shards_and_removes_temp_counts(
    spark, model, model_folder
):
    assert LanguageModel.load(spark, model_folder) == model
    shards = [
        np.fromfile(path, "<u8") for path in Path(model_folder).glob("*/order-3/*")
    ]
    entries_by_shard = [shard[1 : 1 + int(shard[0])] for shard in shards]
    assert len(shards) == 16 and all(
        (entries[1:] > entries[:-1]).all() for entries in entries_by_shard
    )
    assert max(map(len, entries_by_shard)) < 1.5 * min(map(len, entries_by_shard))
    assert not list(Path(get_checkpoint_dir(spark)).glob("ngram-counts-*"))


@pytest.fixture
def remote_store(spark, tmp_path, monkeypatch):
    store = Mock(wraps=fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem()))
    monkeypatch.setattr(
        hash_arrays, "_locate", lambda uri: (store, uri.removeprefix("remote://"))
    )
    return store


def test_remote_shard_is_fetched_and_memory_mapped(remote_store):
    hash_arrays._publish("remote://model/shard", np.arange(5, dtype="<u8"))
    assert hash_arrays._load_shard("remote://model/shard").tolist() == [0, 1, 2, 3, 4]


def test_concurrent_workers_fetch_shard_once_and_ignore_partial_download(
    remote_store, monkeypatch
):
    hash_arrays._publish("remote://model/shared", np.arange(500_000, dtype="<u8"))
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(hash_arrays.shutil, "copyfileobj", stop)
        hash_arrays._fetch_shard("remote://model/shared")
    remote_store.reset_mock()
    with ThreadPoolExecutor(8) as pool:
        (local_path,) = set(
            pool.map(hash_arrays._fetch_shard, ["remote://model/shared"] * 8)
        )
    assert remote_store.open_input_stream.call_count == 1
    assert np.array_equal(np.fromfile(local_path, "<u8"), np.arange(500_000))


def test_scores_duplicate_and_long_rows_and_preserves_other_columns(spark, model):
    df = create_df(
        spark,
        DOCUMENTS,
        [(None, "ro " * 1_500_000), (7, "ro " * 3), (7, "ro " * 3), (8, "ro " * 4)],
    )
    long_row, three_word_row, duplicate_row, four_word_row = model.score(
        with_conflicting_columns(df, "score")
    ).collect()
    assert three_word_row == duplicate_row and three_word_row.fields == "mine"
    assert long_row.score == pytest.approx(
        three_word_row.score
        + (1_500_000 - 3) * (four_word_row.score - three_word_row.score)
    )
    assert model.score(df.limit(0)).count() == 0


def test_model_trained_on_empty_input_has_no_known_tokens(spark):
    row = (
        LanguageModel.train(documents(spark, []))
        .score(documents(spark, ["a b"]))
        .first()
    )
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (3, 0, 0, 0)


def test_query_matches_sql_and_beats_unigram_baseline_on_held_out_texts(
    spark, tiny_dir, source
):
    rows = [
        *connect_duckdb(tiny_dir).sql("SELECT doc_id, text FROM documents").fetchall(),
        *enumerate(EDGE_CASE_TEXTS, start=-7),
    ]
    rows_with_split = [
        (doc_id, text, None, None, None, zlib.crc32(str(doc_id).encode()) % 7 == 2)
        for doc_id, text in rows
    ]
    append_data_file(
        source, DOCUMENTS.extended(DOCUMENTS.name, held_out=BOOLEAN), rows_with_split
    )
    scores = language_model_scores(spark, source)
    assert_matches_sql(
        scores.drop("score", "perplexity"), WORD_COUNT_SCORES_SQL, source
    )
    score, base_score = (
        scores.filter("held_out").selectExpr("sum(score)", "sum(base_score)").first()
    )
    assert score > base_score
