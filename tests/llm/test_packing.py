"""Test that order-preserving sequence packing finds optimal cuts and assigns each token to exactly one piece."""

import random
import zlib
from collections import Counter
from dataclasses import replace
from itertools import combinations, groupby, pairwise

import numpy as np

from shelfcast.llm.packing import (
    ID_TYPE,
    PackingConfig,
    assemble_sequences,
    find_optimal_cuts,
    pack_documents,
)
from shelfcast.llm.queries import packed_pieces
from shelfcast.llm.tables import DOCUMENTS
from shelfcast.session import session_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_bpe import VOCABULARY, library_ids
from tests.support import connect_duckdb, create_df


def collect_sorted_pieces(pieces):
    return sorted(pieces.collect(), key=lambda piece: (piece.sequence_id, piece.offset))


def assert_complete_and_contiguous(pieces, rows, max_length):
    """Assert that the pieces cover all input tokens in order and fill each sequence contiguously from offset 0."""
    tokens = [(doc_id, [*library_ids(text), 1]) for doc_id, text in rows]
    assert [
        (piece.doc_id, piece.doc_tokens, position, token_id)
        for piece in pieces
        for position, token_id in enumerate(
            np.frombuffer(piece.ids, ID_TYPE, piece.length).tolist(), start=piece.start
        )
    ] == [
        (doc_id, len(ids), position, token_id)
        for doc_id, ids in tokens
        for position, token_id in enumerate(ids)
    ]
    for _, sequence in groupby(pieces, lambda piece: piece.sequence_id):
        next_offset = 0
        for piece in sequence:
            assert piece.offset == next_offset and piece.length > 0
            next_offset += piece.length
        assert next_offset <= max_length


def test_cut_cost_matches_brute_force_minimum():
    rng = random.Random(0)
    for _ in range(200):
        positions = np.cumsum([0, *rng.choices(range(1, 8), k=8)]).tolist()
        penalties = dict(zip(positions, [0, *rng.choices([0, 2, 15], k=7), 0]))

        def compute_cost(cuts):
            sizes = [end - start for start, end in pairwise(cuts)]
            return (
                sum(10 - size for size in sizes) + sum(map(penalties.get, cuts))
                if max(sizes) <= 10
                else 1e9
            )

        candidates = (
            [0, *inner, positions[-1]]
            for size in range(8)
            for inner in combinations(positions[1:-1], size)
        )
        cuts = find_optimal_cuts(positions, list(penalties.values()), 10)
        assert (cuts[0], cuts[-1], compute_cost(cuts)) == (
            0,
            positions[-1],
            min(map(compute_cost, candidates)),
        )


def test_splits_document_at_sentence_boundary_only_to_reduce_sequence_count(spark):
    # The documents have 5, 6 and 5 tokens including separators; the second has a sentence boundary after token 3.
    df = documents(spark, ["a b c d", "e f. g h", "i j k l"])
    base_config = PackingConfig(window=8, sentence_penalty=2, mid_sentence_penalty=100)
    for config, expected in (
        (base_config, [(0, 5, 0), (1, 3, 0), (1, 3, 1), (2, 5, 1)]),
        (replace(base_config, sentence_penalty=9), [(0, 5, 0), (1, 6, 1), (2, 5, 2)]),
        (replace(base_config, window=12), [(0, 5, 0), (1, 6, 0), (2, 5, 1)]),
    ):
        pieces = collect_sorted_pieces(pack_documents(df, VOCABULARY, config))
        assert [
            (piece.doc_id, piece.length, piece.sequence_id) for piece in pieces
        ] == expected


def test_packs_edge_case_rows_in_order_regardless_of_partitioning(spark):
    rng = random.Random(0)
    rows = [
        (None, "no id"),
        (-(2**62), "x" * 20_000),
        *enumerate(EDGE_CASE_TEXTS),
        (50, "tie a"),
        (50, "tie b"),
    ]
    rows += [
        (60, "twice"),
        (60, "twice"),
        *(
            (index**9, generate_text(rng, rng.randint(1, 300)))
            for index in range(2, 90)
        ),
    ]
    config = PackingConfig(window=256, shard_bytes=15_000, run_tokens=3000)
    pieces = collect_sorted_pieces(
        pack_documents(create_df(spark, DOCUMENTS, rows), VOCABULARY, config)
    )
    assert_complete_and_contiguous(pieces, rows, 256)
    assert len({piece.sequence_id >> 32 for piece in pieces}) > 3

    shuffled = with_conflicting_columns(
        create_df(spark, DOCUMENTS, rows[::-1]).repartition(3), "shard", "bytes", "ids"
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        assert (
            collect_sorted_pieces(pack_documents(shuffled, VOCABULARY, config))
            == pieces
        )
    assert pack_documents(shuffled.limit(0), VOCABULARY).count() == 0


def test_skewed_doc_id_is_distributed_across_shards(spark):
    rng = random.Random(0)
    rows = [
        ((None, 300, index)[index % 3], generate_text(rng, 30)) for index in range(900)
    ]
    pieces = collect_sorted_pieces(
        pack_documents(
            create_df(spark, DOCUMENTS, rows),
            VOCABULARY,
            PackingConfig(256, shard_bytes=12_000),
        )
    )
    stream = np.frombuffer(b"".join(piece.ids for piece in pieces), ID_TYPE)
    row_by_tokens = {(*library_ids(text), 1): (doc_id, text) for doc_id, text in rows}
    packed = [
        row_by_tokens[tuple(ids.tolist())]
        for ids in np.split(stream, np.flatnonzero(stream == 1) + 1)[:-1]
    ]
    assert Counter(packed) == Counter(rows) and packed == sorted(
        packed, key=lambda row: row[0] or 0
    )
    assert_complete_and_contiguous(pieces, packed, 256)
    assert (
        max(Counter(piece.sequence_id >> 32 for piece in pieces).values())
        < len(pieces) / 8
    )


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    pieces = pack_documents(
        documents(spark, ["a", "b c d", "e f g"]), VOCABULARY, PackingConfig(window=8)
    )
    sequences = sorted(assemble_sequences(pieces, 8, padding_id=7).collect())
    assert [
        (row.doc_ids, row.offsets, np.frombuffer(row.ids, ID_TYPE).tolist())
        for row in sequences
    ] == [
        ([0, 1], [0, 2], [*library_ids("a"), 1, *library_ids("b c d"), 1, 7, 7]),
        ([2], [0], [*library_ids("e f g"), 1]),
    ]


def test_query_packs_all_tokens_with_low_padding_overhead(spark, data_dir):
    rows = connect_duckdb(data_dir).sql("SELECT doc_id, text FROM documents").fetchall()
    tokens = {
        doc_id: np.array([*library_ids(text), 1], ID_TYPE) for doc_id, text in rows
    }
    pieces = packed_pieces(spark, data_dir).collect()
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            tokens[piece.doc_id][piece.start : piece.start + piece.length]
        )
    total_tokens = sum(piece.length for piece in pieces)
    assert total_tokens == sum(map(len, tokens.values()))
    assert total_tokens > 0.97 * 2048 * len({piece.sequence_id for piece in pieces})
