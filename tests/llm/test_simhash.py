"""Tests for SimHash fingerprints, covering masks and connected components against brute-force references."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from shelfcast.llm.components import connected_components
from shelfcast.llm.queries import near_copies
from shelfcast.llm.simhash import (
    _link_buckets,
    build_covering_masks,
    find_near_duplicates,
    find_near_duplicate_links,
)
from shelfcast.llm.tables import DOCUMENTS
from shelfcast.session import session_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support import append_data_file, create_df


def fingerprint(text):
    words = tokenize_words(text)
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


def find_near_duplicate_pairs(fingerprints):
    pairs = combinations(fingerprints, 2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= 4
    ]


def masks_cover_all_differences(masks, bits, distance):
    differences = np.array(
        [*map(sum, combinations([1 << bit for bit in bits], distance))], np.uint64
    )
    return np.any([differences & mask == 0 for mask in masks], axis=0).all()


@pytest.mark.parametrize("distance", range(5))
def test_masks_cover_all_differences_within_hamming_distance(distance):
    assert masks_cover_all_differences(
        build_covering_masks(distance), range(64), distance
    )


def test_refined_masks_cover_masked_out_bits_and_exclude_at_most_16_bits():
    for mask in build_covering_masks(4):
        refined_masks = build_covering_masks(4, mask)
        assert masks_cover_all_differences(
            refined_masks, [bit for bit in range(64) if not mask >> bit & 1], 4
        )
        assert (
            mask.bit_count() >= 32
            and min(refined_mask.bit_count() for refined_mask in refined_masks) >= 48
        )


@pytest.mark.parametrize("crowded_bucket", [5, 4096])
def test_links_match_brute_force_components_even_with_oversized_buckets(
    spark, crowded_bucket
):
    rng = random.Random(0)
    values = set()
    for centre, bits in (
        (rng.getrandbits(64), range(64)),
        (rng.getrandbits(64), range(0, 64, 3)),
    ):
        values |= {
            centre ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(1, 9)))
            for _ in range(300)
        }
    signed_values = {value - 2**63: value - 2**63 for value in values}
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}
    ):
        links = (
            find_near_duplicate_links(
                create_df(spark, "fingerprint long", zip(signed_values)),
                4,
                crowded_bucket,
            )
            .distinct()
            .collect()
        )
    expected = find_connected_components(
        signed_values, find_near_duplicate_pairs(signed_values)
    )
    assert find_connected_components(signed_values, links) == expected
    assert 10 < len(set(expected.values())) < len(expected) - 100


def test_links_first_and_last_rows_for_any_bucket_size_but_not_across_buckets():
    rng = random.Random(0)
    rows, expected = [], []
    for size in range(2, 80):
        pair = (first := rng.getrandbits(63), first ^ 0b1111)
        rows += [
            (2 * size, value)
            for value in (
                pair[0],
                *(rng.getrandbits(63) for _ in range(size - 2)),
                pair[1],
            )
        ]
        rows += [(2 * size + 1, first), (2 * size + 1, first ^ 0b11111)]
        expected.append(pair)
    batches = pa.table(list(zip(*rows)), ["bucket", "fingerprint"]).to_batches(500)
    assert [
        tuple(row.values())
        for links in _link_buckets(4, batches)
        for row in links.to_pylist()
    ] == expected


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    path = rng.sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(400, 500)),
        (400, 500),
    ]
    edges += [tuple(rng.sample(range(1000, 1200), 2)) for _ in range(120)]
    roots = connected_components(
        create_df(spark, "a long, b long", [*edges, (7, 7), (None, 3)])
    ).collect()
    assert sorted(roots) == sorted(
        find_connected_components(
            {node for edge in edges for node in edge}, edges
        ).items()
    )


def test_query_matches_brute_force(spark, source):
    rng = random.Random(0)
    words = generate_text(rng, 400).split()
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c",
        "A  B\nC",
        generate_text(rng, 140_000),
        *(generate_text(rng, 80) for _ in range(20)),
    ]
    for _ in range(
        60
    ):  # Accumulate edits so the first and last versions are only linked transitively.
        words[rng.randrange(400)] = "changed"
        texts.append(" ".join(words))
    rng.shuffle(texts)
    append_data_file(source, DOCUMENTS, enumerate(texts))
    fingerprints = dict(enumerate(map(fingerprint, texts)))
    roots = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", roots[doc_id], doc_id == roots[doc_id])
        for doc_id in fingerprints
    ]
    assert sorted(near_copies(spark, source).collect()) == expected
    assert any(
        (fingerprints[doc_id] ^ fingerprints[roots[doc_id]]).bit_count() > 4
        for doc_id in roots
    )


def test_handles_null_ids_duplicates_conflicting_columns_and_empty_input(spark):
    rows = [(None, "a b"), (3, "A B"), (3, "A B"), (None, "alone"), (5, None)]
    corpus_df = with_conflicting_columns(
        create_df(spark, DOCUMENTS, rows), "fingerprint", "root", "first"
    )
    actual = (
        find_near_duplicates(corpus_df)
        .select("doc_id", "component_id", "kept")
        .collect()
    )
    expected = [
        (None, 3, False),
        (3, 3, True),
        (3, 3, True),
        (None, None, True),
        (5, 5, True),
    ]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)
    assert find_near_duplicates(corpus_df.limit(0)).count() == 0
