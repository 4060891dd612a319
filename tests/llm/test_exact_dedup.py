"""Test exact deduplication against a dictionary-based reference implementation."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import length, spark_partition_id, xxhash64

from shelfcast.llm import exact_dedup
from shelfcast.llm.exact_dedup import find_exact_duplicates
from shelfcast.llm.queries import exact_copies
from shelfcast.llm.queries_sql import EXACT_DUPLICATES_SQL
from shelfcast.llm.tables import DOCUMENTS
from shelfcast.session import session_settings
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import assert_matches_sql, assert_same_rows, create_df

LONG_TEXT = "long " * 500_000


def expected_duplicate_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        digest = hashlib.sha256(text.encode()).hexdigest()
        yield from (
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        )


@pytest.mark.parametrize(
    "most_heavy", [1, 10**9], ids=["no digest salted", "all digests salted"]
)
@pytest.mark.parametrize(
    "digest",
    [xxhash64, lambda text: length(text) % 2],
    ids=["good digest", "colliding"],
)
def test_groups_by_full_text_regardless_of_hash_collisions(
    spark, monkeypatch, digest, most_heavy
):
    monkeypatch.setattr(exact_dedup, "MOST_HEAVY_DIGESTS", most_heavy)
    rng = random.Random(0)
    rows = list(
        enumerate(
            rng.choices(
                [*["hot"] * 8, "Hot", "hot ", "e\u0301", "é", *EDGE_CASE_TEXTS], k=400
            )
        )
    )
    rows += [
        (None, "no id"),
        (None, "no id"),
        (None, "hot"),
        (500, "twice"),
        (500, "twice"),
        (500, "same id"),
    ]
    rows += [(-1, LONG_TEXT + "a"), (-2, LONG_TEXT + "b"), (-3, LONG_TEXT + "a")]
    rng.shuffle(rows)
    corpus = with_conflicting_columns(
        create_df(spark, DOCUMENTS, rows), "digest", "ids", "keep_id"
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}
    ):
        assert_same_rows(
            find_exact_duplicates(corpus, salts=3, digest=digest).drop("text_hash"),
            expected_duplicate_groups(rows),
        )


def test_skewed_duplicate_group_is_distributed_across_partitions(spark, many_tasks):
    duplicates = find_exact_duplicates(
        spark.range(60_000, numPartitions=24).selectExpr(
            "id AS doc_id", "'same' AS text"
        )
    )
    partition_counts = (
        duplicates.groupBy(spark_partition_id(), "keep_id", "group_size")
        .count()
        .collect()
    )
    assert {(row.keep_id, row.group_size) for row in partition_counts} == {
        (59_999, 60_000)
    }
    assert max(row["count"] for row in partition_counts) <= 20_000


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(create_df(spark, DOCUMENTS, [])).count() == 0


def test_query_matches_sql(spark, data_dir):
    assert_matches_sql(exact_copies(spark, data_dir), EXACT_DUPLICATES_SQL, data_dir)
