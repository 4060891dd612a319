"""Test text statistics and the quality rules learned from them."""

import random

import numpy as np

from shelfcast.llm.decision_lists import (
    Condition,
    DecisionList,
    apply_rules,
    run_sequential_covering,
    fit_rules,
    judge_by_rules,
    learn_decision_list,
)
from shelfcast.llm.queries import rule_verdicts
from shelfcast.llm.queries_sql import TEXT_COUNTS_SQL
from shelfcast.llm.tables import DOCUMENTS, LABELS
from shelfcast.llm.text_statistics import add_statistics
from shelfcast.sources.tables import read_table_stream
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_corrupted_text,
    generate_labelled_corpus,
    labels,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, column, append_data_file, create_df


def test_counts_match_hand_computed_values(spark):
    row = add_statistics(
        documents(spark, ["a b c\n \na b c\n \na b é$ <x> <x>", "<x> <x>"]).coalesce(1)
    ).first()
    assert (row.n_words, row.word_chars, row.n_symbols) == (11, 16, 5)
    assert (row.n_lines, row.n_dup_lines, row.n_repeat_words, row.n_echo_words) == (
        3,
        1,
        8,
        1,
    )


def test_counts_match_sql_on_edge_case_duplicate_and_long_rows(spark, source):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(random.Random(0), 100_000),
    ]
    append_data_file(
        source,
        DOCUMENTS,
        [
            *generate_labelled_corpus(30)[0],
            (None, "x"),
            (None, "x"),
            *enumerate(texts, start=100),
        ],
    )
    append_data_file(source, LABELS, [])
    assert_matches_sql(
        rule_verdicts(spark, source).drop("kept", "rule"), TEXT_COUNTS_SQL, source
    )


def test_counts_match_sql_on_corpus(spark, data_dir):
    assert_matches_sql(
        rule_verdicts(spark, data_dir).drop("kept", "rule"), TEXT_COUNTS_SQL, data_dir
    )


def test_recovers_known_conjunctions_despite_label_noise():
    rng = np.random.default_rng(0)
    features = {name: rng.random(6000) for name in "abcd"}
    is_bad = ((features["a"] > 0.7) & (features["b"] <= 0.4)) | (features["c"] > 0.9)
    noisy_labels = is_bad ^ (rng.random(6000) < 0.02)
    rules = run_sequential_covering(
        {name: values[:4000] for name, values in features.items()}, noisy_labels[:4000]
    ).rules
    rejected = np.any(
        [
            np.all([condition.holds(features) for condition in rule], axis=0)
            for rule in rules
        ],
        axis=0,
    )
    assert (rejected == is_bad)[4000:].mean() > 0.98
    assert len(rules) <= 6


def test_learns_no_rules_from_pure_noise():
    rng = np.random.default_rng(0)
    assert (
        run_sequential_covering(
            {"a": rng.random(3000), "b": np.zeros(3000)}, rng.random(3000) < 0.1
        ).rules
        == ()
    )


def test_first_matching_rule_is_rejection_reason(spark):
    rules = DecisionList(
        (
            (Condition("a", True, 1.5), Condition("b", False, 1e-05)),
            (Condition("a", True, 0.5),),
        )
    )
    df = create_df(
        spark,
        "place int, a double, b double",
        [(0, 2.0, 0.0), (1, 2.0, 1.0), (2, 0.5, 0.0)],
    )
    reasons = column(df.selectExpr("place", f"{rules.sql()} AS rule"), "rule", "place")
    assert reasons == ["a > 1.5 AND b <= 1e-05", "a > 0.5", None]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    df = spark.range(5000).selectExpr(
        "id AS doc_id", "int(id < 3333) AS quality", "double(id) AS a"
    )
    sample_model = learn_decision_list(df, 100, ["a"])
    assert (
        sample_model
        == learn_decision_list(df.repartition(3), 100, ["a"])
        != learn_decision_list(df, 5000, ["a"])
    )
    assert abs(sample_model.rules[0][0].threshold - 3333) < 300


def test_fitted_rules_filter_stream_of_unseen_documents(
    spark, source, output, tmp_path
):
    rows, label_rows = generate_labelled_corpus()
    rules = fit_rules(create_df(spark, DOCUMENTS, rows), labels(spark, label_rows))
    rng = random.Random(3)
    texts = [
        generate_text(rng, 100),
        None,
        *(generate_corrupted_text(rng, kind) for kind in range(3)),
    ]
    append_data_file(source, DOCUMENTS, enumerate(texts))
    classified = apply_rules(
        with_conflicting_columns(read_table_stream(spark, source, DOCUMENTS), "rule"),
        rules,
    )
    writer = classified.filter("kept").writeStream.trigger(availableNow=True)
    writer.start(
        output, checkpointLocation=str(tmp_path / "progress")
    ).awaitTermination()
    assert spark.read.parquet(output).select("text", "fields").collect() == [
        (texts[0], "mine")
    ]


def test_rejects_unlabelled_corrupted_text_and_enforces_fixed_thresholds(spark):
    rows, label_rows = generate_labelled_corpus()
    unique_words = [
        f"w{chr(97 + index % 26)}{chr(97 + index // 26)}" for index in range(80)
    ]
    boundary_cases = [
        unique_words[:49],
        unique_words[:50],
        unique_words[:75] + unique_words[:25],
        unique_words[:74] + unique_words[:25],
    ]
    rows += [
        (doc_id, " ".join(words))
        for doc_id, words in enumerate(boundary_cases, start=len(rows))
    ]
    corpus = with_conflicting_columns(
        create_df(spark, DOCUMENTS, rows), "quality", "rule", "n_words"
    )
    keep_flags = column(
        judge_by_rules(corpus, labels(spark, label_rows)), "kept", "doc_id"
    )
    assert keep_flags == [doc_id % 5 > 0 for doc_id in range(len(rows) - 4)] + [
        False,
        True,
        True,
        False,
    ]
    assert judge_by_rules(corpus.limit(0), labels(spark)).count() == 0
