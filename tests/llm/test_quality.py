"""Tests for the quality classifier and its site priors on synthetic documents."""

import random

import pytest
from pyspark.sql.functions import col

from shelfcast.llm import joins
from shelfcast.llm.quality import (
    STRONGEST_PRIOR,
    add_site_prior,
    apply_classifier,
    classify_quality,
    fit_classifier,
    estimate_prior_strength,
    extract_site_levels,
)
from shelfcast.llm.queries import SITE, quality_scores
from shelfcast.llm.tables import DOCUMENTS
from shelfcast.llm.url_filter import extract_host
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_corrupted_text,
    generate_labelled_corpus,
    labels,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, connect_duckdb, create_df

SCORED_DOCS_SCHEMA = "doc_id long, host string, path string, text_score double"
SITE_STATS_SCHEMA = "size long, good double, squares double, parent_mean double"


def test_classifies_unlabelled_documents_and_scores_edge_cases(spark):
    rows, label_rows = generate_labelled_corpus()
    long_text = generate_text(random.Random(2), 100_000)
    edge_case_rows = [
        (1001, long_text),
        (None, rows[1][1]),
        (None, rows[1][1]),
        *enumerate(EDGE_CASE_TEXTS, start=2000),
    ]
    corpus_df = with_conflicting_columns(
        create_df(spark, DOCUMENTS, rows + edge_case_rows),
        "quality",
        "score",
        "level_0",
        "n_words",
    )
    predictions = classify_quality(
        corpus_df, labels(spark, [*label_rows, (0, 1), (None, 0), (3, None)]), SITE
    ).collect()
    assert len(predictions) == len(rows) + len(edge_case_rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    kept_by_id = {row.doc_id: row.kept for row in predictions}
    assert [kept_by_id[doc_id] for doc_id in range(len(rows))] == [
        doc_id % 5 > 0 for doc_id in range(len(rows))
    ]
    assert kept_by_id[1001] and kept_by_id[None]


def test_site_prior_determines_class_of_borderline_text(spark):
    rng = random.Random(0)
    borderline_text = " ".join(
        word + "$#" * (index % 2)
        for index, word in enumerate(generate_text(rng, 100).split())
    )
    rows = [
        (doc_id, "http://Good.example/a", generate_text(rng, 100))
        for doc_id in range(40)
    ]
    rows += [
        (doc_id, "http://bad.example/a", generate_corrupted_text(rng, 0))
        for doc_id in range(40, 80)
    ]
    rows += [
        (100, "http://good.example/b", borderline_text),
        (101, "http://bad.example/b", borderline_text),
    ]
    pages_df = create_df(spark, "doc_id long, url string, text string", rows)
    labels_df = labels(spark, [(doc_id, int(doc_id < 40)) for doc_id in range(80)])
    *_, good_site_row, bad_site_row = sorted(
        classify_quality(pages_df, labels_df, [extract_host(col("url"))]).collect()
    )
    assert good_site_row.text_score == bad_site_row.text_score
    assert (good_site_row.kept, bad_site_row.kept) == (True, False)


def test_fitted_classifier_scores_new_corpus_and_uses_prior_for_blank_text(spark):
    rows, label_rows = generate_labelled_corpus()
    classifier = fit_classifier(
        create_df(spark, DOCUMENTS, rows), labels(spark, label_rows)
    )
    rng = random.Random(3)
    unseen_df = create_df(
        spark,
        DOCUMENTS,
        enumerate(
            [generate_text(rng, 100), generate_corrupted_text(rng, 1), None, "", " \n"]
        ),
    )
    clean_row, corrupted_row, *blank_rows = sorted(
        apply_classifier(unseen_df, classifier, SITE).collect()
    )
    assert (clean_row.kept, corrupted_row.kept) == (True, False)
    for row in blank_rows:
        assert row.text_score == pytest.approx(0.8) and row.score == pytest.approx(
            row.site_prior
        )


def test_site_levels_are_host_and_first_directory(spark):
    sites_by_url = {
        "http://A.org/news/x/y?z": ("a.org", "news"),
        "http://a.org/page": ("a.org", None),
        "a/b/": (None, None),
    }
    urls_df = create_df(spark, "url string", zip([*sites_by_url, None]))
    assert_same_rows(
        urls_df.select(extract_site_levels(col("url"))),
        [*sites_by_url.values(), (None, None)],
    )


def test_sparse_site_priors_shrink_towards_parent_mean(spark, monkeypatch):
    rng = random.Random(0)
    sites = [
        (f"host{index // 3}", f"path{index}", rng.betavariate(4, 2))
        for index in range(60)
    ]
    rows = [
        (host, path, float(rng.random() < positive_rate))
        for host, path, positive_rate in sites
        for _ in range(40)
    ]
    rows += (
        [("large", "a", 0.0)] * 200
        + [("small", "a", 0.0)] * 3
        + [("single", "a", 0.0), (None, "a", 0.0)]
    )
    rows += [("large", "new", 1.0), ("large", None, 1.0)]
    scored_df = create_df(
        spark, SCORED_DOCS_SCHEMA, [(doc_id, *row) for doc_id, row in enumerate(rows)]
    )
    result = add_site_prior(scored_df, ["host", "path"]).collect()
    priors = {(row.host, row.path): row.site_prior for row in result}
    corpus_mean = (sum(row[2] for row in rows) + 0.5) / (len(rows) + 1)
    assert priors["large", "a"] < 0.02 < priors["small", "a"] < corpus_mean
    assert priors["single", "a"] == pytest.approx(corpus_mean) == priors[None, "a"]
    assert (
        priors["large", "new"] == pytest.approx(priors["large", None])
        and priors["large", None] < 0.1
    )

    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    assert_same_rows(add_site_prior(scored_df, ["host", "path"]), result)


def test_estimates_prior_strength_from_site_stats(spark):
    rng = random.Random(0)
    positive_rates = [rng.betavariate(6, 4) for _ in range(3000)]
    positive_counts = [
        float(sum(rng.random() < rate for _ in range(20))) for rate in positive_rates
    ]
    assert estimate_prior_strength(
        create_df(
            spark,
            SITE_STATS_SCHEMA,
            [(20, count, count, 0.6) for count in positive_counts],
        )
    ) == pytest.approx(10, rel=0.15)
    assert (
        estimate_prior_strength(
            create_df(spark, SITE_STATS_SCHEMA, [(20, 12.0, 12.0, 0.6)] * 5)
        )
        == STRONGEST_PRIOR
    )


def test_keeps_all_documents_without_labels_and_handles_empty_input(spark):
    corpus_df = create_df(spark, DOCUMENTS, generate_labelled_corpus(10)[0])
    assert classify_quality(corpus_df, labels(spark), SITE).filter("kept").count() == 10
    assert (
        classify_quality(corpus_df.limit(0), labels(spark, [(1, 1)]), SITE).count() == 0
    )


def test_query_predictions_match_labels(spark, data_dir):
    kept_by_id = dict(
        quality_scores(spark, data_dir).select("doc_id", "kept").collect()
    )
    label_rows = (
        connect_duckdb(data_dir)
        .sql("SELECT doc_id, quality = 1 FROM labels")
        .fetchall()
    )
    assert sum(
        kept_by_id[doc_id] == is_good for doc_id, is_good in label_rows
    ) >= 0.99 * len(label_rows)
