"""Tests for URL rules, link extraction and trust propagation on synthetic hosts and pages."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from shelfcast.llm.joins import salted_join
from shelfcast.llm.link_graph import propagate_trust
from shelfcast.llm.queries import URL_RULES, url_verdicts
from shelfcast.llm.queries_sql import URL_RULES_SQL
from shelfcast.llm.tables import PAGES
from shelfcast.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls, extract_host_links
from shelfcast.session import session_settings
from tests.llm.corpus import with_conflicting_columns
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    executed_plans,
    create_df,
)

SEED_SCHEMA = "host string, trust double, distrust double"


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://WWW.Example.com/en/A?x#y": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "https://example.com/en/x": ("example.com", "/en/x", "example.com/en/", BLOCK),
        "https://myexample.com/en/x": ("myexample.com", "/en/x", "com/", ALLOW),
        "https://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "ftp://Ä.net/fr/?to=http://b.com/": ("Ä.net", "/fr/", "net/fr/", BLOCK),
        "http://b.net/es": ("b.net", "/es", None, ALLOW),
        "http://c.com?/": ("c.com", "", None, ALLOW),
        "http://d.com/"
        + "x" * 1_000_000: ("d.com", "/" + "x" * 1_000_000, "com/", ALLOW),
        "example.com/en/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    pages_df = with_conflicting_columns(
        create_df(spark, PAGES, [(None, url) for url in cases] * 2),
        "host",
        "rule",
        "trust",
    )
    assert_same_rows(
        filter_urls(pages_df, URL_RULES).select("host", "path", "rule", "verdict"),
        [*cases.values()] * 2,
    )
    assert filter_urls(pages_df.limit(0), [], blocked_words=()).count() == 0


def test_extracts_only_followable_external_links(spark):
    html = (
        '<A class=x HREF="HTTPS://One.org/a"> <a href=//two.org> <a\nhref = \'http://one.org#b\'> <a href="/local">'
        '<a rel="nofollow" href="http://no.org"> <!-- <a href="http://no.org"> --> <abbr href="http://no.org">'
        "<script>'<a href=\"http://no.org\">'</script>"
        + "<a " * 200_000
        + '<a href="http://last.org"><!--'
    )
    links_df = extract_host_links(
        create_df(
            spark,
            PAGES,
            [(1, "http://own.org/", html), (2, None, html), (3, "http://x.org", None)],
        )
    )
    assert sorted(links_df.collect()) == [
        ("own.org", target) for target in ("last.org", "one.org", "two.org")
    ]


def test_scores_solve_pagerank_equations_when_high_degree_hosts_are_split(spark):
    rng = random.Random(0)
    links = {(rng.randrange(30), rng.randrange(30)) for _ in range(60)}
    links |= {(0, host) for host in range(20)} | {(host, 1) for host in range(10, 30)}
    matrix = np.zeros((30, 30))
    for source, target in links:
        matrix[source, target] = source != target
    links_df = create_df(
        spark,
        "source string, target string",
        [(str(a), str(b)) for a, b in links] * 2 + [(None, "3")],
    )
    seeds_df = create_df(spark, SEED_SCHEMA, [("0", 1.0, 0.0), ("1", None, 1.0)])
    scores = propagate_trust(
        links_df, seeds_df, damping=0.4, tolerance=1e-3, links_per_slice=4
    ).collect()
    for score_col, adjacency, seed in (("trust", matrix, 0), ("distrust", matrix.T, 1)):
        transition_matrix = adjacency / np.maximum(
            adjacency.sum(axis=1, keepdims=True), 1
        )
        transition_matrix[:, 1] *= (
            score_col == "distrust"
        )  # Trust does not propagate to the blocked seed.
        expected = np.linalg.solve(
            np.eye(30) - 0.4 * transition_matrix.T, np.eye(30)[seed]
        )
        actual = {int(row.host): row[score_col] for row in scores}
        assert [actual.get(host, 0) for host in range(30)] == pytest.approx(
            expected, abs=3e-4
        )


def test_iteration_shuffles_weights_but_not_links(spark):
    links_df = create_df(
        spark, "source string, target string", [("a", "b"), ("a", "c"), ("b", "c")]
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), executed_plans(spark) as plans:
        scores_df = propagate_trust(
            links_df,
            create_df(spark, SEED_SCHEMA, [("a", 1.0, 0.0)]),
            damping=0.5,
            links_per_slice=1,
        )
    assert_same_rows(scores_df, [("a", 1.0, 0.0), ("b", 0.25, 0.0), ("c", 0.375, 0.0)])
    first_iteration_plan = next(
        plan for plan in plans if "explode(neighbours" in plan
    ).split("== Initial Plan ==")[-1]
    exchanges = [
        line for line in first_iteration_plan.splitlines() if "Exchange" in line
    ]
    assert len(exchanges) == 3 and sum("slice" in line for line in exchanges) == 1


def test_trust_propagates_forward_and_distrust_backward(spark):
    outlinks_by_host = {
        "good.org": ["vouched.org"],
        "vouched.org": ["my-casino.org"],
        "feeder.org": ["bad.org"],
        "bad.org": ["victim.org"],
        "victim.org": [],
        "my-casino.org": [],
        "fan.org": ["listed.org"],
    }
    rows = [
        (0, f"http://{host}/", "".join(f'<a href="//{target}/">' for target in links))
        for host, links in outlinks_by_host.items()
    ]
    rules = [
        Rule(ALLOW, "good.org", "/"),
        Rule(ALLOW, "bad.org", "/"),
        Rule(BLOCK, "bad.org", "/"),
    ]
    verdicts_df = filter_urls(
        create_df(spark, PAGES, rows),
        rules,
        create_df(spark, SEED_SCHEMA, [("listed.org", 0.0, 1.0)]),
    )
    blocked_hosts = {row.host for row in verdicts_df.collect() if row.verdict == BLOCK}
    assert blocked_hosts == {"bad.org", "feeder.org", "my-casino.org", "fan.org"}


def test_salted_join_distributes_skewed_key_across_partitions(spark, many_tasks):
    pages_df = spark.range(8000).selectExpr(
        "id", "CASE id WHEN 0 THEN NULL WHEN 1 THEN 'rare' ELSE 'hot' END AS host"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = salted_join(
            pages_df,
            create_df(spark, SEED_SCHEMA, [("hot", 1.0, 0.0), ("absent", 2.0, 0.0)]),
            ["host"],
        )
        partition_stats = (
            joined_df.groupBy(spark_partition_id())
            .agg(count("*"), F.sum("trust"))
            .collect()
        )
    assert (
        sum(row[1] for row in partition_stats),
        sum(row[2] or 0 for row in partition_stats),
    ) == (8000, 7998)
    assert max(row[1] for row in partition_stats) < 4000


def test_query_matches_sql(spark, data_dir):
    assert_matches_sql(
        url_verdicts(spark, data_dir).select("page_id", "host", "path", "rule"),
        URL_RULES_SQL,
        data_dir,
    )
