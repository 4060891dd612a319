"""URL filtering with explicit allow/block rules, falling back to host trust scores from the link graph.

Implemented entirely with native Spark expressions, joins and aggregations.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    arrays_overlap,
    avg,
    coalesce,
    col,
    explode,
    lit,
    regexp_extract,
    regexp_extract_all,
    split,
    struct,
    transform,
    translate,
    when,
)

from shelfcast.functions.values import flag
from shelfcast.llm.joins import lookup_join
from shelfcast.llm.link_graph import DISTRUST, TOLERANCE, TRUST, propagate_trust
from shelfcast.llm.tables import null_to_empty
from shelfcast.sources.workspace import materialize

ALLOW, BLOCK = "allow", "block"

# Hostname keywords that mark a host as a distrust seed: adult content, gambling, pill shops and spam.
BLOCKED_WORDS = (
    "adult",
    "porn",
    "xxx",
    "bets",
    "betting",
    "casino",
    "poker",
    "pills",
    "viagra",
    "spam",
)

# A host is blocked if its distrust exceeds its trust by more than this. An isolated seed scores 1.
THRESHOLD = 0.5

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"

# Captures the host of each link not marked nofollow. Comments and scripts are matched only to skip them.
_LINK_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)"
    r"""|a(?=\s)(?![^<>]*\bnofollow\b)[^<>]*?\shref\s*+=\s*+["']?(?:https?:)?//([^/?#"'\s<>]+))"""
)


class Rule(NamedTuple):
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if no ``://``."""
    return _ascii_lower(regexp_extract(url, _URL_PATTERN, 1))


def extract_path(url: Column) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return regexp_extract(url, _URL_PATTERN, 2)


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract the ``source`` and ``target`` hosts of absolute links in ``html``, deduplicated per page."""
    targets = array_distinct(
        transform(
            array_remove(regexp_extract_all("html", lit(_LINK_PATTERN), 1), ""),
            _ascii_lower,
        )
    )
    links = pages.select(
        extract_host(col("url")).alias("source"), explode(targets).alias("target")
    )
    return links.filter(col("source") != "")


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    seeds: DataFrame | None = None,
    blocked_words: Sequence[str] = BLOCKED_WORDS,
    threshold: float = THRESHOLD,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Classify (page_id, url, html) rows by the longest matching rule, falling back to the host's scores.

    A host's seed trust and distrust are the fractions of its pages that the rules allow and block, respectively.
    A host whose name includes one of ``blocked_words`` is seeded as fully distrusted. ``seeds`` (host, trust,
    distrust) supplies additional seed lists of any size. Returns one row per input row with ``page_id``, ``host``,
    ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust``.

    A null URL, or one without ``://``, has an empty host and path. Such pages are allowed, as are pages on hosts
    unreachable from any seed. Block rules take precedence among rules of equal length. Null HTML has no links.
    Rows with null or duplicate ids are classified as usual. Other columns are ignored, and empty input produces
    empty output.
    """
    url = null_to_empty("url")
    parsed_urls = pages.select(
        "page_id", extract_host(url).alias("host"), extract_path(url).alias("path")
    )
    rule_results = materialize(
        parsed_urls.withColumn("fitting", _match_longest_rule(rules)).select(
            *parsed_urls.columns, "fitting.*"
        )
    )

    has_blocked_word = arrays_overlap(
        split("host", "[^a-z]+"), lit(list(blocked_words)).cast("array<string>")
    )
    derived_seeds = (
        rule_results.filter(col("host") != "")
        .groupBy("host")
        .agg(
            avg(flag((col("verdict") == ALLOW) & ~has_blocked_word)).alias(TRUST),
            avg(flag((col("verdict") == BLOCK) | has_blocked_word)).alias(DISTRUST),
        )
    )
    all_seeds = (
        derived_seeds
        if seeds is None
        else derived_seeds.unionByName(seeds.select(*derived_seeds.columns))
    )
    scores = propagate_trust(extract_host_links(pages), all_seeds, tolerance=tolerance)

    fallback_verdict = when(col(DISTRUST) - col(TRUST) > threshold, BLOCK).otherwise(
        ALLOW
    )
    return (
        lookup_join(rule_results, scores, ["host"])
        .fillna(0.0, [TRUST, DISTRUST])
        .select(
            "page_id",
            "host",
            "path",
            "rule",
            coalesce("verdict", fallback_verdict).alias("verdict"),
            TRUST,
            DISTRUST,
        )
    )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    def match_rule(rule: Rule) -> Column:
        in_domain = (col("host") == rule.host) | col("host").endswith("." + rule.host)
        result = struct(
            lit(rule.host + rule.path).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        return when(in_domain & col("path").startswith(rule.path), result)

    sorted_rules = sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
    )
    return coalesce(
        *map(match_rule, sorted_rules),
        lit(None).cast("struct<rule: string, verdict: string>")
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
