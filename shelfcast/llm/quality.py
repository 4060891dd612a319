"""Document quality classifier with site priors estimated by hierarchical empirical Bayes.

A logistic regression on text statistics provides each document's evidence, which is combined with a prior: the
fraction of good documents under the same path, shrunk towards the host's fraction, which is in turn shrunk towards
the corpus's. Each level's shrinkage is estimated from the corpus: the greater the true variance between its sites,
the more weight a site's own documents get. The prior is leave-one-out, so a document is excluded from its own
site's fraction.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    exp,
    greatest,
    lit,
    log,
    log1p,
    nullif,
    regexp_extract,
    try_divide,
    when,
    zeroifnull,
)

from shelfcast.llm.joins import lookup_join
from shelfcast.llm.tables import text_hash, with_labels
from shelfcast.llm.text_statistics import SIGNALS, add_statistics
from shelfcast.llm.url_filter import extract_host, extract_path
from shelfcast.sources.workspace import materialize

# Bounds on a level's prior strength, expressed as a pseudo-count of documents.
WEAKEST_PRIOR, STRONGEST_PRIOR = 1.0, 10_000.0

_REGULARIZATION = 1e-3
_ROWS_PER_TASK = 50_000


@dataclass(frozen=True)
class TextClassifier:
    """Logistic model of good quality over text signals, with the base log-odds of its training set."""

    weights: dict[str, float]
    intercept: float
    base_log_odds: float

    @classmethod
    def fit(cls, labelled_df: DataFrame) -> "TextClassifier":
        """Fit on the signals and ``quality`` of all rows. Returns a constant model if either class is missing."""
        features = array_to_vector(array(*map(log1p, SIGNALS))).alias("features")
        train_df = materialize(labelled_df.select("doc_id", "quality", features))
        n_good, n_bad = train_df.selectExpr(
            "count_if(quality = 1)", "count_if(quality = 0)"
        ).first()
        if not n_good or not n_bad:
            log_odds = -math.log(n_bad + 2) if n_bad else math.log(n_good + 2)
            return cls({}, log_odds, log_odds)
        # Every signal measures a kind of noise, so constrain the coefficients to be non-positive.
        upper_bounds = Matrices.dense(1, len(SIGNALS), [0.0] * len(SIGNALS))
        regression = LogisticRegression(
            labelCol="quality",
            regParam=_REGULARIZATION,
            tol=1e-5,
            upperBoundsOnCoefficients=upper_bounds,
        )
        model = regression.fit(
            train_df.repartition(math.ceil((n_good + n_bad) / _ROWS_PER_TASK))
        )
        return cls(
            dict(zip(SIGNALS, model.coefficients.toArray().tolist())),
            model.intercept,
            math.log(n_good / n_bad),
        )

    def log_odds(self) -> Column:
        """Return the predicted log-odds as an expression over the text statistics columns."""
        prediction = sum(
            (weight * log1p(name) for name, weight in self.weights.items()),
            lit(self.intercept),
        )
        # A text without words has no noise, so it would otherwise get the top score and inflate its site's prior.
        return when(col("n_words") > 0, prediction).otherwise(self.base_log_odds)


def classify_quality(
    documents: DataFrame,
    labels: DataFrame,
    site: Sequence[Column | str],
    threshold: float = 0.5,
) -> DataFrame:
    """Fit the classifier on ``labels`` (doc_id, quality) and score every document using its ``site`` prior.

    ``site`` lists the hierarchy levels from coarse to fine, such as a URL's host and first path segment. Each
    output row has ``doc_id``, ``text_hash`` and three probabilities of good quality: ``text_score`` from the text
    alone, ``site_prior`` from the site's other documents and ``score`` from both. ``kept`` is true when ``score``
    is at least ``threshold``. The texts are read once and never shuffled.

    A null or empty text is scored by its site prior alone. A null level and those below it inherit the parent
    level's prior. Rows with a null or duplicate id are scored normally and count once each. Without labels, all
    rows are kept. Other columns are ignored, and empty input gives empty output.
    """
    stats_df, levels = _compute_site_statistics(documents, site)
    return _score_documents(
        stats_df, levels, TextClassifier.fit(with_labels(stats_df, labels)), threshold
    )


def fit_classifier(documents: DataFrame, labels: DataFrame) -> TextClassifier:
    """Fit the classifier on the labelled documents, for use in scoring other corpora."""
    return TextClassifier.fit(
        add_statistics(with_labels(documents.select("doc_id", "text"), labels))
    )


def apply_classifier(
    documents: DataFrame,
    classifier: TextClassifier,
    site: Sequence[Column | str],
    threshold: float = 0.5,
) -> DataFrame:
    """Score as ``classify_quality`` does, using a pre-fitted classifier. Site priors come from ``documents``."""
    return _score_documents(
        *_compute_site_statistics(documents, site), classifier, threshold
    )


def extract_site_levels(url: Column) -> list[Column]:
    """Extract a URL's host and first directory as ``site`` levels. Each is null if missing from the URL."""
    return [
        nullif(level, lit(""))
        for level in (
            extract_host(url),
            regexp_extract(extract_path(url), "^/([^/]+)/", 1),
        )
    ]


def _compute_site_statistics(
    documents: DataFrame, site: Sequence[Column | str]
) -> tuple[DataFrame, list[str]]:
    levels = [f"level_{depth}" for depth in range(len(site))]
    renamed_df = documents.select("doc_id", text_hash(), "text", *site).toDF(
        "doc_id", "text_hash", "text", *levels
    )
    return (
        materialize(
            add_statistics(renamed_df).select(
                "doc_id", "text_hash", *levels, "n_words", *SIGNALS
            )
        ),
        levels,
    )


def _score_documents(
    stats_df: DataFrame,
    levels: Sequence[str],
    classifier: TextClassifier,
    threshold: float,
) -> DataFrame:
    scored_df = stats_df.select(
        "doc_id", "text_hash", *levels, classifier.log_odds().alias("log_odds")
    )
    scored_df = add_site_prior(
        scored_df.withColumn("text_score", _sigmoid(col("log_odds"))), levels
    )
    evidence = col("log_odds") - classifier.base_log_odds
    score = _sigmoid(evidence + _logit(col("site_prior")))
    return scored_df.select(
        "doc_id",
        "text_hash",
        "text_score",
        "site_prior",
        score.alias("score"),
        (score >= threshold).alias("kept"),
    )


def add_site_prior(scored_df: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Add ``site_prior``, the leave-one-out beta-binomial posterior mean of ``text_score`` within the site."""
    score = col("text_score")
    agg_exprs = [
        count("*").alias("size"),
        F.sum(score).alias("good"),
        F.sum(score * score).alias("squares"),
    ]
    leaf_df = materialize(scored_df.groupBy(*levels).agg(*agg_exprs))
    corpus_mean = leaf_df.agg(
        (zeroifnull(F.sum("good")) + 0.5) / (zeroifnull(F.sum("size")) + 1)
    ).first()[0]

    joined_df = scored_df
    prior = lit(corpus_mean)
    parent_means = None
    for depth in range(1, len(levels) + 1):
        keys = levels[:depth]
        sites = (
            leaf_df.dropna(subset=keys)
            .groupBy(*keys)
            .agg(*(F.sum(c).alias(c) for c in ("size", "good", "squares")))
        )
        if parent_means is None:
            sites = materialize(sites.withColumn("parent_mean", lit(corpus_mean)))
        else:
            sites = materialize(lookup_join(sites, parent_means, keys[:-1]))
        strength = estimate_prior_strength(sites)
        posterior = (col("good") + strength * col("parent_mean")) / (
            col("size") + strength
        )
        parent_means = sites.select(*keys, posterior.alias("parent_mean"))

        size_col = f"size_{depth}"
        good_col = f"good_{depth}"
        joined_df = lookup_join(
            joined_df,
            sites.select(
                *keys, col("size").alias(size_col), col("good").alias(good_col)
            ),
            keys,
        )
        prior = (zeroifnull(col(good_col) - score) + strength * prior) / (
            zeroifnull(col(size_col) - 1) + strength
        )
    return joined_df.select(*scored_df.columns, prior.alias("site_prior"))


def estimate_prior_strength(sites: DataFrame) -> float:
    """Estimate the pseudo-count given to the parent means from the within-site correlation of documents.

    Uses the method of moments, weighting pairs by the inverse of their site's size so that no site dominates.
    """
    size = col("size")
    score_sum = col("good")
    mean = col("parent_mean")
    squared_deviations = col("squares") - 2 * mean * score_sum + size * mean * mean
    covariance = F.sum(((score_sum - size * mean) ** 2 - squared_deviations) / size)
    correlation = sites.agg(
        try_divide(covariance, F.sum((size - 1) * mean * (1 - mean)))
    ).first()[0]
    if not correlation or correlation < 0:
        return STRONGEST_PRIOR
    return min(max(1 / correlation - 1, WEAKEST_PRIOR), STRONGEST_PRIOR)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _logit(probability: Column) -> Column:
    epsilon = lit(1e-12)
    return log(greatest(probability, epsilon)) - log(greatest(1 - probability, epsilon))
