"""Quality rules learned as a decision list, by sequential covering (Cohen, "Fast Effective Rule Induction", 1995).

A rule is a conjunction of thresholds on text statistics and rejects the documents it matches. Each rule is grown
on two thirds of the remaining labelled documents and pruned on the other third; the documents it covers are then
removed. The list is applied as a single ``CASE`` expression, so each rejection reports the rule that caused it.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, lit, pmod, xxhash64

from shelfcast.functions import sql_text
from shelfcast.llm.tables import text_hash, with_labels
from shelfcast.llm.text_statistics import SIGNALS, add_statistics
from shelfcast.sources.workspace import materialize, materialize_with_count

MAX_LABELLED_ROWS = 200_000

# Baseline limits on word count and repeated-word percentage, enforced regardless of the learned rules.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Training stops at the first rule whose support (bad documents rejected) or precision falls below these limits.
MIN_RULE_SUPPORT = 2
MIN_RULE_PRECISION = 0.8

Signals = dict[str, np.ndarray]


class Condition(NamedTuple):
    """A threshold predicate on a single signal, using either ``>`` or ``<=``."""

    signal: str
    is_above: bool
    threshold: float

    def holds(self, signals: Signals) -> np.ndarray:
        """Return a boolean mask of the documents that satisfy the condition."""
        return (signals[self.signal] > self.threshold) == self.is_above

    def __str__(self) -> str:
        return f"{self.signal} {'>' if self.is_above else '<='} {self.threshold!r}"


@dataclass(frozen=True)
class DecisionList:
    """An ordered list of rejection rules. Documents that match no rule are kept."""

    rules: tuple[tuple[Condition, ...], ...]

    def sql(self) -> str:
        """Build a Spark SQL expression that returns the text of the first matching rule, or null."""
        predicates = (" AND ".join(map(str, rule)) for rule in self.rules)
        branches = " ".join(
            f"WHEN {predicate} THEN {sql_text.literal(predicate)}"
            for predicate in predicates
        )
        return f"CASE {branches} END" if branches else "CAST(NULL AS STRING)"


def judge_by_rules(
    documents: DataFrame, labels: DataFrame, most_labelled_rows: int = MAX_LABELLED_ROWS
) -> DataFrame:
    """Learn rules from ``labels`` (doc_id, quality) and apply them to every document.

    Each output row has ``doc_id``, ``text_hash``, the text statistics, ``base_failed`` (violates a baseline
    limit), ``rule`` (the first matching learned rule) and ``kept`` (passes both checks). Texts are read once
    and never shuffled.

    Null or empty texts have no words and are rejected. Rows with null or duplicate ids are evaluated normally.
    No rules are learned without bad examples. Other columns are ignored, and empty input yields empty output.
    """
    stats_df = materialize(
        add_statistics(documents.select("doc_id", text_hash(), "text")).drop("text")
    )
    return _evaluate_rules(
        stats_df, learn_decision_list(with_labels(stats_df, labels), most_labelled_rows)
    )


def fit_rules(
    documents: DataFrame, labels: DataFrame, most_labelled_rows: int = MAX_LABELLED_ROWS
) -> DecisionList:
    """Learn rules from the labelled documents, for review or for reuse on other corpora."""
    labelled_df = with_labels(documents.select("doc_id", "text"), labels)
    return learn_decision_list(add_statistics(labelled_df), most_labelled_rows)


def apply_rules(documents: DataFrame, rules: DecisionList) -> DataFrame:
    """Apply ``rules``, adding or overwriting the statistics and result columns described in ``judge_by_rules``.

    Rows are evaluated independently and retain their text, so this needs no shuffle and supports streaming.
    """
    return _evaluate_rules(add_statistics(documents), rules)


def _evaluate_rules(stats_df: DataFrame, rules: DecisionList) -> DataFrame:
    word_count = col("n_words")
    base_failed = (word_count < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * word_count
    )
    evaluated_df = stats_df.withColumns(
        {"base_failed": base_failed, "rule": expr(rules.sql())}
    )
    return evaluated_df.withColumn("kept", ~col("base_failed") & isnull("rule"))


def learn_decision_list(
    labelled_df: DataFrame,
    max_rows: int = MAX_LABELLED_ROWS,
    signals: Sequence[str] = tuple(SIGNALS),
) -> DecisionList:
    """Learn rules from ``doc_id``, ``quality`` and the signal columns, sampling up to ``max_rows`` rows by hash."""
    df, row_count = materialize_with_count(
        labelled_df.select(xxhash64("doc_id").alias("draw"), "quality", *signals)
    )
    # Pre-filter to about max_rows in total, so each task does not send that many rows to the global limit.
    sampled_df = df.filter(pmod("draw", lit(max(row_count, 1))) < max_rows)
    sample = sampled_df.orderBy(*df.columns).limit(max_rows).toArrow()
    return run_sequential_covering(
        {name: sample[name].to_numpy() for name in signals},
        sample["quality"].to_numpy() == 0,
    )


def run_sequential_covering(signals: Signals, is_bad: np.ndarray) -> DecisionList:
    """Add rules until all bad documents are covered or no acceptable rule remains. Expects randomly ordered input."""
    rules = []
    while is_bad.any():
        is_holdout = np.where(is_bad, np.cumsum(is_bad), np.cumsum(~is_bad)) % 3 == 0
        rule = _grow_rule(_filter_signals(signals, ~is_holdout), is_bad[~is_holdout])
        rule = _prune_rule(
            rule, _filter_signals(signals, is_holdout), is_bad[is_holdout]
        )
        if not rule:
            break
        covered = np.all([condition.holds(signals) for condition in rule], axis=0)
        if (
            is_bad[covered].sum() < MIN_RULE_SUPPORT
            or is_bad[covered].mean() < MIN_RULE_PRECISION
        ):
            break
        rules.append(rule)
        signals, is_bad = _filter_signals(signals, ~covered), is_bad[~covered]
    return DecisionList(tuple(rules))


def _grow_rule(signals: Signals, is_bad: np.ndarray) -> tuple[Condition, ...]:
    """Greedily add the condition with the highest information gain until no good document is covered.

    The first condition always uses ``>``, so a text is never rejected just for lacking capitals or commas.
    """
    conditions = []
    while not is_bad.all():
        non_constant = (item for item in signals.items() if np.ptp(item[1]))
        candidates = [
            _find_best_threshold(*item, is_bad, must_be_above=not conditions)
            for item in non_constant
        ]
        gain, _, condition = max(candidates, default=(0, 0, None))
        if gain <= 0:
            break
        conditions.append(condition)
        covered = condition.holds(signals)
        signals, is_bad = _filter_signals(signals, covered), is_bad[covered]
    return tuple(conditions)


def _find_best_threshold(
    name: str, values: np.ndarray, is_bad: np.ndarray, must_be_above: bool
) -> tuple[float, float, Condition]:
    """Return (gain, normalized gap width, condition) for a signal's best split. The gap width breaks ties."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    bad_below = np.cumsum(np.bincount(inverse, is_bad))[:-1]
    total_below = np.cumsum(np.bincount(inverse))[:-1]
    bad_counts = np.array([bad_below, is_bad.sum() - bad_below])
    covered_counts = np.array([total_below, len(values) - total_below])
    gains = bad_counts * np.log2(
        np.maximum(bad_counts, 1) / covered_counts / is_bad.mean()
    )
    if must_be_above:
        gains[0] = -np.inf
    is_above, split_idx = np.unravel_index(gains.argmax(), gains.shape)
    low, high = unique_values[split_idx : split_idx + 2].tolist()
    # Pick the number with the fewest digits in the middle half of the gap: readable, with a margin on both sides.
    midpoints = (float(f"{(low + high) / 2:.{digits}g}") for digits in range(1, 18))
    threshold = next(
        (x for x in midpoints if abs((x - low) / (high - low) - 0.5) <= 0.25), low
    )
    return (
        gains[is_above, split_idx],
        (high - low) / values.std(),
        Condition(name, bool(is_above), threshold),
    )


def _prune_rule(
    rule: tuple[Condition, ...], signals: Signals, is_bad: np.ndarray
) -> tuple[Condition, ...]:
    """Return the shortest rule prefix with the best holdout precision, or an empty rule if that is below 0.5."""
    if not rule:
        return rule
    covered = np.logical_and.accumulate(
        [condition.holds(signals) for condition in rule]
    )
    precision = ((covered & is_bad).sum(axis=1) + 1) / (covered.sum(axis=1) + 2)
    pruned = rule[: precision.argmax() + 1] if precision.max() >= 0.5 else ()
    # A later condition with the same signal and direction is stricter, which makes the earlier one redundant.
    return tuple(
        {
            (condition.signal, condition.is_above): condition for condition in pruned
        }.values()
    )


def _filter_signals(signals: Signals, mask: np.ndarray) -> Signals:
    return {name: values[mask] for name, values in signals.items()}
