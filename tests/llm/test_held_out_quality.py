"""Train both quality filters on half of the stored labels and evaluate them on the held-out half."""

from functools import partial

import pytest

from shelfcast.llm.decision_lists import judge_by_rules
from shelfcast.llm.quality import classify_quality
from shelfcast.llm.queries import SITE
from shelfcast.llm.tables import DOCUMENTS, LABELS
from shelfcast.sources.tables import read_table
from tests.support import get_test_data_dir

FILTERS = {
    "classifier": (partial(classify_quality, site=SITE), "kept"),
    "learned rules": (judge_by_rules, "rule IS NULL"),
}


@pytest.mark.parametrize("name", FILTERS)
def test_accepts_good_and_rejects_bad_held_out_documents(spark, record_property, name):
    classify, accept_expr = FILTERS[name]
    documents, labels = (
        read_table(spark, get_test_data_dir("sf0.1"), table)
        for table in (DOCUMENTS, LABELS)
    )
    predictions = classify(documents, labels.filter("doc_id % 2 = 0")).join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    outcomes = predictions.selectExpr("quality", accept_expr).collect()
    good, bad = (
        [is_accepted for quality, is_accepted in outcomes if quality == label]
        for label in (1, 0)
    )
    record_property(
        "kept", f"{sum(good)} of {len(good)} good, {sum(bad)} of {len(bad)} bad"
    )
    assert sum(good) > 0.99 * len(good) and sum(bad) < 0.05 * len(bad)
