"""Tests for the corpus pipeline on synthetic documents with injected low-quality text, duplicates and PII."""

import random

import numpy as np
import pytest

import corpus_pipeline
from shelfcast.llm.packing import ID_TYPE
from shelfcast.llm.tables import DOCUMENTS, LABELS
from tests.llm.corpus import (
    generate_labelled_corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_bpe import REFERENCE_TOKENIZER
from tests.support import assert_same_rows, append_data_file, create_df

LONG_TEXT = generate_text(random.Random(5), 60_000)
EDGE_CASE_ROWS = [
    (None, "without an id", None, None, None),
    (1, None, "en", "a", 0),
    (2, "", None, "a", 0),
    (3, "said twice", "en", None, 10),
    (3, "said twice", "en", None, 10),
    (3, "another text under that id", "en", "a", None),
    (4, LONG_TEXT, "en", "a", len(LONG_TEXT)),
]
RETAINED_ROWS_BY_OPERATOR = {
    "quality_classifier": range(7),
    "exact_dedup": (0, 2, 3, 5, 6),
    "simhash_near_dedup": (0, 1, 3, 5, 6),
    "pii_pseudonyms": range(7),
}


def test_pipeline_applies_all_stages(spark, source):
    rows, label_rows = generate_labelled_corpus(100)
    pii_text = (
        generate_text(random.Random(6), 80)
        + " Write to ana.lima@mail.example.com today."
    )
    injected_rows = [
        (200, rows[1][1]),
        (201, LONG_TEXT),
        (202, LONG_TEXT + " Added."),
        (203, pii_text),
    ]
    append_data_file(source, DOCUMENTS, rows + injected_rows)
    append_data_file(source, LABELS, label_rows)

    chunks = sorted(corpus_pipeline.run(spark, source).collect())
    clean_doc_ids = {doc_id for doc_id in range(100) if doc_id % 5}
    assert {chunk.doc_id for chunk in chunks} == clean_doc_ids - {1} | {200, 201, 203}
    token_ids = np.frombuffer(
        b"".join(chunk.ids for chunk in chunks if chunk.doc_id == 203), ID_TYPE
    )
    decoded = REFERENCE_TOKENIZER.decode(token_ids[:-1].tolist())
    assert (
        "ana.lima" not in decoded
        and len(decoded) == len(pii_text)
        and decoded.endswith(".com today.")
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_conflicting_columns_and_empty_input(
    spark, source, name, stage
):
    append_data_file(source, LABELS, [])
    docs_df = with_conflicting_columns(
        create_df(spark, DOCUMENTS, EDGE_CASE_ROWS),
        "row_key",
        "place",
        "pseudonyms",
        "quality",
    )
    result_df = stage(spark, docs_df, source)
    if name in RETAINED_ROWS_BY_OPERATOR:
        assert result_df.dtypes == docs_df.dtypes[:5]
        assert_same_rows(
            result_df,
            [EDGE_CASE_ROWS[index] for index in RETAINED_ROWS_BY_OPERATOR[name]],
        )
    else:
        assert_same_rows(
            result_df.filter("start = 0").select("doc_id"),
            [row[:1] for row in EDGE_CASE_ROWS],
        )
    assert stage(spark, docs_df.limit(0), source).count() == 0
