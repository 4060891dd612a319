"""Small synthetic corpora for testing the corpus operators."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfcast.llm.tables import DOCUMENTS, LABELS
from tests.support import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "One",
    "ÀÉ İ K two\u00a0words\x1cjoined\x85here",
    "a\x00b 😀 c\r\nc\r\nc\n\n \n \nend ",
    "same same same same same same",
]


def tokenize_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate sentences of synthetic words with a heavily skewed frequency distribution."""

    def generate_word() -> str:
        word_id = int(3000 ** rng.random())
        return "".join(
            ("ta", "ro", "mi", "ne", "su", "lé", "ka", "do", "vi", "pu")[int(digit)]
            for digit in str(word_id)
        )

    sentences = (
        " ".join(generate_word() for _ in range(min(9, n_words - start)))
        for start in range(0, n_words, 9)
    )
    return "".join(
        sentence.capitalize() + rng.choice([". ", ". ", ".\n"])
        for sentence in sentences
    ).strip()


def generate_corrupted_text(rng: random.Random, kind: int, n_words: int = 120) -> str:
    """Generate low-quality text by appending symbols, uppercasing or repeating words."""
    corrupt = [
        lambda word: word + "$#",
        lambda word: word.upper() + "!",
        lambda word: f"{word} {word}",
    ][kind % 3]
    return " ".join(map(corrupt, generate_text(rng, n_words).split()))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_df(spark, DOCUMENTS, enumerate(texts))


def generate_labelled_corpus(size: int = 300) -> tuple[list[tuple], list[tuple]]:
    """Generate document rows, with every fifth one corrupted, and label rows for the even IDs."""
    rng = random.Random(1)
    texts = [
        (
            generate_text(rng, rng.randint(60, 200))
            if doc_id % 5
            else generate_corrupted_text(rng, doc_id)
        )
        for doc_id in range(size)
    ]
    rows = [
        (doc_id, text, "en", f"site{doc_id % 7}", len(text))
        for doc_id, text in enumerate(texts)
    ]
    return rows, [(doc_id, int(doc_id % 5 > 0)) for doc_id in range(0, size, 2)]


def labels(spark: SparkSession, rows: Iterable[tuple] = ()) -> DataFrame:
    """Create a labels DataFrame from (doc_id, quality) rows."""
    return create_df(spark, LABELS, rows)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names collide with an operator's intermediate or output columns."""
    return df.withColumns(
        dict.fromkeys(("salt", "fields", "kept", "text_hash", *names), lit("mine"))
    )
