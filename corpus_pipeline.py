"""Turn raw documents into packed training sequences: filter, deduplicate, pseudonymize, pack.

Every stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last return
only the columns of the documents table. Null text is treated as empty but stays null, rows are not dropped for
having a null or duplicate id, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from shelfcast.llm.exact_dedup import find_exact_duplicates
from shelfcast.llm.packing import pack_documents
from shelfcast.llm.pseudonyms import pseudonymize
from shelfcast.llm.quality import classify_quality
from shelfcast.llm.queries import (
    SITE,
    get_pseudonym_secret,
    load_default_vocabulary,
    with_checksums,
)
from shelfcast.llm.simhash import find_near_duplicates
from shelfcast.llm.tables import DOCUMENTS, LABELS, filter_documents
from shelfcast.sources.tables import read_table, write_table
from shelfcast.sources.workspace import new_run_dir

COLUMNS = DOCUMENTS.schema.names


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on the labels in ``sf_dir``. Duplicates are kept or dropped together."""
    classified = classify_quality(docs, read_table(spark, sf_dir, LABELS), SITE)
    return filter_documents(docs.select(COLUMNS), classified.filter("kept"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id."""
    return filter_documents(
        docs.select(COLUMNS), find_exact_duplicates(docs).filter("kept"), once=True
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates by SimHash (4-word shingles, Hamming distance <= 4), keeping each group's smallest id."""
    groups = find_near_duplicates(docs, shingle_words=4, max_distance=4)
    return filter_documents(docs.select(COLUMNS), groups.filter("kept"), once=True)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms and recompute ``n_chars`` where the text changed. No rows are dropped."""
    pseudonymized = pseudonymize(docs.select(COLUMNS), get_pseudonym_secret(spark))
    n_chars = when(size("pseudonyms") > 0, length("text")).otherwise(col("n_chars"))
    return pseudonymized.withColumn("n_chars", n_chars).select(COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences. Returns one row per piece, with its ids and their checksum."""
    return with_checksums(pack_documents(docs, load_default_vocabulary()))


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("pii_pseudonyms", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each result is written to the shared directory and read back."""
    run_dir = new_run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, DOCUMENTS)
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), run_dir, name)
    return docs
