"""Corpus table schemas and helpers for joining filter results back to documents."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from shelfcast.functions.sql_text import quoted
from shelfcast.sources.schemas import BIGINT, INT, STRING, Table, build_schema

DOCUMENTS = Table(
    "documents",
    build_schema(
        doc_id=BIGINT, text=STRING, lang=STRING, source=STRING, n_chars=BIGINT
    ),
)
LABELS = Table("labels", build_schema(doc_id=BIGINT, quality=INT))
PAGES = Table("pages", build_schema(page_id=BIGINT, url=STRING, html=STRING))
CONVERSATIONS = Table(
    "conversations", build_schema(conv_id=BIGINT, turn=BIGINT, role=STRING, text=STRING)
)


def null_to_empty(column: str = "text") -> Column:
    """Replace nulls in a string column with the empty string."""
    return coalesce(col(column), lit(""))


def text_hash() -> Column:
    """Hash the ``text`` column. Filter results include the hash to distinguish rows that share a ``doc_id``."""
    return xxhash64(null_to_empty()).alias("text_hash")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def add_fields(df: DataFrame, fields: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing any with the same name. The struct is evaluated once."""
    struct_col = unique_column_name(df, "fields")
    with_struct = df.withColumn(struct_col, fields)
    field_names = with_struct.schema[struct_col].dataType.names
    return with_struct.withColumns(
        {field: col(struct_col)[field] for field in field_names}
    ).drop(struct_col)


def with_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join valid ``quality`` labels on ``doc_id``. Conflicting labels for an id resolve to 0."""
    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    return df.join(valid_labels, "doc_id")


def filter_documents(
    documents: DataFrame, selected: DataFrame, once: bool = False
) -> DataFrame:
    """Return the documents whose ``doc_id`` and ``text_hash`` appear in ``selected``, using a null-safe semi join.

    If ``once`` is set, deduplicate rows with the same id and text, using the other columns as a tiebreaker.
    """
    key_col = unique_column_name(documents, "row_key")
    row_num_col = unique_column_name(documents, "place")
    selected_keys = selected.select(struct("doc_id", "text_hash").alias(key_col))
    filtered = documents.withColumn(key_col, struct("doc_id", text_hash())).join(
        selected_keys, key_col, "left_semi"
    )
    if once:
        tiebreaker = to_json(
            struct(*(quoted(name) for name in documents.columns if name != "text"))
        )
        filtered = filtered.withColumn(
            row_num_col,
            row_number().over(Window.partitionBy(key_col).orderBy(tiebreaker)),
        )
        filtered = filtered.filter(col(row_num_col) == 1)
    return filtered.drop(key_col, row_num_col)
