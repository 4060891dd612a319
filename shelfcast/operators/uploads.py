"""Validate and parse uploaded CSV feature files. Each input row holds an entire file in ``file_text``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    count,
    expr,
    forall,
    get,
    lit,
    posexplode,
    size,
    transform,
    when,
)

from shelfcast.columns import NUMERIC_FEATURES, SERIES_KEYS, WEEK
from shelfcast.functions import sql_text
from shelfcast.functions.csv_text import (
    field_text,
    is_number,
    split_fields,
    split_lines,
)
from shelfcast.functions.values import all_not_null

ACCEPTED = "accepted"

# Files are parsed in chunks of this many lines, so that a large file is distributed across many tasks.
LINES_PER_CHUNK = 200


def classify_uploads(
    uploads: DataFrame,
    numbers: Sequence[str] = NUMERIC_FEATURES,
    texts: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Return one row per upload with its validation ``verdict`` and, if accepted, its ``data_rows`` count.

    The verdict is the first that applies: ``no_file``; ``not_csv`` based on the file extension; ``bad_header``
    unless the header contains the week and each feature exactly once; ``bad_row`` if any line has the wrong
    number of fields or text in a numeric feature; otherwise ``accepted``.
    """
    required = [*numbers, *texts, WEEK]
    chunks = _split_into_chunks(uploads).withColumn(
        "slots", _header_positions(required)
    )
    is_required = f"name -> name IN ({', '.join(map(sql_text.literal, required))})"
    is_valid_header = expr(
        f"array_min(slots) > 0 AND size(filter(header, {is_required})) = {len(required)}"
    )

    def is_valid_row(fields: Column) -> Column:
        values = transform(
            F.slice("slots", 1, len(numbers)),
            lambda position: get(fields, position - 1),
        )
        all_numeric_or_empty = forall(
            values, lambda value: (value == "") | is_number(value)
        )
        return (size(fields) == size("header")) & all_numeric_or_empty

    rejection_reason = (
        when(~col("has_file"), "no_file")
        .when(~_is_csv(), "not_csv")
        .when(~coalesce(is_valid_header, lit(False)), "bad_header")
        .when(~forall(transform("lines", split_fields), is_valid_row), "bad_row")
    )
    return (
        chunks.select(
            "upload_id",
            "file_name",
            rejection_reason.alias("refusal"),
            size("lines").alias("line_count"),
        )
        .groupBy("upload_id", "file_name")
        .agg(
            coalesce(F.max("refusal"), lit(ACCEPTED)).alias("verdict"),
            when(count("refusal") == 0, F.sum("line_count")).alias("data_rows"),
        )
    )


def parse_uploads(
    accepted_uploads: DataFrame,
    numbers: Sequence[str] = NUMERIC_FEATURES,
    texts: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Parse accepted uploads into one typed feature row per data line, with a 1-based ``row_no``.

    Columns are resolved by header name, so their order does not matter and extra columns are ignored.
    """
    lines = (
        _split_into_chunks(accepted_uploads)
        .withColumns(
            {
                "number_slots": _header_positions(numbers),
                "text_slots": _header_positions(texts),
            }
        )
        .select(
            "*",
            posexplode(transform("lines", split_fields)).alias(
                "line_in_piece", "fields"
            ),
        )
        .withColumn(
            "numbers",
            expr(
                "transform(number_slots, slot -> double(nullif(fields[slot - 1], '')))"
            ),
        )
    )
    typed_rows = lines.selectExpr(
        "upload_id",
        "file_name",
        f"piece * {LINES_PER_CHUNK} + line_in_piece + 1 AS row_no",
        *(
            f"fields[text_slots[{index}] - 1] AS {sql_text.quoted(name)}"
            for index, name in enumerate(texts)
        ),
        *(
            f"get(numbers, {index}) AS {sql_text.quoted(name)}"
            for index, name in enumerate(numbers)
        ),
    )
    return typed_rows.withColumns(
        {name: field_text(col(sql_text.quoted(name))) for name in texts}
    )


def infer_column_types(uploads: DataFrame) -> DataFrame:
    """Infer each column's ``kind`` from its counts of empty, numeric and text values across all CSV uploads.

    Lines with a different number of fields than their header are ignored.
    """
    valid_rows = F.filter(
        transform("lines", split_fields), lambda fields: size(fields) == size("header")
    )
    # Emit each column's values per chunk. The first chunk also emits one entry per distinct name to count the file.
    entries_sql = """concat(
        transform(header, (name, at) -> (name AS column_name, 0 AS files, transform(rows, r -> r[at]) AS values)),
        transform(IF(piece = 0, array_distinct(header), array()),
                  name -> (name AS column_name, 1 AS files, CAST(array() AS array<string>) AS values)))"""
    column_values = (
        _split_into_chunks(uploads.filter(_is_csv()))
        .withColumn("rows", valid_rows)
        .selectExpr(f"inline({entries_sql})")
        .filter("column_name != ''")
    )
    total_count = F.sum(size("values"))
    non_empty_count = F.sum(size(array_remove("values", "")))
    numeric_count = F.sum(size(F.filter("values", is_number)))
    return column_values.groupBy("column_name").agg(
        F.sum("files").alias("file_count"),
        (total_count - non_empty_count).alias("empty_values"),
        numeric_count.alias("number_values"),
        (non_empty_count - numeric_count).alias("text_values"),
        when(non_empty_count > numeric_count, "text").otherwise("number").alias("kind"),
    )


def _is_csv() -> Column:
    return col("file_name").endswith(".csv")


def _split_into_chunks(uploads: DataFrame) -> DataFrame:
    """Split each upload into one or more rows with a 0-based ``piece`` index, the ``header`` and data ``lines``."""
    files = uploads.select(
        "upload_id",
        "file_name",
        all_not_null("file_name", "file_text").alias("has_file"),
        split_lines(coalesce("file_text", lit(""))).alias("all_lines"),
    )
    chunks_sql = f"""transform(
        sequence(0, int(greatest(size(all_lines) - 2, 0) DIV {LINES_PER_CHUNK})),
        piece -> struct(
            piece,
            get(all_lines, 0) AS header,
            slice(all_lines, 2 + piece * {LINES_PER_CHUNK}, {LINES_PER_CHUNK}) AS lines))"""
    return (
        files.selectExpr("upload_id", "file_name", "has_file", f"inline({chunks_sql})")
        .repartition("upload_id", "piece")
        .withColumn("header", split_fields(col("header")))
    )


def _header_positions(names: Sequence[str]) -> Column:
    """Return the 1-based position of each name in the header, or 0 if it is missing."""
    names_sql = sql_text.array(map(sql_text.literal, names))
    return expr(f"transform({names_sql}, name -> int(array_position(header, name)))")
