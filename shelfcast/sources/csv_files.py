"""Read and write CSV files with headers so that values round-trip losslessly.

Nulls are written as empty fields and empty strings as ``""``. Quotes are escaped by doubling, backslashes are
literal, whitespace is preserved, and quoted fields may contain line breaks.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    octet_length,
    raise_error,
    replace,
    when,
)
from pyspark.sql.types import DataType, StructType

from shelfcast.functions.sql_text import quoted
from shelfcast.sources import files
from shelfcast.sources.schemas import STRING, require_columns

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def csv_path(folder: str, name: str) -> str:
    """Return the CSV path for a table."""
    return files.join(folder, f"{name}.csv")


def write_csv(df: DataFrame, folder: str, name: str) -> None:
    """Write a table as CSV files, overwriting existing output. Row order is preserved across the files."""
    writer = df.write.mode("overwrite").options(
        **_CSV_OPTIONS, timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    )
    writer.csv(csv_path(folder, name))


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    required_schema: StructType,
    optional_schema: StructType | None = None,
    multiline: bool | None = None,
) -> DataFrame:
    """Read a CSV file, or a directory of CSV files with the same header, resolving columns by name.

    Columns in ``required_schema`` must be present. Columns in either schema are cast to their declared types,
    and all others remain strings. A malformed row or an invalid cast fails the job.

    Multiline CSV files are not splittable, so deliver large multiline exports as many files. Other files are
    split across tasks. If ``multiline`` is ``None``, it is inferred by a parallel scan for unbalanced quotes.
    """
    if multiline is None:
        quote_count = octet_length("value") - octet_length(replace("value", lit('"')))
        multiline = not spark.read.text(path).filter(quote_count % 2 == 1).isEmpty()
    raw_df = spark.read.options(
        **_CSV_OPTIONS,
        multiLine=multiline,
        mode="FAILFAST",
        enforceSchema=False,
        # With the default nullValue (the empty string), Spark would also read "" as null.
        nullValue=uuid.uuid4().hex,
    ).csv(path)
    require_columns(raw_df.columns, required_schema.names, path)
    types = {
        field.name: field.dataType
        for field in [*required_schema, *(optional_schema or [])]
    }
    return raw_df.select(
        *(
            _cast_or_raise(name, types.get(name, STRING), path).alias(name)
            for name in raw_df.columns
        )
    )


def _cast_or_raise(name: str, data_type: DataType, path: str | list[str]) -> Column:
    raw_value = col(quoted(name))
    if data_type == STRING:
        return raw_value
    cast_value = raw_value.try_cast(data_type)
    error_message = concat(
        lit(f"{path}: unreadable {data_type.simpleString()} in column {name}: "),
        raw_value,
    )
    return when(
        cast_value.isNull() & (raw_value != ""), raise_error(error_message)
    ).otherwise(cast_value)
