"""Expressions for parsing and validating CSV in string columns.

``from_csv`` requires one schema for all rows and silently repairs malformed quoting. Feeds and uploads define
their own schemas and must be rejected when malformed, so they are split with regular expressions instead. The
quantifiers are possessive, so matching takes linear time and constant stack space regardless of field length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

_COMMA_AND_FIELD_PATTERN = r',((?:[^,"]++|"[^"]*+"?+)*+)'
_VALID_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_QUOTED_FIELD_PATTERN = r'(?s)\A"(.*)"\z'
_DECIMAL_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def split_lines(text: Column | str) -> Column:
    """Split text on LF or CRLF and drop empty lines."""
    return array_remove(split(replace(text, lit("\r\n"), lit("\n")), "\n"), "")


def split_fields(line: Column) -> Column:
    """Split a line on commas outside double quotes and strip each field's enclosing quotes."""
    fields = regexp_extract_all(concat(lit(","), line), lit(_COMMA_AND_FIELD_PATTERN))
    unquoted = transform(
        fields, lambda field: regexp_replace(field, _QUOTED_FIELD_PATTERN, "$1")
    )
    return when(line.contains('"'), unquoted).otherwise(split(line, ","))


def field_text(field: Column) -> Column:
    """Unescape doubled quotes and convert an empty field to null."""
    return nullif(replace(field, lit('""'), lit('"')), lit(""))


def is_well_formed(line: Column, field_count: int) -> Column:
    """Check that the line has ``field_count`` fields, each either fully quoted or containing no quotes."""
    return line.rlike(
        rf"\A{_VALID_FIELD_PATTERN}(?:,{_VALID_FIELD_PATTERN}){{{field_count - 1}}}\z"
    )


def is_number(field: Column) -> Column:
    """Check for a decimal number with optional sign and exponent. ``NaN`` and padded values do not match."""
    return field.rlike(_DECIMAL_PATTERN)


def parse_strict_timestamp(field: Column) -> Column:
    """Parse a valid timestamp in the exact format ``yyyy-MM-dd HH:mm:ss``; return null for anything else."""
    return when(field.rlike(_TIMESTAMP_PATTERN), field.try_cast("timestamp_ntz"))
