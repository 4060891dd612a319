"""Detection of dates in free text, and format-preserving pseudonymization using a keyed permutation.

Months stay within 1-9 or 10-12, and days within 1-9, 10-12 or 13-31. This preserves the width of every number and
ensures that an unambiguously day-first date never maps to one that parses as month-first. A pseudonym leaks the
month and day ranges, but nothing about the year.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    coalesce,
    get,
    length,
    lit,
    lpad,
    printf,
    regexp_extract,
    struct,
    transform,
    try_make_timestamp_ntz,
    when,
    zip_with,
)

from shelfcast.llm.feistel import PermutationKey, let, permute_valid

FIRST_YEAR, YEARS = 1900, 200

# Month names by language.
ENGLISH_MONTHS = "January February March April May June July August September October November December".split()
GERMAN_MONTHS = "Januar Februar März April Mai Juni Juli August September Oktober November Dezember".split()
FRENCH_MONTHS = "janvier février mars avril mai juin juillet août septembre octobre novembre décembre".split()
SPANISH_MONTHS = "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre".split()

_MAX_INVALID_DATES = YEARS * (12 * 31 - 365)


class DateFormat(NamedTuple):
    """A date format: the field order, separators and month names (empty for numeric months)."""

    order: str
    separators: tuple[str, str]
    months: Sequence[str] = ()

    @property
    def pattern(self) -> str:
        """A regular expression with one capture group per date field."""
        digits_pattern = r"\d\d" if self.order == "ymd" else r"\d\d?"
        patterns = {
            "y": r"\d{4}",
            "m": "|".join(self.months) or digits_pattern,
            "d": digits_pattern,
        }
        return "".join(
            f"({patterns[part]}){re.escape(sep)}"
            for part, sep in zip(self.order, (*self.separators, ""))
        )

    @property
    def template(self) -> str:
        """A ``printf`` format that takes year, month and day as strings."""
        return "".join(
            f"%{'ymd'.index(part) + 1}$s{sep}"
            for part, sep in zip(self.order, (*self.separators, ""))
        )


# Listed in order of precedence for ambiguous dates.
DATE_FORMATS = (
    DateFormat("ymd", ("-", "-")),
    DateFormat("ymd", ("/", "/")),
    DateFormat("dmy", (".", ".")),
    DateFormat("mdy", ("/", "/")),
    DateFormat("dmy", ("/", "/")),
    DateFormat("mdy", (" ", ", "), ENGLISH_MONTHS),
    DateFormat("dmy", (" ", " "), ENGLISH_MONTHS),
    DateFormat("dmy", (". ", " "), GERMAN_MONTHS),
    DateFormat("dmy", (" ", " "), FRENCH_MONTHS),
    DateFormat("dmy", (" de ", " de "), SPANISH_MONTHS),
)

DATE_PATTERN = (
    r"(?<!\d\.)(?:" + "|".join(fmt.pattern for fmt in DATE_FORMATS) + r")(?!\.?\d)"
)


def permute_date(value: Column, key: PermutationKey) -> Column:
    """Map a date string to another valid date in the same format, or null if it is not a valid date in 1900-2099."""

    def pseudonymize(original: Column) -> Column:
        month = original["numbers"][1]
        day = original["numbers"][2]
        lower_bounds = array(
            lit(FIRST_YEAR),
            when(month < 10, 1).otherwise(10),
            when(day < 10, 1).when(day < 13, 10).otherwise(13),
        )
        radices = array(
            lit(YEARS),
            when(month < 10, 9).otherwise(3),
            when(day < 10, 9).when(day < 13, 3).otherwise(19),
        )

        def to_ymd(digits: Column) -> Column:
            return zip_with(
                digits, lower_bounds, lambda digit, low: (digit + low).cast("int")
            )

        def format_date(ymd: Column) -> Column:
            year, month, day = (
                lpad(ymd[i].cast("string"), length(original["parts"][i]), "0")
                for i in range(3)
            )
            return printf(
                original["template"],
                year,
                coalesce(get(original["months"], ymd[1] - 1), month),
                day,
            )

        digits = zip_with(
            original["numbers"], lower_bounds, lambda number, low: number - low
        )
        permuted = permute_valid(
            digits,
            radices,
            key,
            lambda candidate: let(to_ymd(candidate), _is_valid_date),
            _MAX_INVALID_DATES,
        )
        return when(original.isNotNull(), let(to_ymd(permuted), format_date))

    def with_numeric_parts(parsed: Column) -> Column:
        def to_number(part: Column) -> Column:
            return coalesce(
                part.try_cast("int"), array_position(parsed["months"], part).cast("int")
            )

        return parsed.withField("numbers", transform(parsed["parts"], to_number))

    parsed_dates = transform(
        array_compact(array(*(_parse_date(value, fmt) for fmt in DATE_FORMATS))),
        with_numeric_parts,
    )
    return let(
        get(
            F.filter(parsed_dates, lambda parsed: _is_valid_date(parsed["numbers"])), 0
        ),
        pseudonymize,
    )


def _parse_date(value: Column, fmt: DateFormat) -> Column:
    """Parse a date into its raw year, month and day strings plus format metadata; null if ``fmt`` does not match."""
    anchored_pattern = f"^{fmt.pattern}$"
    parts = array(
        *(
            regexp_extract(value, anchored_pattern, fmt.order.index(part) + 1)
            for part in "ymd"
        )
    )
    months = lit(list(fmt.months)).cast("array<string>")
    parsed = struct(
        parts.alias("parts"),
        months.alias("months"),
        lit(fmt.template).alias("template"),
    )
    return when(value.rlike(anchored_pattern), parsed)


def _is_valid_date(numbers: Column) -> Column:
    timestamp = try_make_timestamp_ntz(
        numbers[0], numbers[1], numbers[2], *[lit(0)] * 3
    )
    return (
        numbers[0].between(FIRST_YEAR, FIRST_YEAR + YEARS - 1) & timestamp.isNotNull()
    )
