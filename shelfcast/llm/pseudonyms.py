"""Format-preserving pseudonymization of PII, using only Spark expressions.

Each validated value is replaced using a keyed permutation of its format's valid values. Equal values therefore
get the same pseudonym across documents and runs, and distinct values stay distinct, without a lookup table or
shuffle. Separators are stripped before permuting, so differently formatted copies of a value stay linked too.
"""

import hashlib
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    element_at,
    format_string,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
    zip_with,
)

from shelfcast.llm.feistel import PermutationKey, let, permute, permute_characters
from shelfcast.llm.tables import add_fields
from shelfcast.llm.written_dates import DATE_PATTERN, permute_date

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_VALUE_START_PATTERN = r"(?:(?<![0-9A-Za-z])|(?=[+(]))"
_NUMBER_START_PATTERN = r"(?<!\d[.-])"
_NUMBER_END_PATTERN = r"(?![.-]?\d)"


class PiiFormat(NamedTuple):
    """A type of PII. ``replace(value, key)`` returns the pseudonym, or null for an invalid value."""

    kind: str
    pattern: str
    replace: Callable[[Column, PermutationKey], Column]


def _interleave(separators: Column, values: Column) -> Column:
    return array_join(
        zip_with(
            separators, values, lambda separator, value: concat_ws("", separator, value)
        ),
        "",
    )


def _replace_preserving_separators(
    value: Column, replace: Callable[[Column], Column]
) -> Column:
    """Apply ``replace`` to a value's digits and uppercase letters, then reinsert the separators."""
    separators = split(value, "[0-9A-Z]")
    replaced = let(regexp_replace(value, "[^0-9A-Z]", ""), replace)
    return let(
        replaced,
        lambda result: when(
            result.isNotNull(), _interleave(separators, split(result, ""))
        ),
    )


def _pseudonymize_email(value: Column, key: PermutationKey) -> Column:
    tld = substring_index(value, ".", -1)
    return concat(
        permute_characters(left(value, length(value) - length(tld)), key), tld
    )


def _pseudonymize_iban(value: Column, key: PermutationKey) -> Column:
    def compute_mod97(text: Column) -> Column:
        def step(acc: Column, character: Column) -> Column:
            return concat(acc.cast("string"), conv(character, 36, 10)).cast("int") % 97

        return aggregate(split(text, ""), lit(0), step)

    def replace(iban: Column) -> Column:
        country = substring(iban, 1, 2)
        check_digits = substring(iban, 3, 2)
        account = substr(iban, lit(5))

        def get_check_digits(account: Column) -> Column:
            return format_string(
                "%02d", 98 - compute_mod97(concat(account, country, lit("00")))
            )

        pseudonym = let(
            permute_characters(account, key),
            lambda bban: concat(country, get_check_digits(bban), bban),
        )
        return when(check_digits == get_check_digits(account), pseudonym)

    return _replace_preserving_separators(value, replace)


def _pseudonymize_card(value: Column, key: PermutationKey) -> Column:
    def append_check_digit(payload: Column) -> Column:
        candidates = transform(
            sequence(lit(0), lit(9)),
            lambda digit: concat(payload, digit.cast("string")),
        )
        return F.filter(candidates, lambda number: call_function("luhn_check", number))[
            0
        ]

    def replace(number: Column) -> Column:
        network = substring(number, 1, 1)
        account = substring(number, 2, length(number) - 2)
        pseudonym = let(
            concat(network, permute_characters(account, key)), append_check_digit
        )
        return when(call_function("luhn_check", number), pseudonym)

    return _replace_preserving_separators(value, replace)


def _pseudonymize_phone(value: Column, key: PermutationKey) -> Column:
    def replace(number: Column) -> Column:
        # Any country code fits in the first three digits. Codes 1 and 7 are followed by ten digits.
        prefix_len = when(
            value.rlike(r"^\+[^17]") | (length(number) < 10), 3
        ).otherwise(length(number) - 10)
        pseudonym = concat(
            left(number, prefix_len),
            permute_characters(substr(number, prefix_len + 1), key),
        )
        return when(length(number).between(8, 15), pseudonym)

    return _replace_preserving_separators(value, replace)


def _pseudonymize_ssn(value: Column, key: PermutationKey) -> Column:
    # Area numbers range from 001 to 899, excluding 666. Groups start at 01 and serial numbers at 0001.
    area, group, serial = (split(value, "-")[index].cast("int") for index in range(3))
    digits = array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)
    return let(
        permute(digits, lit([898, 99, 9999]), key),
        lambda ssn: format_string(
            "%03d-%02d-%04d",
            ssn[0] + 1 + (ssn[0] >= 665).cast("int"),
            ssn[1] + 1,
            ssn[2] + 1,
        ),
    )


def _pseudonymize_ip_address(value: Column, key: PermutationKey) -> Column:
    # Preserve each octet's digit count by permuting within 0-9, 10-99 or 100-255.
    octets = split(value, r"\.")
    minimums = transform(
        octets, lambda octet: element_at(lit([0, 10, 100]), length(octet))
    )
    radices = transform(
        octets, lambda octet: element_at(lit([10, 90, 156]), length(octet))
    )
    digits = zip_with(octets, minimums, lambda octet, low: octet.cast("int") - low)
    new_octets = zip_with(
        permute(digits, radices, key),
        minimums,
        lambda digit, low: (digit + low).cast("string"),
    )
    return array_join(new_octets, ".")


PII_FORMATS = (
    PiiFormat(
        "email",
        r"[\wÀ-ÿ][\w.%+À-ÿ-]{0,63}+@(?:[0-9A-Za-z-]{1,63}+\.){1,8}[A-Za-z]{2,24}",
        _pseudonymize_email,
    ),
    PiiFormat(
        "iban",
        r"[A-Z]{2}\d\d(?:[0-9A-Z]{11,30}|(?: [0-9A-Z]{4}){2,7}(?: [0-9A-Z]{0,2}\d)?)(?![0-9A-Za-z])",
        _pseudonymize_iban,
    ),
    PiiFormat(
        "card",
        r"(?<!\d\.)(?:[2-6]\d{12,18}|\d{16}|\d{4}(?:[ -]\d{4}){3}|3\d{3}[ -]\d{6}[ -]\d{4,5})(?![0-9A-Za-z]|\.\d)",
        _pseudonymize_card,
    ),
    PiiFormat(
        "ip_address",
        rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)",
        _pseudonymize_ip_address,
    ),
    PiiFormat(
        "social_security_number",
        _NUMBER_START_PATTERN
        + r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}"
        + _NUMBER_END_PATTERN,
        _pseudonymize_ssn,
    ),
    PiiFormat(
        "phone",
        r"(?:\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}"
        r"|\(\d{3}\) ?\d{3}[ .-]\d{4}"
        rf"|{_NUMBER_START_PATTERN}(?:1[.-])?\d{{3}}[.-]\d{{3}}[.-]\d{{4}}"
        r"|(?<!\d)\+[2-9]\d{0,2}(?: ?\(\d{1,4}\))?(?:[ -]?\d){5,11})"
        + _NUMBER_END_PATTERN,
        _pseudonymize_phone,
    ),
    PiiFormat("date", DATE_PATTERN, permute_date),
)


def pseudonymize(
    documents: DataFrame, secret: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> DataFrame:
    """Replace the PII in ``text`` and list the replacements in ``pseudonyms`` as (kind, pseudonym).

    Card numbers pass the Luhn check and keep their first digit, IBANs pass the mod-97 check and keep their
    country, phone numbers keep their country code, and email addresses keep their top-level domain. Dates stay
    valid and keep their format; ``01/02/2020`` is parsed month first. Values that match a pattern but fail
    validation are left unchanged.

    Anyone with ``secret`` can recover the values using ``depseudonymize``. A key derived from it appears in the
    query plan, so plans and event logs must be protected like the secret itself.

    All rows, including duplicates, are kept and processed independently. A null or empty text is unchanged and
    has no pseudonyms. Runtime is linear in text length. Other columns pass through, except one named ``pseudonyms``.
    """
    return _replace_pii(documents, secret, formats, is_inverse=False)


def depseudonymize(
    documents: DataFrame, secret: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> DataFrame:
    """Reverse ``pseudonymize``, for example to answer a data subject access request.

    Requires the same secret and formats; a wrong secret silently produces different valid values. Rows and
    columns are handled as in ``pseudonymize``, but the result has no ``pseudonyms`` column.
    """
    return _replace_pii(documents, secret, formats, is_inverse=True).drop("pseudonyms")


def _replace_pii(
    documents: DataFrame, secret: str, formats: Sequence[PiiFormat], is_inverse: bool
) -> DataFrame:
    if not secret or not formats:
        raise ValueError("pseudonyms need a secret and at least one format")
    pii_pattern = (
        _VALUE_START_PATTERN
        + "(?:"
        + "|".join(pii_format.pattern for pii_format in formats)
        + ")"
    )

    def try_format(
        value: Column,
        kind: str,
        pattern: str,
        replace: Callable[[Column, PermutationKey], Column],
    ) -> Column:
        key = PermutationKey(
            hashlib.sha256(f"{kind}:{secret}".encode()).hexdigest(), is_inverse
        )
        result = struct(lit(kind).alias("kind"), replace(value, key).alias("pseudonym"))
        return when(value.rlike(f"^(?:{pattern})$"), result)

    def resolve_candidate(value: Column) -> Column:
        result = coalesce(*(try_format(value, *pii_format) for pii_format in formats))
        return struct(value.alias("value"), result.alias("found"))

    def rewrite_text(candidates: Column) -> Column:
        replacements = transform(
            candidates,
            lambda match: coalesce(match["found"]["pseudonym"], match["value"]),
        )
        text = _interleave(split("text", pii_pattern), replacements)
        pseudonyms = F.filter(
            candidates["found"], lambda result: result["pseudonym"].isNotNull()
        )
        return when(
            size(candidates) > 0,
            struct(text.alias("text"), pseudonyms.alias("pseudonyms")),
        )

    candidates = transform(
        regexp_extract_all("text", lit(pii_pattern), 0), resolve_candidate
    )
    empty_pseudonyms = array().cast("array<struct<kind: string, pseudonym: string>>")
    # Every format contains a digit or "@", and prefiltering on those is far cheaper than running the full pattern.
    rewritten = when(col("text").rlike("[0-9@]"), let(candidates, rewrite_text))
    return add_fields(
        documents,
        coalesce(rewritten, struct("text", empty_pseudonyms.alias("pseudonyms"))),
    )
