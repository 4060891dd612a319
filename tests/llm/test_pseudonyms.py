"""Tests for format-preserving pseudonymization. All addresses, numbers and secrets here are synthetic."""

import ipaddress
import re
from datetime import date, datetime, timedelta
from itertools import product
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit

from shelfcast.llm.feistel import PermutationKey, permute, permute_valid
from shelfcast.llm.pseudonyms import pseudonymize, depseudonymize
from shelfcast.llm.queries import (
    SECRET_CONF_KEY,
    get_pseudonym_secret,
    pseudonymized_documents,
)
from shelfcast.llm.written_dates import FRENCH_MONTHS, GERMAN_MONTHS, SPANISH_MONTHS
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import (
    assert_same_rows,
    column,
    connect_duckdb,
    create_df,
    get_physical_plan,
)

PII_TYPE_BY_VALUE = {
    "Éva.Lu+7@mail7.example.com": "email",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "4111111111111111": "card",
    "4111-1111-1111-1111": "card",
    "3782 822463 10005": "card",
    "192.0.2.44": "ip_address",
    "078-05-1120": "social_security_number",
    "+1 (017) 555-0143": "phone",
    "017-555-0143": "phone",
    "+44 20 7946 0958": "phone",
    "2020-02-29": "date",
    "29.02.2020": "date",
    "2/29/2020": "date",
    "29/02/2020": "date",
    "February 29, 2020": "date",
    "29 February 2020": "date",
}
NON_PII_TEXTS = [
    "4111111111111112 fails its check, as does DE88370400440532013000",
    "2021-02-29, 31/31/2020 and 1815-06-18; 256.1.1.1 and 1.2.3.4.5; 666-12-3456",
    "Version 2.0. costs 1,000.50 at 12:30, pi is 3.4111111111111111, me@home",
    "commit ab4111111111111111cd at 1700000000004",
]
DAYS = [
    date(1900, 1, 1),
    date(2099, 12, 31),
    *(date(1999, 12, 1) + timedelta(days) for days in range(100)),
]
NON_ENGLISH_DATES = ["29. Februar 2020", "29 février 2020", "29 de febrero de 2020"]
UNPADDED_DATES = [f"{day.day}.{day.month}.{day.year}" for day in DAYS]
ADJACENT_PII_TEXT = "+1 (017) 555-0143 4111111111111111 192.0.2.44 (078-05-1120)"
LONG_TEXT = "filler " * 300_000 + "x." * 50_000 + " 192.0.2.44"


@pytest.fixture(scope="module")
def replaced(spark):
    texts = [
        *PII_TYPE_BY_VALUE,
        *(f"See {value}!! Or {value}." for value in PII_TYPE_BY_VALUE),
        *NON_PII_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        ADJACENT_PII_TEXT,
        LONG_TEXT,
        *map(str, DAYS),
        *NON_ENGLISH_DATES,
        *UNPADDED_DATES,
    ]
    return dict(
        zip(texts, sorted(pseudonymize(documents(spark, texts), "first").collect()))
    )


def passes_luhn(number):
    digits = [int(digit) for digit in reversed(re.sub(r"\D", "", number))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


@pytest.mark.parametrize("radices", [(7,), (17, 12), (10, 1, 3, 26)])
def test_feistel_network_is_key_dependent_bijection(spark, radices):
    domain = [list(digits) for digits in product(*map(range, radices))]
    permuted_cols = (
        permute(col("digits"), lit(list(radices)), PermutationKey(key))
        for key in ("one", "other")
    )
    first, second = zip(
        *create_df(spark, "digits array<int>", zip(domain))
        .select(*permuted_cols)
        .collect()
    )
    assert sorted(first) == sorted(second) == domain
    assert len(radices) == 1 or sum(a == b for a, b in zip(first, second)) < 8


def test_cycle_walking_permutes_sparse_domain_and_is_reversible(spark):
    def cycle_walk(digits, key):
        return permute_valid(
            digits,
            lit([6, 7]),
            key,
            lambda candidate: candidate[0] == candidate[1],
            most_invalid=36,
        )

    domain = [[digit, digit] for digit in range(6)]
    permuted_df = create_df(spark, "digits array<int>", zip(domain)).withColumn(
        "image", cycle_walk(col("digits"), PermutationKey("one"))
    )
    rows = permuted_df.withColumn(
        "undone", cycle_walk(col("image"), PermutationKey("one", is_inverse=True))
    ).collect()
    assert sorted(row.image for row in rows) == domain != [row.image for row in rows]
    assert all(row.undone == row.digits for row in rows)


@pytest.mark.parametrize("value", PII_TYPE_BY_VALUE)
def test_pseudonym_is_consistent_across_occurrences(replaced, value):
    pseudonym = replaced[value].text
    assert pseudonym != value
    sentence_row = replaced[f"See {value}!! Or {value}."]
    assert sentence_row.text == f"See {pseudonym}!! Or {pseudonym}."
    assert sentence_row.pseudonyms == [(PII_TYPE_BY_VALUE[value], pseudonym)] * 2
    if PII_TYPE_BY_VALUE[value] != "date":
        formats = [
            [(char.isdigit(), char.isupper(), char.isalnum() or char) for char in text]
            for text in (value, pseudonym)
        ]
        assert formats[0] == formats[1]


def test_pseudonyms_are_valid_values(replaced):
    for value, pii_type in PII_TYPE_BY_VALUE.items():
        pseudonym = replaced[value].text
        if pii_type == "card":
            assert passes_luhn(pseudonym) and pseudonym[0] == value[0]
        elif pii_type == "iban":
            assert (
                int(
                    "".join(
                        str(int(char, 36))
                        for char in (pseudonym[4:] + pseudonym[:4]).replace(" ", "")
                    )
                )
                % 97
                == 1
            )
        elif pii_type == "ip_address":
            assert str(ipaddress.ip_address(pseudonym)) == pseudonym
    assert replaced["+44 20 7946 0958"].text.startswith("+44 ")
    assert replaced["Éva.Lu+7@mail7.example.com"].text.endswith(".com")


def test_pseudonym_is_consistent_across_formats(replaced):
    assert (
        replaced["4111-1111-1111-1111"].text.replace("-", "")
        == replaced["4111111111111111"].text
    )
    area_code, local_number = replaced["017-555-0143"].text.split("-", 1)
    assert replaced["+1 (017) 555-0143"].text == f"+1 ({area_code}) {local_number}"
    date_formats = (
        "%Y-%m-%d",
        "%d.%m.%Y",
        "%m/%d/%Y",
        "%d/%m/%Y",
        "%B %d, %Y",
        "%d %B %Y",
    )
    dates = [
        replaced[value].text
        for value, pii_type in PII_TYPE_BY_VALUE.items()
        if pii_type == "date"
    ]
    assert len(set(map(datetime.strptime, dates, date_formats))) == 1


def test_date_pseudonyms_are_distinct_and_in_range(replaced):
    days = {date.fromisoformat(replaced[str(day)].text) for day in DAYS}
    assert len(days) == len(DAYS) and len(days & set(DAYS)) < 3
    assert all(1900 <= day.year <= 2099 for day in days)


def test_day_first_and_month_first_dates_do_not_collide(spark):
    days = [date(1990, 1, 1) + timedelta(offset) for offset in range(4000)]
    texts = [f"{day:%d/%m/%Y}" if day.day > 12 else f"{day:%m/%d/%Y}" for day in days]
    pseudonyms = column(
        pseudonymize(documents(spark, texts).repartition(8), "first"), "text", "doc_id"
    )
    assert len(set(pseudonyms)) == len(days)


def test_date_pseudonyms_preserve_language_and_field_widths(replaced):
    year, month, day = map(int, replaced["2020-02-29"].text.split("-"))
    assert [replaced[text].text for text in NON_ENGLISH_DATES] == [
        f"{day}. {GERMAN_MONTHS[month - 1]} {year}",
        f"{day} {FRENCH_MONTHS[month - 1]} {year}",
        f"{day} de {SPANISH_MONTHS[month - 1]} de {year}",
    ]
    for text in UNPADDED_DATES:
        assert re.sub(r"\d", "9", replaced[text].text) == re.sub(r"\d", "9", text)


def test_depseudonymize_restores_text_only_with_correct_secret(spark, replaced):
    df = create_df(
        spark,
        "old string, text string",
        [(original, row.text) for original, row in replaced.items()],
    )
    restored_df = depseudonymize(df, "first")
    assert restored_df.columns == df.columns and all(
        row.text == row.old for row in restored_df.collect()
    )
    wrong_secret_df = depseudonymize(
        df.where(col("old").isin(*PII_TYPE_BY_VALUE)), "second"
    )
    assert all(row.text != row.old for row in wrong_secret_df.collect())


def test_detects_adjacent_pii_and_pii_at_end_of_long_text(replaced):
    values = ("+1 (017) 555-0143", "4111111111111111", "192.0.2.44", "078-05-1120")
    assert replaced[ADJACENT_PII_TEXT].text == "{} {} {} ({})".format(
        *(replaced[value].text for value in values)
    )
    assert replaced[LONG_TEXT].text == LONG_TEXT.replace(
        "192.0.2.44", replaced["192.0.2.44"].text
    )


def test_invalid_values_and_edge_case_texts_are_unchanged(replaced):
    for text in NON_PII_TEXTS + EDGE_CASE_TEXTS:
        assert (replaced[text].text, replaced[text].pseudonyms) == (text, [])


def test_handles_different_secret_duplicates_conflicting_columns_and_empty_input(
    spark, replaced
):
    df = with_conflicting_columns(
        create_df(spark, "doc_id long, text string", [(None, "192.0.2.44")] * 2),
        "pseudonyms",
    )
    result_df = pseudonymize(df, "second")
    first_row, second_row = result_df.collect()
    assert (
        result_df.columns == df.columns
        and first_row == second_row
        and first_row.fields == "mine"
    )
    assert first_row.text not in ("192.0.2.44", replaced["192.0.2.44"].text)
    assert pseudonymize(df.limit(0), "second").count() == 0


def test_warns_only_for_public_default_secret(recwarn):
    assert (
        get_pseudonym_secret(SimpleNamespace(conf={SECRET_CONF_KEY: "first"}))
        == "first"
        and not recwarn
    )
    with pytest.warns(UserWarning, match=SECRET_CONF_KEY):
        get_pseudonym_secret(SimpleNamespace(conf={}))


def test_query_changes_only_pii_without_udfs_or_shuffles(spark, data_dir):
    result_df = pseudonymized_documents(spark, data_dir)
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(result_df))
    originals = (
        connect_duckdb(data_dir)
        .sql("SELECT text FROM documents ORDER BY doc_id")
        .fetchall()
    )
    for (original,), pseudonymized in zip(
        originals, column(result_df, "text", "doc_id"), strict=True
    ):
        pii_values = re.findall(
            r"[\w.]+@[\w.]+|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+", original
        )
        pii_values += filter(passes_luhn, re.findall(r"\b\d{16}\b", original))
        assert not any(value in pseudonymized for value in pii_values)
        assert pii_values or pseudonymized == original
    assert_same_rows(
        depseudonymize(result_df, get_pseudonym_secret(spark)).select("text"), originals
    )
