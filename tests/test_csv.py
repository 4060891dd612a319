"""Tests for CSV files, feed lines and uploads. The malformed inputs are synthetic."""

import csv
import io
import itertools
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, spark_partition_id

from shelfcast.columns import CITY, NUMERIC_FEATURES
from shelfcast.functions.csv_text import split_fields
from shelfcast.jobs.corrections import ACCEPTED_LINES, REJECTED_LINES, sort_feed
from shelfcast.jobs.ingest import export_table, export_weekly_series, ingest_exports
from shelfcast.jobs.score import REJECTED_UPLOADS, check_uploads
from shelfcast.operators.feed import parse_feed
from shelfcast.operators.uploads import parse_uploads
from shelfcast.plans.profiling import null_profile
from shelfcast.session import session_settings
from shelfcast.sources.csv_files import read_csv
from shelfcast.sources.schemas import (
    ORDER_FEED,
    ORDERS,
    SCORE_UPLOADS,
    SHOP_TABLES,
    SchemaError,
)
from tests.awkward_tables import FEED_LINES, UPLOAD_HEADER, UPLOADS, upload_line
from tests.support import (
    assert_same_rows,
    column,
    append_data_file,
    create_df,
    read_stored_rows,
)

RECEIVED_AT = datetime(2018, 9, 1)
ORDER_HEADER = "order_id,customer_id,order_status,order_purchase_timestamp"


def generate_all_strings(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in itertools.product(alphabet, repeat=length)
    ]


def reference_split_line(line: str) -> list[str]:
    fields, inside_quotes = [""], False
    for character in line:
        inside_quotes ^= character == '"'
        if character == "," and not inside_quotes:
            fields.append("")
        else:
            fields[-1] += character
    return [
        field[1:-1] if len(field) > 1 and field[0] == field[-1] == '"' else field
        for field in fields
    ]


def test_split_fields_matches_reference_implementation(spark):
    lines = generate_all_strings('a,"', 7)
    split_df = create_df(spark, "line string", zip(lines)).select(
        "line", split_fields(col("line"))
    )
    assert dict(split_df.collect()) == {
        line: reference_split_line(line) for line in lines
    }


def test_notes_round_trip_through_standard_csv_writer(spark):
    def to_csv_line(note: str) -> str:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(["o", note, "paid", "", note])
        return buffer.getvalue().removesuffix("\r\n")

    notes = generate_all_strings('a,"\\\n ', 4)
    feed_df = create_df(
        spark,
        ORDER_FEED,
        [
            (feed_id, RECEIVED_AT, "f.csv", to_csv_line(note))
            for feed_id, note in enumerate(notes)
        ],
    )
    assert column(parse_feed(feed_df), "order_note", "feed_id") == [
        note or None for note in notes
    ]


def test_feed_lines_are_accepted_or_quarantined_with_reason(spark, source, output):
    append_data_file(
        source,
        ORDER_FEED,
        [
            (feed_id, RECEIVED_AT, "f.csv", line)
            for feed_id, line in enumerate(FEED_LINES)
        ],
    )
    assert column(sort_feed(spark, source, output), "verdict", "feed_id") == list(
        FEED_LINES.values()
    )
    rejected_lines = {
        row["csv_line"]: row["verdict"]
        for row in read_stored_rows(output, REJECTED_LINES)
    }
    assert rejected_lines == {
        line: status for line, status in FEED_LINES.items() if status != "ok"
    }
    assert len(read_stored_rows(output, ACCEPTED_LINES)) + len(rejected_lines) == len(
        FEED_LINES
    )


def test_uploads_are_validated_and_rejects_are_quarantined(spark, source, output):
    append_data_file(
        source,
        SCORE_UPLOADS,
        [
            (upload_id, RECEIVED_AT, *upload[:2])
            for upload_id, upload in enumerate(UPLOADS)
        ],
    )
    results = sorted(check_uploads(spark, source, output).collect())
    assert [(row.verdict, row.data_rows) for row in results] == [
        upload[2:] for upload in UPLOADS
    ]
    quarantined_ids = {
        row["upload_id"] for row in read_stored_rows(output, REJECTED_UPLOADS)
    }
    assert quarantined_ids == {
        row.upload_id for row in results if row.verdict != "accepted"
    }


def test_large_upload_preserves_row_numbers(spark):
    lines = [upload_line(str(row_no), city='"a, ""b"""') for row_no in range(1, 451)]
    parsed_df = parse_uploads(
        create_df(
            spark,
            SCORE_UPLOADS,
            [(1, RECEIVED_AT, "a.csv", "\n\n".join([UPLOAD_HEADER, *lines]))],
        )
    )
    assert sorted(parsed_df.select("row_no", NUMERIC_FEATURES[-1], CITY).collect()) == [
        (row_no, row_no, 'a, "b"') for row_no in range(1, 451)
    ]


def test_csv_round_trip_preserves_values(spark, awkward_dir, source, output):
    for table in SHOP_TABLES:
        export_table(spark, awkward_dir, source, table.name)
    for table, loaded_df in zip(SHOP_TABLES, ingest_exports(spark, source, output)):
        assert_same_rows(
            loaded_df,
            [row.values() for row in read_stored_rows(awkward_dir, table.name)],
        )


def read_orders(spark, tmp_path: Path, csv_text: str):
    path = tmp_path / "orders.csv"
    path.write_bytes(csv_text.encode())
    return read_csv(spark, str(path), ORDERS.schema)


def test_read_csv_resolves_columns_by_name_and_keeps_extra_columns(spark, tmp_path):
    csv_text = "order_purchase_timestamp,zip,order_status,customer_id,order_id\r\n2018-01-02 03:04:05,007,,c,o\r\n"
    assert read_orders(spark, tmp_path, csv_text).collect() == [
        (datetime(2018, 1, 2, 3, 4, 5), "007", None, "c", "o")
    ]


def test_schema_error_lists_missing_columns(spark, tmp_path):
    with pytest.raises(SchemaError, match="order_status, order_purchase_timestamp"):
        read_orders(spark, tmp_path, "order_id,customer_id\no,c\n")


def test_invalid_timestamp_error_reports_column_and_value(spark, tmp_path):
    with pytest.raises(
        PySparkException, match="column order_purchase_timestamp: 30/10/2017"
    ):
        read_orders(spark, tmp_path, f"{ORDER_HEADER}\no,c,paid,30/10/2017\n").collect()


def test_exported_series_is_sorted_by_date_across_files(
    spark, many_tasks, data_dir, output
):
    exported_count = export_weekly_series(
        spark, data_dir, output, "beleza_saude", "sao paulo"
    ).count()
    paths = sorted(Path(output, "weekly_series.csv").glob("*.csv"))
    rows = [
        row for path in paths for row in csv.DictReader(path.read_text().splitlines())
    ]
    assert len(paths) > 1
    assert [int(row["row_no"]) for row in rows] == list(range(1, exported_count + 1))
    assert rows == sorted(rows, key=lambda row: row["order_purchase_date"])


def test_upload_validation_includes_hidden_and_empty_files(spark, source, output):
    valid_csv = f"{UPLOAD_HEADER}\n{upload_line()}"
    files = {
        "a.csv": valid_csv,
        "_b.csv": valid_csv,
        ".c d.csv": valid_csv,
        "empty.csv": "",
        "_empty.txt": "",
    }
    Path(source, "uploads").mkdir(parents=True)
    for name, text in files.items():
        Path(source, "uploads", name).write_text(text)
    status_by_file = dict(
        check_uploads(spark, source, output).select("file_name", "verdict").collect()
    )
    assert status_by_file == dict(
        zip(files, ["accepted"] * 3 + ["bad_header", "not_csv"])
    )


def test_csv_is_split_into_partitions_unless_it_has_multiline_fields(spark, tmp_path):
    lines = [
        ",".join(ORDERS.schema.names),
        *(f'{order_id},"a ""b"", c",paid,' for order_id in range(3000)),
    ]
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        single_line_df = read_orders(spark, tmp_path, "\n".join(lines))
        assert (
            single_line_df.count() == 3000
            and single_line_df.select(spark_partition_id()).distinct().count() > 2
        )
        multiline_df = read_orders(
            spark, tmp_path, "\n".join([*lines, 'last,"two\nlines",paid,'])
        )
        assert (
            multiline_df.filter("order_id = 'last'").first().customer_id == "two\nlines"
        )


def test_null_profile_matches_between_csv_and_parquet(spark, tiny_dir, source):
    for table in SHOP_TABLES:
        export_table(spark, tiny_dir, source, table.name)
    assert_same_rows(null_profile(spark, source), null_profile(spark, tiny_dir))
