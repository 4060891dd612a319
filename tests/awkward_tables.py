"""Generate a copy of the test tables with every edge case their keys allow. All data is synthetic."""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shelfcast.columns import (
    CATEGORY,
    CITY,
    NUMERIC_FEATURES,
    PURCHASED_AT,
    SERIES_WEEK_KEYS,
    STATE,
    WEEK,
)
from shelfcast.sources.tables import table_path

EDGE_CASE_FRACTION = 0.03

EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -3.5]
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "null",
    'a "b", c',
    "back\\slash\\",
    "two\r\nlines\n",
    "#x",
    "～",
    "🎁",
]
EDGE_CASE_TIMESTAMPS = [
    None,
    datetime(2016, 12, 31, 23, 59, 59, 999999),
    datetime(2017, 1, 1),
    datetime(
        2017, 10, 15, 0, 30
    ),  # Falls in a daylight saving gap in the test session's time zone.
    datetime(2018, 8, 31, 23, 59, 59, 999999),
    datetime(2018, 9, 1),
    datetime(2019, 1, 2, 3, 4, 5, 678),
]

# Malformed and edge-case feed lines, mapped to their expected validation status.
FEED_LINES = {
    None: "blank",
    "": "blank",
    " ": "malformed",
    "a,b,c,d": "malformed",
    "a,b,c,,e,f": "malformed",
    'a,b,c,,"open': "malformed",
    'a,b,c,,in"side"': "malformed",
    'a,b,c,,"closed" ': "malformed",
    'a,b,c,,"back\\"slash"': "malformed",
    "order_id,customer_id,order_status,order_purchase_timestamp,order_note": "header",
    '"order_id",,,,': "header",
    ",,,,": "missing_id",
    '"",b,c,never,': "missing_id",
    "a,b,c,2018-02-30 10:00:00,": "bad_timestamp",
    "a,b,c,2018-02-03 24:00:00,": "bad_timestamp",
    "a,b,c,2018-02-03 23:59:60,": "bad_timestamp",
    "a,b,c,2018-2-3 10:00:00,": "bad_timestamp",
    "a,b,c,2018-02-03T10:00:00,": "bad_timestamp",
    "a,b,c,2018-02-03 10:00:00\n,": "bad_timestamp",
    "a,b,c,0000-01-01 00:00:00,": "bad_timestamp",
    "Order_id,,,,": "ok",
    'new1,"",,"2017-10-15 00:30:00",""""': "ok",
    'new2, b ,c,2016-02-29 00:00:00,"x, ""y""\nz\\"': "ok",
    'new3,b,c,,"' + 'long "" note, ' * 5000 + '"': "ok",
}

UPLOAD_HEADER = ",".join([*SERIES_WEEK_KEYS, *NUMERIC_FEATURES])


def upload_line(last_number: str = "1", city: str = "town") -> str:
    """Build a CSV data line that matches ``UPLOAD_HEADER``."""
    return ",".join(
        [
            "any date",
            "toys",
            "SP",
            city,
            *["2"] * (len(NUMERIC_FEATURES) - 1),
            last_number,
        ]
    )


# Edge-case uploads as (file name, contents, expected status, expected data row count).
UPLOADS = [
    (None, UPLOAD_HEADER, "no_file", None),
    ("a.txt", None, "no_file", None),
    ("a.CSV", "", "not_csv", None),
    ("a.csv", "\r\n\n", "bad_header", None),
    ("a.csv", UPLOAD_HEADER + ",year_min", "bad_header", None),
    ("a.csv", UPLOAD_HEADER.replace("month_min,", "year_min,"), "bad_header", None),
    ("a.csv", "﻿" + UPLOAD_HEADER, "bad_header", None),
    (".csv", "\n\n" + UPLOAD_HEADER, "accepted", 0),
    ("a.csv", f'x,,x,"y,z",{UPLOAD_HEADER}\n1,2,,text,{upload_line()}', "accepted", 1),
    (
        "a.csv",
        "\r\n\r\n".join(
            [UPLOAD_HEADER, upload_line('"1"', '"a, ""b"""'), upload_line('""')]
        ),
        "accepted",
        2,
    ),
    (
        "a.csv",
        "\n".join(
            [UPLOAD_HEADER, *map(upload_line, ["", "+1.", "-.5", "1E-3", "1e999"])]
        ),
        "accepted",
        5,
    ),
    ("a.csv", "\n".join([UPLOAD_HEADER, *[upload_line()] * 401]), "accepted", 401),
    (
        "a.csv",
        "\n".join([UPLOAD_HEADER, *[upload_line()] * 400, upload_line("1,2")]),
        "bad_row",
        None,
    ),
    ("a.csv", "\n".join([UPLOAD_HEADER, upload_line(city='"open')]), "bad_row", None),
    *(
        ("a.csv", f"{UPLOAD_HEADER}\n{upload_line(text)}", "bad_row", None)
        for text in ["NaN", " 1", ".", "1e", "1d", "0x1", "١", "1\r", '"1,5"']
    ),
]


def write_edge_case_tables(source_dir: str, output_dir: Path) -> None:
    """Copy the retail tables from ``source_dir``, injecting edge-case values and rows."""
    rng = random.Random(7)
    for name, (column_edge_cases, make_extra_rows) in _EDGE_CASES_BY_TABLE.items():
        table = pq.read_table(table_path(source_dir, name))
        float_edge_cases = {
            field.name: EDGE_CASE_NUMBERS
            for field in table.schema
            if field.type == pa.float64()
        }
        rows = table.to_pylist()
        for column, values in {**float_edge_cases, **column_edge_cases}.items():
            for row in (
                rng.sample(rows, round(EDGE_CASE_FRACTION * len(rows)))
                if values
                else ()
            ):
                row[column] = rng.choice(values)
        rows += make_extra_rows(rows)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema),
            table_path(output_dir, name),
            row_group_size=1000,
        )


def _make_feed_rows(rows: list[dict]) -> list[dict]:
    return [
        {**rows[0], "feed_id": -1 - index, "csv_line": line}
        for index, line in enumerate(FEED_LINES)
    ]


def _make_upload_rows(rows: list[dict]) -> list[dict]:
    return [
        {**rows[0], "upload_id": -1 - index, "file_name": name, "file_text": text}
        for index, (name, text, *_) in enumerate(UPLOADS)
    ]


def _make_midweek_and_singleton_series_rows(rows: list[dict]) -> list[dict]:
    midweek = [
        {**row, WEEK: row[WEEK] + timedelta(days=1 + index % 6)}
        for index, row in enumerate(rows[::40])
    ]
    return [*midweek, {**midweek[-1], CITY: ""}, {**rows[-1], STATE: "🎁"}]


def _make_invalid_forecasts(rows: list[dict]) -> list[dict]:
    return [
        {**row, "method": f"broken {value}", "forecast": value}
        for row, value in zip(rows, EDGE_CASE_NUMBERS)
    ]


def _make_edge_case_snapshots(rows: list[dict]) -> list[dict]:
    for index, row in enumerate(rows):
        is_current = row["split_date"] == date(2018, 5, 1)
        row["freight_min"] = None
        row["freight_max"] = None if is_current else row["freight_max"]
        row["freight_median"] = float(index % 2) if is_current else math.nan
        row["sales_amount_min"] = float(index % (4 if is_current else 3))
        row["sales_amount_max"] = float(index % (5 if is_current else 4) == 0)
        row["year_min"] = 2018.0
    return [
        {**rows[0], "split_date": date(2018, 5, 1), CATEGORY: ""},
        {**rows[0], "split_date": date(2018, 7, 4)},
    ]


def _make_edge_case_runs(rows: list[dict]) -> list[dict]:
    names = [
        None,
        "rmse",
        "rmse_",
        "RMSE_toys",
        "rmse_rmse_toys",
        "rmsextoys",
        "rmse_toys",
        "rmse_toys",
    ]
    metrics = [
        None,
        *(
            {"metric_name": name, "metric_value": float(index)}
            for index, name in enumerate(names)
        ),
    ]
    run = {
        **rows[0],
        "experiment": "tuning",
        "split_date": date(2018, 5, 1),
        "category_metrics": metrics,
    }
    return [
        {**run, "run_id": run_id, "rmse": -9.0, "model_path": ""}
        for run_id in ("🎁", "～")
    ]


def _no_rows(_rows: list[dict]) -> list[dict]:
    return []


# Per table: edge-case values by column (float columns default to EDGE_CASE_NUMBERS) and a factory for extra rows.
_EDGE_CASES_BY_TABLE = {
    "shop_orders": (
        {
            "customer_id": EDGE_CASE_STRINGS,
            "order_status": EDGE_CASE_STRINGS,
            "order_note": EDGE_CASE_STRINGS,
            PURCHASED_AT: EDGE_CASE_TIMESTAMPS,
        },
        lambda rows: [{**rows[0], "order_id": "", PURCHASED_AT: datetime(2018, 3, 3)}],
    ),
    "shop_order_items": (
        {"order_id": EDGE_CASE_STRINGS, "product_id": EDGE_CASE_STRINGS},
        lambda rows: [{}, *rows[:50]],
    ),
    "shop_products": (
        {CATEGORY: EDGE_CASE_STRINGS},
        lambda rows: [{**rows[0], "product_id": ""}],
    ),
    "shop_customers": (
        {STATE: [None, "", "🎁", "～"], CITY: EDGE_CASE_STRINGS},
        lambda rows: [{**rows[0], "customer_id": ""}],
    ),
    "order_feed": ({}, _make_feed_rows),
    "extra_holidays": (
        {},
        lambda _: [
            {WEEK: date(2018, 3, 3), "holiday": "missing"},
            {WEEK: date(2031, 1, 5)},
        ],
    ),
    "weekly_history": (
        {
            "sales_amount_sum": [None, 0, -4],
            "flag_holiday_max": [None],
            "month_min": [None],
        },
        _make_midweek_and_singleton_series_rows,
    ),
    "national_history": ({}, _no_rows),
    "issued_forecasts": ({"forecast": []}, _make_invalid_forecasts),
    "validation_snapshots": ({}, _make_edge_case_snapshots),
    "score_uploads": ({}, _make_upload_rows),
    "trial_runs": (
        {"depth": [None], "experiment": ["Tuning", "tuning "]},
        _make_edge_case_runs,
    ),
}
