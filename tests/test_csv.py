import csv
import re
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from tests.support import collect_column
from tillroll.jobs import csv_import, tables
from tillroll.plans.lines import read_invoice_csv
from tillroll.sources.inputs import INVOICE_CSV_RECORDS, LINE_COLUMNS, read_input

HEADER = (
    "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
)


def make_csv_line(**overrides):
    fields = ["1", "A", "Mug", "2", "2025-03-04 09:05:00", "1.5", "7.0", "Ardune"]
    return ",".join((dict(zip(LINE_COLUMNS, fields)) | overrides).values())


def create_csv_records_df(spark, lines):
    rows = [
        {
            "record_id": n,
            "file_name": "a.csv",
            "line_no": n,
            "raw_bytes": line.encode("latin-1"),
        }
        for n, line in enumerate([HEADER, *lines], start=1)
    ]
    return INVOICE_CSV_RECORDS.from_records(spark, rows)


def test_parses_quoted_and_escaped_text(spark, warehouse):
    expected_by_input = {
        '"Jug, 11"" wide"': 'Jug, 11" wide',
        'Jug 11" wide': 'Jug 11" wide',
        ' "spaced" ': ' "spaced" ',
        '"Left\\"': "Left\\",
        "£5 crème\x85": "£5 crème\x85",
        '""""': '"',
        '""': None,
        "": None,
        '"' + 'a""' * 20_000 + '"': 'a"' * 20_000,
    }
    parsed_df = csv_import.run(
        warehouse,
        create_csv_records_df(
            spark, [make_csv_line(description=d) for d in expected_by_input]
        ),
    )
    assert collect_column(parsed_df, "description", "record_id") == list(
        expected_by_input.values()
    )


def test_parses_numbers_timestamps_and_empty_fields(spark, warehouse):
    lines = [
        make_csv_line(
            quantity='"-02"', invoice_ts="3/4/2025 9:05", unit_price="-0.1234"
        ),
        "," * 7,
    ]
    populated_row, empty_row = (
        csv_import.run(warehouse, create_csv_records_df(spark, lines))
        .orderBy("record_id")
        .collect()
    )
    assert populated_row[4:8] == (-2, datetime(2025, 3, 4, 9, 5), Decimal("-0.1234"), 7)
    assert empty_row[1:] == (None,) * 8


def test_malformed_lines_are_quarantined_with_reason(spark, warehouse):
    # Synthetic test data, deliberately malformed.
    invalid_values = {
        "quantity": ["two", "+2", " 2", "2.0", "9223372036854775808", "2\r"],
        "unit_price": ["£1.50", "1.23456", "1e3", "100000000000000"],
        "customer_id": ["-7", "7.5", "7.00", "GUEST"],
        "invoice_ts": [
            "2025-02-30 09:05:00",
            "2025-03-04 24:00:00",
            "2025-03-04 09:05:60",
        ]
        + [
            "13/4/2025 9:05",
            "2025-03-04",
            "2025-03-04T09:05:00",
            "0000-01-01 00:00:00",
        ],
    }
    reason_by_line = {
        make_csv_line(description='"open'): "broken quoting",
        make_csv_line(description='"shut" early'): "broken quoting",
        make_csv_line(unit_price="4,20"): "9 fields, not 8",
        " ": "1 fields, not 8",
        **{
            make_csv_line(**{column: text}): f"unreadable {column}"
            for column in invalid_values
            for text in invalid_values[column]
        },
    }
    assert (
        csv_import.run(
            warehouse,
            create_csv_records_df(spark, [*reason_by_line, "", make_csv_line()]),
        ).count()
        == 1
    )
    quarantine_df = warehouse.read(tables.CSV_QUARANTINE)
    assert collect_column(quarantine_df, "reason", "line_no") == list(
        reason_by_line.values()
    )

    csv_import.run(warehouse, create_csv_records_df(spark, [make_csv_line()] * 2))
    assert warehouse.read(tables.CSV_INVOICE_LINES).count() == 2
    assert warehouse.read(tables.CSV_QUARANTINE).isEmpty()


def reference_parse_csv(raw_bytes: bytes) -> tuple | None:
    def make_regex_parser(pattern, convert):
        return lambda text: convert(re.fullmatch(pattern, text).group(1))

    def parse_timestamp(text):
        return datetime.strptime(
            text, "%m/%d/%Y %H:%M" if "/" in text else "%Y-%m-%d %H:%M:%S"
        )

    parse_quantity = make_regex_parser(r"(-?\d+)", int)
    parse_price = make_regex_parser(r"(-?\d+(\.\d{1,4})?)", Decimal)
    parsers = [
        str,
        str,
        str,
        parse_quantity,
        parse_timestamp,
        parse_price,
        make_regex_parser(r"(\d+)(\.0)?", int),
        str,
    ]
    try:
        fields = next(csv.reader([raw_bytes.decode("latin-1")], strict=True))
        return tuple(
            parse(f) if f else None for parse, f in zip(parsers, fields, strict=True)
        )
    except (csv.Error, ValueError, AttributeError):
        return None


def test_parsed_exports_match_stdlib_csv_reader(spark, data_dir):
    input_rows = (
        read_input(spark, data_dir, INVOICE_CSV_RECORDS)
        .filter("line_no != 1")
        .collect()
    )
    expected = {row.record_id: reference_parse_csv(row.raw_bytes) for row in input_rows}
    actual = {
        row.record_id: row[1:] for row in read_invoice_csv(spark, data_dir).collect()
    }
    assert actual == {key: fields for key, fields in expected.items() if fields}
