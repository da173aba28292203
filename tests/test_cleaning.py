from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import (
    create_cleaned_df,
    collect_column,
    to_sorted_pandas,
    make_invoice_line,
    create_raw_df,
)
from tillroll.operators.cleaning import (
    clean_lines,
    build_cleaning_audit,
    normalize_types,
)
from tillroll.sources.inputs import INVOICE_LINES, LINE_COLUMNS
from tillroll.sources.sample_data import generate_sample_lines
from tillroll.sources.table import SchemaError


def test_only_uppercase_c_prefix_marks_cancellation(spark):
    cleaned_df = create_cleaned_df(
        spark, [make_invoice_line(invoice_no=n) for n in ("C1", "c1", " C1", "", None)]
    )
    assert collect_column(cleaned_df, "invoice_no") == [None, "", " C1", "c1"]


def test_deduplication_is_exact_and_null_safe(spark):
    descriptions = ["Café", "Café", "café", "Café ", "", None]
    assert create_cleaned_df(
        spark, [make_invoice_line(description=text) for text in descriptions * 2]
    ).count() == len(descriptions)


def test_adds_derived_columns(spark):
    sale = create_cleaned_df(
        spark, [make_invoice_line("2024-03-10 02:30", "0.1001", quantity=3_000_000_000)]
    ).first()
    assert sale.total_amount == Decimal("300300000")
    assert (sale.year, sale.month, sale.day_of_week) == (2024, 3, 6)
    assert sale.invoice_date == date(2024, 3, 10)


def test_audit_counts_rows_after_each_rule(spark):
    invalid_lines = [
        make_invoice_line(price="0"),
        make_invoice_line(price="-1"),
        make_invoice_line(price=None),
        make_invoice_line(quantity=None),
    ]
    lines = [make_invoice_line(), make_invoice_line(None), *invalid_lines] * 2 + [
        make_invoice_line(invoice_no="C"),
        make_invoice_line(customer_id=None),
    ]
    raw_df = create_raw_df(spark, lines)
    audit = build_cleaning_audit(raw_df, clean_lines(raw_df)).first()
    assert list(audit) == [14, 13, 12, 6, 2, 1, 13, pytest.approx(1300 / 14)]


def test_audit_handles_empty_input(spark):
    raw_df = create_raw_df(spark, [])
    assert list(build_cleaning_audit(raw_df, clean_lines(raw_df)).first()) == [
        0
    ] * 7 + [None]


def test_normalizes_inferred_types_to_schema(spark):
    rows = [
        (536365, "A", "Mug", 6, "12/1/2010 8:26", 2.55, 17850.0, "Ardune"),
        (
            536366,
            "A",
            "Mug",
            6,
            "2010-12-02 09:00:00",
            float("nan"),
            float("nan"),
            "Ardune",
        ),
    ]
    normalized_df = INVOICE_LINES.validate(
        normalize_types(spark.createDataFrame(rows, LINE_COLUMNS))
    )
    assert collect_column(normalized_df, "invoice_ts") == [
        datetime(2010, 12, 1, 8, 26),
        datetime(2010, 12, 2, 9),
    ]
    assert collect_column(normalized_df, "customer_id") == [None, 17850]
    assert collect_column(normalized_df, "unit_price") == [None, Decimal("2.55")]


def test_unparseable_timestamp_raises(spark):
    df = spark.createDataFrame(
        [("1", "A", "Mug", 6, "soon", 2.5, 1, "Ardune")], LINE_COLUMNS
    )
    with pytest.raises(Exception, match="Unreadable invoice_ts: soon"):
        normalize_types(df).collect()


def test_schema_error_reports_missing_column(spark):
    with pytest.raises(SchemaError, match="country should be string but is missing"):
        INVOICE_LINES.validate(create_raw_df(spark, []).drop("country"))


def test_sample_lines_have_expected_proportions_before_and_after_cleaning(spark):
    raw_df = generate_sample_lines(spark, lines=1000, customers=100)
    lines = to_sorted_pandas(raw_df)
    cleaned = to_sorted_pandas(clean_lines(raw_df))
    assert len(lines) == lines.invoice_no.nunique() == 1000
    assert (
        lines.invoice_no.str.startswith("C").sum() == (lines.quantity < 0).sum() == 50
    )
    assert lines.customer_id.isna().sum() == 20
    assert 0.65 < (lines.country == "United Kingdom").mean() < 0.75
    assert 930 <= len(cleaned) < 940 and (cleaned.total_amount > 0).all()
    assert cleaned.customer_id.between(10_000, 10_099).all()
