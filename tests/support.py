"""Test data builders and result comparison helpers."""

import math
import os
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.cleaning import clean_lines
from tillroll.session import build_session
from tillroll.sources.inputs import INVOICE_LINES


def create_local_session() -> SparkSession:
    """Create the test SparkSession. Its time zone observes DST, which must not affect results."""
    conf = {
        "spark.buffer.pageSize": "2m",
        "spark.driver.memory": "4g",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "20",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("tillroll-tests", "local[*]", conf)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def get_test_data_dir(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def make_invoice_line(
    timestamp: str | datetime | None = "2024-01-01 12:00",
    price: str | None = "1",
    **overrides,
) -> dict:
    """Build a valid invoice line with optional column overrides."""
    return {
        "invoice_no": "1",
        "stock_code": "A",
        "description": "Mug",
        "quantity": 1,
        "invoice_ts": (
            datetime.fromisoformat(timestamp)
            if isinstance(timestamp, str)
            else timestamp
        ),
        "unit_price": price and Decimal(price),
        "customer_id": 1,
        "country": "Ardune",
    } | overrides


def generate_invoice_lines(count: int, seed: int = 0) -> list[dict]:
    """Generate unordered invoice lines with duplicates, nulls and shared invoice numbers.

    The data is skewed: one customer accounts for about a third of the lines.
    """
    rng = Random(seed)
    lines = [
        make_invoice_line(
            datetime(2024, 1, 1) + timedelta(hours=rng.randrange(24 * 400)),
            rng.choice(["0", "0.5", "1.25", "2", "9.9999"]),
            invoice_no=rng.choice([None, "C1", *map(str, range(12))]),
            stock_code=rng.choice([None, "A", "a", "B"]),
            description=rng.choice([None, "", "Mug"]),
            quantity=rng.randrange(9),
            customer_id=(
                1 if rng.random() < 1 / 3 else rng.choice([None, *range(2, 40)])
            ),
            country=rng.choice([None, "Ardune", "Ardune "]),
        )
        for _ in range(count)
    ]
    return rng.choices(lines, k=count)


def create_raw_df(spark: SparkSession, lines: list[dict]) -> DataFrame:
    return INVOICE_LINES.from_records(spark, lines)


def create_cleaned_df(spark: SparkSession, lines: list[dict]) -> DataFrame:
    return clean_lines(create_raw_df(spark, lines))


def to_sorted_pandas(df: DataFrame, *sort_cols: str) -> pd.DataFrame:
    """Convert `df` to pandas, sorted by `sort_cols` if given."""
    pdf = df.toArrow().to_pandas()
    return pdf.sort_values(list(sort_cols), ignore_index=True) if sort_cols else pdf


def collect_column(df: DataFrame, column: str, *sort_cols: str) -> list:
    """Collect a column as a list, sorted by `sort_cols` or, by default, the column itself."""
    return df.orderBy(*(sort_cols or [column])).select(column).toArrow()[0].to_pylist()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run `sql` in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and small floating-point errors."""
    actual_table, expected_table = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert actual_table.column_names == expected_table.column_names
    assert list(map(_format_arrow_type, actual_table.schema.types)) == list(
        map(_format_arrow_type, expected_table.schema.types)
    )
    assert (
        actual_table.num_rows == expected_table.num_rows
    ), f"{actual_table.num_rows} rows, expected {expected_table.num_rows}"
    for a, b in zip(_to_sorted_rows(actual_table), _to_sorted_rows(expected_table)):
        assert a == b or all(
            _is_close(a[name], b[name]) for name in a
        ), f"{a} is not {b}"


def _format_arrow_type(kind: pa.DataType) -> str:
    return f"list of {kind.value_type}" if pa.types.is_list(kind) else str(kind)


def _to_sorted_rows(table: pa.Table) -> list[dict]:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pylist()


def _is_close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(map(_is_close, a, b))
    return a == b


def pairwise_auc(labels, scores) -> float:
    """Compute ROC AUC by comparing the scores of every churned/retained customer pair."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, float)
    concordance = np.sign(np.subtract.outer(scores[labels == 1], scores[labels == 0]))
    return float(concordance.mean() + 1) / 2
