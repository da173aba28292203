"""Ingest raw invoice lines into the cleaned, RFM and daily sales tables used by downstream jobs."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs import refresh, tables
from tillroll.jobs.metrics import record_metrics
from tillroll.operators.cleaning import (
    clean_lines,
    build_cleaning_audit,
    normalize_types,
)
from tillroll.settings import Settings
from tillroll.sources.csv_files import read_transactions
from tillroll.sources.inputs import INVOICE_LINES
from tillroll.sources.warehouse import Warehouse


def read_raw_lines(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read raw invoice lines from Parquet, or from trusted Latin-1 CSV files with a header."""
    if file_format == "csv":
        return normalize_types(read_transactions(spark, path))
    return spark.read.load(path, file_format)


def write_cleaned_lines(warehouse: Warehouse, raw_df: DataFrame) -> DataFrame:
    """Validate the input schema, clean the lines, then overwrite and return the cleaned table."""
    cleaned_df = clean_lines(INVOICE_LINES.validate(raw_df), by_time=True)
    return warehouse.replace(tables.CLEANED_LINES, cleaned_df, clustered=True)


def run(
    warehouse: Warehouse, raw_df: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Overwrite all three tables, record row counts after each rule, and return cleaned lines."""
    cleaned_df = write_cleaned_lines(warehouse, raw_df)
    record_metrics(
        warehouse,
        "ingestion",
        build_cleaning_audit(raw_df, cleaned_df).first().asDict(),
    )
    refresh.rfm_scores(warehouse, settings)
    refresh.daily_sales(warehouse)
    return cleaned_df
