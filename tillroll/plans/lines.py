"""Queries that load and clean invoice lines and refresh the warehouse tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.jobs import csv_import, full_run, ingestion, refresh, tables
from tillroll.jobs.deliveries import cut_by_arrival, merge_delivery
from tillroll.operators import cleaning
from tillroll.session import materialize_columnar
from tillroll.sources.inputs import (
    INVOICE_CSV_RECORDS,
    INVOICE_FEED,
    INVOICE_LINES,
    LINE_COLUMNS,
    get_input_path,
    read_input,
)
from tillroll.sources.warehouse import Warehouse


def load_clean_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the historical invoice lines."""
    return cleaning.clean_lines(read_input(spark, data_dir, INVOICE_LINES))


def load_clean_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the invoice lines from the feed."""
    return cleaning.clean_lines(read_input(spark, data_dir, INVOICE_FEED))


def load_raw_history_and_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the raw history and feed lines."""
    feed = read_input(spark, data_dir, INVOICE_FEED).select(*LINE_COLUMNS)
    return read_input(spark, data_dir, INVOICE_LINES).union(feed)


def load_clean_history_and_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the history and feed lines, deduplicating across both sources."""
    return cleaning.clean_lines(load_raw_history_and_feed(spark, data_dir))


def load_before_and_after_feed(
    spark: SparkSession, data_dir: str, *columns: str
) -> tuple[DataFrame, DataFrame]:
    """Return `columns` of the cleaned lines before and after adding the feed.

    Matches `load_clean_history` and `load_clean_history_and_feed`, but cleans the history once.
    """
    sources = (
        read_input(spark, data_dir, table) for table in (INVOICE_LINES, INVOICE_FEED)
    )
    combined = materialize_columnar(
        cleaning.union_and_clean_lines(*sources).select(*columns, "is_known")
    )
    return combined.filter("is_known").select(*columns), combined.select(*columns)


def build_warehouse_with_history(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse populated with the cleaned sales history."""
    warehouse = Warehouse.scratch(spark)
    ingestion.write_cleaned_lines(warehouse, read_input(spark, data_dir, INVOICE_LINES))
    return warehouse


def read_invoice_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the CSV exports into typed invoice lines and quarantine malformed records."""
    records = read_input(spark, data_dir, INVOICE_CSV_RECORDS)
    return csv_import.run(Warehouse.scratch(spark), records)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the invoice lines remaining after each cleaning rule."""
    raw_lines = read_input(spark, data_dir, INVOICE_LINES)
    return cleaning.build_cleaning_audit(raw_lines, cleaning.clean_lines(raw_lines))


def ingestion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned, RFM and daily sales tables, and return the cleaned table."""
    raw_lines = spark.read.parquet(get_input_path(data_dir, INVOICE_LINES))
    return ingestion.run(Warehouse.scratch(spark), raw_lines)


def run_all_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the six batch stages and return each stage's status, row count and duration."""
    stage_results = full_run.run(
        Warehouse.scratch(spark), get_input_path(data_dir, INVOICE_LINES)
    )
    return stage_results.drop("inputs", "error")


def _load_feed_batches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return cut_by_arrival(read_input(spark, data_dir, INVOICE_FEED))


def merge_feed_into_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the history and return daily line counts, insert counts and revenue."""
    warehouse = build_warehouse_with_history(spark, data_dir)
    before = warehouse.read(tables.CLEANED_LINES).groupBy("invoice_date").count()
    for batch in _load_feed_batches(spark, data_dir):
        merge_delivery(warehouse, batch)
    after = (
        warehouse.read(tables.CLEANED_LINES)
        .groupBy("invoice_date")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("total_amount").cast("double").alias("revenue"),
        )
    )
    inserted_count = F.col("line_count") - F.zeroifnull("count")
    return after.join(before, "invoice_date", "left").select(
        "invoice_date", "line_count", inserted_count.alias("inserted_lines"), "revenue"
    )


def upsert_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily sales for each feed batch and return the table with each day's change type."""
    warehouse = build_warehouse_with_history(spark, data_dir)
    before = after = refresh.daily_sales(warehouse)
    for batch in _load_feed_batches(spark, data_dir):
        merge_delivery(warehouse, batch)
        after = refresh.daily_sales(warehouse)
    previous_revenue = F.col("earlier_y")
    change_type = F.when(previous_revenue.isNull(), "inserted").when(
        previous_revenue != F.col("y"), "updated"
    )
    return after.join(
        before.select("ds", F.col("y").alias("earlier_y")), "ds", "left"
    ).select(*after.columns, change_type.otherwise("unchanged").alias("change_type"))


def upsert_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert RFM scores per feed batch and return them with each customer's previous segment."""
    warehouse = build_warehouse_with_history(spark, data_dir)
    before = after = refresh.rfm_scores(warehouse)
    for batch in _load_feed_batches(spark, data_dir):
        merge_delivery(warehouse, batch)
        after = refresh.rfm_scores(warehouse)
    previous_segments = before.select(
        "customer_id", F.col("segment").alias("previous_segment")
    )
    return after.join(previous_segments, "customer_id", "left")
