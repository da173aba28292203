"""Streaming queries that process all available raw input and return the resulting table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.jobs import drift, refresh, tables
from tillroll.operators.rfm import with_recency
from tillroll.plans.inventory import compute_reorder_levels
from tillroll.plans.lines import load_clean_history, build_warehouse_with_history
from tillroll.sources.inputs import (
    INVOICE_FEED,
    INVOICE_LINES,
    STOCK_COUNTS,
    stream_input,
)
from tillroll.sources.warehouse import Warehouse
from tillroll.streaming import lines, stock_alerts


def _refresh_table_from_stream(
    warehouse: Warehouse, stream: DataFrame, refresh_fn: lines.RefreshFn
) -> DataFrame:
    lines.process_available_lines(warehouse, stream, [refresh_fn])
    return refresh_fn(warehouse)


def stream_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate the feed's invoice lines as they arrive."""
    feed = stream_input(spark, data_dir, INVOICE_FEED)
    return lines.process_available_lines(Warehouse.scratch(spark), feed).drop(
        "year", "month", "day_of_week"
    )


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh daily revenue per country from the streaming feed."""
    feed = stream_input(spark, data_dir, INVOICE_FEED)
    return _refresh_table_from_stream(
        Warehouse.scratch(spark), feed, refresh.country_daily_sales
    )


def stream_customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh each customer's recency, frequency and monetary value from streamed invoice lines.

    Recency is computed at read time because each new sale can change it for every customer.
    """
    sales = stream_input(spark, data_dir, INVOICE_LINES)
    totals = _refresh_table_from_stream(
        Warehouse.scratch(spark), sales, refresh.customer_totals
    )
    return with_recency(totals).select(
        "customer_id",
        "last_purchase",
        "recency",
        "frequency",
        F.col("monetary").cast("double"),
    )


def stream_customer_lapses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect customer lapses (90 days without a purchase) and reactivations from streamed lines."""
    sales = stream_input(spark, data_dir, INVOICE_LINES)
    return _refresh_table_from_stream(
        Warehouse.scratch(spark), sales, refresh.customer_lapses
    )


def stream_reorder_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh demand statistics and reorder points as the feed is merged into the history."""
    feed = stream_input(spark, data_dir, INVOICE_FEED)
    return _refresh_table_from_stream(
        build_warehouse_with_history(spark, data_dir), feed, refresh.reorder_points
    )


def stream_line_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each week of the feed for drift against the sales history baseline."""
    warehouse = Warehouse.scratch(spark)
    drift.set_line_baseline(warehouse, load_clean_history(spark, data_dir))
    feed = stream_input(spark, data_dir, INVOICE_FEED)
    return _refresh_table_from_stream(warehouse, feed, refresh.weekly_line_drift)


def stream_stock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each streamed stock count near or below the product's reorder point."""
    warehouse = Warehouse.scratch(spark)
    reorder_levels = warehouse.replace(
        tables.REORDER_POINTS, compute_reorder_levels(spark, data_dir)
    )
    stock_counts = stream_input(spark, data_dir, STOCK_COUNTS)
    stock_alerts.start(warehouse, stock_counts, reorder_levels).awaitTermination()
    return stock_alerts.read(warehouse)
