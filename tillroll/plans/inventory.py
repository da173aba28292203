"""Inventory queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.jobs import dashboard, forecast
from tillroll.jobs import inventory as inventory_jobs
from tillroll.operators import inventory
from tillroll.operators.inventory import PRODUCT
from tillroll.operators.reports import stock
from tillroll.plans.lines import (
    load_clean_feed,
    load_clean_history,
    build_warehouse_with_history,
)
from tillroll.session import materialize_columnar
from tillroll.sources.inputs import STOCK_COUNTS, WHAT_IF_SCENARIOS, read_input
from tillroll.sources.warehouse import Warehouse


def daily_product_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily units sold per product, the basis for all reorder recommendations."""
    return inventory.daily_product_demand(load_clean_history(spark, data_dir))


def compute_reorder_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute demand statistics and reorder levels per product, without priority ranking."""
    demand = daily_product_demand(spark, data_dir)
    return inventory.with_reorder_levels(inventory.demand_stats(demand))


def compute_levels_with_stock_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reorder levels with stock status based on the latest stock counts."""
    stock_counts = read_input(spark, data_dir, STOCK_COUNTS)
    return inventory.with_counted_stock(
        compute_reorder_levels(spark, data_dir), stock_counts
    )


def inventory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned table, then write and return reorder recommendations per product."""
    return inventory_jobs.run(build_warehouse_with_history(spark, data_dir))


def inventory_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inventory dashboard's product counts by stock status."""
    warehouse = Warehouse.scratch(spark)
    inventory_jobs.store_recommendations(warehouse, load_clean_history(spark, data_dir))
    return dashboard.inventory_page(warehouse)["headline"]


def reorder_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the reorder CSV for 20% higher demand and a 10-day lead time, and read it back."""
    reorder_levels = compute_reorder_levels(spark, data_dir)
    return inventory_jobs.export_reorder_list(Warehouse.scratch(spark), reorder_levels)


def stock_status_from_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's reorder status based on its latest stock count."""
    return compute_levels_with_stock_counts(spark, data_dir).select(
        *PRODUCT,
        "reorder_point",
        "eoq",
        "current_stock",
        "stock_source",
        "stock_status",
    )


def top_priority_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 80 products by reorder priority."""
    stats = inventory.product_stats(load_clean_history(spark, data_dir))
    return stock.top_priority_products(inventory.reorder_recommendations(stats))


def inventory_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute safety stock and reorder point per product for each saved scenario."""
    scenarios = read_input(spark, data_dir, WHAT_IF_SCENARIOS)
    return inventory.under_scenarios(
        compute_reorder_levels(spark, data_dir), scenarios
    ).select(
        "scenario_id",
        *PRODUCT,
        "adj_avg_daily",
        "adj_safety_stock",
        "adj_reorder_point",
        "reorder_point",
        "eoq",
        "stock_status",
    )


def what_if_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average change in reorder points for each saved scenario."""
    scenarios = read_input(spark, data_dir, WHAT_IF_SCENARIOS)
    return inventory.what_if_impact(compute_reorder_levels(spark, data_dir), scenarios)


def product_forecast_reorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a reorder plan per stock code from its demand forecast and stock counts."""
    warehouse = Warehouse.scratch(spark)
    required_columns = ("stock_code", "invoice_date", "quantity", "total_amount")
    lines = materialize_columnar(
        load_clean_history(spark, data_dir).select(*required_columns)
    )
    forecast.forecast_product_demand(warehouse, lines)
    stock_counts = read_input(spark, data_dir, STOCK_COUNTS)
    return inventory_jobs.plan_from_forecast(warehouse, lines, stock_counts)


def reorder_service_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether historical reorder points cover 95% of the feed's lead-time windows."""
    cutoff_date = (
        load_clean_history(spark, data_dir).agg(F.max("invoice_date")).first()[0]
    )
    reorder_levels = compute_reorder_levels(spark, data_dir)
    return inventory.service_levels(
        reorder_levels, load_clean_feed(spark, data_dir), cutoff_date
    )
