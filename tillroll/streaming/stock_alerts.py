"""Emit an alert for every incoming stock count that is at or near a product's reorder point.

Each count is evaluated independently, so the query is stateless. Spark's file sink appends each
alert exactly once.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillroll.jobs.tables import STOCK_ALERTS
from tillroll.operators.inventory import stock_alerts
from tillroll.sources.warehouse import Warehouse
from tillroll.streaming.writer import build_checkpointed_writer


def start(
    warehouse: Warehouse,
    stock_counts_df: DataFrame,
    reorder_levels_df: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that checks streaming stock counts against static reorder levels."""
    alerts_df = STOCK_ALERTS.conform(stock_alerts(stock_counts_df, reorder_levels_df))
    writer = build_checkpointed_writer(
        alerts_df, warehouse, STOCK_ALERTS.name, trigger_interval
    )
    return writer.start(warehouse.path(STOCK_ALERTS.name), "parquet")


def read(warehouse: Warehouse) -> DataFrame:
    """Read all alerts written so far."""
    return warehouse.spark.read.schema(STOCK_ALERTS.ddl).parquet(
        warehouse.path(STOCK_ALERTS.name)
    )
