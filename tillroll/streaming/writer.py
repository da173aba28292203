"""Shared checkpoint and trigger configuration for streaming queries."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tillroll.sources.warehouse import Warehouse


def build_checkpointed_writer(
    stream_df: DataFrame,
    warehouse: Warehouse,
    checkpoint_name: str,
    trigger_interval: str | None = None,
) -> DataStreamWriter:
    """Build a stream writer that resumes from the named checkpoint in the warehouse.

    With a `trigger_interval`, such as "10 minutes", the query runs until stopped. Otherwise, it
    processes all available data and terminates.
    """
    writer = stream_df.writeStream.option(
        "checkpointLocation", warehouse.path(f"_streams/{checkpoint_name}")
    )
    if trigger_interval:
        return writer.trigger(processingTime=trigger_interval)
    return writer.trigger(availableNow=True)
