"""Incrementally update the warehouse from a stream of raw invoice lines.

Lines and their duplicates can arrive arbitrarily late, so a watermark cannot safely evict
deduplication state. To avoid keeping every line in the state store, each micro-batch is merged
against the stored lines for the affected dates, and the derived tables are then refreshed
incrementally. Both steps are idempotent, so a batch replayed after a restart is not double-counted.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillroll.jobs import tables
from tillroll.jobs.deliveries import merge_delivery
from tillroll.sources.warehouse import Warehouse
from tillroll.streaming.writer import build_checkpointed_writer

# A refresh function from `tillroll.jobs.refresh`.
RefreshFn = Callable[[Warehouse], DataFrame]


def start(
    warehouse: Warehouse,
    raw_df: DataFrame,
    refresh_fns: Sequence[RefreshFn] = (),
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start merging `raw_df` into the cleaned table, running `refresh_fns` after each batch."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        merge_delivery(warehouse, batch_df)
        for refresh_fn in refresh_fns:
            refresh_fn(warehouse)

    return (
        build_checkpointed_writer(raw_df, warehouse, "lines", trigger_interval)
        .foreachBatch(process_batch)
        .start()
    )


def process_available_lines(
    warehouse: Warehouse, raw_df: DataFrame, refresh_fns: Sequence[RefreshFn] = ()
) -> DataFrame:
    """Process all currently available input and return the cleaned table."""
    start(warehouse, raw_df, refresh_fns).awaitTermination()
    if not warehouse.exists(tables.CLEANED_LINES):
        warehouse.save_records(tables.CLEANED_LINES, [])
    return warehouse.read(tables.CLEANED_LINES)
