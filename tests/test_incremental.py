from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tests.support import collect_column
from tillroll.jobs import tables
from tillroll.jobs.ingestion import write_cleaned_lines
from tillroll.operators.cleaning import clean_lines
from tillroll.sources.inputs import STOCK_COUNTS, stream_files
from tillroll.streaming import stock_alerts


def test_alert_stream_emits_no_duplicates_after_restart(spark, warehouse, tmp_path):
    reorder_points_df = spark.sql(
        "SELECT 'A' AS stock_code, 'Mug' AS description, 10 AS reorder_point"
    )
    source_path = str(tmp_path / "counts")
    for count_id, on_hand in enumerate([15, 16, -1]):
        rows = [(count_id, "A", datetime(2024, 1, 9 - count_id), on_hand)]
        spark.createDataFrame(rows, STOCK_COUNTS.ddl).write.parquet(
            source_path, mode="append"
        )
        counts_stream = stream_files(spark, source_path, STOCK_COUNTS)
        stock_alerts.start(
            warehouse, counts_stream, reorder_points_df
        ).awaitTermination()
    assert collect_column(stock_alerts.read(warehouse), "count_id") == [0, 2]
