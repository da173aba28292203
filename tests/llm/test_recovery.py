"""Tests for operator recovery from lost shuffle output and partial writes."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, collect_column, get_test_data_dir
from tillroll.llm import files, queries
from tillroll.session import materialize
from tillroll.sources.table import Table
from tillroll.sources.warehouse import MissingTableError


def simulate_shuffle_output_loss(spark, first_shuffle_id: int) -> int:
    """Simulate executor loss by removing every second map output, and return the number removed."""
    sc = spark.sparkContext._jsc.sc()
    statuses = sc.env().mapOutputTracker().shuffleStatuses()
    shuffle_server_id = sc.env().blockManager().shuffleServerId()
    n_removed = 0
    for status in map(statuses.get, range(first_shuffle_id, sc.newShuffleId())):
        for map_index in range(
            0, len(status.get().mapStatuses()) if status.isDefined() else 0, 2
        ):
            status.get().removeMapOutput(map_index, shuffle_server_id)
            n_removed += 1
    return n_removed


@pytest.mark.parametrize(
    "query",
    [
        queries.token_stream,
        queries.repeated_words,
        queries.source_mix,
        queries.archive_round_trip,
        queries.near_duplicate_groups,
        queries.repeated_bytes,
        queries.embedding_groups,
    ],
)
def test_result_is_unchanged_after_partial_shuffle_recomputation(
    spark, many_partitions, monkeypatch, query
):
    data_dir = get_test_data_dir("sf0.001")
    baseline = query(spark, data_dir)
    expected, original_checkpoint = baseline.toArrow(), type(baseline).checkpoint
    first_shuffle_id = spark.sparkContext._jsc.sc().newShuffleId()

    def checkpoint_after_shuffle_loss(df):
        nonlocal first_shuffle_id
        original_checkpoint(df)
        lost_output_counts.append(simulate_shuffle_output_loss(spark, first_shuffle_id))
        first_shuffle_id = spark.sparkContext._jsc.sc().newShuffleId()
        return original_checkpoint(df)

    lost_output_counts = []
    monkeypatch.setattr(type(baseline), "checkpoint", checkpoint_after_shuffle_loss)
    assert_same_rows(materialize(query(spark, data_dir)), expected)
    assert sum(lost_output_counts) > 0


def test_failed_write_is_not_visible_and_can_be_retried(spark, tmp_path):
    manifest = Table("manifest", {"id": "bigint"})
    output_dir = str(tmp_path)
    failing_df = spark.range(9).select(
        F.expr("if(id < 8, id, raise_error('stop'))").alias("id")
    )
    with pytest.raises(Exception, match="stop"):
        files.commit_manifest(failing_df, output_dir, manifest)
    with pytest.raises(MissingTableError):
        files.read_manifest(spark, output_dir, manifest)
    files.commit_manifest(spark.range(2), output_dir, manifest)
    with pytest.raises(FileExistsError):
        files.commit_manifest(spark.range(3), output_dir, manifest)
    assert collect_column(files.read_manifest(spark, output_dir, manifest), "id") == [
        0,
        1,
    ]
