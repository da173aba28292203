from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import collect_column
from tillroll.session import CHECKPOINT_DIR_KEY, make_scratch_path, get_checkpoint_dir
from tillroll.sources import warehouse as warehouses
from tillroll.sources.table import Table
from tillroll.sources.warehouse import Commit, MissingTableError

LOG = Table("log", {"id": "bigint"})
PRICES = Table("prices", {"code": "string", "price": "int"}, key=("code",))


def create_prices_df(spark, price_by_code):
    return spark.createDataFrame(price_by_code.items(), PRICES.ddl)


def test_replace_does_not_affect_existing_readers(spark, warehouse):
    original_df = warehouse.replace(LOG, spark.range(2))
    warehouse.replace(LOG, spark.range(5, 6))
    assert (
        collect_column(original_df, "id"),
        collect_column(warehouse.read(LOG), "id"),
    ) == ([0, 1], [5])
    assert len(warehouse.superseded(LOG)) == 1


def test_failed_write_is_not_visible_to_readers(spark, warehouse):
    failing_df = spark.range(9).select(
        F.expr("if(id < 8, id, raise_error('stop'))").alias("id")
    )
    with pytest.raises(Exception, match="stop"):
        warehouse.replace(LOG, failing_df)
    with pytest.raises(MissingTableError):
        warehouse.read(LOG)
    warehouse.append(LOG, spark.range(1))
    with pytest.raises(Exception, match="stop"):
        warehouse.append(LOG, failing_df)
    assert collect_column(warehouse.read(LOG), "id") == [0]


def test_appends_support_incremental_and_versioned_reads(spark, warehouse):
    for i in range(3):
        warehouse.append(LOG, spark.range(i, i + 1))
    assert collect_column(warehouse.appended_between(LOG, 1, 3), "id") == [1, 2]
    assert collect_column(warehouse.read(LOG, version=2), "id") == [0, 1]
    warehouse.replace(LOG, spark.range(1))
    assert warehouse.appended_between(LOG, 1, 4) is None


@pytest.mark.parametrize("max_upserts, folders", [(16, 3), (2, 1)])
def test_upserts_update_and_delete_by_key(
    spark, warehouse, monkeypatch, max_upserts, folders
):
    monkeypatch.setattr(warehouses, "MAX_UPSERTS", max_upserts)
    warehouse.upsert(PRICES, create_prices_df(spark, {"a": 1, "b": 1, "c": 1, None: 1}))
    warehouse.upsert(
        PRICES,
        create_prices_df(spark, {"a": 2, None: 2}),
        withdrawn=create_prices_df(spark, {"b": 1}),
    )
    warehouse.upsert(
        PRICES, create_prices_df(spark, {"a": 3, "d": 3}), source_version=7
    )
    assert dict(warehouse.read(PRICES).collect()) == {"a": 3, "c": 1, "d": 3, None: 2}
    assert (len(warehouse.folders(PRICES)), warehouse.head(PRICES).source_version) == (
        folders,
        7,
    )


def corrupt_files(folders):
    """Deliberately corrupt the Parquet files in `folders` so that any read of them fails."""
    paths = [path for folder in folders for path in Path(folder).glob("**/*.parquet")]
    assert paths
    for path in paths:
        path.write_bytes(b"x" * path.stat().st_size)


def test_compacted_appends_preserve_version_history(spark, warehouse, monkeypatch):
    monkeypatch.setattr(warehouses, "MAX_CHANGES", 2)
    versions, folder_counts = [], []
    for i in range(10):
        warehouse.append(LOG, spark.range(i, i + 1, numPartitions=1))
        versions.append(warehouse.version(LOG))
        folder_counts.append(len(warehouse.folders(LOG)))
    assert folder_counts == [1, 2, 3, 3, 4, 3, 4, 4, 5, 3]
    corrupt_files(warehouse.superseded(LOG))
    assert collect_column(warehouse.read(LOG), "id") == list(range(10))
    assert collect_column(warehouse.read(LOG, versions[4]), "id") == list(range(5))
    assert collect_column(
        warehouse.appended_between(LOG, versions[2], versions[5]), "id"
    ) == [3, 4, 5]
    assert collect_column(
        warehouse.appended_between(LOG, versions[7], versions[9]), "id"
    ) == [8, 9]


def test_compacting_appends_does_not_read_base_files(spark, warehouse):
    for i in range(4):
        warehouse.append(LOG, spark.range(i, i + 1), source_version=i)
    base_folder = warehouse.folders(LOG)[0]
    corrupt_files([base_folder])
    for _ in range(2):
        warehouse.compact(LOG)
        assert warehouse.folders(LOG)[:-1] == [base_folder]
        assert (warehouse.version(LOG), warehouse.head(LOG).source_version) == (5, 3)
    assert collect_column(warehouse.appended_between(LOG, 1, 5), "id") == [1, 2, 3]
    assert warehouse.appended_between(LOG, 4, 5).isEmpty()


def test_interrupted_compaction_keeps_rows_visible_and_can_be_retried(spark, warehouse):
    for i in range(3):
        warehouse.append(LOG, spark.range(i, i + 1))
    uncommitted_folder = Path(
        warehouse.path(LOG.name), Commit(4, warehouses.CHANGE, 0, first=2).folder
    )
    uncommitted_folder.mkdir()
    assert (collect_column(warehouse.read(LOG), "id"), warehouse.superseded(LOG)) == (
        [0, 1, 2],
        [],
    )
    warehouse.compact(LOG)
    assert collect_column(warehouse.read(LOG), "id") == [0, 1, 2]
    assert len(warehouse.folders(LOG)) == 2 and str(
        uncommitted_folder
    ) in warehouse.superseded(LOG)


def test_compacted_upserts_preserve_commit_order(spark, warehouse, monkeypatch):
    monkeypatch.setattr(warehouses, "MAX_CHANGES", 3)
    table = Table("prices", PRICES.columns, PRICES.key, partition_by=("code",))
    warehouse.upsert(table, create_prices_df(spark, {"a": 1, "b": 1, "c": 1}))
    warehouse.upsert(
        table,
        create_prices_df(spark, {"a": 9, None: 9}),
        withdrawn=create_prices_df(spark, {"b": 1}),
    )
    warehouse.upsert(
        table,
        create_prices_df(spark, {"a": 2}),
        withdrawn=create_prices_df(spark, {"c": 1}),
    )
    warehouse.upsert(table, create_prices_df(spark, {"c": 3}))
    warehouse.upsert(table, create_prices_df(spark, {None: 4}))
    assert len(warehouse.folders(table)) == 3
    corrupt_files(warehouse.superseded(table))
    assert dict(warehouse.read(table).collect()) == {"a": 2, "c": 3, None: 4}
    assert dict(warehouse.read(table, version=2).collect()) == {"a": 9, "c": 1, None: 9}


def test_scratch_path_uses_session_checkpoint_dir(spark):
    assert make_scratch_path(spark, "x").startswith(get_checkpoint_dir(spark))
    stub_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=print
    )
    stub_session = SimpleNamespace(
        conf={CHECKPOINT_DIR_KEY: "hdfs:///shared/"}, sparkContext=stub_context
    )
    assert get_checkpoint_dir(stub_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=stub_context))
