from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import collect_column, to_sorted_pandas
from tillroll.operators import joins, ranking
from tillroll.operators.histogram import histogram

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def skewed():
    rng = np.random.default_rng(1)
    return pd.DataFrame(
        {
            "id": np.arange(900),
            "group": rng.choice(["hot", "warm", "cold"], 900, p=[0.8, 0.19, 0.01]),
            "value": np.where(rng.random(900) < 0.4, 7, rng.integers(0, 300, 900)),
        }
    )


@pytest.mark.parametrize("summary_limit", [joins.MAX_SUMMARY_ROWS, 1])
def test_positions_continue_across_range_partitions(
    spark, skewed, monkeypatch, summary_limit
):
    monkeypatch.setattr(joins, "MAX_SUMMARY_ROWS", summary_limit)
    df = spark.createDataFrame(skewed)
    ranked = to_sorted_pandas(
        ranking.with_position(df, [F.desc("value"), "id"], ["group"]), "id"
    )
    groups = skewed.groupby("group")["value"]
    assert list(ranked.position) == list(groups.rank(method="first", ascending=False))
    assert list(ranked.population) == list(groups.transform("size"))


def test_running_totals_continue_across_range_partitions(spark, skewed):
    df = spark.createDataFrame(skewed)
    totals = to_sorted_pandas(
        ranking.with_running_totals(df, ["id"], ["value"], ["group"]), "id"
    )
    assert list(totals.running_value) == list(skewed.groupby("group").value.cumsum())
    assert list(totals.total_value) == list(
        skewed.groupby("group").value.transform("sum")
    )


def test_running_totals_continue_across_batches_and_skip_nulls(spark):
    df = spark.range(120_000).selectExpr(
        "id",
        "id div 50000 AS group",
        "2000000000 AS large",
        "if(id % 2 = 0, 0.5D, NULL) AS half",
    )
    totals = to_sorted_pandas(
        ranking.with_running_totals(df, ["id"], ["large", "half"], ["group"]), "id"
    )
    assert list(totals.running_large) == list((totals.id % 50_000 + 1) * 2_000_000_000)
    assert list(totals.running_half) == list((totals.id % 50_000 // 2 + 1) / 2)


def test_ties_get_average_rank(spark, skewed):
    ranked_df = ranking.with_average_rank(
        spark.createDataFrame(skewed), F.col("value"), "rank"
    )
    assert collect_column(ranked_df, "rank", "id") == list(
        skewed.value.rank(ascending=False)
    )


def test_cross_join_applies_all_settings_across_multiple_passes(spark, monkeypatch):
    monkeypatch.setattr(joins, "SETTINGS_PER_PASS", 2)
    pairs = joins.cross_join_settings(
        spark.range(3), spark.range(5).toDF("setting")
    ).collect()
    assert sorted(map(tuple, pairs)) == [
        (row, setting) for row in range(3) for setting in range(5)
    ]


@pytest.mark.parametrize("broadcast_limit", [joins.MAX_BROADCAST_ROWS, 0])
def test_null_safe_anti_join_handles_hash_collisions(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_limit)
    new_df = spark.createDataFrame(
        [("x", None), (None, "x"), (None, None)], "a string, b string"
    )
    existing_df = spark.createDataFrame([("x", None), (None, None)], new_df.schema)
    assert [
        tuple(row)
        for row in joins.null_safe_anti_join(new_df, existing_df, "ab").collect()
    ] == [(None, "x")]


def compute_histogram(spark, values, data_type, num_bins):
    df = spark.createDataFrame(
        [(v, 1) for v in values], f"value {data_type}, weight int"
    )
    return to_sorted_pandas(histogram(df, num_bins, "rows"), "bin_no")


def test_bins_include_lower_edge_and_last_bin_includes_upper_edge(spark):
    values = ["0.1", "0.3", "0.7", "1.1"]
    expected = [1, 1, 0, 1, 1]
    assert (
        list(compute_histogram(spark, map(Decimal, values), "decimal(38,4)", 5).rows)
        == expected
    )
    assert (
        list(compute_histogram(spark, map(float, values), "double", 5).rows) == expected
    )


def test_constant_and_empty_histograms(spark):
    assert compute_histogram(spark, [4, 4], "bigint", 5).values.tolist() == [
        [1, 4, 4, 2]
    ]
    assert compute_histogram(spark, [], "bigint", 5).empty
