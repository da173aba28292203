"""Exact ranks and running totals over tables of any size.

A window over a whole table, or over a few large groups, would run in only a few tasks. These
operators instead range-partition on the full sort key, compute within each partition, and add a
per-partition offset. Range bounds are sampled, so the partitions are materialized before they are
read twice.

`by` lists the grouping columns, which must be non-null.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.joins import join_summary
from tillroll.session import materialize

SortOrder = Sequence[Column | str]


def with_position(
    df: DataFrame, order_by: SortOrder, by: Sequence[str] = ()
) -> DataFrame:
    """Add `position`, the 1-based row number within the group, and `population`, the group size."""
    partitioned = materialize(
        df.repartitionByRange(*by, *order_by)
        .sortWithinPartitions(*by, *order_by)
        .withColumns(
            {"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )
    group_window = Window.partitionBy(*by)
    preceding_count = F.sum("size").over(group_window.orderBy("_range")) - F.col("size")
    offsets = (
        partitioned.groupBy(*by, "_range")
        .agg(F.count("*").alias("size"), F.min("_row").alias("first_row"))
        .select(
            *by,
            "_range",
            (preceding_count + 1 - F.col("first_row")).alias("_offset"),
            F.sum("size").over(group_window).alias("population"),
        )
    )
    return join_summary(partitioned, offsets, [*by, "_range"]).select(
        *df.columns, (F.col("_row") + F.col("_offset")).alias("position"), "population"
    )


def with_running_totals(
    df: DataFrame,
    order_by: SortOrder,
    weight_cols: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive running total `running_w` and group total `total_w` for each weight `w`.

    `order_by` must be unique within each group, as it is after counting rows per value. Weights
    are integers or doubles, and nulls count as 0.
    """
    sorted_df = df.repartitionByRange(*by, *order_by).sortWithinPartitions(
        *by, *order_by
    )
    partitioned = materialize(
        _with_partition_running_totals(sorted_df, weight_cols, by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy(*by, "_range")
        .agg(*(F.sum(w).alias(w) for w in weight_cols))
        .select(
            *by,
            "_range",
            *(
                F.coalesce(F.sum(w).over(preceding_window), F.lit(0)).alias(
                    f"_before_{w}"
                )
                for w in weight_cols
            ),
            *(F.sum(w).over(group_window).alias(f"total_{w}") for w in weight_cols),
        )
    )
    return join_summary(partitioned, offsets, [*by, "_range"]).select(
        *df.columns,
        *(
            (F.col(f"_before_{w}") + F.col(f"_within_{w}")).alias(f"running_{w}")
            for w in weight_cols
        ),
        *(f"total_{w}" for w in weight_cols),
    )


def _with_partition_running_totals(
    sorted_df: DataFrame, weight_cols: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Add `_within_w`, the running total of each weight `w` within its partition and group.

    A window cannot be told that the rows are already partitioned and sorted, and would shuffle and
    sort them again.
    """
    cumsum_cols = [f"_within_{w}" for w in weight_cols]

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_row = None
        for batch in filter(len, batches):
            group_changed = np.zeros(len(batch) - 1, bool)
            for name in by:
                group_changed |= np.asarray(
                    pc.not_equal(batch[name][1:], batch[name][:-1])
                )
            continues_group = last_row is not None and all(
                last_row[name][0] == batch[name][0] for name in by
            )
            for name in cumsum_cols:
                values = batch[name].to_numpy().copy()
                values[0] += last_row[name][0].as_py() if continues_group else 0
                for group in np.split(values, np.flatnonzero(group_changed) + 1):
                    np.cumsum(group, out=group)
                batch = batch.set_column(
                    batch.schema.get_field_index(name), name, pa.array(values)
                )
            last_row = batch[-1:]
            yield batch

    zero = F.lit(0).cast("long")
    initialized = sorted_df.withColumns(
        {name: F.coalesce(w, zero) for name, w in zip(cumsum_cols, weight_cols)}
    )
    return initialized.mapInArrow(accumulate, initialized.schema)


def select_rows_at_positions(
    df: DataFrame,
    value: str,
    tie_breaker: str,
    positions: Callable[[Column], Column],
    by: Sequence[str],
) -> DataFrame:
    """Select the rows at a few positions in each group's ascending order, without a full sort.

    `positions` maps a group's size to an array of 1-based positions; a row is returned once per
    matching entry. Counts per logarithmic bucket of `value` identify the buckets containing those
    rows, and only those buckets are ranked. Any value range yields at most a few thousand buckets.
    """
    bucketed = df.withColumn(
        "_bucket", F.floor(F.asinh(F.col(value).cast("float")) * 128)
    )
    bucket_keys = [*by, "_bucket"]
    group_window = Window.partitionBy(*by)
    bucket_counts = (
        bucketed.groupBy(*bucket_keys)
        .count()
        .withColumns(
            {
                "earlier": F.sum("count").over(group_window.orderBy("_bucket"))
                - F.col("count"),
                "population": F.sum("count").over(group_window),
            }
        )
    )
    relative_positions = F.transform(
        positions(F.col("population")), lambda pos: pos - F.col("earlier")
    )
    bucket_positions = F.filter(
        relative_positions, lambda pos: pos.between(1, F.col("count"))
    )
    target_buckets = bucket_counts.select(
        *bucket_keys, bucket_positions.alias("_places")
    ).filter(F.size("_places") > 0)
    candidates = join_summary(bucketed, target_buckets, bucket_keys).filter(
        F.col("_places").isNotNull()
    )
    return (
        with_position(candidates, [value, tie_breaker], bucket_keys)
        .withColumn("_place", F.explode("_places"))
        .filter(F.col("_place") == F.col("position"))
        .select(*df.columns)
    )


def with_average_rank(df: DataFrame, value: Column, rank_col: str) -> DataFrame:
    """Add the descending rank of a non-null `value`; ties get the average of their ranks."""
    keyed = df.withColumn("_value", value)
    tie_counts = keyed.groupBy("_value").agg(F.count("*").alias("ties"))
    ranks = with_running_totals(tie_counts, [F.desc("_value")], ["ties"]).select(
        "_value", (F.col("running_ties") - (F.col("ties") - 1) / 2).alias(rank_col)
    )
    return keyed.join(ranks, "_value").select(*df.columns, rank_col)


def select_top_rows(
    df: DataFrame, order_by: SortOrder, limit: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top `limit` rows by `order_by`, overall or per group, numbered by `list_rank`.

    Each task keeps only its local top rows, so only those are shuffled.
    """
    candidates = df if by else df.orderBy(*order_by).limit(limit)
    list_rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    other_cols = [name for name in df.columns if name not in by]
    ranked = candidates.select(*by, list_rank.alias("list_rank"), *other_cols)
    return ranked.filter(F.col("list_rank") <= limit)


def seeded_random_order(key: str, salt: str, seed: int) -> SortOrder:
    """Return a pseudo-random sort order for unique keys that is independent of partitioning."""
    return [F.xxhash64(F.lit(salt), F.lit(seed), key), key]
