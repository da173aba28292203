"""Joins between a large table and one that is usually, but not always, small enough to broadcast."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Row limits for a broadcast, a summary collected to the driver, and a single array constant.
MAX_BROADCAST_ROWS = 500_000
MAX_SUMMARY_ROWS = 100_000
SETTINGS_PER_PASS = 10_000


def can_broadcast(rows: DataFrame, copies: int = 1) -> bool:
    """Return whether materialized, fixed-width `rows`, repeated `copies` times, can be broadcast."""
    return rows.count() * copies <= MAX_BROADCAST_ROWS


def broadcast_if_small(rows: DataFrame, max_row_count: int) -> DataFrame:
    """Add a broadcast hint to fixed-width `rows` if their known maximum count is within the limit."""
    return F.broadcast(rows) if max_row_count <= MAX_BROADCAST_ROWS else rows


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Left join `rows` to `summary`, an aggregate with one narrow row per join key.

    The summary is evaluated eagerly, once. Without keys it is a single row, added as a constant.
    With keys it is broadcast if small enough, falling back to a shuffle join otherwise.
    """
    spark = rows.sparkSession
    if not keys:
        summary_struct = spark.createDataFrame(
            summary.toArrow(), summary.schema
        ).select(F.struct("*"))
        return rows.withColumn("_summary", summary_struct.scalar()).select(
            *rows.columns, "_summary.*"
        )
    collected = summary.limit(MAX_SUMMARY_ROWS + 1).toArrow()
    if collected.num_rows <= MAX_SUMMARY_ROWS:
        summary = F.broadcast(spark.createDataFrame(collected, summary.schema))
    return rows.join(summary, list(keys), "left")


def cross_join_settings(rows: DataFrame, settings: DataFrame) -> DataFrame:
    """Cross join `rows` with `settings`, such as saved scenarios or date ranges.

    The fixed-width settings are passed as an array constant to avoid shuffling `rows`. If there
    are too many for one array, they are applied in batches.
    """
    num_batches = max(1, math.ceil(settings.count() / SETTINGS_PER_PASS))
    batch_id = F.pmod(F.xxhash64(*settings.columns), F.lit(num_batches))
    batches = (
        settings.filter(batch_id == i).agg(F.collect_list(F.struct("*"))).scalar()
        for i in range(num_batches)
    )
    return reduce(
        DataFrame.union, (rows.select("*", F.inline(batch)) for batch in batches)
    )


def null_safe_semi_join(
    rows: DataFrame, lookup: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the `rows` that match a `lookup` row on `columns`, using null-safe equality."""
    lookup = lookup.select(*columns).distinct()
    return rows.alias("ours").join(
        lookup.alias("theirs"), _null_safe_join_conditions(columns), "left_semi"
    )


def prefilter_by_hash(
    new: DataFrame, existing: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Select `columns` from the `existing` rows that may match a materialized `new` row.

    If `new` is small enough, its hashes are broadcast to filter the existing rows.
    """
    existing = existing.select(*columns)
    if can_broadcast(new):
        hashes = F.broadcast(new.select(F.xxhash64(*columns).alias("_hash")))
        existing = existing.join(
            hashes, F.xxhash64(*columns) == F.col("_hash"), "left_semi"
        )
    return existing


def null_safe_anti_join(
    new: DataFrame, existing: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the materialized `new` rows with no null-safe match in `existing` on `columns`.

    An anti-join cannot broadcast its left side, so `existing` is prefiltered to reduce the shuffle.
    """
    existing = prefilter_by_hash(new, existing, columns)
    return new.alias("ours").join(
        existing.alias("theirs"), _null_safe_join_conditions(columns), "left_anti"
    )


def _null_safe_join_conditions(columns: Sequence[str]) -> list[Column]:
    return [
        F.col(f"ours.{name}").eqNullSafe(F.col(f"theirs.{name}")) for name in columns
    ]
