"""Time series packed into one row per series.

A history holds the series keys, a sorted `days` array and the matching `values`. Array length is
bounded by the date range, so high-volume products do not produce oversized rows. Packing is the
only shuffle needed for fitting and forecasting; all later steps operate row by row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import following_days
from tillroll.operators.joins import join_summary
from tillroll.session import repartition_for_parallelism
from tillroll.settings import HORIZON_DAYS


def pack_histories(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Collect the non-missing observations of each series into one history row."""
    points = F.sort_array(
        F.collect_list(F.struct("ds", F.col("y").cast("double").alias("y")))
    )
    observations = series.select(*keys, "ds", "y").dropna(subset=["ds", "y"])
    return (
        (repartition_for_parallelism(observations, *keys) if keys else observations)
        .groupBy(*keys)
        .agg(points["ds"].alias("days"), points["y"].alias("values"))
        .filter(F.size("days") > 0)
    )


def first_day() -> Column:
    """Return the first day of a history."""
    return F.element_at("days", 1)


def last_day() -> Column:
    """Return the last day of a history."""
    return F.element_at("days", -1)


def with_date_range(histories: DataFrame) -> DataFrame:
    """Add each history's number of days, first day and last day."""
    return histories.withColumns(
        {
            "n_days": F.size("days").cast("bigint"),
            "first_day": first_day(),
            "last_day": last_day(),
        }
    )


def fill_missing_days(histories: DataFrame) -> DataFrame:
    """Fill missing days with 0, from each history's first day to the latest day in any history."""

    def pad_with_zeros(value: Column, index: Column) -> Column:
        next_sale_date = F.coalesce(F.get("days", index + 1), F.date_add("_end", 1))
        gap_days = F.datediff(next_sale_date, F.get("days", index)) - 1
        return F.concat(F.array(value), F.array_repeat(F.lit(0.0), gap_days))

    return (
        join_summary(histories, histories.agg(F.max(last_day()).alias("_end")))
        .withColumn("values", F.flatten(F.transform("values", pad_with_zeros)))
        .withColumn("days", F.sequence(first_day(), F.col("_end")))
        .drop("_end")
    )


def build_future_calendar(
    histories: DataFrame, horizon: int = HORIZON_DAYS, include_history: bool = True
) -> DataFrame:
    """Return one (ds, y) row per `horizon` day, with null `y`, and optionally per history day."""
    days = following_days(last_day(), horizon)
    values = F.array().cast("array<double>")
    if include_history:
        days = F.concat("days", days)
        values = F.col("values")
    other_cols = [name for name in histories.columns if name not in ("days", "values")]
    return histories.select(
        *other_cols, F.inline(F.arrays_zip(days, values)).alias("ds", "y")
    )
