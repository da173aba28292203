"""Daily time series and their rolling features.

A series table has key columns, the date `ds` and the value `y`, and contains only days with sales.
Without keys it is a single series for the whole business. Each series has at most one row per
calendar day, so window partitions stay small regardless of the number of invoice lines.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

LAGS = (1, 7, 30)


def compute_daily_totals(
    lines: DataFrame, keys: Sequence[str] = (), measure: str = "total_amount"
) -> DataFrame:
    """Compute `y`, the exact sum of `measure`, and `line_count` per series and day.

    Lines with a null key are dropped.
    """
    valid_lines = lines.dropna(subset=list(keys)) if keys else lines
    return valid_lines.groupBy(*keys, F.col("invoice_date").alias("ds")).agg(
        F.sum(measure).alias("y"), F.count("*").alias("line_count")
    )


def daily_sales(
    lines: DataFrame, keys: Sequence[str] = (), measure: str = "total_amount"
) -> DataFrame:
    """Aggregate cleaned lines into a daily series table of revenue or another `measure`."""
    return compute_daily_totals(lines, keys, measure).select(
        *keys, "ds", F.col("y").cast("double")
    )


def with_rolling_statistics(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add rolling 7- and 30-row means and a 7-row standard deviation, allowing partial windows."""
    week_window = _date_ordered_window(keys).rowsBetween(-6, 0)
    month_window = _date_ordered_window(keys).rowsBetween(-29, 0)
    return series.withColumns(
        {
            "rolling_7d_mean": F.avg("y").over(week_window),
            "rolling_30d_mean": F.avg("y").over(month_window),
            "rolling_7d_std": F.coalesce(
                F.stddev_samp("y").over(week_window), F.lit(0.0)
            ),
        }
    )


def with_lags(
    series: DataFrame, keys: Sequence[str] = (), lags: Sequence[int] = LAGS
) -> DataFrame:
    """Add `y` lagged by k rows for each k in `lags`.

    The first k rows are backfilled with the first `y`. The lag is null if the series has k rows
    or fewer.
    """
    window = _date_ordered_window(keys)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_count = F.count("*").over(unbounded_window)
    first_value = F.first("y").over(unbounded_window)
    return series.withColumns(
        {
            f"lag_{k}": F.coalesce(
                F.lag("y", k).over(window), F.when(row_count > k, first_value)
            )
            for k in lags
        }
    )


def with_rolling_features(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add rolling statistics and lag features, which share a single sort."""
    return with_lags(with_rolling_statistics(series, keys), keys)


def _date_ordered_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("ds")
