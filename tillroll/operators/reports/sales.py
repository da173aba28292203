"""Sales reports on cleaned invoice lines.

Reports that take `periods` (period_id, start_date, end_date) compute all of those date ranges in
one pass. Both bounds are inclusive, a null bound is open-ended, and ranges may overlap.
"""

from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import (
    MONTH_NAMES,
    day_name,
    month_name,
    timestamp_literal,
    week_end,
)
from tillroll.functions.numbers import integer_divide
from tillroll.operators.histogram import histogram
from tillroll.operators.joins import join_summary, cross_join_settings
from tillroll.operators.ranking import select_top_rows, with_running_totals
from tillroll.operators.timeseries import compute_daily_totals
from tillroll.session import materialize

# For each revenue trend granularity, a function that maps a date to the last day of its period.
PERIOD_ENDS = {"day": lambda day: day, "week": week_end, "month": F.last_day}

# HyperLogLog sketches use 2 ** 14 registers, for a standard error of 0.8%.
SKETCH_BITS = 14


def filter_by_date_range(
    lines: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return invoice lines dated from `start` to `end`, inclusive.

    Filters on year and month as well as the timestamp to enable partition pruning.
    """
    month_index = F.col("year") * 12 + F.col("month")
    invoice_ts = F.col("invoice_ts")
    if start:
        start_ts = timestamp_literal(datetime.combine(start, time.min))
        lines = lines.filter(
            (month_index >= start.year * 12 + start.month) & (invoice_ts >= start_ts)
        )
    if end:
        end_ts = timestamp_literal(datetime.combine(end, time.max))
        lines = lines.filter(
            (month_index <= end.year * 12 + end.month) & (invoice_ts <= end_ts)
        )
    return lines


def _join_periods(lines: DataFrame, periods: DataFrame) -> DataFrame:
    day = F.col("invoice_date")
    in_period = day.between(F.coalesce("start_date", day), F.coalesce("end_date", day))
    return cross_join_settings(
        lines, periods.select("period_id", "start_date", "end_date")
    ).filter(in_period)


def _aggregate_by_day(lines: DataFrame, *columns: str) -> DataFrame:
    """Pre-aggregate lines by day and `columns` to reduce the rows cross joined with the periods."""
    return lines.groupBy("invoice_date", *columns).agg(
        F.sum("total_amount").alias("total_amount"), F.count("*").alias("line_count")
    )


def _total_revenue() -> Column:
    return F.sum("total_amount").cast("double")


def compute_sales_kpis(lines: DataFrame, periods: DataFrame) -> DataFrame:
    """Compute sales KPIs per period. `avg_order_value` is revenue per line, not per invoice."""
    kpis = (
        _join_periods(_aggregate_by_day(lines, "invoice_no", "customer_id"), periods)
        .groupBy("period_id")
        .agg(
            _total_revenue().alias("total_revenue"),
            F.count_distinct("invoice_no").alias("total_orders"),
            F.count_distinct("customer_id").alias("customers"),
            (_total_revenue() / F.sum("line_count")).alias("avg_order_value"),
            (_total_revenue() / F.count_distinct("invoice_date")).alias(
                "avg_daily_revenue"
            ),
        )
    )
    all_periods = periods.select("period_id").join(kpis, "period_id", "left")
    return all_periods.fillna(0, ["total_revenue", "total_orders", "customers"])


def get_top_by_revenue(
    lines: DataFrame, periods: DataFrame, column: str, limit: int = 10
) -> DataFrame:
    """Return each period's top non-null `column` values by revenue, breaking ties by `column`."""
    totals = (
        _join_periods(_aggregate_by_day(lines.dropna(subset=[column]), column), periods)
        .groupBy("period_id", column)
        .agg(F.sum("total_amount").alias("revenue"))
    )
    top_rows = select_top_rows(
        totals, [F.desc("revenue"), column], limit, by=["period_id"]
    )
    return top_rows.withColumn("revenue", F.col("revenue").cast("double"))


def compute_revenue_by_weekday(lines: DataFrame, periods: DataFrame) -> DataFrame:
    """Sum revenue per period and day of week (Monday is 0). Weekdays without sales get null."""
    totals = (
        _join_periods(_aggregate_by_day(lines, "day_of_week"), periods)
        .groupBy("period_id", "day_of_week")
        .agg(_total_revenue().alias("revenue"))
    )
    all_weekdays = periods.select(
        "period_id", F.explode(F.lit(list(range(7)))).alias("day_of_week")
    )
    return all_weekdays.join(totals, ["period_id", "day_of_week"], "left").select(
        "period_id",
        "day_of_week",
        day_name(F.col("day_of_week")).alias("day_name"),
        "revenue",
    )


def compute_revenue_trend(lines: DataFrame) -> DataFrame:
    """Sum revenue per day, week and month from the first sale to the last, filling gaps with 0."""
    daily = materialize(compute_daily_totals(lines).select("ds", "y"))
    date_spine = daily.agg(F.sequence(F.min("ds"), F.max("ds")).alias("days")).select(
        F.explode("days").alias("ds"), F.lit(0).alias("y")
    )
    periods = [
        F.struct(
            F.lit(granularity).alias("granularity"),
            period_end_fn(F.col("ds")).alias("period_end"),
        )
        for granularity, period_end_fn in PERIOD_ENDS.items()
    ]
    return (
        daily.unionByName(date_spine)
        .select(F.inline(F.array(*periods)), "y")
        .groupBy("granularity", "period_end")
        .agg(F.sum("y").cast("double").alias("revenue"))
    )


def compute_revenue_by_year_month(lines: DataFrame) -> DataFrame:
    """Sum revenue for every combination of observed year and month, filling gaps with 0."""
    monthly_revenue = materialize(
        lines.groupBy("year", "month").agg(_total_revenue().alias("revenue"))
    )
    by_year = monthly_revenue.groupBy("year").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "revenue"))).alias(
            "by_month"
        )
    )
    month = F.col("month")
    return (
        join_summary(
            by_year, monthly_revenue.agg(F.collect_set("month").alias("months"))
        )
        .withColumn("month", F.explode("months"))
        .select(
            "year",
            month,
            month_name(month).alias("month_name"),
            F.zeroifnull(F.try_element_at("by_month", month)).alias("revenue"),
        )
    )


def build_revenue_heat_map(lines: DataFrame) -> DataFrame:
    """Pivot `compute_revenue_by_year_month` to one row per year and one column per month.

    Months with no sales in any year are null.
    """
    return (
        compute_revenue_by_year_month(lines)
        .groupBy("year")
        .pivot("month_name", MONTH_NAMES)
        .sum("revenue")
    )


def compute_line_value_histogram(
    lines: DataFrame, bins: int = 60, percentile: int = 99
) -> DataFrame:
    """Compute a histogram of line amounts strictly below their exact, interpolated `percentile`."""
    amount_counts = lines.groupBy(F.col("total_amount").alias("value")).agg(
        F.count("*").alias("weight")
    )
    # An amount is below the interpolated percentile if and only if it is below the amount at the
    # percentile's position, rounded up.
    cutoff_position = integer_divide(percentile * (F.col("total_weight") - 1) + 99, 100)
    below_cutoff = with_running_totals(amount_counts, ["value"], ["weight"]).filter(
        F.col("running_weight") <= cutoff_position
    )
    return histogram(
        materialize(below_cutoff.select("value", "weight")), bins, "line_count"
    )


def approximate_monthly_kpis(lines: DataFrame) -> DataFrame:
    """Compute sales KPIs per month and country.

    Line counts and revenue are exact; order and customer counts are HyperLogLog estimates.
    """

    def estimate_distinct_count(column: str) -> Column:
        hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
        return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, SKETCH_BITS))

    return (
        lines.dropna(subset=["country"])
        .groupBy(F.trunc("invoice_date", "month").alias("month_start"), "country")
        .agg(
            F.count("*").alias("line_count"),
            _total_revenue().alias("revenue"),
            estimate_distinct_count("invoice_no").alias("approx_orders"),
            estimate_distinct_count("customer_id").alias("approx_customers"),
        )
    )


def approximate_line_percentiles(lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of line amounts per country.

    The relative rank error is at most 1 / `accuracy`.
    """
    percentiles = (50, 90, 99)
    estimates = F.percentile_approx(
        F.col("total_amount").cast("double"),
        [percentile / 100 for percentile in percentiles],
        accuracy,
    )
    return (
        lines.dropna(subset=["country"])
        .groupBy("country")
        .agg(
            F.count("*").alias("line_count"),
            *(
                estimates[index].alias(f"p{percentile}")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )
