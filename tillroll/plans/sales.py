"""Sales queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs import dashboard
from tillroll.operators.reports import sales
from tillroll.plans.lines import load_clean_history, build_warehouse_with_history
from tillroll.sources.inputs import REPORT_PERIODS, read_input


def _read_report_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, REPORT_PERIODS)


def sales_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales dashboard's KPIs for each report period."""
    warehouse = build_warehouse_with_history(spark, data_dir)
    return dashboard.sales_page(
        warehouse, periods=_read_report_periods(spark, data_dir)
    )["headline"]


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 product descriptions by revenue for each report period."""
    return sales.get_top_by_revenue(
        load_clean_history(spark, data_dir),
        _read_report_periods(spark, data_dir),
        "description",
    )


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 countries by revenue for each report period."""
    return sales.get_top_by_revenue(
        load_clean_history(spark, data_dir),
        _read_report_periods(spark, data_dir),
        "country",
    )


def revenue_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by day of the week for each report period."""
    return sales.compute_revenue_by_weekday(
        load_clean_history(spark, data_dir), _read_report_periods(spark, data_dir)
    )


def revenue_trend(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Aggregate revenue by day, week and month, filling calendar gaps with zero."""
    return sales.compute_revenue_trend(
        sales.filter_by_date_range(load_clean_history(spark, data_dir), start, end)
    )


def revenue_year_month(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Aggregate revenue by year and month, with one row per heat map cell."""
    return sales.compute_revenue_by_year_month(
        sales.filter_by_date_range(load_clean_history(spark, data_dir), start, end)
    )


def revenue_heat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot revenue into a heat map with one row per year and one column per month."""
    return sales.build_revenue_heat_map(load_clean_history(spark, data_dir))


def line_value_histogram(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Compute a histogram of line amounts below the 99th percentile."""
    return sales.compute_line_value_histogram(
        sales.filter_by_date_range(load_clean_history(spark, data_dir), start, end)
    )


def approx_sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly sales per country with approximate distinct order and customer counts."""
    return sales.approximate_monthly_kpis(load_clean_history(spark, data_dir))


def approx_line_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and upper percentiles of line amounts per country."""
    return sales.approximate_line_percentiles(load_clean_history(spark, data_dir))
