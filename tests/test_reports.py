from datetime import date

import numpy as np
import pytest

from tests.support import (
    create_cleaned_df,
    collect_column,
    to_sorted_pandas,
    make_invoice_line,
    run_sql,
)
from tillroll.operators.reports import customers, forecasts, sales
from tillroll.plans import lines_sql
from tillroll.plans import sales as sales_queries
from tillroll.sources.inputs import REPORT_PERIODS, WHAT_IF_SCENARIOS


def collect_tuples(df, *order_by):
    return [tuple(row) for row in (df.orderBy(*order_by) if order_by else df).collect()]


@pytest.fixture(scope="module")
def january(spark):
    price_by_day = {"2024-01-07 23:59:59": "1", "2024-01-08": "2", "2024-01-25": "4"}
    return create_cleaned_df(
        spark, [make_invoice_line(day, price) for day, price in price_by_day.items()]
    )


def test_weekly_revenue_is_labeled_by_sunday_and_zero_filled(january):
    weekly_df = sales.compute_revenue_trend(january).where("granularity = 'week'")
    revenue_by_week_end = {
        week.period_end.day: week.revenue for week in weekly_df.collect()
    }
    assert revenue_by_week_end == {7: 1, 14: 2, 21: 0, 28: 4}


def test_date_range_filter_includes_full_start_and_end_days(january):
    assert (
        sales.filter_by_date_range(january, date(2024, 1, 7), date(2024, 1, 7)).count()
        == 1
    )
    assert sales.filter_by_date_range(january, start=date(2024, 1, 8)).count() == 2


def test_open_ended_and_reversed_periods(spark, january):
    ranges = [(1, None, date(2024, 1, 8)), (2, date(2024, 2, 1), date(2024, 1, 1))]
    periods_df = spark.createDataFrame(ranges, REPORT_PERIODS.ddl)
    kpis = collect_tuples(sales.compute_sales_kpis(january, periods_df), "period_id")
    assert kpis == [(1, 3, 1, 1, 1.5, 1.5), (2, 0, 0, 0, None, None)]
    weekday_df = sales.compute_revenue_by_weekday(january, periods_df)
    revenue = collect_column(weekday_df, "revenue", "period_id", "day_of_week")
    assert revenue == [2, *[None] * 5, 1, *[None] * 7]


def test_heat_map_zero_fills_only_observed_months(spark):
    lines_df = create_cleaned_df(
        spark, [make_invoice_line("2022-03-01"), make_invoice_line("2024-01-01", "2")]
    )
    heat_map_df = sales.build_revenue_heat_map(lines_df).select(
        "year", "Jan", "Feb", "Mar"
    )
    assert collect_tuples(heat_map_df, "year") == [
        (2022, 0, None, 1),
        (2024, 2, None, 0),
    ]


@pytest.mark.parametrize(
    "prices", [range(1, 102), [1, 1, 9], [5, 5], [*range(1, 150), *[200] * 3]]
)
def test_histogram_keeps_lines_below_interpolated_percentile(spark, prices):
    lines = [
        make_invoice_line(price=str(price), invoice_no=str(n))
        for n, price in enumerate(prices)
    ]
    bins = to_sorted_pandas(
        sales.compute_line_value_histogram(create_cleaned_df(spark, lines))
    )
    assert bins.line_count.sum() == np.sum(np.array(prices) < np.percentile(prices, 99))


def test_approximate_distinct_counts_are_within_tolerance(spark, data_dir):
    exact_sql = f"""
    SELECT date_trunc('month', invoice_date)::DATE AS month_start, country, count(*) AS line_count,
           count(DISTINCT invoice_no) AS orders, count(DISTINCT customer_id) AS customers
    FROM ({lines_sql.HISTORY}) WHERE country IS NOT NULL GROUP BY ALL
    """
    actual = to_sorted_pandas(sales_queries.approx_sales_kpis(spark, data_dir))
    merged = actual.merge(run_sql(data_dir, exact_sql).to_pandas(), "outer")
    for metric in ("orders", "customers"):
        assert (
            abs(merged[f"approx_{metric}"] - merged[metric]) <= 0.03 * merged[metric]
        ).all()


def test_approximate_percentiles_are_within_rank_tolerance(spark, data_dir):
    amounts = (
        run_sql(data_dir, lines_sql.HISTORY).to_pandas().groupby("country").total_amount
    )
    actual = sales_queries.approx_line_value_percentiles(spark, data_dir).collect()
    assert {row.country: row.line_count for row in actual} == amounts.size().to_dict()
    for country, count, *estimates in actual:
        country_amounts = amounts.get_group(country).astype(float)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = (
                np.arange(
                    (country_amounts < estimate).sum(),
                    (country_amounts <= estimate).sum(),
                )
                + 1
            )
            assert np.abs(ranks - quantile * count).min() <= 0.0002 * count + 1


def test_customer_sample_is_deterministic_and_uniform(spark):
    customers_df = spark.range(20_000).toDF("customer_id")
    sample = to_sorted_pandas(customers.sample_customers(customers_df), "sample_no")
    assert sample.equals(
        to_sorted_pandas(
            customers.sample_customers(customers_df.repartition(3)), "sample_no"
        )
    )
    assert (
        list(sample.sample_no) == list(range(1, 1501)) and sample.customer_id.is_unique
    )
    assert set(sample.population) == {20_000}
    assert sample.customer_id.mean() == pytest.approx(10_000, rel=0.05)


def test_risk_reports(spark):
    probabilities = enumerate([0.0, 0.15, 0.60004, 0.60004])
    scores_df = spark.createDataFrame(
        probabilities, ["customer_id", "churn_probability"]
    )
    assert dict(customers.compute_risk_distribution(scores_df).collect()) == {
        "Low": 1,
        "Medium": 0,
        "High": 2,
    }
    assert collect_tuples(
        customers.count_at_risk_by_threshold(scores_df, [15, 20])
    ) == [(15, 3, 75), (20, 2, 50)]
    assert collect_tuples(customers.get_top_churn_risks(scores_df, 1)) == [
        (1, 2, 0.6, "High")
    ]
    rfm_df = spark.range(5).selectExpr(
        "id AS customer_id", "'Lost' AS segment", "10.0 AS monetary"
    )
    at_risk_df = customers.revenue_at_risk(rfm_df, scores_df).select(
        "risk_band", "revenue_at_risk"
    )
    expected = {"Unbanded": 0, "Low": 1.5, "High": 12.0008, "Unscored": None}
    assert dict(at_risk_df.collect()) == pytest.approx(expected)


def test_forecast_reports(spark):
    daily_df = spark.createDataFrame([(date(2024, 1, 5), 10.0)], "ds date, y double")
    forecast_rows = [
        (date(2024, 1, 5 + n), y, 1.0, 99.0)
        for n, y in enumerate([50.0, 5.0, 20.0, 20.0])
    ]
    forecast_df = spark.createDataFrame(
        forecast_rows, ["ds", "yhat", *forecasts.INTERVAL_COLUMNS]
    )
    assert collect_tuples(forecasts.compute_forecast_kpis(daily_df, forecast_df)) == [
        (45, 15, date(2024, 1, 7), 10, 50)
    ]

    comparison_df = forecasts.compare_forecast_to_actual(daily_df, forecast_df)
    assert collect_column(comparison_df, "yhat_upper", "series_name") == [
        None,
        None,
        99,
        99,
        99,
    ]

    scenario_rows = [
        (1, None, 50, 7, 1.0, 90),
        (2, None, 0, 7, 1.0, 1),
        (3, None, 0, 7, 1.0, 0),
    ]
    scenarios_df = spark.createDataFrame(scenario_rows, WHAT_IF_SCENARIOS.ddl)
    what_if_df = forecasts.apply_forecast_scenarios(daily_df, forecast_df, scenarios_df)
    assert collect_tuples(
        forecasts.aggregate_forecast_by_week(what_if_df), "scenario_id", "week_label"
    ) == [
        (1, "2024-01-01/2024-01-07", 2, 37.5),
        (1, "2024-01-08/2024-01-14", 1, 30),
        (2, "2024-01-01/2024-01-07", 1, 5),
    ]
