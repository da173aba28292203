import pytest

from tests.support import assert_same_rows, run_sql
from tillroll.plans import (
    churn,
    churn_sql,
    clusters,
    clusters_sql,
    customers,
    customers_sql,
    drift,
    drift_sql,
    forecasts,
    forecasts_sql,
    inventory,
    inventory_sql,
    lines,
    lines_sql,
    sales,
    sales_sql,
    streams,
    streams_sql,
)

SQL_BY_QUERY = {
    lines.ingestion_job: lines_sql.CLEANED_TABLE,
    lines.merge_feed_into_cleaned: lines_sql.MERGED_DAYS,
    lines.upsert_daily_sales: forecasts_sql.DAILY_FEATURES_AFTER_FEED,
    lines.upsert_rfm_scores: customers_sql.RFM_SCORES_AFTER_FEED,
    lines.cleaning_audit: lines_sql.CLEANING_AUDIT,
    sales.sales_page: sales_sql.SALES_KPIS,
    sales.revenue_trend: sales_sql.REVENUE_TREND,
    sales.top_products: sales_sql.TOP_PRODUCTS,
    sales.top_countries: sales_sql.TOP_COUNTRIES,
    sales.revenue_by_weekday: sales_sql.REVENUE_BY_WEEKDAY,
    sales.revenue_year_month: sales_sql.REVENUE_YEAR_MONTH,
    sales.revenue_heat_map: sales_sql.REVENUE_HEAT_MAP,
    sales.line_value_histogram: sales_sql.LINE_VALUE_HISTOGRAM,
    customers.rfm_scores: customers_sql.RFM_SCORES,
    customers.segment_summary: customers_sql.SEGMENT_SUMMARY,
    customers.rfm_histograms: customers_sql.RFM_HISTOGRAMS,
    customers.rfm_score_distribution: customers_sql.RFM_SCORE_DISTRIBUTION,
    customers.top_customers: customers_sql.TOP_CUSTOMERS,
    customers.monthly_rfm_snapshots: customers_sql.MONTHLY_SEGMENTS,
    customers.segment_migration: customers_sql.SEGMENT_TRANSITIONS,
    customers.rfm_as_of_date: customers_sql.RFM_SCORES_AT_PERIOD_ENDS,
    clusters.scaled_rfm_features: clusters_sql.SCALED_RFM,
    forecasts.daily_sales_features: forecasts_sql.DAILY_FEATURES,
    forecasts.product_daily_features: forecasts_sql.PRODUCT_DAILY_FEATURES,
    forecasts.sequence_windows: forecasts_sql.SEQUENCE_WINDOWS,
    forecasts.monthly_seasonality: forecasts_sql.MONTHLY_SEASONALITY,
    churn.churn_features: churn_sql.CHURN_FEATURES,
    churn.churn_features_at_cutoff: churn_sql.CHURN_FEATURES_AT_CUTOFF,
    churn.churn_rate: churn_sql.CHURN_RATE,
    drift.drift_job: drift_sql.DRIFT_BETWEEN_SLICES,
    drift.drift_between_cutoffs: drift_sql.DRIFT_BETWEEN_CUTOFFS,
    inventory.inventory_job: inventory_sql.RECOMMENDATIONS,
    inventory.daily_product_demand: inventory_sql.DAILY_DEMAND,
    inventory.inventory_page: inventory_sql.STATUS_COUNTS,
    inventory.reorder_export: inventory_sql.REORDER_LIST,
    inventory.stock_status_from_counts: inventory_sql.COUNTED_STOCK_STATUS,
    inventory.top_priority_products: inventory_sql.TOP_PRIORITY,
    inventory.inventory_what_if: inventory_sql.LEVELS_BY_SCENARIO,
    inventory.what_if_impact: inventory_sql.SCENARIO_IMPACT,
    inventory.reorder_service_level: inventory_sql.SERVICE_LEVELS,
    streams.stream_clean_lines: lines_sql.FEED,
    streams.stream_daily_sales: streams_sql.FEED_DAILY_SALES,
    streams.stream_customer_rfm: streams_sql.CUSTOMER_METRICS,
    streams.stream_reorder_points: streams_sql.REORDER_POINTS_AFTER_FEED,
    streams.stream_stock_alerts: streams_sql.STOCK_ALERTS,
    streams.stream_customer_lapses: streams_sql.CUSTOMER_LAPSES,
    streams.stream_line_drift: streams_sql.WEEKLY_LINE_DRIFT,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_same_rows(query(spark, data_dir), run_sql(data_dir, SQL_BY_QUERY[query]))
