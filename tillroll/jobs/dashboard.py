"""Dashboard pages as named DataFrames over the warehouse. UI controls are passed as arguments."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import wraps

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.jobs import tables
from tillroll.operators import inventory
from tillroll.operators.reports import customers, forecasts, sales, stock
from tillroll.settings import HORIZON_DAYS, LEAD_TIME_DAYS
from tillroll.sources.inputs import REPORT_PERIODS, WHAT_IF_SCENARIOS
from tillroll.sources.table import Table
from tillroll.sources.warehouse import MissingTableError, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Page:
    """A page of lazily computed widgets, or a notice explaining why the page is empty."""

    widgets: Mapping[str, Callable[[], DataFrame]]
    notice: str | None = None

    def __getitem__(self, widget_name: str) -> DataFrame:
        return self.widgets[widget_name]()


def _with_fallback_notice(build: Callable[..., Page]) -> Callable[..., Page]:
    @wraps(build)
    def wrapper(*args, **kwargs) -> Page:
        try:
            return build(*args, **kwargs)
        except MissingTableError as exc:
            log.warning("%s", exc)
            return Page({}, notice=str(exc))

    return wrapper


def _read_or_empty(warehouse: Warehouse, table: Table) -> DataFrame:
    if warehouse.exists(table):
        return warehouse.read(table)
    return table.from_records(warehouse.spark, [])


@_with_fallback_notice
def sales_page(
    warehouse: Warehouse,
    start: date | None = None,
    end: date | None = None,
    periods: DataFrame | None = None,
) -> Page:
    """Build the sales page from `start` to `end`. KPIs, top lists and weekdays use `periods`."""
    lines_df = sales.filter_by_date_range(
        warehouse.read(tables.CLEANED_LINES), start, end
    )
    if periods is None:
        periods = REPORT_PERIODS.from_records(warehouse.spark, [{"period_id": 0}])
    return Page(
        {
            "headline": lambda: sales.compute_sales_kpis(lines_df, periods),
            "revenue_trend": lambda: sales.compute_revenue_trend(lines_df),
            "top_products": lambda: sales.get_top_by_revenue(
                lines_df, periods, "description"
            ),
            "top_countries": lambda: sales.get_top_by_revenue(
                lines_df, periods, "country"
            ),
            "revenue_by_weekday": lambda: sales.compute_revenue_by_weekday(
                lines_df, periods
            ),
            "revenue_heat_map": lambda: sales.build_revenue_heat_map(lines_df),
            "line_values": lambda: sales.compute_line_value_histogram(lines_df),
        }
    )


@_with_fallback_notice
def customer_page(warehouse: Warehouse) -> Page:
    """Build the customer page by cluster label, or by RFM segment if segmentation has not run."""
    is_segmented = warehouse.exists(tables.SEGMENTED_CUSTOMERS)
    rfm_df = warehouse.read(
        tables.SEGMENTED_CUSTOMERS if is_segmented else tables.RFM_SCORES
    )
    segment_col = "business_segment" if is_segmented else "segment"
    churn_df = _read_or_empty(warehouse, tables.CHURN_SCORES)
    return Page(
        {
            "headline": lambda: customers.compute_customer_kpis(
                rfm_df, churn_df, segment_col
            ),
            "segments": lambda: customers.summarize_segments(rfm_df, segment_col),
            "sample": lambda: customers.sample_customers(rfm_df),
            "rfm_histograms": lambda: customers.compute_rfm_histograms(rfm_df),
            "rfm_scores": lambda: customers.compute_rfm_score_distribution(rfm_df),
            "top_customers": lambda: customers.get_top_customers(rfm_df),
            "risk_bands": lambda: customers.compute_risk_distribution(churn_df),
            "churn_probabilities": lambda: customers.compute_churn_probability_histogram(
                churn_df
            ),
            "at_risk": lambda: customers.count_at_risk_by_threshold(churn_df),
            "top_churn_risks": lambda: customers.get_top_churn_risks(churn_df),
            "revenue_at_risk": lambda: customers.revenue_at_risk(
                rfm_df, churn_df, segment_col
            ),
            "churn_causes": lambda: _read_or_empty(warehouse, tables.CHURN_IMPORTANCE),
        }
    )


@_with_fallback_notice
def churn_page(warehouse: Warehouse) -> Page:
    """Build the churn page as a single report table from the leakage-free model's stored scores."""
    scores_df = warehouse.read(tables.LIVE_CHURN_SCORES)
    return Page({"report": lambda: customers.build_churn_report(scores_df)})


def get_preferred_forecast(warehouse: Warehouse) -> tuple[str, DataFrame]:
    """Return the name and future rows of the ensemble forecast if stored, else the additive one."""
    if warehouse.exists(tables.ENSEMBLE_FORECAST):
        ensemble_yhat = F.coalesce("yhat_ensemble", "yhat")
        return "ensemble", warehouse.read(tables.ENSEMBLE_FORECAST).withColumn(
            "yhat", ensemble_yhat
        )
    return "additive", warehouse.read(tables.ADDITIVE_FORECAST).filter(
        F.col("y").isNull()
    )


@_with_fallback_notice
def forecast_page(
    warehouse: Warehouse,
    demand_change_pct: int = 0,
    horizon_days: int = HORIZON_DAYS,
    scenarios: DataFrame | None = None,
) -> Page:
    """Build the forecast page. What-if widgets use `scenarios` if given, else the UI controls."""
    daily_df = warehouse.read(tables.DAILY_SALES)
    forecast_source, forecast_df = get_preferred_forecast(warehouse)
    scenario_params = {
        "demand_change_pct": demand_change_pct,
        "horizon_days": horizon_days,
    }
    if scenarios is None:
        scenario = {"scenario_id": 0, **scenario_params}
        scenarios = WHAT_IF_SCENARIOS.from_records(warehouse.spark, [scenario])

    def compute_kpis() -> DataFrame:
        kpis_df = forecasts.compute_forecast_kpis(daily_df, forecast_df)
        return kpis_df.select(F.lit(forecast_source).alias("forecast_source"), "*")

    def compare_to_actual() -> DataFrame:
        fitted_df = _read_or_empty(warehouse, tables.ADDITIVE_FORECAST).filter(
            F.col("y").isNotNull()
        )
        predictions_df = fitted_df.unionByName(forecast_df, allowMissingColumns=True)
        return forecasts.compare_forecast_to_actual(daily_df, predictions_df)

    def apply_scenarios() -> DataFrame:
        return forecasts.apply_forecast_scenarios(daily_df, forecast_df, scenarios)

    def build_report() -> DataFrame:
        kpis_df = forecasts.compute_forecast_kpis(daily_df, forecast_df)
        return forecasts.build_scenario_report(
            compare_to_actual(), apply_scenarios(), scenarios, kpis_df
        )

    return Page(
        {
            "headline": compute_kpis,
            "forecast_vs_actual": compare_to_actual,
            "what_if": apply_scenarios,
            "by_week": lambda: forecasts.aggregate_forecast_by_week(apply_scenarios()),
            "report": build_report,
            "monthly_seasonality": lambda: forecasts.compute_monthly_seasonality(
                daily_df
            ),
        }
    )


@_with_fallback_notice
def inventory_page(
    warehouse: Warehouse,
    demand_change_pct: int = 0,
    lead_time_days: int = LEAD_TIME_DAYS,
    service_level: int = 95,
    statuses: Sequence[str] = inventory.STATUSES,
) -> Page:
    """Build the inventory page with stock statuses, priorities and what-if reorder levels."""
    inventory_df = warehouse.read(tables.INVENTORY_RECOMMENDATIONS)
    service_z = inventory.SERVICE_LEVELS[service_level]
    adjusted_df = inventory.with_what_if(
        inventory_df, demand_change_pct, lead_time_days, service_z
    )
    return Page(
        {
            "headline": lambda: stock.status_counts(inventory_df),
            "top_priority": lambda: stock.top_priority_products(inventory_df),
            "reorder_list": lambda: stock.reorder_list(adjusted_df, statuses),
        }
    )
