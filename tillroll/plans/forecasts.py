"""Daily time series and forecasting queries."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs import dashboard, forecast, tables
from tillroll.operators.forecasting import accuracy, additive, sequence
from tillroll.operators.forecasting.histories import pack_histories
from tillroll.operators.forecasting.stationarity import stationarity_test
from tillroll.operators.reports import forecasts
from tillroll.operators.timeseries import daily_sales, with_rolling_features
from tillroll.plans.lines import load_clean_history
from tillroll.session import materialize
from tillroll.sources.inputs import WHAT_IF_SCENARIOS, read_input
from tillroll.sources.warehouse import Warehouse

BY_PRODUCT = ["stock_code"]
BY_COUNTRY = ["country"]


def product_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per stock code containing its daily revenue series."""
    return pack_histories(
        daily_sales(load_clean_history(spark, data_dir), BY_PRODUCT), BY_PRODUCT
    )


def daily_sales_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total daily revenue with rolling statistics and lag features."""
    return with_rolling_features(daily_sales(load_clean_history(spark, data_dir)))


def product_daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue per stock code with rolling statistics and lag features."""
    return with_rolling_features(
        daily_sales(load_clean_history(spark, data_dir), BY_PRODUCT), BY_PRODUCT
    )


def monthly_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean daily revenue per calendar month across all years."""
    return forecasts.compute_monthly_seasonality(
        daily_sales(load_clean_history(spark, data_dir))
    )


def series_stationarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time span and stationarity test result for each product's revenue series."""
    return stationarity_test(product_histories(spark, data_dir), BY_PRODUCT)


def _build_warehouse_with_daily_sales(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(tables.DAILY_SALES, daily_sales_features(spark, data_dir))
    return warehouse


def forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sales, forecast 30 days with both models, and return the blended forecast."""
    return forecast.run(_build_warehouse_with_daily_sales(spark, data_dir))


def rolling_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout error for both models and their blend, with a cutoff every 30 days."""
    return forecast.backtest(_build_warehouse_with_daily_sales(spark, data_dir))


def tune_blend_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score 11 blend weights by backtest error and write the forecast for the best weight."""
    warehouse = _build_warehouse_with_daily_sales(spark, data_dir)
    forecast.run(warehouse)
    return forecast.tune_blend_weight(warehouse)


def forecast_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the models, write daily forecasts per saved scenario, and return the dashboard report."""
    warehouse = _build_warehouse_with_daily_sales(spark, data_dir)
    forecast.run(warehouse)
    scenarios = read_input(spark, data_dir, WHAT_IF_SCENARIOS)
    page = dashboard.forecast_page(warehouse, scenarios=scenarios)
    warehouse.replace(tables.SCENARIO_FORECAST, page["what_if"])
    return page["report"]


def forecast_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the error of both models and their blend on a 30-day holdout of total revenue."""
    return accuracy.compare_models(
        materialize(pack_histories(daily_sales(load_clean_history(spark, data_dir))))
    )


def additive_forecast_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit trend and seasonality per country and forecast 30 days with prediction intervals."""
    lines = load_clean_history(spark, data_dir)
    return forecast.forecast_revenue_by(Warehouse.scratch(spark), lines, "country")


def forecast_holdout_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the additive model on a 30-day holdout for countries with 365+ training days."""
    histories = pack_histories(
        daily_sales(load_clean_history(spark, data_dir), BY_COUNTRY), BY_COUNTRY
    )
    predictions = accuracy.backtest(
        histories,
        additive.fit_additive,
        additive.with_additive_prediction,
        BY_COUNTRY,
        min_fitting_days=365,
    )
    return accuracy.with_mape(predictions.drop("held_out"), BY_COUNTRY)


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 30 days of unit demand per stock code with both models and their blend."""
    return forecast.forecast_product_demand(
        Warehouse.scratch(spark), load_clean_history(spark, data_dir)
    )


def sequence_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each product series, split it chronologically, and build sliding windows.

    Each window has 30 inputs, with the next value as the target.
    """
    scaled = sequence.scale_histories(product_histories(spark, data_dir))
    windows = sequence.sequence_windows(scaled)
    return windows.select(*BY_PRODUCT, "ds", "split_name", "inputs", "target")


def sequence_model_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the model, then return one-step-ahead validation predictions per product."""
    scaled = materialize(sequence.scale_histories(product_histories(spark, data_dir)))
    model_table = tables.SEQUENCE_MODEL.per("stock_code")
    model = forecast.train_sequence_model(Warehouse.scratch(spark), scaled, model_table)
    return accuracy.with_mape(model.validate(scaled, BY_PRODUCT), BY_PRODUCT)
