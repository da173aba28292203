"""Reports on total daily revenue (ds, y) and its forecast (ds, yhat and interval bounds)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import month_name, week_label, week_start
from tillroll.functions.numbers import percentage, round_half_even
from tillroll.operators.joins import join_summary, cross_join_settings

INTERVAL_COLUMNS = ("yhat_lower", "yhat_upper")


def _with_historical_baseline(forecast: DataFrame, daily: DataFrame) -> DataFrame:
    """Add `historical_avg`, `last_sale` and `ahead` (days since the last sale) to the forecast."""
    baseline = daily.agg(
        F.max("ds").alias("last_sale"), F.avg("y").alias("historical_avg")
    )
    return join_summary(forecast, baseline).withColumn(
        "ahead", F.datediff("ds", "last_sale")
    )


def compute_forecast_kpis(daily: DataFrame, forecast: DataFrame) -> DataFrame:
    """Compute the total, mean, earliest peak day and lift for days after the last sale, if any."""
    forecast_avg = F.avg("yhat")
    historical_avg = F.col("historical_avg")
    return (
        _with_historical_baseline(forecast, daily)
        .filter(F.col("ahead") > 0)
        .groupBy(historical_avg)
        .agg(
            F.sum("yhat").alias("total_forecast"),
            forecast_avg.alias("avg_daily_forecast"),
            F.min_by("ds", F.struct(-F.col("yhat"), "ds")).alias("peak_day"),
            percentage(forecast_avg - historical_avg, historical_avg).alias("lift_pct"),
        )
        .select(
            "total_forecast",
            "avg_daily_forecast",
            "peak_day",
            historical_avg,
            "lift_pct",
        )
    )


def apply_forecast_scenarios(
    daily: DataFrame, forecast: DataFrame, scenarios: DataFrame
) -> DataFrame:
    """Scale the forecast by each scenario's demand change, up to the scenario's horizon.

    The interval bounds are not scaled.
    """
    settings = scenarios.select("scenario_id", "demand_change_pct", "horizon_days")
    adjusted = F.col("yhat") * (1 + F.col("demand_change_pct") / 100)
    return (
        cross_join_settings(_with_historical_baseline(forecast, daily), settings)
        .filter(F.col("ahead").between(1, F.col("horizon_days")))
        .select(
            "scenario_id",
            "ds",
            F.col("ds").cast("string").alias("date_text"),
            adjusted.alias("adjusted_forecast"),
            round_half_even(adjusted, 2).alias("forecast_revenue"),
            *INTERVAL_COLUMNS,
        )
    )


def aggregate_forecast_by_week(scenario_forecasts: DataFrame) -> DataFrame:
    """Sum the output of `apply_forecast_scenarios` per scenario and Monday-to-Sunday week."""
    return scenario_forecasts.groupBy(
        "scenario_id", week_label(F.col("ds")).alias("week_label")
    ).agg(
        F.count("*").alias("forecast_days"), F.sum("adjusted_forecast").alias("revenue")
    )


def compare_forecast_to_actual(daily: DataFrame, forecast: DataFrame) -> DataFrame:
    """Union actual, fitted and forecast revenue in long format. Only forecast rows have bounds."""
    is_future = F.col("ahead") > 0
    predicted = _with_historical_baseline(forecast, daily).select(
        F.when(is_future, "forecast").otherwise("fitted").alias("series_name"),
        "ds",
        F.col("yhat").alias("revenue"),
        *(F.when(is_future, F.col(bound)).alias(bound) for bound in INTERVAL_COLUMNS),
    )
    actual = daily.select(
        F.lit("actual").alias("series_name"), "ds", F.col("y").alias("revenue")
    )
    return predicted.unionByName(actual, allowMissingColumns=True)


def build_scenario_report(
    comparison: DataFrame,
    scenario_forecasts: DataFrame,
    scenarios: DataFrame,
    kpis: DataFrame,
) -> DataFrame:
    """Build the actual, fitted, forecast and weekly series per scenario, with KPIs on every row.

    `comparison` comes from `compare_forecast_to_actual`, `scenario_forecasts` from
    `apply_forecast_scenarios` with the same `scenarios`, and `kpis` from `compute_forecast_kpis`.
    """
    series = F.col("series_name")
    factor = F.when(series == "fitted", 1 + F.col("demand_change_pct") / 100).otherwise(
        1.0
    )
    settings = scenarios.select("scenario_id", "demand_change_pct")
    history = cross_join_settings(
        comparison.filter(series != "forecast"), settings
    ).select(
        "scenario_id",
        series,
        "ds",
        (F.col("revenue") * factor).alias("revenue"),
        *INTERVAL_COLUMNS,
    )
    daily = scenario_forecasts.select(
        "scenario_id", F.lit("forecast"), "ds", "adjusted_forecast", *INTERVAL_COLUMNS
    )
    weekly = scenario_forecasts.groupBy(
        "scenario_id", week_start(F.col("ds")).alias("ds")
    ).agg(
        F.lit("week").alias("series_name"), F.sum("adjusted_forecast").alias("revenue")
    )
    kpi_summary = kpis.agg(*(F.first(name).alias(name) for name in kpis.columns))
    return join_summary(
        history.union(daily).unionByName(weekly, allowMissingColumns=True), kpi_summary
    )


def compute_monthly_seasonality(daily: DataFrame) -> DataFrame:
    """Average revenue over days with sales, by month of year. Months without data get null."""
    month = F.col("month")
    all_months = daily.sparkSession.range(1, 13, numPartitions=1).select(
        F.col("id").cast("int").alias("month")
    )
    return (
        daily.select(F.month("ds").alias("month"), "y")
        .unionByName(all_months, allowMissingColumns=True)
        .groupBy(month, month_name(month).alias("month_name"))
        .agg(
            F.count("y").alias("days_with_sales"), F.avg("y").alias("avg_daily_revenue")
        )
    )
