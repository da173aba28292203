"""Tests for queries that depend on fitted forecast models."""

from datetime import timedelta

import numpy as np
import pytest

from tests.support import to_sorted_pandas, run_sql
from tillroll.plans import forecasts, forecasts_sql, inventory, lines_sql


@pytest.fixture(scope="module")
def daily(data_dir):
    return run_sql(data_dir, forecasts_sql.DAILY_REVENUE).sort_by("ds").to_pandas()


@pytest.fixture(scope="module")
def future(spark, data_dir):
    return to_sorted_pandas(forecasts.forecast_job(spark, data_dir), "ds")


@pytest.fixture(scope="module")
def backtest(spark, data_dir):
    return to_sorted_pandas(forecasts.rolling_forecast_backtest(spark, data_dir), "ds")


def test_backtest_is_competitive_with_weekday_mean_baseline(daily, backtest):
    assert list(backtest.ds) == list(daily.ds[daily.ds > backtest.cutoff[0]])
    assert 365 <= backtest.fit_days[0] < 395 and backtest.notna().all(axis=None)
    weekdays = daily.ds.map(lambda day: day.weekday())
    baseline = [
        daily.y[(daily.ds <= row.cutoff) & (weekdays == row.ds.weekday())].mean()
        for row in backtest.itertuples()
    ]
    for predicted in (backtest.yhat, backtest.yhat_ensemble):
        assert ((backtest.y - predicted) ** 2).sum() <= 1.25 * (
            (backtest.y - baseline) ** 2
        ).sum()


def test_blend_weights_are_evaluated_on_backtest(spark, data_dir, backtest, future):
    result = to_sorted_pandas(
        forecasts.tune_blend_weight(spark, data_dir), "weight_pct"
    )
    assert list(result.weight_pct) == list(range(0, 101, 10))
    assert list(result.index[result.is_best]) == [result.mape.idxmin()]
    assert result.total_forecast[6] == pytest.approx(future.yhat_ensemble.sum())
    for row in result.itertuples():
        weight = row.weight_pct / 100
        errors = (
            backtest.y - weight * backtest.yhat - (1 - weight) * backtest.yhat_sequence
        )
        assert row.mape == pytest.approx(100 * (errors / backtest.y).abs().mean())
        assert row.rmse == pytest.approx((errors**2).mean() ** 0.5)


def test_report_scales_stored_forecast_by_scenario(spark, data_dir, daily, future):
    report = to_sorted_pandas(forecasts.forecast_report_job(spark, data_dir), "ds")
    assert np.allclose(report.total_forecast, future.yhat_ensemble.sum())
    for scenario in (
        run_sql(data_dir, "FROM what_if_scenarios").to_pandas().itertuples()
    ):
        scenario_rows = report[report.scenario_id == scenario.scenario_id]
        series = dict(list(scenario_rows.groupby("series_name")))
        factor = 1 + scenario.demand_change_pct / 100
        forecast = future[: max(scenario.horizon_days, 0)]
        forecast_by_week = forecast.groupby(
            forecast.ds.map(lambda day: day - timedelta(day.weekday()))
        ).yhat_ensemble
        assert np.allclose(series["actual"].revenue, daily.y)
        assert series["fitted"].revenue.mean() == pytest.approx(factor * daily.y.mean())
        assert np.allclose(series["forecast"].revenue, factor * forecast.yhat_ensemble)
        assert np.allclose(series["forecast"].yhat_upper, forecast.yhat_upper)
        assert list(series["week"].ds) == list(forecast_by_week.groups)
        assert np.allclose(series["week"].revenue, factor * forecast_by_week.sum())


def test_reorder_points_use_per_product_forecasts(spark, data_dir):
    plan = to_sorted_pandas(
        inventory.product_forecast_reorder(spark, data_dir), "stock_code"
    )
    demand_forecast = to_sorted_pandas(
        forecasts.product_demand_forecast(spark, data_dir), "stock_code", "ds"
    )
    demand_forecast = demand_forecast.yhat_ensemble.to_numpy().reshape(-1, 30)
    sales = run_sql(data_dir, lines_sql.HISTORY).to_pandas()
    demand_history = (
        sales.groupby(["stock_code", "invoice_date"]).quantity.sum().groupby(level=0)
    )
    assert plan.notna().all(axis=None) and set(plan.stock_source) == {
        "assumed",
        "counted",
    }
    assert np.allclose(plan.lead_time_demand, demand_forecast[:, :7].sum(axis=1))
    assert list(plan.safety_stock) == list(
        np.rint(1.65 * demand_history.std().fillna(0) * 7**0.5)
    )
    assert (
        np.abs(plan.reorder_point - plan.lead_time_demand - plan.safety_stock).max()
        <= 0.5
    )
    assert (
        np.abs(plan.eoq - np.sqrt(36_500 * demand_forecast.mean(axis=1)).clip(1)).max()
        <= 0.51
    )
