from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import (
    collect_column,
    to_sorted_pandas,
    make_invoice_line,
    generate_invoice_lines,
    create_raw_df,
)
from tillroll import cli
from tillroll.jobs import dashboard, ingestion, live_churn, tables
from tillroll.jobs.metrics import read_metrics
from tillroll.operators.churn.features import BEHAVIOUR_FEATURES
from tillroll.sources.sample_data import generate_sample_lines
from tillroll.sources.warehouse import Warehouse

STAGES = ["ingestion", "segmentation", "forecast", "churn", "inventory", "drift"]
PAGES = [
    dashboard.sales_page,
    dashboard.customer_page,
    dashboard.forecast_page,
    dashboard.inventory_page,
]


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    """Run the full pipeline through the CLI and return the populated warehouse."""
    run_dir = tmp_path_factory.mktemp("run")
    generate_sample_lines(spark, lines=4000, customers=300).write.parquet(
        str(run_dir / "raw")
    )
    args = [
        "--input",
        str(run_dir / "raw"),
        "--warehouse",
        str(run_dir),
        "--tuning-trials",
        "2",
    ]
    assert cli.main(["run", *args]) == 0
    return Warehouse(spark, run_dir)


def test_full_run_logs_row_counts_per_stage(finished):
    lines = to_sorted_pandas(finished.read(tables.CLEANED_LINES))
    run_log = to_sorted_pandas(finished.read(tables.RUN_LOG), "stage_no")
    product_count = len(lines.groupby(["stock_code", "description"]))
    assert list(run_log.stage) == STAGES and set(run_log.status) == {"ok"}
    assert list(run_log.output_rows) == [len(lines), 300, 30, 300, product_count, 13]
    assert run_log.inputs[3] == "cleaned_lines@1, rfm_scores@1"


def test_segmentation_writes_consistent_tables(finished):
    metrics = read_metrics(finished, "segmentation")
    customers = to_sorted_pandas(finished.read(tables.SEGMENTED_CUSTOMERS))
    best = to_sorted_pandas(finished.read(tables.CLUSTER_COUNTS), "silhouette").iloc[-1]
    assert best.is_best
    assert best.k == metrics["chosen_k"] == finished.read(tables.CLUSTER_MODEL).count()
    summary = to_sorted_pandas(finished.read(tables.CLUSTER_SUMMARY), "cluster_id")
    cluster_sizes = (
        customers.groupby(["kmeans_cluster", "business_segment"]).size().reset_index()
    )
    assert (
        cluster_sizes.values
        == summary[["cluster_id", "business_label", "customers"]].values
    ).all()
    assert metrics["noise_points"] == (customers.dbscan_cluster == -1).sum()
    assert finished.read(tables.CUSTOMER_MAP).count() == 300


def test_ensemble_forecast_blends_both_models(finished):
    forecast = to_sorted_pandas(finished.read(tables.ENSEMBLE_FORECAST), "ds")
    assert list(forecast.ds) == [date(2025, 1, day) for day in range(1, 31)]
    expected = 0.6 * forecast.yhat + 0.4 * forecast.yhat_sequence
    assert list(forecast.yhat_ensemble) == pytest.approx(list(expected))
    assert all(error > 0 for error in read_metrics(finished, "forecast").values())
    assert finished.read(tables.SERIES_PROFILE).first().stationary


def test_churn_model_uses_best_trial(finished):
    best_trial = finished.read(tables.CHURN_TRIALS).where("is_best").first()
    metrics = read_metrics(finished, "churn")
    assert (metrics["trees"], metrics["learning_rate"]) == (
        best_trial.trees,
        best_trial.learning_rate,
    )
    assert metrics["test_auc"] > 0.88
    assert finished.read(tables.CHURN_CONTRIBUTIONS).count() == 13 * 240


def test_recommendations_are_stored_in_priority_order(finished):
    recommendations_df = finished.read(tables.INVENTORY_RECOMMENDATIONS)
    scores_in_file_order = collect_column(
        recommendations_df,
        "priority_score",
        "_metadata.file_name",
        "_metadata.row_index",
    )
    assert scores_in_file_order == sorted(scores_in_file_order)


@pytest.mark.parametrize("build", PAGES, ids=lambda page: page.__name__)
def test_pages_populate_all_widgets_or_report_missing_tables(
    finished, warehouse, build
):
    page = build(finished)
    empty_page = build(warehouse)
    assert page.notice is None and all(
        page[widget].collect() for widget in page.widgets
    )
    assert "is not stored" in empty_page.notice and not empty_page.widgets


def test_pages_fall_back_to_available_tables(finished, warehouse):
    for table in (tables.RFM_SCORES, tables.DAILY_SALES, tables.ADDITIVE_FORECAST):
        warehouse.replace(table, finished.read(table))
    customers = to_sorted_pandas(finished.read(tables.SEGMENTED_CUSTOMERS))
    for source_warehouse, segment_col, scored_count in [
        (warehouse, "segment", 0),
        (finished, "business_segment", 300),
    ]:
        headline = dashboard.customer_page(source_warehouse)["headline"].first()
        assert headline.champions == (customers[segment_col] == "Champions").sum()
        assert headline.scored_customers == scored_count
    forecast = to_sorted_pandas(finished.read(tables.ENSEMBLE_FORECAST))
    additive, ensemble = (
        dashboard.forecast_page(w)["headline"].first() for w in (warehouse, finished)
    )
    assert additive[:2] == ("additive", pytest.approx(forecast.yhat.sum()))
    assert ensemble[:2] == ("ensemble", pytest.approx(forecast.yhat_ensemble.sum()))


def test_live_model_is_retrained_only_on_drift(finished, warehouse):
    features_df = finished.read(tables.CHURN_FEATURES)
    alerts = []
    initial_scores = collect_column(
        live_churn.train(warehouse, features_df), "churn_probability", "customer_id"
    )
    no_drift_result = to_sorted_pandas(
        live_churn.retrain_on_drift(warehouse, features_df, alerts.append),
        "customer_id",
    )
    assert (
        list(no_drift_result.churn_probability) == initial_scores
        and not no_drift_result.retrained.any()
        and not alerts
    )
    assert warehouse.version(tables.LIVE_CHURN_MODEL) == 1

    drifted_df = features_df.withColumns(
        {name: 2 * F.col(name) for name in BEHAVIOUR_FEATURES}
    )
    assert (
        live_churn.retrain_on_drift(warehouse, drifted_df, alerts.append)
        .first()
        .retrained
    )
    assert (warehouse.version(tables.LIVE_CHURN_MODEL), len(alerts)) == (2, 1)


def test_rerunning_ingestion_overwrites_output_tables(spark, warehouse):
    ingestion.run(warehouse, create_raw_df(spark, generate_invoice_lines(50)))
    ingestion.run(
        warehouse, create_raw_df(spark, [make_invoice_line(), make_invoice_line()])
    )
    output_tables = (tables.CLEANED_LINES, tables.RFM_SCORES, tables.DAILY_SALES)
    assert [warehouse.read(table).count() for table in output_tables] == [1, 1, 1]
    assert read_metrics(warehouse, "ingestion")["removed_pct"] == 50


def test_commands_fail_with_clear_error_on_missing_input(warehouse, caplog):
    for command in ("segmentation", "drift", "sales-page"):
        assert cli.main([command, "--warehouse", warehouse.root]) == 1
    assert "Table rfm_scores is not stored" in caplog.text
