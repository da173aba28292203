"""Tests for model-fitting queries, on a small synthetic dataset where churners buy less before churning."""

from datetime import datetime, timedelta
from random import Random

import numpy as np
import pytest

from tests.support import (
    to_sorted_pandas,
    make_invoice_line,
    pairwise_auc,
    generate_invoice_lines,
    create_raw_df,
    run_sql,
)
from tillroll.plans import (
    churn,
    churn_sql,
    clusters,
    customers,
    customers_sql,
    drift,
    drift_sql,
    forecasts,
    forecasts_sql,
    lines_sql,
)
from tillroll.plans.lines import run_all_stages

REGULARS = range(100, 250)
LEAVERS = range(250, 400)


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    rng = Random(1)
    lines = generate_invoice_lines(300)
    for customer_id in [*REGULARS, *LEAVERS]:
        active_days, max_quantity = (400, 9) if customer_id in REGULARS else (300, 4)
        for day in rng.sample(range(active_days), 14):
            timestamp = datetime(2024, 1, 1) + timedelta(days=day)
            quantity = rng.randint(1, max_quantity)
            lines.append(
                make_invoice_line(
                    timestamp,
                    invoice_no=str(day),
                    customer_id=customer_id,
                    quantity=quantity,
                )
            )
    data_dir = tmp_path_factory.mktemp("shop")
    create_raw_df(spark, lines).write.parquet(str(data_dir / "invoice_lines.parquet"))
    repeat_purchases = [
        make_invoice_line("2025-03-01", customer_id=customer_id, quantity=90)
        for customer_id in REGULARS
    ]
    feed_df = create_raw_df(
        spark,
        [*repeat_purchases, make_invoice_line("2025-06-01", customer_id=LEAVERS.start)],
    )
    feed_df.write.parquet(str(data_dir / "invoice_feed.parquet"))
    return str(data_dir)


@pytest.fixture(scope="module")
def scores(spark, shop):
    return to_sorted_pandas(
        churn.train_churn_model(spark, shop), "churn_probability", "customer_id"
    )


def test_published_split_matches_training_split(spark, shop, scores):
    split = to_sorted_pandas(churn.churn_split_and_folds(spark, shop))
    assert len(split.merge(scores)) == len(split) == len(scores)
    for _, stratum in split.groupby("churned"):
        assert (
            stratum.is_test.sum() == round(len(stratum) / 5)
            and np.ptp(stratum.fold.value_counts()) <= 1
        )


def test_calibration_groups_test_set_by_decile_and_risk_band(spark, shop, scores):
    calibration = to_sorted_pandas(churn.churn_calibration(spark, shop)).set_index(
        ["group_kind", "group_no"]
    )
    test_set = scores[scores.is_test]
    groups_by_kind = {
        "decile": -(-10 * np.arange(1, len(test_set) + 1) // len(test_set)),
        "band": np.searchsorted([0, 0.3, 0.6], test_set.churn_probability),
    }
    assert len(calibration) == 13 and calibration.customers.sum() == 2 * len(test_set)
    for kind, groups in groups_by_kind.items():
        for group_no, group in test_set.groupby(groups):
            p = group.churn_probability
            churn_rate = group.churned.mean()
            expected = [
                len(group),
                group.churned.sum(),
                p.min(),
                p.mean(),
                p.max(),
                churn_rate,
            ]
            assert list(calibration.loc[kind, group_no]) == pytest.approx(
                [*expected, churn_rate - p.mean()]
            )


def test_churn_report_widgets_match_model_scores(spark, shop, scores):
    report = to_sorted_pandas(churn.churn_report_job(spark, shop), "item_no")
    p = scores.churn_probability
    widgets = dict(list(report.groupby("widget")))
    band_counts = np.bincount(np.searchsorted([0.3, 0.6], p), minlength=3)
    ranked_scores = scores.sort_values(
        ["churn_probability", "customer_id"], ascending=[False, True]
    )
    assert list(widgets["band"].customers) == list(band_counts)
    assert list(widgets["histogram"].customers) == list(np.histogram(p, 40)[0])
    thresholds = widgets["threshold"]
    assert list(thresholds.customers) == [
        (p >= n / 100).sum() for n in thresholds.item_no
    ]
    assert list(widgets["top"].customer_id) == list(ranked_scores.customer_id[:20])
    assert set(report.scored_customers) == {len(scores)}
    assert set(report.churned_customers) == {scores.churned.sum()}


def test_outcome_monitor_evaluates_predictions_against_observed_churn(spark, shop):
    outcomes = to_sorted_pandas(churn.churn_outcome_monitor(spark, shop), "customer_id")
    assert list(outcomes.customer_id[outcomes.churned == 0]) == list(REGULARS)
    assert (outcomes.returned_at.isna() == (outcomes.churned == 1)).all()
    assert outcomes.auc[0] == pytest.approx(
        pairwise_auc(outcomes.churned, outcomes.churn_probability)
    )


def test_feature_drift_in_feed_triggers_retraining(spark, shop):
    result = to_sorted_pandas(churn.retrain_on_drift(spark, shop))
    assert (
        result.customer_id.is_unique
        and result.retrained.all()
        and result.drifted_features[0] > 3
    )
    recency_sql = f"""
    SELECT customer_id, -epoch(max(invoice_ts)) AS recency FROM ({lines_sql.HISTORY_AND_FEED})
    WHERE invoice_ts <= '2025-03-03' GROUP BY ALL
    """
    result = result.merge(run_sql(shop, recency_sql).to_pandas())
    model_auc, baseline_auc = (
        pairwise_auc(result.churned, result[c])
        for c in ("churn_probability", "recency")
    )
    assert model_auc >= baseline_auc - 0.02


def test_tuned_model_auc_is_at_least_recency_baseline(spark, shop):
    features = run_sql(shop, churn_sql.CHURN_FEATURES).to_pandas()
    result = to_sorted_pandas(churn.churn_job(spark, shop)).merge(features)
    test_set = result[result.is_test]
    assert len(result) == len(features)
    baseline_auc = pairwise_auc(test_set.churned, test_set.recency_days)
    assert pairwise_auc(test_set.churned, test_set.churn_probability) >= max(
        baseline_auc, 0.9
    )


def test_segmentation_assigns_all_customers_and_labels_all_clusters(spark, shop):
    segments = to_sorted_pandas(clusters.segmentation_job(spark, shop))
    rfm_scores = run_sql(shop, customers_sql.RFM_SCORES).to_pandas()
    assert len(segments.merge(rfm_scores)) == len(segments) == len(rfm_scores)
    mean_scores = segments.groupby(
        ["kmeans_cluster", "business_segment"]
    ).rfm_score.mean()
    assert (
        len(mean_scores) == segments.kmeans_cluster.nunique() > 1
        and mean_scores.idxmax()[1] == "Champions"
    )


def test_all_stages_run_and_report_row_counts(spark, shop):
    run_log = to_sorted_pandas(run_all_stages(spark, shop), "stage_no")
    queries = (lines_sql.HISTORY, customers_sql.RFM_SCORES, churn_sql.CHURN_FEATURES)
    line_count, customer_count, labelled_count = (
        run_sql(shop, sql).num_rows for sql in queries
    )
    assert list(run_log) == ["stage_no", "stage", "status", "output_rows", "seconds"]
    assert list(run_log.output_rows) == [
        line_count,
        customer_count,
        30,
        labelled_count,
        6,
        13,
    ]


def test_hyperparameter_search_flags_best_trial(spark, shop):
    trials = to_sorted_pandas(churn.tune_churn_model(spark, shop), "trial_no")
    assert list(trials.trial_no) == list(range(1, 21))
    assert list(trials.mean_auc) == pytest.approx(
        [aucs.mean() for aucs in trials.fold_aucs]
    )
    assert list(trials.index[trials.is_best]) == [trials.mean_auc.idxmax()]
    features = run_sql(shop, churn_sql.CHURN_FEATURES_AT_CUTOFF).to_pandas()
    assert trials.mean_auc.max() > max(
        pairwise_auc(features.churned, features.recency_days), 0.9
    )


def test_confusion_matrix_shows_high_test_accuracy(spark, shop):
    matrix = to_sorted_pandas(churn.churn_confusion_matrix(spark, shop))
    customer_count = run_sql(shop, churn_sql.CHURN_FEATURES).num_rows
    assert matrix.customers.sum() == pytest.approx(customer_count / 5, abs=1)
    assert (
        matrix.customers[matrix.actual == matrix.predicted].sum()
        > 0.85 * customer_count / 5
    )


def test_current_scores_rank_churners_above_retained_customers(spark, shop):
    predictions = to_sorted_pandas(churn.score_current_customers(spark, shop))
    current_features = run_sql(shop, churn_sql.CURRENT_FEATURES).to_pandas()
    assert (
        len(predictions.merge(current_features))
        == len(predictions)
        == len(current_features)
    )
    labelled_cohort = predictions[predictions.customer_id >= REGULARS.start]
    assert (
        pairwise_auc(
            labelled_cohort.customer_id.isin(LEAVERS), labelled_cohort.churn_probability
        )
        > 0.95
    )


def test_cluster_profiles_account_for_every_customer(spark, shop):
    profile = to_sorted_pandas(
        clusters.kmeans_cluster_profile(spark, shop), "avg_rfm_score"
    )
    rfm_scores = run_sql(shop, customers_sql.RFM_SCORES).to_pandas()
    assert (
        profile.customers.sum() == len(rfm_scores)
        and profile.business_label[5] == "Champions"
    )
    assert profile.customers @ profile.avg_monetary == pytest.approx(
        sum(rfm_scores.monetary), rel=1e-3
    )


def test_sample_includes_all_customers_for_small_dataset(spark, shop):
    sample = to_sorted_pandas(customers.customer_sample(spark, shop))
    rfm_scores = run_sql(shop, customers_sql.RFM_SCORES).to_pandas()
    assert len(sample.merge(rfm_scores)) == len(rfm_scores) == sample.population[0]


def test_exact_p_values_are_close_to_asymptotic(spark, shop):
    exact = to_sorted_pandas(drift.drift_exact_p_values(spark, shop), "feature")
    asymptotic = (
        run_sql(shop, drift_sql.DRIFT_BETWEEN_SLICES).sort_by("feature").to_pandas()
    )
    assert exact.ks_statistic.equals(asymptotic.ks_statistic)
    assert list(exact.p_value) == pytest.approx(list(asymptotic.p_value), abs=0.03)


def test_revenue_forecast_is_close_to_recent_mean(spark, shop):
    daily_revenue = run_sql(shop, forecasts_sql.DAILY_REVENUE).sort_by("ds").to_pandas()
    forecast = to_sorted_pandas(forecasts.forecast_job(spark, shop), "ds")
    assert list(forecast.ds) == [
        daily_revenue.ds.max() + timedelta(days=n + 1) for n in range(30)
    ]
    assert forecast.yhat_ensemble.mean() == pytest.approx(
        daily_revenue.y[-60:].mean(), rel=0.25
    )
