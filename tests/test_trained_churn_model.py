"""End-to-end tests of the default churn model on a dataset with over 1,000 holdout customers."""

import numpy as np
import pytest

from tests.support import get_test_data_dir, to_sorted_pandas, pairwise_auc
from tillroll.jobs import live_churn
from tillroll.operators.churn.features import (
    compute_churn_cutoff,
    build_training_and_scoring_features,
)
from tillroll.plans.lines import load_clean_feed, load_clean_history
from tillroll.sources.warehouse import Warehouse

DATASET_NAME = "sf0.1"


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    return Warehouse(spark, tmp_path_factory.mktemp("warehouse"))


@pytest.fixture(scope="module")
def scores(spark, stored):
    lines_df = load_clean_history(spark, get_test_data_dir(DATASET_NAME))
    training_df, scoring_df = build_training_and_scoring_features(lines_df)
    scores_df = live_churn.train(stored, training_df)
    live_churn.score_current_customers(
        stored, scoring_df, compute_churn_cutoff(lines_df, churn_days=0)
    )
    return scores_df


def test_holdout_predictions_meet_recency_baseline_and_are_unbiased(scores):
    holdout = to_sorted_pandas(scores.where("is_test"))
    baseline_auc = pairwise_auc(holdout.churned, holdout.recency_days)
    assert len(holdout) >= 1000 and holdout.churn_probability.between(0, 1).all()
    assert (
        pairwise_auc(holdout.churned, holdout.churn_probability) >= baseline_auc - 0.01
    )
    assert abs(holdout.churn_probability.mean() - holdout.churned.mean()) <= 0.05


def test_out_of_time_auc_meets_recency_baseline(spark, stored, scores):
    outcomes = to_sorted_pandas(
        live_churn.monitor_outcomes(
            stored, load_clean_feed(spark, get_test_data_dir(DATASET_NAME))
        )
    )
    assert (
        outcomes.auc[0] >= pairwise_auc(outcomes.churned, outcomes.recency_days) - 0.02
    )


def test_outcomes_are_null_until_churn_window_ends(spark, stored, scores):
    outcomes = to_sorted_pandas(
        live_churn.monitor_outcomes(
            stored, load_clean_history(spark, get_test_data_dir(DATASET_NAME))
        )
    )
    assert (
        outcomes[["returned_at", "churned", "auc", "precision_at_20"]]
        .isna()
        .all(axis=None)
    )
