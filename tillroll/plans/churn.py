"""Queries that build churn features, and train, apply and explain the churn model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.jobs import churn, dashboard, live_churn, refresh, tables
from tillroll.operators.churn import evaluation, explanation, features, tuning
from tillroll.operators.churn.model import ChurnModel, predict_class
from tillroll.operators.churn.splits import with_split_and_folds
from tillroll.operators.cleaning import filter_valid_lines
from tillroll.plans.lines import (
    load_clean_feed,
    load_clean_history,
    load_clean_history_and_feed,
    load_raw_history_and_feed,
    build_warehouse_with_history,
)
from tillroll.session import materialize
from tillroll.sources.inputs import INVOICE_LINES, read_input
from tillroll.sources.warehouse import Warehouse


def churn_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build customer features up to the cutoff, with current RFM scores and the churn label."""
    raw_lines = read_input(spark, data_dir, INVOICE_LINES)
    return features.build_churn_features(
        load_clean_history(spark, data_dir), source=raw_lines
    )


def churn_features_at_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build churn features using only data up to the cutoff, to prevent target leakage."""
    raw_lines = read_input(spark, data_dir, INVOICE_LINES)
    return features.build_churn_features_at_cutoff(
        load_clean_history(spark, data_dir), source=raw_lines
    )


def churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of customers as of 90 days ago who have not purchased since."""
    return features.compute_churn_rate(
        features.build_churn_labels(load_clean_history(spark, data_dir))
    )


def churn_split_and_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign an 80/20 train/test split and three training folds, stratified by churn label."""
    labels = features.build_churn_labels(load_clean_history(spark, data_dir))
    return with_split_and_folds(labels.select("customer_id", "churned"))


def _materialize_split_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(with_split_and_folds(churn_features_at_cutoff(spark, data_dir)))


def tune_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate 20 boosting hyperparameter sets by three-fold cross-validated AUC."""
    train_df = _materialize_split_features(spark, data_dir).filter("NOT is_test")
    trials = tuning.cross_validate(train_df, tuning.draw_settings())
    return tables.CHURN_TRIALS.from_records(spark, tuning.trial_records(trials))


def train_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the leakage-free model, then score the training and test sets."""
    scores = live_churn.train(
        Warehouse.scratch(spark), churn_features_at_cutoff(spark, data_dir)
    )
    predicted = predict_class(F.col("churn_probability")).alias("predicted")
    return scores.select(
        "customer_id", "churned", "is_test", "churn_probability", predicted
    )


def churn_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the leakage-free model's confusion matrix on the test set."""
    customers = _materialize_split_features(spark, data_dir)
    model = ChurnModel.fit(customers.filter("NOT is_test"))
    return evaluation.confusion_matrix(model.score(customers.filter("is_test")))


def churn_shapley_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, then compute its Shapley values per customer and feature."""
    customers = _materialize_split_features(spark, data_dir)
    model = ChurnModel.fit(customers.filter("NOT is_test"))
    Warehouse.scratch(spark).save_records(tables.CHURN_MODEL, [model.to_record()])
    return explanation.shapley_values(model, customers)


def churn_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the leakage-free model's features by Shapley importance."""
    train_df = _materialize_split_features(spark, data_dir).filter("NOT is_test")
    return explanation.feature_importance(
        explanation.shapley_values(ChurnModel.fit(train_df), train_df)
    )


def churn_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned and RFM tables, run the full churn job, and return its scores."""
    warehouse = build_warehouse_with_history(spark, data_dir)
    refresh.rfm_scores(warehouse)
    return churn.run(warehouse)


def churn_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate test set calibration of the leakage-free model's probabilities and risk bands."""
    return evaluation.calibration(train_churn_model(spark, data_dir).filter("is_test"))


def churn_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the leakage-free model's scores and build the dashboard's churn report from them."""
    warehouse = Warehouse.scratch(spark)
    live_churn.train(warehouse, churn_features_at_cutoff(spark, data_dir))
    return dashboard.churn_page(warehouse)["report"]


def _build_warehouse_with_churn_predictions(
    spark: SparkSession, data_dir: str
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    raw_lines = read_input(spark, data_dir, INVOICE_LINES)
    train_df, scoring_df = features.build_training_and_scoring_features(
        load_clean_history(spark, data_dir), source=raw_lines
    )
    live_churn.train(warehouse, train_df)
    latest_sale = features.compute_churn_cutoff(
        filter_valid_lines(raw_lines), churn_days=0
    )
    live_churn.score_current_customers(warehouse, scoring_df, latest_sale)
    return warehouse


def score_current_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each current customer's 90-day churn probability with the reloaded model."""
    return (
        _build_warehouse_with_churn_predictions(spark, data_dir)
        .read(tables.CHURN_OUTLOOK)
        .drop("scored_at")
    )


def churn_outcome_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored churn predictions with customers' subsequent purchases in the feed."""
    warehouse = _build_warehouse_with_churn_predictions(spark, data_dir)
    return live_churn.monitor_outcomes(
        warehouse, load_clean_feed(spark, data_dir)
    ).drop("order_count")


def retrain_on_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the history, add the feed, retrain only if the features drifted, and rescore."""
    warehouse = Warehouse.scratch(spark)
    live_churn.train(warehouse, churn_features_at_cutoff(spark, data_dir))
    raw_lines = load_raw_history_and_feed(spark, data_dir)
    current_df = features.build_churn_features_at_cutoff(
        load_clean_history_and_feed(spark, data_dir), source=raw_lines
    )
    return live_churn.retrain_on_drift(warehouse, current_df).select(
        "customer_id", "churned", "drifted_features", "retrained", "churn_probability"
    )
