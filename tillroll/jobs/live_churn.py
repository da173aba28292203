"""Production churn model: leakage-free training, scoring, monitoring and retraining on drift."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import timestamp_literal
from tillroll.jobs import drift, tables
from tillroll.jobs.churn import QUALITY_TARGETS, quality_figures
from tillroll.jobs.metrics import record_metrics
from tillroll.operators.churn.boosting import BoostingSettings
from tillroll.operators.churn.evaluation import ranking_metrics
from tillroll.operators.churn.lapses import with_churn_outcomes
from tillroll.operators.churn.model import ChurnModel
from tillroll.operators.churn.splits import with_split_and_folds
from tillroll.session import materialize
from tillroll.settings import (
    AUC_TARGET,
    CHURN_DAYS,
    SEED,
    TOP_QUINTILE_PRECISION_TARGET,
)
from tillroll.sources.warehouse import Warehouse


def load_model(warehouse: Warehouse) -> ChurnModel:
    """Load the saved model, including its list of required features."""
    return ChurnModel.from_record(warehouse.load_records(tables.LIVE_CHURN_MODEL)[0])


def train(warehouse: Warehouse, features_df: DataFrame, seed: int = SEED) -> DataFrame:
    """Train on leakage-free features, save the model and scores, and return the scores.

    The returned scores include the train/test split.
    """
    baseline_df = warehouse.replace(tables.LIVE_CHURN_BASELINE, features_df)
    split_df = materialize(with_split_and_folds(baseline_df, seed))
    model = ChurnModel.fit(split_df.filter("NOT is_test"), BoostingSettings(seed=seed))
    baseline_version = warehouse.version(tables.LIVE_CHURN_BASELINE)
    warehouse.save_records(
        tables.LIVE_CHURN_MODEL, [model.to_record()], baseline_version
    )
    scores_df = materialize(model.score(split_df))
    warehouse.replace(tables.LIVE_CHURN_SCORES, scores_df)
    metrics = quality_figures(model, scores_df.filter("is_test"))
    record_metrics(warehouse, "live_churn", metrics, QUALITY_TARGETS)
    return scores_df


def score_current_customers(
    warehouse: Warehouse, features_df: DataFrame, as_of: datetime | None
) -> DataFrame:
    """Predict and store each customer's churn probability from their features at `as_of`."""
    scores_df = (
        load_model(warehouse)
        .score(features_df)
        .withColumn("scored_at", timestamp_literal(as_of))
    )
    return warehouse.replace(tables.CHURN_OUTLOOK, scores_df)


def monitor_outcomes(
    warehouse: Warehouse, lines_df: DataFrame, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Evaluate the stored predictions against later cleaned invoice lines.

    Metrics are null until every customer's outcome is known.
    """
    outcomes_df = materialize(
        with_churn_outcomes(warehouse.read(tables.CHURN_OUTLOOK), lines_df, churn_days)
    )
    targets = {"auc": AUC_TARGET, "precision_at_20": TOP_QUINTILE_PRECISION_TARGET}
    metrics = dict.fromkeys(targets)
    if outcomes_df.filter(F.col("churned").isNull()).isEmpty():
        metrics = ranking_metrics(outcomes_df).select(*targets).first().asDict()
    record_metrics(warehouse, "churn_outcomes", metrics, targets)
    return outcomes_df.withColumns(
        {name: F.lit(x).cast("double") for name, x in metrics.items()}
    )


def retrain_on_drift(
    warehouse: Warehouse, features_df: DataFrame, alert: drift.Alert = drift.log_alert
) -> DataFrame:
    """Check new leakage-free features for drift from the baseline, retrain if advised, and rescore.

    Returns the scores with a `drifted_features` count and a `retrained` flag.
    """
    model = load_model(warehouse)
    baseline_version = warehouse.head(tables.LIVE_CHURN_MODEL).source_version
    baseline_df = warehouse.read(tables.LIVE_CHURN_BASELINE, baseline_version)
    current_df = materialize(features_df)
    drift_result = drift.check(
        warehouse, tables.LIVE_DRIFT_RESULTS, baseline_df, current_df, alert
    )
    if drift_result.retrain_advised:
        train(warehouse, current_df, model.settings.seed)
    else:
        warehouse.replace(tables.LIVE_CHURN_SCORES, model.score(current_df))
    return warehouse.read(tables.LIVE_CHURN_SCORES).withColumns(
        {
            "drifted_features": F.lit(drift_result.drifted_features).cast("bigint"),
            "retrained": F.lit(drift_result.retrain_advised),
        }
    )
