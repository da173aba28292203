"""The churn model: training, scoring and risk bands."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, fields

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.churn.boosting import (
    BoostingSettings,
    boost,
    training_rows,
    trees_of,
)
from tillroll.operators.churn.features import FEATURES
from tillroll.operators.churn.trees import NODE, tree_sum
from tillroll.operators.drift import get_numeric_features
from tillroll.sources.table import SchemaError

# Inclusive upper bound of each risk band. A probability of exactly 0 has no band.
RISK_BANDS = {"Low": 0.3, "Medium": 0.6, "High": 1.0}
DECISION_THRESHOLD = 0.5


def risk_band(probability: Column) -> Column:
    """Return the risk band name for a churn probability."""
    bands = [F.when(probability <= bound, name) for name, bound in RISK_BANDS.items()]
    return F.when(probability > 0, F.coalesce(*bands))


def predict_class(probability: Column) -> Column:
    """Return 1 if the churn probability is at least `DECISION_THRESHOLD`, otherwise 0."""
    return (probability >= DECISION_THRESHOLD).cast("int")


def assemble_features(customers: DataFrame, features: Sequence[str]) -> Column:
    """Build a feature array with nulls and NaNs as 0; raise `SchemaError` for missing features."""
    missing = [name for name in features if name not in get_numeric_features(customers)]
    if missing:
        raise SchemaError(f"The model needs the numeric features {missing}")
    values = (F.nanvl(F.col(name).cast("double"), F.lit(0.0)) for name in features)
    return F.array(*map(F.zeroifnull, values))


@dataclass(frozen=True)
class ChurnModel:
    """Boosted tree classifier whose size depends only on its settings, not the customer count."""

    features: list[str]
    settings: BoostingSettings
    base_log_odds: float
    trees: np.ndarray

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        settings: BoostingSettings = BoostingSettings(),
        features: Sequence[str] = FEATURES,
    ) -> "ChurnModel":
        """Fit `churned` on all rows of `train`. If it has only one class, always predict it."""
        churner_count, customer_count = train.agg(
            F.count_if(F.col("churned") == 1), F.count("*")
        ).first()
        if churner_count in (0, customer_count):
            empty_trees = np.zeros((0, 2**settings.max_depth), NODE)
            return cls(
                list(features),
                settings,
                math.inf if churner_count else -math.inf,
                empty_trees,
            )
        fitted = boost(
            training_rows(train, assemble_features(train, features), customer_count),
            settings,
        )
        return cls(list(features), settings, 0.0, trees_of(train.sparkSession, fitted))

    @property
    def knows_both_classes(self) -> bool:
        return math.isfinite(self.base_log_odds)

    def log_odds(self, inputs: np.ndarray) -> np.ndarray:
        """Return the predicted log-odds for each row of feature values."""
        return self.base_log_odds + tree_sum(self.trees, inputs)

    def score(self, customers: DataFrame) -> DataFrame:
        """Add each customer's `churn_probability` and `churn_risk_label`."""

        @F.pandas_udf("double")
        def log_odds(inputs: pd.Series) -> pd.Series:
            return pd.Series(self.log_odds(np.stack(inputs)))

        probability = 1 / (
            1 + F.exp(-log_odds(assemble_features(customers, self.features)))
        )
        scored = customers.withColumn("churn_probability", probability)
        return scored.withColumn(
            "churn_risk_label", risk_band(F.col("churn_probability"))
        )

    def to_record(self) -> dict:
        """Serialize the model, its feature list and its settings to one row of plain values."""
        trees = [
            {name: tree[name].tolist() for name in NODE.names} for tree in self.trees
        ]
        fitted_params = {"base_log_odds": self.base_log_odds, "forest": trees}
        return {"features": self.features} | asdict(self.settings) | fitted_params

    @classmethod
    def from_record(cls, record: Mapping) -> "ChurnModel":
        """Deserialize a model from the output of `to_record`."""
        settings = BoostingSettings(
            *(record[field.name] for field in fields(BoostingSettings))
        )
        trees = np.zeros((len(record["forest"]), 2**settings.max_depth), NODE)
        for tree, serialized_tree in zip(trees, record["forest"]):
            for name in NODE.names:
                tree[name] = serialized_tree[name]
        return cls(record["features"], settings, record["base_log_odds"], trees)
