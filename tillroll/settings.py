"""Business defaults and per-run settings."""

from dataclasses import dataclass
from datetime import datetime

SEED = 42
HORIZON_DAYS = 30
BLEND_WEIGHT = 0.6
CHURN_DAYS = 90
LEAD_TIME_DAYS = 7
SERVICE_Z = 1.65
CLUSTER_COUNT = 6
TUNING_TRIALS = 20

# Model quality targets. Jobs report metrics against these targets but do not enforce them.
SILHOUETTE_TARGET = 0.35
MAPE_TARGET = 12.0
AUC_TARGET = 0.88
TOP_QUINTILE_PRECISION_TARGET = 0.75


@dataclass(frozen=True)
class Settings:
    """Configuration for a run of the batch jobs.

    `blend_weight` is the additive model's weight in the blended forecast. RFM scores are computed
    as of `snapshot` from earlier invoice lines; it defaults to one day after the latest line.
    """

    seed: int = SEED
    horizon_days: int = HORIZON_DAYS
    churn_days: int = CHURN_DAYS
    lead_time_days: int = LEAD_TIME_DAYS
    service_z: float = SERVICE_Z
    tuning_trials: int = TUNING_TRIALS
    blend_weight: float = BLEND_WEIGHT
    snapshot: datetime | None = None

    def __post_init__(self) -> None:
        if self.horizon_days < 1 or self.churn_days < 1:
            raise ValueError("horizon_days and churn_days must be at least 1")
        if min(self.seed, self.lead_time_days, self.tuning_trials) < 0:
            raise ValueError(
                "seed, lead_time_days and tuning_trials cannot be negative"
            )
        if not 0 <= self.blend_weight <= 1:
            raise ValueError("blend_weight must lie between 0 and 1")
