"""Log and persist job metrics so they can be compared across runs."""

import logging
from collections.abc import Mapping

from tillroll.jobs.tables import metrics_table
from tillroll.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def record_metrics(
    warehouse: Warehouse,
    job_name: str,
    metrics: Mapping[str, float | None],
    targets: Mapping[str, float] | None = None,
) -> None:
    """Log a job's metrics and save them to its metrics table."""
    records = [
        {
            "metric": name,
            "value": None if value is None else float(value),
            "target": (targets or {}).get(name),
        }
        for name, value in metrics.items()
    ]
    for record in records:
        target_suffix = (
            "" if record["target"] is None else f" (target {record['target']})"
        )
        log.info(
            "%s: %s = %s%s",
            job_name,
            record["metric"],
            metrics[record["metric"]],
            target_suffix,
        )
    warehouse.save_records(metrics_table(job_name), records)


def read_metrics(warehouse: Warehouse, job_name: str) -> dict[str, float | None]:
    """Return the metrics from a job's latest run."""
    return {
        row["metric"]: row["value"]
        for row in warehouse.load_records(metrics_table(job_name))
    }
