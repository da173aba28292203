"""Command-line interface: `python -m tillroll <command> --warehouse <folder> ...`."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime
from functools import partial

from tillroll.jobs import (
    churn,
    csv_import,
    dashboard,
    drift,
    forecast,
    full_run,
    ingestion,
    inventory,
    live_churn,
    refresh,
    segmentation,
    tables,
)
from tillroll.jobs.deliveries import merge_delivery
from tillroll.operators.churn.features import (
    compute_churn_cutoff,
    build_training_and_scoring_features,
)
from tillroll.operators.inventory import SERVICE_LEVELS, STATUSES
from tillroll.session import build_session
from tillroll.settings import CHURN_DAYS, SEED, Settings
from tillroll.sources.csv_files import as_csv, read_csv_records
from tillroll.sources.inputs import INVOICE_LINES, STOCK_COUNTS, stream_files
from tillroll.sources.sample_data import generate_sample_lines
from tillroll.sources.table import SchemaError
from tillroll.sources.warehouse import MissingTableError, Warehouse
from tillroll.streaming import lines, stock_alerts

log = logging.getLogger(__name__)

_OPTIONS = {
    "input": {"dest": "path", "required": True, "help": "file or folder to read"},
    "format": {"dest": "file_format", "choices": ["parquet", "csv"]},
    "interval": {"help": "keep running at this interval, such as '10 minutes'"},
    "key": {"choices": ["country", "stock_code"], "required": True},
    "table": {"choices": list(tables.RESULT_TABLES), "required": True},
    "lines": {"type": int},
    "customers": {"type": int},
    "start": {"type": date.fromisoformat},
    "end": {"type": date.fromisoformat},
    "demand_change_pct": {"type": int},
    "service_level": {"type": int, "choices": list(SERVICE_LEVELS)},
    "statuses": {"nargs": "+", "choices": STATUSES},
    **{field.name: {"type": field.type} for field in fields(Settings)},
    "snapshot": {"type": datetime.fromisoformat, "help": "score RFM as of this moment"},
}
_SETTINGS = tuple(field.name for field in fields(Settings))

# Maps each command name to its handler and options. A handler returns False to signal failure.
_COMMANDS: dict[str, tuple[Callable, Sequence[str]]] = {}


def _register_command(name: str, *options: str) -> Callable:
    def register(handler: Callable) -> Callable:
        _COMMANDS[name] = handler, options
        return handler

    return register


def _get_refresh_steps(
    warehouse: Warehouse, settings: Settings
) -> list[lines.RefreshFn]:
    has_drift_baseline = warehouse.exists(tables.LINE_BASELINE)
    return [
        refresh.daily_sales,
        refresh.country_daily_sales,
        refresh.rfm_scores,
        partial(refresh.reorder_points, settings=settings),
        partial(refresh.customer_lapses, settings=settings),
        *([refresh.weekly_line_drift] if has_drift_baseline else []),
    ]


def _print_page(page: dashboard.Page) -> bool:
    for widget in page.widgets:
        print(widget)
        page[widget].show()
    return page.notice is None


@_register_command("run", "input", "format", *_SETTINGS)
def _run(
    warehouse: Warehouse, path: str, file_format: str = "parquet", **settings
) -> bool:
    """Run all six stages on raw invoice lines, or resume an unfinished run."""
    stage_results_df = full_run.run(warehouse, path, Settings(**settings), file_format)
    stage_results_df.orderBy("stage_no").show()
    return stage_results_df.filter(
        stage_results_df["status"] == full_run.FAILED
    ).isEmpty()


@_register_command("ingestion", "input", "format", "snapshot")
def _ingestion(
    warehouse: Warehouse, snapshot: datetime | None = None, **source
) -> None:
    """Ingest raw invoice lines and write the cleaned, RFM and daily sales tables."""
    raw_df = ingestion.read_raw_lines(warehouse.spark, **source)
    ingestion.run(warehouse, raw_df, Settings(snapshot=snapshot))


@_register_command("segmentation", "seed")
def _segmentation(warehouse: Warehouse, **settings) -> None:
    """Cluster the stored customers and label the clusters."""
    segmentation.run(warehouse, Settings(**settings))


@_register_command("forecast", "horizon_days", "blend_weight")
def _forecast(warehouse: Warehouse, **settings) -> None:
    """Forecast total daily revenue."""
    forecast.run(warehouse, Settings(**settings))


@_register_command("backtest", "horizon_days", "blend_weight")
def _backtest(warehouse: Warehouse, **settings) -> None:
    """Measure revenue forecast error at successive cutoffs."""
    forecast.backtest(warehouse, Settings(**settings))


@_register_command("tune-blend", "horizon_days")
def _tune_blend(warehouse: Warehouse, **settings) -> None:
    """Blend the stored forecasts using the weight with the lowest backtest error."""
    forecast.tune_blend_weight(warehouse, Settings(**settings)).orderBy(
        "weight_pct"
    ).show()


@_register_command("churn", "seed", "churn_days", "tuning_trials")
def _churn(warehouse: Warehouse, **settings) -> None:
    """Tune, train, evaluate and explain the churn model, and score customers."""
    churn.run(warehouse, Settings(**settings))


@_register_command("inventory", "lead_time_days", "service_z")
def _inventory(warehouse: Warehouse, **settings) -> None:
    """Compute and store reorder recommendations."""
    inventory.run(warehouse, Settings(**settings))


@_register_command("drift")
def _drift(warehouse: Warehouse) -> bool:
    """Test the stored churn features for drift, and write the drift report."""
    if drift.run(warehouse) is None:
        return False
    drift.write_report(warehouse, warehouse.read(tables.CHURN_FEATURES))
    return True


@_register_command("forecast-by", "key", "horizon_days")
def _forecast_by(warehouse: Warehouse, key: str, **settings) -> None:
    """Forecast revenue per country or stock code."""
    cleaned_df = warehouse.read(tables.CLEANED_LINES)
    forecast.forecast_revenue_by(
        warehouse, cleaned_df, key, Settings(**settings).horizon_days
    )


@_register_command("forecast-demand", "horizon_days", "blend_weight")
def _forecast_demand(warehouse: Warehouse, **settings) -> None:
    """Forecast unit demand per stock code."""
    cleaned_df = warehouse.read(tables.CLEANED_LINES)
    config = Settings(**settings)
    forecast.forecast_product_demand(
        warehouse, cleaned_df, config.horizon_days, config.blend_weight
    )


@_register_command("plan-reorders", "input", "lead_time_days", "service_z")
def _plan_reorders(warehouse: Warehouse, path: str, **settings) -> None:
    """Plan reorders from the stored demand forecast and a table of stock counts."""
    stock_counts_df = warehouse.spark.read.schema(STOCK_COUNTS.ddl).parquet(path)
    cleaned_df = warehouse.read(tables.CLEANED_LINES)
    inventory.plan_from_forecast(
        warehouse, cleaned_df, stock_counts_df, Settings(**settings)
    )


@_register_command("churn-outlook", "seed", "churn_days")
def _churn_outlook(
    warehouse: Warehouse, seed: int = SEED, churn_days: int = CHURN_DAYS
) -> None:
    """Train the leakage-free churn model, or retrain it on drift, and score current customers."""
    cleaned_df = warehouse.read(tables.CLEANED_LINES)
    training_df, scoring_df = build_training_and_scoring_features(
        cleaned_df, churn_days
    )
    if warehouse.exists(tables.LIVE_CHURN_MODEL):
        live_churn.retrain_on_drift(warehouse, training_df)
    else:
        live_churn.train(warehouse, training_df, seed)
    live_churn.score_current_customers(
        warehouse, scoring_df, compute_churn_cutoff(cleaned_df, churn_days=0)
    )


@_register_command("churn-outcomes", "churn_days")
def _churn_outcomes(warehouse: Warehouse, churn_days: int = CHURN_DAYS) -> None:
    """Evaluate the stored churn predictions against invoice lines received since scoring."""
    live_churn.monitor_outcomes(
        warehouse, warehouse.read(tables.CLEANED_LINES), churn_days
    )


@_register_command("import-csv", "input")
def _import_csv(warehouse: Warehouse, path: str) -> None:
    """Parse Latin-1 CSV exports, quarantine invalid records, and print the typed table's folder."""
    csv_import.run(warehouse, read_csv_records(warehouse.spark, path))
    print(*warehouse.folders(tables.CSV_INVOICE_LINES))


@_register_command("deliver", "input", "churn_days", "lead_time_days", "service_z")
def _deliver(warehouse: Warehouse, path: str, **settings) -> None:
    """Merge an incremental batch of invoice lines and refresh the downstream tables."""
    merge_delivery(warehouse, ingestion.read_raw_lines(warehouse.spark, path))
    for refresh_step in _get_refresh_steps(warehouse, Settings(**settings)):
        refresh_step(warehouse)


@_register_command(
    "stream-lines", "input", "interval", "churn_days", "lead_time_days", "service_z"
)
def _stream_lines(
    warehouse: Warehouse, path: str, interval: str | None = None, **settings
) -> None:
    """Stream invoice lines from a folder of Parquet files and refresh the downstream tables."""
    raw_df = stream_files(warehouse.spark, path, INVOICE_LINES)
    refresh_steps = _get_refresh_steps(warehouse, Settings(**settings))
    lines.start(warehouse, raw_df, refresh_steps, interval).awaitTermination()


@_register_command("stream-stock", "input", "interval")
def _stream_stock(warehouse: Warehouse, path: str, interval: str | None = None) -> None:
    """Stream stock counts from a folder and emit stock alerts."""
    stock_counts_df = stream_files(warehouse.spark, path, STOCK_COUNTS)
    recommendations_df = warehouse.read(tables.INVENTORY_RECOMMENDATIONS)
    stock_alerts.start(
        warehouse, stock_counts_df, recommendations_df, interval
    ).awaitTermination()


@_register_command("compact")
def _compact(warehouse: Warehouse) -> None:
    """Compact the folders that incremental loads have added to the append-only tables."""
    for table in (tables.CUSTOMER_INVOICES, tables.DAILY_DEMAND, tables.CLEANED_LINES):
        if len(warehouse.folders(table)) > 1:
            warehouse.compact(table)


@_register_command("set-line-baseline")
def _set_line_baseline(warehouse: Warehouse) -> None:
    """Set the stored invoice lines as the baseline for weekly drift detection."""
    drift.set_line_baseline(warehouse, warehouse.read(tables.CLEANED_LINES))


@_register_command(
    "export", "statuses", "demand_change_pct", "lead_time_days", "service_z"
)
def _export(warehouse: Warehouse, **controls) -> None:
    """Export the reorder list for purchasing as CSV and print its folder."""
    recommendations_df = warehouse.read(tables.INVENTORY_RECOMMENDATIONS)
    inventory.export_reorder_list(warehouse, recommendations_df, **controls)
    print(*warehouse.folders(tables.REORDER_EXPORT))


@_register_command("export-table", "table")
def _export_table(warehouse: Warehouse, table: str) -> None:
    """Export a result table as CSV and print its folder."""
    result_table = tables.RESULT_TABLES[table]
    warehouse.replace(as_csv(result_table), warehouse.read(result_table))
    print(*warehouse.folders(as_csv(result_table)))


@_register_command("sales-page", "start", "end")
def _sales_page(warehouse: Warehouse, **controls) -> bool:
    """Print the sales dashboard's tables."""
    return _print_page(dashboard.sales_page(warehouse, **controls))


@_register_command("customer-page")
def _customer_page(warehouse: Warehouse) -> bool:
    """Print the customer dashboard's tables."""
    return _print_page(dashboard.customer_page(warehouse))


@_register_command("churn-page")
def _churn_page(warehouse: Warehouse) -> bool:
    """Print the churn report for the leakage-free model's scores."""
    return _print_page(dashboard.churn_page(warehouse))


@_register_command("forecast-page", "demand_change_pct", "horizon_days")
def _forecast_page(warehouse: Warehouse, **controls) -> bool:
    """Print the forecast dashboard's tables."""
    return _print_page(dashboard.forecast_page(warehouse, **controls))


@_register_command(
    "inventory-page", "demand_change_pct", "lead_time_days", "service_level", "statuses"
)
def _inventory_page(warehouse: Warehouse, **controls) -> bool:
    """Print the inventory dashboard's tables."""
    return _print_page(dashboard.inventory_page(warehouse, **controls))


@_register_command("sample-data", "lines", "customers", "seed")
def _sample_data(warehouse: Warehouse, **size) -> None:
    """Write synthetic invoice lines as sample input for the jobs, and print their folder."""
    warehouse.replace(INVOICE_LINES, generate_sample_lines(warehouse.spark, **size))
    print(*warehouse.folders(INVOICE_LINES))


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillroll", description="Retail analytics jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(function=handler)
        subparser.add_argument(
            "--warehouse", required=True, help="root folder of the stored tables"
        )
        for option in options:
            flag = f"--{option.replace('_', '-')}"
            subparser.add_argument(flag, default=argparse.SUPPRESS, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = vars(_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    handler = options.pop("function")
    warehouse_root = options.pop("warehouse")
    try:
        return int(
            handler(Warehouse(build_session(), warehouse_root), **options) is False
        )
    except (MissingTableError, SchemaError) as error:
        log.error("%s", error)
        return 1
