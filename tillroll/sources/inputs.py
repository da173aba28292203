"""Schemas and readers for raw input tables, each stored as a `<name>.parquet` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.table import Table

INVOICE_LINES = Table(
    "invoice_lines",
    {
        "invoice_no": "string",
        "stock_code": "string",
        "description": "string",
        "quantity": "bigint",
        "invoice_ts": "timestamp_ntz",
        "unit_price": "decimal(18,4)",
        "customer_id": "bigint",
        "country": "string",
    },
)
LINE_COLUMNS = tuple(INVOICE_LINES.columns)

INVOICE_FEED = Table(
    "invoice_feed",
    {"message_id": "bigint", "received_at": "timestamp_ntz", **INVOICE_LINES.columns},
)

INVOICE_CSV_RECORDS = Table(
    "invoice_csv_records",
    {
        "record_id": "bigint",
        "file_name": "string",
        "line_no": "bigint",
        "raw_bytes": "binary",
    },
)

STOCK_COUNTS = Table(
    "stock_counts",
    {
        "count_id": "bigint",
        "stock_code": "string",
        "counted_at": "timestamp_ntz",
        "on_hand": "bigint",
    },
)

WHAT_IF_SCENARIOS = Table(
    "what_if_scenarios",
    {
        "scenario_id": "bigint",
        "scenario_name": "string",
        "demand_change_pct": "int",
        "lead_time_days": "int",
        "service_z": "double",
        "horizon_days": "int",
    },
)

REPORT_PERIODS = Table(
    "report_periods", {"period_id": "bigint", "start_date": "date", "end_date": "date"}
)


def get_input_path(data_dir: str, table: Table) -> str:
    """Return the path of a raw input table under `data_dir`."""
    return f"{data_dir.rstrip('/')}/{table.name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a raw input table with its declared schema."""
    return spark.read.schema(table.ddl).parquet(get_input_path(data_dir, table))


def stream_files(
    spark: SparkSession, path: str, table: Table, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from `path` using the schema of `table`, oldest file first."""
    reader = spark.readStream.schema(table.ddl).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default, Spark skips files more than a week older than the newest file it has seen.
    return reader.option("maxFileAge", "36500d").parquet(path)


def stream_input(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a raw input table as a stream."""
    # The file source rejects a single-file path but accepts a glob pattern that matches it.
    return stream_files(
        spark, f"{data_dir.rstrip('/')}/{{{table.name}.parquet}}", table
    )
