"""Load CSV invoice exports into a typed table and quarantine malformed records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.jobs import tables
from tillroll.operators.csv_lines import ENCODING, parse_csv_lines
from tillroll.session import materialize
from tillroll.sources.inputs import INVOICE_CSV_RECORDS
from tillroll.sources.warehouse import Warehouse


def run(
    warehouse: Warehouse, records_df: DataFrame, encoding: str = ENCODING
) -> DataFrame:
    """Parse the records, overwrite the typed and quarantine tables, and return the typed table."""
    parsed_df = materialize(
        parse_csv_lines(INVOICE_CSV_RECORDS.validate(records_df), encoding)
    )
    is_valid = F.col("reason").isNull()
    warehouse.replace(tables.CSV_QUARANTINE, parsed_df.filter(~is_valid))
    return warehouse.replace(tables.CSV_INVOICE_LINES, parsed_df.filter(is_valid))
