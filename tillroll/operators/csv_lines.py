"""Parse CSV invoice exports into typed columns, with a rejection reason for each invalid line."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.cleaning import (
    MONTH_FIRST_TIMESTAMP_PATTERN,
    normalize_timestamp_string,
)
from tillroll.sources.inputs import INVOICE_LINES, LINE_COLUMNS

ENCODING = "ISO-8859-1"

# A field is either quoted, with inner quotes doubled, or does not start with a quote. Spark's CSV
# reader would silently repair a malformed field, but the import must reject the line.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'

# Required formats for the non-string columns.
_COLUMN_PATTERNS = {
    "quantity": r"-?[0-9]+",
    "invoice_ts": r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}|"
    + MONTH_FIRST_TIMESTAMP_PATTERN,
    "unit_price": r"-?[0-9]+(\.[0-9]{1,4})?",
    "customer_id": r"[0-9]+(\.0)?",
}


def parse_csv_lines(records: DataFrame, encoding: str = ENCODING) -> DataFrame:
    """Parse `raw_bytes`, adding the eight typed line columns and a `reason` that is null if valid.

    Headers (`line_no` 1) and empty lines are skipped. An empty field is a valid null.
    """
    fields = F.regexp_extract_all(F.col("_text"), F.lit(rf"\G({_FIELD_PATTERN}),"), 1)
    tokenized = (
        records.filter((F.col("line_no") != 1) & (F.length("raw_bytes") > 0))
        .withColumn("_text", F.concat(F.decode("raw_bytes", encoding), F.lit(",")))
        .withColumns(
            {
                "_well_quoted": F.col("_text").rlike(rf"\A(?:{_FIELD_PATTERN},)*+\z"),
                "_fields": F.transform(fields, _unquote_field),
            }
        )
    )
    raw_values = {
        name: F.get("_fields", index) for index, name in enumerate(LINE_COLUMNS)
    }
    field_count = F.size("_fields")
    reason = F.coalesce(
        F.when(~F.col("_well_quoted"), "broken quoting"),
        F.when(
            field_count != len(LINE_COLUMNS),
            F.format_string("%d fields, not 8", field_count),
        ),
        *(
            F.when(raw_values[n].isNotNull() & F.col(n).isNull(), f"unreadable {n}")
            for n in _COLUMN_PATTERNS
        ),
    )
    parsed = tokenized.withColumns(
        {name: _cast_field(name, text) for name, text in raw_values.items()}
    )
    return parsed.select(*records.columns, *LINE_COLUMNS, reason.alias("reason"))


def _unquote_field(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _cast_field(name: str, text: Column) -> Column:
    if name not in _COLUMN_PATTERNS:
        return text
    normalized = text
    if name == "customer_id":
        normalized = F.substring_index(text, ".", 1)
    elif name == "invoice_ts":
        normalized = F.when(
            ~normalize_timestamp_string(text).startswith("0000"),
            normalize_timestamp_string(text),
        )
    is_well_formed = text.rlike(rf"\A(?:{_COLUMN_PATTERNS[name]})\z")
    return F.when(is_well_formed, normalized.try_cast(INVOICE_LINES.columns[name]))
