"""Invoice line cleaning and merge queries in DuckDB SQL, plus shared SQL helpers."""

LINE_COLUMNS_SQL = "invoice_no, stock_code, description, quantity, invoice_ts, unit_price, customer_id, country"


def round_half_even_sql(expr: str, digits: int = 0) -> str:
    """Build SQL that rounds `expr` half-even to `digits` decimals, treating near-ties as ties."""
    return f"(round_even(round(({expr})::DOUBLE * 1e{digits}, {9 - digits}), 0) / 1e{digits})"


def exact_stddev_sql(column: str) -> str:
    """Build SQL for the sample standard deviation of an integer column.

    Uses exact sums so that floating-point error does not break ties between equal results.
    """
    numerator = (
        f"count(*) * sum({column}::HUGEINT * {column}) - sum({column}) * sum({column})"
    )
    return f"sqrt(({numerator}) / greatest(count(*) * (count(*) - 1), 1))"


def clean(source: str) -> str:
    """Build SQL that cleans and deduplicates the invoice lines in `source`."""
    return f"""
    SELECT *, (quantity * unit_price::DECIMAL(38, 4))::DECIMAL(38, 4) AS total_amount,
           invoice_ts::DATE AS invoice_date
    FROM (SELECT DISTINCT {LINE_COLUMNS_SQL} FROM {source})
    WHERE customer_id IS NOT NULL AND invoice_ts IS NOT NULL AND quantity > 0 AND unit_price > 0
      AND (invoice_no IS NULL OR left(invoice_no, 1) <> 'C')
    """


def histogram_sql(
    values_query: str, bins: int, count_alias: str, tolerance: str = "0"
) -> str:
    """Build SQL for an equal-width histogram of `value` per `metric` in `values_query`."""
    return f"""
    WITH measured AS ({values_query}),
    bins AS (
        SELECT metric, min(value) AS low, max(value) AS high,
               unnest(generate_series(1, if(max(value) > min(value), {bins}, 1))) AS bin_no
        FROM measured GROUP BY metric
    )
    SELECT bins.metric, bin_no::INT AS bin_no,
           low::DOUBLE + (high - low)::DOUBLE * (bin_no - 1) / {bins} AS lower_edge,
           low::DOUBLE + (high - low)::DOUBLE * bin_no / {bins} AS upper_edge,
           count(value) AS {count_alias}
    FROM bins LEFT JOIN measured
      ON measured.metric = bins.metric
     AND (value - low + {tolerance}) * {bins} >= (high - low) * (bin_no - 1)
     AND ((value - low + {tolerance}) * {bins} < (high - low) * bin_no OR bin_no = {bins} OR high = low)
    GROUP BY bins.metric, bin_no, low, high
    """


HISTORY = clean("invoice_lines")
FEED = clean("invoice_feed")
HISTORY_AND_FEED = clean(
    f"(FROM invoice_lines UNION ALL BY NAME SELECT {LINE_COLUMNS_SQL} FROM invoice_feed)"
)

CLEANED_TABLE = f"""
SELECT {LINE_COLUMNS_SQL}, total_amount, year(invoice_ts)::INT AS year, month(invoice_ts)::INT AS month,
       (isodow(invoice_ts) - 1)::INT AS day_of_week, invoice_date
FROM ({HISTORY})
"""

CLEANING_AUDIT = """
WITH sales AS (FROM invoice_lines WHERE invoice_no IS NULL OR left(invoice_no, 1) <> 'C'),
known AS (FROM sales WHERE customer_id IS NOT NULL),
single AS (SELECT DISTINCT * FROM known),
positive AS (FROM single WHERE quantity > 0 AND unit_price > 0),
counts AS (
    SELECT (SELECT count(*) FROM invoice_lines) AS raw_rows,
           (SELECT count(*) FROM sales) AS after_cancellations,
           (SELECT count(*) FROM known) AS after_anonymous,
           (SELECT count(*) FROM single) AS after_duplicates,
           (SELECT count(*) FROM positive) AS after_non_positive,
           (SELECT count(invoice_ts) FROM positive) AS clean_rows
)
SELECT *, raw_rows - clean_rows AS removed_rows,
       100 * (raw_rows - clean_rows) / nullif(raw_rows, 0) AS removed_pct
FROM counts
"""

MERGED_DAYS = f"""
SELECT invoice_date, count(*) AS line_count, count(*) FILTER (inserted) AS inserted_lines,
       sum(total_amount)::DOUBLE AS revenue
FROM (
    SELECT *, false AS inserted FROM ({HISTORY})
    UNION ALL SELECT *, true FROM (({FEED}) EXCEPT ({HISTORY}))
)
GROUP BY invoice_date
"""
