"""Turn raw invoice lines into clean sales lines.

A clean line is a distinct row with a customer, a timestamp, a positive quantity and a positive
price, on an invoice that is not a cancellation. Strings are compared exactly and never trimmed.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.numbers import MONEY_TYPE, percentage
from tillroll.settings import SEED
from tillroll.sources.inputs import INVOICE_LINES, LINE_COLUMNS

CANCELLATION_PREFIX = "C"

# Deduplication holds a task's lines in memory, so the task count scales with the line count.
LINES_PER_TASK = 500_000
# Rows sampled per `LINES_PER_TASK` lines to detect skew and choose the partition keys.
SAMPLES_PER_TASK = 50

# The month-first timestamp format of spreadsheet exports, such as 3/4/2025 9:05.
MONTH_FIRST_TIMESTAMP_PATTERN = (
    r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}:[0-9]{2})"
)


def normalize_timestamp_string(text: Column) -> Column:
    """Rewrite a month-first timestamp string in the year-first format that Spark can cast."""
    return F.regexp_replace(text, rf"\A{MONTH_FIRST_TIMESTAMP_PATTERN}", "$3-$1-$2 $4")


def normalize_types(df: DataFrame) -> DataFrame:
    """Cast loosely typed lines, such as those from a spreadsheet or pandas, to the declared schema.

    NaN becomes null and an id like 17850.0 becomes 17850. A value that cannot be cast raises an
    error instead of silently becoming null.
    """
    source_types = dict(df.dtypes)
    columns = []
    for name, target_type in INVOICE_LINES.columns.items():
        value = F.col(name)
        if source_types.get(name) in ("float", "double"):
            value = F.when(~F.isnan(value), value)
        elif (source_types.get(name), target_type) == ("string", "bigint"):
            value = F.regexp_replace(value, r"\.0\z", "")
        elif (source_types.get(name), target_type) == ("string", "timestamp_ntz"):
            value = normalize_timestamp_string(value)
        cast_error = F.raise_error(
            F.concat(F.lit(f"Unreadable {name}: "), value.cast("string"))
        )
        cast_value = F.when(
            value.isNotNull(), F.coalesce(value.try_cast(target_type), cast_error)
        )
        columns.append(
            value if source_types.get(name) == target_type else cast_value.alias(name)
        )
    return df.select(*columns)


def _is_not_cancelled() -> Column:
    return F.col("invoice_no").isNull() | ~F.col("invoice_no").startswith(
        CANCELLATION_PREFIX
    )


def _has_customer() -> Column:
    return F.col("customer_id").isNotNull()


def _has_positive_quantity_and_price() -> Column:
    return (F.col("quantity") > 0) & (F.col("unit_price") > 0)


def _has_timestamp() -> Column:
    return F.col("invoice_ts").isNotNull()


def drop_cancellations(lines: DataFrame) -> DataFrame:
    """Drop invoices whose number starts with a capital C. Lines without a number are kept."""
    return lines.where(_is_not_cancelled())


def drop_anonymous(lines: DataFrame) -> DataFrame:
    """Drop lines without a customer."""
    return lines.where(_has_customer())


def drop_non_positive(lines: DataFrame) -> DataFrame:
    """Drop lines whose quantity or price is missing, zero or negative."""
    return lines.where(_has_positive_quantity_and_price())


def drop_undated(lines: DataFrame) -> DataFrame:
    """Drop lines without an invoice timestamp."""
    return lines.where(_has_timestamp())


def filter_valid_lines(raw: DataFrame) -> DataFrame:
    """Apply the row-level validation filters."""
    return (
        raw.transform(drop_cancellations)
        .transform(drop_anonymous)
        .transform(drop_non_positive)
        .transform(drop_undated)
    )


def dedupe_lines(lines: DataFrame, mark: str | None = None) -> DataFrame:
    """Deduplicate rows on all eight line columns.

    Other columns are dropped, except the boolean flag `mark`, which is true if any duplicate's is.
    """
    if mark:
        return lines.groupBy(*LINE_COLUMNS).agg(F.bool_or(mark).alias(mark))
    return lines.select(*LINE_COLUMNS).distinct()


def derive_line_columns(lines: DataFrame) -> DataFrame:
    """Add the exact line amount and the date parts, with Monday as weekday 0."""
    invoice_date = F.col("invoice_ts").cast("date")
    return lines.withColumns(
        {
            "total_amount": (F.col("quantity") * F.col("unit_price")).cast(MONEY_TYPE),
            "year": F.year(invoice_date),
            "month": F.month(invoice_date),
            "day_of_week": F.weekday(invoice_date),
            "invoice_date": invoice_date,
        }
    )


def compute_partition_count(spark: SparkSession, lines: int) -> int:
    """Return a partition count that uses all cores with at most `LINES_PER_TASK` lines per task."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(math.ceil(lines / (cores * LINES_PER_TASK)), 1)


def _is_skewed(keys: DataFrame) -> bool:
    """Estimate from a sample whether any key has more than `LINES_PER_TASK` lines."""
    sample = keys.dropna().sample(
        min(SAMPLES_PER_TASK / LINES_PER_TASK, 1.0), seed=SEED
    )
    return (
        not sample.groupBy(keys.columns)
        .count()
        .where(f"count > {SAMPLES_PER_TASK}")
        .isEmpty()
    )


def repartition_by_keys(lines: DataFrame, *keys: str, if_crowded: str) -> DataFrame:
    """Repartition stored lines by `keys`, keeping partition size independent of table size.

    If a key is too skewed to fit in one task, the `if_crowded` column is added as a partition key.
    """
    row_count = lines.count()
    if row_count > LINES_PER_TASK and _is_skewed(lines.select(*keys)):
        keys += (if_crowded,)
    return lines.repartition(
        compute_partition_count(lines.sparkSession, row_count), *keys
    )


def repartition_by_customer(
    df: DataFrame, if_crowded: str, copies: int = 1
) -> DataFrame:
    """Repartition stored rows by customer, sizing partitions for `copies` times the row count.

    A single scan counts and samples the rows. Only customers sampled at least twice are treated as
    skewed and salted: the added `part` column holds their `if_crowded` value, and is null for all
    others. Grouping by keys that include `customer_id` and `part` needs no further shuffle.
    """
    customer_id = F.col("customer_id")
    count = F.col("count")
    is_sampled = F.rand(SEED) < copies * SAMPLES_PER_TASK / LINES_PER_TASK
    sample_counts = (
        df.select(F.when(is_sampled, customer_id).alias("customer_id"))
        .groupBy(customer_id)
        .count()
    )
    row_count, skewed_ids = sample_counts.agg(
        F.zeroifnull(F.sum(count)), F.collect_list(F.when(count > 1, customer_id))
    ).first()
    salted = df.withColumn(
        "part", F.when(customer_id.isin(skewed_ids), F.col(if_crowded))
    )
    keys = ["customer_id", "part"] if skewed_ids else ["customer_id"]
    return salted.repartition(
        compute_partition_count(df.sparkSession, row_count * copies), *keys
    )


def _repartition_for_dedupe(raw: DataFrame, by_time: bool) -> DataFrame:
    """Co-locate duplicate lines, keeping partition size independent of table size.

    On its own, `distinct` first builds a hash table of each entire input split, which removes very
    few rows and spills. It also scatters the lines of a purchase, which compress well and can be
    aggregated map-side if co-located. If a purchase is too large for one task, `invoice_no` is
    added as a partition key.
    """
    if raw.isStreaming:
        return raw
    if by_time:
        num_partitions = compute_partition_count(raw.sparkSession, raw.count())
        return raw.repartitionByRange(
            num_partitions, "invoice_ts", "customer_id", "stock_code"
        )
    return repartition_by_keys(
        raw, "customer_id", "invoice_ts", if_crowded="invoice_no"
    )


def clean_lines(
    raw: DataFrame, by_time: bool = False, mark: str | None = None
) -> DataFrame:
    """Apply all cleaning rules. Filters are pushed down to the scan; only deduplication shuffles.

    With `by_time`, the result is range-partitioned by timestamp. A `mark` column is preserved as
    in `dedupe_lines`.
    """
    return derive_line_columns(
        dedupe_lines(filter_valid_lines(_repartition_for_dedupe(raw, by_time)), mark)
    )


def union_and_clean_lines(
    known_lines: DataFrame, new_lines: DataFrame, by_time: bool = False
) -> DataFrame:
    """Union and clean two sources in one shuffle. `is_known` flags rows found in `known_lines`."""
    combined = known_lines.select(*LINE_COLUMNS, F.lit(True).alias("is_known")).union(
        new_lines.select(*LINE_COLUMNS, F.lit(False))
    )
    return clean_lines(combined, by_time, mark="is_known")


def build_cleaning_audit(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Return one row counting the `raw` rows left after each rule; `clean` is the cleaned output.

    The counts apply deduplication before the quantity, price and timestamp rules. Only the rows
    those rules reject need deduplicating here, as the rest are counted in `clean`. One scan is
    therefore enough: each task aggregates all its other rows into one group before the shuffle.
    """
    is_customer_sale = _is_not_cancelled() & _has_customer()
    is_valid = F.coalesce(
        _has_positive_quantity_and_price() & _has_timestamp(), F.lit(False)
    )
    rejected_cols = (
        F.when(is_customer_sale & ~is_valid, F.col(name)).alias(name)
        for name in LINE_COLUMNS
    )
    count_exprs = {
        "raw_rows": F.count("*"),
        "after_cancellations": F.count_if(_is_not_cancelled()),
        "after_anonymous": F.count_if(is_customer_sale),
    }
    raw_counts = (
        raw.groupBy(*rejected_cols)
        .agg(*(count.alias(name) for name, count in count_exprs.items()))
        .agg(
            *(F.zeroifnull(F.sum(name)).alias(name) for name in count_exprs),
            F.count_if(_has_customer()).alias("rejected"),
            F.count_if(_has_positive_quantity_and_price()).alias("undated"),
        )
    )
    clean_counts = clean.agg(F.count("*").alias("clean_rows"))
    all_counts = raw_counts.unionByName(clean_counts, allowMissingColumns=True)
    raw_rows = F.sum("raw_rows")
    clean_rows = F.sum("clean_rows")
    return all_counts.agg(
        raw_rows.alias("raw_rows"),
        F.sum("after_cancellations").alias("after_cancellations"),
        F.sum("after_anonymous").alias("after_anonymous"),
        (clean_rows + F.sum("rejected")).alias("after_duplicates"),
        (clean_rows + F.sum("undated")).alias("after_non_positive"),
        clean_rows.alias("clean_rows"),
        (raw_rows - clean_rows).alias("removed_rows"),
        percentage(raw_rows - clean_rows, raw_rows).alias("removed_pct"),
    )
