"""Generate synthetic invoice lines for running the jobs without real data."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.settings import SEED
from tillroll.sources.inputs import INVOICE_LINES

# Products, country distribution (percent of lines) and date range of the sample data.
PRODUCTS = ["Mug", "Jug", "Teapot", "Platter", "Colander", "Lantern", "Doorstop"]
COUNTRY_SHARES = {
    "United Kingdom": 70,
    "Germany": 10,
    "France": 10,
    "Spain": 5,
    "Australia": 5,
}
FIRST_DAY = date(2022, 1, 1)
LAST_DAY = date(2024, 12, 31)

CANCELLED_PCT = 5
ANONYMOUS_PCT = 2


def generate_sample_lines(
    spark: SparkSession, lines: int = 50_000, customers: int = 1000, seed: int = SEED
) -> DataFrame:
    """Generate single-line invoices, of which exactly 5% are cancelled and 2% anonymous.

    Values are derived from the row ID and seed, so the output is independent of partitioning.
    """

    def hash_bucket(field: str, num_buckets: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), F.lit(field), "id"), F.lit(num_buckets))

    def build_sample_mask(percent: int, stride_ratio: float) -> Column:
        stride = int(lines * stride_ratio) + 1
        while lines and math.gcd(stride, lines) > 1:
            stride += 1
        return (
            F.col("id").cast("decimal(19,0)") * stride + seed
        ) % lines < lines * percent // 100

    is_cancelled = build_sample_mask(CANCELLED_PCT, 0.618)
    is_anonymous = build_sample_mask(ANONYMOUS_PCT, 0.414)
    countries = [name for name, share in COUNTRY_SHARES.items() for _ in range(share)]
    day_offset = hash_bucket("day", (LAST_DAY - FIRST_DAY).days + 1).cast("int")
    prefix = F.when(is_cancelled, "CINV").otherwise("INV")
    columns = {
        "invoice_no": F.format_string("%s%06d", prefix, F.col("id") + 1),
        "stock_code": F.format_string("SC%d", 1000 + hash_bucket("code", 8999)),
        "description": F.lit(PRODUCTS)[hash_bucket("product", len(PRODUCTS))],
        "quantity": (1 + hash_bucket("quantity", 49))
        * F.when(is_cancelled, -1).otherwise(1),
        "invoice_ts": F.date_add(F.lit(FIRST_DAY), day_offset),
        "unit_price": (50 + hash_bucket("price", 4951)) / 100,
        "customer_id": F.when(
            ~is_anonymous, 10_000 + hash_bucket("customer", customers)
        ),
        "country": F.lit(countries)[hash_bucket("country", len(countries))],
    }
    return INVOICE_LINES.conform(spark.range(lines).withColumns(columns))
