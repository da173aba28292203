"""Equal-width histograms."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tillroll.functions.numbers import integer_divide
from tillroll.operators.joins import join_summary

# Floating-point values within this tolerance below a bin edge are treated as on the edge.
EDGE_TOLERANCE = 1e-12


def histogram(
    df: DataFrame, bins: int, count_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Sum `weight` in equal-width bins of `value`, from each group's minimum to its maximum.

    Bins include their lower edge, and the last bin also includes its upper edge. Integers and
    decimals are binned exactly. Empty bins have a count of 0, and a constant group has one bin.
    """
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    bin_no = F.col("bin_no")
    bounds = df.groupBy(*by).agg(F.min(value).alias("low"), F.max(value).alias("high"))
    if isinstance(df.schema["value"].dataType, DoubleType):
        bin_index = F.floor((value - low + EDGE_TOLERANCE) * bins / (high - low))
    else:
        bin_index = integer_divide((value - low) * bins, high - low)
    assigned_bin = (
        F.when(high > low, F.least(bin_index + 1, F.lit(bins))).otherwise(1).cast("int")
    )
    bin_weights = (
        join_summary(df, bounds, by)
        .groupBy(*by, low, high, assigned_bin.alias("bin_no"))
        .agg(F.sum("weight").alias("weight"))
        .groupBy(*by, low, high)
        .agg(
            F.map_from_entries(F.collect_list(F.struct(bin_no, "weight"))).alias(
                "weights"
            )
        )
    )
    all_bins = F.sequence(F.lit(1), F.when(high > low, bins).otherwise(1))
    start = low.cast("double")
    span = (high - low).cast("double")
    upper_edge = F.when(bin_no == bins, high.cast("double")).otherwise(
        start + span * bin_no / bins
    )
    return bin_weights.withColumn("bin_no", F.explode(all_bins)).select(
        *by,
        bin_no,
        (start + span * (bin_no - 1) / bins).alias("lower_edge"),
        upper_edge.alias("upper_edge"),
        F.coalesce(F.try_element_at("weights", bin_no), F.lit(0)).alias(count_col),
    )
