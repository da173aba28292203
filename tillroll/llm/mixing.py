"""Mix sources to target weights using a low-discrepancy schedule.

Each source's documents are reshuffled every epoch and concatenated into one stream, which is split
into blocks with a fixed word count. Slot `j` of the mix selects a source by looking up the `j`-th
van der Corput point in the cumulative weights, then takes that source's next block. This keeps
every contiguous range of the mix, not just the whole, close to the target proportions.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import arrays
from tillroll.llm.arrays import Batches, values
from tillroll.llm.tables import deduplicate_by_key, coalesce_to_empty
from tillroll.llm.texts import TEXT_BATCH_BYTES, WordSequences, to_utf8_bytes
from tillroll.operators.ranking import with_running_totals
from tillroll.session import materialize

# Weights are configured per source, so sources are collected to the driver and broadcast.
MAX_SOURCES = 1_000_000
_SLOTS_PER_TASK = 1 << 21

WeightFunction = Callable[[Sequence[str | None]], Sequence[float]]


@dataclass(frozen=True)
class MixPlan:
    """The training order and per-document statistics for a data mix.

    `pieces` defines the training order: each row places `n_words` words of `doc_id`, starting at
    `first_word`, at `slot_offset` within `slot`, for the given `epoch`. `documents` has each
    document's `source`, `size`, `source_size`, its source's `target` and the number of words
    sampled (`taken`). Slot numbers are increasing but not contiguous.
    """

    pieces: DataFrame
    documents: DataFrame


def mix_sources(
    docs: DataFrame,
    weight_fn: WeightFunction,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `share` times the corpus word count, using each word up to `max_epochs` times.

    `weight_fn` receives the source names sorted by code point, nulls last, and returns a weight for
    each. Every source contributes its target rounded to whole words, so at most one of its
    documents is truncated. The plan depends on `seed` and the input rows, but not on their order or
    partitioning.

    Null is treated as a separate source. Null and empty texts have size 0 and are never sampled.
    Rows with a null id are dropped and the rest are deduplicated by id.
    """
    if min(max_epochs, block_words) < 1 or share < 0:
        raise ValueError(
            "max_epochs and block_words must be positive, and share not negative"
        )
    spark = docs.sparkSession
    unique_docs = deduplicate_by_key(
        docs, "doc_id", coalesce_to_empty("text"), F.col("source").cast("string")
    )
    doc_sizes = materialize(
        unique_docs.mapInArrow(
            _count_words, "doc_id bigint, source string, size bigint"
        )
    )
    sources = _plan_sources(doc_sizes, weight_fn, share, max_epochs)
    source_plan = spark.createDataFrame(
        sources,
        "name string, source_size bigint, source_no bigint, target double, quota bigint",
    )
    doc_sizes = doc_sizes.join(
        F.broadcast(source_plan), F.col("source").eqNullSafe(F.col("name"))
    )

    slots = schedule_blocks(spark, -(-sources["quota"].to_numpy() // block_words))
    pieces = (
        _blocks(doc_sizes, block_words, seed)
        .join(slots, ["source_no", "block"])
        .select("slot", "slot_offset", "doc_id", "epoch", "first_word", "n_words")
    )
    sampled_counts = pieces.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
    documents = doc_sizes.select("doc_id", "source", "size", "source_size", "target")
    return MixPlan(
        pieces, documents.join(sampled_counts, "doc_id", "left").fillna(0, "taken")
    )


def compute_capped_targets(
    weights: np.ndarray, caps: np.ndarray, total: float
) -> np.ndarray:
    """Allocate `total` by weight, redistributing any excess until no target exceeds its cap."""
    targets = np.zeros(len(weights))
    order = np.flatnonzero(weights > 0)
    order = order[np.argsort(caps[order] / weights[order], kind="stable")]
    # Water-filling levels: the allocation per unit weight if all preceding sources are capped.
    levels = (total - arrays.lengths_to_offsets(caps[order])[:-1]) / np.cumsum(
        weights[order][::-1]
    )[::-1]
    targets[order] = np.minimum(caps[order], weights[order] * levels.max(initial=0))
    return targets


def schedule_blocks(spark: SparkSession, block_counts: np.ndarray) -> DataFrame:
    """Assign a `slot` to each `block` of each `source_no`, given the block count per source.

    The first 2^m van der Corput points, scaled by 2^m, are the integers below 2^m in bit-reversed
    order, so each source gets exactly one slot per block. Slots whose points fall beyond the last
    source are left unused.
    """
    offsets = arrays.lengths_to_offsets(block_counts)
    n_bits = int(max(offsets[-1] - 1, 0)).bit_length()

    def assign_slots(batches: Batches) -> Batches:
        for batch in batches:
            slot = values(batch, "id")
            point = np.zeros_like(slot)
            for bit in range(n_bits):
                point |= (slot >> bit & 1) << n_bits - 1 - bit
            slot = slot[point < offsets[-1]]
            point = point[point < offsets[-1]]
            source_no = np.searchsorted(offsets, point, "right") - 1
            rank = _count_earlier_points(
                point, offsets[source_no], offsets[source_no + 1], n_bits
            )
            yield pa.record_batch({"slot": slot, "source_no": source_no, "block": rank})

    slots = spark.range(
        1 << n_bits, numPartitions=math.ceil((1 << n_bits) / _SLOTS_PER_TASK)
    )
    return slots.mapInArrow(assign_slots, "slot bigint, source_no bigint, block bigint")


def _count_earlier_points(
    point: np.ndarray, low: np.ndarray, high: np.ndarray, n_bits: int
) -> np.ndarray:
    """Count earlier slots whose points lie in [low, high), giving a rank without sorting.

    A slot is earlier if its point has a 0 at the lowest bit where the two points differ. For each
    such bit, those points form one residue class, whose members in a range can be counted directly.
    """
    rank = np.zeros_like(point)
    for bit in range(n_bits):
        residue = point & (1 << bit) - 1
        n_in_range = (high - 1 - residue >> bit + 1) - (low - 1 - residue >> bit + 1)
        rank += (point >> bit & 1) * n_in_range
    return rank


def _count_words(batches: Batches) -> Batches:
    for batch in arrays.rebatch_by_bytes(batches, "text", TEXT_BATCH_BYTES):
        word_counts = pa.array(WordSequences(to_utf8_bytes(batch["text"])).counts)
        yield batch.drop_columns("text").append_column("size", word_counts)


def _plan_sources(
    doc_sizes: DataFrame, weight_fn: WeightFunction, share: float, max_epochs: int
) -> pa.Table:
    totals = doc_sizes.groupBy(F.col("source").alias("name")).agg(
        F.sum("size").alias("source_size")
    )
    totals = materialize(totals)
    if totals.count() > MAX_SOURCES:
        raise ValueError(
            f"Group the sources: a mix takes weights for at most {MAX_SOURCES}"
        )
    sources = totals.toArrow().sort_by("name")
    sizes = sources["source_size"].to_numpy()
    weights = np.array(weight_fn(sources["name"].to_pylist()), float)
    if (
        weights.shape != sizes.shape
        or not (np.isfinite(weights) & (weights >= 0)).all()
    ):
        raise ValueError("Every source needs one finite weight that is not negative")
    targets = compute_capped_targets(weights, max_epochs * sizes, share * sizes.sum())
    return (
        sources.append_column("source_no", pa.array(np.arange(len(sizes))))
        .append_column("target", pa.array(targets))
        .append_column("quota", pa.array(np.rint(targets).astype(np.int64)))
    )


def _blocks(doc_sizes: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Return the document spans that fill each source's blocks, up to its quota."""
    size, quota = F.col("size"), F.col("quota")
    epochs = F.sequence(F.lit(0), F.expr("(quota - 1) div source_size"))
    doc_epochs = (
        doc_sizes.filter((size > 0) & (quota > 0))
        .select(
            "source_no", "quota", "doc_id", "size", F.explode(epochs).alias("epoch")
        )
        .withColumn("draw", F.xxhash64(F.lit(seed), "epoch", "doc_id"))
    )
    streams = with_running_totals(
        doc_epochs, ["epoch", "draw", "doc_id"], ["size"], by=["source_no"]
    )
    start = F.col("start")
    end = F.col("end")
    block_start = F.col("block") * block_words
    spanned_blocks = F.expr(
        f"sequence(start div {block_words}, (end - 1) div {block_words})"
    )
    return (
        streams.withColumn("start", F.col("running_size") - size)
        .withColumn("end", F.least("running_size", quota))
        .filter(start < end)
        .withColumn("block", F.explode(spanned_blocks))
        .withColumns(
            {
                "slot_offset": F.greatest(start, block_start) - block_start,
                "first_word": F.greatest(start, block_start) - start,
                "n_words": F.least(end, block_start + block_words)
                - F.greatest(start, block_start),
            }
        )
    )
