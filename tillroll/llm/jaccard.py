"""Exact self-join of documents by the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets are deduplicated, with the smallest id as representative.
2. Similar sets share a signature (see `signatures`). Each signature's leader is its lowest-rarity
   document. Documents with the same leader form a candidate group, or cell, which avoids
   enumerating pairs. A sketch prefilter drops members that cannot match any other in their cell
   before any text is shuffled.
3. Each cell is verified in blocks of bounded size, with the leader replicated to every block. Each
   block emits its connected components as vertex-to-root edges.
4. In a multi-block cell, members not yet connected to the leader (unsettled members) are verified
   against all others. This keeps the cost of a large near-duplicate cluster linear in its size.
5. The edges are merged into global connected components.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm import arrays
from tillroll.llm.arrays import Batches, values
from tillroll.llm.signatures import (
    SignatureGenerator,
    frequent_shingles,
    may_have_partner,
    parity_sketch,
    shingle_sets,
)
from tillroll.llm.tables import document_texts
from tillroll.llm.texts import TEXT_BATCH_BYTES
from tillroll.operators.components import find_local_roots, find_connected_components
from tillroll.session import materialize, repartition_for_parallelism

# Signature row roles: the only document in its batch with the signature (_ALONE), the batch's
# representative for a shared signature (_SPEAKS), or a pointer to that representative (_FOLLOWS).
_ALONE, _SPEAKS, _FOLLOWS = 0, 1, 2
_SIGNATURES_PER_BATCH = 1 << 19
_DOCUMENTS_PER_BLOCK = 128
_MAX_PREFILTER_CELL_SIZE = 1024
_MAX_MATRIX_ELEMENTS = 1 << 22
_VERIFIED_DDL = "cell bigint, doc_id bigint, root bigint, links bigint, settled boolean, text string"


@dataclass(frozen=True)
class _SimilarityJoinConfig:
    shingle_words: int
    threshold_pct: int
    count_links: bool
    block_shingles: int


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold_pct: int = 80,
    count_links: bool = False,
    max_frequent: int = 500_000,
    block_shingles: int = 1 << 18,
) -> DataFrame:
    """Cluster near duplicates, returning `doc_id`, `n_shingles` and `component_id` per document.

    `component_id` is the smallest id in the document's connected component. Text is split on ASCII
    whitespace and only A-Z is lowercased. Two documents are linked when their Jaccard similarity is
    at least `threshold_pct` percent; shingles are compared by 64-bit hash. `count_links` adds
    `n_links`, the number of direct neighbours, which requires comparing all pairs within each
    near-duplicate cluster. `max_frequent` limits the number of frequent shingles broadcast and
    `block_shingles` limits the size of a verification block; neither affects the result.

    A text shorter than `shingle_words` is treated as one shingle. Null and empty texts are never
    linked. Rows with a null id are dropped and the rest are deduplicated by id.
    """
    if shingle_words < 1 or not 0 < threshold_pct <= 100:
        raise ValueError("shingle_words must be positive and threshold_pct in 1 to 100")
    config = _SimilarityJoinConfig(
        shingle_words, threshold_pct, count_links, block_shingles
    )
    texts = document_texts(docs)
    set_summaries = materialize(
        texts.mapInArrow(
            lambda batches: _summarise_shingle_sets(batches, config),
            "doc_id bigint, n_shingles bigint, set binary, sketch binary",
        )
    )
    distinct_sets = materialize(
        set_summaries.filter(F.col("n_shingles") > 0)
        .groupBy("set", "n_shingles", "sketch")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    )
    candidates = _prefilter_candidates(
        _build_candidate_cells(texts, config, max_frequent), distinct_sets, config
    )
    verified = _verify_cells(candidates, texts, config)

    components = find_connected_components(
        verified.select("doc_id", "root").toDF("a", "b")
    )
    groups = distinct_sets.join(
        components.withColumnRenamed("vertex", "doc_id"), "doc_id", "left"
    )
    groups = groups.withColumn("leader", F.coalesce("leader", "doc_id"))
    columns = [
        "doc_id",
        "n_shingles",
        F.coalesce("leader", "doc_id").alias("component_id"),
    ]
    if count_links:
        link_counts = verified.groupBy("doc_id").agg(F.sum("links").alias("links"))
        groups = groups.join(link_counts, "doc_id", "left").fillna(0, "links")
        columns.append(
            F.coalesce(F.col("links") + F.col("copies") - 1, F.lit(0)).alias("n_links")
        )
    groups = materialize(groups.drop("doc_id", "n_shingles", "sketch"))
    return set_summaries.join(groups, "set", "left").select(*columns)


def _summarise_shingle_sets(batches: Batches, config: _SimilarityJoinConfig) -> Batches:
    for batch in arrays.rebatch_by_bytes(batches, "text", TEXT_BATCH_BYTES):
        sets = shingle_sets(batch["text"], config.shingle_words)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": list(map(len, sets)),
                "set": list(map(xxhash.xxh3_128_digest, sets)),
                "sketch": list(map(parity_sketch, sets)),
            }
        )


def _build_candidate_cells(
    texts: DataFrame, config: _SimilarityJoinConfig, max_frequent: int
) -> DataFrame:
    """Return the `cells`, identified by leader id, for each `doc_id` that shares a signature."""
    sc = texts.sparkSession.sparkContext
    frequent = sc.broadcast(
        frequent_shingles(texts, config.shingle_words, max_frequent)
    )
    signatures = texts.sortWithinPartitions("doc_id").mapInArrow(
        lambda batches: _compute_signatures(
            batches, SignatureGenerator(frequent.value, config.threshold_pct), config
        ),
        "signature bigint, rarity smallint, doc_id bigint, role tinyint",
    )
    role = F.col("role")
    is_follower = role == _FOLLOWS
    window = Window.partitionBy("signature", is_follower).orderBy("rarity", "doc_id")
    leader = F.first("doc_id").over(window.rowsBetween(Window.unboundedPreceding, 0))
    assignments = materialize(
        signatures.select(
            "doc_id", "role", F.when(is_follower, F.col("signature")).otherwise(leader)
        )
        .toDF("doc_id", "role", "cell")
        .filter((F.col("doc_id") != F.col("cell")) | (role == _SPEAKS))
        .distinct()
    )
    representatives = assignments.filter(role == _SPEAKS).select(
        F.col("doc_id").alias("speaker"), "cell"
    )
    followers = assignments.filter(is_follower).select(
        "doc_id", F.col("cell").alias("speaker")
    )
    memberships = followers.join(representatives, "speaker").select("doc_id", "cell")
    memberships = memberships.union(
        assignments.filter(~is_follower).select("doc_id", "cell")
    )
    return materialize(
        memberships.select(F.explode(F.array("doc_id", "cell")).alias("doc_id"), "cell")
        .groupBy("doc_id")
        .agg(F.collect_set("cell").alias("cells"))
    )


def _prefilter_candidates(
    cells: DataFrame, distinct_sets: DataFrame, config: _SimilarityJoinConfig
) -> DataFrame:
    """Return one row per deduplicated document and `cell` in which it may have a match.

    Cells too large for one task are salted across partitions, and all their members go on to
    verification.
    """

    def prefilter_partition(batches: Batches) -> Batches:
        for batch in arrays.rebatch_by_group(batches, "cell", "salt"):
            set_sizes = batch["n_shingles"].to_pylist()
            sketches = batch["sketch"].to_pylist()
            is_candidate = values(batch, "large").copy()
            for start, count in zip(
                *arrays.find_runs(values(batch, "cell"), values(batch, "salt"))
            ):
                group = slice(start, start + count)
                is_candidate[group] |= may_have_partner(
                    set_sizes[group], sketches[group], config.threshold_pct
                )
            yield batch.drop_columns("sketch").filter(is_candidate)

    cell = F.explode("cells").alias("cell")
    cell_sizes = cells.select(cell).groupBy("cell").count()
    large_cells = cell_sizes.filter(F.col("count") > _MAX_PREFILTER_CELL_SIZE)
    members = (
        cells.select("*", cell)
        .withColumn("cells", F.when(F.lit(config.count_links), F.col("cells")))
        .join(materialize(large_cells), "cell", "left")
        .join(distinct_sets.drop("set"), "doc_id")
        .withColumn("large", F.col("count").isNotNull())
        .withColumn("salt", F.when(F.col("large"), F.col("doc_id")).otherwise(0))
    )
    candidates = (
        repartition_for_parallelism(members, "cell", "salt")
        .sortWithinPartitions("cell", "salt", "n_shingles")
        .mapInArrow(prefilter_partition, members.drop("sketch").schema)
    )
    min_weight = config.block_shingles // _DOCUMENTS_PER_BLOCK
    max_weight = config.block_shingles
    weight = F.least(
        F.greatest("n_shingles", F.lit(min_weight)), F.lit(max_weight)
    ).alias("weight")
    return materialize(candidates.select("cell", "doc_id", "copies", weight, "cells"))


def _compute_signatures(
    batches: Batches, generator: SignatureGenerator, config: _SimilarityJoinConfig
) -> Batches:
    """Compute signatures, pre-aggregated per batch so that common signatures do not cause skew."""

    def generate_signature_batches() -> Batches:
        for batch in arrays.rebatch_by_bytes(batches, "text", TEXT_BATCH_BYTES):
            sets = shingle_sets(batch["text"], config.shingle_words)
            tokens = [generator.ordered(shingles) for shingles in sets if len(shingles)]
            if tokens:
                signatures = list(map(generator.sign, tokens))
                counts = list(map(len, signatures))
                doc_ids = values(batch, "doc_id")[
                    [len(shingles) > 0 for shingles in sets]
                ]
                rarity = np.array(list(map(generator.rarity, tokens)), np.int16)
                columns = [
                    np.concatenate(signatures),
                    rarity.repeat(counts),
                    doc_ids.repeat(counts),
                ]
                yield pa.record_batch(columns, ["signature", "rarity", "doc_id"])

    column_names = ["signature", "rarity", "doc_id", "role"]
    for rows in arrays.coalesce_batches(
        generate_signature_batches(), _SIGNATURES_PER_BATCH
    ):
        order = np.lexsort((values(rows, "rarity"), values(rows, "signature")))
        signature, rarity, doc_id = (
            column.to_numpy()[order] for column in rows.columns
        )
        run_starts, run_lengths = arrays.find_runs(signature)
        role = np.where(run_lengths > 1, _SPEAKS, _ALONE).astype(np.int8)
        # Keep each document's rows adjacent to improve shuffle compression.
        input_order = np.argsort(order[run_starts])
        unique_idx = run_starts[input_order]
        columns = [
            signature[unique_idx].view(np.int64),
            rarity[unique_idx],
            doc_id[unique_idx],
            role[input_order],
        ]
        yield pa.record_batch(columns, column_names)

        representative = doc_id[run_starts].repeat(run_lengths)
        is_follower = representative != doc_id
        representative = representative[is_follower]
        follower = doc_id[is_follower]
        order = np.lexsort((follower, representative))
        unique_idx = order[arrays.find_runs(representative[order], follower[order])[0]]
        role = np.full(len(unique_idx), _FOLLOWS, np.int8)
        yield pa.record_batch(
            [
                representative[unique_idx],
                rarity[is_follower][unique_idx],
                follower[unique_idx],
                role,
            ],
            column_names,
        )


def _block_count(weight: Column, config: _SimilarityJoinConfig) -> Column:
    return F.ceil(F.sum(weight) / config.block_shingles)


def _verify_cells(
    members: DataFrame, texts: DataFrame, config: _SimilarityJoinConfig
) -> DataFrame:
    """Verify candidates and return `doc_id`, its local `root` and its `links` count per tile."""
    cell_sizes = materialize(
        members.groupBy("cell")
        .agg(
            _block_count(F.col("weight"), config).alias("blocks"),
            F.count("*").alias("size"),
        )
        .filter(F.col("size") > 1)
    )
    n_blocks = F.col("blocks")
    assigned_block = F.array(F.pmod(F.xxhash64("doc_id"), n_blocks))
    tile_ids = F.when(
        F.col("doc_id") == F.col("cell"), F.sequence(F.lit(0), n_blocks - 1)
    )
    first_pass = _verify_tiles(
        members.join(cell_sizes, "cell")
        .join(texts, "doc_id")
        .withColumn("tile", F.explode(tile_ids.otherwise(assigned_block)))
        .withColumns({"side": F.lit(0), "partial": n_blocks > 1}),
        config,
    )
    if cell_sizes.filter(n_blocks > 1).count() == 0:
        return first_pass
    pending = first_pass.filter(F.col("text").isNotNull()).select(
        "cell", "doc_id", "settled", "text"
    )
    pending = pending.dropDuplicates(["cell", "doc_id"]).join(
        members, ["cell", "doc_id"]
    )
    return first_pass.union(
        _verify_tiles(_build_block_pairs(materialize(pending), config), config)
    )


def _build_block_pairs(members: DataFrame, config: _SimilarityJoinConfig) -> DataFrame:
    """Partition members into blocks and pair each unsettled block with itself and all later blocks.

    Unsettled blocks are numbered first. `side` is 0 when a block is paired with itself; otherwise
    it is -1 for the earlier block and 1 for the later one.
    """
    is_settled = F.col("settled")
    weight = F.col("weight")
    block_counts = members.groupBy("cell").agg(
        _block_count(F.when(~is_settled, weight), config).alias("open"),
        _block_count(F.when(is_settled, weight).otherwise(0), config).alias("done"),
    )
    block = F.col("block")
    other_block = F.col("other")
    doc_hash = F.xxhash64("doc_id")
    n_blocks = F.col("open") + F.col("done")
    settled_block = F.col("open") + F.pmod(doc_hash, "done")
    assigned_block = F.when(is_settled, settled_block).otherwise(
        F.pmod(doc_hash, "open")
    )
    paired_blocks = F.sequence(
        F.lit(0), F.when(is_settled, F.col("open")).otherwise(n_blocks) - 1
    )
    return (
        members.join(materialize(block_counts.filter(F.col("open") > 0)), "cell")
        .withColumn("block", assigned_block)
        .withColumn("other", F.explode(paired_blocks))
        .withColumn(
            "tile",
            F.least(block, other_block) * n_blocks + F.greatest(block, other_block),
        )
        .withColumns(
            {"side": F.signum(block - other_block).cast("int"), "partial": F.lit(False)}
        )
    )


def _verify_tiles(df: DataFrame, config: _SimilarityJoinConfig) -> DataFrame:
    def verify_partition(batches: Batches) -> Batches:
        bounded_batches = arrays.rebatch_by_bytes(batches, "text", TEXT_BATCH_BYTES)
        return (
            _verify_tile_batch(batch, config)
            for batch in arrays.rebatch_by_group(bounded_batches, "cell", "tile")
        )

    df = df.select(
        "cell", "tile", "side", "partial", "doc_id", "copies", "cells", "text"
    )
    tiles = repartition_for_parallelism(df, "cell", "tile").sortWithinPartitions(
        "cell", "tile", "doc_id"
    )
    return materialize(tiles.mapInArrow(verify_partition, _VERIFIED_DDL))


def _verify_tile_batch(
    batch: pa.RecordBatch, config: _SimilarityJoinConfig
) -> pa.RecordBatch:
    """Compare all sets within each tile. `partial` tiles skip link counting and retain text."""
    cell, doc_id, side, is_partial = (
        values(batch, name) for name in ("cell", "doc_id", "side", "partial")
    )
    sets = shingle_sets(batch["text"], config.shingle_words)
    copies = values(batch, "copies")
    set_sizes = np.array(list(map(len, sets)))
    root = doc_id.copy()
    link_counts = np.zeros_like(doc_id)
    is_settled = np.zeros(len(doc_id), bool)
    for start, count in zip(*arrays.find_runs(cell, values(batch, "tile"))):
        tile = slice(start, start + count)
        overlap = _intersection_sizes(sets[tile])
        is_linked = 100 * overlap >= config.threshold_pct * (
            set_sizes[tile] + set_sizes[tile, None] - overlap
        )
        np.fill_diagonal(is_linked, False)
        root[tile] = doc_id[tile][find_local_roots(count, *np.nonzero(is_linked))]
        if not config.count_links:
            is_settled[tile] = (
                root[tile, None] == root[tile][doc_id[tile] == cell[start]]
            ).any(axis=1)
        elif not is_partial[start]:
            # Count each pair once, in a single tile of the lowest-id cell containing both.
            cells = batch["cells"][tile].to_numpy(zero_copy_only=False)
            is_linked &= (
                _intersection_sizes(
                    [doc_cells[doc_cells < cell[start]] for doc_cells in cells]
                )
                == 0
            )
            link_counts[tile] = (
                is_linked & (side[tile] == -side[tile, None])
            ) @ copies[tile]
    text = batch["text"].take(pa.array(np.arange(len(cell)), mask=~is_partial))
    columns = {"root": root, "links": link_counts, "settled": is_settled, "text": text}
    verified = pa.record_batch({"cell": cell, "doc_id": doc_id} | columns)
    return verified.filter((root != doc_id) | (link_counts > 0) | is_partial)


def _intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes via incidence matrix products (off-diagonal only)."""
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    _, frequencies = arrays.find_runs(elements[order])
    row = arrays.get_parent_indices(list(map(len, sets)))[order][
        np.repeat(frequencies > 1, frequencies)
    ]
    column = arrays.get_parent_indices(frequencies[frequencies > 1])
    overlap = np.zeros((len(sets), len(sets)), np.int64)
    width = _MAX_MATRIX_ELEMENTS // len(sets)
    for start, count in zip(*arrays.find_runs(column // width)):
        chunk = slice(start, start + count)
        incidence = np.zeros((len(sets), column[chunk][-1] % width + 1), np.float32)
        incidence[row[chunk], column[chunk] % width] = 1
        overlap += (incidence @ incidence.T).astype(np.int64)
    return overlap
