"""Near-duplicate detection for embeddings using a product-quantised inverted index (IVF-PQ).

Each vector is encoded into its nearest inverted list, and probes that list plus any with a nearby
boundary. Distances to encoded members come from lookup tables. The search radius is widened by each
member's quantisation error, so quantisation causes no false negatives. Candidates are then verified
with exact cosine similarity.

Lists are split into tiles of bounded size. Each tile emits link counts and vertex-to-root edges
instead of all matching pairs.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import arrays
from tillroll.llm.arrays import Batches, values
from tillroll.llm.quantisation import Quantiser
from tillroll.llm.tables import deduplicate_by_key
from tillroll.operators.components import find_local_roots, find_connected_components
from tillroll.session import materialize, repartition_for_parallelism

_ROWS_PER_CHUNK = 512
_POINTS_PER_LIST = 16
# Allows for rounding error in the float32 lookup tables.
_TABLE_TOLERANCE = 1e-3
_INVERTED_LIST_KEY = ("space", "list_no")


@dataclass(frozen=True)
class IndexSettings:
    """Configuration for the IVF-PQ index.

    The index is trained on a hash-based sample of at most `max_sample` vectors and
    `max_sample_values` components, and has about sqrt(n) inverted lists for n vectors. A list is
    probed if its boundary is within `probe_deviations` standard deviations of a linked vector's
    offset along one direction. The search is exact when `probe_deviations` >= sqrt(dimension).
    """

    subspaces: int = 16
    probe_deviations: float = 3.0
    max_sample: int = 1 << 16
    max_sample_values: int = 1 << 23
    block_vectors: int = 256


def embedding_duplicates(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Link same-label rows (`vec_id`, `embedding`, `label`) with cosine similarity >= `min_cosine`.

    Returns one row per vector: `vec_id`, `n_links` (number of direct neighbours), `component_id`
    (smallest id in the connected component) and `kept` (true for that id). Similarities are
    verified in double precision, so there are no false positives; a link is missed only if the
    neighbour is in a list that was not probed.

    Rows with a null label, and vectors that are null, zero or contain a null or non-finite
    component, are never linked. Vectors of different lengths do not link to each other. Identical
    vectors are searched once and link to each other. Rows with a null id are dropped and the rest
    are deduplicated by id.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must be in (0, 1]")
    vector = F.col("embedding")
    rows = deduplicate_by_key(
        embeddings, "vec_id", vector.cast("array<double>"), "label"
    )
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("label").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    # Two 64-bit hashes form a 128-bit fingerprint for grouping exact duplicates.
    fingerprint = F.struct(
        *(F.xxhash64(F.lit(n), "label", vector).alias(f"h{n}") for n in (1, 2))
    )
    rows = rows.withColumn("content", F.when(is_valid, fingerprint))
    space = F.concat_ws(":", F.size(vector), F.col("label").cast("string"))
    distinct_vectors = materialize(
        rows.filter(F.col("content").isNotNull())
        .groupBy("content")
        .agg(
            F.min("vec_id").alias("vec_id"),
            F.count("*").alias("copies"),
            F.first(space).alias("space"),
            F.first(vector).alias("embedding"),
        )
    )
    matches = materialize(
        _search(distinct_vectors.drop("content"), min_cosine, settings)
    )
    link_counts = matches.groupBy("vec_id").agg(F.sum("links").alias("links"))
    components = find_connected_components(
        matches.select("vec_id", "root").toDF("a", "b")
    )
    groups = (
        distinct_vectors.join(link_counts, "vec_id", "left")
        .join(components.withColumnRenamed("vertex", "vec_id"), "vec_id", "left")
        .select(
            "content",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("leader", "vec_id").alias("leader"),
        )
    )
    component_id = F.coalesce("leader", "vec_id")
    return rows.join(materialize(groups), "content", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("vec_id")).alias("kept"),
    )


def _normalise_vectors(vectors: pa.Array, width: int) -> np.ndarray:
    """L2-normalise vectors, then pad or truncate to `width`, which never increases a distance."""
    lengths = vectors.value_lengths().to_numpy()
    flat = vectors.flatten().to_numpy()
    starts = arrays.lengths_to_offsets(lengths)[:-1]
    flat = flat / np.maximum.reduceat(np.abs(flat), starts).repeat(lengths)
    flat /= np.sqrt(np.add.reduceat(flat**2, starts)).repeat(lengths)
    matrix = np.zeros((len(lengths), width))
    clipped_lengths = np.minimum(lengths, width)
    matrix[np.arange(width) < clipped_lengths[:, None]] = flat[
        arrays.concat_ranges(starts, clipped_lengths)
    ]
    return matrix


def _search(
    vectors: DataFrame, min_cosine: float, settings: IndexSettings
) -> DataFrame:
    """Search the index and return `vec_id`, its local `root` and its `links` count per tile."""
    spark = vectors.sparkSession
    ddl = "vec_id bigint, root bigint, links bigint"
    n_vectors, dimension = vectors.agg(
        F.count("*"), F.mode(F.size("embedding"), True)
    ).first()
    if not n_vectors:
        return spark.createDataFrame([], ddl)
    radius = math.sqrt(2 - 2 * min_cosine) + _TABLE_TOLERANCE
    margin = radius * min(1, settings.probe_deviations / math.sqrt(dimension))
    index = spark.sparkContext.broadcast(
        tuple(_fit_quantiser(vectors, n_vectors, dimension, radius, settings))
    )
    entries = materialize(
        vectors.mapInArrow(
            lambda batches: _assign_to_lists(batches, Quantiser(*index.value), margin),
            "vec_id bigint, list_no bigint, codes binary, error float",
        ).join(vectors.select("vec_id", "space"), "vec_id")
    )

    def scan_partition(batches: Batches) -> Batches:
        quantiser = Quantiser(*index.value)
        for tile in arrays.iter_groups(batches, *_INVERTED_LIST_KEY, "tile"):
            yield from _scan_tile(tile, quantiser, radius, min_cosine)

    tiles = _build_tiles(entries, vectors.drop("space"), settings.block_vectors)
    tiles = repartition_for_parallelism(
        tiles, *_INVERTED_LIST_KEY, "tile"
    ).sortWithinPartitions(*_INVERTED_LIST_KEY, "tile", "vec_id")
    return tiles.mapInArrow(
        lambda batches: arrays.coalesce_batches(scan_partition(batches)), ddl
    )


def _fit_quantiser(
    vectors: DataFrame,
    n_vectors: int,
    dimension: int,
    radius: float,
    settings: IndexSettings,
) -> Quantiser:
    sample_size = max(
        1, min(settings.max_sample, settings.max_sample_values // dimension)
    )
    eligible = vectors.filter(F.size("embedding") == dimension).withColumn(
        "draw", F.xxhash64("vec_id")
    )
    sample_keys = eligible.select("draw").orderBy("draw").limit(sample_size)
    sample = (
        eligible.join(F.broadcast(sample_keys), "draw")
        .select("draw", "embedding")
        .toArrow()
    )
    subspaces = min(settings.subspaces, dimension)
    width = dimension + -dimension % subspaces
    points = _normalise_vectors(
        sample.sort_by("draw")["embedding"].combine_chunks(), width
    )
    n_lists = max(1, min(math.isqrt(n_vectors), len(points) // _POINTS_PER_LIST))
    return Quantiser.fit(points.astype(np.float32), n_lists, subspaces, radius)


def _assign_to_lists(batches: Batches, quantiser: Quantiser, margin: float) -> Batches:
    """Yield one row per vector and probed list, with PQ codes only for the vector's assigned list.

    A pair spanning two lists is searched only from the lower list number to avoid double counting.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_CHUNK):
            chunk = batch.slice(start, _ROWS_PER_CHUNK)
            points = _normalise_vectors(
                chunk["embedding"], quantiser.centroids.shape[1]
            ).astype(np.float32)
            assigned_list, probe_mask = quantiser.probes(points, margin)
            codes, errors = quantiser.encode(points, assigned_list)
            row_idx, list_no = np.nonzero(
                probe_mask & (np.arange(probe_mask.shape[1]) >= assigned_list[:, None])
            )
            code_idx = pa.array(row_idx, mask=list_no != assigned_list[row_idx])
            yield pa.record_batch(
                {
                    "vec_id": values(chunk, "vec_id")[row_idx],
                    "list_no": list_no,
                    "codes": pa.array([code.tobytes() for code in codes]).take(
                        code_idx
                    ),
                    "error": pa.array(errors).take(code_idx),
                }
            )


def _build_tiles(
    entries: DataFrame, vectors: DataFrame, block_vectors: int
) -> DataFrame:
    """Hash-partition each list's members and queries into blocks, with one tile per block pair."""
    block_counts = entries.groupBy(*_INVERTED_LIST_KEY).agg(
        F.ceil(F.count("codes") / block_vectors).alias("rows"),
        F.ceil(F.count("*") / block_vectors).alias("columns"),
    )
    n_rows = F.col("rows")
    n_columns = F.col("columns")
    tile = F.col("tile")
    row, column = (
        F.pmod(F.xxhash64("vec_id"), n_blocks) for n_blocks in (n_rows, n_columns)
    )
    is_encoded = F.col("codes").isNotNull()
    query_tiles = F.sequence(column, n_rows * n_columns - 1, n_columns)
    member_tiles = F.sequence(row * n_columns, (row + 1) * n_columns - 1)
    tile_ids = F.when(is_encoded, F.array_union(query_tiles, member_tiles)).otherwise(
        query_tiles
    )
    return (
        entries.join(
            materialize(block_counts.filter(n_rows > 0)), list(_INVERTED_LIST_KEY)
        )
        .join(vectors, "vec_id")
        .withColumn("tile", F.explode(tile_ids))
        .withColumn("is_query", tile % n_columns == column)
        .withColumn(
            "is_member", is_encoded & (tile - tile % n_columns == row * n_columns)
        )
        .drop("rows", "columns")
    )


def _scan_tile(
    tile: pa.RecordBatch, quantiser: Quantiser, radius: float, min_cosine: float
) -> Batches:
    members, queries = (
        np.flatnonzero(values(tile, name)) for name in ("is_member", "is_query")
    )
    if not len(members) or not len(queries) or tile.num_rows < 2:
        return
    vectors = tile["embedding"]
    errors = values(tile, "error")
    points = _normalise_vectors(vectors, quantiser.centroids.shape[1])[queries].astype(
        np.float32
    )
    codes = b"".join(tile["codes"].take(members).to_pylist())
    codes = np.frombuffer(codes, np.uint8).reshape(len(members), -1)
    distances = quantiser.asymmetric_distances(
        points, tile["list_no"][0].as_py(), codes
    )
    is_candidate = distances <= (radius + errors[members, None]) ** 2
    # Members of the same list query each other, so keep only the query from the smaller id.
    is_candidate &= np.isnan(errors[queries]) | (queries < members[:, None])
    if not is_candidate.any():
        return

    member_mask = is_candidate.any(axis=1)
    query_mask = is_candidate.any(axis=0)
    members = members[member_mask]
    queries = queries[query_mask]
    normalised = _normalise_vectors(vectors, len(vectors[0]))
    is_linked = is_candidate[member_mask][:, query_mask] & (
        normalised[members] @ normalised[queries].T >= min_cosine
    )
    member_idx, query_idx = np.nonzero(is_linked)
    vec_id = values(tile, "vec_id")
    copies = values(tile, "copies")
    link_counts = np.zeros_like(vec_id)
    link_counts[members] += is_linked @ copies[queries]
    link_counts[queries] += copies[members] @ is_linked
    root = vec_id[
        find_local_roots(len(vec_id), members[member_idx], queries[query_idx])
    ]
    yield pa.record_batch(
        {"vec_id": vec_id, "root": root, "links": link_counts}
    ).filter(link_counts > 0)
