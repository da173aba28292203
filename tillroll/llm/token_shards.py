"""Read and write a corpus as a folder of entropy-coded shards that form one token stream.

Documents are range-partitioned by id, and each task tokenizes and encodes its partition into shards
(see `shard_format`). Any range of a shard can be decoded independently, so reads are parallel too.
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import arrays, files, rans
from tillroll.llm.arrays import Batches, values
from tillroll.llm.shard_format import ShardReader, write_shard
from tillroll.llm.tables import coalesce_to_empty
from tillroll.llm.texts import to_utf8_bytes
from tillroll.llm.tokenizing import TextEncoder
from tillroll.operators.ranking import with_running_totals
from tillroll.session import repartition_for_parallelism
from tillroll.sources.table import Table

_MANIFEST = Table(
    "manifest",
    {
        "task": "int",
        "shard": "int",
        "file": "string",
        "documents": "bigint",
        "tokens": "bigint",
        "bytes": "bigint",
    },
)


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_id: int,
    shard_text_bytes: int = 12 << 20,
    block_tokens: int = 1 << 14,
) -> DataFrame:
    """Write each text's token ids followed by `eos_id`, in `doc_id` order, and return the manifest.

    `folder` must be accessible from all executors; `tokenizer_file` is read on the driver and
    broadcast. A null or empty text encodes to just `eos_id`, and a text is never split across
    shards. Rows with a null id are dropped. Rows with duplicate ids are all written, since a data
    mix intentionally repeats documents.
    """
    if block_tokens < 1 or block_tokens % rans.LANES:
        raise ValueError(f"block_tokens must be a positive multiple of {rans.LANES}")
    spark = docs.sparkSession
    tokenizer_broadcast = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def write_partition(batches: Batches) -> Batches:
        encoder = None
        for shard_index, batch in enumerate(
            arrays.rebatch_by_bytes(batches, "text", shard_text_bytes)
        ):
            encoder = encoder or TextEncoder(tokenizer_broadcast.value, eos_id)
            lengths, token_ids = encoder.encode(to_utf8_bytes(batch["text"]))
            pa.default_memory_pool().release_unused()
            file_name, sink = files.create_unique_file(folder, ".tokens")
            with sink:
                write_shard(
                    sink, values(batch, "doc_id"), lengths, token_ids, block_tokens
                )
                file_size = sink.tell()
            yield pa.record_batch(
                {
                    "task": batch["task"][:1],
                    "shard": pa.array([shard_index], pa.int32()),
                    "file": [file_name],
                    "documents": [len(lengths)],
                    "tokens": [len(token_ids)],
                    "bytes": [file_size],
                }
            )

    # Include the source partition id in the range key to avoid skew from many identical rows.
    shards = (
        docs.select(F.col("doc_id").cast("long"), coalesce_to_empty("text"))
        .filter(F.col("doc_id").isNotNull())
        .withColumns({"tie": F.xxhash64("text"), "origin": F.spark_partition_id()})
        .repartitionByRange("doc_id", "tie", "origin")
        .sortWithinPartitions("doc_id", "tie")
        .select("doc_id", "text", F.spark_partition_id().alias("task"))
        .mapInArrow(write_partition, _MANIFEST.ddl)
    )
    files.commit_manifest(shards, folder, _MANIFEST)
    return files.read_manifest(spark, folder, _MANIFEST)


def has_token_shards(spark: SparkSession, folder: str) -> bool:
    """Return whether `write_token_shards` has committed its output to `folder`."""
    return files.is_committed(spark, folder, _MANIFEST)


def read_token_shards(
    spark: SparkSession, folder: str, split_tokens: int = 1 << 21
) -> DataFrame:
    """Return each written document's `doc_id`, global `start` offset, `n_tokens` and `ids`.

    `ids` contains little-endian unsigned 32-bit integers, readable with `numpy.frombuffer`. Shards
    are decoded in splits of `split_tokens` tokens. A corrupt shard fails the job.
    """

    def read_splits(batches: Batches) -> Batches:
        for split in (split for batch in batches for split in batch.to_pylist()):
            with files.open_file(f"{folder}/{split['file']}") as file:
                reader = ShardReader(file)
                offsets = arrays.lengths_to_offsets(reader.documents["n_tokens"])
                start_doc, end_doc = np.searchsorted(
                    offsets[:-1], [split["low"], split["low"] + split_tokens]
                )
                if start_doc == end_doc:
                    continue
                offsets = offsets[start_doc : end_doc + 1]
                token_ids = reader.tokens(int(offsets[0]), int(offsets[-1])).astype(
                    "<u4", copy=False
                )
            buffers = [
                None,
                pa.py_buffer(4 * (offsets - offsets[0])),
                pa.py_buffer(token_ids),
            ]
            token_ids = pa.Array.from_buffers(
                pa.large_binary(), end_doc - start_doc, buffers
            )
            yield pa.record_batch(
                {
                    "doc_id": reader.documents["doc_id"][start_doc:end_doc],
                    "start": split["before"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": token_ids.cast(pa.binary()),
                }
            )

    manifest = files.read_manifest(spark, folder, _MANIFEST)
    token_count = F.col("tokens")
    splits = with_running_totals(manifest, ["task", "shard"], ["tokens"]).select(
        "file",
        (F.col("running_tokens") - token_count).alias("before"),
        F.explode(F.sequence(F.lit(0), token_count - 1, F.lit(split_tokens))).alias(
            "low"
        ),
    )
    return repartition_for_parallelism(splits, "before", "low").mapInArrow(
        read_splits, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )
