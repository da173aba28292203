"""Web archives: write pages with revisit records, and read archives of any size in splits.

An archive has no index, and a payload can contain bytes that look exactly like a record. Each split
is therefore scanned for candidate records and the offsets at which their successors would start.
The valid records are those reachable from offset 0. Pointer jumping finds them in a logarithmic
number of steps: first within each split, then with joins across the splits of a file.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillroll.llm import arrays, files, warc_records
from tillroll.llm.arrays import Batches
from tillroll.llm.tables import deduplicate_by_key, coalesce_to_empty
from tillroll.session import (
    materialize,
    repartition_for_parallelism,
    get_shuffle_partitions,
)
from tillroll.sources.table import Table

PAGE_ID_HEADER = "WARC-Page-ID"

_MANIFEST = Table("manifest", {"file": "string", "length": "bigint"})
_SPLITS_DDL = (
    "path string, length bigint, start bigint, "
    "offsets array<bigint>, successors array<bigint>, exits array<bigint>"
)
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)
_BATCH_BYTES = 1 << 20
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    gzip_level: int | None = 1,
    file_payload_bytes: int = 1 << 30,
    date: datetime | None = None,
) -> DataFrame:
    """Write a record for each page (`page_id`, `url`, `html`); return the files' `path`, `length`.

    Among pages with identical payloads of at least `min_revisit_bytes`, the smallest id is written
    as the response and the others as revisit records. Records are uncompressed if `gzip_level` is
    None. Null html becomes an empty payload and a null url becomes "about:blank". Rows without an
    id are dropped, and the rest are deduplicated by id.
    """
    warc_date = (
        f"{(date or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    suffix = ".warc" if gzip_level is None else ".warc.gz"
    payload = coalesce_to_empty("html").cast("binary").alias("payload")
    pages = deduplicate_by_key(pages, "page_id", payload, F.col("url").cast("string"))
    # Give small payloads a unique key so they are never written as revisit records.
    small_payload_key = F.when(
        F.length("payload") < min_revisit_bytes, F.col("page_id")
    ).otherwise(0)
    # Salting spreads duplicate payloads across all tasks; only one row per salt enters the window.
    salt = F.pmod(
        F.xxhash64("page_id"), F.lit(get_shuffle_partitions(pages.sparkSession))
    )
    pages = pages.withColumns(
        {"digest": F.sha2("payload", 256), "alone": small_payload_key, "salt": salt}
    )
    join_keys = ["digest", "alone", "salt"]
    payload_window = Window.partitionBy("digest", "alone")
    originals = materialize(
        pages.groupBy(join_keys)
        .agg(
            F.min(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .withColumn("original", F.min("original").over(payload_window))
        .withColumn("copies", F.sum("copies").over(payload_window))
        .where(F.col("copies") > 1)
        .drop("copies")
    )

    def write_partition(batches: Batches) -> Batches:
        small_batches = arrays.rebatch_by_bytes(batches, "payload", _BATCH_BYTES)
        page_iter = (page for batch in small_batches for page in batch.to_pylist())
        page = next(page_iter, None)
        while page:
            (name, out), bytes_written = files.create_unique_file(folder, suffix), 0
            with out:
                while page and bytes_written < file_payload_bytes:
                    out.write(
                        warc_records.format_record(
                            *_build_record(page, warc_date), gzip_level
                        )
                    )
                    bytes_written, page = bytes_written + len(page["payload"]), next(
                        page_iter, None
                    )
                length = out.tell()
            yield pa.record_batch({"file": [name], "length": [length]})

    records = pages.join(originals, join_keys, "left")
    files.commit_manifest(
        records.mapInArrow(write_partition, _MANIFEST.ddl), folder, _MANIFEST
    )
    return list_committed_archives(pages.sparkSession, folder)


def list_committed_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `path` and `length` of each archive that `write_warc` committed to a folder."""
    manifest = files.read_manifest(spark, folder, _MANIFEST)
    return manifest.select(
        F.concat(F.lit(f"{folder}/"), "file").alias("path"), "length"
    )


def list_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """Return the `path` and `length` of each file in a folder or glob, such as a crawl's files."""
    return spark.read.format("binaryFile").load(pattern).select("path", "length")


def read_warc(archives: DataFrame, split_bytes: int = 16 << 20) -> DataFrame:
    """Read every record of `archives` (path, length) as `path`, `offset`, `headers` and `payload`.

    Header names are lowercased. The result does not depend on `split_bytes`. Empty files have no
    records; a record chain that breaks before the end of its file fails the job.
    """
    archives = archives.select("path", "length").where(F.col("length") > 0)
    split_starts = F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    splits = repartition_for_parallelism(
        archives.withColumn("start", F.explode(split_starts)), "path", "start"
    )
    splits = materialize(
        splits.mapInArrow(lambda batches: _scan(batches, split_bytes), _SPLITS_DDL)
    )
    max_length = archives.agg(F.max("length")).first()[0] or 1
    entry_offsets = _find_split_entry_offsets(
        archives, splits, ((max_length - 1) // split_bytes).bit_length()
    )
    split_entries = entry_offsets.withColumn(
        "start", F.col("offset") - F.col("offset") % split_bytes
    )
    chains = splits.drop("exits").join(split_entries, ["path", "start"])
    return repartition_for_parallelism(chains, "path", "start").mapInArrow(
        lambda batches: _read_record_chains(batches, split_bytes),
        from_arrow_schema(_RECORD_SCHEMA),
    )


def archived_pages(records: DataFrame) -> DataFrame:
    """Summarize the records written by `write_warc`, resolving each revisit to its response.

    Returns `page_id`, `payload_bytes` and `payload_digest` (computed from the payload as read),
    `record_type`, `refers_to` (the response's page id, for revisits) and `url`.
    """
    headers = F.col("headers")
    metadata = materialize(
        records.select(
            headers[PAGE_ID_HEADER.lower()].cast("long").alias("page_id"),
            headers["warc-type"].alias("record_type"),
            headers["warc-target-uri"].alias("url"),
            F.coalesce(headers["warc-refers-to"], headers["warc-record-id"]).alias(
                "holder"
            ),
            F.length("payload").cast("long").alias("payload_bytes"),
            F.sha2("payload", 256).alias("payload_digest"),
        )
    )
    is_revisit = F.col("record_type") == "revisit"
    responses = metadata.where(F.col("record_type") == "response")
    payloads = responses.select(
        "holder", "payload_bytes", "payload_digest", F.col("page_id").alias("refers_to")
    )
    revisits = metadata.where(is_revisit).drop("payload_bytes", "payload_digest")
    return responses.unionByName(
        revisits.join(payloads, "holder", "left"), allowMissingColumns=True
    ).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def _build_record_id(page: dict, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, digest + str(page['page_id'])).urn}>"


def _encode_target_uri(page: dict) -> str:
    return quote(page["url"] or "about:blank", _URI_SAFE_CHARS)


def _build_record(page: dict, warc_date: str) -> tuple[dict[str, str], bytes]:
    payload = page["payload"]
    original = page["original"]
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _build_record_id(page, page["digest"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _encode_target_uri(page),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        PAGE_ID_HEADER: page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    http_headers = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    http_headers += b"Content-Length: %d\r\n\r\n" % len(payload)
    if original is None or original["page_id"] == page["page_id"]:
        return headers, http_headers + payload
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": _build_record_id(original, page["digest"]),
        "WARC-Refers-To-Target-URI": _encode_target_uri(original),
        "WARC-Refers-To-Date": warc_date,
    }
    return headers | revisit_headers, http_headers


@contextmanager
def _open_split_reader(split: dict, split_bytes: int) -> Iterator[warc_records.Reader]:
    """Yield a reader that buffers the split and falls back to the file for reads outside it."""
    with files.open_file(split["path"]) as file:
        start, length = split["start"], split["length"]
        buffer = file.read_at(min(split_bytes + _BATCH_BYTES, length - start), start)

        def read(offset: int, size: int) -> bytes:
            size = max(min(size, length - offset), 0)
            if not size or start <= offset <= start + len(buffer) - size:
                return buffer[offset - start : offset - start + size]
            return file.read_at(size, offset)

        yield read


def _get_successor_indices(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Return each candidate's successor index within the split, or its own index if it has none."""
    indices = np.minimum(np.searchsorted(offsets, successors), len(offsets) - 1)
    return np.where(offsets[indices] == successors, indices, np.arange(len(offsets)))


def _scan(batches: Batches, split_bytes: int) -> Batches:
    """Add each split's candidate `offsets`, their `successors`, and their chains' `exits`."""
    for row in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
        (split,) = row.to_pylist()
        with _open_split_reader(split, split_bytes) as read:
            start = split["start"]
            candidates = list(
                warc_records.find_candidate_records(read, start, start + split_bytes)
            )
        offsets, successors = np.array(candidates, np.int64).reshape(-1, 2).T
        tail_indices = _get_successor_indices(offsets, successors)
        for _ in range(len(tail_indices).bit_length()):
            tail_indices = tail_indices[tail_indices]
        columns = {
            "offsets": offsets,
            "successors": successors,
            "exits": successors[tail_indices],
        }
        for name, column in columns.items():
            row = row.append_column(
                name, pa.array([column.tolist()], pa.list_(pa.int64()))
            )
        yield row


def _find_split_entry_offsets(
    archives: DataFrame, splits: DataFrame, num_steps: int
) -> DataFrame:
    """Return each `path` and `offset` where the chain from offset 0 enters a split or breaks."""
    pairs = F.arrays_zip(
        F.col("offsets").alias("offset"), F.col("exits").alias("target")
    )
    jumps = splits.select("path", "length", F.inline(pairs))
    jumps = jumps.where(F.col("target") < F.col("length")).drop("length")
    reachable = archives.select("path", F.lit(0).cast("long").alias("offset"))
    join_keys = ["path", "offset"]
    target_cols = ["path", F.col("target").alias("offset")]
    for step in range(num_steps):
        if step:
            next_jumps = jumps.toDF("path", "target", "beyond")
            jumps = jumps.join(next_jumps, ["path", "target"])
            jumps = materialize(
                jumps.select(*join_keys, F.col("beyond").alias("target"))
            )
        else:
            candidate_entries = jumps.select(*target_cols).distinct().union(reachable)
            jumps = materialize(jumps.join(candidate_entries, join_keys, "left_semi"))
        reachable = materialize(
            reachable.union(reachable.join(jumps, join_keys).select(*target_cols))
        )
    return reachable


def _read_record_chains(batches: Batches, split_bytes: int) -> Batches:
    """Yield the records reachable from each split's entry offset."""
    for split in (split for batch in batches for split in batch.to_pylist()):
        offsets, successors = np.array(
            [split["offsets"], split["successors"]], np.int64
        )
        is_reachable = offsets == split["offset"]
        jump_indices = _get_successor_indices(offsets, successors)
        for _ in range(len(jump_indices).bit_length()):
            is_reachable[jump_indices[is_reachable]] = True
            jump_indices = jump_indices[jump_indices]
        chain_end = successors[is_reachable].max(initial=split["offset"])
        if chain_end < min(split["start"] + split_bytes, split["length"]):
            raise ValueError(f"No record starts at byte {chain_end} of {split['path']}")
        extents = np.column_stack((offsets, successors - offsets))[is_reachable]
        with _open_split_reader(split, split_bytes) as read:
            for batch_slice in arrays.slices_by_weight(extents[:, 1], _BATCH_BYTES):
                records = [
                    (
                        split["path"],
                        offset,
                        *warc_records.parse_record(read(offset, size)),
                    )
                    for offset, size in extents[batch_slice].tolist()
                ]
                yield pa.record_batch(
                    list(map(list, zip(*records))), schema=_RECORD_SCHEMA
                )
