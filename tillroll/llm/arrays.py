"""Vectorized NumPy and Arrow helpers that run inside Spark tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last item."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def get_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive rows with equal `keys`."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent (start, end) spans and return them in sorted order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total weight, excluding their last item, is below `limit`."""
    starts, _ = find_runs(lengths_to_offsets(weights)[:-1] // limit)
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(weights)])
    )


def values(batch: pa.RecordBatch, column: str) -> np.ndarray:
    """Convert a column to a NumPy array. The column must not contain nulls."""
    return batch[column].to_numpy(zero_copy_only=False)


def rebatch_by_bytes(batches: Batches, column: str, target_bytes: int) -> Batches:
    """Rebatch rows to about `target_bytes` of `column` per batch, regardless of input batching."""
    buffer: list[pa.RecordBatch] = []
    total_bytes = current_batch_id = 0
    for batch in batches:
        row_bytes = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64) + 8
        )
        batch_ids = (total_bytes + lengths_to_offsets(row_bytes)[:-1]) // target_bytes
        total_bytes += int(row_bytes.sum())
        for start, length in zip(*find_runs(batch_ids)):
            if buffer and batch_ids[start] != current_batch_id:
                yield pa.concat_batches(buffer)
                buffer = []
            current_batch_id = batch_ids[start]
            buffer.append(batch.slice(start, length))
    if buffer:
        yield pa.concat_batches(buffer)


def rebatch_by_group(batches: Batches, *keys: str) -> Batches:
    """Rebatch rows so that no group spans batches. Input must be sorted by non-null `keys`."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        combined = pa.concat_batches([*buffer, batch])
        if combined.num_rows:
            last_group_start = find_runs(*(values(combined, key) for key in keys))[0][
                -1
            ]
            buffer = [combined.slice(last_group_start)]
            if last_group_start:
                yield combined.slice(0, last_group_start)
    yield from buffer


def iter_groups(batches: Batches, *keys: str) -> Batches:
    """Yield one batch per group. Input must be sorted by non-null `keys`."""
    for batch in rebatch_by_group(batches, *keys):
        for start, length in zip(*find_runs(*(values(batch, key) for key in keys))):
            yield batch.slice(start, length)


def coalesce_batches(batches: Batches, target_rows: int = 10_000) -> Batches:
    """Coalesce small batches to about `target_rows` rows each to cut transfer overhead to Spark."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += max(batch.num_rows, 1)
        if row_count >= target_rows:
            yield pa.concat_batches(buffer)
            buffer, row_count = [], 0
    if buffer:
        yield pa.concat_batches(buffer)
