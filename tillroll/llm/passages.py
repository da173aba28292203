"""Co-locates the passages of a corpus that may contain duplicate windows.

Repeat finders operate on in-memory text, and a corpus has too many windows to shuffle individually.
Each window is therefore keyed by its anchor (minimiser): the n-gram within it that has the lowest
hash (Schleimer, Wilkerson and Aiken, 2003). Identical windows have identical anchors, and adjacent
windows usually share an anchor, so they are shuffled together as one passage.

1. Count the anchors. A passage with a unique anchor has no duplicates and is not shuffled.
2. Extract the remaining passages, sort them by anchor and run the finder on complete groups.
3. Join the resulting spans back to their documents and remove them.

To avoid skew, the passages of a hot anchor are never shuffled to a single task. The finder runs on
them map-side, and only each batch's first occurrence of a window is shuffled, as a 128-bit
fingerprint.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm import arrays
from tillroll.llm.arrays import Batches, values
from tillroll.llm.hashing import combine_hashes, ngram_hashes
from tillroll.llm.tables import document_texts
from tillroll.llm.texts import (
    SPANS_DDL,
    SPANS_TYPE,
    TEXT_BATCH_BYTES,
    ByteSequences,
    to_utf8_bytes,
)

_EXTRACT_BATCH_BYTES = 4 << 20
_ANCHORS_PER_COUNT = 1 << 19
_WINDOWS_PER_SEARCH = 1 << 14
_UNITS_PER_SEARCH = 1 << 19
_WINDOWS_PER_SLICE = 1 << 15
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)

# A routed row is a passage (`text` set), a window fingerprint (`check` set) or a final removal span.
_ROUTED_DDL = "key bigint, check bigint, doc_id bigint, start int, end int, text binary"
_SPAN_COLUMNS = ["doc_id", "start", "end"]


class RepeatMasks(NamedTuple):
    """Per-window masks: whether it duplicates an earlier window, and whether to remove it."""

    later: np.ndarray
    removed: np.ndarray


@dataclass(frozen=True)
class SearchConfig:
    """Configuration for a duplicate window search.

    `find` receives passages sorted by anchor and then corpus position, their anchors and `window`.
    No passage contains the same window twice, and each anchor has at most `crowd` passages.
    """

    units: Callable[[Sequence[bytes]], ByteSequences]
    find: Callable[[list[bytes], np.ndarray, int], RepeatMasks]
    window: int
    anchor: int
    crowd: int
    keep_first: bool = True

    def __post_init__(self) -> None:
        if not 1 <= self.anchor <= self.window or self.crowd < 2:
            raise ValueError(
                "The window must be positive and a block must hold two passages"
            )


class _Passages(NamedTuple):
    """Runs of windows sharing an anchor: `windows` windows from offset `start` in text `text`."""

    anchor: np.ndarray
    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray

    def take(self, selection: np.ndarray | slice) -> "_Passages":
        return self._make(column[selection] for column in self)


def remove_repeats(docs: DataFrame, search: SearchConfig) -> DataFrame:
    """Return `doc_id`, `n_units`, `n_removed`, removed `spans` and `kept` bytes per document."""
    # All three steps reuse this shuffle. Sorting the input makes task retries deterministic.
    texts_df = document_texts(docs).repartition("doc_id").sortWithinPartitions("doc_id")
    anchors_df = texts_df.mapInArrow(
        lambda batches: _count_anchors(batches, search),
        "anchor bigint, doc_id bigint, run int, weight int",
    )
    anchor_count = F.col("copies")
    repeated_runs_df = (
        anchors_df.withColumn(
            "copies", F.sum("weight").over(Window.partitionBy("anchor"))
        )
        .filter(anchor_count > 1)
        .select(
            "doc_id",
            F.struct("run", (anchor_count > search.crowd).alias("crowded")).alias(
                "run"
            ),
        )
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list("run").alias("runs"))
    )
    spans_df = (
        texts_df.join(repeated_runs_df.hint("merge"), "doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(
            lambda batches: arrays.coalesce_batches(_route_passages(batches, search)),
            _ROUTED_DDL,
        )
        .repartition("key")
        .sortWithinPartitions("key", "check", "doc_id", "start")
        .mapInArrow(
            lambda batches: arrays.coalesce_batches(
                _find_removal_spans(batches, search)
            ),
            "doc_id bigint, start int, end int",
        )
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list(F.array("start", "end")).alias("spans"))
    )
    return texts_df.join(spans_df.hint("merge"), "doc_id", "left").mapInArrow(
        lambda batches: _remove_spans(batches, search),
        f"doc_id bigint, n_units bigint, n_removed bigint, spans {SPANS_DDL}, kept binary",
    )


def _split_passages(units: ByteSequences, search: SearchConfig) -> _Passages:
    """Split each text's windows into passages wherever the anchor position changes."""
    symbols = units.symbols
    ngrams_per_window = search.window - search.anchor + 1
    eligible_texts = np.flatnonzero(units.counts >= search.window)
    text_starts = units.first[eligible_texts]
    window_limits = text_starts + units.counts[eligible_texts] - search.window + 1
    bounds = np.column_stack((text_starts, window_limits)).ravel()
    n_positions = int(window_limits[-1]) if len(window_limits) else 0
    start_chunks = [np.empty(0, np.int64)]
    anchor_chunks = [np.empty(0, np.uint64)]
    for low in range(0, n_positions, _WINDOWS_PER_SLICE):
        high = min(low + _WINDOWS_PER_SLICE, n_positions)
        hashes = ngram_hashes(symbols[low : high + search.window - 1], search.anchor)
        minima = hashes & ~_LOW_32_BITS_MASK | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while width < ngrams_per_window:
            step = min(width, ngrams_per_window - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        is_start = np.concatenate(([True], minima[1:] != minima[:-1]))
        is_start[bounds[slice(*np.searchsorted(bounds, [low, high]))] - low] = True
        start_chunks.append(np.flatnonzero(is_start) + low)
        anchor_chunks.append(hashes[minima[start_chunks[-1] - low] & _LOW_32_BITS_MASK])
    starts = np.concatenate(start_chunks)
    bound_idx = np.searchsorted(bounds, starts, "right")
    passages = _Passages(
        np.concatenate(anchor_chunks).view(np.int64),
        eligible_texts[(bound_idx - 1) // 2],
        starts,
        np.diff(starts, append=n_positions),
    ).take(bound_idx % 2 == 1)
    return passages._replace(start=passages.start - units.first[passages.text])


def _make_scatter_keys(doc_id: np.ndarray, position: np.ndarray) -> np.ndarray:
    """Build evenly distributed shuffle keys for rows that do not need to be co-located."""
    return combine_hashes(doc_id.view(np.uint64), position.astype(np.uint64)).view(
        np.int64
    )


def _count_anchors(batches: Batches, search: SearchConfig) -> Batches:
    """Emit one row per run of passages sharing an anchor, salting anchors that are locally hot."""

    def iter_anchor_runs() -> Batches:
        for batch in arrays.rebatch_by_bytes(batches, "text", TEXT_BATCH_BYTES):
            passages = _split_passages(
                search.units(to_utf8_bytes(batch["text"])), search
            )
            run_starts, weight = arrays.find_runs(passages.text, passages.anchor)
            text_idx = passages.text[run_starts]
            run_idx = np.arange(len(text_idx)) - np.searchsorted(text_idx, text_idx)
            columns = [
                passages.anchor[run_starts],
                values(batch, "doc_id")[text_idx],
                run_idx,
                weight,
            ]
            yield pa.record_batch(columns, ["anchor", "doc_id", "run", "weight"])

    for rows in arrays.coalesce_batches(iter_anchor_runs(), _ANCHORS_PER_COUNT):
        order = np.argsort(values(rows, "anchor"), kind="stable")
        anchor, doc_id, run_idx, weight = (
            column.to_numpy().copy() for column in rows.columns
        )
        group_starts, group_sizes = arrays.find_runs(anchor[order])
        is_hot = group_sizes > max(2, search.crowd // 32)
        weight[order[np.repeat(is_hot, group_sizes)]] = search.crowd + 1
        salted_idx = order[
            arrays.concat_ranges(group_starts[is_hot] + 1, group_sizes[is_hot] - 1)
        ]
        anchor[salted_idx] = _make_scatter_keys(doc_id[salted_idx], run_idx[salted_idx])
        columns = [anchor, doc_id, run_idx.astype(np.int32), weight.astype(np.int32)]
        yield pa.record_batch(columns, rows.schema.names)


def _make_routed_batch(
    key, doc_id, start, end, check=None, text=None
) -> pa.RecordBatch:
    nulls = pa.nulls(len(key))
    return pa.record_batch(
        {
            "key": key,
            "check": nulls.cast(pa.int64()) if check is None else check,
            "doc_id": doc_id,
            "start": start.astype(np.int32),
            "end": end.astype(np.int32),
            "text": (
                nulls.cast(pa.binary()) if text is None else pa.array(text, pa.binary())
            ),
        }
    )


def _route_passages(batches: Batches, search: SearchConfig) -> Batches:
    """Extract passages with a repeated anchor, searching those with a hot anchor map-side."""
    for batch in arrays.rebatch_by_bytes(batches, "text", _EXTRACT_BATCH_BYTES):
        units = search.units(to_utf8_bytes(batch["text"]))
        doc_ids = values(batch, "doc_id")
        all_passages = _split_passages(units, search)
        run_starts, run_lengths = arrays.find_runs(
            all_passages.text, all_passages.anchor
        )
        runs = batch["runs"].flatten()
        text_idx = arrays.get_parent_indices(batch["runs"].value_lengths().to_numpy())
        run_idx = (
            np.searchsorted(all_passages.text[run_starts], text_idx)
            + runs.field("run").to_numpy()
        )
        is_hot = runs.field("crowded").to_numpy(zero_copy_only=False)
        for mask, handler in (
            (~is_hot, _emit_full_passages),
            (is_hot, _search_locally),
        ):
            selected = np.sort(run_idx[mask])
            passages = all_passages.take(
                arrays.concat_ranges(run_starts[selected], run_lengths[selected])
            )
            yield from handler(passages, units, doc_ids, search)


def _extract_passage_texts(
    passages: _Passages, units: ByteSequences, search: SearchConfig
) -> list[bytes]:
    start = units.first[passages.text] + passages.start
    return units.cut(start, start + passages.windows + search.window - 1)


def _emit_full_passages(
    passages: _Passages, units: ByteSequences, doc_ids: np.ndarray, search: SearchConfig
) -> Batches:
    end = passages.start + passages.windows + search.window - 1
    texts = _extract_passage_texts(passages, units, search)
    yield _make_routed_batch(
        passages.anchor, doc_ids[passages.text], passages.start, end, text=texts
    )


def _search_locally(
    passages: _Passages, units: ByteSequences, doc_ids: np.ndarray, search: SearchConfig
) -> Batches:
    passages = passages.take(np.argsort(passages.anchor, kind="stable"))
    for offset in range(0, len(passages.anchor), search.crowd):
        block = passages.take(slice(offset, offset + search.crowd))
        texts = _extract_passage_texts(block, units, search)
        repeats = search.find(texts, block.anchor, search.window)
        doc_id = np.repeat(doc_ids[block.text], block.windows)
        start = arrays.concat_ranges(block.start, block.windows)
        spans = _windows_to_spans(
            doc_id[repeats.removed], start[repeats.removed], search.window
        )
        yield _make_routed_batch(_make_scatter_keys(*spans[:2]), *spans)

        block_units, is_first = search.units(texts), ~repeats.later
        positions = arrays.concat_ranges(block_units.first, block.windows)[is_first]
        key, check = (
            ngram_hashes(block_units.symbols, search.window, seed)[positions].view(
                np.int64
            )
            for seed in (1, 2)
        )
        yield _make_routed_batch(
            key,
            doc_id[is_first],
            start[is_first],
            start[is_first] + search.window,
            check,
        )


def _windows_to_spans(
    doc_id: np.ndarray, start: np.ndarray, window_size: int
) -> list[np.ndarray]:
    """Merge consecutive windows into spans and return their document ids, starts and ends."""
    run_starts, run_lengths = arrays.find_runs(doc_id, start - np.arange(len(start)))
    end = start[run_starts] + run_lengths + window_size - 1
    return [
        doc_id[run_starts],
        start[run_starts].astype(np.int32),
        end.astype(np.int32),
    ]


def _find_removal_spans(batches: Batches, search: SearchConfig) -> Batches:
    """Yield the spans to remove, given routed rows sorted by key and position.

    Only the passages of one anchor are buffered, and their number is bounded. Window fingerprints
    are streamed, regardless of how many upstream batches emitted the same one.
    """
    pending: list[pa.RecordBatch] = []
    last_window: list[pa.RecordBatch] = []
    for batch in batches:
        has_text, has_check = (
            batch[name].is_valid().to_numpy(zero_copy_only=False)
            for name in ("text", "check")
        )
        yield batch.filter(~has_text & ~has_check).select(_SPAN_COLUMNS)

        windows = pa.concat_batches([*last_window, batch.filter(has_check)])
        group_starts, group_sizes = arrays.find_runs(
            values(windows, "key"), values(windows, "check")
        )
        remove_mask = np.ones(windows.num_rows, bool)
        remove_mask[group_starts] = False if search.keep_first else group_sizes > 1
        yield windows.filter(remove_mask).select(_SPAN_COLUMNS)
        last_window = [windows[-1:]]

        passages = pa.concat_batches([*pending, batch.filter(has_text)])
        last_group_start = arrays.find_runs(values(passages, "key"))[0].max(initial=0)
        yield from _search_groups(passages[:last_group_start], search)
        pending = [passages[last_group_start:]]
    for passages in pending:
        yield from _search_groups(passages, search)


def _search_groups(passages: pa.RecordBatch, search: SearchConfig) -> Batches:
    for block in _blocks(passages, search):
        start = values(block, "start")
        window_counts = values(block, "end") - start - search.window + 1
        remove_mask = search.find(
            to_utf8_bytes(block["text"]), values(block, "key"), search.window
        ).removed
        doc_id = np.repeat(values(block, "doc_id"), window_counts)[remove_mask]
        spans = _windows_to_spans(
            doc_id,
            arrays.concat_ranges(start, window_counts)[remove_mask],
            search.window,
        )
        yield pa.record_batch(spans, _SPAN_COLUMNS)


def _blocks(passages: pa.RecordBatch, search: SearchConfig) -> Iterator[pa.RecordBatch]:
    """Yield blocks of complete anchor groups, sized to amortise search overhead and fit in cache."""
    group_starts, _ = arrays.find_runs(values(passages, "key"))
    bounds = np.append(group_starts, passages.num_rows)
    window_counts = (
        values(passages, "end") - values(passages, "start") - search.window + 1
    )
    windows_per_group = np.diff(arrays.lengths_to_offsets(window_counts)[bounds])
    max_windows = min(_WINDOWS_PER_SEARCH, _UNITS_PER_SEARCH // search.window + 1)
    for groups in arrays.slices_by_weight(windows_per_group, max_windows):
        yield passages[bounds[groups.start] : bounds[groups.stop]]


def _remove_spans(batches: Batches, search: SearchConfig) -> Batches:
    for batch in arrays.rebatch_by_bytes(batches, "text", TEXT_BATCH_BYTES):
        units = search.units(to_utf8_bytes(batch["text"]))
        flat_spans = (
            batch["spans"].flatten().flatten().to_numpy().reshape(-1, 2).tolist()
        )
        offsets = arrays.lengths_to_offsets(
            batch["spans"].value_lengths().fill_null(0).to_numpy()
        )
        spans = [
            arrays.merge_spans(flat_spans[a:b]) for a, b in zip(offsets, offsets[1:])
        ]
        retained_texts = [
            units.without(text_idx, doc_spans)
            for text_idx, doc_spans in enumerate(spans)
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_units": units.counts,
                "n_removed": pa.array(
                    [sum(b - a for a, b in doc_spans) for doc_spans in spans],
                    pa.int64(),
                ),
                "spans": pa.array(spans, SPANS_TYPE),
                "kept": pa.array(retained_texts, pa.binary()),
            }
        )
