"""Exact substring deduplication using longest previous factor (LPF) arrays.

The longest previous factor of a position is the longest prefix of its suffix that also starts at an
earlier position. In the suffix array there are only two candidates: the nearest preceding and the
nearest following suffix that start earlier (Crochemore and Ilie, 2008). The suffix array is built
in blocks: `passages` routes all suffixes that may share a long prefix to the same block.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from tillroll.llm.arrays import lengths_to_offsets, concat_ranges
from tillroll.llm.passages import RepeatMasks, SearchConfig, remove_repeats
from tillroll.llm.texts import ByteSequences

_ROWS_PER_COMPARISON = 512


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 200,
    keep_first: bool = True,
    block_passages: int = 1024,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of `min_bytes` bytes that also occurs earlier.

    Earlier means in a document with a smaller id, or at a smaller offset in the same document.
    Occurrences may overlap but never span documents. If `keep_first` is false, the first occurrence
    is removed too. Duplicates are detected in the original input, not in the remaining text.
    `block_passages` limits the size of a suffix array block and does not affect the result.

    Returns `doc_id`, `n_bytes`, `n_removed`, the maximal removed `spans` (start, exclusive end) and
    the `kept` bytes, which are binary because a span can end inside a character. Nothing is removed
    from null, empty or short texts. Rows with a null id are dropped and ids are deduplicated.
    """
    find_repeats = partial(_find_repeats, keep_first=keep_first)
    search = SearchConfig(
        ByteSequences,
        find_repeats,
        min_bytes,
        -(-min_bytes // 5),
        block_passages,
        keep_first,
    )
    return remove_repeats(docs, search).withColumnRenamed("n_units", "n_bytes")


def suffix_array(
    passages: list[bytes], min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of at least `min_length` bytes, indexed consecutively across passages.

    Returns their indices in sorted order and the longest common prefix (LCP) array: the length of
    the prefix each suffix shares with its predecessor.
    """
    passage_lengths = np.fromiter(map(len, passages), np.int64, len(passages))
    width = int(passage_lengths.max()) + 1
    suffix_counts = passage_lengths - min_length + 1
    passage_starts = lengths_to_offsets(passage_lengths + width)[:-1]
    suffix_starts = concat_ranges(passage_starts, suffix_counts)
    suffix_lengths = (
        np.repeat(passage_starts + passage_lengths, suffix_counts) - suffix_starts
    )
    padded = np.frombuffer(bytes(width).join([*passages, b""]), np.uint8)
    suffixes = sliding_window_view(padded, width)

    sort_keys = pa.py_buffer(np.ascontiguousarray(suffixes[suffix_starts]))
    sort_keys = pa.Array.from_buffers(
        pa.binary(width), len(suffix_starts), [None, sort_keys]
    )
    order = pc.sort_indices(sort_keys).to_numpy().astype(np.int64)

    lcp = np.zeros(len(order), np.int64)
    for offset in range(0, len(order) - 1, _ROWS_PER_COMPARISON):
        chunk = order[offset : offset + _ROWS_PER_COMPARISON + 1]
        rows = suffixes[suffix_starts[chunk]]
        mismatches = rows[1:] != rows[:-1]
        mismatches[:, -1] = True
        max_lcp = np.minimum(suffix_lengths[chunk[1:]], suffix_lengths[chunk[:-1]])
        lcp[offset + 1 : offset + len(chunk)] = np.minimum(
            mismatches.argmax(axis=1), max_lcp
        )
    return order, lcp


def longest_previous_factors(
    order: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Return the LPF array in suffix order, with lengths below `min_length` set to 0."""
    previous_matches = _match_with_previous_smaller(order, lcp, min_length)
    next_matches = _match_with_previous_smaller(
        order[::-1], np.roll(lcp, -1)[::-1], min_length
    )
    return np.maximum(previous_matches, next_matches[::-1])


def _match_with_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Return each suffix's LCP with the nearest preceding suffix that has a smaller position.

    Uses binary lifting over a sparse table of range minima covering 1, 2, 4, ... suffixes.
    """
    run_starts = np.flatnonzero(lcp < min_length)
    longest_run = int(np.diff(run_starts, append=len(lcp)).max())
    sparse_table = [np.array([positions, lcp], np.int32)]
    for level in range((longest_run - 1).bit_length() - 1):
        step = 1 << level
        next_level = sparse_table[-1].copy()
        np.minimum(
            sparse_table[-1][:, step:],
            sparse_table[-1][:, :-step],
            out=next_level[:, step:],
        )
        sparse_table.append(next_level)

    match_lengths = lcp.copy()
    active_idx = 1 + np.flatnonzero(
        (lcp[1:] >= min_length) & (positions[:-1] > positions[1:])
    )
    active_positions = positions[active_idx]
    cursor = active_idx - 1
    running_lcp = lcp[active_idx]
    for level, (min_position, min_lcp) in reversed(list(enumerate(sparse_table))):
        can_skip = min_position.take(cursor, mode="clip") > active_positions
        np.minimum(
            running_lcp,
            min_lcp.take(cursor, mode="clip"),
            out=running_lcp,
            where=can_skip,
        )
        cursor -= can_skip * (1 << level)
    match_lengths[active_idx] = running_lcp
    return np.where(match_lengths >= min_length, match_lengths, 0)


def _find_repeats(
    passages: list[bytes], anchors: np.ndarray, window: int, keep_first: bool
) -> RepeatMasks:
    order, lcp = suffix_array(passages, window)
    has_earlier_match = np.empty(len(order), bool)
    has_earlier_match[order] = longest_previous_factors(order, lcp, window) > 0
    if keep_first:
        return RepeatMasks(has_earlier_match, has_earlier_match)
    # Negating the positions reuses the suffix array to find substrings that occur again later.
    has_later_match = np.empty(len(order), bool)
    has_later_match[order] = longest_previous_factors(-order, lcp, window) > 0
    return RepeatMasks(has_earlier_match, has_earlier_match | has_later_match)
