"""Deduplicate repeated word sequences using relative Lempel-Ziv (RLZ) parsing.

RLZ parses a text by repeatedly taking the longest prefix of the remaining input that occurs in a
reference (Kuruppu, Puglisi and Zobel, 2010). Here, a passage's reference is all earlier text that
`passages` has grouped with it. The reference is split into blocks of 1, 2, 4, ... passages, each
indexed by its sorted suffixes, and the passage is parsed against every block.

Long factors are duplicates. Greedy parsing can also split a duplicate across two factors, so
windows that cross a factor boundary are looked up as well.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import lengths_to_offsets, concat_ranges, find_runs
from tillroll.llm.passages import RepeatMasks, SearchConfig, remove_repeats
from tillroll.llm.texts import WordSequences


def remove_repeated_words(
    docs: DataFrame, min_words: int = 20, block_passages: int = 1024
) -> DataFrame:
    """Remove every word covered by a sequence of `min_words` words that also starts earlier.

    Words are split on ASCII whitespace and compared exactly. Occurrences are ordered by document
    id, then by position. Duplicates are detected in the original input, before any removal.
    `block_passages` limits the size of the reference a task indexes and does not affect the result.

    Returns `doc_id`, `n_words`, `n_removed`, the maximal removed `spans` (word offsets, exclusive
    end) and the remaining `text` with its whitespace preserved. Nothing is removed from null, empty
    or short texts. Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    config = SearchConfig(
        WordSequences, _find_repeats, min_words, -(-min_words // 3), block_passages
    )
    return remove_repeats(docs, config).select(
        "doc_id",
        F.col("n_units").alias("n_words"),
        "n_removed",
        "spans",
        F.col("kept").cast("string").alias("text"),
    )


class ReferenceIndex:
    """Sorted suffix index over reference blocks stored in the same array as the targets.

    `suffixes` has one row of word ids per array position, zero-padded past the end of the passage.
    Rows are prefixed with their block id and compared as big-endian bytes.
    """

    def __init__(
        self, suffixes: np.ndarray, positions: np.ndarray, block_ids: np.ndarray
    ):
        self._suffixes = suffixes
        self._key = np.dtype(f"S{4 * (suffixes.shape[1] + 1)}")
        rows = self._rows(positions, block_ids)
        self._sorted = rows[np.argsort(rows.view(self._key).ravel(), kind="stable")]

    def longest_match(self, positions: np.ndarray, block_ids: np.ndarray) -> np.ndarray:
        """Return each position's longest match length, in words, within its reference block."""
        queries = self._rows(positions, block_ids)
        rank = np.searchsorted(
            self._sorted.view(self._key).ravel(), queries.view(self._key).ravel()
        )
        queries = queries.view(np.uint32)
        longest = np.ones(len(positions), np.int64)
        for neighbour in (rank - 1, rank):
            candidates = self._sorted.take(neighbour, axis=0, mode="clip").view(
                np.uint32
            )
            longest = np.maximum(
                longest, ((candidates != queries) | (queries == 0)).argmax(axis=1)
            )
        return longest - 1

    def _rows(self, positions: np.ndarray, block_ids: np.ndarray) -> np.ndarray:
        rows = np.empty((len(positions), self._suffixes.shape[1] + 1), ">u4")
        rows[:, 0], rows[:, 1:] = block_ids + 1, self._suffixes[positions]
        return rows


def greedy_factors(
    index: ReferenceIndex, starts: np.ndarray, limits: np.ndarray, block_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the target index, position and length of each factor that starts before `limits`.

    Parsing is vectorized across targets. A word missing from the reference is a factor of length 1.
    """
    factors = []
    target = np.arange(len(starts))
    position = starts
    while len(target):
        length = np.maximum(index.longest_match(position, block_ids[target]), 1)
        factors.append((target, position, length))
        is_active = position + length < limits[target]
        target = target[is_active]
        position = (position + length)[is_active]
    return tuple(map(np.concatenate, zip(*factors)))


def _find_repeats(
    passages: list[bytes], anchors: np.ndarray, window: int
) -> RepeatMasks:
    words = WordSequences(passages)
    width = int(words.counts.max()) + 1
    offsets = lengths_to_offsets(words.counts + width)
    starts = offsets[:-1]
    window_counts = words.counts - window + 1
    word_ids = np.zeros(offsets[-1], ">u4")
    word_ids[concat_ranges(starts, words.counts)] = (
        words.spelled().dictionary_encode().indices.to_numpy() + 1
    )
    suffixes = sliding_window_view(word_ids, width)
    is_repeat = np.zeros(len(word_ids), bool)

    run_starts, run_lengths = find_runs(anchors)
    rank = concat_ranges(np.zeros_like(run_starts), run_lengths)
    group_size = np.repeat(run_lengths, run_lengths)
    for level in range(int(run_lengths.max() - 1).bit_length()):
        # Pair adjacent blocks of this size and parse the second of each pair against the first.
        pair_offset = rank % (2 << level)
        pair_ids = np.arange(len(rank)) - pair_offset
        is_target = pair_offset >= 1 << level
        is_reference = ~is_target & (rank - pair_offset + (1 << level) < group_size)
        # Suffixes shorter than a window cannot start a long factor, so they are not indexed.
        ref_positions = concat_ranges(starts[is_reference], window_counts[is_reference])
        index = ReferenceIndex(
            suffixes, ref_positions, np.repeat(pair_ids, window_counts * is_reference)
        )

        block_ids = pair_ids[is_target]
        limits = (starts + window_counts)[is_target]
        target, position, length = greedy_factors(
            index, starts[is_target], limits, block_ids
        )
        n_contained = np.maximum(length - window + 1, 0)
        is_repeat[concat_ranges(position, n_contained)] = True

        crossing_starts = position + np.maximum(n_contained, 1)
        n_crossing = np.minimum(position + length, limits[target]) - crossing_starts
        crossing_starts = concat_ranges(crossing_starts, n_crossing)
        block_ids = np.repeat(block_ids[target], n_crossing)
        crossing_starts, block_ids = (
            crossing_starts[~is_repeat[crossing_starts]],
            block_ids[~is_repeat[crossing_starts]],
        )
        is_repeat[crossing_starts] = (
            index.longest_match(crossing_starts, block_ids) >= window
        )
    repeat_mask = is_repeat[concat_ranges(starts, window_counts)]
    return RepeatMasks(repeat_mask, repeat_mask)
