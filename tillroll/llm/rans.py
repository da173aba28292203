"""Static range asymmetric numeral system (rANS) coding of independent blocks (Duda, 2013).

All blocks share one frequency table. Within a block, `LANES` coders process the symbols round-robin
and interleave their 32-bit words in one stream (Giesen, 2014). A block's final coder states are its
checkpoint, which together with the table allows it to be decoded independently. This implementation
is vectorised across blocks.
"""

from dataclasses import dataclass

import numpy as np

from tillroll.llm.arrays import lengths_to_offsets, get_parent_indices

LANES = 32
_STATE_LOWER_BOUND = np.uint64(1 << 31)
_WORD_BITS = np.uint64(32)


@dataclass(frozen=True)
class FrequencyTable:
    """Sorted `symbols` and their `frequencies`, which sum to a power of two."""

    symbols: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        """Normalise counts indexed by symbol, giving every observed symbol at least one slot."""
        symbols = np.flatnonzero(counts)
        free_slots = (1 << len(symbols).bit_length() + 5) - len(symbols)
        scaled_counts = np.diff(
            lengths_to_offsets(counts[symbols]) * free_slots // counts.sum()
        )
        return cls(symbols.astype(np.uint32), (scaled_counts + 1).astype(np.uint32))

    @property
    def bits(self) -> np.uint64:
        return np.uint64(int(self.frequencies.sum()).bit_length() - 1)


def encode(
    blocks: np.ndarray, table: FrequencyTable
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode each row as a block and return the checkpoints, word counts and concatenated words.

    The row length must be a multiple of `LANES`.
    """
    freqs, cumulative_freqs = np.zeros((2, int(table.symbols[-1]) + 1), np.uint64)
    freqs[table.symbols] = table.frequencies
    cumulative_freqs[table.symbols] = lengths_to_offsets(table.frequencies)[:-1]
    scale_bits = table.bits

    symbols = blocks.reshape(len(blocks), -1, LANES)
    words = np.empty(symbols.shape, np.uint32)
    emitted = np.empty(symbols.shape, bool)
    state = np.full((len(blocks), LANES), _STATE_LOWER_BOUND)
    for step in reversed(range(symbols.shape[1])):
        symbol = symbols[:, step].astype(np.intp)
        freq = freqs[symbol]
        needs_renorm = state >> np.uint64(63) - scale_bits >= freq
        words[:, step], emitted[:, step] = state, needs_renorm
        state >>= needs_renorm * _WORD_BITS
        quotient = state // freq
        state += (quotient << scale_bits) - quotient * freq + cumulative_freqs[symbol]
    return state, np.count_nonzero(emitted, axis=(1, 2)), words[emitted]


def decode(
    checkpoints: np.ndarray,
    word_counts: np.ndarray,
    words: np.ndarray,
    table: FrequencyTable,
    block_size: int,
) -> np.ndarray:
    """Decode `block_size` symbols from each block.

    Raises `ValueError` if a coder does not return to the encoder's initial state or a block does
    not consume exactly its own words.
    """
    slot_to_entry = get_parent_indices(table.frequencies)
    slot_symbols = table.symbols[slot_to_entry]
    slot_freqs = table.frequencies[slot_to_entry]
    slot_offsets = (
        np.arange(len(slot_to_entry))
        - lengths_to_offsets(table.frequencies)[slot_to_entry]
    ).astype(np.uint32)
    scale_bits = table.bits
    slot_mask = np.uint64(len(slot_to_entry) - 1)

    block_offsets = lengths_to_offsets(word_counts)
    words = np.append(words, np.uint32(0))
    state = checkpoints.astype(np.uint64).ravel()
    cursor = block_offsets[:-1].copy()
    symbols = np.empty((len(word_counts), block_size // LANES, LANES), np.uint32)
    for step in range(block_size // LANES):
        slot = (state & slot_mask).view(np.int64)
        symbols[:, step] = slot_symbols[slot].reshape(-1, LANES)
        state = (state >> scale_bits) * slot_freqs[slot] + slot_offsets[slot]
        renorm_idx = np.flatnonzero(state < _STATE_LOWER_BOUND)
        block_idx = renorm_idx // LANES
        words_read = np.bincount(block_idx, minlength=len(word_counts))
        cursor += words_read
        positions = (cursor - np.cumsum(words_read))[block_idx] + np.arange(
            len(renorm_idx)
        )
        state[renorm_idx] = state[renorm_idx] << _WORD_BITS | words.take(
            positions, mode="clip"
        )
    if (state != _STATE_LOWER_BOUND).any() or (cursor != block_offsets[1:]).any():
        raise ValueError("A block of coded symbols is damaged")
    return symbols.reshape(len(word_counts), block_size)
