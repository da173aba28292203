"""Vectorised, non-cryptographic 64-bit hashing of words and n-grams."""

import numpy as np
import xxhash

# The odd multipliers of the SplitMix64 finaliser.
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)
_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_MAX_VECTORISED_LENGTH = 32
_CACHE_CHUNK_SIZE = 1 << 15


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two uint64 arrays element-wise into order-sensitive hashes."""
    mixed = left * _FIRST
    mixed ^= mixed >> np.uint64(32)
    mixed += right
    mixed *= _SECOND
    mixed ^= mixed >> np.uint64(29)
    return mixed


def span_hashes(buffer: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span of `buffer`, which must end with eight bytes of padding."""
    uint64_view = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=(1,))
    lengths = ends - starts
    hashes = combine_hashes(
        lengths.view(np.uint64),
        uint64_view[starts] & _BYTE_MASKS[np.minimum(lengths, 8)],
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _MAX_VECTORISED_LENGTH, 8):
        remaining_bytes = lengths[pending] - offset
        chunk = (
            uint64_view[starts[pending] + offset]
            & _BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending] = combine_hashes(hashes[pending], chunk)
        pending = pending[remaining_bytes > 8]
    for span_idx in pending.tolist():
        hashes[span_idx] = xxhash.xxh3_64_intdigest(
            buffer[starts[span_idx] : ends[span_idx]]
        )
    return hashes


def ngram_hashes(symbols: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """Hash every full sliding window of `length` consecutive symbols."""
    hashes = np.empty(max(len(symbols) - length + 1, 0), np.uint64)
    salt = np.uint64(xxhash.xxh3_64_intdigest(b"", seed))
    for start in range(0, len(hashes), _CACHE_CHUNK_SIZE):
        ngrams = symbols[start : start + _CACHE_CHUNK_SIZE + length - 1] ^ salt
        window_size = 1
        while window_size < length:
            step = min(window_size, length - window_size)
            ngrams = combine_hashes(ngrams[:-step], ngrams[step:])
            window_size = window_size + step
        hashes[start : start + _CACHE_CHUNK_SIZE] = ngrams
    return hashes


def distinct(hashes: np.ndarray) -> np.ndarray:
    """Return the unique values in ascending order."""
    ordered = np.sort(hashes)
    return np.concatenate((ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]))
