"""Byte-level and word-level views of a text batch that avoid a Python object per word."""

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa

from tillroll.llm.arrays import lengths_to_offsets
from tillroll.llm.hashing import span_hashes

# Lookup tables marking which byte values can be part of a word.
NOT_WHITE_SPACE = bytes(not bytes([value]).isspace() for value in range(256))
NOT_PUNCTUATION = bytes(
    value > 0x7F or bytes([value]).isalnum() for value in range(256)
)

TEXT_BATCH_BYTES = 1 << 20

SPANS_DDL = "array<struct<start: int, end: int>>"
SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def to_utf8_bytes(column: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating nulls as empty."""
    return column.cast(pa.large_binary()).fill_null(b"").to_pylist()


def to_lowercase_bytes(column: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, lowercasing ASCII letters only."""
    return [text.lower() for text in to_utf8_bytes(column)]


class ByteSequences:
    """Texts packed into one buffer. Text `t` spans `counts[t]` units starting at `first[t]`."""

    def __init__(self, texts: Sequence[bytes]):
        self.buffer = b" ".join([b"", *texts, b" " * 8])
        self.counts = np.fromiter(map(len, texts), np.int64, len(texts))
        self.text_starts = lengths_to_offsets(self.counts + 1) + 1
        self.first = self.text_starts[:-1]

    @cached_property
    def symbols(self) -> np.ndarray:
        """Integer code for each unit. Identical units have the same code."""
        return np.frombuffer(self.buffer, np.uint8)

    def extent(
        self, start: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert the unit ranges `[start, end)` to byte offsets in the buffer."""
        return start, end

    def cut(self, start: np.ndarray, end: np.ndarray) -> list[bytes]:
        """Extract the text of each unit range `[start, end)`."""
        byte_starts, byte_ends = self.extent(start, end)
        return [
            self.buffer[a:b] for a, b in zip(byte_starts.tolist(), byte_ends.tolist())
        ]

    def without(self, text_index: int, spans: Sequence[tuple[int, int]]) -> bytes:
        """Return a text with the given unit spans removed. Spans must be sorted and disjoint."""
        unit_offset, boundaries = self.first[text_index], [self.text_starts[text_index]]
        for start, end in spans:
            boundaries += self.extent(unit_offset + start, unit_offset + end)
        boundaries.append(self.text_starts[text_index + 1] - 1)
        return b"".join(
            self.buffer[a:b] for a, b in zip(boundaries[::2], boundaries[1::2])
        )


class WordSequences(ByteSequences):
    """Texts whose units are words: maximal runs of the bytes allowed by `alphabet`."""

    def __init__(self, texts: Sequence[bytes], alphabet: bytes = NOT_WHITE_SPACE):
        super().__init__(texts)
        is_word_byte = np.frombuffer(self.buffer.translate(alphabet), bool)
        self._edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts, self.ends = self._edges[::2], self._edges[1::2]
        word_offsets = np.searchsorted(self.starts, self.text_starts)
        self.first = word_offsets[:-1]
        self.counts = np.diff(word_offsets)

    @cached_property
    def symbols(self) -> np.ndarray:
        return span_hashes(self.buffer, self.starts, self.ends)

    def extent(
        self, start: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return self.starts[start], self.ends[end - 1]

    def spelled(self) -> pa.LargeBinaryArray:
        """Return the words of all texts as a flat Arrow array."""
        offsets = np.append(self._edges, len(self.buffer))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.buffer)]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), len(self._edges), buffers
        )
        return words_and_separators.take(np.arange(0, len(self._edges), 2))
