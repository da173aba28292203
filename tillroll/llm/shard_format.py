"""Binary file format for token shards. All numbers are little-endian.

header       magic, tokens per block, and the symbol, document and block counts
table        (symbol, frequency) for each distinct token id; shared by all blocks
documents    (doc_id, n_tokens) in token stream order
blocks       (coder states, word count, CRC-32 of the block's token ids)
CRC-32       checksum of all preceding sections
words        each block's encoded stream; the last block is padded with the most frequent id
"""

import struct
import zlib

import numpy as np
import pyarrow as pa

from tillroll.llm import rans
from tillroll.llm.arrays import lengths_to_offsets

MAGIC = b"TOKRANS1"
_HEADER, _CHECKSUM = "<8sIIII", "<I"
_SECTION_DTYPES = (
    np.dtype([("symbol", "<u4"), ("frequency", "<u4")]),
    np.dtype([("doc_id", "<i8"), ("n_tokens", "<i8")]),
    np.dtype([("states", "<u8", rans.LANES), ("words", "<u4"), ("crc32", "<u4")]),
)
_TOKENS_PER_BATCH = 1 << 21


def ids_crc32(token_ids: np.ndarray) -> int:
    """Compute the CRC-32 of token ids serialized as unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(token_ids, "<u4"))


def write_shard(
    sink: pa.NativeFile,
    doc_ids: np.ndarray,
    lengths: np.ndarray,
    token_ids: np.ndarray,
    block_tokens: int,
) -> None:
    """Write a shard from concatenated `token_ids` and per-document token counts (`lengths`)."""
    counts = np.bincount(token_ids)
    table = rans.FrequencyTable.from_counts(counts)
    blocks = np.empty(-(-len(token_ids) // block_tokens), _SECTION_DTYPES[2])
    streams = []
    blocks_per_batch = max(1, _TOKENS_PER_BATCH // block_tokens)
    for start_block in range(0, len(blocks), blocks_per_batch):
        batch = token_ids[
            start_block * block_tokens : (start_block + blocks_per_batch) * block_tokens
        ]
        rows = np.pad(
            batch, (0, -len(batch) % block_tokens), constant_values=counts.argmax()
        )
        rows, entries = (
            rows.reshape(-1, block_tokens),
            blocks[start_block : start_block + blocks_per_batch],
        )
        entries["states"], entries["words"], words = rans.encode(rows, table)
        entries["crc32"] = [ids_crc32(row) for row in rows]
        streams.append(words.astype("<u4", copy=False))

    sections = [
        np.rec.fromarrays([table.symbols, table.frequencies], _SECTION_DTYPES[0]),
        np.rec.fromarrays([doc_ids, lengths], _SECTION_DTYPES[1]),
        blocks,
    ]
    metadata = struct.pack(_HEADER, MAGIC, block_tokens, *map(len, sections))
    metadata += b"".join(section.tobytes() for section in sections)
    sink.writelines(
        [
            metadata,
            struct.pack(_CHECKSUM, zlib.crc32(metadata)),
            *map(pa.py_buffer, streams),
        ]
    )


class ShardReader:
    """Random-access shard reader. Raises `ValueError` if any data it reads is corrupt."""

    def __init__(self, file: pa.NativeFile):
        header = file.read_at(struct.calcsize(_HEADER), 0).ljust(
            struct.calcsize(_HEADER)
        )
        magic, self._block_tokens, *counts = struct.unpack(_HEADER, header)
        sizes = [
            count * dtype.itemsize for count, dtype in zip(counts, _SECTION_DTYPES)
        ]
        offsets = (len(header) + lengths_to_offsets(sizes)).tolist()
        self._file = file
        self._words_at = offsets[-1] + struct.calcsize(_CHECKSUM)
        if magic != MAGIC or self._words_at > file.size():
            raise ValueError("Not a token shard, or a damaged one")
        metadata = file.read_at(self._words_at, 0)
        if (
            struct.pack(_CHECKSUM, zlib.crc32(metadata[: offsets[-1]]))
            != metadata[offsets[-1] :]
        ):
            raise ValueError("The index of a token shard is damaged")
        table, self.documents, self._blocks = map(
            np.frombuffer,
            [metadata] * len(_SECTION_DTYPES),
            _SECTION_DTYPES,
            counts,
            offsets,
        )
        self._table = rans.FrequencyTable(table["symbol"], table["frequency"])

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in `[start, end)`, reading only the blocks that contain them."""
        start_block = start // self._block_tokens
        end_block = -(-end // self._block_tokens)
        blocks = self._blocks[start_block:end_block]
        start_byte, end_byte = (
            4 * lengths_to_offsets(self._blocks["words"])[[start_block, end_block]]
        ).tolist()
        stream = self._file.read_at(end_byte - start_byte, self._words_at + start_byte)
        words = np.frombuffer(stream, "<u4", len(stream) // 4)
        rows = rans.decode(
            blocks["states"], blocks["words"], words, self._table, self._block_tokens
        )
        if [ids_crc32(row) for row in rows] != blocks["crc32"].tolist():
            raise ValueError("A block of a token shard is damaged")
        return rows.ravel()[start - start_block * self._block_tokens :][: end - start]
