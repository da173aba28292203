import os
import zlib
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm import support
from tillroll.llm import queries
from tillroll.llm.shard_format import ShardReader, write_shard
from tillroll.llm.token_shards import read_token_shards, write_token_shards
from tillroll.llm.tokenizing import TextEncoder

WORD_BPE, BYTE_BPE = (
    str(Path(os.environ["TOKENIZER_DIR"], name))
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json")
)


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def make_shard_bytes(ids: np.ndarray, block_tokens: int) -> bytes:
    sink = pa.BufferOutputStream()
    write_shard(
        sink, np.array([1]), np.array([len(ids)]), ids.astype(np.uint32), block_tokens
    )
    return sink.getvalue().to_pybytes()


@pytest.fixture(scope="module")
def word_encoders():
    return TextEncoder(Path(WORD_BPE).read_text(), 2), Tokenizer.from_file(WORD_BPE)


TEXT_FRAGMENTS = [
    "It",
    "'s",
    "'LL",
    " ",
    "\n",
    "É",
    "ß",
    "ΟΣ",
    "́",
    " ",
    "\x1c",
    "<|endoftext|>",
    "?!",
]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(word_encoders, texts):
    encoder, tokenizer = word_encoders
    lengths, ids = encoder.encode([text.encode() for text in texts])
    expected = [reference_token_ids(tokenizer, text) for text in texts]
    assert encoder.by_word
    assert (list(lengths), list(ids)) == (list(map(len, expected)), sum(expected, []))


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 3) | st.integers(0, 200_000), min_size=1),
    st.integers(1, 40),
    st.data(),
)
def test_decodes_arbitrary_token_range(symbols, repeats, data):
    ids = np.tile(symbols, repeats)
    start = data.draw(st.integers(0, len(ids) - 1))
    end = data.draw(st.integers(start + 1, len(ids)))
    reader = ShardReader(pa.BufferReader(make_shard_bytes(ids, 256)))
    assert list(reader.tokens(start, end)) == list(ids[start:end])


def test_shard_size_is_close_to_entropy_bound():
    ids = np.random.default_rng(0).geometric(0.01, 1_000_000)
    probabilities = np.unique(ids, return_counts=True)[1] / len(ids)
    entropy_bytes = -len(ids) * (probabilities * np.log2(probabilities)).sum() / 8
    assert entropy_bytes < len(make_shard_bytes(ids, 1 << 14)) < 1.04 * entropy_bytes


def test_corruption_is_detected_and_other_blocks_remain_readable():
    ids = np.random.default_rng(0).integers(500, size=8192)
    shard = make_shard_bytes(ids, 1024)

    def corrupt_shard(offset: int) -> pa.BufferReader:
        # Simulate corruption by flipping one bit.
        return pa.BufferReader(
            shard[:offset] + bytes([shard[offset] ^ 1]) + shard[offset + 1 :]
        )

    for offset in (0, 13, 100):
        with pytest.raises(ValueError):
            ShardReader(corrupt_shard(offset))
    for file in (corrupt_shard(len(shard) - 50), pa.BufferReader(shard[:-50])):
        assert list(ShardReader(file).tokens(0, 7168)) == list(ids[:7168])
        with pytest.raises(ValueError):
            ShardReader(file).tokens(7168, 8192)


@pytest.mark.parametrize("tokenizer_file", [WORD_BPE, BYTE_BPE], ids=["words", "bytes"])
def test_round_trips_edge_case_rows(spark, many_partitions, tmp_path, tokenizer_file):
    rng = Random(2)
    rows, _ = support.build_rows_with_edge_cases(
        [support.generate_text(rng, size) for size in [30_000, *range(60)]]
    )
    docs = support.create_test_df(spark, rows, "doc_id bigint, text string")
    assert (
        write_token_shards(docs, str(tmp_path), tokenizer_file, 2, 700, 64).count() > 8
    )
    actual = read_token_shards(spark, str(tmp_path), 5000).orderBy("start").collect()

    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = sorted(
        (doc_id, reference_token_ids(tokenizer, text))
        for doc_id, text in rows
        if doc_id is not None
    )
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in expected]
    assert (
        sorted((row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual)
        == expected
    )
    assert [row.start for row in actual] == [
        0,
        *np.cumsum([row.n_tokens for row in actual])[:-1],
    ]


def test_handles_empty_corpus(spark):
    assert queries.export_tokens(support.create_empty_corpus(spark)).count() == 0


def test_token_stream_query_matches_reference(spark, data_dir):
    actual = support.index_by_id(queries.token_stream(spark, data_dir))
    start = 0
    tokenizer = Tokenizer.from_file(WORD_BPE)
    for doc_id, text in sorted(support.read_document_texts(data_dir).items()):
        ids = np.array(reference_token_ids(tokenizer, text), "<u4")
        assert tuple(actual[doc_id].values()) == (
            doc_id,
            start,
            len(ids),
            zlib.crc32(ids),
        )
        start += len(ids)
