from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm import support
from tests.llm.support import index_by_id, split_words
from tests.support import assert_same_rows, to_sorted_pandas
from tillroll.llm import queries
from tillroll.llm.mixing import compute_capped_targets, mix_sources, schedule_blocks

DDL = "doc_id bigint, text string, source string"


def reference_capped_targets(weights, caps, total) -> list[float]:
    capped: set[int] = set()
    while True:
        uncapped = [i for i in range(len(caps)) if i not in capped]
        remaining, weight_sum = total - sum(caps[i] for i in capped), sum(
            weights[i] for i in uncapped
        )
        targets = {i: remaining * weights[i] / (weight_sum or 1) for i in uncapped}
        over_cap = {i for i in uncapped if targets[i] > caps[i]}
        if not over_cap:
            return [targets.get(i, cap) for i, cap in enumerate(caps)]
        capped |= over_cap


def assert_meets_targets(actual: dict, texts: dict, source_by_id: dict) -> None:
    source_sizes, sampled_words = Counter(), Counter()
    for doc_id, text in texts.items():
        assert (
            actual[doc_id]["taken"]
            <= 3 * actual[doc_id]["size"]
            == 3 * len(split_words(text))
        )
        source_sizes[source_by_id[doc_id]] += actual[doc_id]["size"]
        sampled_words[source_by_id[doc_id]] += actual[doc_id]["taken"]
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = [i % 3 + 1 for i in range(len(sources))]
    caps = [3 * source_sizes[s] for s in sources]
    targets = dict(
        zip(sources, reference_capped_targets(weights, caps, source_sizes.total()))
    )
    for doc_id, row in actual.items():
        source = source_by_id[doc_id]
        assert row["source_size"] == source_sizes[source]
        assert row["target"] == pytest.approx(targets[source])
        assert abs(sampled_words[source] - row["target"]) <= 0.5


@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 50))), st.integers(0, 200))
def test_excess_is_redistributed_by_weight(sources, total):
    weights, caps = np.array(sources, int).reshape(-1, 2).T
    expected = reference_capped_targets(weights, caps, total)
    assert list(compute_capped_targets(weights, caps, total)) == pytest.approx(expected)


def test_every_schedule_prefix_preserves_source_proportions(spark):
    block_counts = np.array([700, 0, 1, 2100, 333])
    slots = to_sorted_pandas(schedule_blocks(spark, block_counts), "slot")
    assert slots.slot.is_unique
    for source, count in enumerate(block_counts):
        source_mask = (slots.source_no == source).to_numpy()
        assert list(slots.block[source_mask]) == list(range(count))
        expected_counts = (
            np.arange(1, len(source_mask) + 1) * count / block_counts.sum()
        )
        assert np.abs(source_mask.cumsum() - expected_counts).max() < 4


def test_mix_handles_edge_case_rows(spark, many_partitions):
    rng = Random(6)
    texts = [support.generate_text(rng, size) for size in [*range(100), 20_000]]
    rows, texts_by_id = support.build_rows_with_edge_cases(texts)
    source_names = [None, "Z", "a", "a", "a", "～", "\U0001f600", ""]
    source_by_id = {
        doc_id: rng.choice(source_names) if text else "void"
        for doc_id, text in texts_by_id.items()
    }
    docs = support.create_test_df(
        spark, [(*row, source_by_id.get(row[0])) for row in rows], DDL
    )

    def run_mix(df):
        return mix_sources(
            df, lambda sources: ([1, 2, 3] * 3)[: len(sources)], block_words=64
        )

    result = run_mix(docs)
    assert_meets_targets(index_by_id(result.documents), texts_by_id, source_by_id)
    pieces = to_sorted_pandas(result.pieces, "slot", "slot_offset")
    words_by_slot = pieces.groupby("slot").n_words
    assert (words_by_slot.sum() != 64).sum() <= len(
        set(source_names)
    ) and words_by_slot.sum().max() == 64
    assert list(pieces.slot_offset) == list(words_by_slot.cumsum() - pieces.n_words)
    word_offsets = pieces.groupby(["doc_id", "epoch"]).n_words.cumsum() - pieces.n_words
    assert list(pieces.first_word) == list(word_offsets)
    assert_same_rows(run_mix(docs.repartition(5)).pieces, result.pieces)


def test_handles_empty_corpus_or_null_text(spark):
    assert queries.plan_mix(support.create_empty_corpus(spark)).documents.count() == 0
    (row,) = queries.plan_mix(
        support.create_test_df(spark, [(1, None, None)], DDL)
    ).documents.collect()
    assert tuple(row) == (1, None, 0, 0, 0.0, 0)


def test_source_mix_query_meets_targets(spark, data_dir):
    source_by_id = {
        row["doc_id"]: row["source"]
        for row in support.read_parquet_rows(data_dir, "documents")
    }
    actual = index_by_id(queries.source_mix(spark, data_dir))
    assert_meets_targets(actual, support.read_document_texts(data_dir), source_by_id)
