from itertools import compress, groupby
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import support
from tests.llm.support import (
    index_by_id,
    create_corpus,
    reference_removal_masks,
    generate_text,
    sha256,
    split_words,
)
from tillroll.llm import queries
from tillroll.llm.previous_factors import (
    longest_previous_factors,
    remove_repeated_bytes,
    suffix_array,
)
from tillroll.llm.relative_lz import remove_repeated_words


def generate_repetitive_texts() -> list[str]:
    """Generate exact duplicates, near duplicates, periodic texts and one very long text.

    About a third of the texts share a common passage.
    """
    rng = Random(1)
    passage = generate_text(rng, 60)
    original = generate_text(rng, 200)
    texts = [
        f"{generate_text(rng, 30)} {passage}\n\t{generate_text(rng, 30)}"
        for _ in range(40)
    ]
    texts += [
        support.apply_random_edits(rng, original, n_edits)
        for n_edits in (0, 0, 1, 2, 5, 9)
    ]
    texts += [generate_text(rng, rng.randrange(300), vocabulary=2) for _ in range(60)]
    texts += [
        "a" * 200,
        "b" * 201,
        "é" * 3000,
        "la " * 20,
        "lo " * 21,
        "tic tac toe " * 700,
    ]
    texts += [f"{generate_text(rng, 40_000)} {passage} {original}"]
    rng.shuffle(texts)
    return texts


def filter_retained_units(units, removal_mask: list[bool]):
    return compress(units, (not is_removed for is_removed in removal_mask))


def mask_to_spans(mask: list[bool]) -> list[dict]:
    runs = (
        list(run)
        for is_removed, run in groupby(range(len(mask)), mask.__getitem__)
        if is_removed
    )
    return [{"start": run[0], "end": run[-1] + 1} for run in runs]


@pytest.mark.parametrize("window, block", [(20, 1024), (9, 1 << 20), (20, 2), (1, 8)])
def test_removes_repeated_word_sequences_after_first_occurrence(
    spark, many_partitions, window, block
):
    docs, texts = create_corpus(spark, generate_repetitive_texts())
    words = {doc_id: tuple(split_words(text)) for doc_id, text in texts.items()}
    actual = index_by_id(remove_repeated_words(docs, window, block))
    assert actual.keys() == texts.keys()
    for doc_id, mask in reference_removal_masks(words, window, keep_first=True).items():
        row = actual[doc_id]
        assert (row["n_words"], row["n_removed"]) == (len(mask), sum(mask))
        assert row["spans"] == mask_to_spans(mask)
        assert split_words(row["text"]) == list(
            filter_retained_units(words[doc_id], mask)
        )
        assert any(mask) or row["text"] == texts[doc_id]


@pytest.mark.parametrize(
    "window, keep_first, block",
    [
        (200, True, 1024),
        (200, False, 1024),
        (40, False, 2),
        (40, True, 2),
        (30, True, 1 << 20),
    ],
)
def test_removes_repeated_bytes(spark, many_partitions, window, keep_first, block):
    docs, texts = create_corpus(spark, generate_repetitive_texts())
    encoded = {doc_id: text.encode() for doc_id, text in texts.items()}
    actual = index_by_id(remove_repeated_bytes(docs, window, keep_first, block))
    assert actual.keys() == texts.keys()
    for doc_id, mask in reference_removal_masks(encoded, window, keep_first).items():
        row = actual[doc_id]
        assert (row["n_bytes"], row["n_removed"]) == (len(mask), sum(mask))
        assert row["spans"] == mask_to_spans(mask)
        assert row["kept"] == bytes(filter_retained_units(encoded[doc_id], mask))


@pytest.mark.parametrize("operator", [remove_repeated_words, remove_repeated_bytes])
def test_handles_empty_corpus(spark, operator):
    assert operator(support.create_empty_corpus(spark)).count() == 0


@settings(deadline=None)
@given(
    st.lists(
        st.text("ab", min_size=1, max_size=25).map(str.encode), min_size=1, max_size=4
    )
)
def test_longest_previous_factors_match_brute_force(passages):
    suffixes = [
        passage[start:] for passage in passages for start in range(len(passage))
    ]
    order, lcp = suffix_array(passages, 1)
    assert [suffixes[i] for i in order] == sorted(suffixes)
    assert list(longest_previous_factors(order, lcp, 1)[np.argsort(order)]) == [
        max(
            (len(commonprefix([suffix, previous])) for previous in suffixes[:i]),
            default=0,
        )
        for i, suffix in enumerate(suffixes)
    ]


def test_repeated_words_query_scans_input_once(spark, data_dir):
    result = queries.repeated_words(spark, data_dir)
    result.collect()
    plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert plan.count("FileScan") == 1


def test_repeated_bytes_query_removes_all_occurrences(spark, data_dir):
    encoded = {
        doc_id: text.encode()
        for doc_id, text in support.read_document_texts(data_dir).items()
    }
    actual = index_by_id(queries.repeated_bytes(spark, data_dir))
    assert {doc_id: tuple(row.values())[1:] for doc_id, row in actual.items()} == {
        doc_id: (
            len(mask),
            sum(mask),
            len(mask_to_spans(mask)),
            sha256(bytes(filter_retained_units(encoded[doc_id], mask))),
        )
        for doc_id, mask in reference_removal_masks(
            encoded, 200, keep_first=False
        ).items()
    }


@pytest.fixture
def tiny_batches(spark):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.set(config_key, "256")
    yield
    spark.conf.unset(config_key)


@pytest.mark.parametrize("keep_first", [True, False])
def test_removes_duplicates_across_arrow_batches(
    spark, many_partitions, tiny_batches, keep_first
):
    rng = Random(2)
    originals = [generate_text(rng, 12) for _ in range(12)]
    docs, texts = create_corpus(
        spark, [text for n, text in enumerate(originals, 1) for _ in range(n)]
    )
    encoded = {doc_id: text.encode() for doc_id, text in texts.items()}
    actual = index_by_id(remove_repeated_bytes(docs, 40, keep_first, block_passages=4))
    for doc_id, mask in reference_removal_masks(encoded, 40, keep_first).items():
        assert actual[doc_id]["spans"] == mask_to_spans(mask)
