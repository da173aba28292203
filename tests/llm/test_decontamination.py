import math
import re
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import support
from tests.llm.support import index_by_id, create_corpus, generate_text, create_test_df
from tillroll.llm.decontamination import decontaminate
from tillroll.llm.suffix_automaton import SuffixAutomaton

BENCHMARK_DDL = "item_id bigint, text string"
SEQUENCES = st.lists(st.integers(0, 2), max_size=14)


def split_normalised_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def word_ngrams(words, length: int) -> set[tuple]:
    return {
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    }


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.tuples(SEQUENCES, st.integers(1, 5)), min_size=1, max_size=5), SEQUENCES
)
def test_automaton_reports_all_matching_windows_and_longest_match(items, text):
    occurrences = SuffixAutomaton(*zip(*items)).occurrences(text)

    def get_longest_match_length(end: int) -> int:
        return max(
            n
            for n in range(end + 1)
            for item, _ in items
            if tuple(text[end - n : end]) in word_ngrams(item, n)
        )

    assert {
        (end, n, longest, item)
        for end, n, longest, matched_items in occurrences
        for item in matched_items
    } == {
        (end, window, get_longest_match_length(end), item_index)
        for item_index, (item, window) in enumerate(items)
        for end in range(window, len(text) + 1)
        if tuple(text[end - window : end]) in word_ngrams(item, window)
    }


@pytest.mark.parametrize(
    "coverage, part_bytes", [(1.0, 1 << 20), (1.0, 400), (0.5, 1 << 20)]
)
def test_removes_benchmark_matches(spark, coverage, part_bytes):
    rng = Random(5)
    question = generate_text(rng, 30)
    items = [(i, generate_text(rng, 6 + i, vocabulary=2)) for i in range(14)]
    items += [
        (20, question),
        (20, question),
        (100, question),
        (21, "ONE"),
        (21, "äö ü"),
    ]
    items += [(22, None), (23, "?!"), (None, "w0")]
    texts = [generate_text(rng, 40, vocabulary=3) for _ in range(80)]
    texts += [
        f"Clean, start. {question.upper().replace(' ', ', ')}! Clean end.",
        question[:40],
    ]
    texts += [f"{generate_text(rng, 20_000)} {question}"]
    docs, texts_by_id = create_corpus(spark, texts)
    actual = index_by_id(
        decontaminate(
            docs, create_test_df(spark, items, BENCHMARK_DDL), 10, coverage, part_bytes
        )
    )

    assert actual.keys() == texts_by_id.keys()
    for doc_id, text in texts_by_id.items():
        words, hit_positions, item_ids = split_normalised_words(text), set(), set()
        for item_id, item in items[:-1]:
            window = min(
                10, max(1, math.ceil(coverage * len(split_normalised_words(item))))
            )
            ngrams = word_ngrams(split_normalised_words(item), window)
            for start in (
                i for i in range(len(words)) if words[i : i + window] in ngrams
            ):
                hit_positions.update(range(start, start + window))
                item_ids.add(str(item_id))
        row = actual[doc_id]
        assert (row["n_words"], row["n_hit"]) == (len(words), len(hit_positions))
        assert row["item_ids"] == sorted(item_ids)
        assert split_normalised_words(row["text"]) == tuple(
            w for i, w in enumerate(words) if i not in hit_positions
        )
        assert hit_positions or row["text"] == text
    assert ("Clean, start. ! Clean end.", 30) in {
        (row["text"], row["longest_match"]) for row in actual.values()
    }


def test_handles_empty_benchmark_or_corpus(spark):
    docs, texts_by_id = create_corpus(spark, ["some words"])
    actual = index_by_id(decontaminate(docs, create_test_df(spark, [], BENCHMARK_DDL)))
    assert {doc_id: row["text"] for doc_id, row in actual.items()} == texts_by_id
    assert (
        decontaminate(
            support.create_empty_corpus(spark),
            create_test_df(spark, [(1, "a")], BENCHMARK_DDL),
        ).count()
        == 0
    )
