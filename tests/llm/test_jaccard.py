from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import support
from tests.llm.support import (
    index_by_id,
    create_corpus,
    apply_random_edits,
    reference_jaccard,
    generate_text,
)
from tillroll.llm import queries
from tillroll.llm.jaccard import near_duplicates
from tillroll.llm.signatures import SignatureGenerator, may_have_partner, parity_sketch


def generate_similar_texts() -> list[str]:
    """Generate large near-duplicate groups with similarities around the threshold.

    Also includes a chain of overlapping texts, shared boilerplate, and short and long texts.
    """
    rng = Random(8)
    original = generate_text(rng, 120)
    boilerplate = generate_text(rng, 60)
    long_text = generate_text(rng, 30_000)
    texts = [apply_random_edits(rng, original, rng.randrange(9)) for _ in range(200)]
    texts += [apply_random_edits(rng, original, 5)] * 60 + [
        long_text,
        apply_random_edits(rng, long_text, 300),
    ]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randrange(12), 3)}" for _ in range(100)
    ]
    texts += [generate_text(rng, rng.randrange(12), 2) for _ in range(100)]
    chain_words = generate_text(rng, 300).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 7)]
    texts += [original.upper().replace(" ", "\n "), "Ä b", "ä b"]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "n, threshold_pct, count_links, block",
    [(4, 85, False, 1 << 18), (5, 80, True, 4096), (2, 60, False, 2048)],
)
def test_components_match_brute_force(
    spark, many_partitions, n, threshold_pct, count_links, block
):
    docs, texts = create_corpus(spark, generate_similar_texts())
    actual = index_by_id(
        near_duplicates(docs, n, threshold_pct, count_links, block_shingles=block)
    )
    assert actual.keys() == texts.keys()
    for doc_id, (n_shingles, degree, component_id) in reference_jaccard(
        texts, n, threshold_pct
    ).items():
        assert (actual[doc_id]["n_shingles"], actual[doc_id]["component_id"]) == (
            n_shingles,
            component_id,
        )
        assert actual[doc_id].get("n_links") == (degree if count_links else None)


@settings(deadline=None, max_examples=400)
@given(st.integers(1, 400), st.integers(50, 100), st.integers(0, 2**32))
def test_sets_at_threshold_share_signature_and_pass_sketch_filter(
    union_size, threshold_pct, seed
):
    rng = np.random.default_rng(seed)
    shingles = rng.integers(-(2**63), 2**63, union_size)
    classes = rng.choice(3, union_size, p=rng.dirichlet([0.3] * 3))
    generator = SignatureGenerator(
        pa.table({"shingle": shingles, "token_class": classes}), threshold_pct
    )
    tokens = generator.ordered(shingles.view(np.uint64))
    # Worst case: tokens in the symmetric difference come early in the sort order.
    jittered_order = np.argsort(
        np.arange(union_size) + rng.uniform(0, rng.integers(1, 20), union_size)
    )
    diff_indices = jittered_order[: union_size * (100 - threshold_pct) // 100]
    right_only = rng.random(len(diff_indices)) < rng.choice([0, 0.5])
    left = np.delete(tokens, diff_indices[right_only])
    right = np.delete(tokens, diff_indices[~right_only])
    assert set(generator.sign(left)) & set(generator.sign(right))
    pair = sorted([left, right], key=len)
    sketches = list(map(parity_sketch, pair))
    assert all(may_have_partner(list(map(len, pair)), sketches, threshold_pct))


def test_handles_empty_corpus(spark):
    assert (
        near_duplicates(support.create_empty_corpus(spark), count_links=True).count()
        == 0
    )


def test_near_duplicate_groups_query_matches_reference(spark, data_dir):
    expected = reference_jaccard(support.read_document_texts(data_dir), 4, 85)
    actual = queries.near_duplicate_groups(spark, data_dir).collect()
    assert set(map(tuple, actual)) == {
        (doc_id, n, component_id) for doc_id, (n, _, component_id) in expected.items()
    }
