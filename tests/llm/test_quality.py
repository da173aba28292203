from random import Random

import numpy as np
import pytest

from tests.llm import support
from tests.llm.support import index_by_id, create_corpus, generate_text, create_test_df
from tillroll.llm import queries
from tillroll.llm.quality import QualityModel, term_frequencies

LABELS_DDL = "doc_id bigint, quality int"


def test_scores_match_weighted_knn_vote(spark):
    rng = Random(4)
    high_quality = [generate_text(rng, rng.randrange(40, 300)) for _ in range(40)]
    low_quality = [text.upper().replace(" ", "!! ") for text in high_quality[:20]] + [
        "buy now " * 90
    ] * 10
    docs, texts = create_corpus(
        spark, [*high_quality, *low_quality, generate_text(rng, 300_000)]
    )
    labels = {
        doc_id: int(texts[doc_id] in high_quality) for doc_id in list(texts)[:70:2]
    }
    edge_case_labels = [(None, 1), (12345, 0), (-13, None), (-13, 7), (-20, 1)]
    model = QualityModel.fit(
        docs, create_test_df(spark, [*labels.items(), *edge_case_labels], LABELS_DDL)
    )
    actual = index_by_id(model.score(docs, neighbours=3))

    latent = {
        doc_id: term_frequencies([t.encode()])[0] @ model.projection
        for doc_id, t in texts.items()
    }
    for doc_id, vector in latent.items():
        cosines = np.array(
            [vector @ latent[k] / np.linalg.norm(latent[k]) for k in labels]
        )
        cosines /= np.linalg.norm(vector) or 1
        weights = np.maximum(cosines, 0) * (cosines >= np.sort(cosines)[-3] - 1e-9)
        score = np.average(
            list(labels.values()), weights=weights if weights.any() else None
        )
        assert actual[doc_id]["score"] == pytest.approx(score, abs=1e-6)
        assert actual[doc_id]["predicted"] == (score >= 0.7)
    assert [actual[doc_id]["predicted"] for doc_id in list(texts)[:71]] == [1] * 40 + [
        0
    ] * 30 + [1]


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    docs, texts = create_corpus(
        spark, [generate_text(Random(seed), 50) for seed in range(30)]
    )
    labels = create_test_df(
        spark, [(doc_id, doc_id % 2) for doc_id in texts], LABELS_DDL
    )
    model_a, model_b = (
        QualityModel.fit(docs.repartition(n), labels, max_labelled=10) for n in (1, 5)
    )
    assert len(model_a.labels) == 10
    assert np.array_equal(model_a.vectors, model_b.vectors)


def test_handles_empty_labels_or_corpus(spark):
    docs, _ = create_corpus(spark, ["some words"])
    model = QualityModel.fit(docs, create_test_df(spark, [], LABELS_DDL))
    assert {row["score"] for row in index_by_id(model.score(docs)).values()} == {0.5}
    assert model.score(support.create_empty_corpus(spark)).count() == 0


def test_held_out_accuracy(spark, data_dir):
    actual = index_by_id(queries.quality_scores(spark, data_dir))
    assert actual.keys() == support.read_document_texts(data_dir).keys()
    assert all(0 <= row["score"] <= 1 for row in actual.values())
    labelled = [
        row | actual[row["doc_id"]]
        for row in support.read_parquet_rows(data_dir, "labels")
    ]
    held_out = [row for row in labelled if row["held_out"]]
    for label in (0, 1):
        predicted = [row["predicted"] for row in held_out if row["quality"] == label]
        assert np.mean(np.equal(predicted, label)) >= 0.9
