from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from tests.llm import support
from tests.support import assert_same_rows, collect_column
from tillroll.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from tillroll.llm.token_shards import read_token_shards
from tillroll.session import materialize
from tillroll.sources.inputs import read_input


def test_each_stage_filters_its_injected_documents(spark, data_dir, tmp_path, capsys):
    rng = Random(11)
    texts = support.read_document_texts(data_dir)
    high_quality = [
        texts[row["doc_id"]]
        for row in support.read_parquet_rows(data_dir, "labels")
        if row["quality"]
    ]
    words = max(high_quality, key=len).split(" ")
    clean_text, other_text = (" ".join(rng.choices(words, k=400)) for _ in range(2))
    question = support.read_parquet_rows(data_dir, "benchmark")[0]["text"]
    # Synthetic documents: clean, low quality, exact duplicate, near duplicate and contaminated.
    low_quality = other_text.upper().replace(" ", "!! ")
    injected = [
        clean_text,
        low_quality,
        clean_text,
        f"{clean_text} the",
        f"{other_text} {question}",
    ]
    rows = [
        tuple(row.values()) for row in support.read_parquet_rows(data_dir, "documents")
    ]
    rows += [
        (i - 20, text, None, None, None)
        for i, text in enumerate(injected + support.EDGE_CASE_TEXTS)
    ]
    docs = support.create_test_df(
        spark, [*rows, rows[0], (None, other_text, "en", "x", 1)], DOCUMENTS.ddl
    )

    outputs = [docs]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], data_dir)))
    assert all(dict(output.dtypes) == DOCUMENTS.columns for output in outputs[1:-1])
    id_counts = [Counter(collect_column(output, "doc_id")) for output in outputs[1:]]
    retained_by_stage = [
        [i for i in range(len(injected)) if i - 20 in ids] for ids in id_counts
    ]
    assert retained_by_stage == [[0, 2, 3, 4], [0, 4], [0], [0], [0]]
    assert id_counts[0] > id_counts[1] > id_counts[2] and len(id_counts[2]) > 0.6 * len(
        texts
    )
    assert set(id_counts[3]) < set(id_counts[2]) and set(id_counts[3].values()) == {
        1,
        2,
        3,
    }
    assert id_counts[4] == id_counts[3]
    assert all(
        texts.get(doc_id, text) == text
        for doc_id, text in outputs[4]["doc_id", "text"].collect()
    )

    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for table in (LABELS, BENCHMARK):
        read_input(spark, data_dir, table).write.parquet(
            str(tmp_path / f"{table.name}.parquet")
        )
    output_dir = str(tmp_path / "prepared")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(FileNotFoundError):
        patch.setenv("TOKENIZER_DIR", str(tmp_path))
        corpus_pipeline.run(spark, str(tmp_path), folder=output_dir)
    # Only the final stage remains, so the resumed run ignores the different input documents.
    corpus_pipeline.main(["--input", data_dir, "--output", output_dir])
    assert capsys.readouterr().out.startswith(f"{id_counts[4].total()} documents")
    assert_same_rows(
        corpus_pipeline.run(spark, str(tmp_path), folder=output_dir), outputs[-1]
    )
    assert (
        Counter(
            collect_column(read_token_shards(spark, f"{output_dir}/shards"), "doc_id")
        )
        == id_counts[4]
    )


def test_every_stage_handles_empty_corpus(spark, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, support.create_empty_corpus(spark), data_dir).count() == 0
