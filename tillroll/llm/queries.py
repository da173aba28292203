"""Runs each corpus operator on a data directory with production settings and returns digests."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.decontamination import decontaminate
from tillroll.llm.embedding_dedup import embedding_duplicates
from tillroll.llm.jaccard import near_duplicates
from tillroll.llm.mixing import MixPlan, mix_sources
from tillroll.llm.previous_factors import remove_repeated_bytes
from tillroll.llm.quality import QualityModel
from tillroll.llm.relative_lz import remove_repeated_words
from tillroll.llm.tables import BENCHMARK, DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from tillroll.llm.token_shards import (
    has_token_shards,
    read_token_shards,
    write_token_shards,
)
from tillroll.llm.warc import archived_pages, read_warc, write_warc
from tillroll.session import make_scratch_path
from tillroll.sources.inputs import read_input

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents whose labels are held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def score_quality(docs: DataFrame, data_dir: str) -> DataFrame:
    """Score `docs` with a quality model trained on their labels, excluding the held-out set."""
    train_labels_df = read_input(docs.sparkSession, data_dir, LABELS).filter(
        ~is_held_out()
    )
    return QualityModel.fit(docs, train_labels_df).score(docs)


def plan_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix the same size as `docs`, cycling weights 1, 2, 3 over the sorted sources."""

    def assign_weights(sources: Sequence[str | None]) -> list[int]:
        return [i % 3 + 1 for i in range(len(sources))]

    return mix_sources(docs, assign_weights, share=1.0, max_epochs=3)


def export_tokens(
    docs: DataFrame, folder: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token shards if `folder` has none, then read them back and summarise each document.

    `folder` defaults to a new path in the shared scratch directory.
    """
    spark = docs.sparkSession
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    folder = folder or make_scratch_path(spark, "tokens")
    if not has_token_shards(spark, folder):
        write_token_shards(docs, folder, tokenizer_path, END_OF_DOCUMENT_ID)
    return read_token_shards(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def token_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's offset and checksum in the encoded token stream."""
    return export_tokens(read_input(spark, data_dir, DOCUMENTS))


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after deduplicating 20-word sequences, keeping first occurrences."""
    normalised_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return remove_repeated_words(
        read_input(spark, data_dir, DOCUMENTS), min_words=20
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out."""
    scored_df = score_quality(read_input(spark, data_dir, DOCUMENTS), data_dir)
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with benchmark 10-grams, matching shorter items in full."""
    docs, benchmark = (
        read_input(spark, data_dir, table) for table in (DOCUMENTS, BENCHMARK)
    )
    return decontaminate(docs, benchmark, max_words=10, max_coverage=1.0).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix."""
    allocations_df = plan_mix(read_input(spark, data_dir, DOCUMENTS)).documents
    return allocations_df.select("doc_id", "size", "source_size", "target", "taken")


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives and read them back."""
    archives = write_warc(
        read_input(spark, data_dir, PAGES), make_scratch_path(spark, "archives")
    )
    return archived_pages(read_warc(archives)).drop("url")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 85% Jaccard similarity over four-word shingles."""
    docs = read_input(spark, data_dir, DOCUMENTS)
    return near_duplicates(docs, shingle_words=4, threshold_pct=85)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing all occurrences of repeated 200-byte substrings."""
    docs = read_input(spark, data_dir, DOCUMENTS)
    return remove_repeated_bytes(docs, min_bytes=200, keep_first=False).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links and group within its label, at 0.98 cosine similarity."""
    return embedding_duplicates(
        read_input(spark, data_dir, EMBEDDINGS), min_cosine=0.98
    )
