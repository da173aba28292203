"""Five-stage pipeline that turns raw documents into encoded training tokens.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. Input
rows with a null doc_id are dropped, and the rest are deduplicated by doc_id, keeping the maximum
text value. Only the columns of the documents table are passed downstream. Every stage returns an
empty output for an empty input.
"""

import argparse
import os
from collections.abc import Sequence
from functools import partial
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.decontamination import decontaminate
from tillroll.llm.jaccard import near_duplicates
from tillroll.llm.queries import export_tokens, plan_mix, score_quality
from tillroll.llm.tables import BENCHMARK, DOCUMENTS, deduplicate_by_key
from tillroll.operators.joins import can_broadcast
from tillroll.session import build_session, materialize, make_scratch_path
from tillroll.sources.inputs import read_input
from tillroll.sources.table import Table
from tillroll.sources.warehouse import Warehouse

TOKEN_INDEX_COLUMNS = {
    "doc_id": "bigint",
    "start": "bigint",
    "n_tokens": "bigint",
    "ids_crc32": "bigint",
}


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. With no labels, all are rejected."""
    rejected = score_quality(docs, sf_dir).filter(F.col("predicted") == 0)
    return _apply_copy_counts(docs, rejected.select("doc_id", F.lit(0).alias("copies")))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest doc_id in each near-duplicate group, plus all documents with no words."""
    duplicates = near_duplicates(docs).filter(F.col("doc_id") != F.col("component_id"))
    return _apply_copy_counts(
        docs, duplicates.select("doc_id", F.lit(0).alias("copies"))
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop whole documents that overlap the benchmark, as the remaining text may leak answers."""
    contaminated = decontaminate(docs, read_input(spark, sf_dir, BENCHMARK)).filter(
        F.col("n_hit") > 0
    )
    return _apply_copy_counts(
        docs, contaminated.select("doc_id", F.lit(0).alias("copies"))
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights, dropping those with no words.

    Copies keep the original doc_id. Documents are never truncated: the one that crosses a source's
    quota is included if at least half of it is sampled.
    """
    copies = F.coalesce(F.round(F.try_divide("taken", "size")), F.lit(0)).cast("int")
    copy_counts = plan_mix(docs).documents.select("doc_id", copies.alias("copies"))
    return _apply_copy_counts(docs, copy_counts.filter(F.col("copies") != 1))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, to token shards and return the index read from them."""
    return export_tokens(docs, folder)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_weights),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, *, folder: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the final stage's output.

    Each output is written as Parquet to `folder/<stage name>`, and token shards to `folder/shards`.
    Stages already completed in `folder` are skipped, so an interrupted run resumes and a different
    input requires a different `folder`. Defaults to a new directory in the shared scratch location.
    """
    warehouse = Warehouse(spark, folder or make_scratch_path(spark, "corpus"))
    docs = read_input(spark, sf_dir, DOCUMENTS)
    for name, stage in STAGES:
        table = Table(name, DOCUMENTS.columns)
        if stage is write_tokens:
            table = Table(name, TOKEN_INDEX_COLUMNS)
            stage = partial(stage, folder=warehouse.path("shards"))
        if not warehouse.exists(table):
            warehouse.replace(table, stage(spark, docs, sf_dir))
        docs = warehouse.read(table)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline from the command line and print document and token counts."""
    parser = argparse.ArgumentParser(
        description="From raw documents to coded training tokens."
    )
    parser.add_argument(
        "--input", required=True, help="folder of documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="folder that all executors share"
    )
    args = parser.parse_args(argv)
    folder = (
        args.output if urlsplit(args.output).scheme else os.path.abspath(args.output)
    )
    token_index = run(build_session("corpus-pipeline"), args.input, folder=folder)
    n_docs, n_tokens = token_index.agg(
        F.count("*"), F.zeroifnull(F.sum("n_tokens"))
    ).first()
    print(f"{n_docs} documents with {n_tokens} tokens in {folder}/shards")


def _apply_copy_counts(docs: DataFrame, copy_counts: DataFrame) -> DataFrame:
    """Deduplicate documents, then replicate each per `copy_counts` (doc_id, copies; default 1)."""
    docs = deduplicate_by_key(docs, *DOCUMENTS.columns)
    copy_counts = materialize(copy_counts)
    copy_counts = (
        F.broadcast(copy_counts) if can_broadcast(copy_counts) else copy_counts
    )
    copies = F.array_repeat(F.lit(0), F.coalesce("copies", F.lit(1)))
    replicated = docs.join(copy_counts, "doc_id", "left").withColumn(
        "_copy", F.explode(copies)
    )
    return replicated.select(*DOCUMENTS.columns)


if __name__ == "__main__":
    main()
