"""Small synthetic corpora and reference implementations of the operators."""

import hashlib
import re
from collections import Counter
from itertools import combinations
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.llm.tables import DOCUMENTS

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "anchor block cell cells check component_id content copies count digest end epoch findings "
    "hits key kept leader n_words name origin owner payload quality quota role root runs score "
    "set size spans start taken target task tie tile weight"
).split()
EDGE_CASE_TEXTS = [None, "", " \t\n", "one", "One two \U0001f600 ÄÖ\x00ü", "one"]


def create_test_df(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns to expose name collisions."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
    extra_columns = {
        name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in schema.names
    }
    return df.repartition(3).withColumns(extra_columns)


def build_rows_with_edge_cases(
    texts: list[str | None],
) -> tuple[list[tuple], dict[int, str]]:
    """Return input rows and the expected text for each doc_id after deduplication.

    The rows contain `texts` plus edge-case texts, duplicate IDs and a null ID.
    """
    rows = [(7 * i - 20, text) for i, text in enumerate([*texts, *EDGE_CASE_TEXTS])]
    expected_texts = {doc_id: text or "" for doc_id, text in rows}
    return [*rows, rows[0], (rows[1][0], None), (None, rows[2][1])][
        ::-1
    ], expected_texts


def create_corpus(
    spark: SparkSession, texts: list[str | None]
) -> tuple[DataFrame, dict[int, str]]:
    rows, expected_texts = build_rows_with_edge_cases(texts)
    return create_test_df(spark, rows, "doc_id bigint, text string"), expected_texts


def create_empty_corpus(spark: SparkSession) -> DataFrame:
    return create_test_df(spark, [], DOCUMENTS.ddl)


def index_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    records = df.toArrow().to_pylist()
    records_by_id = {record[df.columns[0]]: record for record in records}
    assert len(records_by_id) == len(records)
    return records_by_id


def read_parquet_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_document_texts(data_dir: str) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] or ""
        for row in read_parquet_rows(data_dir, "documents")
    }


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def split_words(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def generate_text(rng: Random, n_words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def apply_random_edits(rng: Random, text: str, n_edits: int) -> str:
    """Randomly substitute, insert or delete words in `text`."""
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = generate_text(
            rng, rng.randrange(2), 30
        ).split()
    return " ".join(words)


def reference_removal_masks(
    documents: dict[int, bytes | tuple], window: int, keep_first: bool
) -> dict:
    """Return a boolean mask per document marking the bytes or words inside duplicate windows."""
    starts = {
        doc_id: range(len(units) - window + 1) for doc_id, units in documents.items()
    }
    ngram_counts = Counter(
        documents[doc_id][i : i + window]
        for doc_id in documents
        for i in starts[doc_id]
    )
    seen, masks = set(), {}
    for doc_id, units in sorted(documents.items()):
        masks[doc_id] = [False] * len(units)
        for start in starts[doc_id]:
            ngram = units[start : start + window]
            if ngram in seen if keep_first else ngram_counts[ngram] > 1:
                masks[doc_id][start : start + window] = [True] * window
            seen.add(ngram)
    return masks


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to its degree and the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    degree = Counter(node for edge in edges for node in edge)
    return {node: (degree[node], min(components[node])) for node in nodes}


def reference_jaccard(texts: dict[int, str], n: int, threshold_pct: int) -> dict:
    """Map each doc_id to (shingle count, degree, component ID) using all-pairs comparison."""
    shingles = {}
    for doc_id, text in texts.items():
        words = tuple(text.encode().lower().split())
        shingles[doc_id] = {
            words[i : i + n] for i in range(max(len(words) - n + 1, bool(words)))
        }
        shingles[doc_id] = set(map(hash, shingles[doc_id]))
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(shingles.items(), 2)
        if x and 100 * min(len(x), len(y)) >= threshold_pct * max(len(x), len(y))
        if 100 * (overlap := len(x & y)) >= threshold_pct * (len(x) + len(y) - overlap)
    ]
    return {
        key: (len(shingles[key]), *rest)
        for key, rest in reference_connected_components(shingles, edges).items()
    }
