"""Corpus table schemas and helpers for handling null and duplicate ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.sources.table import Table

DOCUMENTS = Table(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)
LABELS = Table("labels", {"doc_id": "bigint", "quality": "int", "toxic": "int"})
BENCHMARK = Table("benchmark", {"item_id": "bigint", "text": "string"})
PAGES = Table("pages", {"page_id": "bigint", "url": "string", "html": "string"})
EMBEDDINGS = Table(
    "embeddings", {"vec_id": "bigint", "embedding": "array<double>", "label": "bigint"}
)


def coalesce_to_empty(col_name: str) -> Column:
    """Cast a column to string and replace nulls with empty strings."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit("")).alias(col_name)


def deduplicate_by_key(df: DataFrame, key: str, *value_cols: Column | str) -> DataFrame:
    """Return `key` and `value_cols` once per non-null key, keeping the max row in struct order.

    Only the key column is shuffled unless there are duplicate keys.
    """
    df = df.select(F.col(key).cast("long"), *value_cols).filter(F.col(key).isNotNull())
    if df.groupBy(key).count().filter(F.col("count") > 1).count() == 0:
        return df
    max_row = F.max(F.struct(*df.columns[1:])).alias("_row")
    return df.groupBy(key).agg(max_row).select(key, "_row.*")


def document_texts(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and `text`, deduplicated by id, with null texts replaced by empty strings."""
    return deduplicate_by_key(docs, "doc_id", coalesce_to_empty("text"))
