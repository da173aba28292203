"""Remove benchmark passages from training documents.

The benchmark is broadcast to avoid shuffling the corpus. Each task builds a generalized suffix
automaton from it and streams the documents' words through the automaton. A benchmark too large
for one automaton is hash-partitioned into shards, with one pass over the corpus per shard.
"""

import math
from collections import defaultdict
from functools import cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import arrays
from tillroll.llm.arrays import Batches
from tillroll.llm.suffix_automaton import SuffixAutomaton
from tillroll.llm.tables import document_texts, coalesce_to_empty
from tillroll.llm.texts import (
    NOT_PUNCTUATION,
    SPANS_DDL,
    SPANS_TYPE,
    WordSequences,
    to_lowercase_bytes,
    to_utf8_bytes,
)
from tillroll.session import materialize

_BATCH_BYTES = 4 << 20
_RESULT_DDL = (
    "doc_id bigint, n_words bigint, n_hit bigint, longest_match bigint, "
    f"item_ids array<string>, spans {SPANS_DDL}, text binary"
)


def decontaminate(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    max_words: int = 10,
    max_coverage: float = 1.0,
    shard_bytes: int = 1 << 20,
) -> DataFrame:
    """Remove every match that reaches `max_words` words or covers `max_coverage` of its item.

    `benchmark_df` has `item_id` and `text` columns. Words are runs of ASCII letters, digits and
    non-ASCII characters, with only A-Z lowercased. Each automaton is built from about
    `shard_bytes` of benchmark items.

    Returns one row per document with `doc_id`, `n_words`, `n_hit` (words removed), `longest_match`
    (length of the longest removed match), `item_ids` (sorted strings), `spans` (word offsets, end
    exclusive) and the remaining `text`. Null and empty texts have no words and never match. Rows
    with a null id are dropped, documents are deduplicated by id, and an item id may have multiple
    texts.
    """
    if max_words < 1 or not 0 < max_coverage <= 1:
        raise ValueError("max_words must be positive and max_coverage in (0, 1]")
    texts_df = document_texts(docs_df)
    items_df = (
        benchmark_df.select(F.col("item_id").cast("string"), coalesce_to_empty("text"))
        .dropna()
        .distinct()
    )
    total_bytes = items_df.agg(
        F.sum(F.octet_length("text") + F.octet_length("item_id"))
    ).first()[0]
    num_shards = math.ceil((total_bytes or 1) / shard_bytes)

    def match_shard(df: DataFrame, shard_id: int) -> DataFrame:
        shard_df = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards)) == shard_id
        )
        shard_broadcast = docs_df.sparkSession.sparkContext.broadcast(
            shard_df.toArrow()
        )

        def match_batches(batches: Batches) -> Batches:
            get_matcher = cache(
                lambda: _BenchmarkMatcher(
                    shard_broadcast.value, max_words, max_coverage
                )
            )
            for batch in arrays.rebatch_by_bytes(batches, "text", _BATCH_BYTES):
                yield get_matcher().clean(batch)

        return df.mapInArrow(match_batches, _RESULT_DDL)

    # The final pass removes all matched spans, so join the earlier passes' hits to its input.
    hit_struct = F.struct("longest_match", "item_ids", "spans").alias("hit")
    prior_hit_dfs = [
        materialize(
            match_shard(texts_df, shard_id)
            .filter(F.col("n_hit") > 0)
            .select("doc_id", hit_struct)
        )
        for shard_id in range(1, num_shards)
    ]
    if prior_hit_dfs:
        hits_by_doc = reduce(DataFrame.union, prior_hit_dfs).groupBy("doc_id")
        texts_df = texts_df.join(
            hits_by_doc.agg(F.collect_list("hit").alias("hits")), "doc_id", "left"
        )
    return match_shard(texts_df, 0).withColumn("text", F.col("text").cast("string"))


class _DocumentMatches:
    """Benchmark matches accumulated for one document."""

    def __init__(self) -> None:
        self.spans: list[tuple[int, int]] = []
        self.item_ids: set[str] = set()
        self.longest = 0


class _BenchmarkMatcher:
    """Matches documents against one benchmark shard using a suffix automaton."""

    def __init__(self, items: pa.Table, max_words: int, max_coverage: float):
        words = WordSequences(to_lowercase_bytes(items["text"]), NOT_PUNCTUATION)
        encoded = words.spelled().dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        sequences = [
            word_ids[start : start + n].tolist()
            for start, n in zip(words.first, words.counts)
        ]
        window_sizes = np.clip(
            np.ceil(max_coverage * words.counts - 1e-9), 1, max_words
        ).astype(int)
        self._item_ids = items["item_id"].to_pylist()
        self._vocabulary = encoded.dictionary
        self._automaton = SuffixAutomaton(sequences, window_sizes.tolist())
        self._shortest = window_sizes[words.counts > 0].min(initial=max_words)

    def clean(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = to_utf8_bytes(batch["text"])
        words = WordSequences([text.lower() for text in texts], NOT_PUNCTUATION)
        hits = self._search(words)
        for doc_idx, prior_hits in enumerate(
            batch["hits"].to_pylist() if batch.num_columns > 2 else ()
        ):
            for hit in prior_hits or ():
                hits[doc_idx].spans += [
                    (span["start"], span["end"]) for span in hit["spans"]
                ]
                hits[doc_idx].item_ids.update(hit["item_ids"])
                hits[doc_idx].longest = max(hits[doc_idx].longest, hit["longest_match"])

        n_hit, longest_match = np.zeros((2, len(texts)), np.int64)
        spans = [[]] * len(texts)
        item_ids = [[]] * len(texts)
        original_words = WordSequences(
            [texts[doc_idx] for doc_idx in hits], NOT_PUNCTUATION
        )
        for i, (doc_idx, matches) in enumerate(hits.items()):
            spans[doc_idx], item_ids[doc_idx] = arrays.merge_spans(
                matches.spans
            ), sorted(matches.item_ids)
            n_hit[doc_idx], longest_match[doc_idx] = (
                sum(end - start for start, end in spans[doc_idx]),
                matches.longest,
            )
            texts[doc_idx] = original_words.without(i, spans[doc_idx])
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "n_hit": n_hit,
                "longest_match": longest_match,
                "item_ids": pa.array(item_ids, pa.list_(pa.string())),
                "spans": pa.array(spans, SPANS_TYPE),
                "text": pa.array(texts, pa.binary()),
            }
        )

    def _search(self, words: WordSequences) -> dict[int, _DocumentMatches]:
        """Return benchmark matches keyed by document index.

        An out-of-vocabulary word resets the automaton, so runs of in-vocabulary words that are
        shorter than the smallest match window are skipped.
        """
        word_ids = (
            pc.index_in(words.spelled(), self._vocabulary).fill_null(-1).to_numpy()
        )
        word_to_doc = arrays.get_parent_indices(words.counts)
        starts, lengths = arrays.find_runs(word_to_doc, word_ids >= 0)
        is_candidate = (lengths >= self._shortest) & (word_ids[starts] >= 0)
        starts, ends = starts[is_candidate], (starts + lengths)[is_candidate]
        doc_indices = word_to_doc[starts]
        candidate_runs = np.column_stack(
            (doc_indices, starts - words.first[doc_indices], starts, ends)
        )

        hits: dict[int, _DocumentMatches] = defaultdict(_DocumentMatches)
        for doc_idx, offset, run_start, run_end in candidate_runs.tolist():
            for (
                end,
                window_size,
                match_length,
                item_indices,
            ) in self._automaton.occurrences(word_ids[run_start:run_end].tolist()):
                matches = hits[doc_idx]
                matches.spans.append((offset + end - window_size, offset + end))
                matches.item_ids.update(map(self._item_ids.__getitem__, item_indices))
                matches.longest = max(matches.longest, match_length)
        return hits
