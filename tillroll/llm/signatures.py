"""Shingle sets and prefix-filter signatures built from token combinations (Wang et al., 2016).

Tokens are hashed shingles sorted in a global order, rare tokens first. Similar sets share a token
early in that order. When a set has too few rare tokens to fill its prefix, a single frequent token
would generate many candidate pairs. The prefix is therefore extended, and frequent tokens are
indexed only in combinations: pairs for frequency class 1 and triples for class 2. Similar sets are
still guaranteed to share a signature.

Rare tokens are sorted longest first, since sequences of long words seldom repeat by chance. Each
signature also encodes a set-size level, so sets of very different sizes share no signatures.
"""

from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import arrays
from tillroll.llm.arrays import Batches, values
from tillroll.llm.hashing import combine_hashes, distinct, ngram_hashes
from tillroll.llm.texts import TEXT_BATCH_BYTES, WordSequences, to_lowercase_bytes

_SHINGLES_PER_COUNT = 1 << 21
_MIN_BATCH_COUNT = 4
_SAMPLING_INTERVAL = 64
_FREQUENT_COUNT, _VERY_FREQUENT_COUNT = 128, 1024
_CLASS_SHIFT = 62
_LENGTH_BITS = 6
# Prefix tokens that fit in one partition per frequent class without yielding a signature: 1 + 2.
_SLACK_PER_PART = 3


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes.

    A non-empty text with fewer than `shingle_words` words is treated as a single shingle. For
    full-length shingles, the high bits of the hash decrease as the total word length increases.
    """
    words = WordSequences(to_lowercase_bytes(texts))
    hashes = ngram_hashes(words.symbols, shingle_words)
    sets = []
    byte_offsets = arrays.lengths_to_offsets(words.ends - words.starts)
    length_rank = (
        (1 << _LENGTH_BITS)
        - 1
        - (byte_offsets[shingle_words:] - byte_offsets[:-shingle_words])
    )
    hashes = (
        np.maximum(length_rank, 0).view(np.uint64) << 64 - _LENGTH_BITS
        | hashes >> _LENGTH_BITS
    )
    for start, count in zip(words.first.tolist(), words.counts.tolist()):
        if count >= shingle_words or not count:
            sets.append(
                distinct(hashes[start : start + max(count - shingle_words + 1, 0)])
            )
        else:
            text_hash = xxhash.xxh3_64_intdigest(words.symbols[start : start + count])
            sets.append(np.array([text_hash], np.uint64))
    return sets


def frequent_shingles(texts: DataFrame, shingle_words: int, limit: int) -> pa.Table:
    """Return up to `limit` top shingles by document frequency, with their `token_class` (1 or 2).

    All documents are scanned. Each batch emits counts for shingles found in several of its
    documents, plus an unbiased sample of the rest. Classes affect only search performance: any
    class assignment finds the same similar pairs.
    """

    def count_shingles(batches: Batches) -> Batches:
        shingle_batches = (
            pa.record_batch(
                {"shingle": np.concatenate(shingle_sets(batch["text"], shingle_words))}
            )
            for batch in arrays.rebatch_by_bytes(batches, "text", TEXT_BATCH_BYTES)
        )
        for shingle_batch in arrays.coalesce_batches(
            shingle_batches, _SHINGLES_PER_COUNT
        ):
            sorted_shingles = np.sort(values(shingle_batch, "shingle")).view(np.int64)
            run_starts, doc_counts = arrays.find_runs(sorted_shingles)
            weight = (doc_counts >= _MIN_BATCH_COUNT).astype(np.int64)
            weight[::_SAMPLING_INTERVAL] = np.where(
                weight[::_SAMPLING_INTERVAL], 1, _SAMPLING_INTERVAL
            )
            counts = pa.record_batch(
                {"shingle": sorted_shingles[run_starts], "holders": doc_counts * weight}
            )
            yield counts.filter(weight > 0)

    token_class = F.when(F.col("holders") >= _VERY_FREQUENT_COUNT, 2).otherwise(1)
    return (
        texts.mapInArrow(count_shingles, "shingle bigint, holders bigint")
        .groupBy("shingle")
        .agg(F.sum("holders").alias("holders"))
        .filter(F.col("holders") >= _FREQUENT_COUNT)
        .orderBy(F.desc("holders"), "shingle")
        .limit(limit)
        .select("shingle", token_class.cast("tinyint").alias("token_class"))
        .toArrow()
    )


def parity_sketch(shingles: np.ndarray) -> bytes:
    """Build a bitmap of each hash bucket's count parity, using one to two bits per shingle."""
    n_bits = max(64, 1 << (len(shingles) - 1).bit_length())
    counts = np.bincount(shingles.view(np.int64) & n_bits - 1, minlength=n_bits)
    return np.packbits(counts & 1).tobytes()


def may_have_partner(
    sizes: list[int], sketches: list[bytes], threshold_pct: int
) -> list[bool]:
    """Flag each set that may be similar to another, with no false negatives.

    Sets must be sorted by ascending size. The Hamming distance between two sketches is a lower
    bound on the size of their sets' symmetric difference (Sandes et al., 2020).
    """
    bitmaps = [int.from_bytes(sketch, "big") for sketch in sketches]
    is_candidate = [False] * len(sizes)
    for larger, bitmap in enumerate(bitmaps):
        n_bits = 8 * len(sketches[larger])
        for smaller in reversed(range(larger)):
            if 100 * sizes[smaller] < threshold_pct * sizes[larger]:
                break
            while n_bits > 8 * len(sketches[smaller]):
                n_bits //= 2
                bitmap = (bitmap >> n_bits) ^ (bitmap & (1 << n_bits) - 1)
            max_scaled_distance = (100 - threshold_pct) * (
                sizes[smaller] + sizes[larger]
            )
            if (100 + threshold_pct) * (
                bitmap ^ bitmaps[smaller]
            ).bit_count() <= max_scaled_distance:
                is_candidate[smaller] = is_candidate[larger] = True
    return is_candidate


class SignatureGenerator:
    """Generates prefix signatures for a Jaccard similarity threshold of `threshold_pct` percent."""

    def __init__(self, shingle_classes: pa.Table, threshold_pct: int):
        # A rare shingle that collides with a frequent one gets its class, identically in all tasks.
        self._classes = np.zeros(32 << shingle_classes.num_rows.bit_length(), np.uint8)
        self._mask = len(self._classes) - 1
        self._threshold_pct = threshold_pct
        slots = shingle_classes["shingle"].to_numpy() & self._mask
        np.maximum.at(
            self._classes,
            slots,
            shingle_classes["token_class"].to_numpy().astype(np.uint8),
        )
        self._choices = lru_cache(256)(
            lambda n, k: np.array(list(combinations(range(n), k)))
        )

    def ordered(self, shingles: np.ndarray) -> np.ndarray:
        """Return the set's tokens in global order: by class (the high bits), then by hash."""
        classes = self._classes[shingles.view(np.int64) & self._mask].astype(np.uint64)
        # Strip the length bits from frequent tokens so they spread evenly over class partitions.
        keys = np.where(classes, shingles << _LENGTH_BITS, shingles)
        return np.sort(classes << _CLASS_SHIFT | keys >> 64 - _CLASS_SHIFT)

    @staticmethod
    def rarity(tokens: np.ndarray) -> int:
        """Return a score that is low for sets of frequent tokens, such as a widely copied text."""
        return 2000 - 1000 * int((tokens >> _CLASS_SHIFT).sum()) // len(tokens)

    def sign(self, tokens: np.ndarray) -> np.ndarray:
        """Generate the signatures for a non-empty set of tokens in global order."""
        min_overlap = self._overlap(len(tokens))
        required_coverage = len(tokens) - min_overlap + 1
        # Two sets must partition the classes identically, so both use the smaller set's level.
        levels = range(self._level(min_overlap), self._level(len(tokens)) + 1)
        signatures = [
            self._at_level(tokens, required_coverage, level) ^ level + 1
            for level in levels
        ]
        return np.concatenate(signatures)

    def _overlap(self, size: int) -> int:
        """Return the minimum token overlap between a set of this size and any similar set."""
        return -(-size * self._threshold_pct // 100)

    def _level(self, size: int) -> int:
        """Return log2 of the number of partitions per class allowed for sets of this size."""
        return ((self._overlap(size) - 1) // _SLACK_PER_PART).bit_length() - 1

    def _at_level(
        self, tokens: np.ndarray, required_coverage: int, level: int
    ) -> np.ndarray:
        """Generate the signatures for one partitioning level.

        Combinations are formed within class partitions, which keeps their count linear. A set that
        shares no combination from a partition contains fewer than k of its tokens. The prefix ends
        once such a set would be missing `required_coverage` tokens, one more than the similarity
        threshold allows.
        """
        if level < 0 or not tokens[required_coverage - 1] >> _CLASS_SHIFT:
            return tokens[:required_coverage]
        partition_starts, sizes = arrays.find_runs(tokens >> _CLASS_SHIFT - level)
        k = (tokens[partition_starts] >> _CLASS_SHIFT).astype(np.int64) + 1
        coverage = np.minimum(
            arrays.lengths_to_offsets(np.maximum(sizes - k + 1, 0)), required_coverage
        )
        is_used = np.diff(coverage) > 0
        partition_starts, k, sizes = (
            partition_starts[is_used],
            k[is_used],
            (np.diff(coverage) + k - 1)[is_used],
        )
        signatures = []
        for shape in set(zip(sizes.tolist(), k.tolist())):
            starts = partition_starts[(sizes == shape[0]) & (k == shape[1])]
            signature, *other_tokens = tokens[
                starts[:, None, None] + self._choices(*shape)
            ].T
            for token in other_tokens:
                signature = combine_hashes(signature, token)
            signatures.append(signature.ravel())
        return np.concatenate(signatures)
