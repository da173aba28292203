"""Document quality scoring with k-nearest neighbours in a latent semantic space.

Each text is represented as a TF-IDF vector. A truncated singular value decomposition of the
labelled documents' vectors defines the latent space (Deerwester et al., 1990). Their latent vectors
are broadcast, each document's cosine similarity to them is computed in blocks, and the score is a
similarity-weighted vote of the nearest neighbours.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import arrays
from tillroll.llm.arrays import Batches
from tillroll.llm.hashing import ngram_hashes
from tillroll.llm.tables import document_texts, deduplicate_by_key
from tillroll.llm.texts import TEXT_BATCH_BYTES, WordSequences, to_utf8_bytes

# The first class is lowercase letters and all non-ASCII bytes. Unlisted bytes form a final class.
_BYTE_CLASSES = (
    bytes([*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]),
    bytes(range(ord("A"), ord("Z") + 1)),
    b"0123456789",
    b" ",
    b"\t\n\v\f\r",
    b".,;:'\"-()",
    b"!?",
)
_BYTE_TO_CLASS = bytes(
    next(
        (class_id for class_id, members in enumerate(_BYTE_CLASSES) if byte in members),
        len(_BYTE_CLASSES),
    )
    for byte in range(256)
)
_WORD_TERMS = 512
_SHAPE_TERMS = 512
_REPEAT_TERMS = 8
_LENGTH_TERMS = 8
_BLOCK_ROWS = 256
_EPSILON = 1e-9


def term_frequencies(texts: list[bytes]) -> np.ndarray:
    """Return the square roots of the relative term frequencies, one row per text.

    There are four feature groups: hashed words, byte-class trigrams, how often each word trigram
    repeats in the text, and a log-scale length bucket, which gives even empty text a non-zero vector.
    """
    words = WordSequences(texts)
    word_to_text = arrays.get_parent_indices(words.counts)

    def compute_sqrt_tf(
        text_idx: np.ndarray, term_idx: np.ndarray, n_terms: int, weights=None
    ) -> np.ndarray:
        counts = np.bincount(
            text_idx * n_terms + term_idx, weights, len(texts) * n_terms
        ).reshape(-1, n_terms)
        return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))

    byte_classes = np.frombuffer(
        words.buffer.translate(_BYTE_TO_CLASS), np.uint8
    ).astype(np.uint16)
    shapes = byte_classes[:-2] << 6 | byte_classes[1:-1] << 3 | byte_classes[2:]
    bounds = zip(words.text_starts[:-1] - 1, words.text_starts[1:] - 2)
    shapes = np.array(
        [np.bincount(shapes[a:b], minlength=_SHAPE_TERMS) for a, b in bounds]
    )

    positions = arrays.concat_ranges(words.first, np.maximum(words.counts - 2, 0))
    trigrams = (ngram_hashes(words.symbols, 3)[positions] >> np.uint64(24)).view(
        np.int64
    )
    trigrams = np.sort(word_to_text[positions] << 40 | trigrams)
    run_starts, trigram_counts = arrays.find_runs(trigrams)
    repeat_bucket = np.minimum(
        np.log2(trigram_counts).astype(np.int64), _REPEAT_TERMS - 1
    )

    length_bucket = np.minimum(
        np.log2(words.counts + 1).astype(np.int64), _LENGTH_TERMS - 1
    )
    return np.hstack(
        (
            compute_sqrt_tf(
                word_to_text,
                words.symbols.view(np.int64) & _WORD_TERMS - 1,
                _WORD_TERMS,
            ),
            np.sqrt(shapes / np.maximum(shapes.sum(axis=1, keepdims=True), 1)),
            compute_sqrt_tf(
                trigrams[run_starts] >> 40, repeat_bucket, _REPEAT_TERMS, trigram_counts
            ),
            compute_sqrt_tf(np.arange(len(texts)), length_bucket, _LENGTH_TERMS) / 4,
        )
    ).astype(np.float32)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), _EPSILON
    )


def _blocks(batches: Batches) -> Batches:
    for batch in arrays.rebatch_by_bytes(batches, "text", TEXT_BATCH_BYTES):
        for start in range(0, batch.num_rows, _BLOCK_ROWS):
            yield batch.slice(start, _BLOCK_ROWS)


@dataclass(frozen=True)
class QualityModel:
    """A k-NN model: the latent `projection` matrix and the training `vectors` and `labels`."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_labelled: int = 8192,
        n_components: int = 32,
    ) -> "QualityModel":
        """Fit on a hash-based sample of up to `max_labelled` rows of `labels` (doc_id, quality).

        The limit bounds the model size. Labels other than 0 and 1 and labels of unknown documents
        are ignored. If a document has both labels, 1 takes precedence.
        """
        texts_df = document_texts(docs)
        valid_labels_df = deduplicate_by_key(
            labels.filter(F.col("quality").isin(0, 1)), "doc_id", "quality"
        )
        sample_df = (
            valid_labels_df.join(texts_df, "doc_id", "left_semi")
            .orderBy(F.xxhash64("doc_id"), "doc_id")
            .limit(max_labelled)
        )

        def extract_features(batches: Batches) -> Batches:
            for block in _blocks(batches):
                features = [
                    row.tobytes()
                    for row in term_frequencies(to_utf8_bytes(block["text"]))
                ]
                yield block.drop_columns("text").append_column(
                    "terms", pa.array(features)
                )

        examples = (
            texts_df.join(F.broadcast(sample_df), "doc_id")
            .select("doc_id", F.col("quality").cast("double"), "text")
            .mapInArrow(extract_features, "doc_id bigint, quality double, terms binary")
            .toArrow()
            .sort_by("doc_id")
        )
        n_features = term_frequencies([b""]).shape[1]
        features = np.frombuffer(
            b"".join(to_utf8_bytes(examples["terms"])), np.float32
        ).reshape(-1, n_features)
        idf = 1 + np.log((1 + len(features)) / (1 + np.count_nonzero(features, axis=0)))
        tfidf = _l2_normalise(features * idf.astype(np.float32))
        eigenvalues, eigenvectors = np.linalg.eigh((tfidf.T @ tfidf).astype(np.float64))
        components = eigenvectors[:, -n_components:] * (
            eigenvalues[-n_components:] > 1e-6
        )
        projection = idf[:, None] * components
        return cls(
            projection,
            _l2_normalise(features @ projection),
            examples["quality"].to_numpy(),
        )

    def vote(self, texts: list[bytes], neighbours: int) -> np.ndarray:
        """Return the similarity-weighted mean label of each text's nearest labelled neighbours."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        similarities = (
            _l2_normalise(term_frequencies(texts) @ self.projection) @ self.vectors.T
        )
        rank = max(len(self.labels) - neighbours, 0)
        cutoff = np.partition(similarities, rank, axis=1)[:, rank, None]
        text_idx, neighbour_idx = np.divmod(
            np.flatnonzero(similarities >= cutoff - _EPSILON), len(self.labels)
        )
        weights = np.maximum(similarities[text_idx, neighbour_idx], 0)
        positive_weight = np.bincount(
            text_idx, weights * self.labels[neighbour_idx], len(texts)
        )
        total = np.bincount(text_idx, weights, len(texts))
        return np.where(
            total > _EPSILON,
            positive_weight / np.maximum(total, _EPSILON),
            self.labels.mean(),
        )

    def score(
        self, docs: DataFrame, neighbours: int = 15, threshold: float = 0.7
    ) -> DataFrame:
        """Return `doc_id`, `score` in [0, 1] and `predicted` (1 if `score` >= `threshold`).

        Scores depend only on the text, and null text is treated as empty. Ties with the k-th
        neighbour are included in the vote. A text with no similar labelled document gets the mean
        label, or 0.5 if there are no labels. Rows with a null id are dropped and ids are
        deduplicated.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (self.projection, self.vectors, self.labels)
        )

        def score_blocks(batches: Batches) -> Batches:
            for block in _blocks(batches):
                scores = QualityModel(*broadcast_model.value).vote(
                    to_utf8_bytes(block["text"]), neighbours
                )
                # Round off floating-point noise, which depends on a text's position in the block.
                yield pa.record_batch(
                    {"doc_id": block["doc_id"], "score": scores.round(9)}
                )

        scored_df = document_texts(docs).mapInArrow(
            score_blocks, "doc_id bigint, score double"
        )
        return scored_df.withColumn(
            "predicted", (F.col("score") >= threshold).cast("int")
        )
