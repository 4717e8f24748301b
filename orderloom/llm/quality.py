"""Document quality scoring with a k-nearest-neighbors classifier over latent semantic analysis (LSA) embeddings."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import mix, sorted_unique_per_run, run_start_mask
from orderloom.llm.columns import BroadcastValue, make_text_udf
from orderloom.llm.examples import sample_labels, join_texts
from orderloom.llm.words import WHITESPACE_TOKEN_TABLE, WHITESPACE, TokenizedTexts
from orderloom.runtime import repartition_if_small

_WORD_TERMS = 510
_SHAPE_TERMS = 512
_REPEAT_TERMS = 2
_NUM_TERMS = _WORD_TERMS + _SHAPE_TERMS + _REPEAT_TERMS
_DOCUMENTS_PER_BLOCK = 256

# Dot products of unit vectors quantized at this scale are exact in float32, regardless of summation order.
_QUANTIZATION_SCALE = 2**11

# Weight of the class prior (the fraction of positive examples), so that a text with no neighbors still gets a score.
_PRIOR_WEIGHT = 0.01

_CHARACTER_CLASSES = {
    b"a": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    b"A": string.ascii_uppercase.encode(),
    b"0": string.digits.encode(),
    b" ": WHITESPACE.encode(),
}
_WORD_SHAPE_TABLE = bytes.maketrans(
    b"".join(_CHARACTER_CLASSES.values()),
    b"".join(symbol * len(chars) for symbol, chars in _CHARACTER_CLASSES.items()),
)


@dataclass(frozen=True)
class QualityModel:
    """A k-NN model of labeled unit vectors, with the projection from term weights into their embedding space."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def embed(self, texts: list[bytes]) -> np.ndarray:
        return _normalize_and_quantize(_compute_term_weights(texts) @ self.projection)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Return the similarity-weighted fraction of positive labels among each text's exact nearest neighbors."""
        block_starts = range(0, len(texts), _DOCUMENTS_PER_BLOCK)
        return np.concatenate(
            [
                self._vote(self.embed(texts[i : i + _DOCUMENTS_PER_BLOCK]))
                for i in block_starts
            ]
        )

    def _vote(self, queries: np.ndarray) -> np.ndarray:
        cosines = queries @ self.vectors.T
        min_cosine = np.float32(_QUANTIZATION_SCALE**-2)
        if len(self.labels) > self.neighbours:
            min_cosine = np.partition(cosines, -self.neighbours)[
                :, [-self.neighbours]
            ].clip(min=min_cosine)
        query_idx, example_idx = np.nonzero(cosines >= min_cosine)
        votes = cosines[query_idx, example_idx]
        prior = (self.labels.sum() + 1) / (len(self.labels) + 2)
        positive_votes = (
            np.bincount(query_idx, votes * self.labels[example_idx], len(queries))
            + _PRIOR_WEIGHT * prior
        )
        return positive_votes / (
            np.bincount(query_idx, votes, len(queries)) + _PRIOR_WEIGHT
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 8192,
    n_components: int = 64,
    n_neighbors: int = 7,
) -> QualityModel:
    """Train on at most ``max_examples`` labeled documents, which bounds the data collected and broadcast.

    The features are hashed words, word shapes and repetition counts. Their TF-IDF matrix is reduced to its top
    ``n_components`` singular vectors. See ``sample_labels`` for how labels are selected. Examples are deduplicated
    by id, and texts with no words are skipped.
    """
    term_weights_udf = make_text_udf(
        lambda texts: pa.array(
            [row.tobytes() for row in _compute_term_weights(texts)], pa.binary()
        ),
        "binary",
    )
    examples = join_texts(
        sample_labels(labels, label_col, max_examples), repartition_if_small(docs)
    )
    features_df = examples.select(
        "doc_id", "label", term_weights_udf("text").alias("terms")
    )
    table = (
        features_df.groupBy("doc_id", "label")
        .agg(F.max("terms").alias("terms"))
        .toArrow()
        .sort_by("doc_id")
    )
    weights = np.frombuffer(b"".join(table["terms"].to_pylist()), np.float16).reshape(
        -1, _NUM_TERMS
    )
    has_words = weights.any(axis=1)
    weights = weights[has_words].astype(np.float32)

    idf = (
        np.log(
            (len(weights) + 1) / (np.count_nonzero(weights, axis=0) + 1),
            dtype=np.float32,
        )
        + 1
    )
    tfidf = _l2_normalize_rows(weights * idf)
    eigenvalues, eigenvectors = np.linalg.eigh(tfidf.T @ tfidf)
    components = eigenvectors[:, eigenvalues > 1e-5 * eigenvalues[-1]][
        :, -n_components:
    ]
    projection = idf[:, None].astype(float) * components
    vectors = _normalize_and_quantize(tfidf @ components)
    return QualityModel(
        projection, vectors, table["label"].to_numpy()[has_words], n_neighbors
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column from 0 to 1 (higher is better), computed from the full text and no other column.

    All examples tied for the k-th nearest neighbor vote. Null or blank texts score 0. A text with no similar
    examples gets the class prior, which is 0.5 if the model has no examples. Rows are scored independently, so null
    ids and duplicate rows do not affect the scores, and empty input produces empty output.
    """
    broadcast_model = BroadcastValue(docs.sparkSession, model)

    def score_batch(texts: list[bytes]) -> pa.Array:
        return pa.array(
            broadcast_model.value.scores(texts)
            * [bool(text) and not text.isspace() for text in texts]
        )

    return repartition_if_small(docs).withColumn(
        "score", make_text_udf(score_batch, "double")("text")
    )


def _compute_term_weights(texts: list[bytes]) -> np.ndarray:
    """Return each text's term counts, square-root scaled so that frequent terms do not dominate."""
    words = TokenizedTexts(texts, WHITESPACE_TOKEN_TABLE)
    shapes = TokenizedTexts(texts, _WORD_SHAPE_TABLE)

    def count_terms(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
        flat_idx = words.owners * n_buckets + (hashes % np.uint64(n_buckets)).view(
            np.int64
        )
        return np.bincount(flat_idx, minlength=len(texts) * n_buckets).reshape(
            -1, n_buckets
        )

    shape_codes = np.zeros(len(shapes.starts), np.int64)
    for offset in (0, shapes.lengths >> 1, shapes.lengths - 1):
        shape_codes = shape_codes << 8 | shapes.data[shapes.starts + offset]
    hashes = words.hashes()
    adjacent_repeats = np.bincount(
        words.owners[~run_start_mask(hashes, words.owners)], minlength=len(texts)
    )
    prev_hashes = np.where(
        run_start_mask(words.owners), np.uint64(0), np.roll(hashes, 1)
    )
    bigram_repeats = (
        words.counts - sorted_unique_per_run(mix(prev_hashes) + hashes, words.counts)[1]
    )
    counts = (
        count_terms(hashes, _WORD_TERMS),
        count_terms(mix(shape_codes), _SHAPE_TERMS),
        adjacent_repeats,
        bigram_repeats,
    )
    return np.sqrt(np.column_stack(counts), dtype=np.float32).astype(np.float16)


def _l2_normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True).clip(min=1e-12)


def _normalize_and_quantize(vectors: np.ndarray) -> np.ndarray:
    return (
        np.rint(_l2_normalize_rows(vectors) * _QUANTIZATION_SCALE) / _QUANTIZATION_SCALE
    ).astype(np.float32)
