"""A k-nearest-neighbour quality classifier over latent semantic analysis (LSA) embeddings.

Embeddings come from a truncated SVD of the IDF-weighted term matrix of the whole corpus. Spark
aggregates the fixed-size Gram matrix, whose leading eigenvectors are the right singular vectors of
the term matrix.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallywatch.llm.documents import sample_labelled_documents, select_texts
from tallywatch.llm.kernels.ragged import Ragged
from tallywatch.llm.kernels.terms import NUM_TERMS, compute_term_weights
from tallywatch.llm.tasks import map_texts, sum_over_texts

# Number of cosine similarities computed per block, regardless of the text and example counts.
_COSINES_PER_BLOCK = 1 << 20

# Cosine similarities within this tolerance are treated as ties.
_TOLERANCE = 1e-9

# Enough example groups per neighbour that two neighbours rarely fall in the same group.
_GROUPS_PER_NEIGHBOUR = 4

# float32 represents every integer up to this limit exactly.
_FLOAT32_EXACT_INT_LIMIT = 1 << 24


@dataclass(frozen=True)
class NeighbourModel:
    """A ``projection`` from terms to the latent space, and labelled unit vectors in that space."""

    projection: np.ndarray
    examples: np.ndarray
    qualities: np.ndarray

    def vote(self, vectors: np.ndarray, neighbours: int) -> np.ndarray:
        """Return the cosine-weighted mean quality of each unit vector's nearest examples."""
        scores = np.where(vectors.any(axis=1), 0.5, 0.0)
        if not len(self.examples):
            return scores
        nonzero_idx = np.flatnonzero(scores)
        block_size = max(_COSINES_PER_BLOCK // len(self.examples), 1)
        for start in range(0, len(nonzero_idx), block_size):
            block_idx = nonzero_idx[start : start + block_size]
            candidate_idx = self.shortlist(vectors[block_idx], neighbours)
            similarities = vectors[block_idx] @ self.examples[candidate_idx].T
            votes, weights = _sum_weighted_votes(
                similarities, self.qualities[candidate_idx], neighbours
            )
            scores[block_idx] = np.divide(
                votes, weights, out=scores[block_idx], where=weights > 0
            )
        return scores

    def shortlist(self, vectors: np.ndarray, neighbours: int) -> np.ndarray:
        """Return the indices of candidate nearest examples for the unit vectors, including ties.

        The n-th largest group maximum is a lower bound on the n-th largest similarity, and is much
        cheaper to compute. float32 is sufficient because the margin is twice the maximum rounding
        error in the difference between two similarities.
        """
        similarities = vectors.astype(np.float32) @ self._single_precision
        group_size = max(len(self.examples) // (_GROUPS_PER_NEIGHBOUR * neighbours), 1)
        group_maxima = np.maximum.reduceat(
            similarities, np.arange(0, len(self.examples), group_size), axis=1
        )
        margin = 2 * (vectors.shape[1] + 2) * np.finfo(np.float32).eps + _TOLERANCE
        cutoffs = _nth_largest(group_maxima, neighbours) - margin
        return np.flatnonzero((similarities >= cutoffs[:, None]).any(axis=0))

    @cached_property
    def _single_precision(self) -> np.ndarray:
        """The examples as a contiguous float32 matrix, one example per column."""
        return np.ascontiguousarray(self.examples.T, np.float32)


def fit_neighbour_model(
    docs: DataFrame, labels: DataFrame, dimensions: int = 64, max_examples: int = 20_000
) -> NeighbourModel:
    """Fit the LSA projection on all ``docs`` and embed up to ``max_examples`` labelled documents.

    The limit keeps the model small enough to broadcast. Labels that are null, are not 0 or 1, or
    match no document are ignored, as are texts without words. Multiple labels per id are averaged.
    """
    sums = sum_over_texts(
        select_texts(docs).drop("doc_id"),
        _accumulate_term_stats,
        (NUM_TERMS + 2, NUM_TERMS),
        np.int64,
    )
    gram = sums[:NUM_TERMS]
    doc_freq = sums[NUM_TERMS]
    num_docs = sums[NUM_TERMS + 1]
    idf = 1 + np.log((1 + num_docs) / (1 + doc_freq))
    eigenvalues, eigenvectors = np.linalg.eigh(gram * np.outer(idf, idf))
    eigenvectors = eigenvectors * (eigenvalues > _TOLERANCE * eigenvalues[-1])
    projection = idf[:, None] * eigenvectors[:, -dimensions:]

    def embed_chunk(chunk):
        vectors = embed_texts(chunk["text"], projection)
        embeddings = Ragged(
            vectors.reshape(-1), np.arange(len(chunk) + 1) * vectors.shape[1]
        )
        return {
            "row_key": chunk["row_key"],
            "quality": chunk["quality"],
            "vector": embeddings.to_lists(),
        }

    schema = "row_key bigint, quality double, vector array<double>"
    embeddings_df = map_texts(
        sample_labelled_documents(docs, labels, max_examples), embed_chunk, schema
    )
    sample = embeddings_df.orderBy("row_key").limit(max_examples).toArrow()
    flat_vectors = sample["vector"].combine_chunks().flatten().to_numpy()
    vectors = flat_vectors.reshape(-1, projection.shape[1])
    has_words = vectors.any(axis=1)
    return NeighbourModel(
        projection, vectors[has_words], sample["quality"].to_numpy()[has_words]
    )


def score_quality(
    docs: DataFrame, model: NeighbourModel, neighbours: int = 9
) -> DataFrame:
    """Return a quality ``score`` from 0 to 1 for each row, based only on its full text.

    Each text is compared with every example. Examples tied with the last of the ``neighbours`` also
    vote, and those with non-positive cosine similarity are excluded. Text that is null or has no
    words scores 0, and text with no votes scores 0.5. Ids may be null or duplicated. Empty input
    returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_chunk(chunk):
        vectors = embed_texts(chunk["text"], broadcast_model.value.projection)
        return {
            "doc_id": chunk["doc_id"],
            "score": broadcast_model.value.vote(vectors, neighbours),
        }

    return map_texts(select_texts(docs), score_chunk, "doc_id bigint, score double")


def embed_texts(texts: pa.Array, projection: np.ndarray) -> np.ndarray:
    """Return each text's L2-normalized embedding, or a zero vector if it has no words."""
    vectors = compute_term_weights(texts) @ projection
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), _TOLERANCE
    )


def gram_matrix(weights: np.ndarray) -> np.ndarray:
    """Compute ``weights.T @ weights`` exactly for non-negative integer weights.

    Each entry is bounded by the larger of its two terms' diagonal entries. Only the few terms whose
    diagonal reaches the float32 exact-integer limit therefore need float64, which costs twice as much.
    """
    weights_f32 = weights.astype(np.float32)
    gram = (weights_f32.T @ weights_f32).astype(np.int64)
    frequent_terms = np.flatnonzero(gram.diagonal() >= _FLOAT32_EXACT_INT_LIMIT)
    gram[frequent_terms] = weights[:, frequent_terms].T @ weights
    gram[:, frequent_terms] = gram[frequent_terms].T
    return gram


def _sum_weighted_votes(
    similarities: np.ndarray, qualities: np.ndarray, neighbours: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weighted quality sum and total weight of each row's nearest neighbours."""
    cutoffs = np.maximum(
        _nth_largest(similarities, neighbours) - _TOLERANCE, _TOLERANCE
    )
    row_idx, neighbour_idx = np.divmod(
        np.flatnonzero(similarities >= cutoffs[:, None]), similarities.shape[1]
    )
    weights = similarities[row_idx, neighbour_idx]
    votes = np.bincount(row_idx, weights * qualities[neighbour_idx], len(similarities))
    return votes, np.bincount(row_idx, weights, len(similarities))


def _nth_largest(values: np.ndarray, n: int) -> np.ndarray:
    """Return each row's ``n``-th largest value, or its minimum if it has fewer than ``n`` values."""
    index = max(values.shape[1] - n, 0)
    return np.partition(values, index)[:, index]


def _accumulate_term_stats(sums: np.ndarray, chunk: pa.RecordBatch) -> None:
    weights = compute_term_weights(chunk["text"])
    sums[:NUM_TERMS] += gram_matrix(weights)
    sums[NUM_TERMS] += np.count_nonzero(weights, axis=0)
    sums[NUM_TERMS + 1] += len(chunk)
