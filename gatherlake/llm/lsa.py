"""Passage retrieval with latent semantic analysis: TF-IDF, randomised SVD and cosine similarity.

Passages are 32-word sliding windows with 50% overlap. A passage vector holds the passage-level IDF
of each distinct word. Term frequency is binary so that repeated words cannot dominate the vector.
Only terms in the query passages can contribute to a dot product, so the matrix has columns for
those terms only. All other terms still count towards a vector's norm.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatherlake.llm.draws import uniform
from gatherlake.llm.tasks import (
    FAN_IN,
    Batches,
    sanitize_utf8,
    flatten_lists,
    coalesce_to_cores,
    concat_ranges,
    tree_sum,
    text_chunks,
)
from gatherlake.llm.words import Words
from gatherlake.scratch import materialize

PASSAGE_WORDS = 32
_STRIDE = PASSAGE_WORDS // 2

# Number of buckets for feature hashing. Term 0 is reserved for padding.
NUM_TERMS = 2**19
_OVERSAMPLING, _POWER_ITERATIONS = 10, 2
_TILE_SIZE = 256


class Passages:
    """Passages from a batch of texts, each with its text index, ``words`` range and ``terms``."""

    def __init__(self, texts: list[str]):
        self.words = words = Words(texts)
        self.hashes = words.hashes()
        counts = np.where(
            words.counts > 0, np.maximum((words.counts - 1) // _STRIDE, 1), 0
        )
        self.owners = np.repeat(np.arange(len(texts)), counts)
        self.starts = words.bounds[self.owners] + _STRIDE * concat_ranges(
            0 * counts, counts
        )
        self.ends = np.minimum(
            self.starts + PASSAGE_WORDS, words.bounds[self.owners + 1]
        )
        word_indices = self.starts[:, None] + np.arange(PASSAGE_WORDS)
        terms = np.maximum(self.hashes & (NUM_TERMS - 1), 1).astype(np.int32)
        self.terms = np.sort(
            terms[np.minimum(word_indices, self.ends[:, None] - 1)], axis=1
        )
        self.terms[:, 1:] *= self.terms[:, 1:] != self.terms[:, :-1]


class TermSpace:
    """L2-normalised TF-IDF passage vectors, restricted to the vocabulary of ``query_terms``."""

    def __init__(self, idf: np.ndarray, query_terms: np.ndarray):
        self.idf = idf
        self.vocabulary = np.union1d([0], query_terms)
        self.columns = np.zeros(NUM_TERMS, np.int32)
        self.columns[self.vocabulary] = np.arange(len(self.vocabulary))

    def lengths(self, terms: np.ndarray) -> np.ndarray:
        """Return the L2 norm of each passage vector over all its terms, before normalisation."""
        return np.linalg.norm(self.idf[terms], axis=1, keepdims=True)

    def dense(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the columns used by a small batch of passages, and dense vectors over them."""
        active_cols, col_indices = np.unique(self.columns[terms], return_inverse=True)
        binary_tf = np.zeros((len(terms), len(active_cols)), np.float32)
        np.put_along_axis(binary_tf, col_indices.reshape(terms.shape), 1, axis=1)
        return active_cols, binary_tf * self.idf[
            self.vocabulary[active_cols]
        ] / self.lengths(terms)


class LatentIndex:
    """Query passages projected into a latent space for similarity search."""

    def __init__(self, space: TermSpace, basis: np.ndarray, query_terms: np.ndarray):
        self._space = space
        self._term_vectors = np.ascontiguousarray(
            basis * space.idf[space.vocabulary, None]
        )
        latent = self.project(query_terms)
        squared_norms = np.maximum((latent * latent).sum(axis=1, keepdims=True), 1e-12)
        self._directions = (latent / squared_norms).T

    def project(self, terms: np.ndarray) -> np.ndarray:
        """Project passages into the latent space."""
        latent = np.zeros((len(terms), self._term_vectors.shape[1]), np.float32)
        for columns in self._space.columns[terms.T]:
            latent += self._term_vectors.take(columns, axis=0)
        return latent / self._space.lengths(terms)

    def search(
        self, terms: np.ndarray, thresholds: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (passage index, query index, cosine) for each pair meeting the query's threshold.

        The cosine similarity of the latent vectors is scaled by the ratio of their norms. This
        estimates the similarity of the full vectors, and keeps a passage with a near-zero
        projection from matching anything.
        """
        for start in range(0, len(terms), _TILE_SIZE):
            cosines = self.project(terms[start : start + _TILE_SIZE]) @ self._directions
            passage_idx, query_idx = np.divmod(
                np.flatnonzero(cosines >= thresholds), len(thresholds)
            )
            columns = (start + passage_idx, query_idx, cosines[passage_idx, query_idx])
            yield from zip(*(column.tolist() for column in columns))


class CorpusModel:
    """IDF weights computed over all passages in the corpus, and a bounded sample of the passages.

    The sample is used only to fit latent spaces. It has about ``sample_size`` passages and never
    more than twice as many.
    """

    def __init__(self, docs: DataFrame, sample_size: int):
        texts = docs.select(sanitize_utf8("text"))
        frequencies = tree_sum(texts, _count_passages, NUM_TERMS, np.int64)
        num_passages = int(frequencies[0])
        self.idf = np.log((num_passages + 2) / (frequencies + 1)).astype(np.float32) + 1
        self.idf[0] = 0
        sampled_texts = texts.filter(
            uniform(0, "text") * num_passages < sample_size
        ).distinct()
        sampled_passages = _passage_rows(coalesce_to_cores(sampled_texts))
        capped_sample = sampled_passages.orderBy(F.xxhash64("terms")).limit(
            2 * sample_size
        )
        self._sample = materialize(capped_sample, "passage-sample")

    def index(
        self, texts: DataFrame, query_terms: np.ndarray, rank: int
    ) -> LatentIndex:
        """Fit a latent index with ``rank`` dimensions to the sample and the query ``texts``.

        ``query_terms`` holds the terms of each passage in ``texts``. These passages are upweighted
        to match the whole sample; otherwise the latent space would lose their rare terms.
        """
        query_weight = max(self._sample.count() / len(query_terms), 1.0)
        weighted_passages = self._sample.withColumn("weight", F.lit(1.0)).union(
            _passage_rows(texts).withColumn("weight", F.lit(query_weight))
        )
        space = TermSpace(self.idf, query_terms)
        matrix = materialize(
            weighted_passages.repartition(FAN_IN // 2), "passage-matrix"
        )
        return LatentIndex(space, randomised_svd(matrix, space, rank)[1], query_terms)


def randomised_svd(
    matrix: DataFrame, space: TermSpace, rank: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top singular values and right singular vectors of the weighted passage matrix.

    Uses randomised subspace iteration (Halko et al., 2011). The matrix ``A`` stays distributed as
    rows of ``terms`` and ``weight``; each pass sums the per-task partials of ``A.T @ A @ basis``.
    """

    def multiply_by_gram(basis: np.ndarray) -> np.ndarray:
        return tree_sum(
            matrix,
            partial(_multiply_gram_matrix, space, basis),
            basis.shape,
            np.float32,
        )

    vocab_size = len(space.vocabulary)
    shape = (vocab_size, min(rank + _OVERSAMPLING, vocab_size))
    basis = np.random.default_rng(0).standard_normal(shape, np.float32)
    for _ in range(_POWER_ITERATIONS):
        basis = np.linalg.qr(multiply_by_gram(basis))[0]
    rotation, eigenvalues, _ = np.linalg.svd(
        basis.T @ multiply_by_gram(basis), hermitian=True
    )
    return np.sqrt(eigenvalues[:rank]), basis @ rotation[:, :rank]


def _multiply_gram_matrix(
    space: TermSpace, basis: np.ndarray, batches: Batches
) -> np.ndarray:
    product = np.zeros(basis.shape, np.float32)
    for batch in batches:
        terms = flatten_lists(batch["terms"])[0].reshape(-1, PASSAGE_WORDS)
        weights = batch["weight"].to_numpy().astype(np.float32)[:, None]
        for start in range(0, len(terms), _TILE_SIZE):
            cols, vectors = space.dense(terms[start : start + _TILE_SIZE])
            product[cols] += vectors.T @ (
                weights[start : start + _TILE_SIZE] * (vectors @ basis[cols])
            )
    return product


def _iter_passage_chunks(batches: Batches) -> Iterator[Passages]:
    return (
        Passages(texts) for batch in batches for texts in text_chunks(batch["text"])
    )


def _count_passages(batches: Batches) -> np.ndarray:
    """Count the passages that contain each term. Index 0 holds the total number of passages."""
    frequencies = np.zeros(NUM_TERMS, np.int64)
    num_passages = 0
    for passages in _iter_passage_chunks(batches):
        np.add.at(frequencies, passages.terms.ravel().astype(np.intp), 1)
        num_passages += len(passages.terms)
    frequencies[0] = num_passages
    return frequencies


def _passage_rows(texts: DataFrame) -> DataFrame:
    def extract_passage_terms(batches: Batches) -> Batches:
        for passages in _iter_passage_chunks(batches):
            offsets = PASSAGE_WORDS * np.arange(len(passages.terms) + 1, dtype=np.int32)
            terms = pa.ListArray.from_arrays(offsets, passages.terms.ravel())
            yield pa.record_batch({"terms": terms})

    return texts.select("text").mapInArrow(extract_passage_terms, "terms array<int>")
