"""Latent semantic analysis (LSA) of TF-IDF passages using a distributed randomised SVD.

The passage matrix A is never materialised. Each pass multiplies a thin basis by A^T A per partition and
sums the results with a tree aggregation. The singular vectors then come from a small Nystrom factorisation
(Halko, Martinsson and Tropp 2011). The passes only transfer matrices of shape (terms, rank).
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestcast.llm.passages import count_passage_terms

OVERSAMPLING, FAN_IN = 16, 8

TermEncoder = Callable[[pa.Array], Iterable[pa.ListArray]]


@dataclass(frozen=True)
class LatentSpace:
    """Passage-level IDF weights (raised to a power) and right singular vectors, both indexed by term id."""

    idf: np.ndarray
    basis: np.ndarray

    def take(self, terms: np.ndarray) -> "LatentSpace":
        """Reindex the space for a 1-based vocabulary whose words map to the given term ids."""
        rows = np.append(0, terms)
        return LatentSpace(self.idf[rows], self.basis[rows])


def fit_latent_space(
    corpus: DataFrame,
    queries: DataFrame,
    n_terms: int,
    rank: int,
    passes: int = 1,
    idf_power: float = 1.0,
    as_terms: TermEncoder = lambda words: [words],
    seed: int = 0,
) -> LatentSpace:
    """Fit a latent space on the corpus and query passages.

    `as_terms` encodes the `words` column as lists of term ids below `n_terms`. The small query set gets
    the same total weight as the corpus, so the space preserves its distinguishing features. The random
    initial basis is drawn from the span of the queries, which saves the first pass over the corpus.
    """
    idf, n_passages = _compute_idf(corpus, as_terms, n_terms)
    idf **= idf_power
    _, n_queries = _compute_idf(queries, as_terms, n_terms)
    random_basis = np.random.default_rng(seed).standard_normal(
        (n_terms, min(rank + OVERSAMPLING, n_terms)), np.float32
    )
    product = (
        _distributed_gram_product(queries, as_terms, idf, random_basis)
        + 1e-6 * random_basis
    )
    for _ in range(passes):
        basis = np.linalg.qr(product)[0].astype(np.float32)
        query_product = (
            _distributed_gram_product(queries, as_terms, idf, basis) / n_queries
        )
        product = query_product + _distributed_gram_product(
            corpus, as_terms, idf, basis
        ) / max(n_passages, 1)
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
    significant = eigenvalues > 1e-6 * eigenvalues[-1]
    singular_vectors = np.linalg.svd(
        product @ eigenvectors[:, significant] / np.sqrt(eigenvalues[significant]),
        full_matrices=False,
    )[0]
    return LatentSpace(
        idf, np.ascontiguousarray(singular_vectors[:, :rank], np.float32)
    )


def gram_product(
    batches: Iterable[pa.ListArray], idf: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute `A.T @ A @ basis`, where the rows of A are the L2-normalised TF-IDF passage vectors."""
    total = np.zeros(basis.shape)
    for texts in batches:
        for counts in count_passage_terms(texts):
            passages = counts.weighted(idf, unit_length=True)
            terms, rows = passages.transposed_times(passages.times(basis))
            total[terms] += rows
    return total


def _compute_idf(
    corpus: DataFrame, as_terms: TermEncoder, n_terms: int
) -> tuple[np.ndarray, int]:
    """Return the smoothed passage-level IDF weights and the passage count, which is accumulated under term id 0."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(n_terms, np.int64)
        for texts in (chunk for batch in batches for chunk in as_terms(batch["words"])):
            for passages in count_passage_terms(texts):
                doc_freqs += np.bincount(passages.terms, minlength=n_terms)
                doc_freqs[0] += len(passages.owners)
        yield pa.record_batch(
            {"term": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
        )

    doc_freqs = np.zeros(n_terms)
    partial_counts = corpus.select("words").mapInArrow(
        count_doc_freqs, "term long, holders long"
    )
    for term, total in partial_counts.groupBy("term").sum("holders").collect():
        doc_freqs[term] = total
    return np.log((doc_freqs[0] + 2) / (doc_freqs + 1)).astype(np.float32), int(
        doc_freqs[0]
    )


def _distributed_gram_product(
    corpus: DataFrame, as_terms: TermEncoder, idf: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = gram_product(
            (chunk for batch in batches for chunk in as_terms(batch["words"])),
            idf,
            basis,
        )
        yield pa.record_batch({"total": [total.astype(np.float32).tobytes()]})

    def merge_partial_sums(partials: pa.Table) -> pa.Table:
        total = _sum_serialised_matrices(partials.sort_by("place")["total"].to_pylist())
        return pa.table(
            {
                "total": [total.astype(np.float32).tobytes()],
                "place": partials["parent"][:1],
            }
        )

    texts = corpus.select("words")
    partial_sums = texts.mapInArrow(multiply_partition, "total binary").withColumn(
        "place", F.spark_partition_id().cast("long")
    )
    n_partials = texts.rdd.getNumPartitions()
    while n_partials > 1:
        by_parent = partial_sums.withColumn(
            "parent", F.floor(F.col("place") / FAN_IN)
        ).groupBy("parent")
        partial_sums, n_partials = by_parent.applyInArrow(
            merge_partial_sums, "total binary, place long"
        ), -(-n_partials // FAN_IN)
    return (
        _sum_serialised_matrices(row.total for row in partial_sums.collect())
        + np.zeros(basis.size)
    ).reshape(basis.shape)


def _sum_serialised_matrices(matrices: Iterable[bytes]) -> np.ndarray:
    return sum(
        np.frombuffer(matrix, np.float32).astype(np.float64) for matrix in matrices
    )
