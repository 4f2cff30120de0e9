"""Latent semantic indexing (LSI) of a fixed set of query passages (Deerwester et al. 1990)."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stockwright.llm.batches import sizes_to_offsets, slice_batches
from stockwright.llm.passages import (
    STRIDE,
    NUM_TERM_BUCKETS,
    HashedWords,
    hash_words,
    hashes_to_term_ids,
)
from stockwright.llm.svd import randomised_svd

_PASSAGE_BATCH_SIZE = 256
# Each SVD task stores a fixed-size table, so give it enough text to amortise that cost.
_TEXT_BYTES_PER_TASK = 128 << 20


class LatentIndex(NamedTuple):
    """Latent vectors of the query passages, and the tables needed to project other passages."""

    weights: np.ndarray
    # Maps term id to a row of ``term_vectors``. Row 0 is all zeros, for out-of-vocabulary terms.
    columns: np.ndarray
    term_vectors: np.ndarray
    sought_vectors: np.ndarray
    sought_norms: np.ndarray

    def search(
        self, words: HashedWords, starts: np.ndarray, min_cosine: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of similar pairs as (indices into ``starts``, query passage indices).

        A query with a smaller norm than the candidate passage can match only part of it, so
        the cosine threshold is scaled down by the ratio of their norms.
        """
        term_ids = hashes_to_term_ids(words.hashes).reshape(-1, STRIDE)
        columns = self.columns[term_ids]
        sq_norms = np.square(self.weights[term_ids]).sum(axis=1)
        for batch_start in range(0, len(starts), _PASSAGE_BATCH_SIZE):
            # A passage spans two strides. Project each stride once and reuse it in both passages.
            strides = starts[batch_start : batch_start + _PASSAGE_BATCH_SIZE] // STRIDE
            batch_columns = columns[strides[0] : strides[-1] + 2]
            stride_vecs = np.zeros(
                (len(batch_columns), self.term_vectors.shape[1]), np.float32
            )
            for term_indices in batch_columns.T:
                stride_vecs += self.term_vectors[term_indices]
            vectors = (
                stride_vecs[strides - strides[0]]
                + stride_vecs[strides - strides[0] + 1]
            )
            norms = np.sqrt(sq_norms[strides] + sq_norms[strides + 1])
            thresholds = np.minimum.outer(
                min_cosine * norms, min_cosine * self.sought_norms
            )
            matches = np.flatnonzero(vectors @ self.sought_vectors.T >= thresholds)
            passage_idx, query_idx = np.divmod(matches, len(self.sought_norms))
            yield passage_idx + batch_start, query_idx


def build_index(
    queries: np.ndarray,
    train_df: DataFrame,
    weights: np.ndarray,
    rank: int,
    text_bytes: int = 0,
) -> LatentIndex:
    """Fit a latent space on the passages of ``train_df`` and index ``queries`` (word hash rows).

    ``train_df`` has a ``text`` column and an ``emphasis`` column that scales its unit-length
    TF-IDF passage vectors. The vocabulary is limited to query terms, as no others can match.
    Norms treat each occurrence of a word as a separate term, so repeated words cannot dominate.
    ``text_bytes`` is the approximate size of ``train_df`` and only affects the number of tasks.
    """
    spark = train_df.sparkSession
    term_ids = hashes_to_term_ids(queries)
    vocabulary = np.union1d(term_ids, [0])
    # The SVD is fastest on the leading columns, so put the most frequent terms first.
    vocabulary = vocabulary[np.argsort(weights[vocabulary], kind="stable")]
    columns = np.zeros(NUM_TERM_BUCKETS, np.int32)
    columns[vocabulary] = np.arange(len(vocabulary))
    broadcast_tables = spark.sparkContext.broadcast((weights, columns))

    def to_matrix_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield _tf_idf_rows(batch, *broadcast_tables.value)

    num_tasks = max(
        spark.sparkContext.defaultParallelism, text_bytes // _TEXT_BYTES_PER_TASK
    )
    _, components = randomised_svd(
        train_df.coalesce(num_tasks), len(vocabulary), rank, to_rows=to_matrix_rows
    )
    term_vectors = np.ascontiguousarray(components * weights[vocabulary, None])
    norms = np.linalg.norm(weights[term_ids], axis=1)
    vectors = sum(term_vectors[term_indices] for term_indices in columns[term_ids].T)
    # Compensate for the norm lost in projection, so that an exact copy has a cosine of 1.
    vectors *= (norms / np.square(vectors).sum(axis=1).clip(1e-12))[:, None]
    return LatentIndex(weights, columns, term_vectors, vectors, norms)


def _tf_idf_rows(
    batch: pa.RecordBatch, weights: np.ndarray, columns: np.ndarray
) -> pa.RecordBatch:
    words = hash_words(batch["text"])
    text_idx, starts = words.passages()
    term_ids = hashes_to_term_ids(words.rows(starts))
    values = weights[term_ids]
    in_vocabulary = columns[term_ids] > 0
    values *= (batch["emphasis"].to_numpy()[text_idx] / np.linalg.norm(values, axis=1))[
        :, None
    ]
    offsets = sizes_to_offsets(in_vocabulary.sum(axis=1))
    return pa.record_batch(
        {
            "columns": pa.ListArray.from_arrays(
                offsets, columns[term_ids][in_vocabulary]
            ),
            "values": pa.ListArray.from_arrays(offsets, values[in_vocabulary]),
        }
    )
