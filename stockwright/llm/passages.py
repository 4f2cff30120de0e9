"""Split texts into overlapping passages of hashed words and compute IDF weights."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.llm.batches import (
    read_uint64_at_offsets,
    enumerate_runs,
    sizes_to_offsets,
    slice_batches,
    utf8_bytes,
)
from stockwright.llm.columns import text_or_empty

STRIDE = 16
PASSAGE_WORDS = 2 * STRIDE
TERM_BITS = 18
NUM_TERM_BUCKETS = 1 << TERM_BITS
# Terms in less than this fraction of documents get similar weights, regardless of corpus size.
RARE_TERM_RATIO = 0.005

_NON_ASCII_PUNCTUATION = r"[^\pL\pN\pM\x00-\x7f]"
_IS_WORD_BYTE = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
_PREFIX_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
# The multipliers of the SplitMix64 generator.
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


class HashedWords(NamedTuple):
    """Word hashes for a batch of texts, stored in one flat ``hashes`` array with 0 as padding.

    Text *i* has ``counts[i]`` words starting at ``starts[i]``, a multiple of ``STRIDE``. There is
    a full passage of padding before, between and after the texts.
    """

    hashes: np.ndarray
    starts: np.ndarray
    counts: np.ndarray

    def of_text(self, text_idx: int) -> np.ndarray:
        return self.hashes[
            self.starts[text_idx] : self.starts[text_idx] + self.counts[text_idx]
        ]

    def passages(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each passage's text index and start offset. The passages cover every word."""
        num_strides = -(-self.counts // STRIDE)
        text_idx, passage_idx = enumerate_runs(num_strides - (num_strides > 1))
        return text_idx, self.starts[text_idx] + passage_idx * STRIDE

    def rows(self, starts: np.ndarray, width: int = PASSAGE_WORDS) -> np.ndarray:
        return self.hashes[starts[:, None] + np.arange(width)]


def hash_words(texts: pa.Array) -> HashedWords:
    """Hash each lower-cased alphanumeric word by its length and its first and last eight bytes."""
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION, " "
    )
    data, text_offsets = utf8_bytes(
        pc.binary_join_element_wise(normalised.cast(pa.string()), "", " ")
    )
    raw = data.tobytes()
    in_word = np.frombuffer(raw.translate(_IS_WORD_BYTE), bool)
    begin, end = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    length = end - begin
    uint64_view = read_uint64_at_offsets(raw)
    byte_masks = _PREFIX_BYTE_MASKS[np.minimum(length, 8)]
    hashes = length.astype(np.uint64) * _HASH_MULTIPLIERS[0]
    for offsets, multiplier in zip(
        (begin, np.maximum(begin, end - 8)), _HASH_MULTIPLIERS[1:]
    ):
        hashes = (
            hashes ^ (hashes >> 32) ^ (uint64_view[offsets] & byte_masks)
        ) * multiplier

    first_word_idx = np.searchsorted(begin, text_offsets)
    counts = np.diff(first_word_idx)
    starts = (
        sizes_to_offsets(-(-counts // STRIDE) * STRIDE + PASSAGE_WORDS) + PASSAGE_WORDS
    )
    padded = np.zeros(starts[-1], np.uint64)
    positions = np.arange(len(hashes)) + np.repeat(
        (starts - first_word_idx)[:-1], counts
    )
    # Term id 0 is reserved for padding.
    padded[positions] = np.where(hashes_to_term_ids(hashes) == 0, ~hashes, hashes)
    return HashedWords(padded, starts[:-1], counts)


def hashes_to_term_ids(hashes: np.ndarray) -> np.ndarray:
    """Map word hashes to ``NUM_TERM_BUCKETS`` term ids, bounding the size of per-term tables."""
    return (hashes >> (64 - TERM_BITS)).view(np.int64)


def compute_idf_weights(docs: DataFrame) -> tuple[np.ndarray, int]:
    """Return each term's inverse document frequency and the total document count.

    Every word has a weight of at least 1, so that very common passages can still be matched.
    """

    def count_doc_freqs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(NUM_TERM_BUCKETS, np.int64)
        for batch in slice_batches(batches):
            words = hash_words(batch["text"])
            term_ids = hashes_to_term_ids(words.hashes)
            for start, stop in zip(words.starts, words.starts + words.counts):
                # Duplicate indices are incremented once. The padding term counts the documents.
                doc_freqs[term_ids[start : stop + 1]] += 1
        seen_terms = np.flatnonzero(doc_freqs)
        yield pa.record_batch({"term": seen_terms, "documents": doc_freqs[seen_terms]})

    freq_table = (
        docs.select(text_or_empty())
        .mapInArrow(count_doc_freqs, "term long, documents long")
        .groupBy("term")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    doc_freqs = np.zeros(NUM_TERM_BUCKETS)
    doc_freqs[freq_table["term"].to_numpy()] = freq_table["documents"].to_numpy()
    num_docs = doc_freqs[0]
    smoothing = 1 + RARE_TERM_RATIO * num_docs
    weights = 1 + np.log((num_docs + smoothing) / (doc_freqs + smoothing))
    weights[0] = 0
    return weights.astype(np.float32), int(num_docs)
