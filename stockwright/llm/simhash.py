"""Near-duplicate detection using SimHash and covering locality-sensitive hashing (LSH).

The masks follow Pagh, "Locality-sensitive Hashing without False Negatives" (2016): any two
fingerprints within the Hamming radius collide under at least one mask, so no pair is missed.
"""

from collections.abc import Iterable, Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    isnull,
    lit,
    struct,
    xxhash64,
)
from xxhash import xxh64_digest

from stockwright.llm.batches import limit_arrow_batch_size, with_text_columns
from stockwright.llm.columns import text_or_empty
from stockwright.llm.components import find_connected_components
from stockwright.operators.joins import lookup_join
from stockwright.sources.workspace import stage

BITS = 64
SHINGLE_SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BLOCK_SIZE = 256
_SHINGLE_BATCH_SIZE = 50_000


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of UTF-8 text as a signed 64-bit integer.

    ASCII letters are lowercased and words are split on ASCII whitespace. Every shingle of
    ``shingle_words`` words is hashed, including duplicates. Shorter text forms a single shingle,
    and text with no words has fingerprint 0. A bit is set if more than half of the hashes set it.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxh64_digest, map(b" ".join, shingles), repeat(SHINGLE_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def covering_masks(radius: int) -> list[int]:
    """Return signed bit masks such that any ``radius`` or fewer bits are all unset in some mask.

    Each bit has a non-zero code of ``radius + 1`` bits, and mask *v* selects the bits whose code
    has an odd dot product with *v*. For any ``radius`` codes, some non-zero *v* is orthogonal to
    all of them over GF(2).
    """
    codes = range(1, 2 ** (radius + 1))
    masks = [
        sum(
            ((codes[bit % len(codes)] & v).bit_count() % 2) << bit
            for bit in range(BITS)
        )
        for v in codes
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return ``doc_id``, text ``digest``, ``fingerprint`` and ``component_id`` for each row.

    Fingerprints are linked when their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the smallest id in the connected component. ``is_first`` flags the group's
    first row by id and digest, along with any duplicates of it. Null ids sort last, so only a
    group of all-null ids has a null ``component_id``. Null and blank texts have fingerprint 0.
    ``block_size`` affects performance only.
    """

    def compute_fingerprints(texts: pa.Array) -> list[pa.Array]:
        text_bytes = texts.cast(pa.large_binary()).to_pylist()
        return [
            pa.array(
                [fingerprint(text, shingle_words) for text in text_bytes], pa.int64()
            )
        ]

    texts = docs.select("doc_id", "text", xxhash64(text_or_empty()).alias("digest"))
    hashed = with_text_columns(
        texts, ["doc_id", "digest"], "fingerprint long", compute_fingerprints
    )
    with limit_arrow_batch_size(docs.sparkSession):
        fingerprints = stage(hashed)
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "digest")
    # Deduplicate fingerprints before exploding them into one row per mask.
    nodes = stage(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    roots = find_connected_components(
        link_fingerprints(nodes, max_distance, block_size)
    )
    nodes_with_roots = nodes.join(
        roots, col("fingerprint") == col("node"), "left"
    ).selectExpr("fingerprint", "first", "coalesce(root, fingerprint) AS root")
    representatives = nodes_with_roots.groupBy("root").agg(
        F.min("first").alias("first")
    )
    labels = lookup_join(
        nodes_with_roots.drop("first"), representatives, ["root"], "inner"
    )
    return lookup_join(fingerprints, labels, ["fingerprint"], "inner").select(
        *fingerprints.columns,
        col("first.doc_id").alias("component_id"),
        (sort_key == col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unchanged row per group found by ``find_near_duplicate_groups``.

    The row with the smallest id is kept. Ties on both id and text are broken arbitrarily.
    """
    key_cols = ["doc_id", "digest"]
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    representatives = stage(
        groups.filter("is_first").groupBy(key_cols).agg(count("*").alias("repeats"))
    )
    keyed_docs = docs.select(
        "doc_id",
        xxhash64(text_or_empty()).alias("digest"),
        struct("*").alias("original"),
    )
    deduplicated = lookup_join(
        keyed_docs,
        representatives.filter("repeats = 1"),
        key_cols,
        "semi",
        nulls_match=True,
    )
    # dropDuplicates shuffles the full text, so apply it only to rows with duplicate keys.
    if not (duplicate_keys := representatives.filter("repeats > 1")).isEmpty():
        duplicate_rows = lookup_join(
            keyed_docs, duplicate_keys, key_cols, "semi", nulls_match=True
        )
        deduplicated = deduplicated.unionByName(duplicate_rows.dropDuplicates(key_cols))
    return deduplicated.select("original.*")


def link_fingerprints(
    nodes: DataFrame, radius: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return edges (``high``, ``low``) with the same connectivity as all pairs within ``radius``.

    Each distinct fingerprint is assigned to one bucket per mask. Buckets larger than
    ``block_size`` are split into blocks, and each pair of blocks forms a tile, so a skewed bucket
    is searched exhaustively across many tasks. Each tile emits only a spanning forest of its edges.
    """
    masks = array(*(lit(mask).cast("long") for mask in covering_masks(radius)))
    bucket = xxhash64("mask", col("fingerprint").bitwiseAND(col("mask")))
    entries = nodes.select("fingerprint", explode(masks).alias("mask")).select(
        "fingerprint", bucket.alias("bucket")
    )
    block_counts = entries.groupBy("bucket").agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    tiles = (
        lookup_join(entries, stage(block_counts.filter("blocks > 1")), ["bucket"])
        .selectExpr(
            "*",
            "pmod(xxhash64(fingerprint, bucket), blocks) AS own",
            "explode_outer(sequence(0, blocks - 1)) AS other",
        )
        .selectExpr(
            "xxhash64(bucket, least(own, other), greatest(own, other)) AS tile",
            "fingerprint",
        )
    )

    def find_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile_ids, fingerprints in _rebatch_by_tile(batches):
            yield pa.record_batch(
                _spanning_forest(tile_ids, fingerprints, radius), names=["high", "low"]
            )

    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile")
    return sorted_tiles.mapInArrow(find_edges, "high long, low long")


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Regroup sorted batches so that no tile spans a batch boundary."""
    carryover = np.empty((2, 0), np.int64)
    for batch in filter(len, batches):
        rows = np.hstack([carryover, [column.to_numpy() for column in batch.columns]])
        last_tile_start = np.searchsorted(rows[0], rows[0, -1])
        yield rows[:, :last_tile_start]
        carryover = rows[:, last_tile_start:]
    yield carryover


def _spanning_forest(
    tile_ids: np.ndarray, fingerprints: np.ndarray, radius: int
) -> list[np.ndarray]:
    """Compare all pairs in each tile and return a spanning forest of those within ``radius``."""
    unique_fingerprints, node_ids = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(unique_fingerprints))
    bits = fingerprints.view(np.uint64)
    tile_ends = np.searchsorted(tile_ids, tile_ids, side="right")
    left, offset = np.arange(len(tile_ids)), 1
    while len(left := left[left + offset < tile_ends[left]]):
        matches = left[np.bitwise_count(bits[left] ^ bits[left + offset]) <= radius]
        _union_sets(roots, node_ids[matches], node_ids[matches + offset])
        offset += 1
    has_parent = roots != np.arange(len(unique_fingerprints))
    return [unique_fingerprints[has_parent], unique_fingerprints[roots[has_parent]]]


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of paired nodes in place, compressing paths to each set's smallest node."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
