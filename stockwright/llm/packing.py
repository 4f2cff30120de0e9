"""Pack tokenised documents into fixed-size sequences with first-fit-decreasing bin packing.

``tokenize_and_chunk`` produces token chunks, ``pack_chunks`` assigns each a sequence and offset,
and ``assemble_sequences`` concatenates the token ids. Drop ``ids`` before packing to plan a
layout without shuffling any tokens.
"""

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from stockwright.llm.batches import (
    enumerate_runs,
    rename_columns_by_position,
    slice_batches,
    limit_arrow_batch_size,
)
from stockwright.llm.columns import text_or_empty
from stockwright.llm.tokenizing import ID_TYPE, Encoder
from stockwright.sources.workspace import stage

CAPACITY = 4096
CHUNK_COLUMNS = ("doc_id", "start", "length")
# This many low bits of a sequence id hold its index within the group; the rest hold the group id.
SEQUENCE_BITS = 32


def tokenize_and_chunk(
    docs: DataFrame, encoder: Encoder, eos_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenise each text, append ``eos_id``, and split into chunks of up to ``capacity`` tokens.

    Each chunk has ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens``
    and ``ids`` (binary, little-endian 32-bit). A document that fits in one sequence is not split.
    Null or empty text yields only the EOS token. Duplicate rows each produce their own chunks.
    """
    bc_encoder = docs.sparkSession.sparkContext.broadcast(encoder)
    eos = np.array(eos_id, ID_TYPE).tobytes()
    new_fields = StructType.fromDDL(
        "start long, length long, doc_tokens long, ids binary"
    )
    schema = StructType([docs.select("doc_id").schema[0], *new_fields])
    names = schema.names
    chunk_bytes = capacity * ID_TYPE.itemsize

    def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            encoded = [
                ids + eos for ids in bc_encoder.value.encode(batch["text"]).to_pylist()
            ]
            n_tokens = np.array([len(ids) // ID_TYPE.itemsize for ids in encoded])
            doc_idx, chunk_idx = enumerate_runs(-(-n_tokens // capacity))
            start = chunk_idx * capacity
            length = np.minimum(n_tokens[doc_idx] - start, capacity)
            ids = [
                doc[i : i + chunk_bytes]
                for doc in encoded
                for i in range(0, len(doc), chunk_bytes)
            ]
            columns = [
                batch["doc_id"].take(doc_idx),
                start,
                length,
                n_tokens[doc_idx],
                pa.array(ids),
            ]
            yield pa.record_batch(columns, names=names)

    return docs.select("doc_id", text_or_empty()).mapInArrow(chunk_batches, schema)


class CapacityTree:
    """A tournament tree over bins: each node stores the largest free capacity in its subtree."""

    def __init__(self, num_bins: int, capacity: int):
        self._capacity = capacity
        self._first_leaf = 1 << max(num_bins - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._first_leaf)

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the first bin that fits it and return the bin index and offset."""
        remaining, node = self._room, 1
        if size > remaining[node]:
            raise ValueError(
                f"A piece of {size} tokens fits no sequence of {self._capacity}"
            )
        while node < self._first_leaf:
            node = 2 * node + (remaining[2 * node] < size)
        placement = node - self._first_leaf, self._capacity - remaining[node]
        remaining[node] -= size
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return placement


def first_fit(sizes: Sequence[int], capacity: int) -> np.ndarray:
    """Pack items first-fit in the given order and return each item's bin index and offset."""
    tree = CapacityTree(len(sizes), capacity)
    return np.array([tree.place(size) for size in sizes], np.int64).reshape(-1, 2)


def pack_chunks(
    chunks: DataFrame, capacity: int = CAPACITY, group_size: int = 4000, seed: int = 0
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to chunks with ``doc_id``, ``start`` and ``length``.

    A seeded hash buckets the chunks into groups of about ``group_size``. Each group is packed
    independently, longest chunk first, with ties broken by ``doc_id`` and ``start``. Sequences
    therefore mix chunks from across the corpus, and the layout is independent of partitioning.
    A group skewed by duplicate rows is packed one Arrow batch at a time. Sequence ids are unique
    but not consecutive. Existing output columns are overwritten; other columns pass through.
    """
    # Tokenisation runs here. Packing stays outside the limit, as it needs a whole group per batch.
    with limit_arrow_batch_size(chunks.sparkSession):
        chunks = stage(chunks.drop("sequence_id", "offset"))
    num_groups = max(1, math.ceil(chunks.count() / group_size))
    doc_id, start, length = (f"c{chunks.columns.index(name)}" for name in CHUNK_COLUMNS)
    sort_keys = [(length, "descending"), (doc_id, "ascending"), (start, "ascending")]

    def pack_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins_used = 0
        for batch in batches:
            first_id = (batch["group"][0].as_py() << SEQUENCE_BITS) + bins_used
            rows = batch.drop_columns("group").sort_by(sort_keys)
            bins, offsets = first_fit(rows[length].to_pylist(), capacity).T
            bins_used += bins.max() + 1
            rows = rows.append_column("sequence_id", pa.array(first_id + bins))
            yield rows.append_column("offset", pa.array(offsets))

    renamed = rename_columns_by_position(chunks)
    new_fields = StructType.fromDDL("sequence_id long, offset long")
    return (
        renamed.withColumn(
            "group", pmod(xxhash64(lit(seed), doc_id, start, length), num_groups)
        )
        .groupBy("group")
        .applyInArrow(pack_group, StructType([*renamed.schema, *new_fields]))
        .toDF(*chunks.columns, *new_fields.names)
    )


def assemble_sequences(
    packed: DataFrame, pad_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Return one row per ``sequence_id`` with ``n_tokens``, chunk ``offsets`` and padded ``ids``.

    A sequence is padded to ``capacity``, unless its length is a power of two.
    """
    sorted_chunks = sort_array(collect_list(struct("offset", "ids")))
    n_tokens = col("n_tokens")
    n_bytes = (
        when(bit_count(n_tokens) == 1, n_tokens).otherwise(capacity) * ID_TYPE.itemsize
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    padded = rpad(ids, n_bytes.cast("int"), lit(np.array(pad_id, ID_TYPE).tobytes()))
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            n_tokens,
            col("pieces.offset").alias("offsets"),
            padded.alias("ids"),
        )
    )
