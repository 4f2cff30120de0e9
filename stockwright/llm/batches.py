"""Run vectorized Python functions over text in size-limited Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stockwright.llm.columns import exactly, text_or_empty
from stockwright.session import unless_set

# Intermediate arrays are many times larger than the input text, and Spark batches can reach 64 MB.
SLICE_BYTES = 2 << 20


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits Arrow batches to about ``SLICE_BYTES``.

    A task holds several copies of its batch, off-heap and in the Python worker, and both retain
    much of that memory afterwards. A limit already set on the session is not overridden.
    """
    return unless_set(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES)}
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices of one text plus at most ``slice_bytes``."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch[column]).to_numpy(), dtype=np.int64
        )
        slice_starts = np.flatnonzero(np.diff(end_offsets // slice_bytes, prepend=-1))
        for start, stop in pairwise([*slice_starts, len(batch)]):
            yield batch.slice(start, stop - start)
    # Workers are reused, so release unused memory or they would hold it through later stages.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def with_text_columns(
    docs: DataFrame,
    keep_cols: Sequence[str],
    new_cols_ddl: str,
    compute_fn: Callable[[pa.Array], Sequence[pa.Array | np.ndarray]],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return ``keep_cols`` followed by the columns that ``compute_fn`` derives from the text.

    ``new_cols_ddl`` is the DDL schema of the new columns. ``compute_fn`` receives a slice of
    non-null texts.
    """
    input_df = rename_columns_by_position(
        docs.select(*map(exactly, keep_cols), text_or_empty())
    )
    *passthrough_fields, text_field = input_df.schema
    new_fields = StructType.fromDDL(new_cols_ddl)
    schema = StructType([*passthrough_fields, *new_fields])

    def append_columns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, text_field.name, slice_bytes):
            *passthrough_arrays, texts = batch.columns
            yield pa.record_batch(
                [*passthrough_arrays, *compute_fn(texts)], names=schema.names
            )

    return input_df.mapInArrow(append_columns, schema).toDF(
        *keep_cols, *new_fields.names
    )


def rename_columns_by_position(df: DataFrame) -> DataFrame:
    """Rename columns to ``c0``, ``c1``, ..., because Spark's Arrow functions fail on some names."""
    return df.toDF(*(f"c{i}" for i in range(len(df.columns))))


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes, and each text's start offset plus the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def read_uint64_at_offsets(data: bytes) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def enumerate_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_idx = np.repeat(np.arange(len(sizes)), sizes)
    return run_idx, np.arange(len(run_idx)) - sizes_to_offsets(sizes)[run_idx]
