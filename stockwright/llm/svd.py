"""Randomised singular value decomposition of a tall sparse matrix (Halko et al. 2011).

The rows stay distributed and are read once. Only matrices of shape (columns, rank + oversampling)
are broadcast and summed, regardless of the row count.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from stockwright.llm.batches import sizes_to_offsets
from stockwright.sources.workspace import stage

OVERSAMPLING = 10
_ROW_BATCH_SIZE = 256
_NUM_STRIPS = 16
# The lower triangle of a Gram matrix with this many columns takes 64 MB per task.
_PAIRED_COLUMNS = 4096
# A summand of A^T A: either a row of A, or a pre-aggregated Gram block at offset ``start``.
_SUMMAND_SCHEMA = pa.schema(
    {
        "columns": pa.list_(pa.int32()),
        "values": pa.list_(pa.float32()),
        "start": pa.int32(),
        "block": pa.binary(),
    }
)

RowConverter = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def randomised_svd(
    rows: DataFrame,
    num_cols: int,
    rank: int,
    power_iterations: int = 1,
    seed: int = 0,
    to_rows: RowConverter = iter,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top singular values and their right singular vectors (``num_cols`` x ``rank``).

    Each row has equal-length arrays ``columns`` (int) and ``values`` (float); values for duplicate
    columns are summed. For other input formats, pass ``to_rows`` to convert batches on the
    executors. If ``num_cols`` is less than ``rank``, only ``num_cols`` vectors are returned.
    """
    summands = stage(
        _compute_gram_summands(rows, to_rows, min(num_cols, _PAIRED_COLUMNS))
    )
    shape = num_cols, min(num_cols, rank + OVERSAMPLING)
    sketch = np.random.default_rng(seed).standard_normal(shape, np.float32)
    for _ in range(power_iterations + 1):
        basis = np.linalg.qr(sketch).Q
        sketch = _multiply_gram_matrix(summands, basis)
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ sketch)
    top_indices = np.argsort(-eigenvalues)[:rank]
    return (
        np.sqrt(eigenvalues[top_indices].clip(0)),
        basis @ eigenvectors[:, top_indices],
    )


def _compute_gram_summands(
    rows: DataFrame, to_rows: RowConverter, num_paired_cols: int
) -> DataFrame:
    """Represent the Gram matrix A^T A as a small number of summands.

    For a sparse row, pairwise products of its entries are far cheaper than multiplying by a basis.
    Each task therefore pre-aggregates the rows that use only the first ``num_paired_cols`` columns
    and passes the other rows through.
    """

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        lower_triangle = np.zeros(_triangular_number(num_paired_cols))
        for batch in to_rows(batches):
            if (is_wide := _has_entries_from_column(batch, num_paired_cols)).any():
                batch, wide_rows = batch.filter(~is_wide), batch.filter(is_wide)
                yield _build_summand_batch(
                    len(wide_rows),
                    columns=wide_rows["columns"],
                    values=wide_rows["values"],
                )
            _accumulate_lower_triangle(lower_triangle, batch)
        for start in range(0, num_paired_cols, _ROW_BATCH_SIZE):
            stop = min(start + _ROW_BATCH_SIZE, num_paired_cols)
            block = np.zeros((stop - start, stop), np.float32)
            block[np.tri(*block.shape, start, bool)] = lower_triangle[
                _triangular_number(start) : _triangular_number(stop)
            ]
            yield _build_summand_batch(1, start=[start], block=[block.tobytes()])

    return rows.mapInArrow(aggregate_partition, from_arrow_schema(_SUMMAND_SCHEMA))


def _build_summand_batch(num_rows: int, **arrays: pa.Array | list) -> pa.RecordBatch:
    fields = {
        name: arrays.get(name, pa.nulls(num_rows)) for name in _SUMMAND_SCHEMA.names
    }
    return pa.record_batch(fields).cast(_SUMMAND_SCHEMA)


def _triangular_number(n: int | np.ndarray) -> int | np.ndarray:
    return n * (n + 1) // 2


def _has_entries_from_column(rows: pa.RecordBatch, min_column: int) -> np.ndarray:
    """Return a boolean mask of the rows that have an entry at or after ``min_column``."""
    offsets = sizes_to_offsets(rows["columns"].value_lengths().to_numpy())
    entry_indices = np.flatnonzero(rows["columns"].flatten().to_numpy() >= min_column)
    return np.diff(np.searchsorted(entry_indices, offsets)) > 0


def _accumulate_lower_triangle(
    lower_triangle: np.ndarray, rows: pa.RecordBatch
) -> None:
    """Accumulate rows of A into the packed row-major lower triangle L, where A^T A = L + L^T."""
    lengths = rows["columns"].value_lengths().to_numpy()
    starts = sizes_to_offsets(lengths)[:-1]
    all_columns, all_values = (
        rows[name].flatten().to_numpy() for name in ("columns", "values")
    )
    for length in np.unique(lengths):
        row_starts = starts[lengths == length, None]
        indices = np.ascontiguousarray(
            (row_starts + np.argsort(all_columns[row_starts + np.arange(length)])).T
        )
        columns = all_columns[indices].astype(np.int64)
        values = all_values[indices].astype(np.float64)
        for n, (offset, value) in enumerate(
            zip(_triangular_number(columns), values), 1
        ):
            products = values[:n] * value
            products[-1] /= 2
            np.add.at(lower_triangle, (columns[:n] + offset).ravel(), products.ravel())


def _multiply_gram_matrix(summands: DataFrame, basis: np.ndarray) -> np.ndarray:
    """Compute A^T A @ basis from per-task partial sums, reduced in parallel by row strip."""
    broadcast_basis = summands.sparkSession.sparkContext.broadcast(basis)
    schema = "strip long, cells binary"

    def multiply_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros_like(broadcast_basis.value)
        for batch in batches:
            for summand in batch.filter(batch["block"].is_valid()).to_pylist():
                start = summand["start"]
                stop = min(start + _ROW_BATCH_SIZE, len(total), _PAIRED_COLUMNS)
                block = np.frombuffer(summand["block"], np.float32).reshape(-1, stop)
                total[start:stop] += block @ broadcast_basis.value[:stop]
                total[:stop] += block.T @ broadcast_basis.value[start:stop]
            rows = batch.filter(batch["block"].is_null())
            for start in range(0, len(rows), _ROW_BATCH_SIZE):
                active_cols, dense = _densify(rows.slice(start, _ROW_BATCH_SIZE))
                total[active_cols] += dense.T @ (
                    dense @ broadcast_basis.value[active_cols]
                )
        cells = [strip.tobytes() for strip in np.array_split(total, _NUM_STRIPS)]
        yield pa.record_batch({"strip": range(_NUM_STRIPS), "cells": cells})

    def reduce_strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.float64(0)
        for batch in batches:
            for cells in batch["cells"]:
                total = total + np.frombuffer(cells.as_py(), np.float32)
        cells = total.astype(np.float32).tobytes()
        yield pa.record_batch({"strip": batch["strip"][:1], "cells": [cells]})

    partial_sums = summands.mapInArrow(multiply_partition, schema)
    strips = (
        partial_sums.groupBy("strip")
        .applyInArrow(reduce_strip, schema)
        .toArrow()
        .sort_by("strip")
    )
    broadcast_basis.destroy()
    cells = b"".join(strips["cells"].to_pylist()) or bytes(basis.nbytes)
    return np.frombuffer(cells, np.float32).reshape(basis.shape)


def _densify(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the column indices used by ``rows`` and a dense matrix restricted to those columns."""
    active_cols, col_indices = np.unique(
        rows["columns"].flatten().to_numpy(), return_inverse=True
    )
    row_indices = np.repeat(
        np.arange(len(rows)), rows["columns"].value_lengths().to_numpy()
    )
    dense = np.zeros((len(rows), len(active_cols)), np.float32)
    np.add.at(dense, (row_indices, col_indices), rows["values"].flatten().to_numpy())
    return active_cols, dense
