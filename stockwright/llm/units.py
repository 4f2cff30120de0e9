"""Count the units of a corpus, such as words or byte sequences, and sum their values.

The unit table grows with the corpus and cannot be broadcast, but joining every occurrence to it
would shuffle many times the input size and cause skew on frequent units. Instead, a bounded
number of the most frequent units is broadcast, and only the remaining occurrences are joined.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    log2,
    monotonically_increasing_id,
    octet_length,
)

from stockwright.llm.batches import slice_batches, with_text_columns
from stockwright.llm.unit_index import MISSING, UnitIndex
from stockwright.operators.joins import lookup_join, union_by_name
from stockwright.sources.workspace import stage

# Splits each text into a list of units. Every list must be non-empty.
Splitter = Callable[[pa.Array], pa.ListArray]

MAX_PENDING_COUNTS = 600_000
MAX_BROADCAST_UNIT_BYTES = 64
# Unit lookups allocate about 30 bytes of temporary arrays per byte of text.
LOOKUP_SLICE_BYTES = 512 << 10


class UnitModel(NamedTuple):
    """A text splitter and a materialized table of ``unit``, ``occurrences`` and numeric values."""

    split: Splitter
    table: DataFrame

    @property
    def values(self) -> list[str]:
        return [
            name for name in self.table.columns if name not in ("unit", "occurrences")
        ]


class UnitLookup:
    """Executor-side lookup over a subset of a model's table, ordered by descending frequency."""

    def __init__(self, table: pa.Table):
        units, *values = (column.combine_chunks() for column in table.columns)
        self._index = UnitIndex(units)
        # MISSING (-1) indexes the appended zero, so unknown units add nothing to the sums.
        self._values = [np.append(value.to_numpy(), 0.0) for value in values]

    def sum_over(self, units: pa.ListArray) -> list:
        """Return per-list sums of each value over matched units, then the unmatched units."""
        offsets = units.offsets.to_numpy()
        flat_units = units.flatten()
        indices = self._index.find(flat_units)
        sums = [
            np.add.reduceat(value.take(indices), offsets[:-1]) for value in self._values
        ]
        misses = np.flatnonzero(indices == MISSING)
        return [
            *sums,
            pa.ListArray.from_arrays(
                np.searchsorted(misses, offsets), flat_units.take(misses)
            ),
        ]


def count_units(docs: DataFrame, split: Splitter, unit_type: str) -> DataFrame:
    """Count each ``unit`` in all texts (``occurrences``) and in ``learn`` texts (``learned``)."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[pa.Table] = []
        for batch in slice_batches(batches):
            for is_training in (True, False):
                if len(
                    texts := batch["text"].filter(pc.equal(batch["learn"], is_training))
                ):
                    pending.append(
                        _count_batch_units(split(texts).flatten(), is_training)
                    )
            if sum(map(len, pending)) > MAX_PENDING_COUNTS:
                pending = [_merge_counts(pending)]
                # Arrow would otherwise retain the freed hash table for the worker's lifetime.
                pa.default_memory_pool().release_unused()
                if len(pending[0]) > MAX_PENDING_COUNTS * 2 // 3:
                    yield from pending.pop().to_batches()
        if pending:
            yield from _merge_counts(pending).to_batches()

    return (
        docs.select("text", "learn")
        .mapInArrow(
            count_partition, f"unit {unit_type}, occurrences long, learned long"
        )
        .groupBy("unit")
        .agg(
            F.sum("occurrences").alias("occurrences"), F.sum("learned").alias("learned")
        )
    )


def _count_batch_units(units: pa.Array, is_training: bool) -> pa.Table:
    if pa.types.is_integer(units.type):
        # For integers, sorting is twice as fast as hashing.
        distinct, counts = np.unique(units.to_numpy(), return_counts=True)
    else:
        distinct, counts = units.value_counts().flatten()
    return pa.table(
        {
            "unit": distinct,
            "occurrences": counts,
            "learned": np.array(counts) * is_training,
        }
    )


def _merge_counts(partial_counts: list[pa.Table]) -> pa.Table:
    groups = pa.concat_tables(partial_counts).group_by("unit", use_threads=False)
    sums = groups.aggregate([("occurrences", "sum"), ("learned", "sum")])
    return sums.select(["unit", "occurrences_sum", "learned_sum"]).rename_columns(
        partial_counts[0].column_names
    )


def sum_unit_values(
    docs: DataFrame, models: list[UnitModel], broadcast_units: int
) -> DataFrame:
    """Return each row's ``doc_id`` and every model value summed over the units of its text.

    The model tables must contain every unit in ``docs``. At most ``broadcast_units`` rows of
    each are broadcast; this limit affects performance but not the result.
    """
    sc = docs.sparkSession.sparkContext
    lookups = [
        (model.split, sc.broadcast(_build_frequent_unit_lookup(model, broadcast_units)))
        for model in models
    ]
    schema_fields = []
    for i, model in enumerate(models):
        schema_fields += [f"{column} double" for column in model.values]
        schema_fields.append(f"rare_{i} array<{dict(model.table.dtypes)['unit']}>")

    def sum_frequent_units(texts: pa.Array) -> list:
        return [
            column
            for split, lookup in lookups
            for column in lookup.value.sum_over(split(texts))
        ]

    partial_sums = with_text_columns(
        docs,
        ["doc_id"],
        ", ".join(schema_fields),
        sum_frequent_units,
        LOOKUP_SLICE_BYTES,
    )
    partial_sums = stage(partial_sums.withColumn("row", monotonically_increasing_id()))
    value_columns = [column for model in models for column in model.values]
    parts = [partial_sums.select("row", "doc_id", *value_columns)]
    for i, model in enumerate(models):
        rare_units = partial_sums.select("row", explode(f"rare_{i}").alias("unit"))
        parts.append(
            lookup_join(rare_units, model.table, ["unit"], "inner").select(
                "row", *model.values
            )
        )
    sums = (F.sum(column).alias(column) for column in value_columns)
    return (
        union_by_name(parts)
        .groupBy("row")
        .agg(F.max("doc_id").alias("doc_id"), *sums)
        .drop("row")
    )


def _build_frequent_unit_lookup(model: UnitModel, max_rows: int) -> UnitLookup:
    """Index the most frequent short units, taking whole frequency buckets up to ``max_rows``."""
    short_units = model.table.filter(
        octet_length(col("unit").cast("string")) <= MAX_BROADCAST_UNIT_BYTES
    )
    bucket = floor(4 * log2("occurrences"))
    bucket_counts = sorted(short_units.groupBy(bucket).count().collect(), reverse=True)
    running_totals = accumulate(size for _, size in bucket_counts)
    top_buckets = [
        bucket_id
        for (bucket_id, _), total in zip(bucket_counts, running_totals)
        if total <= max_rows
    ]
    frequent_units = (
        short_units.filter(bucket.isin(top_buckets))
        .toArrow()
        .sort_by([("occurrences", "descending")])
    )
    return UnitLookup(frequent_units.select(["unit", *model.values]))
