"""Vectorized lookup of integers or strings in a fixed array, using a prebuilt hash table."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stockwright.llm.batches import read_uint64_at_offsets, utf8_bytes

MISSING = -1
# 2 ** 64 divided by the golden ratio, the standard constant for multiplicative hashing.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class UnitIndex:
    """Hash index that maps distinct 64-bit integers or strings to their array positions.

    Each slot holds the first unit that hashes to it. Collisions overflow into a smaller table
    with a different hash. With frequent units listed first, nearly every lookup takes one probe.
    """

    def __init__(self, units: pa.Array):
        self._units = units
        self._keys = _keys(units)
        self._tables: list[np.ndarray] = []
        # Strings with the same length, prefix and suffix share a key and need a fallback search.
        pending = np.sort(np.unique(self._keys, return_index=True)[1])
        self._lookalikes = np.setdiff1d(
            np.arange(len(units)), pending, assume_unique=True
        )
        while len(pending):
            table = np.full(4 << len(pending).bit_length(), pending[0], np.int32)
            slots = _hash_to_slots(self._keys[pending], len(table), len(self._tables))
            occupied_slots, first_indices = np.unique(slots, return_index=True)
            table[occupied_slots] = pending[first_indices]
            self._tables.append(table)
            pending = np.delete(pending, first_indices)

    def find(self, units: pa.Array) -> np.ndarray:
        """Return each unit's position in the indexed array, or ``MISSING`` if it is absent."""
        indices = self._probe(_keys(units), 0)
        if pa.types.is_integer(units.type):
            return indices
        indexed_units = self._units.cast(units.type)
        is_mismatch = pc.not_equal(
            indexed_units.take(pa.array(indices, mask=indices == MISSING)), units
        )
        if len(collisions := pc.indices_nonzero(is_mismatch).to_numpy()):
            matches = pc.index_in(
                units.take(collisions), indexed_units.take(self._lookalikes)
            )
            indices[collisions] = np.append(self._lookalikes, MISSING)[
                matches.fill_null(MISSING)
            ]
        return indices

    def _probe(self, keys: np.ndarray, level: int) -> np.ndarray:
        if level == len(self._tables):
            return np.full(len(keys), MISSING, np.intp)
        table = self._tables[level]
        indices = table.take(_hash_to_slots(keys, len(table), level)).astype(np.intp)
        misses = np.flatnonzero(self._keys.take(indices) != keys)
        indices[misses] = self._probe(keys[misses], level + 1)
        return indices


def _hash_to_slots(keys: np.ndarray, table_size: int, level: int) -> np.ndarray:
    slots = keys * np.uint64(pow(_HASH_MULTIPLIER, level + 1, 1 << 64))
    slots >>= np.uint64(65 - table_size.bit_length())
    return slots.view(np.int64)


def _keys(units: pa.Array) -> np.ndarray:
    """Return 64-bit keys: integers as is, strings hashed by length and first and last 8 bytes."""
    if pa.types.is_integer(units.type):
        return units.to_numpy().view(np.uint64)
    data, offsets = utf8_bytes(units)
    lengths = np.diff(offsets)
    uint64_values = read_uint64_at_offsets(data.tobytes() + b"\0")
    byte_masks = np.array([256**length - 1 for length in range(9)], np.uint64)[
        np.minimum(lengths, 8)
    ]
    prefix = uint64_values[offsets[:-1]] & byte_masks
    suffix = uint64_values[np.maximum(offsets[1:] - 8, offsets[:-1])] & byte_masks
    return (prefix * np.uint64(_HASH_MULTIPLIER) ^ suffix) + lengths.view(np.uint64)
