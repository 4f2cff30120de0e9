"""Cluster Parquet files by key so that selective lookups avoid a full scan.

Rows are sorted by a hash of their key, the *slot*, and written in small pages. Parquet stores
min/max statistics per page, so a filter on slots skips the pages that cannot match.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

SLOT_COLUMN = "_slot"
WRITE_OPTIONS = {"parquet.page.row.count.limit": "2000"}
# Above this many keys the predicate is too large, so lookups fall back to a full scan.
MAX_PUSHDOWN_KEYS = 500


def _slot(key_columns: Sequence[str]) -> str:
    # Cast to string so that equal numbers of different types hash to the same slot.
    return f"hash({', '.join(f'string({column})' for column in key_columns)}) AS {SLOT_COLUMN}"


def cluster_by_key(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Add the slot column, then range-partition and sort by it."""
    return (
        df.selectExpr("*", _slot(key_columns))
        .repartitionByRange(SLOT_COLUMN)
        .sortWithinPartitions(SLOT_COLUMN)
    )


def build_slot_predicate(keys: DataFrame, key_columns: Sequence[str]) -> str:
    """Build a pushdown predicate covering ``keys`` in a table clustered by ``key_columns``."""
    slots = keys.selectExpr(_slot(key_columns)).distinct().take(MAX_PUSHDOWN_KEYS + 1)
    if len(slots) > MAX_PUSHDOWN_KEYS:
        return "true"
    return _build_or_tree([f"{SLOT_COLUMN} = {slot}" for (slot,) in slots] or ["false"])


def _build_or_tree(predicates: list[str]) -> str:
    """Build a balanced OR tree, since a long IN list is pushed down only as a min/max range."""
    mid = len(predicates) // 2
    return (
        f"({_build_or_tree(predicates[:mid])} OR {_build_or_tree(predicates[mid:])})"
        if mid
        else predicates[0]
    )
