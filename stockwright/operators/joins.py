"""Join helpers that handle skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import NumericType


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``df``, which may have skewed keys, to ``lookup_df``, which has few rows per key.

    ``how`` is left, inner, semi or anti. Adaptive query execution splits a skewed key across
    tasks only if both sides come directly from a shuffle and nothing downstream relies on the
    join's partitioning. A ``lookup_df`` that was just aggregated by the join key does not qualify,
    so a single task processes the whole key. Also joining on the key's hash forces a dedicated
    shuffle, so the skew optimization applies. Spark still broadcasts a side it measures as small.

    Equal numbers of different types hash differently, so numeric keys are widened to a common
    type first. Any other key type mismatch raises a ``TypeError``.
    """
    prefix = "_their_"
    while any(column.lower().startswith(prefix) for column in df.columns):
        prefix += "_"
    # Hash the join type too, so a filtering join and a lookup on the same key shuffle separately.
    key_hash = (
        f"hash({', '.join(_cast_join_key(df, lookup_df, key) for key in on)}, '{how}')"
    )
    key_aliases = {key: prefix + key for key in on}
    value_columns = [
        column for column in lookup_df.columns if column not in key_aliases
    ]
    renamed = lookup_df.selectExpr(
        f"{key_hash} AS {prefix}",
        *(f"{key} AS {alias}" for key, alias in key_aliases.items()),
        *value_columns,
    )
    equality_op = "<=>" if nulls_match else "="
    conditions = [f"{key} {equality_op} {alias}" for key, alias in key_aliases.items()]
    joined = df.join(
        renamed, expr(" AND ".join([f"{key_hash} = {prefix}", *conditions])), how
    )
    return (
        joined
        if how in ("semi", "anti")
        else joined.drop(prefix, *key_aliases.values())
    )


def _cast_join_key(left: DataFrame, right: DataFrame, key: str) -> str:
    """Return a join key expression that has the same type on both sides."""
    left_type, right_type = (
        next(field.dataType for field in df.schema if field.name.lower() == key.lower())
        for df in (left, right)
    )
    if left_type.simpleString() == right_type.simpleString():
        return key
    if not (isinstance(left_type, NumericType) and isinstance(right_type, NumericType)):
        raise TypeError(
            f"Cannot join {key}: {left_type.simpleString()} and {right_type.simpleString()}"
        )
    [(_, common_type)] = left.select(key).union(right.select(key)).dtypes
    return f"CAST({key} AS {common_type})"


def semi_join(df: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return rows whose key exists in ``other``. Either side may have any number of duplicates."""
    return lookup_join(df, other.selectExpr(*on).distinct(), on, "semi")


def anti_join(df: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return rows whose key is absent from ``other`` or contains a null."""
    return lookup_join(df, other.selectExpr(*on).distinct(), on, "anti")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    A union followed by one aggregation replaces a chain of outer joins with a single shuffle,
    and skewed keys are partially aggregated before it.
    """
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def filter_by_key_range(table: DataFrame, batch: DataFrame, column: str) -> DataFrame:
    """Filter ``table`` to the min/max range of a key column in ``batch``.

    The filter is pushed down to the scan. Ids increase over time and batches reference recent
    ones, so most files of a large table are skipped before it is joined to a small batch.
    """
    min_key, max_key = batch.selectExpr(f"min({column})", f"max({column})").first()
    return table.filter(col(column).between(lit(min_key), lit(max_key)))
