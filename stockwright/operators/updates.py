"""SQL-style UPDATE operations that change column values and preserve every row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stockwright.functions import alias_columns
from stockwright.functions.keys import all_not_null
from stockwright.functions.quantities import agreed, disputed
from stockwright.operators.joins import lookup_join


def update_where(df: DataFrame, condition: str, **assignments: str) -> DataFrame:
    """Update columns where ``condition`` is true; rows where it is false or null are unchanged.

    All expressions are evaluated against the pre-update row, and column types are preserved.
    """
    dtypes = dict(df.dtypes)
    return df.withColumns(
        {
            column: expr(
                f"IF({condition}, CAST({value} AS {dtypes[column]}), {column})"
            )
            for column, value in assignments.items()
        }
    )


def lookup_scalar(
    df: DataFrame,
    source: DataFrame,
    join_keys: Sequence[str],
    column: str,
    *,
    strict: bool = True,
) -> DataFrame:
    """Add the unique value of ``column`` in ``source`` for each row's join key, or null if none.

    Duplicate source values count once. If a row matches conflicting values, the job fails and
    reports the key. With ``strict=False``, the value is null instead and the row is flagged in an
    added ``conflict`` column.
    """
    lookup = (
        source.filter(all_not_null(join_keys))
        .groupBy(*join_keys)
        .agg(*alias_columns(_value=agreed(column), _disputed=disputed(column)))
    )
    key_exprs = ", ".join(f"string({name})" for name in join_keys)
    error_expr = (
        f"raise_error(concat('Conflicting values for ', concat_ws(', ', {key_exprs})))"
    )
    if strict:
        output_exprs = [f"IF(_disputed, {error_expr}, _value) AS {column}"]
    else:
        output_exprs = [f"_value AS {column}", "_disputed IS TRUE AS conflict"]
    return lookup_join(df, lookup, join_keys).selectExpr(*df.columns, *output_exprs)


def update_from_lookup(
    df: DataFrame,
    source: DataFrame,
    join_keys: Sequence[str],
    column: str,
    condition: str = "true",
    *,
    default: str = "NULL",
    strict: bool = True,
) -> DataFrame:
    """Set ``column`` to its ``lookup_scalar`` value from ``source`` where ``condition`` is true.

    Unmatched rows get ``default`` rather than keeping their existing value. With ``strict=False``,
    so do rows with conflicting source values, and ``conflict`` distinguishes the two cases.
    """
    joined = lookup_scalar(
        df,
        source.selectExpr(*join_keys, f"{column} AS _found"),
        join_keys,
        "_found",
        strict=strict,
    )
    if not strict:
        joined = joined.withColumn(
            "conflict", expr(f"conflict AND ({condition}) IS TRUE")
        )
    return update_where(
        joined, condition, **{column: f"coalesce(_found, {default})"}
    ).drop("_found")


def clamp_negative(df: DataFrame, *columns: str) -> DataFrame:
    """Replace negative values in ``columns`` with 0, preserving nulls."""
    return df.withColumns(
        {name: expr(f"IF({name} < 0, 0, {name})") for name in columns}
    )
