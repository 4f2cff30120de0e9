"""Column expression helpers for DataFrames with arbitrary schemas."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, transform

WHITESPACE = " \t\n\x0b\x0c\r"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit("")).alias("text")


def bind(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Return ``fn(value)``, evaluating ``value`` once no matter how often ``fn`` references it.

    Spark does not eliminate common subexpressions inside lambdas, so an array indexed in a lambda
    would otherwise be recomputed for every element.
    """
    return transform(array(value), lambda x: fn(x))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def exactly(name: str) -> Column:
    """Reference a column by its literal name, quoting it to allow dots and backticks."""
    return col("`{}`".format(name.replace("`", "``")))
