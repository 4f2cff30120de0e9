"""Planning rules as Spark SQL expressions.

Each rule is a SQL string, so the same definition works in ``where``, ``selectExpr``, ``expr``
and ``spark.sql``, and can be optimized by Catalyst.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def alias_columns(**expressions: str) -> list[Column]:
    """Build columns for ``agg`` or ``select``, aliasing each expression to its keyword."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def grouping_level_name(*names: str) -> str:
    """Build an aggregate expression mapping ``grouping_id()`` to the level name at that index."""
    cases = " ".join(
        f"WHEN {grouping_id} THEN '{name}'" for grouping_id, name in enumerate(names)
    )
    return f"CASE grouping_id() {cases} END"
