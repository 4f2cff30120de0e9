"""Exact quantity arithmetic. Decimal sums do not depend on row order, so they are deterministic."""

QTY = "DECIMAL(18,3)"
# Quantities multiplied through a bill of materials can overflow the storage type.
WIDE_QTY = "DECIMAL(38,3)"
MONEY = "DECIMAL(38,5)"


def qty(expression: str) -> str:
    """Cast an expression to the quantity storage type."""
    return f"CAST({expression} AS {QTY})"


def wide_qty(expression: str) -> str:
    """Cast an expression to the higher-precision quantity type to avoid overflow."""
    return f"CAST({expression} AS {WIDE_QTY})"


def money(expression: str) -> str:
    """Cast an expression to the money type, which holds quantity times unit cost unrounded."""
    return f"CAST({expression} AS {MONEY})"


def total(expression: str) -> str:
    """Sum a quantity, ignoring nulls and defaulting to 0 when there are no values."""
    return qty(f"coalesce(sum({expression}), 0)")


def clamp_to_zero(expression: str) -> str:
    """Replace negative and null values with 0."""
    return f"greatest({expression}, 0)"


def agreed(column: str) -> str:
    """Build an aggregate that returns the value shared by all rows in a group, otherwise null."""
    return f"IF(count({column}) = count(*) AND min({column}) = max({column}), min({column}), NULL)"


def disputed(column: str) -> str:
    """Build an aggregate that flags conflicting values in a group, including null vs. non-null."""
    return f"(count({column}) > 0 AND {agreed(column)} IS NULL)"
