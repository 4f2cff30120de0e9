"""Key columns for joins and aggregations."""

from collections.abc import Sequence

SERIES_KEY = ["location", "material"]
SERIES_DAY_KEY = [*SERIES_KEY, "balance_date"]
DEMAND_KEY = [*SERIES_KEY, "demand_type"]
CELL_KEY = [*DEMAND_KEY, "bucket"]
ITEM_KEY = ["order_id", "item_no"]
RESERVATION_KEY = ["reservation_id"]

# Demand planning requires a non-null location and a non-empty material.
IS_PLANNABLE = "location IS NOT NULL AND material <> ''"


def all_not_null(columns: Sequence[str]) -> str:
    """Build a predicate that all columns are non-null, since null join keys never match."""
    return " AND ".join(f"{column} IS NOT NULL" for column in columns)
