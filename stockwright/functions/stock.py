"""Daily stock expressions and per-series window specifications ordered by date.

Most windows expect one row per series and day, so partition size is bounded by the number of
days regardless of how many raw rows the series has.
"""

from datetime import date

from stockwright.functions.horizon import day
from stockwright.functions.quantities import qty

FLOW_COLUMNS = ["in_transit", "forecasted", "requirement_a", "requirement_b"]
QUANTITY_COLUMNS = ["opening_actual", *FLOW_COLUMNS]

SUPPLY = qty("in_transit + forecasted")
REQUIREMENT = qty("requirement_a + requirement_b")
NET_FLOW = qty("in_transit + forecasted - requirement_a - requirement_b")

_SERIES_WINDOW_SPEC = "PARTITION BY location, material ORDER BY balance_date"
DATE_WINDOW = f"OVER ({_SERIES_WINDOW_SPEC})"
CUMULATIVE_WINDOW = f"OVER ({_SERIES_WINDOW_SPEC} ROWS UNBOUNDED PRECEDING)"
PRECEDING_ROWS_WINDOW = (
    f"OVER ({_SERIES_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
)
FULL_SERIES_WINDOW = f"OVER ({_SERIES_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
# Sort descending because Spark evaluates a shrinking window frame in quadratic time.
DATE_DESC_WINDOW = f"OVER ({_SERIES_WINDOW_SPEC} DESC)"
REVERSE_CUMULATIVE_WINDOW = (
    f"OVER ({_SERIES_WINDOW_SPEC} DESC ROWS UNBOUNDED PRECEDING)"
)
# These two RANGE windows support multiple rows per date.
SAME_DATE_WINDOW = (
    f"OVER ({_SERIES_WINDOW_SPEC} RANGE BETWEEN CURRENT ROW AND CURRENT ROW)"
)
PRECEDING_DATES_WINDOW = (
    f"OVER ({_SERIES_WINDOW_SPEC} RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
)


def step(as_of: date) -> str:
    """Build an expression for a row's balance change: net flow, plus opening stock on ``as_of``."""
    return qty(f"{NET_FLOW} + IF(balance_date = {day(as_of)}, opening_actual, 0)")


def days_since(as_of: date) -> str:
    """Build an expression for a row's day offset from the planning date (day 0)."""
    return f"datediff(balance_date, {day(as_of)})"
