"""Open demand rules. Codes are matched exactly, and nulls never satisfy a comparison."""

from datetime import date

from stockwright.functions.horizon import in_key_window
from stockwright.functions.quantities import qty

# Planning system codes: storage locations starting with 'Q' are excluded from planning, 'X' means
# a flag is set, and item statuses 'A' and 'B' mean undelivered and partially delivered.
IN_PLANNED_STORAGE = "NOT startswith(storage_location, 'Q')"
NOT_DELETED = "deleted_flag <> 'X'"
NOT_FINALLY_ISSUED = "final_issue_flag <> 'X'"
IS_UNFINISHED = "status IN ('A', 'B')"

HAS_MATERIAL = "material <> ''"
HAS_OPEN_QTY = "required_qty <> withdrawn_qty"
HAS_REQUIREMENT = "required_qty <> 0"
HAS_ORDER = "(production_order <> '' OR planned_order <> '')"

IS_OPEN = " AND ".join(
    [HAS_OPEN_QTY, IN_PLANNED_STORAGE, HAS_ORDER, NOT_DELETED, NOT_FINALLY_ISSUED]
)

OPEN_QTY = qty("required_qty - withdrawn_qty")

# The production order takes precedence when a reservation references both order types.
ORDER_KIND = "IF(production_order <> '', 'production', 'planned')"
ORDER_NO = "IF(production_order <> '', production_order, planned_order)"


def makes_key(as_of: date) -> str:
    """Build a predicate for open reservations whose demand key is included in the forecast."""
    return f"{HAS_MATERIAL} AND {HAS_REQUIREMENT} AND {in_key_window('required_date', as_of)}"
