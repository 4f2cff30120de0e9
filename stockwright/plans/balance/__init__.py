"""The line of balance and its variants."""

from stockwright.plans.balance.publish import line_of_balance
from stockwright.plans.balance.steps import (
    future_dates,
    opening_balance,
    running_balance,
)
from stockwright.plans.balance.variants import (
    balance_from_orders,
    line_of_balance_filled,
    lost_demand_balance,
)

__all__ = [
    "balance_from_orders",
    "future_dates",
    "line_of_balance",
    "line_of_balance_filled",
    "lost_demand_balance",
    "opening_balance",
    "running_balance",
]
