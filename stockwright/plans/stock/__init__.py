"""Reports on projected stock: shortages, stock coverage and balances across locations."""

from stockwright.plans.stock.cover import (
    available_to_promise,
    days_of_supply,
    excess_stock,
    slow_moving_stock,
)
from stockwright.plans.stock.network import stock_transfers, weekly_network_balance
from stockwright.plans.stock.shortages import (
    expedite_list,
    late_supply_impact,
    shortage_episodes,
    shortage_history,
)

__all__ = [
    "available_to_promise",
    "days_of_supply",
    "excess_stock",
    "expedite_list",
    "late_supply_impact",
    "shortage_episodes",
    "shortage_history",
    "slow_moving_stock",
    "stock_transfers",
    "weekly_network_balance",
]
