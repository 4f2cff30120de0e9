"""Demand reports: the order book, the planning review and sketch-based estimates."""

from stockwright.plans.demand.orders import (
    backlog_aging,
    delivery_performance,
    open_order_book,
    total_demand,
)
from stockwright.plans.demand.review import (
    demand_rollup,
    forecast_daily_spread,
    forecast_stock_cover,
    material_abc,
)
from stockwright.plans.demand.sketches import (
    approx_busy_materials,
    approx_demand_breadth,
    approx_lead_time_percentiles,
)

__all__ = [
    "approx_busy_materials",
    "approx_demand_breadth",
    "approx_lead_time_percentiles",
    "backlog_aging",
    "delivery_performance",
    "demand_rollup",
    "forecast_daily_spread",
    "forecast_stock_cover",
    "material_abc",
    "open_order_book",
    "total_demand",
]
