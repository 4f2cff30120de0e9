"""Data quality audits that explain dropped rows, duplicates and nulls in the two main jobs."""

from stockwright.plans.audits.balance import (
    balance_chain_breaks,
    stock_count_variance,
    stored_balance_audit,
)
from stockwright.plans.audits.forecast import (
    forecast_netting_bridge,
    unplanned_sales_demand,
)
from stockwright.plans.audits.reservations import (
    duplicate_reservations,
    reservation_exclusions,
    reservation_outliers,
)
from stockwright.plans.audits.sales import item_status_mismatch, sales_link_audit
from stockwright.plans.audits.settings import planning_settings_gaps

__all__ = [
    "balance_chain_breaks",
    "duplicate_reservations",
    "forecast_netting_bridge",
    "item_status_mismatch",
    "planning_settings_gaps",
    "reservation_exclusions",
    "reservation_outliers",
    "sales_link_audit",
    "stock_count_variance",
    "stored_balance_audit",
    "unplanned_sales_demand",
]
