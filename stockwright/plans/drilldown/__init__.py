"""Drill-down queries that each isolate one business rule of the forecast or balance job.

They reuse the jobs' expressions to help trace how an output value was derived.
"""

from stockwright.plans.drilldown.balance import (
    carry_forward,
    closed_planning_day,
    daily_net_flows,
    ending_balance,
    prior_day_balance,
    restarted_days,
    zero_filled_flows,
)
from stockwright.plans.drilldown.dates import (
    days_until_required,
    key_entry_dates,
    key_expiry_dates,
    month_end_schedule,
    order_by_dates,
    reservation_buckets,
    schedule_calendar,
)
from stockwright.plans.drilldown.forecast import (
    blank_forecast,
    floored_demand,
    labelled_production_demand,
    production_demand_current,
    production_demand_future,
    publish_demand_keys,
    sales_demand_current,
    sales_demand_future,
    stamped_demand_keys,
    unfloored_forecast,
)
from stockwright.plans.drilldown.reservations import (
    checked_reservations,
    key_window_reservations,
    live_order_reservations,
    overdue_reservations,
    requirement_lines,
    reservation_costs,
    reservations_of_month,
    reserved_keys,
    reserved_remainders,
    storage_classes,
    unflagged_reservations,
    unsettled_reservations,
)
from stockwright.plans.drilldown.sales import (
    collapsed_quantities,
    counted_deliveries,
    delivery_totals,
    item_deliveries,
    key_sales_totals,
    keyed_schedule,
    netting_groups,
    unfinished_statuses,
)

__all__ = [
    "blank_forecast",
    "carry_forward",
    "checked_reservations",
    "closed_planning_day",
    "collapsed_quantities",
    "counted_deliveries",
    "daily_net_flows",
    "days_until_required",
    "delivery_totals",
    "ending_balance",
    "floored_demand",
    "item_deliveries",
    "key_entry_dates",
    "key_expiry_dates",
    "key_sales_totals",
    "key_window_reservations",
    "keyed_schedule",
    "labelled_production_demand",
    "live_order_reservations",
    "month_end_schedule",
    "netting_groups",
    "order_by_dates",
    "overdue_reservations",
    "prior_day_balance",
    "production_demand_current",
    "production_demand_future",
    "publish_demand_keys",
    "requirement_lines",
    "reservation_buckets",
    "reservation_costs",
    "reservations_of_month",
    "reserved_keys",
    "reserved_remainders",
    "restarted_days",
    "sales_demand_current",
    "sales_demand_future",
    "schedule_calendar",
    "stamped_demand_keys",
    "storage_classes",
    "unfinished_statuses",
    "unflagged_reservations",
    "unfloored_forecast",
    "unsettled_reservations",
    "zero_filled_flows",
]
