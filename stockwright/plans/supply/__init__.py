"""Jobs that match supply to demand and plan orders to cover shortfalls."""

from stockwright.plans.supply.pegging import (
    order_readiness,
    reservation_pegging,
    sales_order_promises,
)
from stockwright.plans.supply.policy_replay import stock_policy_replay
from stockwright.plans.supply.replenishment import (
    receipt_reschedules,
    replenishment_plan,
)
from stockwright.plans.supply.requirements import (
    multilevel_netting,
    time_phased_material_plan,
)

__all__ = [
    "multilevel_netting",
    "order_readiness",
    "receipt_reschedules",
    "replenishment_plan",
    "reservation_pegging",
    "sales_order_promises",
    "stock_policy_replay",
    "time_phased_material_plan",
]
