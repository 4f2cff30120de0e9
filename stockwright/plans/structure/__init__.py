"""Jobs that traverse the bill of materials (BOM) or successor chains to any depth."""

from stockwright.plans.structure.explosion import (
    bom_demand_explosion,
    shortage_where_used,
)
from stockwright.plans.structure.lead_times import cumulative_lead_time
from stockwright.plans.structure.shape import bom_cycles, bom_levels
from stockwright.plans.structure.stored import publish_structure
from stockwright.plans.structure.successors import successor_demand

__all__ = [
    "bom_cycles",
    "bom_demand_explosion",
    "bom_levels",
    "cumulative_lead_time",
    "publish_structure",
    "shortage_where_used",
    "successor_demand",
]
