"""Structured Streaming jobs that incrementally update stored tables.

None of them sets a watermark, because planning results must account for arbitrarily late data.
Results are independent of micro-batch size, arrival order and restarts.
"""

from stockwright.streaming.activity import stream_change_activity
from stockwright.streaming.balance import stream_line_of_balance
from stockwright.streaming.deliveries import stream_unmatched_deliveries
from stockwright.streaming.forecast import stream_demand_forecast
from stockwright.streaming.production import stream_production_demand
from stockwright.streaming.reschedules import stream_reschedule_alerts

__all__ = [
    "stream_change_activity",
    "stream_demand_forecast",
    "stream_line_of_balance",
    "stream_production_demand",
    "stream_reschedule_alerts",
    "stream_unmatched_deliveries",
]
