"""Load the balance feed and the reservation change log into stored tables."""

from stockwright.plans.loads.feed import (
    balance_feed_load,
    balance_net_change,
    balance_upsert,
)
from stockwright.plans.loads.history import extract_history
from stockwright.plans.loads.reservations import reservation_history, reservation_merge

__all__ = [
    "balance_feed_load",
    "balance_net_change",
    "balance_upsert",
    "extract_history",
    "reservation_history",
    "reservation_merge",
]
