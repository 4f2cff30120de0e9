"""Demand forecast jobs: publishing, incremental updates and intermediate steps."""

from stockwright.plans.forecast.accuracy import forecast_accuracy
from stockwright.plans.forecast.backfill import forecast_backfill
from stockwright.plans.forecast.drift import forecast_drift
from stockwright.plans.forecast.export import forecast_export
from stockwright.plans.forecast.incremental import demand_forecast_incremental
from stockwright.plans.forecast.publish import demand_forecast, production_forecast
from stockwright.plans.forecast.steps import (
    delivered_quantity,
    demand_keys,
    open_reservations,
    open_schedule_lines,
    overlay_demand,
    production_demand,
    sales_demand,
)

__all__ = [
    "delivered_quantity",
    "demand_forecast",
    "demand_forecast_incremental",
    "demand_keys",
    "forecast_accuracy",
    "forecast_backfill",
    "forecast_drift",
    "forecast_export",
    "open_reservations",
    "open_schedule_lines",
    "overlay_demand",
    "production_demand",
    "production_forecast",
    "sales_demand",
]
