"""Statistical and machine learning models of consumption, delivery delays and shortage risk."""

from stockwright.plans.models.lateness import late_delivery_risk
from stockwright.plans.models.regression import consumption_model
from stockwright.plans.models.segments import consumption_segments
from stockwright.plans.models.shortage_risk import shortage_probability
from stockwright.plans.models.smoothing import (
    consumption_smoothing,
    consumption_variability,
    intermittent_consumption,
)

__all__ = [
    "consumption_model",
    "consumption_segments",
    "consumption_smoothing",
    "consumption_variability",
    "intermittent_consumption",
    "late_delivery_risk",
    "shortage_probability",
]
