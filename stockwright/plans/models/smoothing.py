"""Classical time series statistics, computed as array aggregates over one 36-month row per series."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockwright.clock import DEFAULT_AS_OF
from stockwright.functions.keys import SERIES_KEY
from stockwright.operators.consumption import (
    HISTORY_MONTHS,
    REGULAR_MONTHS,
    consumption_histories,
    variability,
)
from stockwright.sources.extract import read_extract, read_table

# Standard normal quantile (z-score) for a 95% service level.
SERVICE_FACTOR = 1.645
# Alphas whose sum of squared errors is within this relative tolerance of the minimum are tied.
TIE_TOLERANCE = 1e-9
CROSTON_ALPHA = 0.1


def with_safety_stock(series: DataFrame, material_sites: DataFrame) -> DataFrame:
    """Add the suggested and currently configured safety stock to the output of ``variability``.

    The suggested value covers demand variability over the lead time.
    """
    lead_time_months = "IF(lead_time_days >= 0, lead_time_days / 30, NULL)"
    return series.join(material_sites, SERIES_KEY, "left").selectExpr(
        *series.columns,
        f"{SERVICE_FACTOR} * sd_qty * sqrt({lead_time_months}) AS suggested_safety_stock",
        "safety_stock",
    )


def fit_exponential_smoothing(series: DataFrame) -> DataFrame:
    """Fit simple exponential smoothing, choosing the alpha in 0.1..0.9 that minimizes squared error.

    The level is initialized to the first month's value. Ties go to the smallest alpha.
    """
    candidate_fits = f"""transform(sequence(1, 9), tenths -> aggregate(
        later,
        struct(tenths / 10 AS alpha, months[0] AS level, 0D AS squares),
        (fit, value) -> struct(
            fit.alpha AS alpha,
            fit.level + fit.alpha * (value - fit.level) AS level,
            fit.squares + (value - fit.level) * (value - fit.level) AS squares
        )
    ))"""
    best_fit = f"filter(fits, fit -> fit.squares <= array_min(fits.squares) * (1 + {TIE_TOLERANCE}))[0]"
    return (
        series.selectExpr(
            *SERIES_KEY, "months", f"slice(months, 2, {HISTORY_MONTHS}) AS later"
        )
        .selectExpr(*SERIES_KEY, f"{candidate_fits} AS fits")
        .selectExpr(*SERIES_KEY, f"{best_fit} AS best")
        .selectExpr(
            *SERIES_KEY,
            "best.alpha",
            "best.level AS forecast_qty",
            f"sqrt(best.squares / {HISTORY_MONTHS - 1}) AS rmse",
        )
    )


def fit_croston(series: DataFrame) -> DataFrame:
    """Fit Croston's method by smoothing positive demand sizes and the intervals between them."""

    def smoothing_expr(array_column: str) -> str:
        update_fn = (
            f"(estimate, value) -> estimate + {CROSTON_ALPHA}D * (value - estimate)"
        )
        return f"aggregate({array_column}, double({array_column}[0]), {update_fn})"

    return (
        series.selectExpr(
            *SERIES_KEY,
            "active_months",
            "map_values(consumed) AS sizes",
            "map_keys(consumed) AS used",
        )
        .selectExpr(
            "*",
            "transform(used, (month, at) -> month - nvl(get(used, at - 1), -1)) gaps",
        )
        .selectExpr(
            *SERIES_KEY,
            "active_months",
            f"{smoothing_expr('sizes')} AS size_qty",
            f"{smoothing_expr('gaps')} AS interval_months",
            "size_qty / interval_months AS monthly_rate",
        )
    )


def consumption_variability(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute three-year consumption variability and the safety stock for a 95% service level."""
    extract = read_extract(spark, data_dir, "reservations", "material_sites")
    return with_safety_stock(
        variability(extract.reservations, as_of), extract.material_sites
    )


def consumption_smoothing(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Forecast this month's consumption for each regular series using its best smoothing alpha."""
    series = consumption_histories(read_table(spark, data_dir, "reservations"), as_of)
    return fit_exponential_smoothing(
        series.filter(f"active_months >= {REGULAR_MONTHS}")
    )


def intermittent_consumption(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate the monthly consumption rate of intermittent series using Croston's method."""
    series = consumption_histories(read_table(spark, data_dir, "reservations"), as_of)
    return fit_croston(series.filter(f"active_months < {REGULAR_MONTHS}"))
