"""Historical consumption per location, material and month."""

from datetime import date

from pyspark.sql import DataFrame

from stockwright.functions import alias_columns
from stockwright.functions.horizon import bucket_start, months_after
from stockwright.functions.keys import IS_PLANNABLE, SERIES_KEY
from stockwright.functions.quantities import total

HISTORY_MONTHS = 36
# A series with at least this many positive months is regular; the others are intermittent.
REGULAR_MONTHS = 12


def monthly_consumption(reservations: DataFrame, as_of: date) -> DataFrame:
    """Sum positive withdrawals per series and ``month`` (0..35) over the last 36 full months.

    Withdrawals are bucketed by required date. Months without withdrawals have no row.
    """
    start_date = bucket_start(-HISTORY_MONTHS, as_of)
    end_date = bucket_start(0, as_of)
    month_index = f"{months_after('required_date', as_of)} + {HISTORY_MONTHS}"
    return (
        reservations.filter(f"{IS_PLANNABLE} AND withdrawn_qty > 0")
        .filter(f"required_date >= {start_date} AND required_date < {end_date}")
        .groupBy(*SERIES_KEY, *alias_columns(month=month_index))
        .agg(*alias_columns(qty=total("withdrawn_qty")))
    )


def consumption_histories(reservations: DataFrame, as_of: date) -> DataFrame:
    """Return one row of monthly history for each series with any consumption.

    ``consumed`` maps its positive months, in order, to exact quantities, and ``active_months``
    counts them. ``months`` is a dense array of all 36 values as doubles, with 0 for empty months.
    """
    dense_months = f"transform(sequence(0, {HISTORY_MONTHS - 1}), m -> nvl(double(consumed[m]), 0D))"
    return (
        monthly_consumption(reservations, as_of)
        .groupBy(SERIES_KEY)
        .agg(
            *alias_columns(
                active_months="int(count(*))",
                consumed="map_from_entries(sort_array(collect_list(struct(month, qty))))",
            )
        )
        .selectExpr("*", f"{dense_months} AS months")
    )


def variability(reservations: DataFrame, as_of: date) -> DataFrame:
    """Compute each series' 36-month mean, population stddev and coefficient of variation."""
    # Total variance is the variance within active months plus that between active and empty
    # months. Unlike E[x^2] - E[x]^2, this is numerically stable when consumption is steady.
    active_ratio = f"(count(*) / {HISTORY_MONTHS})"
    variance = f"{active_ratio} * (var_pop(qty) + (1 - {active_ratio}) * pow(avg(double(qty)), 2))"
    return (
        monthly_consumption(reservations, as_of)
        .groupBy(SERIES_KEY)
        .agg(
            *alias_columns(
                active_months="int(count(*))",
                mean_qty=f"double(sum(qty)) / {HISTORY_MONTHS}",
                sd_qty=f"sqrt({variance})",
            )
        )
        .selectExpr("*", "sd_qty / mean_qty AS variation")
    )
