"""Drill-down queries for the planning calendar rules on reservation and schedule line dates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockwright.clock import DEFAULT_AS_OF, today
from stockwright.functions import alias_columns
from stockwright.functions.demand import HAS_MATERIAL, HAS_REQUIREMENT, IS_OPEN
from stockwright.functions.horizon import (
    KEY_MONTHS_BACK,
    MONTHS_AHEAD,
    day,
    month_bucket,
)
from stockwright.functions.keys import DEMAND_KEY, SERIES_KEY
from stockwright.functions.quantities import clamp_to_zero, total
from stockwright.operators.joins import lookup_join
from stockwright.operators.production import outstanding_lines
from stockwright.sources.extract import read_extract, read_table


def reservation_buckets(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each reservation's forecast month bucket, or null if undated or beyond the horizon."""
    return read_table(spark, data_dir, "reservations").selectExpr(
        "reservation_id",
        "required_date",
        f"{month_bucket('required_date', as_of)} AS bucket",
    )


def days_until_required(
    spark: SparkSession, data_dir: str, as_of: date | None = DEFAULT_AS_OF
) -> DataFrame:
    """Count the days left for each outstanding reservation. ``as_of=None`` counts from today."""
    planning_date = day(as_of or today(spark))
    return outstanding_lines(read_table(spark, data_dir, "reservations")).selectExpr(
        "reservation_id",
        f"{planning_date} AS planning_date",
        f"datediff(required_date, {planning_date}) AS days_left",
    )


def order_by_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each outstanding reservation's latest order date: required date minus lead time."""
    extract = read_extract(spark, data_dir, "reservations", "material_sites")
    lines = lookup_join(
        outstanding_lines(extract.reservations), extract.material_sites, SERIES_KEY
    )
    latest_order_date = f"date_add(required_date, -{clamp_to_zero('lead_time_days')})"
    return lines.selectExpr(
        "reservation_id", "required_date", f"{latest_order_date} AS order_by_date"
    )


def _aggregate_dates_by_key(
    spark: SparkSession, data_dir: str, agg_func: str
) -> DataFrame:
    """Return the min or max required date of the qualifying reservations for each demand key."""
    return (
        read_table(spark, data_dir, "reservations")
        .filter(
            f"{IS_OPEN} AND {HAS_MATERIAL} AND {HAS_REQUIREMENT} AND required_date IS NOT NULL"
        )
        .groupBy(DEMAND_KEY)
        .agg(*alias_columns(required_date=f"{agg_func}(required_date)"))
    )


def key_entry_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first planning date on which open reservations add each key to the forecast."""
    # add_months clamps the day in a shorter month, in which case the key enters one day later.
    base_date = f"add_months(required_date, -{MONTHS_AHEAD})"
    entry_date = f"date_add({base_date}, int(add_months({base_date}, {MONTHS_AHEAD}) < required_date))"
    return _aggregate_dates_by_key(spark, data_dir, "min").selectExpr(
        "*", f"{entry_date} AS entry_date"
    )


def key_expiry_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the planning date when each key's last open reservation leaves the lookback window."""
    # February 28 stays in the window through February 29 of a subsequent leap year.
    base_date = f"date_add(add_months(required_date, {KEY_MONTHS_BACK}), 1)"
    expiry_date = f"date_add({base_date}, int(add_months({base_date}, -{KEY_MONTHS_BACK}) <= required_date))"
    return _aggregate_dates_by_key(spark, data_dir, "max").selectExpr(
        "*", f"{expiry_date} AS expiry_date"
    )


def schedule_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count schedule lines per year, month and day to help detect placeholder dates."""
    date_parts = alias_columns(
        **{part: f"{part}(schedule_date)" for part in ("year", "month", "day")}
    )
    grouped = read_table(spark, data_dir, "schedule_lines").groupBy(*date_parts)
    return grouped.agg(*alias_columns(line_count="count(*)"))


def month_end_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all schedule lines by month-end date, before any filtering or netting."""
    month_end = alias_columns(month_end="last_day(schedule_date)")
    grouped = read_table(spark, data_dir, "schedule_lines").groupBy(*month_end)
    return grouped.agg(
        *alias_columns(line_count="count(*)", scheduled_qty=total("scheduled_qty"))
    )
