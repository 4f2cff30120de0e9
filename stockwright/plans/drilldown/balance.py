"""Drill-down queries that each apply one rule of the balance job once to the stored balances."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockwright.clock import DEFAULT_AS_OF
from stockwright.functions import alias_columns
from stockwright.functions.horizon import day
from stockwright.functions.keys import SERIES_KEY, SERIES_DAY_KEY, all_not_null
from stockwright.functions.quantities import agreed
from stockwright.functions.stock import (
    DATE_WINDOW,
    FLOW_COLUMNS,
    NET_FLOW,
    REQUIREMENT,
    SUPPLY,
)
from stockwright.operators.balance import close_later_days, close_planning_day
from stockwright.operators.updates import update_from_lookup
from stockwright.sources.extract import read_table


def daily_net_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return supply, requirement and net flow for each row. Nulls propagate to the sums."""
    flow_totals = alias_columns(
        supply_qty=SUPPLY, requirement_qty=REQUIREMENT, net_qty=NET_FLOW
    )
    return read_table(spark, data_dir, "daily_balance").select(
        *SERIES_DAY_KEY, *flow_totals
    )


def zero_filled_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's flows with nulls replaced by 0, as in the gap-filled balance."""
    return read_table(spark, data_dir, "daily_balance").selectExpr(
        *SERIES_DAY_KEY,
        *(f"coalesce({flow}, 0) AS {flow}" for flow in FLOW_COLUMNS),
        f"NOT ({all_not_null(FLOW_COLUMNS)}) AS had_null",
    )


def closed_planning_day(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the full table after the job's first step, which closes only the planning date."""
    return close_planning_day(read_table(spark, data_dir, "daily_balance"), as_of)


def ending_balance(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the full table with future end balances recomputed from the stored start balances."""
    return close_later_days(read_table(spark, data_dir, "daily_balance"), as_of)


def _get_previous_end_balances(daily_balance: DataFrame) -> DataFrame:
    next_day = "date_add(balance_date, 1) AS balance_date"
    return daily_balance.selectExpr(*SERIES_KEY, next_day, "end_balance")


def prior_day_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """List distinct stored end balances keyed by the next day. Duplicate keys are conflicts."""
    return _get_previous_end_balances(
        read_table(spark, data_dir, "daily_balance")
    ).distinct()


def restarted_days(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the full table with future start balances set to the prior day's stored end balance.

    The start balance is null if the prior day is missing or has conflicting rows. The latter case
    is flagged in ``conflict`` and makes the balance job fail.
    """
    daily_balance = read_table(spark, data_dir, "daily_balance")
    start_balances = _get_previous_end_balances(daily_balance).withColumnRenamed(
        "end_balance", "start_balance"
    )
    is_future = f"balance_date > {day(as_of)}"
    return update_from_lookup(
        daily_balance,
        start_balances,
        SERIES_DAY_KEY,
        "start_balance",
        is_future,
        strict=False,
    )


def carry_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the previous calendar day's stored end balance for each series and day.

    The result is null if that day is missing or has conflicting end balances.
    """
    is_consecutive = f"lag(balance_date) {DATE_WINDOW} = date_sub(balance_date, 1)"
    return (
        read_table(spark, data_dir, "daily_balance")
        .filter(all_not_null(SERIES_DAY_KEY))
        .groupBy(SERIES_DAY_KEY)
        .agg(*alias_columns(ended=agreed("end_balance")))
        .selectExpr(
            *SERIES_DAY_KEY,
            f"IF({is_consecutive}, lag(ended) {DATE_WINDOW}, NULL) AS start_balance",
        )
    )
