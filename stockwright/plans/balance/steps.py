"""Intermediate results of the balance job, exposed as separate tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockwright.clock import DEFAULT_AS_OF
from stockwright.functions import alias_columns
from stockwright.functions.horizon import day
from stockwright.functions.keys import SERIES_KEY
from stockwright.operators.balance import close_planning_day, projection
from stockwright.sources.extract import read_table


def opening_balance(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the end balance of each planning date row, from which later days are projected."""
    planning_day_rows = read_table(spark, data_dir, "daily_balance").filter(
        f"balance_date = {day(as_of)}"
    )
    with_end_balance = close_planning_day(planning_day_rows, as_of)
    return with_end_balance.selectExpr(
        *SERIES_KEY, "opening_actual", "start_balance", "end_balance"
    )


def running_balance(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return one end balance per series and day, truncating a series where usable data ends.

    Unlike the published table, this has no duplicates or nulls and never fails, so the shortage
    reports use it as their input.
    """
    return projection(read_table(spark, data_dir, "daily_balance"), as_of)


def future_dates(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count rows and series for each future balance date, in date order.

    The unpartitioned window runs in a single task, but only over one row per calendar day.
    """
    return (
        read_table(spark, data_dir, "daily_balance")
        .filter(f"balance_date > {day(as_of)}")
        .groupBy("balance_date")
        .agg(
            *alias_columns(
                row_count="count(*)", series_count="count(DISTINCT location, material)"
            )
        )
        .selectExpr(
            "balance_date",
            "row_number() OVER (ORDER BY balance_date) AS position",
            "row_count",
            "series_count",
        )
        .orderBy("balance_date")
    )
