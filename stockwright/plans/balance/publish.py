"""Rewrite the daily balance table with a new projection."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockwright.clock import DEFAULT_AS_OF, today
from stockwright.operators.balance import roll_forward
from stockwright.sources.extract import read_table
from stockwright.sources.tables import Table

BALANCE_TABLE = "daily_balance"


def run_balance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    as_of: date | None = None,
) -> DataFrame:
    """Publish the full updated table and return it as written. ``as_of`` defaults to today.

    The job fails without publishing if a day has conflicting rows that the next day depends on.
    """
    as_of = as_of or today(spark)
    updated = roll_forward(read_table(spark, data_dir, "daily_balance"), as_of)
    return Table(spark, output_dir, BALANCE_TABLE).publish(updated, label=str(as_of))


def line_of_balance(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the daily balance table with balances rolled forward from the stock count.

    Past and undated rows are unchanged, and no rows are added or removed.
    """
    return run_balance(spark, data_dir, output_dir, as_of)
