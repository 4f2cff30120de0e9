"""Gap-filled balance projections that use different assumptions from the published one."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockwright.clock import DEFAULT_AS_OF
from stockwright.functions import alias_columns
from stockwright.functions.horizon import day, in_horizon
from stockwright.functions.keys import SERIES_KEY, SERIES_DAY_KEY
from stockwright.functions.quantities import qty
from stockwright.functions.stock import (
    DATE_WINDOW,
    PRECEDING_ROWS_WINDOW,
    CUMULATIVE_WINDOW,
    SUPPLY,
)
from stockwright.operators.balance import fill_missing_days
from stockwright.operators.order_book import QTY_BY_SOURCE, demand_lines
from stockwright.sources.extract import DEMAND_TABLES, read_extract, read_table


def recompute_without_backorders(filled_balance: DataFrame) -> DataFrame:
    """Recompute ``fill_missing_days`` output with stock floored at 0.

    No day-by-day loop is needed: cumulative lost demand equals the largest shortage of the
    unfloored balance to date, which can be computed as a running minimum.
    """
    opening_deficit = f"least(first(start_balance) {DATE_WINDOW}, 0)"
    return (
        filled_balance.selectExpr(
            *SERIES_DAY_KEY,
            f"{opening_deficit} AS opening_debt",
            f"{qty('start_balance - opening_debt')} AS raw_start",
            f"{qty('end_balance - opening_debt')} AS raw_end",
        )
        .selectExpr(
            "*",
            f"-least(min(raw_end) {PRECEDING_ROWS_WINDOW}, 0) AS lost_before",
            "greatest(lost_before, -raw_end) AS lost_by_now",
        )
        .selectExpr(
            *SERIES_DAY_KEY,
            f"{qty('raw_start + lost_before')} AS start_balance",
            f"{qty('raw_end + lost_by_now')} AS end_balance",
            f"{qty('lost_by_now - lost_before')} AS lost_qty",
        )
    )


def recompute_with_order_demand(
    filled_balance: DataFrame, lines: DataFrame, as_of: date
) -> DataFrame:
    """Recompute ``fill_missing_days`` output using ``demand_lines`` instead of stored requirements.

    Overdue demand is assigned to the planning date. Demand with no date, no matching series or
    a date after the end of its series is excluded.
    """
    daily_demand = (
        lines.filter(in_horizon("due_date", as_of))
        .groupBy(
            *SERIES_KEY,
            *alias_columns(balance_date=f"greatest(due_date, {day(as_of)})"),
        )
        .agg(*alias_columns(**QTY_BY_SOURCE))
    )
    opening_stock = f"IF(balance_date = {day(as_of)}, start_balance, 0)"
    end_balance = f"sum({qty(f'{opening_stock} + {SUPPLY} - production_qty - sales_qty')}) {CUMULATIVE_WINDOW}"
    return (
        filled_balance.join(daily_demand, SERIES_DAY_KEY, "left")
        .fillna(0, ["production_qty", "sales_qty"])
        .selectExpr(
            *SERIES_DAY_KEY,
            f"{SUPPLY} AS supply_qty",
            "production_qty",
            "sales_qty",
            f"{qty(end_balance)} AS end_balance",
        )
    )


def line_of_balance_filled(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return a balance for every series and day, treating gaps and nulls as no stock movement.

    Duplicate days are merged using their maximum values, and ``filled`` flags days that had no row.
    """
    return fill_missing_days(read_table(spark, data_dir, "daily_balance"), as_of)


def lost_demand_balance(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Project daily balances and lost demand, assuming unmet demand is not backordered."""
    return recompute_without_backorders(line_of_balance_filled(spark, data_dir, as_of))


def balance_from_orders(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Project daily balances using actual open orders instead of the stored requirements."""
    extract = read_extract(spark, data_dir, "daily_balance", *DEMAND_TABLES)
    filled_balance = fill_missing_days(extract.daily_balance, as_of)
    return recompute_with_order_demand(filled_balance, demand_lines(extract), as_of)
