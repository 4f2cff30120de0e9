"""Production demand: material reserved by production orders and planned orders."""

from datetime import date

from pyspark.sql import DataFrame

from stockwright.functions import alias_columns
from stockwright.functions.demand import HAS_MATERIAL, IS_OPEN, OPEN_QTY, makes_key
from stockwright.functions.horizon import in_horizon, month_bucket
from stockwright.functions.keys import CELL_KEY, DEMAND_KEY, all_not_null
from stockwright.functions.quantities import qty, total


def open_lines(reservations: DataFrame, as_of: date) -> DataFrame:
    """Return open reservations with their ``open_qty`` (possibly negative) and ``bucket``."""
    return reservations.filter(IS_OPEN).selectExpr(
        "*",
        f"{OPEN_QTY} AS open_qty",
        f"{month_bucket('required_date', as_of)} AS bucket",
    )


def outstanding_lines(reservations: DataFrame) -> DataFrame:
    """Return open reservations that still need material, with their positive ``open_qty``."""
    lines = reservations.filter(f"{IS_OPEN} AND required_qty > withdrawn_qty")
    return lines.selectExpr("*", f"{OPEN_QTY} AS open_qty")


def forecast_keys(reservations: DataFrame, as_of: date) -> DataFrame:
    """Return the forecast's distinct demand keys. They come from reservations, never from sales."""
    lines = reservations.filter(f"{IS_OPEN} AND {makes_key(as_of)}")
    return lines.selectExpr(*DEMAND_KEY).distinct()


def production_cells(reservations: DataFrame, as_of: date) -> DataFrame:
    """Aggregate required, withdrawn and open ``qty`` per forecast key and bucket in one scan.

    Once a key is in the forecast, all its open lines are included, even those that fail the key
    filter themselves. Every forecast key has a row; a key containing a null matches no lines, so
    its quantities are 0.
    """
    key_not_null = all_not_null(DEMAND_KEY)
    return (
        open_lines(reservations, as_of)
        .filter(f"{HAS_MATERIAL} AND {in_horizon('required_date', as_of)}")
        .groupBy(CELL_KEY)
        .agg(
            *alias_columns(
                required_qty=total(f"IF({key_not_null}, required_qty, 0)"),
                withdrawn_qty=total(f"IF({key_not_null}, withdrawn_qty, 0)"),
                makes_key=f"bool_or({makes_key(as_of)})",
            )
        )
        .selectExpr(
            "*",
            f"max(makes_key) OVER (PARTITION BY {', '.join(DEMAND_KEY)}) AS covered",
        )
        .filter("covered")
        .selectExpr(
            *CELL_KEY,
            "required_qty",
            "withdrawn_qty",
            f"{qty('required_qty - withdrawn_qty')} AS qty",
        )
    )
