"""Lot sizing: generate planned orders that keep projected balances at or above safety stock."""

from datetime import date

from pyspark.sql import DataFrame

from stockwright.functions import alias_columns
from stockwright.functions.horizon import day
from stockwright.functions.keys import SERIES_KEY
from stockwright.functions.quantities import QTY, clamp_to_zero
from stockwright.functions.stock import PRECEDING_ROWS_WINDOW

LOT_SIZING_COLUMNS = ["safety_stock", "min_lot_qty", "lead_time_days"]


def planned_orders(
    daily_balances: DataFrame,
    material_sites: DataFrame,
    as_of: date,
    qty_type: str = QTY,
) -> DataFrame:
    """Return one order for each day on which a series would otherwise end below its safety stock.

    ``daily_balances`` has one ``end_balance`` per series and day of the horizon. The order quantity
    is the larger of the shortfall and the minimum lot size. Missing and negative settings are
    treated as 0.

    Each order depends on the surplus from earlier lots, so orders must be computed sequentially.
    Only a day that sets a new running minimum can need an order, so the ``aggregate`` for each
    series iterates over just those days.
    """
    cumulative_qty = "coalesce(try_element_at(orders, -1).ordered, 0)"
    order_qty = (
        f"greatest(safety_stock - low.end_balance - {cumulative_qty}, min_lot_qty)"
    )
    orders_type = (
        "ARRAY<STRUCT<due_date DATE,"
        f" order_qty {qty_type}, ordered {qty_type}, end_balance {qty_type}>>"
    )
    order_struct = f"struct(low.balance_date, {order_qty}, {cumulative_qty} + {order_qty}, low.end_balance)"
    orders_expr = f"""aggregate(
        lows,
        CAST(array() AS {orders_type}),
        (orders, low) -> IF(
            low.end_balance + {cumulative_qty} < safety_stock,
            concat(orders, CAST(array({order_struct}) AS {orders_type})),
            orders
        )
    )"""
    return (
        daily_balances.selectExpr(
            "*", f"min(end_balance) {PRECEDING_ROWS_WINDOW} AS lowest_before"
        )
        .filter("lowest_before IS NULL OR end_balance < lowest_before")
        .groupBy(SERIES_KEY)
        .agg(
            *alias_columns(
                lows="sort_array(collect_list(struct(balance_date, end_balance)))"
            )
        )
        .join(material_sites, SERIES_KEY, "left")
        .selectExpr(
            *SERIES_KEY,
            "lows",
            *(f"{clamp_to_zero(name)} AS {name}" for name in LOT_SIZING_COLUMNS),
        )
        .selectExpr(*SERIES_KEY, "lead_time_days", f"inline({orders_expr})")
        .selectExpr(
            *SERIES_KEY,
            "due_date",
            "order_qty",
            f"CAST(end_balance + ordered AS {qty_type}) AS stock_after",
            "date_sub(due_date, lead_time_days) AS release_date",
            f"release_date < {day(as_of)} AS overdue",
        )
    )
