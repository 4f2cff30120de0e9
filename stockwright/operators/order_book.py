"""Open demand by due date, counting each schedule line and each delivery exactly once."""

from pyspark.sql import DataFrame

from stockwright.functions import alias_columns
from stockwright.functions.keys import DEMAND_KEY, ITEM_KEY, SERIES_KEY
from stockwright.functions.quantities import clamp_to_zero, qty, total
from stockwright.operators.production import outstanding_lines
from stockwright.operators.sales import (
    deliveries_with_header,
    items_with_header,
    lines_to_deliver,
    unambiguous_item_keys,
)
from stockwright.sources.extract import Extract

# Aggregate expressions that sum ``demand_lines`` separately for each source.
QTY_BY_SOURCE = {
    f"{source}_qty": total(f"IF(source = '{source}', open_qty, NULL)")
    for source in ("production", "sales")
}


def order_book(extract: Extract) -> DataFrame:
    """Return ``open_qty`` per unfinished item and schedule date, allocating deliveries FIFO.

    Items with multiple demand keys are excluded because their quantity cannot be attributed to
    one key. Over-deliveries are never applied to another item.
    """
    unambiguous_items = unambiguous_item_keys(items_with_header(extract))
    scheduled_by_date = (
        lines_to_deliver(
            extract, deliveries_with_header(extract.delivery_items, extract.deliveries)
        )
        .filter("scheduled_qty > 0 AND schedule_date IS NOT NULL")
        .groupBy(*ITEM_KEY, "schedule_date", "delivered_qty")
        .agg(*alias_columns(scheduled_qty=total("scheduled_qty")))
    )
    cumulative_qty = (
        "sum(scheduled_qty) OVER"
        " (PARTITION BY order_id, item_no ORDER BY schedule_date ROWS UNBOUNDED PRECEDING)"
    )
    open_qty = (
        f"least(scheduled_qty, {cumulative_qty} - {clamp_to_zero('delivered_qty')})"
    )
    return (
        scheduled_by_date.join(unambiguous_items, ITEM_KEY)
        .selectExpr(
            *ITEM_KEY,
            "schedule_date",
            *DEMAND_KEY,
            "scheduled_qty",
            f"{qty(open_qty)} AS open_qty",
        )
        .filter("open_qty > 0")
    )


def demand_lines(extract: Extract) -> DataFrame:
    """Union outstanding reservations and the order book into open quantities with due dates."""
    production = outstanding_lines(extract.reservations).selectExpr(
        *SERIES_KEY, "'production' AS source", "required_date AS due_date", "open_qty"
    )
    sales = order_book(extract).selectExpr(
        *SERIES_KEY, "'sales' AS source", "schedule_date AS due_date", "open_qty"
    )
    return production.unionByName(sales)
