"""Sales demand calculations for the forecast.

Any of the six sales tables may contain duplicate keys. Each table is deduplicated or aggregated
before it is joined to the next, so duplicates on both sides never cause join fan-out.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from stockwright.functions import alias_columns
from stockwright.functions.demand import IS_UNFINISHED
from stockwright.functions.horizon import in_horizon, month_bucket
from stockwright.functions.keys import CELL_KEY, DEMAND_KEY, ITEM_KEY, all_not_null
from stockwright.functions.quantities import qty, total
from stockwright.operators.joins import semi_join, lookup_join, union_by_name
from stockwright.sources.extract import Extract


class OpenSales(NamedTuple):
    """Sales inputs to the forecast, independent of the planning date.

    ``item_keys`` has each item's distinct demand keys. ``lines`` are the schedule lines of
    unfinished items, each with its item's all-time ``delivered_qty``.
    """

    item_keys: DataFrame
    lines: DataFrame


def unfinished_items(extract: Extract) -> DataFrame:
    """Return the distinct items that have an unfinished status and an order header."""
    items = (
        extract.sales_item_status.filter(IS_UNFINISHED).selectExpr(*ITEM_KEY).distinct()
    )
    return semi_join(items, extract.sales_orders, ["order_id"])


def unfinished_lines(extract: Extract) -> DataFrame:
    """Filter schedule lines to unfinished items without duplicating rows."""
    return lookup_join(
        extract.schedule_lines, unfinished_items(extract), ITEM_KEY, "semi"
    )


def item_keys(sales_items: DataFrame) -> DataFrame:
    """Return each item's distinct demand keys. An item with multiple keys counts under each."""
    return (
        sales_items.filter(all_not_null(ITEM_KEY))
        .selectExpr(*ITEM_KEY, *DEMAND_KEY)
        .distinct()
    )


def unambiguous_item_keys(sales_items: DataFrame) -> DataFrame:
    """Return the demand key of each item that has exactly one distinct key."""
    key_struct = f"struct({', '.join(DEMAND_KEY)})"
    return (
        sales_items.groupBy(ITEM_KEY)
        .agg(*alias_columns(lowest=f"min({key_struct})", highest=f"max({key_struct})"))
        .filter("lowest = highest")
        .selectExpr(*ITEM_KEY, "lowest.*")
    )


def header_counts(deliveries: DataFrame) -> DataFrame:
    """Count the header rows per delivery as ``headers``."""
    return deliveries.groupBy("delivery_id").agg(*alias_columns(headers="count(*)"))


def deliveries_weighted_by_headers(
    delivery_items: DataFrame, headers: DataFrame
) -> DataFrame:
    """Return each delivery row's item key and ``delivered_qty`` multiplied by its header count."""
    joined = lookup_join(
        delivery_items.filter(all_not_null(ITEM_KEY)), headers, ["delivery_id"], "inner"
    )
    return joined.selectExpr(
        *ITEM_KEY, f"{qty('delivered_qty * headers')} AS delivered_qty"
    )


def deliveries_with_header(
    delivery_items: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Return the item key and ``delivered_qty`` of each delivery row with at least one header."""
    matched = semi_join(
        delivery_items.filter(all_not_null(ITEM_KEY)), deliveries, ["delivery_id"]
    )
    return matched.selectExpr(*ITEM_KEY, "delivered_qty")


def delivered_totals(item_deliveries: DataFrame) -> DataFrame:
    """Sum the all-time ``delivered_qty`` of each item in ``item_deliveries``."""
    return item_deliveries.groupBy(ITEM_KEY).agg(
        *alias_columns(delivered_qty=total("delivered_qty"))
    )


def lines_to_deliver(extract: Extract, item_deliveries: DataFrame) -> DataFrame:
    """Return schedule lines of items with an unfinished status, with ``delivered_qty`` (0 if none)."""
    statuses = extract.sales_item_status.filter(IS_UNFINISHED)
    items = (
        union_by_name(
            [statuses.selectExpr(*ITEM_KEY, "true AS unfinished"), item_deliveries]
        )
        .groupBy(ITEM_KEY)
        .agg(
            *alias_columns(
                unfinished="bool_or(unfinished)", delivered_qty=total("delivered_qty")
            )
        )
        .filter("unfinished")
        .drop("unfinished")
    )
    return lookup_join(extract.schedule_lines, items, ITEM_KEY, "inner")


def items_with_header(extract: Extract) -> DataFrame:
    """Return the rows of ``sales_items`` whose order has a header."""
    return semi_join(extract.sales_items, extract.sales_orders, ["order_id"])


def shipments(delivery_items: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return shipped delivery items with the earliest ``shipped_date`` of their headers."""
    shipped_dates = (
        deliveries.filter("shipped_date IS NOT NULL")
        .groupBy("delivery_id")
        .agg(*alias_columns(shipped_date="min(shipped_date)"))
    )
    return lookup_join(delivery_items, shipped_dates, ["delivery_id"], "inner")


def deduplicate_order_headers(sales_orders: DataFrame) -> DataFrame:
    """Return one row per order, taking each column's minimum non-null value across its headers."""
    return sales_orders.groupBy("order_id").agg(
        *alias_columns(
            customer_id="min(customer_id)",
            order_date="min(order_date)",
            ship_mode="min(ship_mode)",
        )
    )


def bucket_schedule_lines(schedule_lines: DataFrame, as_of: date) -> DataFrame:
    """Filter schedule lines to the horizon and replace their date with a monthly ``bucket``."""
    return schedule_lines.filter(in_horizon("schedule_date", as_of)).selectExpr(
        "* EXCEPT (schedule_date)", f"{month_bucket('schedule_date', as_of)} AS bucket"
    )


def open_sales(extract: Extract) -> OpenSales:
    """Build the forecast's inputs from the six sales tables."""
    item_deliveries = deliveries_weighted_by_headers(
        extract.delivery_items, header_counts(extract.deliveries)
    )
    return OpenSales(
        item_keys(items_with_header(extract)),
        lines_to_deliver(extract, item_deliveries),
    )


def item_months(sales: OpenSales, as_of: date) -> DataFrame:
    """Return one row per non-null demand key, item and bucket that has a scheduled quantity.

    ``gross_qty`` sums all lines, while ``scheduled_qty`` sums only the distinct quantities.
    ``delivered_qty`` is the item's all-time total, repeated in each of its buckets.
    """
    monthly_totals = (
        bucket_schedule_lines(sales.lines.filter("scheduled_qty IS NOT NULL"), as_of)
        .groupBy(*ITEM_KEY, "bucket", "delivered_qty")
        .agg(
            *alias_columns(
                gross_qty=total("scheduled_qty"),
                scheduled_qty=total("DISTINCT scheduled_qty"),
            )
        )
    )
    # Each item now has at most one row per bucket, so high-volume items no longer skew the join.
    return sales.item_keys.filter(all_not_null(DEMAND_KEY)).join(
        monthly_totals, ITEM_KEY
    )


def sales_cells(sales: OpenSales, as_of: date) -> DataFrame:
    """Return scheduled minus delivered ``qty`` per demand key and bucket; it may be negative.

    Delivered quantities are deduplicated by value, not by item: if two items in a cell each
    delivered 20, only 20 is subtracted. Use ``order_book`` to count each delivery exactly once.
    """
    return (
        item_months(sales, as_of)
        .groupBy(CELL_KEY)
        .agg(
            *alias_columns(
                gross_qty=total("gross_qty"),
                scheduled_qty=total("scheduled_qty"),
                netted_qty=total("DISTINCT delivered_qty"),
            )
        )
        .selectExpr("*", f"{qty('scheduled_qty - netted_qty')} AS qty")
    )
