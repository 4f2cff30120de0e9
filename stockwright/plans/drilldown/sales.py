"""Drill-down views of the individual joins and aggregations that produce sales demand."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockwright.clock import DEFAULT_AS_OF
from stockwright.functions import alias_columns
from stockwright.functions.demand import IS_UNFINISHED
from stockwright.functions.keys import CELL_KEY, DEMAND_KEY, ITEM_KEY
from stockwright.functions.quantities import qty, total
from stockwright.operators import sales
from stockwright.operators.joins import lookup_join
from stockwright.operators.production import forecast_keys
from stockwright.sources.extract import (
    DELIVERY_TABLES,
    DEMAND_TABLES,
    ORDER_TABLES,
    SALES_TABLES,
    read_extract,
    read_table,
)


def unfinished_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status rows that mark an item as unfinished, keeping it in the forecast."""
    return read_table(spark, data_dir, "sales_item_status").filter(IS_UNFINISHED)


def delivery_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return control totals for shipped, returned and net quantities, defaulting to 0."""
    return read_table(spark, data_dir, "delivery_items").agg(
        *alias_columns(
            shipped_qty=total("IF(delivered_qty > 0, delivered_qty, NULL)"),
            returned_qty=total("IF(delivered_qty < 0, -delivered_qty, NULL)"),
            net_qty=total("delivered_qty"),
        )
    )


def counted_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery items that have a header, with their quantity weighted by header count."""
    extract = read_extract(spark, data_dir, *DELIVERY_TABLES)
    header_counts = sales.header_counts(extract.deliveries)
    joined = lookup_join(
        extract.delivery_items, header_counts, ["delivery_id"], "inner"
    )
    return joined.selectExpr("*", f"{qty('delivered_qty * headers')} AS counted_qty")


def item_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sales item with the delivered total used for netting, defaulting to 0."""
    extract = read_extract(spark, data_dir, "sales_items", *DELIVERY_TABLES)
    header_counts = sales.header_counts(extract.deliveries)
    delivered = sales.delivered_totals(
        sales.deliveries_weighted_by_headers(extract.delivery_items, header_counts)
    )
    return lookup_join(extract.sales_items, delivered, ITEM_KEY).fillna(
        0, "delivered_qty"
    )


def keyed_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate schedule lines per unfinished item with a header, and join to its demand keys."""
    extract = read_extract(spark, data_dir, *ORDER_TABLES)
    aggregations = alias_columns(
        line_count="count(*)",
        scheduled_qty=total("scheduled_qty"),
        first_date="min(schedule_date)",
        last_date="max(schedule_date)",
    )
    schedules = sales.unfinished_lines(extract).groupBy(ITEM_KEY).agg(*aggregations)
    return lookup_join(
        sales.item_keys(extract.sales_items), schedules, ITEM_KEY, "inner"
    )


def collapsed_quantities(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count schedule lines per item, month and quantity, the forecast's deduplication key."""
    lines = sales.unfinished_lines(read_extract(spark, data_dir, *ORDER_TABLES))
    grouped = sales.bucket_schedule_lines(lines, as_of).groupBy(
        *ITEM_KEY, "bucket", "scheduled_qty"
    )
    return grouped.agg(*alias_columns(line_count="count(*)"))


def netting_groups(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the item count, number of distinct delivered totals and net quantity per cell.

    Each distinct delivered total is subtracted only once, even if several items share it.
    """
    open_sales = sales.open_sales(read_extract(spark, data_dir, *SALES_TABLES))
    return (
        sales.item_months(open_sales, as_of)
        .groupBy(*CELL_KEY, "delivered_qty")
        .agg(
            *alias_columns(
                items="count(*)", qty=qty("sum(scheduled_qty) - delivered_qty")
            )
        )
        .groupBy(CELL_KEY)
        .agg(
            *alias_columns(
                item_count="sum(items)", delivered_values="count(*)", qty=total("qty")
            )
        )
    )


def key_sales_totals(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Sum sales demand over the horizon per forecast key, including negative monthly values."""
    extract = read_extract(spark, data_dir, *DEMAND_TABLES)
    cells = sales.sales_cells(sales.open_sales(extract), as_of)
    joined = forecast_keys(extract.reservations, as_of).join(cells, DEMAND_KEY, "left")
    return joined.groupBy(DEMAND_KEY).agg(*alias_columns(qty=total("qty")))
