"""Intermediate forecast results, each exposed as its own DataFrame."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockwright.clock import DEFAULT_AS_OF
from stockwright.functions.keys import CELL_KEY, DEMAND_KEY, ITEM_KEY, all_not_null
from stockwright.operators.forecast import overlay_sales_demand, planned_sales
from stockwright.operators.joins import lookup_join
from stockwright.operators.production import forecast_keys, open_lines, production_cells
from stockwright.operators.sales import (
    bucket_schedule_lines,
    deliveries_weighted_by_headers,
    delivered_totals,
    header_counts,
    item_keys,
    open_sales,
    sales_cells,
    unfinished_lines,
)
from stockwright.sources.extract import (
    DELIVERY_TABLES,
    DEMAND_TABLES,
    ORDER_TABLES,
    read_extract,
    read_table,
)


def open_reservations(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return open reservations with their open quantity and month bucket.

    Over-withdrawn lines have a negative ``open_qty``. Lines that have no date or fall beyond the
    horizon have a null bucket.
    """
    lines = open_lines(read_table(spark, data_dir, "reservations"), as_of)
    return lines.selectExpr(
        "reservation_id", *DEMAND_KEY, "required_date", "open_qty", "bucket"
    )


def demand_keys(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the demand keys included in the forecast.

    A key qualifies if it has an open, non-zero reservation due between 12 months before and 18
    months after the planning date.
    """
    return forecast_keys(read_table(spark, data_dir, "reservations"), as_of)


def production_demand(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Sum open reservation quantities per forecast key and bucket, preserving negative totals."""
    cells = production_cells(read_table(spark, data_dir, "reservations"), as_of)
    return cells.filter(all_not_null(DEMAND_KEY))


def delivered_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total delivered quantity per order item, as used by the forecast.

    Each delivery row is counted once per matching header, so rows without a header are excluded.
    """
    extract = read_extract(spark, data_dir, *DELIVERY_TABLES)
    headers = header_counts(extract.deliveries)
    return delivered_totals(
        deliveries_weighted_by_headers(extract.delivery_items, headers)
    )


def open_schedule_lines(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the scheduled quantities that are aggregated into sales demand.

    Identical quantities for the same item and month are deduplicated, as in the forecast.
    """
    extract = read_extract(spark, data_dir, *ORDER_TABLES)
    quantities = bucket_schedule_lines(unfinished_lines(extract), as_of).distinct()
    joined = lookup_join(quantities, item_keys(extract.sales_items), ITEM_KEY, "inner")
    return joined.selectExpr(*CELL_KEY, *ITEM_KEY, "scheduled_qty")


def sales_demand(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return scheduled and netted quantities per cell, and their possibly negative difference."""
    cells = planned_sales(read_extract(spark, data_dir, *DEMAND_TABLES), as_of)
    return cells.selectExpr(*CELL_KEY, "scheduled_qty", "netted_qty", "qty")


def overlay_demand(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return production, sales and resulting demand for all 19 buckets of each key."""
    extract = read_extract(spark, data_dir, *DEMAND_TABLES)
    return overlay_sales_demand(
        production_cells(extract.reservations, as_of),
        sales_cells(open_sales(extract), as_of),
    )
