"""Audits of sales demand that is excluded from or netted out of the forecast."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockwright.clock import DEFAULT_AS_OF
from stockwright.functions import alias_columns
from stockwright.functions.keys import DEMAND_KEY
from stockwright.functions.quantities import clamp_to_zero, total
from stockwright.operators.forecast import planned_sales
from stockwright.operators.production import forecast_keys
from stockwright.operators.sales import open_sales, sales_cells
from stockwright.sources.extract import DEMAND_TABLES, read_extract


def summarize_dropped_sales(
    monthly_sales: DataFrame, covered_keys: DataFrame
) -> DataFrame:
    """Summarize the positive ``sales_cells`` of each demand key not in ``covered_keys``.

    Returns the total quantity, the number of months and the earliest bucket.
    """
    return (
        monthly_sales.filter("qty > 0")
        .groupBy(DEMAND_KEY)
        .agg(
            *alias_columns(
                total_qty=total("qty"),
                months="int(count(*))",
                first_bucket="min(bucket)",
            )
        )
        .join(covered_keys, DEMAND_KEY, "anti")
    )


def reconcile_netting(monthly_sales: DataFrame) -> DataFrame:
    """Reconcile ``sales_cells`` per demand key: gross - collapsed - netted + floored = published."""
    return monthly_sales.groupBy(DEMAND_KEY).agg(
        *alias_columns(
            gross_qty=total("gross_qty"),
            collapsed_qty=total("gross_qty - scheduled_qty"),
            netted_qty=total("netted_qty"),
            floored_qty=total(clamp_to_zero("-qty")),
            published_qty=total(clamp_to_zero("qty")),
        )
    )


def unplanned_sales_demand(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Report sales excluded from the forecast because their key has no qualifying reservation."""
    extract = read_extract(spark, data_dir, *DEMAND_TABLES)
    covered_keys = forecast_keys(extract.reservations, as_of)
    return summarize_dropped_sales(
        sales_cells(open_sales(extract), as_of), covered_keys
    )


def forecast_netting_bridge(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Reconcile the gross scheduled quantity with the published forecast for each demand key.

    Equal quantities are deduplicated, deliveries are netted, and negative months are clamped to 0.
    """
    return reconcile_netting(
        planned_sales(read_extract(spark, data_dir, *DEMAND_TABLES), as_of)
    )
