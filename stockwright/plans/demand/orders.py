"""Reports on scheduled orders and delivery performance."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockwright.clock import DEFAULT_AS_OF
from stockwright.functions import alias_columns
from stockwright.functions.horizon import day, in_horizon, month_bucket
from stockwright.functions.keys import IS_PLANNABLE, ITEM_KEY, SERIES_KEY, all_not_null
from stockwright.functions.quantities import total
from stockwright.operators.joins import lookup_join, union_by_name
from stockwright.operators.order_book import QTY_BY_SOURCE, demand_lines, order_book
from stockwright.operators.sales import deduplicate_order_headers, shipments
from stockwright.sources.extract import (
    DELIVERY_TABLES,
    DEMAND_TABLES,
    SALES_TABLES,
    Extract,
    read_extract,
)

# Age bands for overdue demand, mapped to their inclusive upper bound in days.
AGE_BANDS = {"1-7": 7, "8-30": 30, "31-90": 90, "91-365": 365}
OLDEST_BAND = "366+"


def aggregate_monthly_demand(lines: DataFrame, as_of: date) -> DataFrame:
    """Sum ``demand_lines`` per location, material and month bucket, by source and in total."""
    return (
        lines.filter(f"{IS_PLANNABLE} AND {in_horizon('due_date', as_of)}")
        .groupBy(*SERIES_KEY, *alias_columns(bucket=month_bucket("due_date", as_of)))
        .agg(*alias_columns(**QTY_BY_SOURCE, total_qty=total("open_qty")))
    )


def aggregate_overdue_by_age(lines: DataFrame, as_of: date) -> DataFrame:
    """Aggregate ``demand_lines`` due before the planning date by location, source and age band."""
    days_overdue = f"datediff({day(as_of)}, due_date)"
    when_clauses = " ".join(
        f"WHEN {days_overdue} <= {max_days} THEN '{band}'"
        for band, max_days in AGE_BANDS.items()
    )
    return (
        lines.filter(f"due_date < {day(as_of)}")
        .groupBy(
            "location",
            "source",
            *alias_columns(age_band=f"CASE {when_clauses} ELSE '{OLDEST_BAND}' END"),
        )
        .agg(
            *alias_columns(
                line_count="count(*)",
                material_count="count(DISTINCT nullif(material, ''))",
                open_qty=total("open_qty"),
                oldest_date="min(due_date)",
            )
        )
    )


def compute_on_time_in_full(extract: Extract, as_of: date) -> DataFrame:
    """Count past commitments and those met on time and in full, per customer and month.

    A commitment is an item and date with a positive scheduled quantity. It is met if cumulative
    shipments cover the cumulative quantity due by that date. This uses a single running sum per
    item over one row per day, instead of joining commitments to shipments.
    """
    due_events = extract.schedule_lines.filter("scheduled_qty > 0").selectExpr(
        *ITEM_KEY,
        "schedule_date AS event_date",
        "-scheduled_qty AS change",
        "true AS is_due",
    )
    shipment_events = shipments(extract.delivery_items, extract.deliveries).selectExpr(
        *ITEM_KEY,
        "shipped_date AS event_date",
        "delivered_qty AS change",
        "false AS is_due",
    )
    cumulative_net_qty = (
        "sum(change) OVER"
        " (PARTITION BY order_id, item_no ORDER BY event_date ROWS UNBOUNDED PRECEDING)"
    )
    item_commitments = (
        union_by_name([due_events, shipment_events])
        .filter(f"{all_not_null(ITEM_KEY)} AND event_date < {day(as_of)}")
        .groupBy(*ITEM_KEY, "event_date")
        .agg(*alias_columns(change=total("change"), is_due="bool_or(is_due)"))
        .selectExpr("*", f"{cumulative_net_qty} AS ahead")
        .filter("is_due")
        .groupBy(*ITEM_KEY, *alias_columns(due_month="trunc(event_date, 'month')"))
        .agg(*alias_columns(commitments="count(*)", met="count_if(ahead >= 0)"))
    )
    return (
        lookup_join(
            item_commitments,
            deduplicate_order_headers(extract.sales_orders),
            ["order_id"],
            "inner",
        )
        .groupBy("customer_id", "due_month")
        .agg(*alias_columns(commitments="sum(commitments)", met="sum(met)"))
        .selectExpr("*", "met / commitments AS met_share")
    )


def open_order_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """List open sales order quantities per item and schedule date."""
    return order_book(read_extract(spark, data_dir, *SALES_TABLES))


def total_demand(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Sum monthly production and sales demand for all materials, which the forecast does not do."""
    return aggregate_monthly_demand(
        demand_lines(read_extract(spark, data_dir, *DEMAND_TABLES)), as_of
    )


def backlog_aging(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Group overdue demand by age band to separate recent delays from stale lines."""
    return aggregate_overdue_by_age(
        demand_lines(read_extract(spark, data_dir, *DEMAND_TABLES)), as_of
    )


def delivery_performance(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the on-time in-full (OTIF) rate per customer and month."""
    extract = read_extract(
        spark, data_dir, "sales_orders", "schedule_lines", *DELIVERY_TABLES
    )
    return compute_on_time_in_full(extract, as_of)
