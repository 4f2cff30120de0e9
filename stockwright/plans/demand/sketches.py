"""Estimates from mergeable sketches, which shuffle a fixed number of bytes per task and group."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockwright.clock import DEFAULT_AS_OF
from stockwright.functions import grouping_level_name, alias_columns
from stockwright.functions.demand import ORDER_NO
from stockwright.functions.horizon import in_horizon
from stockwright.functions.keys import IS_PLANNABLE
from stockwright.operators.joins import lookup_join
from stockwright.operators.production import open_lines
from stockwright.operators.sales import deduplicate_order_headers, shipments
from stockwright.sources.extract import (
    DELIVERY_TABLES,
    Extract,
    read_extract,
    read_table,
)

# 2^14 HyperLogLog registers give a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
# A percentile's rank error is at most the group size divided by this value.
PERCENTILE_ACCURACY = 2000
PERCENTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
# This many counters keep the frequency error below 0.1% of the lines. The 0.75% threshold therefore
# reports every material with at least 1% and none below 0.5%, so at most 200 can qualify.
MAX_ITEMS_TRACKED = 4096
HEAVY_HITTER_MIN_SHARE = 0.0075
HEAVY_HITTER_CANDIDATES = 200


def estimate_distinct_counts(reservations: DataFrame, as_of: date) -> DataFrame:
    """Count open lines exactly and estimate distinct materials and orders at four grouping levels.

    Sketches are built once, per location and bucket, and merged for the coarser levels.
    """
    return (
        open_lines(reservations, as_of)
        .filter(in_horizon("required_date", as_of))
        .groupBy("location", "bucket")
        .agg(
            *alias_columns(
                lines="count(*)",
                materials=f"hll_sketch_agg(nullif(material, ''), {HLL_LG_CONFIG_K})",
                orders=f"hll_sketch_agg({ORDER_NO}, {HLL_LG_CONFIG_K})",
            )
        )
        .cube("location", "bucket")
        .agg(
            *alias_columns(
                level=grouping_level_name(
                    "location_bucket", "location", "bucket", "all"
                ),
                line_count="sum(lines)",
                material_count="hll_sketch_estimate(hll_union_agg(materials))",
                order_count="hll_sketch_estimate(hll_union_agg(orders))",
            )
        )
        .selectExpr(
            "level", "location", "bucket", "line_count", "material_count", "order_count"
        )
    )


def estimate_lead_time_percentiles(extract: Extract) -> DataFrame:
    """Estimate percentiles of days from order to shipment for delivery items with both dates."""
    orders = deduplicate_order_headers(extract.sales_orders).filter(
        "order_date IS NOT NULL"
    )
    percentile_args = ", ".join(map(str, PERCENTILES.values()))
    lead_time_days = "datediff(shipped_date, order_date)"
    return (
        lookup_join(
            shipments(extract.delivery_items, extract.deliveries),
            orders,
            ["order_id"],
            "inner",
        )
        .groupBy("ship_mode", *alias_columns(ship_month="trunc(shipped_date, 'month')"))
        .agg(
            *alias_columns(
                item_count="count(*)",
                days=f"percentile_approx({lead_time_days}, array({percentile_args}), {PERCENTILE_ACCURACY})",
            )
        )
        .selectExpr(
            "* EXCEPT (days)",
            *(f"days[{index}] AS {name}" for index, name in enumerate(PERCENTILES)),
        )
    )


def find_frequent_materials(reservations: DataFrame) -> DataFrame:
    """Find materials on about 1% or more of their location's lines, in a single pass."""
    return (
        reservations.filter(IS_PLANNABLE)
        .groupBy("location")
        .agg(
            *alias_columns(
                location_lines="count(*)",
                leaders=f"approx_top_k(material, {HEAVY_HITTER_CANDIDATES}, {MAX_ITEMS_TRACKED})",
            )
        )
        .selectExpr(
            "location", "inline(leaders) AS (material, line_estimate)", "location_lines"
        )
        .filter(f"line_estimate >= {HEAVY_HITTER_MIN_SHARE} * location_lines")
    )


def approx_demand_breadth(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate distinct material and order counts in open production demand, to within 5%."""
    return estimate_distinct_counts(read_table(spark, data_dir, "reservations"), as_of)


def approx_lead_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 order-to-shipment lead times by shipping mode and month."""
    return estimate_lead_time_percentiles(
        read_extract(spark, data_dir, "sales_orders", *DELIVERY_TABLES)
    )


def approx_busy_materials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each location's heavy hitters: materials on about 1% or more of its reservations."""
    return find_frequent_materials(read_table(spark, data_dir, "reservations"))
