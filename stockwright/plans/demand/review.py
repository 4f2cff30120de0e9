"""Views of the forecast for the planning review."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockwright.clock import DEFAULT_AS_OF
from stockwright.functions import grouping_level_name, alias_columns
from stockwright.functions.horizon import BUCKETS, bucket_start, day
from stockwright.functions.keys import DEMAND_KEY, SERIES_KEY
from stockwright.functions.quantities import clamp_to_zero, money, qty, total
from stockwright.operators.balance import counted_stock
from stockwright.operators.forecast import positive_cells
from stockwright.operators.joins import lookup_join
from stockwright.operators.ordered import group_sum, in_order, running_sum
from stockwright.sources.extract import DEMAND_TABLES, read_extract

# Cumulative value thresholds in percent. A material gets the first class whose threshold has not
# been reached by the materials ranked above it.
ABC_THRESHOLDS = {"A": 80, "B": 95}
DEFAULT_ABC_CLASS = "C"


def compute_quarterly_subtotals(
    cells: DataFrame, material_sites: DataFrame, as_of: date
) -> DataFrame:
    """Aggregate quantity, value and material count per quarter.

    Totals are by location, by demand type, by both and overall. A missing cost is treated as 0.
    """
    quarter_start = f"trunc({bucket_start('bucket', as_of)}, 'quarter')"
    grouping_levels = [["location", "demand_type"], ["location"], ["demand_type"], []]
    return (
        lookup_join(
            cells, material_sites.selectExpr(*SERIES_KEY, "unit_cost"), SERIES_KEY
        )
        .selectExpr("*", f"{quarter_start} AS quarter_start")
        .groupingSets(
            [["quarter_start", *level] for level in grouping_levels],
            "quarter_start",
            "location",
            "demand_type",
        )
        .agg(
            *alias_columns(
                level=grouping_level_name("location_type", "location", "type", "all"),
                qty=total("qty"),
                value=money("sum(qty * coalesce(unit_cost, 0))"),
                material_count="count(DISTINCT material)",
            )
        )
        .selectExpr(
            "quarter_start",
            "level",
            "location",
            "demand_type",
            "qty",
            "value",
            "material_count",
        )
    )


def assign_abc_classes(cells: DataFrame, material_sites: DataFrame) -> DataFrame:
    """Rank and classify each location's materials with positive value, breaking ties by material.

    Materials per location grow with the data, so ranking is distributed across multiple tasks.
    """
    material_values = (
        cells.groupBy(SERIES_KEY)
        .agg(*alias_columns(qty=total("qty")))
        .join(material_sites, SERIES_KEY)
        .selectExpr(
            *SERIES_KEY,
            "qty",
            f"{money('qty * unit_cost')} AS value",
            "-value AS descending",
        )
        .filter("value > 0")
    )
    ranked = in_order(
        material_values,
        ["location"],
        ["descending", "material"],
        position=running_sum("1"),
        value_so_far=running_sum("value"),
        location_value=group_sum("value"),
    )
    when_clauses = " ".join(
        f"WHEN (value_so_far - value) * 100 < location_value * {threshold} THEN '{name}'"
        for name, threshold in ABC_THRESHOLDS.items()
    )
    abc_class = f"CASE {when_clauses} ELSE '{DEFAULT_ABC_CLASS}' END"
    return ranked.selectExpr(
        *SERIES_KEY, "qty", "value", "position", f"{abc_class} AS abc_class"
    )


def compute_months_of_cover(cells: DataFrame, stock: DataFrame) -> DataFrame:
    """Compute months of stock cover per location and material, assuming no receipts."""
    cumulative_demand = "sum(qty) OVER (PARTITION BY location, material ORDER BY bucket ROWS UNBOUNDED PRECEDING)"
    first_uncovered = "min(IF(demand_so_far > stock_qty, bucket, NULL))"
    return (
        cells.groupBy(*SERIES_KEY, "bucket")
        .agg(*alias_columns(qty=total("qty")))
        .selectExpr("*", f"{cumulative_demand} AS demand_so_far")
        .join(stock, SERIES_KEY, "left")
        .fillna(0, "stock_qty")
        .groupBy(*SERIES_KEY, "stock_qty")
        .agg(
            *alias_columns(
                demand_qty=total("qty"),
                months_covered=f"coalesce({first_uncovered}, {len(BUCKETS)})",
            )
        )
        .selectExpr(
            "*", f"{qty(clamp_to_zero('demand_qty - stock_qty'))} AS uncovered_qty"
        )
    )


def allocate_to_working_days(cells: DataFrame, as_of: date) -> DataFrame:
    """Allocate each forecast cell evenly across its month's remaining working days (Mon-Fri).

    Daily quantities are rounded down and the remainder goes to the last day, preserving the total.
    If the current month has no working days left, its quantity is assigned to the planning date.
    """
    start_date = f"greatest({bucket_start('bucket', as_of)}, {day(as_of)})"
    working_days = (
        f"filter(sequence({start_date}, last_day({start_date})), d -> weekday(d) < 5)"
    )
    return (
        cells.selectExpr(
            "*",
            f"{working_days} AS working_days",
            f"IF(size(working_days) > 0, working_days, array({day(as_of)})) AS days",
        )
        .selectExpr(
            "*",
            "size(days) AS day_count",
            f"{qty('floor(qty / day_count, 3)')} AS share",
            f"{qty('qty - share * (day_count - 1)')} AS last_share",
        )
        # posexplode_outer stops Spark pushing a non-empty array filter down to the schedule lines.
        .selectExpr("*", "posexplode_outer(days) AS (at, demand_date)")
        .selectExpr(
            *DEMAND_KEY,
            "demand_date",
            "IF(at = day_count - 1, last_share, share) AS qty",
        )
    )


def demand_rollup(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Roll up forecast quantity and value at cost by quarter, with subtotals and grand totals."""
    extract = read_extract(spark, data_dir, *DEMAND_TABLES, "material_sites")
    return compute_quarterly_subtotals(
        positive_cells(extract, as_of), extract.material_sites, as_of
    )


def material_abc(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Assign ABC classes by forecast value so that high-value materials can be prioritized.

    At each location, class A covers the first 80% of the value and class B the next 15%.
    """
    extract = read_extract(spark, data_dir, *DEMAND_TABLES, "material_sites")
    return assign_abc_classes(positive_cells(extract, as_of), extract.material_sites)


def forecast_stock_cover(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the number of forecast months covered by on-hand stock and the uncovered demand."""
    extract = read_extract(spark, data_dir, *DEMAND_TABLES, "daily_balance")
    stock = counted_stock(extract.daily_balance, as_of)
    return compute_months_of_cover(positive_cells(extract, as_of), stock)


def forecast_daily_spread(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Allocate the monthly forecast evenly across working days for daily planning."""
    extract = read_extract(spark, data_dir, *DEMAND_TABLES)
    return allocate_to_working_days(positive_cells(extract, as_of), as_of)
