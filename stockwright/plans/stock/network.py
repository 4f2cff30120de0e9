"""Stock balances and transfers for each material across all locations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockwright.clock import DEFAULT_AS_OF
from stockwright.functions import alias_columns
from stockwright.functions.keys import SERIES_KEY
from stockwright.functions.quantities import qty, total
from stockwright.functions.stock import REQUIREMENT, SUPPLY
from stockwright.operators.balance import (
    fill_missing_days,
    summarize_projection,
    projection,
)
from stockwright.sources.extract import read_table


def aggregate_weekly_balances(filled_balance: DataFrame) -> DataFrame:
    """Aggregate the output of ``fill_missing_days`` by material and ISO week.

    Each row satisfies opening + supply - requirement = closing.
    """
    measures = {
        "opening_qty": "min_by(start_balance, balance_date)",
        "supply_qty": total(SUPPLY),
        "requirement_qty": total(REQUIREMENT),
        "closing_qty": "max_by(end_balance, balance_date)",
    }
    return (
        filled_balance.groupBy(
            *SERIES_KEY, *alias_columns(week_start="trunc(balance_date, 'week')")
        )
        .agg(*alias_columns(**measures, is_short="min(end_balance) < 0"))
        .groupBy("material", "week_start")
        .agg(
            *alias_columns(
                **{measure: total(measure) for measure in measures},
                location_count="int(count(*))",
                short_locations="int(count_if(is_short))",
            )
        )
    )


def plan_transfers(projection_summary: DataFrame) -> DataFrame:
    """Allocate each material's surpluses to its deficits, largest first on both sides.

    A series' surplus or deficit is its lowest balance. A running sum on each side maps them to
    intervals of cumulative quantity. The quantity between two adjacent endpoints is assigned to
    the next surplus and the next deficit that end at or after it, which avoids a pairwise join
    of locations. Each window partition holds one row per location.
    """
    interval_end_expr = (
        "sum(abs(lowest_balance)) OVER (PARTITION BY material, lowest_balance > 0"
        " ORDER BY abs(lowest_balance) DESC, location ROWS UNBOUNDED PRECEDING)"
    )
    desc_window = "OVER (PARTITION BY material ORDER BY end_mark DESC, lowest_balance)"

    def build_next_location_expr(condition: str) -> str:
        return f"last(IF({condition}, location, NULL), true) {desc_window}"

    return (
        projection_summary.filter("lowest_balance <> 0")
        .repartition("material")
        .selectExpr(*SERIES_KEY, "lowest_balance", f"{interval_end_expr} AS end_mark")
        .selectExpr(
            "material",
            f"{build_next_location_expr('lowest_balance > 0')} AS from_location",
            f"{build_next_location_expr('lowest_balance < 0')} AS to_location",
            f"{qty(f'end_mark - lead(end_mark, 1, 0) {desc_window}')} AS qty",
        )
        .filter("qty > 0 AND from_location IS NOT NULL AND to_location IS NOT NULL")
    )


def weekly_network_balance(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Report each material's company-wide weekly balance and count its locations with shortages."""
    return aggregate_weekly_balances(
        fill_missing_days(read_table(spark, data_dir, "daily_balance"), as_of)
    )


def stock_transfers(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Propose stock transfers between locations to cover projected deficits before purchasing."""
    return plan_transfers(
        summarize_projection(
            projection(read_table(spark, data_dir, "daily_balance"), as_of)
        )
    )
