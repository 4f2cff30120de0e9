"""Stock coverage reports: days of supply, available-to-promise, excess and slow-moving stock."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockwright.clock import DEFAULT_AS_OF
from stockwright.functions import alias_columns
from stockwright.functions.horizon import day
from stockwright.functions.keys import SERIES_KEY, SERIES_DAY_KEY
from stockwright.functions.quantities import clamp_to_zero, money, qty, total
from stockwright.functions.stock import (
    FULL_SERIES_WINDOW,
    DATE_DESC_WINDOW,
    REVERSE_CUMULATIVE_WINDOW,
    REQUIREMENT,
    CUMULATIVE_WINDOW,
)
from stockwright.operators.balance import (
    count_days_at_or_below,
    counted_stock,
    fill_missing_days,
    summarize_projection,
    projection,
)
from stockwright.sources.extract import read_extract, read_table


def cover_days(filled_balance: DataFrame) -> DataFrame:
    """Count the subsequent days whose requirements are covered by each day's end balance.

    Expects the output of ``fill_missing_days``. Negative requirements count as 0, and receipts
    are ignored.
    """
    cumulative_df = filled_balance.selectExpr(
        *SERIES_DAY_KEY,
        "end_balance",
        f"{qty(f'sum({clamp_to_zero(REQUIREMENT)}) {CUMULATIVE_WINDOW}')} AS needed",
        f"count(*) {CUMULATIVE_WINDOW} AS day_number",
        f"count(*) {FULL_SERIES_WINDOW} AS day_count",
    )
    coverage_df = count_days_at_or_below(
        cumulative_df, "needed", "needed + end_balance", "last_covered"
    )
    return coverage_df.selectExpr(
        *SERIES_DAY_KEY,
        "end_balance",
        f"int({clamp_to_zero('last_covered - day_number')}) AS cover_days",
        "last_covered = day_count AS lasts_to_end",
    )


def compute_available_to_promise(projection_df: DataFrame) -> DataFrame:
    """Add each day's available-to-promise quantity and its increase over the previous day.

    The quantity is the minimum end balance from that day onward, floored at 0.
    """
    return projection_df.selectExpr(
        "*",
        f"{clamp_to_zero(f'min(end_balance) {REVERSE_CUMULATIVE_WINDOW}')} AS promisable_qty",
    ).selectExpr(
        "*",
        f"{qty(f'promisable_qty - lead(promisable_qty, 1, 0) {DATE_DESC_WINDOW}')} AS added_qty",
    )


def find_excess_stock(projection_df: DataFrame, material_sites: DataFrame) -> DataFrame:
    """Return series whose lowest projected balance exceeds their safety stock.

    ``excess_value`` is null when the unit cost is missing.
    """
    excess_expr = qty(f"lowest_balance - {clamp_to_zero('safety_stock')}")
    return (
        summarize_projection(projection_df)
        .join(material_sites, SERIES_KEY, "left")
        .selectExpr(
            *SERIES_KEY,
            "projected_days",
            "lowest_balance",
            f"{excess_expr} AS excess_qty",
            f"{money('excess_qty * unit_cost')} AS excess_value",
        )
        .filter("excess_qty > 0")
    )


def find_slow_moving_stock(
    stock: DataFrame, reservations: DataFrame, material_sites: DataFrame, as_of: date
) -> DataFrame:
    """Return series whose ``counted_stock`` exceeds withdrawals in the 12 months up to ``as_of``.

    Withdrawals are dated by their required date. ``last_used_date`` is not limited to that period.
    """
    in_trailing_year = f"required_date > add_months({day(as_of)}, -12)"
    consumption = (
        reservations.filter(f"withdrawn_qty > 0 AND required_date <= {day(as_of)}")
        .groupBy(SERIES_KEY)
        .agg(
            *alias_columns(
                yearly_qty=total(f"IF({in_trailing_year}, withdrawn_qty, NULL)"),
                last_used_date="max(required_date)",
            )
        )
    )
    return (
        stock.join(consumption, SERIES_KEY, "left")
        .fillna(0, "yearly_qty")
        .filter("stock_qty > yearly_qty")
        .join(material_sites, SERIES_KEY, "left")
        .selectExpr(
            *SERIES_KEY,
            "stock_qty",
            "yearly_qty",
            "last_used_date",
            f"{money('(stock_qty - yearly_qty) * unit_cost')} AS surplus_value",
        )
    )


def slow_moving_stock(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Report stock exceeding a year's production consumption, with its last-used date and value."""
    extract = read_extract(
        spark, data_dir, "daily_balance", "reservations", "material_sites"
    )
    stock = counted_stock(extract.daily_balance, as_of)
    return find_slow_moving_stock(
        stock, extract.reservations, extract.material_sites, as_of
    )


def days_of_supply(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Report how many days of future requirements each day's end balance covers."""
    return cover_days(
        fill_missing_days(read_table(spark, data_dir, "daily_balance"), as_of)
    )


def available_to_promise(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Report the daily available-to-promise (ATP) quantity, net of all later requirements."""
    return compute_available_to_promise(
        projection(read_table(spark, data_dir, "daily_balance"), as_of)
    )


def excess_stock(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Report each series' excess over safety stock at its lowest balance, valued at cost."""
    extract = read_extract(spark, data_dir, "daily_balance", "material_sites")
    return find_excess_stock(
        projection(extract.daily_balance, as_of), extract.material_sites
    )
