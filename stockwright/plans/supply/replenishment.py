"""Single-level replenishment planning from projected stock balances."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockwright.clock import DEFAULT_AS_OF
from stockwright.functions.horizon import day
from stockwright.functions.keys import SERIES_KEY
from stockwright.functions.quantities import clamp_to_zero, qty
from stockwright.functions.stock import FULL_SERIES_WINDOW, CUMULATIVE_WINDOW
from stockwright.operators.balance import count_days_at_or_below, fill_missing_days
from stockwright.operators.lot_sizing import planned_orders
from stockwright.sources.extract import read_extract


def find_mistimed_receipts(
    daily_balance: DataFrame, material_sites: DataFrame, as_of: date
) -> DataFrame:
    """Return in-transit receipts whose due date differs from their need date.

    ``daily_balance`` is the output of ``fill_missing_days``. A receipt's need date is the first
    day that would end below safety stock without it and all later receipts. Equivalently, it is
    the first day on which the shortfall exceeds the sum of earlier receipts.
    """
    shortfall = qty(f"{clamp_to_zero('safety_stock')} - end_balance + arrived")
    running_totals = (
        daily_balance.selectExpr(
            "*", f"{qty(f'sum(in_transit) {CUMULATIVE_WINDOW}')} AS arrived"
        )
        .join(material_sites, SERIES_KEY, "left")
        .selectExpr(
            *SERIES_KEY,
            "balance_date AS due_date",
            "in_transit AS qty",
            "IF(in_transit > 0, arrived - in_transit, NULL) AS earlier_receipts",
            f"max({shortfall}) {CUMULATIVE_WINDOW} AS worst_shortfall",
            f"count(*) {FULL_SERIES_WINDOW} AS day_count",
        )
    )
    return (
        count_days_at_or_below(
            running_totals, "worst_shortfall", "earlier_receipts", "carried"
        )
        .selectExpr(
            *SERIES_KEY,
            "due_date",
            "qty",
            f"IF(carried < day_count, date_add({day(as_of)}, carried), NULL) AS need_date",
            """CASE
                WHEN need_date IS NULL THEN 'cancel'
                WHEN need_date < due_date THEN 'expedite'
                WHEN need_date > due_date THEN 'defer'
            END AS action""",
        )
        .filter("action IS NOT NULL")
    )


def receipt_reschedules(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """List the in-transit receipts to expedite, defer or cancel before placing new orders."""
    extract = read_extract(spark, data_dir, "daily_balance", "material_sites")
    daily_balance = fill_missing_days(extract.daily_balance, as_of)
    return find_mistimed_receipts(daily_balance, extract.material_sites, as_of)


def replenishment_plan(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Plan order dates and quantities that keep every closing balance at or above safety stock.

    An order that should already have been released is marked overdue but keeps its due date.
    """
    extract = read_extract(spark, data_dir, "daily_balance", "material_sites")
    daily_balance = fill_missing_days(extract.daily_balance, as_of)
    return planned_orders(daily_balance, extract.material_sites, as_of)
