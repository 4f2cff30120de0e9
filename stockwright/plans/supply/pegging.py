"""Peg demand to supply, and derive production order readiness and sales order promise dates."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stockwright.clock import DEFAULT_AS_OF
from stockwright.functions import alias_columns
from stockwright.functions.demand import ORDER_KIND, ORDER_NO
from stockwright.functions.horizon import BUCKETS, day
from stockwright.functions.keys import (
    ITEM_KEY,
    RESERVATION_KEY,
    SERIES_KEY,
    SERIES_DAY_KEY,
    all_not_null,
)
from stockwright.functions.quantities import clamp_to_zero, qty
from stockwright.functions.stock import CUMULATIVE_WINDOW, SUPPLY
from stockwright.operators.balance import merge_duplicate_days
from stockwright.operators.joins import anti_join, lookup_join, union_by_name
from stockwright.operators.order_book import order_book
from stockwright.operators.ordered import in_order, running_sum
from stockwright.operators.production import outstanding_lines
from stockwright.session import run_concurrently
from stockwright.sources.extract import DEMAND_TABLES, Extract, read_extract
from stockwright.sources.workspace import stage

# At most one lot per day of the horizon, plus a sentinel lot for unmet demand.
MAX_LOTS = 31 * len(BUCKETS) + 1
# Date on which a line from ``allocate_lots_to_lines`` is fully supplied; null if it never is.
COMPLETION_DATE_EXPR = "element_at(lots, -1).supply_date"


def build_supply_lots(daily_balance: DataFrame, as_of: date) -> DataFrame:
    """Build a date-ordered ``lots`` array per series, with one lot per day of positive supply.

    Each lot spans the interval from ``low`` to ``high`` of cumulative supply. A final sentinel
    lot with a null date and upper bound represents unmet demand.
    """
    supply_expr = qty(f"{SUPPLY} + IF(balance_date = {day(as_of)}, opening_actual, 0)")
    lower_bound_expr = qty("supplied - supply")
    lot_expr = f"struct(balance_date AS supply_date, {lower_bound_expr} AS low, supplied AS high)"
    sentinel_lot_expr = f"struct(date(NULL) AS supply_date, max(supplied) AS low, {qty('NULL')} AS high)"
    sorted_lots_expr = f"sort_array(collect_list(IF(supply > 0, {lot_expr}, NULL)))"
    return (
        merge_duplicate_days(daily_balance, as_of)
        .selectExpr(*SERIES_DAY_KEY, f"{clamp_to_zero(supply_expr)} AS supply")
        .selectExpr("*", f"{qty(f'sum(supply) {CUMULATIVE_WINDOW}')} AS supplied")
        .groupBy(SERIES_KEY)
        .agg(
            *alias_columns(
                lots=f"concat({sorted_lots_expr}, array({sentinel_lot_expr}))"
            )
        )
    )


def allocate_lots_to_lines(
    lines: DataFrame, id_columns: list[str], lots: DataFrame
) -> DataFrame:
    """Allocate the ``lots`` from ``build_supply_lots`` to demand ``lines``.

    Lines are queued by required date and ``id_columns``, and each is filled before the next, even
    from supply that arrives late. A line therefore consumes the interval from ``queue_start`` to
    ``queue_end`` of its series' cumulative supply. Lines with no required date or no matching
    series in ``lots`` are dropped. Skewed series are split up for the running sum and the join.
    """
    valid_lines = lines.filter(all_not_null([*SERIES_KEY, "required_date"]))
    demand_queue, lots = run_concurrently(
        lines.sparkSession,
        partial(
            in_order,
            valid_lines,
            SERIES_KEY,
            ["required_date", *id_columns],
            queued=running_sum("open_qty"),
        ),
        partial(stage, lots),
    )
    # Offsets beyond total supply are equivalent, so cap them to avoid overflowing the quantity type.
    queue_start_expr = qty("least(queued - open_qty, element_at(lots, -1).low)")
    first_lot_exprs = _build_lot_search_exprs("<= queue_start", "first_lot")
    last_lot_exprs = _build_lot_search_exprs("< queue_end", "last_lot")
    allocated_lots_expr = "slice(lots, first_lot, last_lot - first_lot + 1)"
    return (
        lookup_join(demand_queue, lots, SERIES_KEY, "inner")
        .select(
            "*",
            *alias_columns(
                queue_start=queue_start_expr, queue_end=qty("queue_start + open_qty")
            ),
        )
        .selectExpr("*", *first_lot_exprs, *last_lot_exprs)
        .selectExpr(
            *lines.columns, "queue_start", "queue_end", f"{allocated_lots_expr} AS lots"
        )
    )


def _build_lot_search_exprs(comparison: str, output_column: str) -> list[str]:
    """Build chained binary search expressions for the last lot whose ``low`` meets ``comparison``."""
    index_expr, exprs = "0", []
    for bit in reversed(range(MAX_LOTS.bit_length())):
        condition = f"get(lots, {index_expr} + {2**bit - 1}).low {comparison}"
        column = f"{output_column}_{bit}" if bit else output_column
        exprs.append(f"{index_expr} + IF({condition}, {2**bit}, 0) AS {column}")
        index_expr = column
    return exprs


def peg_reservations(
    reservations: DataFrame, daily_balance: DataFrame, as_of: date
) -> DataFrame:
    """Return one row per reservation and supply date. Unmet demand has a null supply date."""
    lines = outstanding_lines(reservations).selectExpr(
        "reservation_id", *SERIES_KEY, "required_date", "open_qty"
    )
    days_late_expr = clamp_to_zero("datediff(supply_date, required_date)")
    return (
        allocate_lots_to_lines(
            lines, RESERVATION_KEY, build_supply_lots(daily_balance, as_of)
        )
        .selectExpr("*", "inline_outer(lots)")
        .selectExpr(
            "reservation_id",
            "supply_date",
            *SERIES_KEY,
            f"{qty('least(high, queue_end) - greatest(low, queue_start)')} AS qty",
            f"nvl2(supply_date, {days_late_expr}, NULL) AS days_late",
        )
    )


def compute_order_readiness(
    reservations: DataFrame, daily_balance: DataFrame, as_of: date
) -> DataFrame:
    """Return each order's short and late line counts and the date its last component arrives.

    ``ready_date`` is null if any line is never fully supplied.
    """
    lines = outstanding_lines(reservations).selectExpr(
        "reservation_id",
        *SERIES_KEY,
        "required_date",
        "open_qty",
        f"{ORDER_KIND} AS order_kind",
        f"{ORDER_NO} AS order_no",
    )
    return (
        allocate_lots_to_lines(
            lines, RESERVATION_KEY, build_supply_lots(daily_balance, as_of)
        )
        .selectExpr("*", f"{COMPLETION_DATE_EXPR} AS complete_date")
        .groupBy("order_kind", "order_no")
        .agg(
            *alias_columns(
                line_count="count(*)",
                short_lines="count_if(complete_date IS NULL)",
                late_lines="count_if(complete_date > required_date)",
                need_date="min(required_date)",
                ready_date="IF(count(complete_date) = count(*), max(complete_date), NULL)",
            )
        )
    )


def compute_promise_dates(extract: Extract, as_of: date) -> DataFrame:
    """Return the date each order book line can ship in full, or null if supply runs out first.

    Sales lines share one queue with reservations and take priority on the same required date.
    ``status`` is on_time, late, short, or untracked if the series has no daily balance data.
    """
    sales_lines = stage(
        order_book(extract).selectExpr(
            *ITEM_KEY, *SERIES_KEY, "schedule_date AS required_date", "open_qty"
        )
    )
    production_lines = outstanding_lines(extract.reservations).selectExpr(
        *RESERVATION_KEY, *SERIES_KEY, "required_date", "open_qty"
    )
    lots = build_supply_lots(extract.daily_balance, as_of)
    tracked_lines = (
        allocate_lots_to_lines(
            union_by_name([sales_lines, production_lines]),
            [*RESERVATION_KEY, *ITEM_KEY],
            lots,
        )
        .filter("order_id IS NOT NULL")
        .selectExpr(
            *sales_lines.columns,
            f"{COMPLETION_DATE_EXPR} AS complete_date",
            "true AS tracked",
        )
    )
    return union_by_name(
        [tracked_lines, anti_join(sales_lines, lots, SERIES_KEY)]
    ).selectExpr(
        *ITEM_KEY,
        "required_date AS schedule_date",
        *SERIES_KEY,
        "open_qty",
        "IF(complete_date < required_date, required_date, complete_date) AS promised_date",
        "datediff(promised_date, required_date) AS days_late",
        """CASE
            WHEN days_late = 0 THEN 'on_time'
            WHEN days_late > 0 THEN 'late'
            WHEN tracked THEN 'short'
            ELSE 'untracked'
        END AS status""",
    )


def sales_order_promises(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Report when each open sales line can ship, accounting for earlier production demand."""
    return compute_promise_dates(
        read_extract(spark, data_dir, *DEMAND_TABLES, "daily_balance"), as_of
    )


def reservation_pegging(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Peg each open reservation to stock or receipts, earliest required date first.

    Only series with a daily balance are included. ``days_late`` is the number of days by which
    each pegged quantity misses its required date.
    """
    extract = read_extract(spark, data_dir, "reservations", "daily_balance")
    return peg_reservations(extract.reservations, extract.daily_balance, as_of)


def order_readiness(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Report which production orders are ready to start, delayed or short of material."""
    extract = read_extract(spark, data_dir, "reservations", "daily_balance")
    return compute_order_readiness(extract.reservations, extract.daily_balance, as_of)
