"""Shortage reports: episodes, ranking by value, history and sensitivity to supply delays."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from stockwright.clock import DEFAULT_AS_OF
from stockwright.functions import alias_columns
from stockwright.functions.horizon import day
from stockwright.functions.keys import SERIES_KEY, SERIES_DAY_KEY
from stockwright.functions.quantities import agreed, money, qty
from stockwright.functions.stock import DATE_WINDOW, NET_FLOW, CUMULATIVE_WINDOW
from stockwright.operators.balance import (
    OUTLOOK_AGGREGATES,
    fill_missing_days,
    summarize_projection,
    projection,
    filter_from_planning_date,
)
from stockwright.sources.extract import read_extract, read_table


def find_shortage_episodes(projection_df: DataFrame) -> DataFrame:
    """Return one row per run of consecutive days with a negative end balance."""
    return (
        projection_df.selectExpr(
            "*",
            f"count_if(end_balance >= 0) {CUMULATIVE_WINDOW} AS episode",
            f"lead(balance_date) {DATE_WINDOW} IS NOT NULL AS has_next_day",
        )
        .filter("end_balance < 0")
        .groupBy(*SERIES_KEY, "episode")
        .agg(
            *alias_columns(
                first_date="min(balance_date)",
                last_date="max(balance_date)",
                days="int(count(*))",
                worst_balance="min(end_balance)",
                worst_date="min(struct(end_balance, balance_date)).balance_date",
                recovered="bool_and(has_next_day)",
            )
        )
        .drop("episode")
    )


def rank_shortages_by_value(
    projection_df: DataFrame, material_sites: DataFrame, top: int
) -> DataFrame:
    """Return the ``top`` shortages per location, ranked by peak value, first date and material.

    Spark applies the window limit within each task before the shuffle, so a large location is
    never fully sorted in a single task.
    """
    rank_expr = (
        "row_number() OVER"
        " (PARTITION BY location ORDER BY short_value DESC, first_short_date, material)"
    )
    return (
        summarize_projection(projection_df.filter("end_balance < 0"))
        .join(material_sites, SERIES_KEY, "left")
        .selectExpr(
            *SERIES_KEY,
            "first_short_date",
            "-lowest_balance AS short_qty",
            f"{money('short_qty * coalesce(unit_cost, 0)')} AS short_value",
        )
        .selectExpr("location", f"{rank_expr} AS position", "* EXCEPT (location)")
        .filter(f"position <= {top}")
    )


def replay_outlooks(
    daily_balance: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Replay ``summarize_projection`` for each planning date in ``start_date..end_date``.

    All replays share one running sum of net flows: a replay's balance is that sum plus an offset
    derived from its own stock count. A new segment (``stretch``) starts at each date gap or null
    net flow, and a replay runs to the end of the segment in which it starts.
    """
    is_contiguous = f"net IS NOT NULL AND lag(balance_date) {DATE_WINDOW} = date_sub(balance_date, 1)"
    replay_start_expr = f"struct(balance_date AS planning_date, {qty('counted_end - flow_so_far')} AS shift)"
    segment_replays_expr = (
        f"collect_list(IF(balance_date <= {day(end_date)} AND counted_end IS NOT NULL, {replay_start_expr}, NULL))"
        " OVER (PARTITION BY location, material, stretch)"
    )
    return (
        filter_from_planning_date(daily_balance, start_date)
        .selectExpr(
            *SERIES_DAY_KEY,
            f"{NET_FLOW} AS net",
            f"{qty('opening_actual + net')} AS counted_end",
        )
        .groupBy(SERIES_DAY_KEY)
        .agg(*alias_columns(net=agreed("net"), counted_end=agreed("counted_end")))
        .selectExpr(
            "*",
            f"{qty(f'coalesce(sum(net) {CUMULATIVE_WINDOW}, 0)')} AS flow_so_far",
            f"({is_contiguous}) IS NOT TRUE AS begins",
        )
        .selectExpr("*", f"count_if(begins) {CUMULATIVE_WINDOW} AS stretch")
        .selectExpr(*SERIES_DAY_KEY, "flow_so_far", f"{segment_replays_expr} AS starts")
        .selectExpr(*SERIES_DAY_KEY, "flow_so_far", "inline(starts)")
        .filter("planning_date <= balance_date")
        .selectExpr("*", f"{qty('flow_so_far + shift')} AS end_balance")
        .groupBy("planning_date", *SERIES_KEY)
        .agg(*alias_columns(**OUTLOOK_AGGREGATES))
    )


def simulate_transit_delays(
    filled_balance: DataFrame, delays: Sequence[int]
) -> DataFrame:
    """Return the series that gain shortage days under each delay to in-transit stock.

    Expects the output of ``fill_missing_days``. A delay of n days reduces a balance by the
    quantity due in the last n days, so all scenarios are derived from one running sum.
    """
    delays = sorted(set(delays))
    delayed_balance_exprs = [
        f"{qty(f'end_balance - arrived + lag(arrived, {delay}, 0) {DATE_WINDOW}')} AS end_{delay}"
        for delay in delays
    ]
    stack_args = ", ".join(f"{delay}, end_{delay}" for delay in delays)
    return (
        filled_balance.selectExpr(
            "*", f"{qty(f'sum(in_transit) {CUMULATIVE_WINDOW}')} AS arrived"
        )
        .selectExpr(
            *SERIES_DAY_KEY, "end_balance < 0 AS short_anyway", *delayed_balance_exprs
        )
        .selectExpr(
            "*", f"stack({len(delays)}, {stack_args}) AS (delay_days, end_balance)"
        )
        .groupBy(*SERIES_KEY, "delay_days")
        .agg(
            *alias_columns(
                base_short_days="int(count_if(short_anyway))",
                short_days="int(count_if(end_balance < 0))",
                first_short_date=OUTLOOK_AGGREGATES["first_short_date"],
                lowest_balance=OUTLOOK_AGGREGATES["lowest_balance"],
            )
        )
        .filter("short_days > base_short_days")
    )


def shortage_episodes(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Report each projected shortage's date range, lowest balance and whether stock recovers."""
    return find_shortage_episodes(
        projection(read_table(spark, data_dir, "daily_balance"), as_of)
    )


def expedite_list(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    days_ahead: int = 30,
    top: int = 20,
) -> DataFrame:
    """List each location's top near-term shortages for buyers to expedite, highest value first."""
    extract = read_extract(spark, data_dir, "daily_balance", "material_sites")
    near_term_balance = extract.daily_balance.filter(
        f"balance_date <= {day(as_of + timedelta(days_ahead))}"
    )
    return rank_shortages_by_value(
        projection(near_term_balance, as_of), extract.material_sites, top
    )


def shortage_history(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF, replays: int = 15
) -> DataFrame:
    """Report each series' lowest balance and first shortage as of each recent day's stock count."""
    daily_balance = read_table(spark, data_dir, "daily_balance")
    return replay_outlooks(daily_balance, as_of - timedelta(replays - 1), as_of)


def late_supply_impact(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    delays: Sequence[int] = (3, 7, 14),
) -> DataFrame:
    """Stress-test stock against transport delays and list the affected series.

    Receipts delayed past the last day of a series are treated as never arriving.
    """
    return simulate_transit_delays(
        fill_missing_days(read_table(spark, data_dir, "daily_balance"), as_of), delays
    )
