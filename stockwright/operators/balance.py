"""Line of balance: counted stock rolled forward through each day's flows.

The day-to-day recurrence is a running sum. Rows are first aggregated to one per series and day,
so a window partition is bounded by the number of calendar days, regardless of duplicates.
Only series known to have at most ``MAX_SERIES_ROWS`` rows are sorted without pre-aggregation.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from stockwright.functions import alias_columns
from stockwright.functions.horizon import day, in_horizon
from stockwright.functions.keys import SERIES_KEY, SERIES_DAY_KEY, all_not_null
from stockwright.functions.quantities import agreed, clamp_to_zero, disputed, qty
from stockwright.functions.stock import (
    DATE_WINDOW,
    PRECEDING_ROWS_WINDOW,
    QUANTITY_COLUMNS,
    FLOW_COLUMNS,
    NET_FLOW,
    PRECEDING_DATES_WINDOW,
    SAME_DATE_WINDOW,
    CUMULATIVE_WINDOW,
    days_since,
    step,
)
from stockwright.operators.joins import lookup_join
from stockwright.operators.updates import update_where

CONFLICT_MESSAGE = "Conflicting end balances for location %s, material %s on %s"

# A series with more rows than this is treated as skewed and split across tasks.
MAX_SERIES_ROWS = 20_000

# Aggregates that summarize the projected days of a series.
OUTLOOK_AGGREGATES = {
    "projected_days": "int(count(*))",
    "lowest_balance": "min(end_balance)",
    "first_short_date": "min(IF(end_balance < 0, balance_date, NULL))",
}


def filter_from_planning_date(daily_balance: DataFrame, as_of: date) -> DataFrame:
    """Keep rows with a non-null series key that are dated on or after the planning date."""
    return daily_balance.filter(
        f"{all_not_null(SERIES_KEY)} AND balance_date >= {day(as_of)}"
    )


def daily_balance_deltas(daily_balance: DataFrame, as_of: date) -> DataFrame:
    """Aggregate to one row per series and day, starting at the planning date.

    ``step`` is the day's balance delta, or null if its rows contain a null or conflict.
    """
    return (
        filter_from_planning_date(daily_balance, as_of)
        .selectExpr(*SERIES_DAY_KEY, f"{step(as_of)} AS step")
        .groupBy(SERIES_DAY_KEY)
        .agg(
            *alias_columns(
                step=agreed("step"),
                disputed=disputed("step"),
                has_null="count(step) < count(*)",
                row_count="count(*)",
            )
        )
    )


def close_planning_day(daily_balance: DataFrame, as_of: date) -> DataFrame:
    """Set the planning date's end balance from its stock count, keeping its start balance."""
    return update_where(
        daily_balance,
        f"balance_date = {day(as_of)}",
        end_balance=f"opening_actual + {NET_FLOW}",
    )


def close_later_days(daily_balance: DataFrame, as_of: date) -> DataFrame:
    """Set the end balance of every day after the planning date from its start balance."""
    return update_where(
        daily_balance,
        f"balance_date > {day(as_of)}",
        end_balance=f"start_balance + {NET_FLOW}",
    )


def split_skewed_series(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into series that fit in one task and skewed series that do not.

    Key comparison is null-safe. At most one key per ``MAX_SERIES_ROWS`` rows is broadcast.
    """
    row_counts = df.groupBy(SERIES_KEY).agg(*alias_columns(row_count="count(*)"))
    skewed_keys = broadcast(
        row_counts.filter(f"row_count > {MAX_SERIES_ROWS}").select(SERIES_KEY)
    )
    return (
        lookup_join(df, skewed_keys, SERIES_KEY, "anti", nulls_match=True),
        lookup_join(df, skewed_keys, SERIES_KEY, "semi", nulls_match=True),
    )


def roll_forward(daily_balance: DataFrame, as_of: date) -> DataFrame:
    """Recompute balances from the planning date onward, preserving every input row.

    A day's start balance is the previous calendar day's end balance, so one missing day or null
    makes all later balances of the series null. Duplicate days are allowed if their end balances
    match. If they conflict and the next day depends on them, the job fails with an error that
    identifies the series and day.
    """
    is_future = f"balance_date > {day(as_of)}"
    history = daily_balance.filter(f"NOT {is_future} OR balance_date IS NULL")
    planning_rows = daily_balance.filter(f"balance_date >= {day(as_of)}").drop(
        "start_balance"
    )
    non_skewed, skewed = split_skewed_series(planning_rows)
    skewed_with_starts = lookup_join(
        skewed, _start_balances(skewed, as_of), SERIES_DAY_KEY
    )
    future = (
        _with_start_balances(non_skewed, as_of)
        .unionByName(skewed_with_starts)
        .filter(is_future)
    )
    return close_planning_day(history, as_of).unionByName(
        close_later_days(future, as_of)
    )


def _start_balance(as_of: date) -> str:
    """Build the start balance expression: the sum of earlier deltas, provided none is missing."""
    previous_day = "date_sub(balance_date, 1)"
    message = f"format_string('{CONFLICT_MESSAGE}', location, material, string({previous_day}))"
    invalid_days = f"{days_since(as_of)} - _sound_days"
    return f"""CASE
        WHEN {invalid_days} = 0 THEN {qty("_carried")}
        WHEN {invalid_days} = 1 AND _disputed_day = {previous_day} THEN raise_error({message})
    END AS start_balance"""


def _start_balances(daily_balance: DataFrame, as_of: date) -> DataFrame:
    """Compute one start balance per series and day. Scales to series of any size."""
    return (
        daily_balance_deltas(daily_balance, as_of)
        .selectExpr(
            *SERIES_DAY_KEY,
            f"sum(step) {PRECEDING_ROWS_WINDOW} AS _carried",
            f"count(step) {PRECEDING_ROWS_WINDOW} AS _sound_days",
            f"lag(IF(disputed, balance_date, NULL)) {DATE_WINDOW} AS _disputed_day",
        )
        .selectExpr(*SERIES_DAY_KEY, _start_balance(as_of))
    )


def _with_start_balances(df: DataFrame, as_of: date) -> DataFrame:
    """Add start balances in one shuffle. Only the first row of each day contributes its delta."""
    is_consistent = "_steps = _rows AND _lowest = _highest"
    daily_delta = f"IF(_opens_day AND {is_consistent}, _step, NULL)"
    same_day_exprs = {
        "_rows": f"count(*) {SAME_DATE_WINDOW}",
        "_steps": f"count(_step) {SAME_DATE_WINDOW}",
        "_lowest": f"min(_step) {SAME_DATE_WINDOW}",
        "_highest": f"max(_step) {SAME_DATE_WINDOW}",
        "_opens_day": f"NOT balance_date <=> lag(balance_date) {DATE_WINDOW}",
    }
    conflict_date = f"IF(_steps > 0 AND NOT ({is_consistent}), balance_date, NULL)"
    preceding_days_exprs = {
        "_carried": f"sum({daily_delta}) {PRECEDING_DATES_WINDOW}",
        "_sound_days": f"count({daily_delta}) {PRECEDING_DATES_WINDOW}",
        "_disputed_day": f"max({conflict_date}) {PRECEDING_DATES_WINDOW}",
    }
    return (
        df.selectExpr(
            "*", f"IF({all_not_null(SERIES_KEY)}, {step(as_of)}, NULL) AS _step"
        )
        .select("*", *alias_columns(**same_day_exprs))
        .select("*", *alias_columns(**preceding_days_exprs))
        .selectExpr("*", _start_balance(as_of))
        .drop("_step", *same_day_exprs, *preceding_days_exprs)
    )


def projection(daily_balance: DataFrame, as_of: date) -> DataFrame:
    """Project ``end_balance`` per series and day until a missing, null or conflicting day."""
    return (
        daily_balance_deltas(daily_balance, as_of)
        .filter("step IS NOT NULL")
        .selectExpr(
            *SERIES_DAY_KEY,
            f"{qty(f'sum(step) {CUMULATIVE_WINDOW}')} AS end_balance",
            f"count(*) {CUMULATIVE_WINDOW} AS sound_days",
        )
        .filter(f"sound_days = {days_since(as_of)} + 1")
        .drop("sound_days")
    )


def summarize_projection(projected: DataFrame) -> DataFrame:
    """Return the day count, minimum balance and first shortage date of each projected series."""
    return projected.groupBy(SERIES_KEY).agg(*alias_columns(**OUTLOOK_AGGREGATES))


def merge_duplicate_days(daily_balance: DataFrame, as_of: date) -> DataFrame:
    """Deduplicate by series and day within the horizon, taking each quantity's max (0 if null)."""
    return (
        filter_from_planning_date(daily_balance, as_of)
        .filter(in_horizon("balance_date", as_of))
        .groupBy(SERIES_DAY_KEY)
        .agg(
            *alias_columns(
                **{column: f"coalesce(max({column}), 0)" for column in QUANTITY_COLUMNS}
            )
        )
    )


def fill_missing_days(daily_balance: DataFrame, as_of: date) -> DataFrame:
    """Return balances for every calendar day from the planning date to each series' last day.

    Nulls and missing days count as 0. Each stored day is exploded to fill the gap before it,
    which avoids a join against a calendar table.
    """
    return (
        merge_duplicate_days(daily_balance, as_of)
        .selectExpr(
            *SERIES_KEY,
            *FLOW_COLUMNS,
            "balance_date AS stored_date",
            f"lag(date_add(balance_date, 1), 1, {day(as_of)}) {DATE_WINDOW} AS first_date",
            f"{qty(f'sum({step(as_of)}) {CUMULATIVE_WINDOW}')} AS stored_end",
        )
        .selectExpr(
            "*",
            f"{qty(f'stored_end - {NET_FLOW}')} AS start_balance",
            "explode(sequence(datediff(stored_date, first_date), 0)) AS days_before",
        )
        .selectExpr(
            *SERIES_KEY,
            "date_sub(stored_date, days_before) AS balance_date",
            *(f"IF(days_before > 0, 0, {flow}) AS {flow}" for flow in FLOW_COLUMNS),
            "start_balance",
            "IF(days_before > 0, start_balance, stored_end) AS end_balance",
            "days_before > 0 AS filled",
        )
    )


def count_days_at_or_below(
    days: DataFrame, level: str, threshold: str, output_column: str
) -> DataFrame:
    """For each day, count the days in its series whose ``level`` is at most its ``threshold``.

    Levels and thresholds are stacked and sorted together, so a running count replaces a
    quadratic self-join. Days with a null threshold are dropped from the result.
    """
    running_count = (
        "count_if(NOT _is_limit) OVER"
        " (PARTITION BY location, material ORDER BY _mark, _is_limit ROWS UNBOUNDED PRECEDING)"
    )
    return (
        days.selectExpr(
            "*",
            f"stack(2, {level}, false, {qty(threshold)}, true) AS (_mark, _is_limit)",
        )
        .filter("_mark IS NOT NULL")
        .selectExpr("*", f"int({running_count}) AS {output_column}")
        .filter("_is_limit")
        .drop("_mark", "_is_limit")
    )


def counted_stock(daily_balance: DataFrame, as_of: date) -> DataFrame:
    """Return ``stock_qty`` per series: its max stock count on the planning date, floored at 0."""
    return (
        daily_balance.filter(
            f"{all_not_null(SERIES_KEY)} AND balance_date = {day(as_of)}"
        )
        .groupBy(SERIES_KEY)
        .agg(*alias_columns(stock_qty=clamp_to_zero("max(opening_actual)")))
    )


def stock_count_variances(daily_balance: DataFrame, as_of: date) -> DataFrame:
    """Compute ``variance`` per series and past day: stock count minus the prior day's end balance.

    A day is skipped unless both quantities have exactly one distinct non-null value.
    """

    def unique_or_null(column: str) -> str:
        return f"IF(min({column}) = max({column}), min({column}), NULL)"

    return (
        daily_balance.filter(
            f"{all_not_null(SERIES_KEY)} AND balance_date <= {day(as_of)}"
        )
        .groupBy(SERIES_DAY_KEY)
        .agg(
            *alias_columns(
                counted=unique_or_null("opening_actual"),
                ended=unique_or_null("end_balance"),
            )
        )
        .selectExpr(
            *SERIES_DAY_KEY,
            f"{qty(f'counted - lag(ended) {DATE_WINDOW}')} AS variance",
            f"datediff(balance_date, lag(balance_date) {DATE_WINDOW}) AS days_apart",
        )
        .filter("days_apart = 1 AND variance IS NOT NULL")
        .drop("days_apart")
    )
