"""Audits of the daily balance table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockwright.clock import DEFAULT_AS_OF
from stockwright.functions import alias_columns
from stockwright.functions.horizon import day
from stockwright.functions.keys import SERIES_KEY, SERIES_DAY_KEY, all_not_null
from stockwright.functions.quantities import agreed, disputed, total
from stockwright.functions.stock import NET_FLOW, CUMULATIVE_WINDOW, days_since
from stockwright.operators.balance import stock_count_variances, daily_balance_deltas
from stockwright.operators.joins import lookup_join
from stockwright.sources.extract import read_table


def find_first_chain_breaks(daily_balance: DataFrame, as_of: date) -> DataFrame:
    """Return the date, reason and affected row count of each series' first balance chain break."""
    # Every day before the first break is valid, so the count of valid days gives its date offset.
    break_date = f"date_add({day(as_of)}, int(sound_days))"
    reason = f"""CASE
        WHEN {break_date} < balance_date THEN IF(sound_days = 0, 'no_anchor', 'gap')
        WHEN has_null THEN 'null_value'
        ELSE 'conflict'
    END"""
    return (
        daily_balance_deltas(daily_balance, as_of)
        .selectExpr(
            "*",
            f"count(step) {CUMULATIVE_WINDOW} - int(step IS NOT NULL) AS sound_days",
        )
        .filter(f"step IS NULL OR sound_days < {days_since(as_of)}")
        .groupBy(SERIES_KEY)
        .agg(
            *alias_columns(
                break_date=f"min({break_date})",
                reason=f"min_by({reason}, balance_date)",
                affected_rows="sum(row_count)",
            )
        )
    )


def count_stale_balances(daily_balance: DataFrame, as_of: date) -> DataFrame:
    """Count rows per date whose stored balances violate the carry-forward or end balance rule.

    A start balance must equal every end balance of the previous day. Comparisons are null-safe.
    """
    balances = daily_balance.filter(all_not_null(SERIES_DAY_KEY))
    previous_day = balances.groupBy(
        *SERIES_KEY, *alias_columns(balance_date="date_add(balance_date, 1)")
    ).agg(
        *alias_columns(
            prior_end=agreed("end_balance"), prior_disputed=disputed("end_balance")
        )
    )
    opening_balance = f"IF(balance_date <= {day(as_of)}, opening_actual, start_balance)"
    start_mismatch = (
        "prior_disputed OR (NOT prior_disputed AND NOT start_balance <=> prior_end)"
    )
    flagged = balances.selectExpr(
        *SERIES_DAY_KEY,
        "start_balance",
        f"NOT end_balance <=> {opening_balance} + {NET_FLOW} AS bad_end",
    )
    return (
        lookup_join(flagged, previous_day, SERIES_DAY_KEY)
        .groupBy("balance_date")
        .agg(
            *alias_columns(
                row_count="count(*)",
                no_prior_rows="count_if(prior_disputed IS NULL)",
                bad_start_rows=f"count_if({start_mismatch})",
                bad_end_rows="count_if(bad_end)",
            )
        )
    )


def variance_summary(variances: DataFrame) -> DataFrame:
    """Summarize ``stock_count_variances`` per series: frequency, totals and date of the largest."""
    max_variance_date = "min(IF(variance <> 0, struct(-abs(variance), balance_date), NULL)).balance_date"
    return variances.groupBy(SERIES_KEY).agg(
        *alias_columns(
            compared_days="int(count(*))",
            off_days="int(count_if(variance <> 0))",
            net_variance=total("variance"),
            abs_variance=total("abs(variance)"),
            worst_date=max_variance_date,
        )
    )


def balance_chain_breaks(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Report the first day to repair in each series whose balances would otherwise become null.

    Reasons are no_anchor (no row on the planning date), gap, null_value and conflict.
    """
    return find_first_chain_breaks(read_table(spark, data_dir, "daily_balance"), as_of)


def stored_balance_audit(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count stored start and end balances per date that do not reconcile with the table's data."""
    return count_stale_balances(read_table(spark, data_dir, "daily_balance"), as_of)


def stock_count_variance(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Report the variance between physical counts and expected stock for each series."""
    return variance_summary(
        stock_count_variances(read_table(spark, data_dir, "daily_balance"), as_of)
    )
