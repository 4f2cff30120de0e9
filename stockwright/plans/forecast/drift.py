"""Measure forecast drift between consecutive snapshots."""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from stockwright.functions import alias_columns
from stockwright.functions.horizon import bucket_start, day, in_horizon
from stockwright.functions.keys import DEMAND_KEY
from stockwright.functions.quantities import clamp_to_zero, total
from stockwright.operators.forecast import unpivot_horizon
from stockwright.operators.joins import union_by_name
from stockwright.plans.forecast.backfill import DEFAULT_DATES, forecast_backfill


def compare_snapshots(history: DataFrame, planning_dates: Sequence[date]) -> DataFrame:
    """Compare each snapshot with the previous one, per location: old + raised - lowered = new.

    Cells are compared by calendar month where the two horizons overlap. Past months are rolled
    into the current month, where the newer snapshot reports them as backlog.
    """
    date_pairs = list(pairwise(sorted(set(planning_dates))))
    if not date_pairs:
        raise ValueError("Comparing snapshots needs at least two planning dates")

    def align_snapshot(
        older: date, newer: date, snapshot_date: date, qty_column: str
    ) -> DataFrame:
        month = f"greatest({bucket_start('bucket', snapshot_date)}, {bucket_start(0, newer)})"
        return (
            unpivot_horizon(history.filter(f"planning_date = {day(snapshot_date)}"))
            .filter(f"qty > 0 AND {in_horizon(month, older)}")
            .select(
                *DEMAND_KEY,
                *alias_columns(
                    planning_date=day(newer), month=month, **{qty_column: "qty"}
                ),
            )
        )

    aligned_snapshots = [
        align_snapshot(older, newer, older, "old_qty") for older, newer in date_pairs
    ]
    aligned_snapshots += [
        align_snapshot(older, newer, newer, "new_qty") for older, newer in date_pairs
    ]
    return (
        union_by_name(aligned_snapshots)
        .groupBy("planning_date", *DEMAND_KEY, "month")
        .agg(*alias_columns(old_qty=total("old_qty"), new_qty=total("new_qty")))
        .groupBy("planning_date", "location")
        .agg(
            *alias_columns(
                changed_cells="count_if(old_qty <> new_qty)",
                old_qty=total("old_qty"),
                raised_qty=total(clamp_to_zero("new_qty - old_qty")),
                lowered_qty=total(clamp_to_zero("old_qty - new_qty")),
                new_qty=total("new_qty"),
            )
        )
    )


def forecast_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    planning_dates: Sequence[date] = DEFAULT_DATES,
) -> DataFrame:
    """Measure forecast drift per location between consecutive planning dates.

    Existing snapshots are reused, and missing ones are backfilled first.
    """
    history = forecast_backfill(spark, data_dir, output_dir, planning_dates)
    return compare_snapshots(history, planning_dates)
