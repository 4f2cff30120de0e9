"""Reservation change log, ordered by ``change_id`` rather than by timestamp or arrival order."""

from pyspark.sql import DataFrame

from stockwright.functions import alias_columns
from stockwright.operators.joins import anti_join, union_by_name
from stockwright.sources.schemas import RESERVATION_COLUMNS

IS_INSERT = "op = 'I'"
IS_DELETE = "op = 'D'"


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the change with the highest id per reservation. ``removed`` flags deletes."""
    change_struct = (
        f"struct(change_id, {IS_DELETE} AS removed, {', '.join(RESERVATION_COLUMNS)})"
    )
    return (
        changes.groupBy("reservation_id")
        .agg(*alias_columns(latest=f"max_by({change_struct}, change_id)"))
        .selectExpr("reservation_id", "latest.*")
    )


def apply_changes(reservations: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the full change log to the reservations and return their final state."""
    upserts = (
        get_latest_changes(changes).filter("NOT removed").drop("change_id", "removed")
    )
    return union_by_name(
        [anti_join(reservations, changes, ["reservation_id"]), upserts]
    )
