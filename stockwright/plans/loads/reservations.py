"""Jobs that build current reservations and their SCD Type 2 history from the change log."""

from pyspark.sql import DataFrame, SparkSession

from stockwright.functions.keys import RESERVATION_KEY
from stockwright.operators.changes import IS_DELETE, get_latest_changes
from stockwright.operators.joins import semi_join, anti_join, union_by_name
from stockwright.operators.ordered import (
    assign_range_partitions,
    lead,
    with_window_measures,
    lag,
    running_sum,
)
from stockwright.sources.extract import read_extract
from stockwright.sources.schemas import RESERVATION_COLUMNS
from stockwright.sources.tables import KeyedTable, Table

MERGED_COLUMNS = [*RESERVATION_KEY, *RESERVATION_COLUMNS, "line_text", "last_change_id"]
HISTORY_COLUMNS = [
    *RESERVATION_KEY,
    "version",
    *RESERVATION_COLUMNS,
    "valid_from",
    "valid_to",
]


def apply_changes(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert into ``current`` the changes that are newer than each row's ``last_change_id``.

    A deleted reservation is kept as a tombstone, marked ``removed`` with the delete's change ID.
    A late-arriving older change therefore cannot restore it, and the log can be applied
    idempotently, in batches and in any order.
    """
    latest = get_latest_changes(changes).withColumnRenamed(
        "change_id", "last_change_id"
    )
    update_columns = [*RESERVATION_COLUMNS, "last_change_id", "removed"]
    updates = latest.selectExpr(
        *RESERVATION_KEY, f"struct({', '.join(update_columns)}) AS offer"
    )
    is_newer = (
        "offer IS NOT NULL AND coalesce(offer.last_change_id > last_change_id, true)"
    )
    merge_exprs = [
        f"IF({is_newer}, offer.{name}, {name}) AS {name}" for name in update_columns
    ]
    # Unlike a full outer join, this avoids shuffling the wide stored rows when the log is small.
    merged = current.join(updates, RESERVATION_KEY, "left").selectExpr(
        *RESERVATION_KEY, "line_text", *merge_exprs
    )
    inserts = latest.join(current, RESERVATION_KEY, "anti")
    return union_by_name([merged, inserts]).selectExpr(*MERGED_COLUMNS, "removed")


def merge_changes(
    table: KeyedTable, reservations: DataFrame, changes: DataFrame
) -> DataFrame:
    """Merge changes into the stored table and return its non-deleted reservations.

    The first merge initializes the table from ``reservations``. Later ones write only affected rows.
    """
    if table.exists():
        table.replace(
            apply_changes(semi_join(table.read(), changes, RESERVATION_KEY), changes)
        )
    else:
        snapshot = reservations.selectExpr(
            "*", "bigint(NULL) AS last_change_id", "false AS removed"
        )
        table.publish(apply_changes(snapshot, changes))
    return table.read().filter("NOT removed").drop("removed")


def versions(reservations: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history, with one row per reservation version, numbered from 1.

    A no-op change creates no version, and a delete only closes the current one.
    ``valid_from`` is null for the extract's initial row, and ``valid_to`` for the current version.
    Only reservations with changes are sorted; the rest pass through as version 1.
    """
    state_struct = f"struct({', '.join(RESERVATION_COLUMNS)})"
    affected = semi_join(reservations, changes, RESERVATION_KEY)
    initial_states = affected.selectExpr(*RESERVATION_KEY, f"{state_struct} AS state")
    change_events = changes.distinct().selectExpr(
        *RESERVATION_KEY,
        "change_id",
        "changed_at AS valid_from",
        f"IF({IS_DELETE}, NULL, {state_struct}) AS state",
    )
    order_by = ["change_id"]
    timeline = assign_range_partitions(
        union_by_name([initial_states, change_events]), RESERVATION_KEY, order_by
    )
    with_previous = with_window_measures(
        timeline, RESERVATION_KEY, order_by, before=lag("state")
    )
    versioned = with_window_measures(
        with_previous.filter("NOT state <=> before"),
        RESERVATION_KEY,
        order_by,
        version=running_sum("int(state IS NOT NULL)"),
        valid_to=lead("valid_from"),
    )
    changed = versioned.filter("state IS NOT NULL").selectExpr(
        *RESERVATION_KEY, "int(version) AS version", "state.*", "valid_from", "valid_to"
    )
    unchanged = anti_join(reservations, changes, RESERVATION_KEY).selectExpr(
        "*", "1 AS version"
    )
    return union_by_name([changed, unchanged]).selectExpr(*HISTORY_COLUMNS)


def reservation_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the change log into the stored reservations table and return the current rows."""
    extract = read_extract(spark, data_dir, "reservations", "reservation_changes")
    table = KeyedTable(spark, output_dir, "reservations", RESERVATION_KEY)
    return merge_changes(table, extract.reservations, extract.reservation_changes)


def reservation_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the SCD Type 2 reservation history from the full change log and publish it."""
    extract = read_extract(spark, data_dir, "reservations", "reservation_changes")
    history = versions(extract.reservations, extract.reservation_changes)
    return Table(spark, output_dir, "reservation_history").publish(history)
