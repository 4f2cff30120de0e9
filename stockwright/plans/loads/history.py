"""Extract history that supports point-in-time reads of the forecast's input tables."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stockwright.clock import DEFAULT_AS_OF
from stockwright.functions import alias_columns
from stockwright.functions.horizon import day
from stockwright.functions.keys import ITEM_KEY, RESERVATION_KEY, all_not_null
from stockwright.functions.quantities import qty, total
from stockwright.operators.changes import IS_DELETE
from stockwright.operators.joins import semi_join, anti_join, lookup_join, union_by_name
from stockwright.session import run_concurrently
from stockwright.sources.extract import (
    DEMAND_TABLES,
    SALES_TABLES,
    Extract,
    read_extract,
)
from stockwright.sources.schemas import RESERVATION_COLUMNS, SCHEMAS
from stockwright.sources.tables import AppendOnlyTable, Table
from stockwright.sources.workspace import new_shared_path

EXTRACT_DATES = (
    DEFAULT_AS_OF,
    date(2024, 1, 18),
    *(date(2024, month, 1) for month in (2, 3, 4)),
)

# A later extract replaces all existing rows with the same values in these key columns.
TABLE_KEYS = {
    "reservations": RESERVATION_KEY,
    "sales_orders": ["order_id"],
    "sales_items": ITEM_KEY,
    "sales_item_status": ITEM_KEY,
    "schedule_lines": ITEM_KEY,
    "delivery_items": ["delivery_id"],
    "deliveries": ["delivery_id"],
}
QUANTITY_COLUMN_BY_TABLE = {
    "reservations": "required_qty",
    "schedule_lines": "scheduled_qty",
    "delivery_items": "delivered_qty",
}
QUARANTINE = "quarantine"


def build_validity_predicate(date_expr: str) -> str:
    """Build a SQL predicate matching the ``ExtractHistory.versions`` rows valid on a date."""
    return f"({date_expr} < valid_from OR {date_expr} >= valid_to) IS NOT TRUE"


class ExtractHistory:
    """A snapshot of the initial extract plus an append-only log of later revisions.

    Each load appends the revisions for all seven tables in one atomic write. Validity intervals
    are resolved at read time, so loads can run in any order.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None):
        self.spark = spark
        folder = f"{output_dir or new_shared_path(spark)}/extract_history"
        self._first = {table: Table(spark, folder, table) for table in DEMAND_TABLES}
        self.revisions = AppendOnlyTable(spark, folder, "revisions")

    def load(self, extract: Extract) -> None:
        """Write any missing initial snapshots, then append the deltas and changes not yet stored."""
        missing = [
            table for table, snapshot in self._first.items() if not snapshot.exists()
        ]
        publish_tasks = (
            partial(self._first[table].publish, getattr(extract, table))
            for table in missing
        )
        run_concurrently(self.spark, *publish_tasks)
        deltas = extract.sales_deltas
        changes = extract.reservation_changes
        if log_exists := self.revisions.exists():
            deltas = anti_join(deltas, self.revisions.read(), ["extract_date"])
            changes = anti_join(changes, self.revisions.read(), ["change_id"])
        is_valid = " OR ".join(
            f"table_name = '{t}' AND {all_not_null(TABLE_KEYS[t])}"
            for t in SALES_TABLES
        )
        new_revisions = union_by_name(
            [
                deltas.selectExpr(
                    "*", f"IF({is_valid}, table_name, '{QUARANTINE}') AS target"
                ),
                changes.selectExpr("*", "'reservations' AS target"),
            ]
        )
        if not (log_exists and new_revisions.isEmpty()):
            self.revisions.append(new_revisions.sortWithinPartitions("target"))

    def quarantine(self) -> DataFrame:
        """Return the delta rows with an unrecognized sales table name or a null key column."""
        return self._revising(QUARANTINE).select(SCHEMAS["sales_deltas"].names)

    def versions(self, table: str, filter_df: DataFrame | None = None) -> DataFrame:
        """Return all row versions of a table, each valid over ``[valid_from, valid_to)``.

        ``valid_from`` is null for rows from the initial extract, and ``valid_to`` for current rows.
        If given, ``filter_df`` holds a subset of the table's columns and acts as a semi-join filter;
        nulls never match. This is cheaper than filtering the result.
        """
        key = TABLE_KEYS[table]
        revisions = self._later_rows(table)
        rows = union_by_name(
            [self._first[table].read(), revisions.filter("NOT removed")]
        )
        events = revisions.selectExpr(*key, "struct(rank, valid_from) AS turn")
        # There is one entry per key and day, so the set size is bounded by the number of days.
        event_aggs = alias_columns(turns="collect_set(turn)")
        if filter_df is not None and filter_df.columns == key:
            grouped = union_by_name(
                [events, filter_df.selectExpr("*", "true AS wanted")]
            ).groupBy(key)
            events_by_key = grouped.agg(
                *event_aggs, *alias_columns(wanted="bool_or(wanted)")
            ).filter("wanted")
            # Without the hint, Spark may broadcast the whole table because its Parquet size is small.
            rows = lookup_join(rows, events_by_key.hint("merge"), key, "inner")
        else:
            rows = (
                rows
                if filter_df is None
                else semi_join(rows, filter_df, filter_df.columns)
            )
            rows = lookup_join(rows, events.groupBy(key).agg(*event_aggs), key)
        superseding = "filter(turns, turn -> rank IS NULL OR turn.rank > rank)"
        return rows.selectExpr(
            *SCHEMAS[table].names,
            "valid_from",
            f"array_min({superseding}.valid_from) AS valid_to",
        )

    def on(self, planning_date: date) -> Extract:
        """Return the forecast's seven input tables as of the start of ``planning_date``."""
        is_valid = build_validity_predicate(day(planning_date))
        return Extract(
            **{
                t: self.versions(t).filter(is_valid).select(SCHEMAS[t].names)
                for t in TABLE_KEYS
            }
        )

    def _revising(self, target: str) -> DataFrame:
        return self.revisions.read().filter(f"target = '{target}'")

    def _later_rows(self, table: str) -> DataFrame:
        """Return a table's revisions. Per key, the highest ``rank`` as of a date takes precedence."""
        if table != "reservations":
            return self._revising(table).selectExpr(
                *SCHEMAS[table].names,
                "extract_date AS valid_from",
                "extract_date AS rank",
                "false AS removed",
            )
        next_utc_day = (
            "date_from_unix_date(int(floor(unix_seconds(changed_at) / 86400)) + 1)"
        )
        change_struct = f"struct(change_id AS rank, {IS_DELETE} AS removed, {', '.join(RESERVATION_COLUMNS)})"
        return (
            self._revising(table)
            .groupBy(*RESERVATION_KEY, *alias_columns(valid_from=next_utc_day))
            .agg(*alias_columns(last=f"max_by({change_struct}, change_id)"))
            .selectExpr(*RESERVATION_KEY, "valid_from", "last.*")
        )


def load_history(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> ExtractHistory:
    """Update the history in ``output_dir`` with an extract's deltas and changes."""
    history = ExtractHistory(spark, output_dir)
    history.load(
        read_extract(
            spark, data_dir, *TABLE_KEYS, "reservation_changes", "sales_deltas"
        )
    )
    return history


def extract_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    planning_dates: Sequence[date] = EXTRACT_DATES,
) -> DataFrame:
    """Load the incremental extracts and return control totals per input table and planning date.

    ``revised_rows`` counts the rows that came from a delta or a change.
    """
    history = load_history(spark, data_dir, output_dir)
    table_versions = [
        history.versions(table).selectExpr(
            f"'{table}' AS table_name",
            "valid_from",
            "valid_to",
            "1 AS counted",
            f"{qty(QUANTITY_COLUMN_BY_TABLE.get(table, '0'))} AS amount",
        )
        for table in TABLE_KEYS
    ]
    table_names = spark.range(1).selectExpr(
        f"explode(array{tuple(TABLE_KEYS)}) AS table_name"
    )
    is_valid = build_validity_predicate("planning_date")
    return (
        union_by_name([*table_versions, table_names])
        .groupBy("table_name", "valid_from", "valid_to")
        .agg(*alias_columns(counted="count(counted)", amount="sum(amount)"))
        .selectExpr(
            "*",
            f"explode(array({', '.join(map(day, planning_dates))})) AS planning_date",
        )
        .groupBy("planning_date", "table_name")
        .agg(
            *alias_columns(
                row_count=f"sum(IF({is_valid}, counted, 0))",
                revised_rows=f"sum(IF({is_valid} AND valid_from IS NOT NULL, counted, 0))",
                total_qty=total(f"IF({is_valid}, amount, NULL)"),
            )
        )
    )
