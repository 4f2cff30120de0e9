"""Audits of the sales and delivery tables."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from stockwright.functions import alias_columns
from stockwright.functions.keys import ITEM_KEY, all_not_null
from stockwright.functions.quantities import total
from stockwright.operators.joins import lookup_join, union_by_name
from stockwright.operators.sales import deliveries_with_header, delivered_totals
from stockwright.sources.extract import (
    DELIVERY_TABLES,
    SALES_TABLES,
    Extract,
    read_extract,
)
from stockwright.sources.tables import Table


class IntegrityCheck(NamedTuple):
    """A foreign key check from ``table`` to ``partner``, or a uniqueness check if it is None."""

    name: str
    table: str
    partner: str | None = None


CHECKS_BY_KEY = {
    ("order_id",): [
        IntegrityCheck("item_without_header", "sales_items", "sales_orders"),
        IntegrityCheck("repeated_order", "sales_orders"),
    ],
    ("order_id", "item_no"): [
        IntegrityCheck("item_without_status", "sales_items", "sales_item_status"),
        IntegrityCheck("item_without_schedule", "sales_items", "schedule_lines"),
        IntegrityCheck("schedule_without_item", "schedule_lines", "sales_items"),
        IntegrityCheck("delivery_without_item", "delivery_items", "sales_items"),
        IntegrityCheck("repeated_item", "sales_items"),
        IntegrityCheck("repeated_status", "sales_item_status"),
    ],
    ("delivery_id",): [
        IntegrityCheck("delivery_without_header", "delivery_items", "deliveries"),
        IntegrityCheck("repeated_delivery", "deliveries"),
    ],
}


def find_integrity_violations(extract: Extract) -> DataFrame:
    """Return one row per check and violating key, with the key's row count in ``bad_rows``."""
    violations = union_by_name(
        _find_violations_for_key(extract, key, checks)
        for key, checks in CHECKS_BY_KEY.items()
    )
    return violations.selectExpr("check_name", *ITEM_KEY, "delivery_id", "bad_rows")


def _find_violations_for_key(
    extract: Extract, key: tuple[str, ...], checks: list[IntegrityCheck]
) -> DataFrame:
    """Count each table's rows per key in one shuffle, then evaluate all checks on the counts."""
    tables = sorted(
        {table for check in checks for table in (check.table, check.partner) if table}
    )
    counts = (
        union_by_name(
            getattr(extract, table).selectExpr(*key, f"'{table}' AS origin")
            for table in tables
        )
        .groupBy(*key)
        .agg(
            *alias_columns(
                **{table: f"count_if(origin = '{table}')" for table in tables}
            )
        )
    )

    def build_bad_rows_expr(check: IntegrityCheck) -> str:
        if check.partner:
            return f"IF({all_not_null(key)} AND {check.partner} > 0, 0, {check.table})"
        return f"IF({all_not_null(key)} AND {check.table} > 1, {check.table}, 0)"

    stack_args = ", ".join(
        f"'{check.name}', {build_bad_rows_expr(check)}" for check in checks
    )
    unpivoted = counts.selectExpr(
        *key, f"stack({len(checks)}, {stack_args}) AS (check_name, bad_rows)"
    )
    return unpivoted.filter("bad_rows > 0")


def summarize_integrity_checks(extract: Extract, violations: DataFrame) -> DataFrame:
    """Return checked and bad row counts per check, including passing checks and empty tables."""
    checks = [check for group in CHECKS_BY_KEY.values() for check in group]

    def count_checked_rows(table: str) -> DataFrame:
        check_names = ", ".join(
            f"'{check.name}'" for check in checks if check.table == table
        )
        row_count_df = getattr(extract, table).selectExpr("count(*) AS checked_rows")
        return row_count_df.selectExpr(
            f"explode(array({check_names})) AS check_name", "checked_rows"
        )

    return (
        union_by_name([violations, *map(count_checked_rows, SALES_TABLES)])
        .groupBy("check_name")
        .agg(
            *alias_columns(
                checked_rows="sum(checked_rows)", bad_rows="coalesce(sum(bad_rows), 0)"
            )
        )
    )


def find_status_mismatches(extract: Extract) -> DataFrame:
    """Return distinct item statuses that do not match the scheduled and delivered quantities.

    Only items with a positive scheduled total are checked.
    """
    delivered = delivered_totals(
        deliveries_with_header(extract.delivery_items, extract.deliveries)
    )
    item_totals = (
        extract.schedule_lines.groupBy(ITEM_KEY)
        .agg(*alias_columns(scheduled_qty=total("scheduled_qty")))
        .filter("scheduled_qty > 0")
        .join(delivered, ITEM_KEY, "left")
        .fillna(0, "delivered_qty")
    )
    expected_status = """CASE
        WHEN delivered_qty <= 0 THEN 'A'
        WHEN delivered_qty < scheduled_qty THEN 'B'
        ELSE 'C'
    END"""
    return (
        lookup_join(
            extract.sales_item_status.distinct(), item_totals, ITEM_KEY, "inner"
        )
        .selectExpr(
            *ITEM_KEY,
            "status",
            f"{expected_status} AS expected_status",
            "scheduled_qty",
            "delivered_qty",
        )
        .filter("NOT status <=> expected_status")
    )


def sales_link_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run ten integrity checks on the sales tables, publish the failing keys and return a summary.

    Orphaned rows drop demand from the forecast, and duplicate keys can inflate it.
    """
    extract = read_extract(spark, data_dir, *SALES_TABLES)
    violations = Table(spark, output_dir, "sales_link_findings").publish(
        find_integrity_violations(extract)
    )
    return summarize_integrity_checks(extract, violations)


def item_status_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """List item statuses that do not match the shipped quantities, with the expected status.

    The forecast relies on the status, so a mismatch includes fulfilled demand or drops open demand.
    """
    tables = ("sales_item_status", "schedule_lines", *DELIVERY_TABLES)
    return find_status_mismatches(read_extract(spark, data_dir, *tables))
