"""Drill-down views of reservations, with the forecast's filter predicates applied separately."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockwright.clock import DEFAULT_AS_OF
from stockwright.functions import demand, alias_columns
from stockwright.functions.horizon import bucket_start, day, in_key_window
from stockwright.functions.keys import DEMAND_KEY, SERIES_KEY
from stockwright.functions.quantities import money, qty
from stockwright.operators.production import outstanding_lines
from stockwright.operators.updates import lookup_scalar
from stockwright.sources.extract import read_table

LINE_COLUMNS = [
    "reservation_id",
    *DEMAND_KEY,
    "required_date",
    "required_qty",
    "withdrawn_qty",
]


def checked_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read reservations as the jobs do, selecting the declared columns and validating types."""
    return read_table(spark, data_dir, "reservations")


def _filter_reservations(
    spark: SparkSession, data_dir: str, *predicates: str
) -> DataFrame:
    return (
        checked_reservations(spark, data_dir)
        .filter(" AND ".join(predicates))
        .selectExpr(*LINE_COLUMNS)
    )


def unsettled_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reservations with a material and non-zero required and open quantities."""
    predicates = (demand.HAS_MATERIAL, demand.HAS_REQUIREMENT, demand.HAS_OPEN_QTY)
    return _filter_reservations(spark, data_dir, *predicates)


def unflagged_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reservations in planned storage that are neither deleted nor finally issued.

    Rows with a null flag or storage location are also excluded.
    """
    predicates = (
        demand.IN_PLANNED_STORAGE,
        demand.NOT_DELETED,
        demand.NOT_FINALLY_ISSUED,
    )
    return _filter_reservations(spark, data_dir, *predicates)


def live_order_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return production or planned order reservations that are not deleted or finally issued."""
    predicates = (demand.HAS_ORDER, demand.NOT_DELETED, demand.NOT_FINALLY_ISSUED)
    return _filter_reservations(spark, data_dir, *predicates)


def overdue_reservations(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return reservations due before the planning date that are not fully withdrawn."""
    predicates = (f"required_date < {day(as_of)}", "required_qty > withdrawn_qty")
    return _filter_reservations(spark, data_dir, *predicates)


def key_window_reservations(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return reservations due within the date window used to select forecast keys."""
    return _filter_reservations(spark, data_dir, in_key_window("required_date", as_of))


def reservations_of_month(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    months_ahead: int = 1,
) -> DataFrame:
    """Return reservations due in a given calendar month (next month by default)."""
    month_start = bucket_start(months_ahead, as_of)
    return _filter_reservations(
        spark,
        data_dir,
        f"required_date BETWEEN {month_start} AND last_day({month_start})",
    )


def requirement_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map all reservations to the schema shared by production and sales demand."""
    return checked_reservations(spark, data_dir).selectExpr(
        "reservation_id AS line_id",
        *SERIES_KEY,
        "'production' AS source",
        "required_date AS due_date",
        f"{demand.OPEN_QTY} AS open_qty",
    )


def reserved_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct demand keys in reservations, including those outside the forecast."""
    return checked_reservations(spark, data_dir).selectExpr(*DEMAND_KEY).distinct()


def reserved_remainders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total required minus total withdrawn quantity per demand key, without filtering."""
    remaining_qty = qty("coalesce(sum(required_qty) - sum(withdrawn_qty), 0)")
    return (
        checked_reservations(spark, data_dir)
        .groupBy(DEMAND_KEY)
        .agg(*alias_columns(qty=remaining_qty))
    )


def storage_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reservations per location and storage class.

    The class is the first character of ``storage_location`` and determines inclusion in planning.
    """
    storage_class = alias_columns(storage_class="substring(storage_location, 1, 1)")
    grouped = checked_reservations(spark, data_dir).groupBy("location", *storage_class)
    return grouped.agg(*alias_columns(line_count="count(*)"))


def reservation_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value outstanding reservations at their site's unit cost; fail if the cost is ambiguous."""
    lines = outstanding_lines(checked_reservations(spark, data_dir))
    sites = read_table(spark, data_dir, "material_sites")
    return lookup_scalar(lines, sites, SERIES_KEY, "unit_cost").selectExpr(
        "reservation_id",
        *SERIES_KEY,
        "open_qty",
        "unit_cost",
        f"{money('open_qty * unit_cost')} value",
    )
