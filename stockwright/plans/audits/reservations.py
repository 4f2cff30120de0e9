"""Audits of the reservations table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockwright.clock import DEFAULT_AS_OF
from stockwright.functions import demand, alias_columns
from stockwright.functions.horizon import day, in_key_window
from stockwright.functions.keys import SERIES_KEY
from stockwright.functions.quantities import qty, total
from stockwright.operators.joins import lookup_join
from stockwright.operators.ordered import (
    assign_range_partitions,
    group_sum,
    with_window_measures,
    running_sum,
)
from stockwright.sources.extract import read_table
from stockwright.sources.schemas import RESERVATION_COLUMNS
from stockwright.sources.workspace import stage


def count_exclusions(reservations: DataFrame, as_of: date) -> DataFrame:
    """Count lines and sum open quantity by location and first failed rule of the key filter."""
    rules = {
        "no_material": demand.HAS_MATERIAL,
        "nothing_open": demand.HAS_OPEN_QTY,
        "zero_requirement": demand.HAS_REQUIREMENT,
        "storage": demand.IN_PLANNED_STORAGE,
        "no_order": demand.HAS_ORDER,
        "deleted": demand.NOT_DELETED,
        "final_issue": demand.NOT_FINALLY_ISSUED,
        "outside_window": in_key_window("required_date", as_of),
    }
    cases = " ".join(
        f"WHEN ({predicate}) IS NOT TRUE THEN '{reason}'"
        for reason, predicate in rules.items()
    )
    grouped = reservations.groupBy(
        "location", *alias_columns(reason=f"CASE {cases} ELSE 'included' END")
    )
    return grouped.agg(
        *alias_columns(line_count="count(*)", open_qty=total(demand.OPEN_QTY))
    )


def compute_quantity_baselines(
    reservations: DataFrame, as_of: date, min_history: int
) -> DataFrame:
    """Compute the median and median absolute deviation (MAD) of past positive quantities per material.

    Both medians are exact, using the lower middle value for even counts. They are derived from
    cumulative counts of the distinct values, so no single task holds all of a material's lines.
    """
    counts = (
        reservations.filter(
            f"{demand.HAS_MATERIAL} AND required_qty > 0 AND required_date < {day(as_of)}"
        )
        .groupBy("material", "required_qty")
        .agg(*alias_columns(lines="count(*)"))
    )
    partitioned_counts = assign_range_partitions(counts, ["material"], ["required_qty"])
    medians = (
        _select_median_rows(partitioned_counts, "required_qty")
        .filter(f"all_lines >= {min_history}")
        .selectExpr("material", "required_qty AS typical_qty")
    )
    deviations = lookup_join(
        partitioned_counts, medians, ["material"], "inner"
    ).selectExpr(
        "material",
        "typical_qty",
        "lines",
        f"{qty('abs(required_qty - typical_qty)')} AS distance",
    )
    median_deviations = _select_median_rows(
        assign_range_partitions(deviations, ["material"], ["distance"]), "distance"
    )
    return median_deviations.selectExpr(
        "material", "typical_qty", "distance AS spread_qty"
    )


def _select_median_rows(partitioned: DataFrame, value_col: str) -> DataFrame:
    """Return each material's median row, where cumulative ``lines`` first reaches half the total."""
    return with_window_measures(
        partitioned,
        ["material"],
        [value_col],
        so_far=running_sum("lines"),
        all_lines=group_sum("lines"),
    ).filter("2 * so_far >= all_lines AND 2 * (so_far - lines) < all_lines")


def find_quantity_outliers(
    reservations: DataFrame, baselines: DataFrame, mad_threshold: int
) -> DataFrame:
    """Return open reservations more than ``mad_threshold`` MADs above the median quantity."""
    valid_baselines = baselines.filter("spread_qty > 0")
    return (
        lookup_join(
            reservations.filter(demand.IS_OPEN), valid_baselines, ["material"], "inner"
        )
        .filter(f"required_qty - typical_qty > {mad_threshold} * spread_qty")
        .selectExpr(
            "reservation_id",
            "material",
            "required_qty",
            "typical_qty",
            "spread_qty",
            "double(required_qty - typical_qty) / double(spread_qty) AS score",
        )
    )


def find_duplicate_lines(reservations: DataFrame) -> DataFrame:
    """Return open lines that match one with a lower ID on all business columns (null-safe)."""
    lines = reservations.filter(demand.IS_OPEN)
    duplicate_groups = (
        lines.groupBy(RESERVATION_COLUMNS)
        .agg(*alias_columns(original_id="min(reservation_id)", copies="count(*)"))
        .filter("copies > 1")
    )
    return (
        lookup_join(
            lines, duplicate_groups, RESERVATION_COLUMNS, "inner", nulls_match=True
        )
        .filter("reservation_id > original_id")
        .selectExpr(
            "reservation_id",
            "original_id",
            *SERIES_KEY,
            f"{demand.OPEN_QTY} AS open_qty",
        )
    )


def duplicate_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report open reservations that are likely duplicates and inflate production demand."""
    return find_duplicate_lines(read_table(spark, data_dir, "reservations"))


def reservation_exclusions(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Report how many reservations are in the forecast's scope and how many each rule excludes."""
    return count_exclusions(read_table(spark, data_dir, "reservations"), as_of)


def reservation_outliers(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    min_history: int = 20,
    mad_threshold: int = 20,
) -> DataFrame:
    """Report likely data entry errors: open lines far above their material's past quantities.

    A line's ``score`` is its distance above the median, in median absolute deviations (MADs).
    Materials with fewer than ``min_history`` past lines, or with a MAD of 0, are skipped.
    """
    reservations = read_table(spark, data_dir, "reservations")
    baselines = stage(compute_quantity_baselines(reservations, as_of, min_history))
    return find_quantity_outliers(reservations, baselines, mad_threshold)
