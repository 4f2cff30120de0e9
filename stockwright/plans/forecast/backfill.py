"""Backfill the forecast history, with one snapshot directory per planning date."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stockwright.functions import alias_columns
from stockwright.functions.demand import IS_OPEN, makes_key
from stockwright.functions.horizon import day
from stockwright.functions.keys import DEMAND_KEY
from stockwright.operators.forecast import build_forecast_for_keys
from stockwright.operators.sales import OpenSales, open_sales
from stockwright.session import run_concurrently
from stockwright.sources.extract import DEMAND_TABLES, Extract, read_extract
from stockwright.sources.tables import Table
from stockwright.sources.workspace import new_shared_path, glob_paths, stage

HISTORY_TABLE = "forecast_history"
DEFAULT_DATES = (
    date(2023, 12, 31),
    date(2024, 1, 15),
    date(2024, 2, 1),
    date(2024, 2, 29),
)


def get_snapshot_table(
    spark: SparkSession, output_dir: str, planning_date: date
) -> Table:
    """Return the snapshot table for a planning date, which can be overwritten independently."""
    return Table(spark, output_dir, f"{HISTORY_TABLE}/{planning_date}")


def write_snapshots(
    extract: Extract, output_dir: str, planning_dates: Sequence[date]
) -> None:
    """Write or overwrite the snapshot for each planning date, reading the inputs only once."""
    spark = extract.reservations.sparkSession
    coverage_flags = {
        f"on_{as_of:%Y%m%d}": f"bool_or({makes_key(as_of)})" for as_of in planning_dates
    }
    coverage = (
        extract.reservations.filter(IS_OPEN)
        .groupBy(DEMAND_KEY)
        .agg(*alias_columns(**coverage_flags))
    )
    shared_inputs = [coverage, *open_sales(extract)]
    coverage, *sales_inputs = run_concurrently(
        spark, *(partial(stage, df) for df in shared_inputs)
    )

    def write_snapshot(as_of: date) -> None:
        keys = coverage.filter(f"on_{as_of:%Y%m%d}").selectExpr(*DEMAND_KEY)
        forecast = build_forecast_for_keys(keys, OpenSales(*sales_inputs), as_of)
        snapshot = forecast.selectExpr(f"{day(as_of)} AS planning_date", "*")
        get_snapshot_table(spark, output_dir, as_of).publish(snapshot)

    run_concurrently(
        spark, *(partial(write_snapshot, as_of) for as_of in planning_dates)
    )


def read_history(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all completed snapshots in a single scan."""
    snapshot_dirs = glob_paths(spark, f"{output_dir}/{HISTORY_TABLE}/????-??-??")
    tables = [
        get_snapshot_table(spark, output_dir, date.fromisoformat(path[-10:]))
        for path in snapshot_dirs
    ]
    return spark.read.parquet(
        *(table.current()[0].path for table in tables if table.exists())
    )


def forecast_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    planning_dates: Sequence[date] = DEFAULT_DATES,
    rerun: bool = False,
) -> DataFrame:
    """Backfill one forecast snapshot per planning date and return the full history.

    Dates that already have a snapshot are skipped, so an interrupted backfill can resume. With
    ``rerun``, they are overwritten instead. Snapshots for other dates are never modified.
    """
    output_dir = output_dir or new_shared_path(spark)
    extract = read_extract(spark, data_dir, *DEMAND_TABLES)
    requested = sorted(set(planning_dates))
    pending = [
        as_of
        for as_of in requested
        if rerun or not get_snapshot_table(spark, output_dir, as_of).exists()
    ]
    if pending:
        write_snapshots(extract, output_dir, pending)
    return read_history(spark, output_dir)
