"""Full rebuilds of the forecast tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from stockwright.clock import DEFAULT_AS_OF, now, today
from stockwright.operators.forecast import (
    build_forecast,
    pivot_horizon,
    with_load_timestamp,
)
from stockwright.operators.production import production_cells
from stockwright.operators.updates import clamp_negative
from stockwright.sources.extract import DEMAND_TABLES, read_extract, read_table
from stockwright.sources.tables import Table

FORECAST_TABLE = "demand_forecast"


def run_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    as_of: date | None = None,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Overwrite the forecast table and return the written rows.

    ``as_of`` defaults to today and ``loaded_at`` to the current time.
    """
    as_of = as_of or today(spark)
    loaded_at = loaded_at or now()
    forecast = build_forecast(read_extract(spark, data_dir, *DEMAND_TABLES), as_of)
    table = Table(spark, output_dir, FORECAST_TABLE)
    return table.publish(with_load_timestamp(forecast, loaded_at), label=str(as_of))


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the forecast: one row per demand key, with 19 month columns and a load timestamp.

    Reservations determine the keys, and unfinished sales orders provide the quantities.
    """
    return run_forecast(spark, data_dir, output_dir, as_of)


def production_forecast(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish a variant of the forecast with reserved quantities instead of sales quantities.

    Reserved quantities never appear in the main forecast. Negative monthly values are clamped to
    0, and the remainder is not carried forward.
    """
    cells = production_cells(read_table(spark, data_dir, "reservations"), as_of)
    forecast = pivot_horizon(clamp_negative(cells, "qty"))
    return Table(spark, output_dir, "production_forecast").publish(forecast)
