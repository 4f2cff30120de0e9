"""Export the forecast as delimited text for downstream systems."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockwright.clock import DEFAULT_AS_OF
from stockwright.functions.horizon import bucket_label, bucket_start
from stockwright.functions.keys import DEMAND_KEY
from stockwright.functions.quantities import QTY
from stockwright.operators.forecast import build_forecast, unpivot_horizon
from stockwright.sources.delimited import create_delimited_writer, read_delimited
from stockwright.sources.extract import DEMAND_TABLES, read_extract
from stockwright.sources.handover import PublishDirectory

EXPORT_SCHEMA = (
    "location STRING, material STRING, demand_type STRING,"
    f" month_label STRING, month_start DATE, qty {QTY}"
)


def write_export(
    forecast: DataFrame, export_dir: PublishDirectory, as_of: date
) -> None:
    """Overwrite the export with one row per key and month, partitioned by ``month=yyyy-MM``."""
    export_rows = unpivot_horizon(forecast).selectExpr(
        *DEMAND_KEY,
        f"{bucket_label('bucket')} AS month_label",
        f"{bucket_start('bucket', as_of)} AS month_start",
        "qty",
        "left(string(month_start), 7) AS month",
    )
    export_dir.replace(create_delimited_writer(export_rows).partitionBy("month"))


def read_export(export_dir: PublishDirectory) -> DataFrame:
    """Read the current export, dropping the partition column."""
    return read_delimited(export_dir.spark, export_dir.path, EXPORT_SCHEMA).drop(
        "month"
    )


def forecast_export(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the forecast as long-format CSV for downstream systems and return the exported rows.

    Overwrites any previous export in ``<output_dir>/forecast_export``. The result is read back
    from the files, so callers can verify that no data was lost in the round trip.
    """
    export_dir = PublishDirectory(spark, output_dir, "forecast_export")
    forecast = build_forecast(read_extract(spark, data_dir, *DEMAND_TABLES), as_of)
    write_export(forecast, export_dir, as_of)
    return read_export(export_dir)
