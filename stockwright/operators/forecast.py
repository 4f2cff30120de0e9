"""Demand forecast: open demand per location, material, demand type and month.

All nineteen months are computed in one pass, as rows with a ``bucket``. They are pivoted into
month columns only for publication.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from stockwright.functions import alias_columns
from stockwright.functions.horizon import MONTH_COLUMNS, MONTHS_AHEAD
from stockwright.functions.keys import CELL_KEY, DEMAND_KEY
from stockwright.functions.quantities import qty
from stockwright.operators.production import forecast_keys
from stockwright.operators.sales import OpenSales, open_sales, sales_cells
from stockwright.sources.extract import Extract


def pivot_horizon(cells: DataFrame) -> DataFrame:
    """Pivot one ``qty`` per key and bucket into month columns, filling missing cells with 0."""
    month_exprs = {
        column: f"coalesce(max(IF(bucket = {bucket}, qty, NULL)), 0)"
        for bucket, column in enumerate(MONTH_COLUMNS)
    }
    return cells.groupBy(DEMAND_KEY).agg(*alias_columns(**month_exprs))


def unpivot_horizon(forecast: DataFrame) -> DataFrame:
    """Unpivot month columns into one ``qty`` row per key and ``bucket``, including zeros."""
    explode_expr = f"posexplode(array({', '.join(MONTH_COLUMNS)})) AS (bucket, qty)"
    return forecast.selectExpr(*DEMAND_KEY, explode_expr)


def build_constant_forecast(keys: DataFrame, fill: str = "NULL") -> DataFrame:
    """Build forecast rows for ``keys`` with every month column set to ``fill``."""
    return keys.selectExpr(
        *DEMAND_KEY, *(f"{qty(fill)} AS {month}" for month in MONTH_COLUMNS)
    )


def with_load_timestamp(df: DataFrame, loaded_at: datetime) -> DataFrame:
    """Add the run's load timestamp to every row."""
    return df.withColumn("loaded_at", lit(loaded_at))


def build_forecast_for_keys(
    keys: DataFrame, sales: OpenSales, as_of: date
) -> DataFrame:
    """Build one row of month columns for each of the distinct ``keys``.

    Each cell is the key's sales demand, or 0 if that is negative or missing. Sales override
    production demand instead of adding to it, so reserved quantities never appear in the output.
    """
    positive_sales = sales_cells(sales, as_of).filter("qty > 0")
    return pivot_horizon(keys.join(positive_sales, DEMAND_KEY, "left"))


def build_forecast(extract: Extract, as_of: date) -> DataFrame:
    """Build the full forecast for a planning date, without a load timestamp."""
    return build_forecast_for_keys(
        forecast_keys(extract.reservations, as_of), open_sales(extract), as_of
    )


def planned_sales(extract: Extract, as_of: date) -> DataFrame:
    """Return ``sales_cells`` filtered to the keys in the forecast."""
    keys = forecast_keys(extract.reservations, as_of)
    return sales_cells(open_sales(extract), as_of).join(keys, DEMAND_KEY, "semi")


def positive_cells(extract: Extract, as_of: date) -> DataFrame:
    """Return non-zero forecast cells in long format, for jobs that do not need month columns."""
    return planned_sales(extract, as_of).filter("qty > 0").selectExpr(*CELL_KEY, "qty")


def overlay_sales_demand(production: DataFrame, sales: DataFrame) -> DataFrame:
    """Return production and sales demand for all nineteen buckets of each ``production`` key.

    The effective demand, ``qty``, is always the sales quantity, even when that is 0.
    """

    def collect_bucket_map(cells: DataFrame, output_column: str) -> DataFrame:
        qty_by_bucket = "map_from_entries(collect_list(struct(bucket, qty)))"
        return cells.groupBy(DEMAND_KEY).agg(
            *alias_columns(**{output_column: qty_by_bucket})
        )

    return (
        collect_bucket_map(production, "production")
        .join(collect_bucket_map(sales, "sales"), DEMAND_KEY, "left")
        .selectExpr("*", f"explode(sequence(0, {MONTHS_AHEAD})) AS bucket")
        .selectExpr(
            *CELL_KEY,
            "coalesce(production[bucket], 0) AS production_qty",
            "coalesce(sales[bucket], 0) AS sales_qty",
            "sales_qty AS qty",
        )
    )
