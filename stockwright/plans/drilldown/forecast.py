"""Drill-down views of the forecast, from production and sales demand to the published schema."""

from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from stockwright.clock import DEFAULT_AS_OF, start_of_day
from stockwright.functions import alias_columns
from stockwright.functions.demand import makes_key
from stockwright.functions.horizon import BUCKETS, bucket_label, bucket_start, day
from stockwright.functions.keys import CELL_KEY, DEMAND_KEY, all_not_null
from stockwright.functions.quantities import total
from stockwright.operators.forecast import (
    pivot_horizon,
    build_constant_forecast,
    with_load_timestamp,
    unpivot_horizon,
)
from stockwright.operators.production import forecast_keys, open_lines, production_cells
from stockwright.operators.sales import open_sales, sales_cells
from stockwright.operators.updates import clamp_negative
from stockwright.plans.forecast import steps
from stockwright.sources.extract import DEMAND_TABLES, Extract, read_extract, read_table
from stockwright.sources.tables import Table


def publish_demand_keys(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Overwrite the forecast keys table, for consumers that need the keys without quantities."""
    keys = steps.demand_keys(spark, data_dir, as_of)
    return Table(spark, output_dir, "demand_keys").publish(keys)


def stamped_demand_keys(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Return the forecast keys with the planning date and load timestamp.

    ``loaded_at`` defaults to the start of the planning date.
    """
    keys = steps.demand_keys(spark, data_dir, as_of).selectExpr(
        "*", f"{day(as_of)} planning_date"
    )
    return with_load_timestamp(keys, loaded_at or start_of_day(as_of))


def blank_forecast(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Return a forecast template with every forecast key and null month columns."""
    keys = steps.demand_keys(spark, data_dir, as_of)
    return with_load_timestamp(
        build_constant_forecast(keys), loaded_at or start_of_day(as_of)
    )


def _densify_cells(keys: DataFrame, cells: DataFrame, buckets: range) -> DataFrame:
    """Return ``qty`` for every key and bucket combination, filling missing cells with 0."""
    grid = keys.selectExpr(
        "*", f"explode(sequence({buckets[0]}, {buckets[-1]})) AS bucket"
    )
    return grid.join(cells, CELL_KEY, "left").selectExpr(
        *CELL_KEY, "coalesce(qty, 0) AS qty"
    )


def _compute_sales_demand(extract: Extract, as_of: date, buckets: range) -> DataFrame:
    """Compute sales demand per key and bucket, using only the schedule lines in ``buckets``."""
    lines = extract.schedule_lines.filter(
        f"schedule_date < {bucket_start(buckets.stop, as_of)}"
    )
    if buckets.start:
        lines = lines.filter(f"schedule_date >= {bucket_start(buckets.start, as_of)}")
    cells = sales_cells(open_sales(replace(extract, schedule_lines=lines)), as_of)
    return _densify_cells(forecast_keys(extract.reservations, as_of), cells, buckets)


def production_demand_current(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return current-month production demand per forecast key, including backlog."""
    # Later lines are read only because they can qualify a key for the forecast. They are grouped
    # into the key's single row without adding to its quantity.
    is_current_demand = f"bucket = 0 AND {all_not_null(DEMAND_KEY)}"
    return (
        open_lines(read_table(spark, data_dir, "reservations"), as_of)
        .filter(f"required_date < {bucket_start(1, as_of)} OR {makes_key(as_of)}")
        .groupBy(DEMAND_KEY)
        .agg(
            *alias_columns(
                qty=total(f"IF({is_current_demand}, open_qty, 0)"),
                covered=f"any({makes_key(as_of)})",
            )
        )
        .filter("covered")
        .drop("covered")
    )


def production_demand_future(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return production demand per forecast key for each of the next 18 months."""
    cells = production_cells(read_table(spark, data_dir, "reservations"), as_of)
    return unpivot_horizon(pivot_horizon(cells)).filter("bucket > 0")


def sales_demand_current(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return current-month sales demand per forecast key, including backlog."""
    return _compute_sales_demand(
        read_extract(spark, data_dir, *DEMAND_TABLES), as_of, BUCKETS[:1]
    ).drop("bucket")


def sales_demand_future(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return sales demand per forecast key for each of the next 18 months."""
    return _compute_sales_demand(
        read_extract(spark, data_dir, *DEMAND_TABLES), as_of, BUCKETS[1:]
    )


def floored_demand(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return production and sales demand with the published ``qty``, which is floored at 0."""
    return clamp_negative(steps.overlay_demand(spark, data_dir, as_of), "qty")


def unfloored_forecast(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Pivot sales demand into month columns, preserving negative values."""
    return pivot_horizon(steps.sales_demand(spark, data_dir, as_of))


def labelled_production_demand(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return production demand with the export's month labels, for comparison with the export."""
    cells = steps.production_demand(spark, data_dir, as_of)
    return cells.selectExpr(
        *DEMAND_KEY, f"{bucket_label('bucket')} AS month_label", "qty"
    )
