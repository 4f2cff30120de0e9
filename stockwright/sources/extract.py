"""Read the planning extract, stored as one ``<table>.parquet`` file or directory per table."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stockwright.session import run_concurrently
from stockwright.sources.schemas import SCHEMAS, check_schema

ORDER_TABLES = ("sales_orders", "sales_items", "sales_item_status", "schedule_lines")
DELIVERY_TABLES = ("delivery_items", "deliveries")
SALES_TABLES = (*ORDER_TABLES, *DELIVERY_TABLES)
DEMAND_TABLES = ("reservations", *SALES_TABLES)


@dataclass(frozen=True)
class Extract:
    """The input tables of a job. Build one directly to plan from a catalog or any other source."""

    reservations: DataFrame | None = None
    reservation_changes: DataFrame | None = None
    sales_orders: DataFrame | None = None
    sales_items: DataFrame | None = None
    sales_item_status: DataFrame | None = None
    schedule_lines: DataFrame | None = None
    delivery_items: DataFrame | None = None
    deliveries: DataFrame | None = None
    daily_balance: DataFrame | None = None
    balance_feed: DataFrame | None = None
    material_sites: DataFrame | None = None
    bom_links: DataFrame | None = None
    sales_deltas: DataFrame | None = None


def get_table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in an extract."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table and select its declared columns.

    The file schema is validated instead of passing a schema to the reader, which would fill a
    missing column with nulls and silently drop demand.
    """
    df = spark.read.parquet(get_table_path(data_dir, table))
    check_schema(table, df.schema)
    expected_columns = SCHEMAS[table].names
    return df if df.columns == expected_columns else df.selectExpr(*expected_columns)


def read_extract(spark: SparkSession, data_dir: str, *tables: str) -> Extract:
    """Read and validate the named tables, listing their files concurrently."""
    readers = [partial(read_table, spark, data_dir, table) for table in tables]
    return Extract(**dict(zip(tables, run_concurrently(spark, *readers))))
