"""Builders for small test tables. Rows are dicts, and omitted columns default to null."""

import calendar
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from stockwright.sources.extract import get_table_path
from stockwright.sources.schemas import SCHEMAS

AS_OF = date(2024, 1, 15)


def on(offset: int) -> date:
    """Return the date ``offset`` days after the planning date."""
    return AS_OF + timedelta(offset)


def shift_months(day: date, months: int) -> date:
    """Add ``months`` to a date, clamping the day to the end of the target month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def reservation(
    material, required_qty, withdrawn_qty, required_date, **overrides
) -> dict:
    """Build a reservation row that is open by default."""
    return {
        "location": "P1",
        "material": material,
        "demand_type": "T",
        "required_qty": required_qty,
        "withdrawn_qty": withdrawn_qty,
        "required_date": required_date,
        "storage_location": "S1",
        "production_order": "O1",
        "planned_order": "",
        "deleted_flag": "",
        "final_issue_flag": "",
        **overrides,
    }


def assign_reservation_ids(reservations: list[dict]) -> list[dict]:
    """Assign sequential reservation IDs starting at 1."""
    return [
        {"reservation_id": reservation_id, **row}
        for reservation_id, row in enumerate(reservations, 1)
    ]


def change(
    change_id, reservation_id, op, row=None, changed_at="2024-01-16T08:00:00Z"
) -> dict:
    """Build a change log entry."""
    entry = {"change_id": change_id, "reservation_id": reservation_id, "op": op}
    return {**(row or {}), **entry, "changed_at": changed_at}


def balance(material, offset, opening=0, transit=0, need=0, **overrides) -> dict:
    """Build a daily balance row, with -1 as a sentinel for balances that were never updated."""
    return {
        "location": "P1",
        "material": material,
        "balance_date": None if offset is None else on(offset),
        "opening_actual": opening,
        "in_transit": transit,
        "forecasted": 0,
        "requirement_a": need,
        "requirement_b": 0,
        "start_balance": -1,
        "end_balance": -1,
        **overrides,
    }


def make_rows(table: str, *values: tuple) -> list[dict]:
    """Build row dicts by mapping each tuple to the table's leading columns."""
    return [dict(zip(SCHEMAS[table].names, row)) for row in values]


def make_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the declared schema, coercing decimals and ISO dates and timestamps."""
    schema = to_arrow_schema(SCHEMAS[table])
    columns = [
        [_coerce_value(row.get(field.name), field.type) for row in rows]
        for field in schema
    ]
    return pa.Table.from_pydict(dict(zip(schema.names, columns)), schema)


def _coerce_value(value, data_type: pa.DataType):
    if value is not None and pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_date(data_type):
        return date.fromisoformat(value)
    if isinstance(value, str) and pa.types.is_timestamp(data_type):
        return datetime.fromisoformat(value)
    return value


def make_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from the rows using the table's schema."""
    return spark.createDataFrame(make_arrow_table(table, rows), SCHEMAS[table])


def write_extract(data_dir: Path, **tables: list[dict]) -> str:
    """Write all tables of an extract and return its directory."""
    for table in SCHEMAS:
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])),
            get_table_path(str(data_dir), table),
        )
    return str(data_dir)


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    """Read an extract table as row dicts without using Spark."""
    return pq.read_table(get_table_path(data_dir, table)).to_pylist()
