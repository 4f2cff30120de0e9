"""Table and column mappings for running the forecast and balance jobs directly on ERP tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.types import DateType, StructField

from stockwright.functions.horizon import CURRENT_MONTH_LABEL, MONTH_COLUMNS
from stockwright.sources.extract import Extract
from stockwright.sources.schemas import SCHEMAS, SchemaError

# Maps each extract table to (ERP table name, {extract column: ERP column}).
ERP_TABLES = {
    "reservations": (
        "RESB",
        {
            "location": "WERKS",
            "material": "MATNR",
            "demand_type": "BDART",
            "required_qty": "BDMNG",
            "withdrawn_qty": "ENMNG",
            "required_date": "BDTER",
            "storage_location": "LGORT",
            "production_order": "AUFNR",
            "planned_order": "PLNUM",
            "deleted_flag": "XLOEK",
            "final_issue_flag": "KZEAR",
        },
    ),
    "sales_orders": ("VBAK", {"order_id": "VBELN"}),
    "sales_items": (
        "VBAP",
        {
            "order_id": "VBELN",
            "item_no": "POSNR",
            "location": "WERKS",
            "material": "MATNR",
            "demand_type": "BEDAE",
        },
    ),
    "sales_item_status": (
        "VBUP",
        {"order_id": "VBELN", "item_no": "POSNR", "status": "GBSTA"},
    ),
    "schedule_lines": (
        "VBEP",
        {
            "order_id": "VBELN",
            "item_no": "POSNR",
            "schedule_date": "MBDAT",
            "scheduled_qty": "WMENG",
        },
    ),
    "delivery_items": (
        "LIPS",
        {
            "delivery_id": "VBELN",
            "order_id": "VGBEL",
            "item_no": "VGPOS",
            "delivered_qty": "LFIMG",
        },
    ),
    "deliveries": ("LIKP", {"delivery_id": "VBELN"}),
    "daily_balance": (
        "LOB",
        {
            "location": "LOCATION",
            "material": "MATERIAL",
            "balance_date": "z_DATE",
            "opening_actual": "START_ACTUAL",
            "in_transit": "IN_TRANSIT",
            "forecasted": "FORECASTED",
            "requirement_a": "REQUIREMENT_A",
            "requirement_b": "REQUIREMENT_B",
            "start_balance": "z_START",
            "end_balance": "z_END",
        },
    ),
}

# Maps the forecast's month columns to the labels used in ERP reports.
ERP_MONTH_LABELS = {
    column: f"{CURRENT_MONTH_LABEL}+{bucket}" if bucket else CURRENT_MONTH_LABEL
    for bucket, column in enumerate(MONTH_COLUMNS)
}


def read_erp(
    load_table: Callable[[str], DataFrame], exact_types: bool = False
) -> Extract:
    """Read the forecast and balance inputs, renaming columns and casting to the declared types.

    ``load_table`` returns a DataFrame for an ERP table name, for example
    ``lambda name: spark.table(f"erp.{name}")``. Raises ``SchemaError`` if a column is missing or,
    with ``exact_types``, if its type differs from the declared type.
    """
    tables = {}
    for table, (erp_table, column_map) in ERP_TABLES.items():
        df = load_table(erp_table)
        source_types = {name.upper(): dtype for name, dtype in df.dtypes}
        if missing := [
            name for name in column_map.values() if name.upper() not in source_types
        ]:
            raise SchemaError(f"Table {erp_table} lacks {', '.join(missing)}")
        cast_exprs = []
        for column, erp_column in column_map.items():
            field = SCHEMAS[table][column]
            source_type = source_types[erp_column.upper()]
            if exact_types and source_type != (
                expected_type := field.dataType.simpleString()
            ):
                raise SchemaError(
                    f"Table {erp_table}: {erp_column} is {source_type}, not {expected_type}"
                )
            cast_exprs.append(_build_cast_expr(erp_column, source_type, field))
        tables[table] = df.selectExpr(*cast_exprs)
    return Extract(**tables)


def _build_cast_expr(column: str, source_type: str, field: StructField) -> str:
    if source_type == "string" and field.dataType == DateType():
        # String dates use yyyyMMdd; all zeros or an empty string means null.
        column = (
            f"to_date(IF({column} IN ('', '00000000'), NULL, {column}), 'yyyyMMdd')"
        )
    return f"CAST({column} AS {field.dataType.simpleString()}) AS {field.name}"


def erp_forecast(forecast: DataFrame) -> DataFrame:
    """Rename the published forecast's columns to the names that ERP reports expect."""
    column_map = {**ERP_MONTH_LABELS, "loaded_at": "TIMESTAMP"}
    return forecast.toDF(
        *(column_map.get(column, column.upper()) for column in forecast.columns)
    )


def erp_balance(daily_balance: DataFrame) -> DataFrame:
    """Rename the daily balance columns to their ERP names."""
    return daily_balance.withColumnsRenamed(ERP_TABLES["daily_balance"][1])
