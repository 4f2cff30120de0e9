"""Declared schemas of the planning extract. All columns are nullable."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
ID = LongType()
QUANTITY = DecimalType(18, 3)
COST = DecimalType(12, 2)
DATE = DateType()
TIMESTAMP = TimestampType()


class SchemaError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


def _build_schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


_RESERVATION_FIELDS = {
    "location": TEXT,
    "material": TEXT,
    "demand_type": TEXT,
    "required_qty": QUANTITY,
    "withdrawn_qty": QUANTITY,
    "required_date": DATE,
    "storage_location": TEXT,
    "production_order": TEXT,
    "planned_order": TEXT,
    "deleted_flag": TEXT,
    "final_issue_flag": TEXT,
}

# The business columns of a reservation. A change event overwrites all of them.
RESERVATION_COLUMNS = list(_RESERVATION_FIELDS)

SCHEMAS = {
    "reservations": _build_schema(
        reservation_id=ID, **_RESERVATION_FIELDS, line_text=TEXT
    ),
    "reservation_changes": _build_schema(
        change_id=ID,
        reservation_id=ID,
        op=TEXT,
        changed_at=TIMESTAMP,
        **_RESERVATION_FIELDS,
    ),
    "sales_orders": _build_schema(
        order_id=TEXT, customer_id=ID, order_date=DATE, ship_mode=TEXT
    ),
    "sales_items": _build_schema(
        order_id=TEXT, item_no=INT, location=TEXT, material=TEXT, demand_type=TEXT
    ),
    "sales_item_status": _build_schema(order_id=TEXT, item_no=INT, status=TEXT),
    "schedule_lines": _build_schema(
        order_id=TEXT, item_no=INT, schedule_date=DATE, scheduled_qty=QUANTITY
    ),
    "delivery_items": _build_schema(
        delivery_id=TEXT,
        order_id=TEXT,
        item_no=INT,
        delivered_qty=QUANTITY,
        posted_at=TIMESTAMP,
    ),
    "deliveries": _build_schema(
        delivery_id=TEXT, shipped_date=DATE, posted_at=TIMESTAMP
    ),
    "daily_balance": _build_schema(
        location=TEXT,
        material=TEXT,
        balance_date=DATE,
        opening_actual=QUANTITY,
        in_transit=QUANTITY,
        forecasted=QUANTITY,
        requirement_a=QUANTITY,
        requirement_b=QUANTITY,
        start_balance=QUANTITY,
        end_balance=QUANTITY,
    ),
    "balance_feed": _build_schema(line_id=ID, sent_at=TIMESTAMP, raw_line=TEXT),
    "material_sites": _build_schema(
        material=TEXT,
        location=TEXT,
        lead_time_days=INT,
        safety_stock=QUANTITY,
        min_lot_qty=QUANTITY,
        unit_cost=COST,
        successor_material=TEXT,
        description=TEXT,
    ),
    "bom_links": _build_schema(
        parent_material=TEXT, component_material=TEXT, qty_per=QUANTITY
    ),
    "sales_deltas": _build_schema(
        extract_date=DATE,
        table_name=TEXT,
        order_id=TEXT,
        customer_id=ID,
        order_date=DATE,
        ship_mode=TEXT,
        item_no=INT,
        location=TEXT,
        material=TEXT,
        demand_type=TEXT,
        status=TEXT,
        schedule_date=DATE,
        scheduled_qty=QUANTITY,
        delivery_id=TEXT,
        delivered_qty=QUANTITY,
        posted_at=TIMESTAMP,
        shipped_date=DATE,
    ),
}


def check_schema(table: str, actual_schema: StructType) -> None:
    """Raise ``SchemaError`` listing every declared column that is missing or has the wrong type."""
    actual_types = {field.name.lower(): field.dataType for field in actual_schema}
    errors = []
    for field in SCHEMAS[table]:
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] != field.dataType:
            actual = actual_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"{field.name} is {actual}, not {expected}")
    if errors:
        raise SchemaError(f"Table {table}: {'; '.join(errors)}")
