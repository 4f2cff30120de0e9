"""Test joins with a hot key on both sides, where a many-to-many join would yield 10 billion rows."""

from decimal import Decimal

import pytest

from stockwright.operators.balance import roll_forward
from stockwright.operators.sales import open_sales, sales_cells
from stockwright.plans.audits.balance import count_stale_balances
from stockwright.plans.demand.orders import compute_on_time_in_full
from stockwright.sources.extract import Extract
from stockwright.sources.schemas import SCHEMAS
from stockwright.streaming.deliveries import with_match_flag
from tests.builders import AS_OF, on
from tests.comparison import to_tuples

HOT_KEY_ROWS = 100_000
HOT_ITEM_KEY = {"order_id": "'S1'", "item_no": "10"}

pytestmark = pytest.mark.usefixtures("spread_out")


@pytest.fixture
def repeated(spark):
    """Return a factory that builds tables from SQL expressions over ``id``; other columns are null."""

    def build_table(name, num_rows=HOT_KEY_ROWS, **column_exprs):
        columns = [
            f"CAST({column_exprs.get(field.name, 'NULL')} AS {field.dataType.simpleString()})"
            for field in SCHEMAS[name]
        ]
        return spark.range(num_rows).selectExpr(*columns).toDF(*SCHEMAS[name].names)

    return build_table


def counted(df, *columns):
    return set(to_tuples(df.groupBy(*columns).count()))


def test_sales_joins_handle_hot_order_item(repeated):
    extract = Extract(
        sales_orders=repeated("sales_orders", order_id="'S1'", customer_id="id + 7"),
        sales_items=repeated(
            "sales_items", **HOT_ITEM_KEY, location=1, material="id", demand_type=1
        ),
        sales_item_status=repeated("sales_item_status", **HOT_ITEM_KEY, status="'B'"),
        schedule_lines=repeated(
            "schedule_lines",
            **HOT_ITEM_KEY,
            schedule_date="'2024-01-10'",
            scheduled_qty="id",
        ),
        delivery_items=repeated(
            "delivery_items", **HOT_ITEM_KEY, delivery_id=1, delivered_qty=0.001
        ),
        deliveries=repeated("deliveries", delivery_id=1, shipped_date="'2024-01-09'"),
    )
    open_qty = sum(range(HOT_KEY_ROWS)) - HOT_KEY_ROWS * HOT_KEY_ROWS * Decimal("0.001")
    cells_df = sales_cells(open_sales(extract), AS_OF)
    assert counted(cells_df, "bucket", "qty") == {(0, open_qty, HOT_KEY_ROWS)}
    assert to_tuples(compute_on_time_in_full(extract, AS_OF)) == [
        (7, on(-14), 1, 0, 0.0)
    ]


def test_balance_handles_duplicate_dates_with_same_net_flow(repeated):
    balance_df = repeated(
        "daily_balance",
        2 * HOT_KEY_ROWS,
        **dict.fromkeys(["location", "material", "forecasted", "requirement_b"], 0),
        balance_date="date_add('2024-01-15', int(id % 2))",
        opening_actual=10,
        in_transit="id + 1",
        requirement_a="id",
        end_balance="id",
    )
    balance_counts = counted(
        roll_forward(balance_df, AS_OF), "balance_date", "start_balance", "end_balance"
    )
    assert balance_counts == {
        (on(0), None, 11, HOT_KEY_ROWS),
        (on(1), 11, 12, HOT_KEY_ROWS),
    }
    audit_df = count_stale_balances(balance_df, AS_OF).select(
        "balance_date", "no_prior_rows", "bad_start_rows"
    )
    assert sorted(to_tuples(audit_df)) == [
        (on(0), HOT_KEY_ROWS, 0),
        (on(1), 0, HOT_KEY_ROWS),
    ]


def test_match_flag_handles_hot_delivery_with_distinct_timestamps(repeated):
    headers_df = repeated(
        "deliveries", delivery_id=1, posted_at="timestamp_seconds(-id)"
    )
    items_df = repeated(
        "delivery_items", delivery_id=1, posted_at="timestamp_seconds(id + 1)"
    )
    expected_matches = 24 * 3600
    match_counts = counted(with_match_flag(items_df, headers_df), "matched")
    assert match_counts == {
        (True, expected_matches),
        (False, HOT_KEY_ROWS - expected_matches),
    }
