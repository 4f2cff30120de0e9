"""Compare extract history, forecast accuracy and stock policy replay with Python references."""

import math
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import date, timedelta
from decimal import Decimal

import pytest

from stockwright.plans.forecast import forecast_accuracy
from stockwright.plans.loads.history import (
    EXTRACT_DATES,
    TABLE_KEYS,
    QUANTITY_COLUMN_BY_TABLE,
    ExtractHistory,
    extract_history,
)
from stockwright.plans.supply import stock_policy_replay
from stockwright.sources.extract import SALES_TABLES, read_extract
from stockwright.sources.schemas import SCHEMAS
from tests.builders import (
    assign_reservation_ids,
    reservation,
    make_rows,
    read_table_rows,
)
from tests.comparison import to_multiset, to_tuples
from tests.test_forecast import brute_force_forecast
from tests.work import counted_rows


def replay_table_as_of(data_dir: str, table: str, as_of: date) -> list[dict]:
    """Return a table's rows as of the given date by applying its revisions in order."""

    def get_key(row):
        return tuple(row[column] for column in TABLE_KEYS[table])

    rows_by_key = defaultdict(list)
    for row in read_table_rows(data_dir, table):
        rows_by_key[get_key(row)].append(row)
    if table == "reservations":
        for row in sorted(
            read_table_rows(data_dir, "reservation_changes"),
            key=lambda r: r["change_id"],
        ):
            if row["changed_at"].date() < as_of:
                rows_by_key[get_key(row)] = [row | {"revised": True}] * (
                    row["op"] != "D"
                )
    else:
        for row in sorted(
            read_table_rows(data_dir, "sales_deltas"), key=lambda r: r["extract_date"]
        ):
            if (
                row["table_name"] == table
                and row["extract_date"] <= as_of
                and None not in get_key(row)
            ):
                same_extract_rows = [
                    r
                    for r in rows_by_key[get_key(row)]
                    if r.get("extract_date") == row["extract_date"]
                ]
                rows_by_key[get_key(row)] = [
                    *same_extract_rows,
                    row | {"revised": True},
                ]
    return [row for group in rows_by_key.values() for row in group]


def test_history_load_is_order_independent_and_idempotent(spark, messy_dir, output_dir):
    extract = read_extract(spark, messy_dir, *SCHEMAS)
    history = ExtractHistory(spark, output_dir)
    with pytest.raises(FileNotFoundError):
        history.on(EXTRACT_DATES[0])
    recent_deltas_df = extract.sales_deltas.filter("extract_date >= '2024-03-01'")
    odd_id_changes_df = extract.reservation_changes.filter("change_id % 2 = 1")
    history.load(
        replace(
            extract,
            sales_deltas=recent_deltas_df,
            reservation_changes=odd_id_changes_df,
        )
    )
    history.load(extract)

    dates = [date(2024, 1, 8), *EXTRACT_DATES]
    expected = []
    for as_of, table in ((as_of, table) for as_of in dates for table in TABLE_KEYS):
        rows = replay_table_as_of(messy_dir, table, as_of)
        total_qty = sum(
            row.get(QUANTITY_COLUMN_BY_TABLE.get(table)) or 0 for row in rows
        )
        expected.append(
            (as_of, table, len(rows), sum("revised" in row for row in rows), total_qty)
        )
    assert to_multiset(
        extract_history(spark, messy_dir, output_dir, dates)
    ) == to_multiset(expected)
    assert len(history.revisions.versions()) == 2

    items = replay_table_as_of(messy_dir, "sales_items", dates[3])
    columns = SCHEMAS["sales_items"].names
    assert to_multiset(history.on(dates[3]).sales_items) == to_multiset(
        [tuple(map(r.get, columns)) for r in items]
    )
    rejected = [
        (row["extract_date"], table)
        for row in read_table_rows(messy_dir, "sales_deltas")
        if (table := row["table_name"]) not in SALES_TABLES
        or None in map(row.get, TABLE_KEYS[table])
    ]
    assert (
        to_multiset(history.quarantine().select("extract_date", "table_name"))
        == to_multiset(rejected)
        != {}
    )


def test_accuracy_matches_brute_force(spark, messy_dir, extract_of):
    latest_tables = {
        table: replay_table_as_of(messy_dir, table, EXTRACT_DATES[-1])
        for table in TABLE_KEYS
    }
    keys_by_item = defaultdict(set)
    shipped_dates = defaultdict(list)
    for row in latest_tables["sales_items"]:
        keys_by_item[row["order_id"], row["item_no"]].add(
            (row["location"], row["material"], row["demand_type"])
        )
    for row in latest_tables["deliveries"]:
        if row["delivery_id"] is not None and row["shipped_date"]:
            shipped_dates[row["delivery_id"]].append(row["shipped_date"])

    expected = defaultdict(lambda: [0] * 4)
    for as_of in EXTRACT_DATES[:-1]:
        snapshot_dir = extract_of(
            **{
                table: replay_table_as_of(messy_dir, table, as_of)
                for table in TABLE_KEYS
            }
        )
        forecasts = {
            row[1:4]: row[4:] for row in brute_force_forecast(snapshot_dir, as_of)
        }
        actuals = Counter()
        for row in latest_tables["delivery_items"]:
            item = row["order_id"], row["item_no"]
            shipped_date = min(shipped_dates[row["delivery_id"]], default=date.min)
            if (
                None not in item
                and len(keys_by_item[item]) == 1
                and as_of <= shipped_date < EXTRACT_DATES[-1]
            ):
                actuals[*keys_by_item[item], shipped_date.month - as_of.month] += (
                    row["delivered_qty"] or 0
                )
        forecast_buckets = {
            (key, month) for key in forecasts for month in range(4 - as_of.month)
        }
        for key, bucket in forecast_buckets | set(actuals):
            forecast_qty = forecasts.get(key, [0] * 3)[bucket]
            actual_qty = actuals[key, bucket]
            if None not in key and (forecast_qty or actual_qty):
                for i, value in enumerate(
                    (
                        forecast_qty,
                        actual_qty,
                        abs(forecast_qty - actual_qty),
                        actual_qty * (key not in forecasts),
                    )
                ):
                    expected[as_of, bucket, key[0]][i] += value

    result_rows = to_tuples(forecast_accuracy(spark, messy_dir))
    assert to_multiset([row[:-1] for row in result_rows]) == to_multiset(
        [(*key, *totals) for key, totals in expected.items()]
    )
    for *_, actual_qty, abs_error, _, wape in result_rows:
        assert wape == (
            pytest.approx(float(abs_error / actual_qty)) if actual_qty > 0 else None
        )


def test_completed_items_are_not_shuffled_per_forecast(
    spark, extract_of, tmp_path, spread_out
):
    completed_orders = [(f"S{n}", "C", "2023-05-02") for n in range(2000)]
    orders = [*completed_orders, ("OPEN", "B", "2024-03-05")]
    tables = {
        "sales_orders": [(order_id,) for order_id, _, _ in orders],
        "sales_items": [(order_id, 10, "P1", "A", "T") for order_id, _, _ in orders],
        "sales_item_status": [(order_id, 10, status) for order_id, status, _ in orders],
        "schedule_lines": [
            (order_id, 10, due_date, 9) for order_id, _, due_date in orders
        ],
        "delivery_items": [(order_id, order_id, 10, 4) for order_id, _, _ in orders],
        "deliveries": [(order_id, due_date) for order_id, _, due_date in orders],
    }
    data_dir = extract_of(
        reservations=assign_reservation_ids([reservation("A", 9, 0, "2024-02-01")]),
        **{table: make_rows(table, *rows) for table, rows in tables.items()},
    )
    with counted_rows(spark, tmp_path) as metrics:
        actual = to_multiset(forecast_accuracy(spark, data_dir))
    expected = [
        (as_of, 3 - as_of.month, "P1", 5, 4, 1, 0, 0.25) for as_of in EXTRACT_DATES[:-1]
    ]
    assert actual == to_multiset(expected)
    assert metrics["shuffled"] < 2 * len(tables) * len(orders)


def test_stock_policy_replay_worked_example(spark, extract_of):
    withdrawals = [
        ("2022-06-01", 100),
        ("2023-01-01", 5),
        ("2023-01-02", 4),
        ("2023-12-31", 1),
    ]
    reservations = assign_reservation_ids(
        [reservation("A", 9, qty, day) for day, qty in withdrawals]
    )
    site = dict(
        location="P1", material="A", lead_time_days=2, safety_stock=1, min_lot_qty=5
    )
    data_dir = extract_of(reservations=reservations, material_sites=[site])
    # Stock starts at 6.548 and falls to exactly the reorder point (1.548) on day 1, so no order is
    # placed. It drops to -2.452 on day 2 and stays there until the lot of 5 arrives on day 4.
    mean_stock = pytest.approx((2 * 1.548 + 361 * 2.548) / 365)
    expected = ("P1", "A", Decimal("1.548"), 10, Decimal("7.548"), 1, 2, mean_stock)
    assert to_tuples(stock_policy_replay(spark, data_dir)) == [expected]


def test_stock_policy_replay_matches_reference(spark, messy_dir):
    consumption, expected = defaultdict(Counter), {}
    for row in read_table_rows(messy_dir, "reservations"):
        if (row["withdrawn_qty"] or 0) > 0 and row["required_date"]:
            consumption[row["location"], row["material"]][row["required_date"]] += row[
                "withdrawn_qty"
            ]
    for site in read_table_rows(messy_dir, "material_sites"):
        series_key = site["location"], site["material"]
        daily_demand = [
            consumption[series_key][date(2023, 1, 1) + timedelta(offset)]
            for offset in range(365)
        ]
        lead_time, safety_stock, min_lot_qty = (
            max(site[column] or 0, 0)
            for column in ("lead_time_days", "safety_stock", "min_lot_qty")
        )
        prior_year_qty = sum(
            qty for day, qty in consumption[series_key].items() if day.year == 2022
        )
        reorder_point = (
            safety_stock
            + Decimal(math.ceil(lead_time * prior_year_qty * 1000 / 365)) / 1000
        )
        stock, orders, fulfilled_qty, end_balances = (
            reorder_point + min_lot_qty,
            [],
            0,
            [],
        )
        for day_index, demand in enumerate(daily_demand):
            stock += sum(qty for due_day, qty in orders if due_day == day_index)
            fulfilled_qty += min(demand, max(stock, 0))
            stock -= demand
            if (
                shortfall := reorder_point
                - stock
                - sum(qty for due_day, qty in orders if due_day > day_index)
            ) > 0:
                orders.append(
                    (day_index + max(lead_time, 1), max(shortfall, min_lot_qty))
                )
            end_balances.append(stock)
        mean_stock = pytest.approx(
            float(sum(max(balance, 0) for balance in end_balances)) / 365
        )
        if any(daily_demand):
            expected[series_key] = (
                reorder_point,
                sum(daily_demand),
                fulfilled_qty,
                len(orders),
                sum(balance < 0 for balance in end_balances),
                mean_stock,
            )
    assert {
        row[:2]: row[2:] for row in to_tuples(stock_policy_replay(spark, messy_dir))
    } == expected
