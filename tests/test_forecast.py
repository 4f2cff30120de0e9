"""Test the forecast rules against worked examples, and the jobs that write the forecast."""

import csv
from collections import defaultdict
from dataclasses import replace
from datetime import date, datetime, timezone
from decimal import Decimal
from pathlib import Path

import pytest

from stockwright.clock import now, today
from stockwright.functions.horizon import MONTH_COLUMNS
from stockwright.functions.keys import DEMAND_KEY
from stockwright.operators.forecast import build_forecast
from stockwright.plans import forecast
from stockwright.plans.demand import forecast_daily_spread
from stockwright.plans.forecast.backfill import get_snapshot_table
from stockwright.plans.forecast.publish import run_forecast
from stockwright.sources.extract import DEMAND_TABLES, read_extract
from stockwright.sources.tables import Table
from tests.builders import (
    AS_OF,
    assign_reservation_ids,
    reservation,
    make_rows,
    shift_months,
    read_table_rows,
)
from tests.comparison import (
    assert_matches_sql,
    to_multiset,
    get_physical_plan,
    to_tuples,
)

WORKED_EXAMPLE = {
    "reservations": assign_reservation_ids(
        [
            reservation("A", 100, 30, "2024-01-20"),
            reservation(
                "A", 10, 0, "2021-03-01"
            ),  # before the key window, but counts as backlog
            reservation(
                "A", 0, 5, "2024-01-31"
            ),  # zero required; withdrawal is still subtracted
            reservation("A", 40, 0, "2024-02-01"),
            reservation("A", 10, 25, "2024-03-10"),
            reservation(
                "A", 7, 0, "2025-07-31"
            ),  # after the key window, but in the last month
            reservation("A", 9, 0, "2025-08-01"),
            reservation(
                "B", 5, 0, "2023-01-15", production_order=None, planned_order="N1"
            ),
            reservation("C", 6, 0, "2025-07-15", storage_location="q1"),
            reservation("M", 5, 0, "2024-01-20", location=None),
            # None of the following rows produces a demand key.
            reservation("D", 5, 0, "2023-01-14"),
            reservation("E", 5, 0, "2025-07-16"),
            reservation("F", 5, 5, "2024-01-20"),
            reservation("G", 0, 5, "2024-01-20"),
            reservation("H", 5, 0, "2024-01-20", storage_location="Q1"),
            reservation("I", 5, 0, "2024-01-20", storage_location=None),
            reservation("J", 5, 0, "2024-01-20", production_order=""),
            reservation("K", 5, 0, "2024-01-20", deleted_flag="X"),
            reservation("L", 5, 0, "2024-01-20", final_issue_flag="X"),
            reservation("N", 5, 0, "2024-01-20", deleted_flag=None),
            reservation("", 5, 0, "2024-01-20"),
        ]
    ),
    "sales_orders": make_rows("sales_orders", ("S1",), ("S2",), ("S4",)),
    "sales_items": make_rows(
        "sales_items",
        ("S1", 1, "P1", "A", "T"),
        ("S2", 1, "P1", "A", "T"),  # same delivered quantity as the item above
        ("S2", 2, "P1", "A", "T"),  # completed
        ("S3", 1, "P1", "A", "T"),  # no order header
        ("S4", 1, "P1", "Z", "T"),  # no matching reservation
        ("S4", 2, "P1", "C", "T"),
        ("S4", 3, "P1", "B", "T"),
    ),
    "sales_item_status": make_rows(
        "sales_item_status",
        *[("S1", 1, "A"), ("S2", 1, "B"), ("S2", 2, "C"), ("S3", 1, "A")],
        *[("S4", 1, "A"), ("S4", 2, "A"), ("S4", 3, "A")],
    ),
    "schedule_lines": make_rows(
        "schedule_lines",
        ("S1", 1, "2024-01-10", 50),
        (
            "S1",
            1,
            "2024-01-25",
            50,
        ),  # deduplicated: same item, month and quantity as above
        ("S1", 1, "2024-02-05", 30),
        ("S1", 1, "2024-03-05", 5),
        ("S2", 1, "2023-06-01", 40),
        ("S2", 2, "2024-01-10", 500),
        ("S3", 1, "2024-01-10", 600),
        ("S4", 1, "2024-01-10", 70),
        ("S4", 2, "2025-07-31", 11),
        ("S4", 2, "2025-08-01", 13),
        ("S4", 3, "2024-02-10", None),
    ),
    "delivery_items": make_rows(
        "delivery_items",
        *[("D1", "S1", 1, 12), ("D2", "S1", 1, 8), ("D9", "S1", 1, 99)],
        *[("D1", "S2", 1, 20), ("D2", "S4", 3, 4)],
    ),
    "deliveries": make_rows("deliveries", ("D1",), ("D2",)),
}


def test_worked_example(spark, extract_of):
    rows = to_tuples(forecast.demand_forecast(spark, extract_of(**WORKED_EXAMPLE)))
    assert {
        row[:3]: {bucket: qty for bucket, qty in enumerate(row[3:-1]) if qty != 0}
        for row in rows
    } == {
        ("P1", "A", "T"): {0: 70, 1: 10},
        ("P1", "B", "T"): {},
        ("P1", "C", "T"): {18: 11},
        (None, "M", "T"): {},
    }


def test_sales_overwrite_production(spark, extract_of):
    demand_df = forecast.overlay_demand(spark, extract_of(**WORKED_EXAMPLE))
    nonzero_df = demand_df.filter("production_qty <> 0 OR sales_qty <> 0").drop(
        "location", "demand_type"
    )
    assert sorted(to_tuples(nonzero_df)) == [
        ("A", 0, 75, 70, 70),
        ("A", 1, 40, 10, 10),
        ("A", 2, -15, -15, -15),
        ("A", 18, 7, 0, 0),
        ("B", 0, 5, 0, 0),
        ("C", 18, 6, 11, 11),
    ]


def test_each_table_is_scanned_once_with_filters_pushed_down(spark, sample_dir, capsys):
    result_df = build_forecast(read_extract(spark, sample_dir, *DEMAND_TABLES), AS_OF)
    assert get_physical_plan(result_df).count("FileScan") == len(DEMAND_TABLES)
    result_df.explain("formatted")
    plan = capsys.readouterr().out
    assert "LessThanOrEqual(schedule_date,2025-07-31)" in plan
    assert "Not(StringStartsWith(storage_location,Q))" in plan
    assert "line_text" not in plan and "SinglePartition" not in plan


def test_planning_date_and_load_timestamp_default_to_now(spark, extract_of, output_dir):
    reservations = [
        reservation("NOW", 5, 0, today(spark)),
        reservation("OLD", 5, 0, "2001-01-01"),
    ]
    data_dir = extract_of(reservations=assign_reservation_ids(reservations))
    started_at = now()
    [row] = to_tuples(run_forecast(spark, data_dir, output_dir))
    assert row[1] == "NOW" and started_at <= row[-1] <= now()


def test_empty_result_overwrites_stored_forecast(
    spark, extract_of, empty_dir, output_dir
):
    loaded_at = datetime(2024, 1, 15, 3, tzinfo=timezone.utc)
    initial_df = run_forecast(
        spark, extract_of(**WORKED_EXAMPLE), output_dir, AS_OF, loaded_at
    )
    assert to_multiset(initial_df.select("loaded_at")) == {(loaded_at,): 4}
    run_forecast(spark, empty_dir, output_dir, AS_OF)
    assert Table(spark, output_dir, "demand_forecast").read().isEmpty()


def brute_force_forecast(data_dir: str, as_of: date) -> list[tuple]:
    tables = {name: read_table_rows(data_dir, name) for name in DEMAND_TABLES}

    def get_demand_key(row):
        return tuple(row[column] for column in DEMAND_KEY)

    def get_item_key(row):
        return row["order_id"], row["item_no"]

    demand_keys = {
        get_demand_key(row)
        for row in tables["reservations"]
        if row["material"]
        and row["required_qty"]
        and row["withdrawn_qty"] not in (None, row["required_qty"])
        and row["storage_location"] is not None
        and not row["storage_location"].startswith("Q")
        and (row["production_order"] or row["planned_order"])
        and not {row["deleted_flag"], row["final_issue_flag"]} & {None, "X"}
        and shift_months(as_of, -12)
        <= (row["required_date"] or date.min)
        <= shift_months(as_of, 18)
    }
    delivery_ids = [
        row["delivery_id"]
        for row in tables["deliveries"]
        if row["delivery_id"] is not None
    ]
    delivered = defaultdict(Decimal)
    for row in tables["delivery_items"]:
        delivered[get_item_key(row)] += (
            row["delivered_qty"] or 0
        ) * delivery_ids.count(row["delivery_id"])
    order_ids = {row["order_id"] for row in tables["sales_orders"]}
    open_items = {
        get_item_key(row)
        for row in tables["sales_item_status"]
        if row["status"] in ("A", "B")
        and None not in get_item_key(row)
        and row["order_id"] in order_ids
    }
    rows = []
    for demand_key in demand_keys:
        items = {
            get_item_key(row)
            for row in tables["sales_items"]
            if get_demand_key(row) == demand_key
        } & open_items
        scheduled = defaultdict(set)
        for line in tables["schedule_lines"] if None not in demand_key else []:
            due_date, qty = line["schedule_date"], line["scheduled_qty"]
            if get_item_key(line) in items and due_date and qty is not None:
                bucket = max(
                    0, (due_date.year - as_of.year) * 12 + due_date.month - as_of.month
                )
                scheduled[bucket].add((get_item_key(line), qty))
        monthly_demand = [
            sum(qty for _, qty in scheduled[month])
            - sum({delivered[item] for item, _ in scheduled[month]})
            for month in range(19)
        ]
        rows.append(
            (as_of, *demand_key, *(max(demand, 0) for demand in monthly_demand))
        )
    return rows


def test_backfill_matches_brute_force_on_calendar_boundaries(spark, messy_dir):
    dates = [date(2023, 12, 31), date(2024, 1, 15), date(2024, 2, 1), date(2024, 2, 29)]
    expected = [
        row for as_of in dates for row in brute_force_forecast(messy_dir, as_of)
    ]
    assert to_multiset(forecast.forecast_backfill(spark, messy_dir)) == to_multiset(
        expected
    )


def test_backfill_resumes_and_reruns_single_dates(
    spark, extract_of, empty_dir, output_dir
):
    data_dir = extract_of(**WORKED_EXAMPLE)
    dates = [AS_OF, date(2024, 2, 1)]

    def count_versions():
        return [
            len(get_snapshot_table(spark, output_dir, as_of).versions())
            for as_of in dates
        ]

    forecast.forecast_backfill(spark, data_dir, output_dir, dates[:1])
    forecast.forecast_backfill(spark, data_dir, output_dir, dates)
    assert count_versions() == [1, 1]
    history_df = forecast.forecast_backfill(
        spark, empty_dir, output_dir, dates[1:], rerun=True
    )
    assert count_versions() == [1, 2]
    assert to_multiset(history_df.select("planning_date")) == {(AS_OF,): 4}


def test_incremental_update_writes_only_changed_rows(spark, messy_dir, output_dir):
    report = to_tuples(
        forecast.demand_forecast_incremental(spark, messy_dir, output_dir=output_dir)
    )
    actions = {row[:3]: row[3] for row in report}
    assert set(actions.values()) == {"inserted", "updated", "deleted", "kept"}
    table = Table(spark, output_dir, "demand_forecast")
    stored_rows = to_tuples(table.read())
    expected = [row[:3] + row[4:] for row in report if row[3] != "deleted"]
    assert to_multiset([row[:-1] for row in stored_rows]) == to_multiset(expected)
    first_loaded_at = min(row[-1] for row in stored_rows)
    assert all(
        (row[-1] == first_loaded_at) == (actions[row[:3]] == "kept")
        for row in stored_rows
    )

    rerun_df = forecast.demand_forecast_incremental(
        spark, messy_dir, output_dir=output_dir
    )
    assert to_multiset(rerun_df.select("action")) == {("kept",): len(stored_rows)}
    assert len(table.versions()) == 2


def test_incremental_update_rebuilds_when_planning_date_changes(
    spark, extract_of, output_dir
):
    data_dir = extract_of(**WORKED_EXAMPLE)
    run_forecast(spark, data_dir, output_dir, date(2023, 12, 31))
    forecast.demand_forecast_incremental(spark, data_dir, AS_OF, output_dir)
    stored_df = Table(spark, output_dir, "demand_forecast").read()
    assert_matches_sql(stored_df.drop("loaded_at"), data_dir, "forecast_months")


# Synthetic key values with characters that are often lost in a CSV round trip.
EDGE_CASE_STRINGS = [
    *(
        None,
        "",
        " ",
        " padded ",
        "a,b",
        "a;b",
        "\t",
        '"',
        '""',
        'say "hi"',
        '"a",',
        "'",
    ),
    *(
        "\\",
        '\\"',
        "\\N",
        "null",
        "#note",
        "one\ntwo",
        "one\r\ntwo",
        "one\rtwo",
        "end\r",
        "\n",
    ),
    *("\ufeffmark", "部品🔩", "\u2028", "nul\x00byte", "\x00"),
]


def test_export_round_trip_is_lossless(spark, extract_of, output_dir):
    keys = [(text, f"M{text}", text) for text in EDGE_CASE_STRINGS]
    reservations = [
        reservation(material, 1, 0, AS_OF, location=location, demand_type=demand_type)
        for location, material, demand_type in keys
    ]
    data_dir = extract_of(reservations=assign_reservation_ids(reservations))
    exported_df = forecast.forecast_export(spark, data_dir, output_dir=output_dir)
    assert to_multiset(exported_df.select(DEMAND_KEY)) == dict.fromkeys(
        keys, len(MONTH_COLUMNS)
    )

    export_dir = Path(output_dir, "forecast_export")
    assert len(list(export_dir.glob("month=*"))) == len(MONTH_COLUMNS)
    parsed_rows = []
    for path in export_dir.glob("month=2024-02/*.csv"):
        with path.open(newline="", encoding="utf-8") as csv_file:
            parsed_rows += [tuple(row.values()) for row in csv.DictReader(csv_file)]
    month_fields = ("Current_Month+1", "2024-02-01", "0.000")
    assert to_multiset(parsed_rows) == to_multiset(
        [
            (location or "", material, demand_type or "", *month_fields)
            for location, material, demand_type in keys
        ]
    )


def test_export_overwrites_previous_output(spark, extract_of, empty_dir, output_dir):
    def export_and_count_rows(data_dir):
        exported_df = forecast.forecast_export(spark, data_dir, output_dir=output_dir)
        files = Path(output_dir, "forecast_export").rglob("*.csv")
        return exported_df.count(), sum(
            len(path.read_text().splitlines()[1:]) for path in files
        )

    data_dir = extract_of(**WORKED_EXAMPLE)
    assert (
        export_and_count_rows(data_dir)
        == export_and_count_rows(data_dir)
        == (4 * 19, 4 * 19)
    )
    assert export_and_count_rows(empty_dir) == (0, 0)


def test_item_no_join_key_accepts_bigint_and_rejects_string(spark, messy_dir):
    extract = read_extract(spark, messy_dir, *DEMAND_TABLES)

    def build_with_item_no_type(dtype):
        schedule_df = extract.schedule_lines
        cast_df = schedule_df.withColumn("item_no", schedule_df["item_no"].cast(dtype))
        return build_forecast(replace(extract, schedule_lines=cast_df), AS_OF)

    assert_matches_sql(build_with_item_no_type("bigint"), messy_dir, "forecast_months")
    with pytest.raises(TypeError, match="item_no: string and int"):
        build_with_item_no_type("string")


def test_daily_spread_preserves_month_with_no_remaining_working_days(spark, extract_of):
    saturday = date(2024, 3, 30)
    daily_df = forecast_daily_spread(spark, extract_of(**WORKED_EXAMPLE), saturday)
    assert to_tuples(daily_df.filter("material = 'A'")) == [
        ("P1", "A", "T", saturday, 105)
    ]


def test_drift_compares_calendar_months(spark, extract_of):
    dates = [date(2023, 12, 31), AS_OF, date(2024, 2, 1)]
    drift_df = forecast.forecast_drift(
        spark, extract_of(**WORKED_EXAMPLE), planning_dates=dates
    )
    # As months roll into the backlog, the 20 delivered units are netted once, not per month. The 11
    # units in July 2025 are beyond December's horizon, so only the second comparison includes them.
    assert sorted(to_tuples(drift_df)) == [
        (dates[1], "P1", 1, 60, 20, 0, 80),
        (dates[2], "P1", 1, 91, 20, 0, 111),
    ]
