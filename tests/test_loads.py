"""Test balance feed and change log loads, including idempotency and out-of-order input."""

import random
from datetime import date
from decimal import Decimal

import pytest

from stockwright.operators.feed import parse_lines
from stockwright.plans import loads
from stockwright.plans.loads.feed import ControlTotalError
from stockwright.plans.loads.reservations import merge_changes
from stockwright.sources.extract import read_table
from stockwright.sources.tables import KeyedTable, AppendOnlyTable, Table
from tests.builders import (
    AS_OF,
    balance,
    change,
    make_df,
    assign_reservation_ids,
    reservation,
    read_table_rows,
)
from tests.comparison import assert_matches_sql, to_multiset, to_tuples

# Synthetic feed lines, most deliberately malformed, mapped to their expected parse status.
EXPECTED_STATUS_BY_LINE = {
    " p1 ; M 1 ; 20240229 ;; -0.5 ;999999999999999.999;007;0": "ok",
    "\t;M;19000101;;;;;": "ok",
    "P;M;29991231;1;1;1;1;1": "ok",
    None: "bad_shape",
    "": "bad_shape",
    "P;M;20240115;1;1;1;1": "bad_shape",
    "P;M;20240115;1;1;1;1;1;": "bad_shape",
    " ;M;nonsense;1;1;1;1;1": "bad_key",
    "P;M;20230229;x;1;1;1;1": "bad_date",
    "P;M;19000229;1;1;1;1;1": "bad_date",
    "P;M;18991231;1;1;1;1;1": "bad_date",
    "P;M;30000101;1;1;1;1;1": "bad_date",
    "P;M;20240100;1;1;1;1;1": "bad_date",
    "P;M;20240115\n;1;1;1;1;1": "bad_date",
    "P;M;２０２４０１１５;1;1;1;1;1": "bad_date",
    "P;M;20240115;1;1;1;1;1\n": "bad_number",
    "P;M;20240115;1;1;1;1;1\r": "bad_number",
    "P;M;20240115;-;1;1;1;1": "bad_number",
    "P;M;20240115;1;1.0000;1;1;1": "bad_number",
    "P;M;20240115;1;1;1000000000000000;1;1": "bad_number",
    "P;M;20240115;1;1;1;\u00a01;1": "bad_number",
}
FEED = [
    {"line_id": line_id, "raw_line": line}
    for line_id, line in enumerate(EXPECTED_STATUS_BY_LINE)
]


def test_parse_lines_returns_statuses_and_values(spark):
    parsed = sorted(to_tuples(parse_lines(make_df(spark, "balance_feed", FEED * 2))))
    assert [(row[-1], row[1]) for row in parsed] == list(
        EXPECTED_STATUS_BY_LINE.items()
    )
    max_qty = Decimal("999999999999999.999")
    assert parsed[0][2:-1] == (
        "p1",
        "M 1",
        date(2024, 2, 29),
        None,
        Decimal("-0.5"),
        max_qty,
        7,
        0,
    )
    assert {value for row in parsed if row[1] != "ok" for value in row[2:-1]} == {None}


def test_overlapping_feeds_are_deduplicated(spark, extract_of, output_dir):
    loads.balance_feed_load(spark, extract_of(balance_feed=FEED[:9]), output_dir)
    second_load_df = loads.balance_feed_load(
        spark, extract_of(balance_feed=FEED[1:]), output_dir
    )
    assert second_load_df.count() == len(FEED) - 1
    assert Table(spark, output_dir, "feed_accepted").read().count() == 3
    quarantined_df = (
        Table(spark, output_dir, "feed_quarantine").read().select("raw_line", "status")
    )
    assert to_multiset(quarantined_df) == to_multiset(
        [line for line in EXPECTED_STATUS_BY_LINE.items() if line[1] != "ok"]
    )


def test_duplicate_stored_lines_fail_control_total(spark, extract_of, output_dir):
    data_dir = extract_of(balance_feed=FEED)
    loads.balance_feed_load(spark, data_dir, output_dir)
    accepted_table = AppendOnlyTable(spark, output_dir, "feed_accepted")
    accepted_table.append(accepted_table.read())
    with pytest.raises(ControlTotalError):
        loads.balance_feed_load(spark, data_dir, output_dir)


def test_balance_upsert_is_idempotent(spark, messy_dir, output_dir):
    first_df = loads.balance_upsert(spark, messy_dir, output_dir)
    second_df = loads.balance_upsert(spark, messy_dir, output_dir)
    assert to_multiset(second_df.drop("action")) == to_multiset(first_df.drop("action"))
    assert second_df.filter("action = 'inserted'").isEmpty()


def test_balance_upsert_keeps_highest_line_id_across_feeds(
    spark, extract_of, output_dir
):
    def upsert(**line_ids):
        feed = [
            {
                "line_id": line_id,
                "raw_line": f"P1;{material};20240115;{line_id};0;0;0;0",
            }
            for material, line_id in line_ids.items()
        ]
        data_dir = extract_of(balance_feed=feed, daily_balance=[balance("A", 0)] * 2)
        merged_df = loads.balance_upsert(spark, data_dir, output_dir)
        return sorted(
            to_tuples(merged_df.select("material", "opening_actual", "action"))
        )

    assert upsert(A=5, B=6) == [("A", 5, "updated"), ("B", 6, "inserted")]
    assert upsert(A=4, B=7, C=1) == [
        ("A", 5, "kept"),
        ("B", 7, "updated"),
        ("C", 1, "inserted"),
    ]
    stored_df = Table(spark, output_dir, "revised_balance").read()
    assert to_multiset(stored_df.select("material", "opening_actual")) == to_multiset(
        [("A", 5), ("B", 7), ("C", 1)]
    )


def test_net_change_preserves_earlier_revisions(spark, extract_of, output_dir):
    balances = [
        balance(material, offset, opening=1) for material in "AB" for offset in (0, 1)
    ]

    def run_net_change(lines):
        feed = [
            {"line_id": line_id, "raw_line": f"P1;{line};0;0;0"}
            for line_id, line in lines.items()
        ]
        data_dir = extract_of(balance_feed=feed, daily_balance=balances)
        changed_df = loads.balance_net_change(spark, data_dir, output_dir=output_dir)
        return sorted(to_tuples(changed_df.select("material", "old_end", "new_end")))

    assert run_net_change({5: "A;20240115;50;0"}) == [("A", 1, 50)] * 2
    second_feed = {4: "A;20240115;7;0", 6: "A;20240116;0;3", 7: "B;20240116;0;1"}
    assert run_net_change(second_feed) == [("A", 50, 53), ("B", 1, 2)]
    table = Table(spark, output_dir, "running_balance")
    stored_df = table.read().select("material", "end_balance")
    assert sorted(to_tuples(stored_df)) == [("A", 50), ("A", 53), ("B", 1), ("B", 2)]
    assert [version.kind for version in table.versions()] == ["full", "patch", "patch"]


def test_change_log_merge_is_order_independent_and_idempotent(
    spark, messy_dir, output_dir
):
    change_log = read_table_rows(messy_dir, "reservation_changes")
    random.Random(3).shuffle(change_log)
    table = KeyedTable(spark, output_dir, "reservations", ["reservation_id"])
    reservations_df = read_table(spark, messy_dir, "reservations")
    for batch in (
        change_log[0::3],
        change_log[1::3],
        change_log[2::3],
        change_log[0::3],
    ):
        merged_df = merge_changes(
            table, reservations_df, make_df(spark, "reservation_changes", batch)
        )
    assert_matches_sql(merged_df, messy_dir, "reservation_merge")


def test_history_skips_noop_changes_and_is_idempotent(spark, extract_of, output_dir):
    original = reservation("A", 1, 0, AS_OF)
    updated = reservation("A", 2, 0, AS_OF)
    operations = [
        ("U", original),
        ("U", updated),
        ("D", None),
        ("D", None),
        ("I", updated),
    ]
    change_log = [
        change(n, 1, op, row, f"2024-01-16T0{n}:00:00Z")
        for n, (op, row) in enumerate(operations)
    ]
    data_dir = extract_of(
        reservations=assign_reservation_ids([original]),
        reservation_changes=change_log * 2,
    )
    for _ in range(2):
        history_df = loads.reservation_history(spark, data_dir, output_dir)
        validity_df = history_df.selectExpr(
            "version", "required_qty", "hour(valid_from)", "hour(valid_to)"
        )
        assert sorted(to_tuples(validity_df)) == [
            (1, 1, None, 1),
            (2, 2, 1, 2),
            (3, 2, 4, None),
        ]
