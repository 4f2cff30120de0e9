"""Test the line of balance against worked examples and a day-by-day reference implementation."""

import random
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from stockwright.clock import today
from stockwright.operators.balance import MAX_SERIES_ROWS, roll_forward
from stockwright.operators.feed import FIELDS, update_existing_days
from stockwright.plans.balance import future_dates, line_of_balance
from stockwright.plans.balance.publish import run_balance
from stockwright.sources.tables import Table
from tests.builders import AS_OF, balance, make_df, on
from tests.comparison import to_multiset, to_tuples
from tests.work import counted_rows

# (input row, expected start balance, expected end balance)
WORKED_EXAMPLE = [
    (balance("A", -1, 1, 1, 1), -1, -1),
    (balance("A", None, 1, 1, 1), -1, -1),
    (balance("A", 0, 100, 10, 20, forecasted=5, requirement_b=5), -1, 90),
    (balance("A", 1, 999, 0, 100), 90, -10),
    (balance("A", 2, 0, 50, 10), -10, 30),
    (balance("GAP", 0, 10, 0, 1), -1, 9),
    (balance("GAP", 2, 0, 5), None, None),
    (balance("GAP", 3, 0, 5), None, None),
    (balance("NULL_FLOW", 0, 10), -1, 10),
    (balance("NULL_FLOW", 1, 0, None), 10, None),
    (balance("NULL_FLOW", 2, 0, 5), None, None),
    (balance("UNCOUNTED", 1, 50, 5), None, None),
    (balance("AGREEING", 0, 10, 5), -1, 15),
    (balance("AGREEING", 0, 15), -1, 15),
    (balance("AGREEING", 1, 0, 0, 3), 15, 12),
    (balance("RIVALS", 0, 10), -1, 10),
    (balance("RIVALS", 1, 0, 1), 10, 11),
    (balance("RIVALS", 1, 0, 2), 10, 12),
    (balance("RIVALS", 3, 0, 2), None, None),
    (balance(None, 0, 7), -1, 7),
    (balance(None, 1, 0, 1), None, None),
]
ROWS = [row for row, _, _ in WORKED_EXAMPLE]
BALANCE_COLUMNS = ["material", "balance_date", "start_balance", "end_balance"]


def test_worked_example(spark, extract_of):
    result_df = line_of_balance(spark, extract_of(daily_balance=ROWS))
    expected = [
        (row["material"], row["balance_date"], *balances)
        for row, *balances in WORKED_EXAMPLE
    ]
    assert to_multiset(result_df.select(BALANCE_COLUMNS)) == to_multiset(expected)
    assert to_multiset(roll_forward(result_df, AS_OF)) == to_multiset(result_df)


@pytest.mark.parametrize("rival_flow", [2, None])
def test_conflicting_balances_raise_when_carried_forward(
    spark, extract_of, output_dir, rival_flow
):
    rows = [balance("G", 0, 10), balance("G", 1, 0, 1), balance("G", 1, 0, rival_flow)]
    data_dir = extract_of(daily_balance=[*rows, balance("G", 2)])
    with pytest.raises(PySparkException, match="location P1, material G on 2024-01-16"):
        line_of_balance(spark, data_dir, output_dir=output_dir)
    assert not Table(spark, output_dir, "daily_balance").exists()
    assert not list(Path(output_dir).glob("daily_balance/*/*.parquet"))


def reference_balances(rows: list[dict]) -> list[tuple] | None:
    """Return the expected balances for one series, or None if the job should fail on it."""
    results, end_balances = [], set()
    for offset in range(8):
        day_rows = [row for row in rows if row["balance_date"] == on(offset)]
        if day_rows and len(end_balances) > 1:
            return None
        previous_end = next(iter(end_balances), None)
        end_balances = set()
        for row in day_rows:
            start, base = (
                (previous_end, previous_end) if offset else (-1, row["opening_actual"])
            )
            end = (
                None if None in (base, row["in_transit"]) else base + row["in_transit"]
            )
            end_balances.add(end)
            results.append((row["material"], on(offset), start, end))
    return results


def test_random_series_match_reference(spark, spread_out):
    rng, rows, expected = random.Random(7), [], []
    for i in range(2000):
        series = [
            balance(f"M{i}", offset, *rng.choices([1] * 12 + [-3, None], k=2))
            for offset in range(8)
            for _ in range(rng.choice([1] * 6 + [0, 2, 3]))
        ]
        if balances := reference_balances(series):
            rows += series
            expected += balances
    rng.shuffle(rows)
    result_df = roll_forward(make_df(spark, "daily_balance", rows), AS_OF)
    assert to_multiset(result_df.select(BALANCE_COLUMNS)) == to_multiset(expected)


def test_each_row_is_shuffled_once(spark, extract_of, tmp_path, spread_out):
    rows = [balance(f"M{i}", offset, 5, 1) for i in range(20) for offset in range(100)]
    data_dir = extract_of(daily_balance=rows)
    with counted_rows(spark, tmp_path) as metrics:
        end_balances = to_multiset(
            line_of_balance(spark, data_dir).select("end_balance")
        )
    assert end_balances == {(6 + offset,): 20 for offset in range(100)}
    assert metrics["shuffled"] < 1.1 * len(rows)


@pytest.mark.parametrize("most_rows", [0, 2])
def test_oversized_series_produce_same_balances_and_conflicts(
    spark, monkeypatch, most_rows
):
    monkeypatch.setattr("stockwright.operators.balance.MAX_SERIES_ROWS", most_rows)
    result_df = roll_forward(make_df(spark, "daily_balance", ROWS), AS_OF)
    expected = [
        (row["material"], row["balance_date"], *balances)
        for row, *balances in WORKED_EXAMPLE
    ]
    assert to_multiset(result_df.select(BALANCE_COLUMNS)) == to_multiset(expected)
    conflicting_rows = [balance("G", 0, 10), balance("G", 0, 11), balance("G", 1)]
    with pytest.raises(PySparkException, match="location P1, material G on 2024-01-15"):
        roll_forward(make_df(spark, "daily_balance", conflicting_rows), AS_OF).collect()


@pytest.mark.parametrize("most_rows", [2, MAX_SERIES_ROWS])
def test_updates_only_existing_days(spark, monkeypatch, most_rows):
    monkeypatch.setattr("stockwright.operators.balance.MAX_SERIES_ROWS", most_rows)
    unchanged = [
        balance("A", 0),
        balance("A", None),
        balance("B", 0),
        *[balance(None, 1)] * 2,
    ]
    replaced = [balance("A", 1, 3), balance("A", 1, 4), balance("B", 1)]
    updated = [
        balance(material, 1, 7, start_balance=None, end_balance=None)
        for material in "AB"
    ]
    unmatched = [balance("A", 2), balance("B", 2), balance("C", 1)]
    updates_df = make_df(spark, "daily_balance", updated + unmatched).select(FIELDS)
    result_df = update_existing_days(
        make_df(spark, "daily_balance", unchanged + replaced), updates_df
    )
    assert to_multiset(result_df) == to_multiset(
        make_df(spark, "daily_balance", unchanged + updated)
    )


def test_planning_date_defaults_to_today(spark, extract_of, output_dir):
    data_dir = extract_of(
        daily_balance=[balance("A", 0, 4, 3, balance_date=today(spark))]
    )
    assert to_tuples(
        run_balance(spark, data_dir, output_dir).select("end_balance")
    ) == [(7,)]


def test_future_dates_are_sorted(spark, extract_of, spread_out):
    result_df = future_dates(spark, extract_of(daily_balance=ROWS[::-1]))
    assert to_tuples(result_df) == [
        (on(1), 1, 7, 5),
        (on(2), 2, 3, 3),
        (on(3), 3, 2, 2),
    ]
