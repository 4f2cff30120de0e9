"""Test reservation pegging, including a hot key with daily supply that spans several partitions."""

import random

from stockwright.plans import supply
from tests.builders import balance, assign_reservation_ids, on, reservation
from tests.comparison import assert_matches_sql, to_tuples


def test_pegging_matches_worked_example(spark, extract_of):
    reservations = [reservation("A", 8, 0, on(1)), reservation("A", 4, 0, on(-2))]
    reservations += [
        reservation("A", 9, 0, on(9)),
        reservation("UNTRACKED", 1, 0, on(0)),
    ]
    balances = [
        balance("A", 0, opening=10),
        balance("A", 2, transit=-3),
        balance("A", 4, transit=5),
    ]
    data_dir = extract_of(
        reservations=assign_reservation_ids(reservations), daily_balance=balances
    )
    pegged_df = supply.reservation_pegging(spark, data_dir)
    assert set(to_tuples(pegged_df.drop("location", "material"))) == {
        (2, on(0), 4, 2),
        (1, on(0), 6, 0),
        (1, on(4), 2, 3),
        (3, on(4), 3, 0),
        (3, None, 6, None),
    }


def test_pegging_handles_hot_key_with_daily_supply_across_horizon(
    spark, extract_of, spread_out
):
    rng = random.Random(2)
    quantities = [0.5, 1, 2, 2, 30]
    reservations = [
        reservation("HOT", rng.choice(quantities), 0, on(rng.randrange(3)))
        for _ in range(400)
    ]
    balances = [
        balance("HOT", offset, transit=rng.choice([1, 2, 8])) for offset in range(564)
    ]
    data_dir = extract_of(
        reservations=assign_reservation_ids(reservations), daily_balance=balances
    )
    pegged_df = supply.reservation_pegging(spark, data_dir)
    assert pegged_df.select("supply_date").distinct().count() == len(balances) + 1
    assert_matches_sql(pegged_df, data_dir, "reservation_pegging")
