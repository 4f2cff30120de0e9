"""Hand-calculated test cases for reports and plans, covering ties, nulls and boundary values."""

from datetime import date
from decimal import Decimal

from stockwright.plans import audits, demand, models, stock, structure, supply
from tests.builders import (
    AS_OF,
    balance,
    assign_reservation_ids,
    on,
    reservation,
    make_rows,
)
from tests.comparison import to_multiset, to_tuples


def sold(*lines: tuple) -> dict[str, list[dict]]:
    """Build sales tables with one open order per (material, date, quantity), numbered from 1."""
    orders = [(str(order_id), *line) for order_id, line in enumerate(lines, 1)]
    return {
        "sales_orders": make_rows("sales_orders", *((n,) for n, *_ in orders)),
        "sales_items": make_rows(
            "sales_items", *((n, 10, "P1", m, "T") for n, m, *_ in orders)
        ),
        "sales_item_status": make_rows(
            "sales_item_status", *((n, 10, "A") for n, *_ in orders)
        ),
        "schedule_lines": make_rows(
            "schedule_lines", *((n, 10, d, q) for n, _, d, q in orders)
        ),
    }


def make_forecast_inputs(**quantities) -> dict[str, list[dict]]:
    """Build input tables that yield the given current-month forecast quantity per material."""
    reservations = assign_reservation_ids(
        [reservation(material, 1, 0, AS_OF) for material in quantities]
    )
    return {
        "reservations": reservations,
        **sold(*((m, AS_OF, q) for m, q in quantities.items())),
    }


def site(material, **settings) -> dict:
    return {"location": "P1", "material": material, **settings}


def test_order_promises_include_every_open_sales_line(spark, extract_of):
    lines = [
        ("A", on(1), 6),
        ("A", on(1), 4),
        ("A", on(2), 3),
        ("A", on(9), 1),
        ("B", on(1), 1),
    ]
    data_dir = extract_of(
        **sold(*lines, (None, on(1), 1)),
        reservations=assign_reservation_ids([reservation("A", 2, 0, on(1))]),
        daily_balance=[balance("A", 0, opening=10), balance("A", 5, transit=5)],
    )
    promises_df = supply.sales_order_promises(spark, data_dir)
    assert sorted(
        to_tuples(
            promises_df.select("order_id", "promised_date", "days_late", "status")
        )
    ) == [
        ("1", on(1), 0, "on_time"),
        ("2", on(1), 0, "on_time"),
        ("3", on(5), 3, "late"),
        ("4", None, None, "short"),
        ("5", None, None, "untracked"),
        ("6", None, None, "untracked"),
    ]


def test_slow_moving_stock_last_use_has_no_lookback_limit(spark, extract_of):
    usage = [
        ("A", 3, on(-1)),
        ("B", 3, "2019-05-06"),
        ("C", 10, "2023-01-16"),
        ("E", 4, None),
    ]
    usage += [("D", 10, "2023-01-15"), ("E", 4, on(1)), ("E", None, on(-1))]
    data_dir = extract_of(
        reservations=assign_reservation_ids(
            [reservation(m, 20, used_qty, day) for m, used_qty, day in usage]
        ),
        daily_balance=[balance(material, 0, opening=10) for material in "ABCDE"],
        material_sites=[site("A", unit_cost=2)],
    )
    assert sorted(
        to_tuples(stock.slow_moving_stock(spark, data_dir).drop("location"))
    ) == [
        ("A", 10, 3, on(-1), 14),
        ("B", 10, 0, date(2019, 5, 6), None),
        ("D", 10, 0, date(2023, 1, 15), None),
        ("E", 10, 0, None, None),
    ]


def test_settings_audit_covers_every_planned_location_material_pair(spark, extract_of):
    valid_settings = {"lead_time_days": 1, "safety_stock": 0, "unit_cost": 0.01}
    data_dir = extract_of(
        **sold(("sold", AS_OF, 4)),
        reservations=assign_reservation_ids(
            [reservation("ok ", 3, 1, None), reservation(None, 3, 1, None)]
        ),
        daily_balance=[balance("stocked", 0), balance("gone", -1)],
        bom_links=make_rows(
            "bom_links", ("sold", "OK", 1), ("OK", "part", 2), ("idle", "spare", 1)
        ),
        material_sites=[
            site("OK", **valid_settings),
            site("stocked", **valid_settings | {"lead_time_days": 0}),
        ],
    )
    assert sorted(
        to_tuples(audits.planning_settings_gaps(spark, data_dir).drop("location"))
    ) == [
        ("ok ", "misspelled", 2),
        ("part", "no_site", 0),
        ("sold", "no_site", 4),
        ("stocked", "no_lead_time", 0),
    ]


def test_date_gap_at_horizon_end_does_not_shorten_risk_projection(spark, extract_of):
    data_dir = extract_of(daily_balance=[balance("A", 0, opening=5), balance("A", 40)])
    assert models.shortage_probability(spark, data_dir).first().projected_days == 31


DIAMOND_BOM = make_rows(
    "bom_links",
    *(("A", "B", 1), ("A", "B", 1), ("A", "C", 0.5), ("B", "D", 0.001), ("C", "D", 3)),
    *(("A", None, 1), ("A", "E", None), ("D", "D", 1)),
)


def test_bom_explosion_sums_demand_over_all_paths(spark, extract_of):
    data_dir = extract_of(**make_forecast_inputs(A=10, C=1), bom_links=DIAMOND_BOM)
    exploded_df = structure.bom_demand_explosion(spark, data_dir)
    result_df = exploded_df.selectExpr(
        "material", "direct_qty", "round(dependent_qty, 9)"
    )
    assert sorted(to_tuples(result_df)) == [
        ("A", 10, 0),
        ("B", 0, 20),
        ("C", 1, 5),
        ("D", 0, 18.02),
    ]


def test_netting_uses_stock_once_and_rounds_dependent_demand_half_up(spark, extract_of):
    opening_stock = [("A", None), ("B", 19.5), ("B", 2), ("C", 6), ("D", -4)]
    balances = [balance(material, 0, opening) for material, opening in opening_stock]
    data_dir = extract_of(
        **make_forecast_inputs(A=10, C=1), bom_links=DIAMOND_BOM, daily_balance=balances
    )
    assert sorted(
        to_tuples(supply.multilevel_netting(spark, data_dir).drop("location"))
    ) == [
        ("A", 10, 0, 10),
        ("B", 20, 19.5, 0.5),
        ("C", 6, 6, 0),
        ("D", Decimal("0.001"), 0, Decimal("0.001")),
    ]


def test_cumulative_lead_time_follows_critical_path(spark, extract_of):
    lead_times = {"A": 1, "B": 4, "C": 4, "D": None}
    sites = [
        site(material, lead_time_days=days) for material, days in lead_times.items()
    ]
    result_df = structure.cumulative_lead_time(
        spark, extract_of(bom_links=DIAMOND_BOM, material_sites=sites)
    )
    assert dict(to_tuples(result_df.select("material", "cumulative_days"))) == dict(
        A=5, B=4, C=4, D=0
    )


def test_replenishment_orders_only_below_safety_stock(spark, extract_of):
    daily_demand = [0, 5, 1, 9, 30]
    balances = [
        balance("A", day, opening=10, need=need)
        for day, need in enumerate(daily_demand)
    ]
    sites = [site("A", safety_stock=5, min_lot_qty=10, lead_time_days=4), site("B")]
    data_dir = extract_of(
        daily_balance=[*balances, balance("B", 0, None, need=2)], material_sites=sites
    )
    assert sorted(
        to_tuples(supply.replenishment_plan(spark, data_dir).drop("location"))
    ) == [
        ("A", on(2), 10, 14, on(-2), True),
        ("A", on(4), 30, 5, on(0), False),
        ("B", on(0), 2, 0, on(0), False),
    ]


def test_receipts_are_rescheduled_to_need_date(spark, extract_of):
    flows = [(0, 5), (0, 1), (3, 2), (3, 0), (0, None), (3, 3), (3, 3)]
    balances = [
        balance("A", day, 5, transit, need) for day, (transit, need) in enumerate(flows)
    ]
    result_df = supply.receipt_reschedules(spark, extract_of(daily_balance=balances))
    assert sorted(to_tuples(result_df.select("due_date", "need_date", "action"))) == [
        (on(2), on(1), "expedite"),
        (on(3), on(5), "defer"),
        (on(5), on(6), "defer"),
        (on(6), None, "cancel"),
    ]


def test_transfers_fill_the_largest_deficit_first(spark, extract_of):
    opening_stock = {"P2": 5, "P1": 5, "P3": -7, "P4": -4, "P5": 0, None: 99}
    balances = [
        balance("A", 0, opening, location=location)
        for location, opening in opening_stock.items()
    ]
    transfers_df = stock.stock_transfers(
        spark, extract_of(daily_balance=balances)
    ).drop("material")
    assert sorted(to_tuples(transfers_df)) == [
        ("P1", "P3", 5),
        ("P2", "P3", 2),
        ("P2", "P4", 3),
    ]


def test_abc_class_changes_exactly_at_cumulative_share_thresholds(spark, extract_of):
    tables = make_forecast_inputs(W=80, Y=7.5, X=7.5, Z=5, unpriced=500)
    sites = [*(site(material, unit_cost=1) for material in "WXYZ"), site("unpriced")]
    result_df = demand.material_abc(spark, extract_of(**tables, material_sites=sites))
    expected = [(1, "W", "A"), (2, "X", "B"), (3, "Y", "B"), (4, "Z", "C")]
    assert (
        sorted(to_tuples(result_df.select("position", "material", "abc_class")))
        == expected
    )


def test_days_of_supply_includes_days_with_demand_met_exactly(spark, extract_of):
    balances = [balance("A", 0, 5), balance("A", 1, need=5), balance("A", 2, need=None)]
    balances += [balance("A", 4, need=1), balance("A", 5, transit=9, need=2)]
    result_df = stock.days_of_supply(spark, extract_of(daily_balance=balances)).orderBy(
        "balance_date"
    )
    assert to_tuples(result_df.select("end_balance", "cover_days", "lasts_to_end")) == [
        *[(5, 3, False), (0, 2, False), (0, 1, False)],
        *[(0, 0, False), (-1, 0, False), (6, 0, True)],
    ]


def test_shortage_history_projects_from_each_stock_snapshot(spark, extract_of):
    balances = [balance("A", -2, 3, need=3), *[balance("A", -1, None, need=1)] * 2]
    balances += [
        balance("A", 0, 4),
        balance("A", 1, need=None),
        balance("B", -15),
        balance("B", -14),
    ]
    result_df = stock.shortage_history(spark, extract_of(daily_balance=balances)).drop(
        "location"
    )
    expected = [
        (on(-14), "B", 1, 0, None),
        (on(-2), "A", 3, -1, on(-1)),
        (on(0), "A", 1, 4, None),
    ]
    assert sorted(to_tuples(result_df)) == expected


def test_deliveries_are_allocated_once_in_fifo_order(spark, extract_of):
    tables = sold(("A", on(-9), 5))
    extra_lines = [(on(1), 4), (on(1), 4), (on(2), 6), (None, 9), (on(3), -1)]
    tables["schedule_lines"] += make_rows(
        "schedule_lines", *(("1", 10, *line) for line in extra_lines)
    )
    shipments = [("D", 5), ("D", 3), ("D", None), ("no header", 50)]
    data_dir = extract_of(
        **tables,
        delivery_items=make_rows(
            "delivery_items", *((d, "1", 10, qty) for d, qty in shipments)
        ),
        deliveries=make_rows("deliveries", ("D",), ("D",)),
    )
    result_df = demand.open_order_book(spark, data_dir).select(
        "schedule_date", "scheduled_qty", "open_qty"
    )
    assert sorted(to_tuples(result_df)) == [(on(1), 8, 5), (on(2), 6, 6)]


def test_duplicate_reservations_reference_first_occurrence(spark, extract_of):
    open_row = reservation("A", 5, 1, None)
    closed_row = reservation("A", 5, 5, None)
    rows = assign_reservation_ids(
        [
            open_row,
            open_row,
            open_row | {"required_qty": 5.001},
            open_row,
            closed_row,
            closed_row,
        ]
    )
    result_df = audits.duplicate_reservations(spark, extract_of(reservations=rows))
    assert to_multiset(
        result_df.select("reservation_id", "original_id", "open_qty")
    ) == to_multiset([(2, 1, 4), (4, 1, 4)])


def test_outliers_exceed_lower_median_by_more_than_twenty_mads(spark, extract_of):
    # With five lines each of 8, 10, 12 and 14: lower median 10, median absolute deviation (MAD) 2.
    past_qtys = [8, 10, 12, 14] * 5
    history = [
        reservation(m, q, q, on(-1))
        for m, qtys in (("A", past_qtys), ("B", past_qtys[1:]))
        for q in qtys
    ]
    open_lines = [("A", 51), ("A", 50), ("A", None), ("B", 999)]
    rows = assign_reservation_ids(
        [*(reservation(material, q, 0, None) for material, q in open_lines), *history]
    )
    result_df = audits.reservation_outliers(spark, extract_of(reservations=rows))
    assert to_tuples(result_df) == [(1, "A", 51, 10, 2, 20.5)]
