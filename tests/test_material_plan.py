"""Test the time-phased material plan against a worked example and a brute-force reference."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal
from graphlib import TopologicalSorter

from stockwright.plans.supply import time_phased_material_plan
from stockwright.statements import load_statement
from tests.builders import (
    AS_OF,
    balance,
    assign_reservation_ids,
    on,
    reservation,
    make_rows,
    read_table_rows,
)
from tests.comparison import to_multiset, run_sql, to_tuples


def test_planned_release_creates_component_requirements(spark, extract_of):
    reservations = [
        reservation("BIKE", 12, 0, on(10)),
        reservation("BIKE", 9, 0, on(20)),
    ]
    sites = make_rows(
        "material_sites", ("BIKE", "P1", 3, 0, 10), ("WHEEL", "P1", 8, 2, 0)
    )
    data_dir = extract_of(
        reservations=assign_reservation_ids(reservations),
        daily_balance=[
            balance("BIKE", 0, 5),
            balance("WHEEL", 0, 4),
            balance("WHEEL", 12, 0, 6),
        ],
        material_sites=sites,
        bom_links=make_rows("bom_links", ("BIKE", "WHEEL", 2), ("WHEEL", "SPOKE", 30)),
    )
    assert sorted(
        to_tuples(time_phased_material_plan(spark, data_dir).drop("location"))
    ) == [
        ("BIKE", 0, "make", on(7), on(10), 10, 3, False),
        ("BIKE", 0, "make", on(17), on(20), 10, 4, False),
        ("SPOKE", 2, "buy", on(0), on(0), 540, 0, False),
        ("SPOKE", 2, "buy", on(9), on(9), 420, 0, False),
        ("WHEEL", 1, "make", on(-1), on(7), 18, 2, True),
        ("WHEEL", 1, "make", on(9), on(17), 14, 2, False),
    ]


def brute_force_plan(data_dir: str) -> list[tuple]:
    def fetch_rows(statement_name):
        return run_sql(data_dir, load_statement(statement_name)).to_pylist()

    net_flows = defaultdict(lambda: defaultdict(Counter))
    for row in fetch_rows("line_of_balance_filled"):
        opening = row["start_balance"] if row["balance_date"] == AS_OF else 0
        supply = opening + row["in_transit"] + row["forecasted"]
        net_flows[row["material"]][row["location"]][row["balance_date"]] += supply
    for row in fetch_rows("dated_demand"):
        if row["location"] is not None and (row["due_date"] or date.max) <= date(
            2025, 7, 31
        ):
            due_date = max(row["due_date"], AS_OF)
            net_flows[row["material"]][row["location"]][due_date] -= row["open_qty"]

    links = to_tuples(run_sql(data_dir, load_statement("bom_acyclic_links")))
    parents = {material: set() for material in net_flows if material}
    for parent, component, _ in links:
        parents.setdefault(component, set()).add(parent)
    sites = {
        (s["location"], s["material"]): s
        for s in read_table_rows(data_dir, "material_sites")
    }

    orders, levels = [], {}
    for material in TopologicalSorter(parents).static_order():
        levels[material] = 1 + max(
            map(levels.get, parents.get(material, [])), default=-1
        )
        components = [
            (component, qty_per)
            for parent, component, qty_per in links
            if parent == material
        ]
        for location, daily_flows in net_flows[material].items():
            site, stock = sites.get((location, material), {}), 0
            safety_stock, min_lot_qty, lead_time = (
                max(site.get(name) or 0, 0)
                for name in ("safety_stock", "min_lot_qty", "lead_time_days")
            )
            for due_date, net_flow in sorted(daily_flows.items()):
                stock += net_flow
                if stock >= safety_stock:
                    continue
                order_qty = max(safety_stock - stock, min_lot_qty)
                release_date = due_date - timedelta(lead_time)
                stock += order_qty
                order_attrs = (
                    location,
                    material,
                    levels[material],
                    "make" if components else "buy",
                )
                orders.append(
                    (
                        *order_attrs,
                        release_date,
                        due_date,
                        order_qty,
                        stock,
                        release_date < AS_OF,
                    )
                )
                for component, qty_per in components:
                    required_qty = (order_qty * qty_per).quantize(
                        Decimal("0.001"), ROUND_HALF_UP
                    )
                    net_flows[component][location][
                        max(release_date, AS_OF)
                    ] -= required_qty
    return orders


def test_plan_matches_brute_force(spark, messy_dir):
    expected = brute_force_plan(messy_dir)
    assert max(order[2] for order in expected) >= 3
    assert to_multiset(time_phased_material_plan(spark, messy_dir)) == to_multiset(
        expected
    )
