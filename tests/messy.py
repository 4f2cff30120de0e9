"""Generate a synthetic extract with low-cardinality keys and values to force collisions.

Nulls, empty strings, duplicates, ties, negative quantities and window boundary dates are far
more frequent here than in real data. The malformed feed lines are intentional.
"""

import random
from datetime import datetime, timedelta, timezone

from stockwright.sources.extract import SALES_TABLES
from tests.builders import balance, change, assign_reservation_ids, on, make_rows

LOCATIONS = ["P1", "P1", "P2", "p2", "Ü3", ""]
MATERIALS = ["A", "A", "B", "b", "B ", "C", "D", "E", "F", "G", "Ｚ", "🔩", ""]
DEMAND_TYPES = ["T", "T", "U", ""]
QUANTITIES = [0, 1, 5, 5, 10, 10, 20, 50, 0.001, 7.125, -5]
EDGE_DATES = [
    *(
        "2009-01-01",
        "2020-12-31",
        "2021-01-01",
        "2022-12-31",
        "2023-01-14",
        "2023-01-15",
    ),
    *(
        "2023-02-28",
        "2023-12-31",
        "2024-01-08",
        "2024-01-14",
        "2024-01-15",
        "2024-01-31",
    ),
    *(
        "2024-02-01",
        "2024-02-29",
        "2025-07-15",
        "2025-07-16",
        "2025-07-31",
        "2025-08-01",
    ),
    *("2025-08-29", "2025-08-30", "2099-12-31"),
]
BAD_FIELDS = [
    "12,5",
    "40-",
    "+7",
    "1e3",
    ".5",
    "5.",
    "1.2345",
    "٣",
    "7\n",
    "\t7",
    "20240230",
    "",
]
MIDNIGHT = datetime(2024, 1, 8, tzinfo=timezone.utc)


class MessyDataGenerator(random.Random):
    """Seeded random generator for extract rows."""

    def pick(self, values, nulls=0.04):
        return None if self.random() < nulls else self.choice(values)

    def day(self):
        near_date = on(self.randint(-20, 70))
        past_date = on(self.randint(-1100, 0))
        return self.pick([near_date, near_date, past_date, self.choice(EDGE_DATES)])

    def instant(self, nulls=0.04):
        offset = timedelta(
            hours=12 * self.randint(-5, 5), microseconds=self.randint(-1, 1)
        )
        return self.pick([MIDNIGHT + offset], nulls)

    def key(self):
        values = (self.pick(LOCATIONS), self.pick(MATERIALS), self.pick(DEMAND_TYPES))
        return dict(zip(["location", "material", "demand_type"], values))

    def order_id(self):
        return self.pick(["", "07", *map(str, range(70))])

    def item(self):
        return {"order_id": self.order_id(), "item_no": self.pick([0, 10, 20, 30])}

    def delivery(self):
        return {
            "delivery_id": self.pick(["", *map(str, range(120))]),
            "posted_at": self.instant(),
        }

    def reservation(self):
        return {
            **self.key(),
            "required_qty": self.pick([*QUANTITIES, *QUANTITIES, 5000]),
            "withdrawn_qty": self.pick([0, 0, 0, *QUANTITIES]),
            "required_date": self.day(),
            "storage_location": self.pick(["S1", "S1", "S1", "", "q1", " Q1", "Q1"]),
            "production_order": self.pick(["", "", "1", "2", "3", "4"]),
            "planned_order": self.pick(["", *map(str, range(200))]),
            "deleted_flag": self.pick([""] * 9 + ["x", " ", "X"]),
            "final_issue_flag": self.pick([""] * 9 + ["x", "X"]),
        }

    def repeated(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 6)
        self.shuffle(rows)
        return rows

    def changes(self, reservations):
        latest_by_id = {row["reservation_id"]: row for row in reservations}
        change_log = []
        for change_id in sorted(self.sample(range(-50, 10**12), 600)):
            reservation_id = self.choice(
                [3, self.randint(1, 120), self.randint(-40, 0)]
            )
            row = self.choice(
                [
                    self.reservation(),
                    latest_by_id.get(reservation_id, {}),
                    self.reservation(),
                ]
            )
            op = self.choice(["U", "U", "U", "I", "D", "d"])
            change_log.append(
                change(change_id, reservation_id, op, row, self.instant(nulls=0))
            )
            latest_by_id[reservation_id] = row
        return self.repeated(change_log)

    def balance_row(self, location, material, offset):
        def random_quantity():
            return self.pick([0, 0, 0, *QUANTITIES], nulls=0.004)

        return balance(
            material,
            self.pick([offset], nulls=0.005),
            opening=self.pick([0, 20, 20, 100, -10]),
            transit=random_quantity(),
            need=random_quantity(),
            forecasted=random_quantity(),
            requirement_b=random_quantity(),
            location=location,
            start_balance=self.pick([0, 20], nulls=0.3),
            end_balance=self.pick([0, 20], nulls=0.3),
        )

    def daily_balance(self):
        rows = []
        for location in dict.fromkeys([*LOCATIONS, None]):
            for material in dict.fromkeys([*MATERIALS[:9], "", None]):
                day_offsets = range(
                    self.choice([-16] * 8 + [0, 2]), self.choice([1, 3, 20, 35])
                )
                for offset in [*day_offsets, *self.choice([[]] * 12 + [[563, 564]])]:
                    num_rows = self.choice([1] * 60 + [0, 2])
                    rows += [
                        self.balance_row(location, material, offset)
                        for _ in range(num_rows)
                    ]
        return self.repeated(rows)

    def feed_line(self):
        fields = [self.choice(LOCATIONS), self.choice([*MATERIALS, "NEW"])]
        fields += [f"{on(self.randint(-2, 22)):%Y%m%d}"]
        fields += [
            str(self.choice(QUANTITIES)) for _ in range(self.choice([5] * 12 + [4, 6]))
        ]
        if self.random() < 0.2:
            fields[self.randrange(len(fields))] = self.choice(BAD_FIELDS)
        return self.pick([";".join(fields), " ; ".join(fields)])

    def material_sites(self):
        return [
            {
                "location": location,
                "material": material,
                "lead_time_days": self.pick([0, 3, 10, 45, -2], nulls=0.1),
                "safety_stock": self.pick([0, 20, 50, -5], nulls=0.1),
                "min_lot_qty": self.pick([0, 25, 100, -5], nulls=0.1),
                "unit_cost": self.pick([0, 1, 1, 2.5, 0.01, -1], nulls=0.1),
                "successor_material": self.pick([*MATERIALS, "GONE"], nulls=0.2),
            }
            for location in dict.fromkeys(LOCATIONS)
            for material in dict.fromkeys(MATERIALS)
            if self.random() < 0.9
        ]

    def link(self):
        edge = self.choices([*MATERIALS, "H", "I", "J"], k=2)
        parent, component = edge if self.random() < 0.15 else sorted(edge)
        return {
            "parent_material": parent,
            "component_material": self.pick([component]),
            "qty_per": self.pick([1, 1, 2, 0.5, 0.333, 0, -1]),
        }


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every table, keyed by table name."""
    gen = MessyDataGenerator(seed)

    def generate_rows(count, row_factory):
        return gen.repeated([row_factory() for _ in range(count)])

    def make_order():
        return {
            "order_id": gen.order_id(),
            "customer_id": gen.pick([1, 2, 3], nulls=0.2),
            "order_date": gen.day(),
            "ship_mode": gen.pick(["road", "Sea", "air"], nulls=0.2),
        }

    def make_schedule_line():
        return {
            **gen.item(),
            "schedule_date": gen.day(),
            "scheduled_qty": gen.pick(QUANTITIES),
        }

    def make_delivery_item():
        return {**gen.delivery(), **gen.item(), "delivered_qty": gen.pick(QUANTITIES)}

    def make_delta():
        return {
            **make_order() | gen.key() | make_delivery_item() | make_schedule_line(),
            "extract_date": gen.choice(
                ["2024-01-18", "2024-02-01", "2024-03-01", "2024-04-01"]
            ),
            "table_name": gen.choice([*SALES_TABLES, "reservations", "Deliveries"]),
            "status": gen.pick(statuses),
            "shipped_date": gen.day(),
        }

    past_reservations = [
        {**gen.reservation(), "required_date": on(-days_ago)}
        for days_ago in range(366, 1100)
    ]
    reservations = assign_reservation_ids(
        generate_rows(800, gen.reservation) + past_reservations
    )
    cycles = [(*edge, 1) for edge in ("CC", "DE", "EF", "FD", "IJ", "JI")]
    statuses = ["A", "A", "B", "C", "a", ""]
    feed = [
        {"line_id": n, "sent_at": MIDNIGHT, "raw_line": gen.feed_line()}
        for n in range(400)
    ]
    return {
        "reservations": reservations,
        "reservation_changes": gen.changes(reservations),
        "sales_orders": generate_rows(150, make_order),
        "sales_items": generate_rows(400, lambda: {**gen.item(), **gen.key()}),
        "sales_item_status": generate_rows(
            600, lambda: {**gen.item(), "status": gen.pick(statuses)}
        ),
        "schedule_lines": generate_rows(2000, make_schedule_line),
        "delivery_items": generate_rows(300, make_delivery_item),
        "deliveries": generate_rows(
            170, lambda: {**gen.delivery(), "shipped_date": gen.day()}
        ),
        "daily_balance": gen.daily_balance(),
        "balance_feed": gen.repeated(feed),
        "material_sites": gen.material_sites(),
        "bom_links": generate_rows(45, gen.link) + make_rows("bom_links", *cycles),
        "sales_deltas": generate_rows(500, make_delta),
    }
