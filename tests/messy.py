"""Generate a small extract with frequent data quality issues of every kind.

All data is synthetic, and the malformed text is intentional. IDs are drawn from narrow ranges to
force collisions, one hot key per entity receives about a third of the references, and every
nullable column contains some nulls.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from random import Random
from typing import Any

from coachyard.catalog.operational import DEPOT_TABLES, OPERATIONAL
from tests.support import change

LARGE_INT = 2**40
TABLE_ROW_COUNTS = {
    "tickets": 900,
    "trips": 120,
    "routes": 40,
    "buses": 14,
    "customers": 70,
}
TABLE_ROW_COUNTS |= {"employees": 10, "locations": 8, "payments": 500}

NAMES = [
    "Ana",
    "ana ",
    "ÅSA",
    "åsa",
    " Ana",
    "",
    "   ",
    "x" * 20 + "  ",
    "😀" * 20,
    "Ana\t",
]
WEEKDAYS = [
    "Monday",
    "monday ",
    "WEDNESDAY",
    None,
    "Friday",
    "saturday  ",
    "Sunday",
    " Sunday",
]
TIMES = [0, 59, 39600, 39601, 43259, 43260, 50400, 60000, 72000, 72001, 86399]
AMOUNTS = ["10.00", "10.00", "12.35", "20.00", "99999999.99"]
INVALID_AMOUNTS = ["0.00", "-1.00", "-7.50"]

VALID_TEXT_BY_TYPE = {
    "decimal": ["12.50", "3", " 7.005 ", "+2.4449", "99999999.994"],
    "date": [
        "2016-01-31",
        "2016-02-29",
        "2016-07-01",
        "2017-02-01",
        "2017-06-30",
        "2017-12-31",
    ],
    "boolean": ["0", "1"],
    "string": ["Deep", "regular  ", "EMERGENCY", "Deep" + " " * 120],
}
INVALID_TEXT_BY_TYPE = {
    "decimal": [
        "12,50",
        "",
        "1e3",
        ".5",
        "5.",
        "-4",
        "0.004",
        "99999999.995",
        "٣",
        "3\n",
        "\t3",
    ],
    "date": [
        "2017-02-30",
        "2016-1-1",
        " 2016-01-01",
        "2016-01-01\n",
        "0000-01-01",
        "2016",
        "",
    ],
    "boolean": ["true", "2", " 1", ""],
    "string": ["", "é" * 100, "é" * 101, 'say "hi"\\', "P-1", "p-1 "],
}
MALFORMED_JSON = [
    None,
    "",
    "null",
    "[]",
    '{"cost": 1}',
    '{"cost": {}}',
    '{"cost": "1"',
    "{'cost': '1'}",
]
MALFORMED_JSON += ['{"cost": "1"} x', '[{"cost": "1"}]', '{"other": true}']

# Row counts per table in the operational export, excluding the parts tables.
EXPORT_ROW_COUNTS = {
    "Customers": 30,
    "Employees": 6,
    "Locations": 20,
    "Routes": 30,
    "Buses": 10,
}
EXPORT_ROW_COUNTS |= {
    "Cabins": 12,
    "Trips": 60,
    "Tickets": 400,
    "Discounts": 12,
    "TicketDiscounts": 500,
}
EXPORT_ROW_COUNTS |= {
    "Drivers": 12,
    "DriverAssignments": 60,
    "CustomerReviews": 80,
    "SafetyMetrics": 40,
}
EXPORT_ROW_COUNTS |= dict.fromkeys(
    ["Payments", "Exchanges", "Luggage", "Refunds", "Salaries"], 25
)
EXPORT_ROW_COUNTS |= dict.fromkeys(
    ["MaintenanceLogs", "CleaningLogs", "Damages", "Insurance", "Fuel_Gas"], 9
)
# Typical values for export columns where a constraint or report expects specific ones.
EXPECTED_COLUMN_VALUES = {
    "Buses.status": ["Active", "retired "],
    "Trips.status": ["Completed", "COMPLETED ", "Scheduled"],
    "Tickets.status": ["Active", "used ", "Used", "Refunded"],
    "status": ["Completed", "refunded ", "Processed", "Pending"],
    "customer_type": ["Corporate", "corporate "],
    "cabin_type": ["Economy", "premium ", "vip"],
    "discount_type": ["Percentage", "Fixed Amount"],
    "applicable_to": ["Ticket"],
    "day_of_week": WEEKDAYS,
    "city": NAMES[:5],
    "state": ["Örn", "ÖRN "],
    "last_service_date": [None],
    "end_date": ["2019-01-01"],
    "arrival_time": [90_000],
    "estimated_duration": [30, 1500, 2**31 - 1],
    "scheduled_time": [*TIMES, -4000],
}


class MessyDataGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)

    def pick(self, typical_values: Any, edge_cases: Any = ()) -> Any:
        """Return a random typical value, or occasionally an edge case or null."""
        draw = self.random.random()
        if draw < 0.05:
            return None
        return self.random.choice(
            list(edge_cases if edge_cases and draw < 0.12 else typical_values)
        )

    def link(self, table: str) -> int | None:
        if self.random.random() < 0.3:
            return LARGE_INT + 1
        return self.pick(
            range(LARGE_INT, LARGE_INT + TABLE_ROW_COUNTS[table]),
            [-1, LARGE_INT - 1, LARGE_INT - 2],
        )

    def day(self) -> date | None:
        days = [date(2016, 1, 1) + timedelta(n) for n in (*range(0, 731, 5), 365, 366)]
        return self.pick(days, [date(2015, 12, 31), date(2018, 1, 1), date(1900, 1, 1)])

    def person(self) -> dict[str, Any]:
        phones = [f"555010{n:04d}" for n in range(400)]
        emails = [f"{c}{n}@example.test" for c in "ëË" for n in range(90)]
        years = [1900, 1950, 1951, 1952, 1980, 1981, 1994, 1995, 1996, 2019]
        birth_dates = [date(year, month, 1) for year in years for month in (2, 3)]
        return {
            "first_name": self.pick(NAMES, ["y" * 21]),
            "last_name": self.pick(NAMES),
            "birth_date": self.pick([*birth_dates, date(2000, 2, 29)]),
            "email": self.pick(emails, ["", " "]),
            "gender": self.pick(["M", "F", "m", "f "], [" M", "X", ""]),
            "phone1": self.pick(phones, ["555", "555010000   "]),
            "phone2": self.pick([*phones, *["555"] * 400], ["0000000000"]),
        }

    def tickets(self) -> dict[str, Any]:
        purchase_date = self.day()
        return {
            "trip_id": self.link("trips"),
            "customer_id": self.pick(
                [self.link("customers"), self.link("customers"), None]
            ),
            "customer_name": self.pick(NAMES),
            "employee_id": self.link("employees"),
            "purchase_date": purchase_date,
            "purchase_time": self.pick(TIMES, [86400, -1]),
            "boarding_date": self.pick([purchase_date], [self.day()]),
            "boarding_time": self.pick(TIMES, [86400, None]),
            "purchase_location_id": self.link("locations"),
            "cabin_type_id": self.pick(range(1, 6), [99]),
            "discount_id": self.pick([None, None, None, 1, 2, 3, 4], [99]),
            "final_price": self.pick(AMOUNTS, INVALID_AMOUNTS),
        }

    def trips(self) -> dict[str, Any]:
        return {
            "trip_date": self.day(),
            "route_id": self.link("routes"),
            "bus_id": self.link("buses"),
            "start_time_actual": self.pick(TIMES),
        }

    def routes(self) -> dict[str, Any]:
        return {
            "weekday_id": self.pick(range(1, 9), [99]),
            "scheduled_start_time": self.pick(TIMES),
            "scheduled_end_time": self.pick(TIMES),
            "city_state_id_origin": self.pick([1] * 5 + list(range(1, 14))),
            "city_state_id_destination": self.pick(range(1, 14)),
        }

    def buses(self) -> dict[str, Any]:
        return {
            "brand": self.pick(["Örn", "ÖRN ", "örn"], [""]),
            "model": self.pick(["A1"], ["B2"]),
            "license_plate": self.pick(["zz-1", "ZZ-1 "], ["zz-2"]),
            "capacity": self.pick([20, 20, 30, 31, 60], [0, -1]),
        }

    def customers(self) -> dict[str, Any]:
        return self.person() | {
            "registration_date": self.day(),
            "address_line1": self.pick(NAMES),
            "city_state_id": self.pick(range(1, 14)),
        }

    def employees(self) -> dict[str, Any]:
        return self.person() | {"hire_date": self.day()}

    def locations(self) -> dict[str, Any]:
        return {"name": self.pick(NAMES), "location_type_id": self.pick([1, 2, 3, 99])}

    def code_lists(self) -> list[dict[str, Any]]:
        lookups = {
            "weekdays": WEEKDAYS,
            "cities_states": [*NAMES, None],
            "colours": ["Red"],
        }
        lookups |= {
            "cabin_types": [*NAMES[:4], None],
            "discounts": ["Ana", "Ana", None, "Åsa"],
        }
        lookups |= {
            "location_types": NAMES[:3],
            "payment_methods": ["Cash", "cash", None],
        }
        return [
            {
                "code_id": code,
                "list_name": list_name,
                "name": name,
                "percentage": percentage,
            }
            for list_name, names in lookups.items()
            for code, name in enumerate(names, start=1)
            for percentage in [self.random.choice(["33.33", "100.00", "7.50", None])]
        ]

    def change(self, number: int) -> dict[str, Any]:
        table = self.random.choice(["tickets", "trips", "buses", "customers"])
        key_column = {"buses": "bus_id"}.get(table, f"{table[:-1]}_id")
        op = self.random.choice("IIIUUUUDDDX")
        key_range = range(LARGE_INT - 3, LARGE_INT + min(TABLE_ROW_COUNTS[table], 40))
        return {
            "change_id": LARGE_INT - number,
            "statement_id": self.random.randrange(70),
            "target_table": table if self.random.random() < 0.98 else "routes",
            "op": op,
            "changed_at": datetime(2018, 2, 1)
            + timedelta(hours=self.random.randrange(12)),
            "username": self.random.choice(["desk", "web"]),
            **({} if op == "D" else getattr(self, table)()),
            key_column: self.pick(
                [*key_range, *[LARGE_INT + 1] * (len(key_range) // 2)]
            ),
        }

    def payments(self, tickets: list[dict[str, Any]]) -> list[dict[str, Any]]:
        tickets_by_id = {ticket["ticket_id"]: ticket for ticket in tickets}
        statuses = ["Completed", "completed ", "Pending", "REFUNDED", "Failed"]
        versions = {}
        for _ in range(TABLE_ROW_COUNTS["payments"] * 2):
            ticket_id = self.pick(
                [self.link("tickets"), LARGE_INT + self.random.randrange(40)]
            )
            ticket = tickets_by_id.get(ticket_id, {})
            midnight = datetime.fromisoformat(
                str(ticket.get("purchase_date") or "2017-01-01")
            )
            delay = self.random.choice([-1, 0, 60, 86400, 86400.000001, 200000])
            version = {
                "payment_id": self.link("payments") or LARGE_INT,
                "ticket_id": ticket_id,
                "amount": self.pick(AMOUNTS, INVALID_AMOUNTS),
                "payment_date": self.day(),
                "method_id": self.pick([1, 2, 3], [99]),
                "transaction_id": self.pick(
                    [f"{c}{n}" for c in "tT" for n in range(500)], [""]
                ),
                "status": self.pick(statuses, [" Pending", "Void"]),
                "updated_at": midnight
                + timedelta(0, (ticket.get("purchase_time") or 0) + delay),
            }
            versions[version["payment_id"], version["updated_at"]] = version
        return list(versions.values())

    def adjustment(self, number: int, payments: list[dict[str, Any]]) -> dict[str, Any]:
        payment = self.random.choice(payments)
        return {
            "adjustment_id": LARGE_INT + number,
            "kind": self.pick(["refund", "exchange", "cancellation"]) or "Refund",
            "adjustment_date": self.day(),
            "ticket_id": self.pick(
                [payment["ticket_id"], LARGE_INT + self.random.randrange(40)], [None]
            ),
            "new_ticket_id": self.pick(
                range(LARGE_INT - 1, LARGE_INT + 40), [payment["ticket_id"]]
            ),
            "payment_id": self.pick([payment["payment_id"]], [7]),
            "trip_id": self.pick([self.link("trips")], [None]),
            "customer_id": self.link("customers"),
            "amount": self.pick(AMOUNTS, INVALID_AMOUNTS),
            "status": self.pick(
                ["Processed", "processed ", "Pending", "Rejected"], ["Done"]
            ),
            "initiated_by": self.pick(["Customer", "COMPANY "], ["Agent", ""]),
            "reason": self.pick(["late", "word " * 2000]),
        }

    def depot_record(self, number: int) -> dict[str, Any]:
        kind = self.random.choice(list(DEPOT_TABLES))
        values = {"note": "ignored"}
        for field in DEPOT_TABLES[kind].fields:
            base_type = field.type.partition("(")[0]
            if (
                base_type != "bigint"
                and not field.computed
                and self.random.random() < 0.93
            ):
                values[field.name] = self.pick(
                    VALID_TEXT_BY_TYPE[base_type], INVALID_TEXT_BY_TYPE[base_type]
                )
        payload = json.dumps(
            values, ensure_ascii=number < 300, indent=self.random.choice([None, 1])
        )
        return {
            "record_id": LARGE_INT + number,
            "kind": kind if self.random.random() < 0.98 else kind.upper(),
            "sent_at": datetime(2017, 1, 1) + timedelta(self.random.randrange(-3, 3)),
            "bus_id": self.link("buses"),
            "trip_id": self.link("trips"),
            "driver_id": self.pick([1, 2, 3]),
            "luggage_id": self.pick([None, 1]),
            "payload": self.pick([payload], MALFORMED_JSON),
        }

    def parts_row(self, number: int) -> dict[str, Any]:
        """Generate an operational export row for a parts table; keys may be null or duplicated."""
        table_names = [
            "PartInventory",
            "PartSuppliers",
            "Suppliers",
            "PartsUsed",
            "partsused",
        ]
        return {
            "row_id": LARGE_INT - number,
            "table_name": self.random.choice(table_names),
            **{
                key: self.pick(list(range(9)))
                for key in ("part_id", "part_supplier_id", "supplier_id")
            },
            **{
                name: self.pick([-1, 0, 5, 2**31 - 1])
                for name in ("quantity", "reorder_level", "lead_time")
            },
            **{name: self.pick(["Bolt ", "Écrou"]) for name in ("name", "part_name")},
            "active": self.pick([True, False]),
            "usage_date": self.pick(["2017-01-01", "2017-06-30"]),
        }

    def exported_row(self, name: str, number: int) -> dict[str, Any]:
        """Generate an operational export row that usually satisfies its table's constraints."""
        table = OPERATIONAL[name]
        parent_row_counts = {
            fk.column: EXPORT_ROW_COUNTS.get(fk.parent, 5) for fk in table.foreign_keys
        }
        values_by_type = {
            "bigint": ([number], [0]),
            "int": ([1, 3, 5, 6, 100], [0, 101]),
            "decimal": (["1.00", "1.00", "9.99"], INVALID_AMOUNTS),
            "date": (
                ["2016-01-31", "2016-02-01", "2016-02-29"],
                ["2018-02-28", "2018-03-01"],
            ),
            "boolean": ([True, False], []),
            "string": ([f"é{number}"], ["É0 ", "x" * 300]),
        }
        row = {"table_name": name}
        for field in (field for field in table.fields if not field.computed):
            typical_values, edge_cases = values_by_type[field.type.partition("(")[0]]
            typical_values = EXPECTED_COLUMN_VALUES.get(
                f"{name}.{field.name}"
            ) or EXPECTED_COLUMN_VALUES.get(field.name, typical_values)
            if field.name in parent_row_counts:
                typical_values = range(parent_row_counts[field.name])
                edge_cases = [-1]
            row[field.name] = self.random.choice(
                typical_values if self.random.random() < 0.98 else [*edge_cases, None]
            )
        return row

    def as_feed(self, rows: list[dict[str, Any]]) -> list[dict[str, Any]]:
        """Return the rows in random order, with some duplicated and one repeated many times."""
        feed = rows + self.random.sample(rows, len(rows) // 10) + rows[:1] * 30
        self.random.shuffle(feed)
        return feed


def generate_messy_tables(seed: int) -> dict[str, list[dict[str, Any]]]:
    generator = MessyDataGenerator(seed)
    tables = {
        name: [
            {
                {"buses": "bus_id"}.get(name, f"{name[:-1]}_id"): LARGE_INT + n,
                **getattr(generator, name)(),
            }
            for n in range(size)
        ]
        for name, size in TABLE_ROW_COUNTS.items()
        if name != "payments"
    }
    # Copy a few rows under new IDs to create duplicate sales and double-booked trips.
    for name, key in (("tickets", "ticket_id"), ("trips", "trip_id")):
        tables[name] += [row | {key: row[key] + 10**6} for row in tables[name][:9]]
    payments = generator.payments(tables["tickets"])
    recent_deletes = [
        change(30_000 + n, "customers", "D", customer_id=LARGE_INT + n)
        for n in range(TABLE_ROW_COUNTS["customers"])
    ]
    export_specs = [
        (name, number)
        for name, size in EXPORT_ROW_COUNTS.items()
        for number in range(size)
    ]
    export_specs += export_specs[::15]
    return tables | {
        "code_lists": generator.code_lists(),
        "payments": generator.as_feed(payments),
        "row_changes": generator.as_feed([generator.change(n) for n in range(900)])
        + recent_deletes,
        "adjustments": generator.as_feed(
            [generator.adjustment(n, payments) for n in range(160)]
        ),
        "depot_records": generator.as_feed(
            [generator.depot_record(n) for n in range(700)]
        ),
        "operational_rows": [
            *(generator.parts_row(n) for n in range(120)),
            *(
                generator.exported_row(*spec) | {"row_id": -n}
                for n, spec in enumerate(export_specs)
            ),
        ],
    }
