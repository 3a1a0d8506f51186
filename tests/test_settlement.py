"""Test cancelled-trip settlement against a row-by-row reference implementation."""

from collections import Counter

from pyspark.sql.functions import col, lit

from coachyard import Warehouse
from coachyard.catalog.operational import OPERATIONAL
from coachyard.plans.editing import update_rows
from coachyard.plans.settlement import CANCELLATION_REASON, settle_cancelled_trips
from coachyard.policy import BUSINESS_DATE
from tests.row_by_row import read_exported_rows, load_reference, to_typed_table
from tests.support import to_multiset, to_tuples

OUTPUT_TABLES = ("Tickets", "Cancellations", "Refunds", "DriverAssignments")


def equals_normalized(row, value, column="status"):
    return row[column].rstrip(" ").lower() == value


class SettlementReference:
    """In-memory reference implementation of settlement that tracks totals per trip."""

    def __init__(self, source):
        self.exported = read_exported_rows(source)
        self.tables = load_reference(self.exported)[1]
        self.done = Counter()

    def add(self, name, **row):
        id_column = OPERATIONAL[name].id_column
        max_id = max(
            existing[id_column] or 0
            for existing in self.exported[name] + self.tables[name]
        )
        self.tables[name].append(
            {id_column: max_id + 1, "reason": CANCELLATION_REASON, **row}
        )

    def by_company(self, ticket):
        return any(
            row["ticket_id"] == ticket["ticket_id"]
            and equals_normalized(row, "company", "initiated_by")
            for row in self.tables["Cancellations"]
        )

    def cancel(self, ticket):
        if not self.by_company(ticket):
            ids = {
                name: ticket[name] for name in ("trip_id", "ticket_id", "customer_id")
            }
            cancellation = {
                "cancellation_date": BUSINESS_DATE,
                "initiated_by": "Company",
            }
            self.add("Cancellations", **ids, **cancellation)
        ticket["status"] = "Cancelled"
        self.done[ticket["trip_id"], "tickets"] += 1

    def refund(self, payment, trip_id):
        amount_due = payment["amount"] - sum(
            row["amount"]
            for row in self.tables["Refunds"]
            if row["payment_id"] == payment["payment_id"]
            and not equals_normalized(row, "rejected")
        )
        if amount_due > 0:
            ids = {name: payment[name] for name in ("ticket_id", "payment_id")}
            self.add(
                "Refunds",
                **ids,
                amount=amount_due,
                refund_date=BUSINESS_DATE,
                status="Pending"
            )
            self.done.update({(trip_id, "refunds"): 1, (trip_id, "amount"): amount_due})

    def settle(self):
        cancelled_trips = {
            row["trip_id"]
            for row in self.tables["Trips"]
            if equals_normalized(row, "cancelled")
        }
        refundable_tickets = {}
        for ticket in sorted(self.tables["Tickets"], key=lambda row: row["ticket_id"]):
            if ticket["trip_id"] in cancelled_trips and equals_normalized(
                ticket, "active"
            ):
                self.cancel(ticket)
            if (
                ticket["trip_id"] in cancelled_trips
                and equals_normalized(ticket, "cancelled")
                and self.by_company(ticket)
            ):
                refundable_tickets[ticket["ticket_id"]] = ticket["trip_id"]
        for payment in sorted(
            self.tables["Payments"], key=lambda row: row["payment_id"]
        ):
            if payment["ticket_id"] in refundable_tickets and equals_normalized(
                payment, "completed"
            ):
                self.refund(payment, refundable_tickets[payment["ticket_id"]])
        assignments = self.tables["DriverAssignments"]
        self.done.update(
            (row["trip_id"], "drivers")
            for row in assignments
            if row["trip_id"] in cancelled_trips
        )
        assignments[:] = [
            row for row in assignments if row["trip_id"] not in cancelled_trips
        ]
        metrics = ("tickets", "refunds", "amount", "drivers")
        return [
            (trip_id, *(self.done[trip_id, name] for name in metrics))
            for trip_id in sorted(cancelled_trips)
        ]


def test_settlement_is_incremental_and_idempotent(spark, sample, output):
    reference = SettlementReference(sample)

    def settle_and_compare():
        result = sorted(to_tuples(settle_cancelled_trips(spark, sample, output)))
        assert result == reference.settle()
        warehouse = Warehouse(spark, output)
        for name in OUTPUT_TABLES:
            assert to_multiset(warehouse.read(name)) == to_multiset(
                to_typed_table(OPERATIONAL[name], reference.tables[name])
            )
        return warehouse, [sum(column) for column in zip(*result, strict=True)]

    warehouse, first_totals = settle_and_compare()
    assert warehouse.version == 2 and all(first_totals)

    for name, status in [
        ("Trips", "Cancelled"),
        ("Payments", "Completed"),
        ("Tickets", "Active"),
    ]:
        id_column = OPERATIONAL[name].id_column
        update_rows(warehouse, name, col(id_column) % 2 == 0, {"status": lit(status)})
        for row in reference.tables[name]:
            row["status"] = row["status"] if row[id_column] % 2 else status
    warehouse, second_totals = settle_and_compare()
    assert warehouse.version == 6 and all(
        b > a for a, b in zip(first_totals, second_totals, strict=True)
    )
    assert settle_and_compare()[0].version == 6
