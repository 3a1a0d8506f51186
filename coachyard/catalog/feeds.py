"""Schemas for feeds delivered with the reporting tables, not yet validated or deduplicated."""

from coachyard.catalog.fields import Field, day, decimal, key, timestamp, text
from coachyard.catalog.operational import (
    INITIATORS,
    OPERATIONAL,
    PAYMENT_STATUSES,
    REFUND_STATUSES,
)
from coachyard.catalog.reporting import BUSES, CUSTOMERS, REPORTING, TICKETS, TRIPS
from coachyard.catalog.rules import (
    ForeignKey,
    OnDelete,
    any_not_null,
    not_equal,
    non_negative,
    not_null,
    of_kind,
    one_of,
    positive,
)
from coachyard.catalog.table import Catalog, Table, all_optional

CODE_LISTS = Table(
    "code_lists",
    key("code_id"),
    text("list_name"),
    *all_optional(text("name"), decimal("percentage", 5)),
    key=("list_name", "code_id"),
)

PAYMENT_METHODS = Table(
    "payment_methods", key("method_id"), text("name", optional=True)
)

MUTABLE_TABLES = (TICKETS, TRIPS, BUSES, CUSTOMERS)

# One record per row change in a requested statement. Includes the columns of every mutable table.
ROW_CHANGES = Table(
    "row_changes",
    key("change_id"),
    key("statement_id"),
    text("target_table"),
    text("op"),
    timestamp("changed_at"),
    text("username"),
    *all_optional(
        *{
            field.name: field for table in MUTABLE_TABLES for field in table.fields
        }.values()
    ),
)

# One row per payment version. Constraints apply to the latest version of each payment.
PAYMENTS = Table(
    "payments",
    key("payment_id"),
    *all_optional(
        key("ticket_id"),
        decimal("amount"),
        day("payment_date"),
        key("method_id"),
        text("transaction_id", unique=True),
        text("status"),
    ),
    timestamp("updated_at"),
    *map(not_null, ("ticket_id", "amount", "payment_date", "method_id", "status")),
    positive("amount"),
    one_of("status", *PAYMENT_STATUSES),
    ForeignKey("ticket_id", "tickets", OnDelete.CASCADE),
    ForeignKey("method_id", "payment_methods"),
)

ADJUSTMENT_KINDS = ("refund", "exchange", "cancellation")

ADJUSTMENTS = Table(
    "adjustments",
    key("adjustment_id"),
    text("kind"),
    *all_optional(
        day("adjustment_date"),
        key("ticket_id"),
        key("new_ticket_id"),
        key("payment_id"),
        key("trip_id"),
        key("customer_id"),
        decimal("amount"),
        text("status"),
        text("initiated_by"),
        text("reason"),
    ),
    *of_kind(
        "refund",
        *map(
            not_null, ("adjustment_date", "ticket_id", "payment_id", "amount", "status")
        ),
        positive("amount"),
        one_of("status", *REFUND_STATUSES),
    ),
    *of_kind(
        "exchange",
        *map(not_null, ("adjustment_date", "ticket_id", "new_ticket_id", "amount")),
        non_negative("amount"),
        not_equal("ticket_id", "new_ticket_id"),
    ),
    *of_kind(
        "cancellation",
        *map(not_null, ("adjustment_date", "initiated_by")),
        one_of("initiated_by", *INITIATORS),
        any_not_null("trip_id", "ticket_id"),
    ),
    ForeignKey(
        "ticket_id", "tickets", dict.fromkeys(ADJUSTMENT_KINDS, OnDelete.NO_ACTION)
    ),
    ForeignKey("new_ticket_id", "tickets", {"exchange": OnDelete.NO_ACTION}),
    ForeignKey("payment_id", "payments", {"refund": OnDelete.CASCADE}),
    ForeignKey("trip_id", "trips", {"cancellation": OnDelete.SET_NULL}),
    ForeignKey("customer_id", "customers", {"cancellation": OnDelete.SET_NULL}),
)

_BUS_HISTORY_KINDS = ("maintenance", "cleaning", "mileage", "insurance", "damage")

# One row per depot form. The operational tables define the payload schema for each kind.
DEPOT_RECORDS = Table(
    "depot_records",
    key("record_id"),
    text("kind"),
    timestamp("sent_at"),
    *all_optional(
        key("bus_id"),
        key("trip_id"),
        key("driver_id"),
        key("luggage_id"),
        text("payload"),
    ),
    *of_kind("damage", any_not_null("bus_id", "luggage_id")),
    ForeignKey(
        "bus_id",
        "buses",
        {
            "fuel": OnDelete.NO_ACTION,
            **dict.fromkeys(_BUS_HISTORY_KINDS, OnDelete.CASCADE),
        },
    ),
    ForeignKey(
        "trip_id",
        "trips",
        {"assignment": OnDelete.CASCADE, "mileage": OnDelete.SET_NULL},
    ),
)


def _collect_exported_fields() -> list[Field]:
    """Return all non-computed operational columns, deduplicated by name and without constraints."""
    types_by_name: dict[str, str] = {}
    for field in (field for table in OPERATIONAL.values() for field in table.fields):
        if not field.computed:
            types_by_name.setdefault(field.name, field.type)
    return [
        Field(name, sql_type, optional=True) for name, sql_type in types_by_name.items()
    ]


EXPORTED_FIELDS = _collect_exported_fields()

# Unvalidated export of the operational database: one record per source row, across all tables.
OPERATIONAL_ROWS = Table(
    "operational_rows", key("row_id"), text("table_name"), *EXPORTED_FIELDS
)

# One record per row change in a statement on the export. Inserts can list columns in `omitted`.
OPERATIONAL_CHANGES = Table(
    "operational_changes",
    key("change_id"),
    key("statement_id"),
    text("target_table"),
    text("op"),
    *all_optional(key("row_id"), Field("omitted", "array<string>")),
    *EXPORTED_FIELDS,
)

FEEDS = (ROW_CHANGES, PAYMENTS, ADJUSTMENTS, DEPOT_RECORDS, OPERATIONAL_CHANGES)

# All tables that can be read from an extract.
EXTRACT = Catalog(
    *REPORTING.values(), PAYMENT_METHODS, CODE_LISTS, OPERATIONAL_ROWS, *FEEDS
)
