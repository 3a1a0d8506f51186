"""Guards that reject or override changes to mutable tables."""

from __future__ import annotations

from dataclasses import dataclass

from coachyard.catalog.reporting import (
    BUSES,
    CUSTOMERS,
    TICKETS,
    TRIPS,
    TRIP_DATE_RANGE_CHECK,
)
from coachyard.catalog.rules import Check, max_length
from coachyard.catalog.table import Table
from coachyard.policy import BUSINESS_DATE, MAX_FIRST_NAME_LENGTH, SERVICE_YEARS

_MATCH_ALL_ROWS = "TRUE"


@dataclass(frozen=True)
class Guard:
    """A rule that rejects a whole statement if any row matches the SQL predicate ``offence``.

    ``frozen`` columns are immutable but cause no rejection: updates succeed and leave them
    unchanged. If neither is set, all changes are accepted.
    """

    name: str
    table: Table
    offence: str | None = None
    reason: str | None = None
    message: str | None = None
    frozen: tuple[str, ...] = ()

    @property
    def read_only(self) -> bool:
        return self.offence == _MATCH_ALL_ROWS


def _build_violation_condition(check: Check) -> str:
    return f"op IN ('I', 'U') AND {check.broken_sql(BUSINESS_DATE)}"


TRIP_DATES = Guard(
    "trip_dates",
    TRIPS,
    _build_violation_condition(TRIP_DATE_RANGE_CHECK),
    reason="trip_date",
    message=f"Trips must be dated from {SERVICE_YEARS[0]} to {SERVICE_YEARS[-1]}",
)
READ_ONLY_BUSES = Guard(
    "read_only",
    BUSES,
    _MATCH_ALL_ROWS,
    reason="read_only",
    message="Input, modification or deletion of rows not allowed",
)
UNGUARDED_BUSES = Guard("unguarded", BUSES)
IMMUTABLE_PRICE = Guard(
    "frozen_price",
    TICKETS,
    message="A ticket's price cannot change; the rest of the update was applied",
    frozen=("final_price",),
)
NAME_LENGTH = Guard(
    "name_length",
    CUSTOMERS,
    _build_violation_condition(max_length(MAX_FIRST_NAME_LENGTH, "first_name")),
    reason="first_name",
    message=f"A first name can have at most {MAX_FIRST_NAME_LENGTH} characters",
)

GUARDS = (TRIP_DATES, READ_ONLY_BUSES, IMMUTABLE_PRICE, NAME_LENGTH)
