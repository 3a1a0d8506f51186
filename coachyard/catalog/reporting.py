"""Schema definitions for the twelve reporting tables used by reports, views and guards.

Constraints describe the expected data. Stored rows may violate any of them except the primary keys.
"""

from coachyard.catalog.fields import (
    RuntimeDefault,
    day,
    decimal,
    identity,
    integer,
    key,
    timestamp,
    text,
    time_of_day,
)
from coachyard.catalog.rules import (
    ForeignKey,
    OnDelete,
    Rule,
    Unique,
    at_most,
    before,
    between,
    not_equal,
    with_label,
    min_length,
    not_after,
    non_negative,
    not_null,
    one_of,
    positive,
)
from coachyard.catalog.table import Catalog, Table, all_optional
from coachyard.policy import FIRST_SERVICE_DAY, LAST_SECOND_OF_DAY, LAST_SERVICE_DAY

GENDERS = ("M", "F")
FULL_PHONE_LENGTH = 10

TRIP_DATE_RANGE_CHECK = between("trip_date", FIRST_SERVICE_DAY, LAST_SERVICE_DAY)
LOCATION_TYPE_FK = ForeignKey("location_type_id", "location_types")

EMPLOYEES = Table(
    "employees",
    key("employee_id"),
    *all_optional(
        text("first_name"),
        text("last_name"),
        text("gender"),
        day("hire_date", default=RuntimeDefault.DATE),
        text("email"),
        day("birth_date"),
        text("phone1"),
        text("phone2"),
    ),
    one_of("gender", *GENDERS),
    Unique(("email",)),
    before("birth_date", "hire_date"),
    with_label("phone", min_length(FULL_PHONE_LENGTH, "phone1", "phone2")),
)

CUSTOMERS = Table(
    "customers",
    key("customer_id"),
    *all_optional(
        text("first_name"),
        text("last_name"),
        day("birth_date"),
        day("registration_date", default=RuntimeDefault.DATE),
        text("email"),
        text("gender"),
        text("phone1"),
        text("phone2"),
        text("address_line1"),
        text("address_line2"),
        key("city_state_id"),
    ),
    one_of("gender", *GENDERS),
    Unique(("email",)),
    before("birth_date", "registration_date"),
    min_length(1, "first_name"),
    ForeignKey("city_state_id", "cities_states"),
)

TICKETS = Table(
    "tickets",
    key("ticket_id"),
    *all_optional(
        key("trip_id"),
        key("customer_id"),
        text("customer_name"),
        key("employee_id"),
        day("purchase_date", default=RuntimeDefault.DATE),
        time_of_day("purchase_time"),
        day("boarding_date"),
        time_of_day("boarding_time"),
        key("purchase_location_id"),
        key("cabin_type_id"),
        key("discount_id"),
        decimal("final_price"),
    ),
    with_label("price", non_negative("final_price")),
    with_label("dates", not_after("purchase_date", "boarding_date")),
    at_most("purchase_time", LAST_SECOND_OF_DAY),
    at_most("boarding_time", LAST_SECOND_OF_DAY),
    with_label("trip", ForeignKey("trip_id", "trips", OnDelete.CASCADE)),
    with_label("customer", ForeignKey("customer_id", "customers", OnDelete.CASCADE)),
    with_label("employee", ForeignKey("employee_id", "employees")),
    with_label("location", ForeignKey("purchase_location_id", "locations")),
    with_label("cabin_type", ForeignKey("cabin_type_id", "cabin_types")),
    with_label("discount", ForeignKey("discount_id", "discounts")),
)

LOCATIONS = Table(
    "locations",
    key("location_id"),
    *all_optional(text("name"), key("location_type_id")),
    Unique(("name",)),
    min_length(1, "name"),
    LOCATION_TYPE_FK,
)

TRIPS = Table(
    "trips",
    key("trip_id"),
    *all_optional(
        day("trip_date"),
        key("route_id"),
        key("bus_id"),
        time_of_day("start_time_actual"),
    ),
    TRIP_DATE_RANGE_CHECK,
    not_null("bus_id"),
    not_null("route_id"),
    ForeignKey("route_id", "routes"),
    ForeignKey("bus_id", "buses"),
)

ROUTES = Table(
    "routes",
    key("route_id"),
    *all_optional(
        key("weekday_id"),
        time_of_day("scheduled_start_time"),
        time_of_day("scheduled_end_time"),
        key("city_state_id_origin"),
        key("city_state_id_destination"),
    ),
    before("scheduled_start_time", "scheduled_end_time"),
    not_null("weekday_id"),
    not_equal("city_state_id_origin", "city_state_id_destination"),
    ForeignKey("weekday_id", "weekdays"),
    ForeignKey("city_state_id_origin", "cities_states"),
    ForeignKey("city_state_id_destination", "cities_states"),
)

BUSES = Table(
    "buses",
    key("bus_id"),
    *all_optional(
        text("brand"), text("model"), text("license_plate"), integer("capacity")
    ),
    positive("capacity"),
    Unique(("license_plate",)),
)

_NAME_FIELD = text("name", optional=True)

# Small lookup tables. In an extract they are combined into `code_lists`.
LOOKUPS = (
    Table("weekdays", key("weekday_id"), _NAME_FIELD),
    Table("cabin_types", key("cabin_type_id"), _NAME_FIELD),
    Table("cities_states", key("city_state_id"), _NAME_FIELD),
    Table("location_types", key("location_type_id"), _NAME_FIELD),
    Table(
        "discounts",
        key("discount_id"),
        _NAME_FIELD,
        decimal("percentage", 5, optional=True),
    ),
)

REPORTING = Catalog(
    EMPLOYEES, CUSTOMERS, TICKETS, LOCATIONS, TRIPS, ROUTES, BUSES, *LOOKUPS
)

# Constraints to enforce: all checks and unique keys, plus the location type foreign key.
CONSTRAINTS: list[tuple[Table, Rule]] = [
    (table, rule)
    for table in REPORTING.values()
    for rule in table.rules
    if not isinstance(rule, ForeignKey) or rule is LOCATION_TYPE_FK
]

AUDIT_LOG = Table(
    "audit_log",
    identity("audit_id"),
    *all_optional(
        text("audit_type", 1),
        text("table_name", 50),
        text("column_name", 128),
        text("key_value", 100),
        text("old_value"),
        text("new_value"),
        timestamp("audit_date", default=RuntimeDefault.TIME),
        text("username", 128, default=RuntimeDefault.USER),
    ),
)
