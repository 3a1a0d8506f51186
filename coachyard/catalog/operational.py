"""Schema definitions for the 42 tables in the operational database.

Table and column names, sizes, defaults, allowed values and bounds come from the company's schema.
Tables are listed in dependency order, so they can be created sequentially.
"""

from coachyard.catalog.fields import (
    RuntimeDefault,
    Field,
    day,
    decimal,
    boolean,
    identity,
    integer,
    key,
    timestamp,
    text,
    time_of_day,
)
from coachyard.catalog.rules import (
    Check,
    CheckCategory,
    ForeignKey,
    OnDelete,
    Unique,
    any_not_null,
    before,
    between,
    not_equal,
    in_future,
    not_after,
    non_negative,
    one_of,
    positive,
)
from coachyard.catalog.table import Catalog, Table

# Allowed values that are also used for feed validation.
PAYMENT_STATUSES = ("Pending", "Completed", "Failed", "Refunded")
REFUND_STATUSES = ("Pending", "Processed", "Rejected")
INITIATORS = ("Customer", "Company")
CABIN_TYPES = ("Economy", "Premium", "VIP")


def cascade_fk(parent: str, column: str, **options: bool) -> tuple[Field, ForeignKey]:
    """Return a key column and its foreign key constraint with ON DELETE CASCADE."""
    return key(column, **options), ForeignKey(column, parent, OnDelete.CASCADE)


def restrict_fk(parent: str, column: str, **options: bool) -> tuple[Field, ForeignKey]:
    """Return a key column and a foreign key constraint that blocks deleting the parent row."""
    return key(column, **options), ForeignKey(column, parent, OnDelete.NO_ACTION)


def set_null_fk(parent: str, column: str) -> tuple[Field, ForeignKey]:
    """Return a nullable key column and its foreign key constraint with ON DELETE SET NULL."""
    return key(column, optional=True), ForeignKey(column, parent, OnDelete.SET_NULL)


def date_default_today(name: str) -> Field:
    """Return a date column that defaults to the insert date."""
    return day(name, default=RuntimeDefault.DATE)


_COMPANY_DETAILS_CHECK = Check(
    CheckCategory.PRESENCE,
    ("customer_type", "company_name", "contact_person"),
    "IF(lower(rtrim(customer_type)) = 'individual',"
    " coalesce(company_name, contact_person) IS NULL,"
    " lower(rtrim(customer_type)) = 'corporate')",
)

OPERATIONAL = Catalog(
    Table(
        "Customers",
        identity("customer_id"),
        text("first_name", 50),
        text("last_name", 50),
        text("company_name", 100, optional=True),
        text("contact_person", 100, optional=True),
        text("email", 100, unique=True),
        text("phone", 20, unique=True),
        text("customer_type", 10),
        date_default_today("registration_date"),
        one_of("customer_type", "Individual", "Corporate"),
        _COMPANY_DETAILS_CHECK,
    ),
    Table(
        "Employees",
        identity("employee_id"),
        text("first_name", 50),
        text("last_name", 50),
        text("position", 50),
        decimal("salary"),
        text("ssn", 9, unique=True),
        date_default_today("hire_date"),
        positive("salary"),
    ),
    Table(
        "Roles",
        identity("role_id"),
        text("role_name", 50, unique=True),
        text("description", optional=True),
    ),
    Table(
        "EmployeeRoles",
        *cascade_fk("Employees", "employee_id"),
        *cascade_fk("Roles", "role_id"),
        date_default_today("assigned_date"),
        key=("employee_id", "role_id"),
    ),
    Table(
        "Locations",
        identity("location_id"),
        text("location_name", 100),
        text("address", 255),
        text("city", 100),
        text("state", 50),
        text("zip_code", 20),
        text("services", optional=True),
        Unique(("location_name", "address")),
    ),
    Table(
        "Routes",
        identity("route_id"),
        *restrict_fk("Locations", "origin_id"),
        *restrict_fk("Locations", "destination_id"),
        decimal("distance"),
        integer("estimated_duration"),
        text("day_of_week", 20),
        time_of_day("scheduled_time"),
        not_equal("origin_id", "destination_id"),
        positive("distance"),
        positive("estimated_duration"),
    ),
    Table(
        "Buses",
        identity("bus_id"),
        text("model", 100),
        integer("capacity"),
        text("license_plate", 20, unique=True),
        day("purchase_date"),
        day("last_service_date", optional=True),
        text("status", 20, default="Active"),
        one_of("status", "Active", "Under Maintenance", "Retired"),
        positive("capacity"),
        not_after("purchase_date", "last_service_date"),
    ),
    Table(
        "Cabins",
        identity("cabin_id"),
        *cascade_fk("Buses", "bus_id"),
        text("cabin_type", 7),
        integer("seat_count"),
        decimal("price_multiplier", 3, default=1),
        one_of("cabin_type", *CABIN_TYPES),
        positive("seat_count"),
        positive("price_multiplier"),
    ),
    Table(
        "Drivers",
        identity("driver_id"),
        *cascade_fk("Employees", "employee_id", unique=True),
        text("license_number", 50, unique=True),
        day("license_expiration"),
        text("certification", optional=True),
        in_future("license_expiration"),
    ),
    Table(
        "Trips",
        identity("trip_id"),
        *restrict_fk("Routes", "route_id"),
        *restrict_fk("Buses", "bus_id"),
        day("trip_date"),
        time_of_day("departure_time"),
        time_of_day("arrival_time"),
        text("status", 15, default="Scheduled"),
        one_of("status", "Scheduled", "In Progress", "Completed", "Cancelled"),
        before("departure_time", "arrival_time"),
    ),
    Table(
        "DriverAssignments",
        identity("assignment_id"),
        *cascade_fk("Drivers", "driver_id"),
        *cascade_fk("Trips", "trip_id"),
        date_default_today("assigned_date"),
        Unique(("driver_id", "trip_id")),
    ),
    Table(
        "PaymentMethods",
        identity("method_id"),
        text("method_name", 50, unique=True),
        text("description", optional=True),
        boolean("active", default=True),
    ),
    Table(
        "Tickets",
        identity("ticket_id"),
        *cascade_fk("Customers", "customer_id"),
        *cascade_fk("Trips", "trip_id"),
        *restrict_fk("Cabins", "cabin_id"),
        text("seat_number", 10),
        decimal("price"),
        date_default_today("purchase_date"),
        text("status", 10, default="Active"),
        one_of("status", "Active", "Used", "Cancelled", "Refunded", "Exchanged"),
        positive("price"),
        Unique(("trip_id", "cabin_id", "seat_number")),
    ),
    Table(
        "Payments",
        identity("payment_id"),
        *cascade_fk("Tickets", "ticket_id"),
        decimal("amount"),
        date_default_today("payment_date"),
        *restrict_fk("PaymentMethods", "method_id"),
        text("transaction_id", 100, optional=True, unique=True),
        text("status", 9, default="Pending"),
        one_of("status", *PAYMENT_STATUSES),
        positive("amount"),
    ),
    Table(
        "Discounts",
        identity("discount_id"),
        text("description", 255),
        text("discount_type", 15),
        decimal("discount_value"),
        text("applicable_to", 10),
        day("start_date"),
        day("end_date"),
        one_of("discount_type", "Percentage", "Fixed Amount"),
        one_of("applicable_to", "Ticket", "Luggage", "Bundle", "Other"),
        positive("discount_value"),
        not_after("start_date", "end_date"),
    ),
    Table(
        "TicketDiscounts",
        *cascade_fk("Tickets", "ticket_id"),
        *cascade_fk("Discounts", "discount_id"),
        decimal("applied_value"),
        positive("applied_value"),
        key=("ticket_id", "discount_id"),
    ),
    Table(
        "Cancellations",
        identity("cancellation_id"),
        *set_null_fk("Trips", "trip_id"),
        *restrict_fk("Tickets", "ticket_id", optional=True),
        *set_null_fk("Customers", "customer_id"),
        text("reason", optional=True),
        date_default_today("cancellation_date"),
        text("initiated_by", 8),
        one_of("initiated_by", *INITIATORS),
        any_not_null("trip_id", "ticket_id"),
    ),
    Table(
        "Exchanges",
        identity("exchange_id"),
        *restrict_fk("Tickets", "old_ticket_id"),
        *restrict_fk("Tickets", "new_ticket_id"),
        date_default_today("exchange_date"),
        decimal("fee", default=0),
        not_equal("old_ticket_id", "new_ticket_id"),
        non_negative("fee"),
    ),
    Table(
        "Refunds",
        identity("refund_id"),
        *restrict_fk("Tickets", "ticket_id"),
        *cascade_fk("Payments", "payment_id"),
        decimal("amount"),
        date_default_today("refund_date"),
        text("reason", optional=True),
        text("status", 9, default="Pending"),
        one_of("status", *REFUND_STATUSES),
        positive("amount"),
    ),
    Table(
        "Salaries",
        identity("salary_id"),
        *cascade_fk("Employees", "employee_id"),
        decimal("amount"),
        day("payment_date"),
        text("payment_period", 50),
        positive("amount"),
    ),
    Table(
        "MaintenanceLogs",
        identity("log_id"),
        *cascade_fk("Buses", "bus_id"),
        day("maintenance_date"),
        text("description"),
        decimal("cost"),
        text("performed_by", 100),
        day("next_maintenance_date", optional=True),
        non_negative("cost"),
        before("maintenance_date", "next_maintenance_date"),
    ),
    Table(
        "SafetyMetrics",
        identity("metric_id"),
        *cascade_fk("Trips", "trip_id"),
        *cascade_fk("Drivers", "driver_id"),
        text("report", optional=True),
        integer("safety_score"),
        date_default_today("report_date"),
        between("safety_score", 1, 100),
    ),
    Table(
        "Luggage",
        identity("luggage_id"),
        *cascade_fk("Tickets", "ticket_id"),
        decimal("weight"),
        decimal("additional_fee", default=0),
        text("tracking_number", 50, optional=True, unique=True),
        positive("weight"),
        non_negative("additional_fee"),
    ),
    Table(
        "Damages",
        identity("damage_id"),
        *cascade_fk("Buses", "bus_id", optional=True),
        *cascade_fk("Luggage", "luggage_id", optional=True),
        text("description"),
        date_default_today("report_date"),
        decimal("cost", default=0),
        boolean("repaired", default=False),
        any_not_null("bus_id", "luggage_id"),
        non_negative("cost"),
    ),
    Table(
        "CleaningLogs",
        identity("cleaning_id"),
        *cascade_fk("Buses", "bus_id"),
        date_default_today("cleaning_date"),
        text("cleaner_name", 100),
        text("cleaning_type", 9, default="Regular"),
        decimal("cost", default=0),
        one_of("cleaning_type", "Regular", "Deep", "Emergency"),
        non_negative("cost"),
    ),
    Table(
        "Fuel_Gas",
        identity("fuel_id"),
        *restrict_fk("Buses", "bus_id"),
        decimal("amount", optional=True),
        decimal("cost_per_gallon", optional=True),
        decimal("fuel_used", optional=True),
        Field(
            "total_cost",
            "decimal(21,4)",
            optional=True,
            computed="fuel_used * cost_per_gallon",
        ),
        positive("fuel_used"),
        positive("cost_per_gallon"),
    ),
    Table(
        "Mileage",
        identity("mileage_id"),
        *cascade_fk("Buses", "bus_id"),
        *set_null_fk("Trips", "trip_id"),
        decimal("miles_traveled"),
        date_default_today("record_date"),
        positive("miles_traveled"),
    ),
    Table(
        "Insurance",
        identity("insurance_id"),
        *cascade_fk("Buses", "bus_id"),
        text("provider", 100),
        text("policy_number", 50, unique=True),
        decimal("coverage_amount", 15),
        decimal("premium_amount"),
        day("start_date"),
        day("expiration_date"),
        before("start_date", "expiration_date"),
        positive("coverage_amount"),
        positive("premium_amount"),
    ),
    Table(
        "Costs",
        identity("cost_id"),
        *cascade_fk("Trips", "trip_id"),
        decimal("total_cost"),
        text("cost_breakdown", optional=True),
        date_default_today("calculation_date"),
        non_negative("total_cost"),
    ),
    Table(
        "LifetimeBusCost",
        *cascade_fk("Buses", "bus_id"),
        decimal("total_cost", default=0),
        timestamp("last_updated", optional=True, default=RuntimeDefault.TIME),
        non_negative("total_cost"),
    ),
    Table(
        "CustomerReviews",
        identity("review_id"),
        *cascade_fk("Customers", "customer_id"),
        *cascade_fk("Trips", "trip_id"),
        integer("rating"),
        text("review_text", optional=True),
        date_default_today("review_date"),
        between("rating", 1, 5),
    ),
    Table(
        "LostAndFound",
        identity("lost_id"),
        *cascade_fk("Buses", "bus_id"),
        *set_null_fk("Trips", "trip_id"),
        text("description"),
        date_default_today("found_date"),
        text("claimed", 3, optional=True, default="No"),
        *set_null_fk("Customers", "claimed_by"),
        day("claimed_date", optional=True),
        one_of("claimed", "Yes", "No"),
        not_after("found_date", "claimed_date"),
    ),
    Table("Rewards", key("reward_id"), text("reward_name", 255)),
    Table(
        "MilesRedeemed",
        key("redemption_id"),
        *restrict_fk("Rewards", "reward_id"),
        integer("miles_used"),
        *restrict_fk("Customers", "cid"),
    ),
    Table(
        "TravelBundles",
        identity("bundle_id"),
        text("name", 100),
        text("description"),
        decimal("price"),
        day("valid_from"),
        day("valid_to"),
        integer("max_tickets", default=1),
        positive("price"),
        not_after("valid_from", "valid_to"),
        positive("max_tickets"),
    ),
    Table(
        "BundleDetails",
        identity("bundle_detail_id"),
        *cascade_fk("TravelBundles", "bundle_id"),
        *cascade_fk("Routes", "route_id"),
    ),
    Table(
        "Promotions",
        identity("promo_id"),
        text("name", 100),
        text("description"),
        decimal("discount_percentage", 5),
        text("promo_code", 20, unique=True),
        day("start_date"),
        day("end_date"),
        integer("usage_limit", optional=True),
        integer("current_usage", default=0),
        *restrict_fk("Customers", "cid"),
        between("discount_percentage", 0, 100),
        not_after("start_date", "end_date"),
        positive("usage_limit"),
        non_negative("current_usage"),
    ),
    Table(
        "Suppliers",
        identity("supplier_id"),
        text("name", 100),
        text("contact_name", 100),
        text("contact_phone", 20),
        text("contact_email", 100, unique=True),
        text("address", 255),
        text("category", 8),
        boolean("active", default=True),
        one_of("category", "Parts", "Fuel", "Cleaning", "Other"),
    ),
    Table(
        "PartSuppliers",
        identity("part_supplier_id"),
        *cascade_fk("Suppliers", "supplier_id"),
        text("specialization", 100),
        integer("lead_time"),
        integer("quality_rating", optional=True),
        positive("lead_time"),
        between("quality_rating", 1, 10),
    ),
    Table(
        "PartInventory",
        identity("part_id"),
        *cascade_fk("PartSuppliers", "part_supplier_id"),
        text("part_name", 100),
        text("part_number", 50),
        integer("quantity"),
        decimal("unit_cost"),
        integer("reorder_level"),
        day("last_order_date", optional=True),
        non_negative("quantity"),
        positive("unit_cost"),
        positive("reorder_level"),
    ),
    Table(
        "PartsUsed",
        identity("usage_id"),
        *cascade_fk("MaintenanceLogs", "maintenance_id"),
        *cascade_fk("PartInventory", "part_id"),
        integer("quantity"),
        date_default_today("usage_date"),
        positive("quantity"),
    ),
    Table(
        "CorporateCustomers",
        identity("corporate_id"),
        *cascade_fk("Customers", "customer_id", unique=True),
        text("industry", 100),
        decimal("annual_revenue", 15, optional=True),
        day("contract_start_date"),
        day("contract_end_date", optional=True),
        decimal("discount_percentage", 5, default=0),
        text("payment_terms", 100, default="Net 30"),
        not_after("contract_start_date", "contract_end_date"),
        between("discount_percentage", 0, 100),
    ),
)

# Target operational table for each depot form type.
DEPOT_TABLES = {
    "fuel": OPERATIONAL["Fuel_Gas"],
    "mileage": OPERATIONAL["Mileage"],
    "assignment": OPERATIONAL["DriverAssignments"],
    "maintenance": OPERATIONAL["MaintenanceLogs"],
    "cleaning": OPERATIONAL["CleaningLogs"],
    "insurance": OPERATIONAL["Insurance"],
    "damage": OPERATIONAL["Damages"],
}
