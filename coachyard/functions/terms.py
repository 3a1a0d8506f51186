"""Business definitions shared by all reports and models."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, isnull, lit, when

from coachyard.functions.dates import minutes_between

MONEY_TOTAL_TYPE = "decimal(20,2)"

# Inclusive upper bound of each age band, with the label used in the published views.
AGE_BANDS = ((20, "20 or younger"), (35, "21 to 35"), (65, "36 to 65"))
OLDEST_AGE_BAND = "65 or older"


def is_registered() -> Column:
    """Return whether the ticket has a customer ID, even if that account no longer exists."""
    return isnotnull("customer_id")


def is_discounted() -> Column:
    """Return whether the ticket has a discount ID, valid or not. Otherwise it is full fare."""
    return isnotnull("discount_id")


def is_no_show() -> Column:
    """Return whether the ticket's boarding date or boarding time is null."""
    return isnull("boarding_date") | isnull("boarding_time")


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of the amounts, or null if all are null."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def coalesce_zero(amount: Column | str, money_type: str = MONEY_TOTAL_TYPE) -> Column:
    """Replace a null amount with 0 and cast to ``money_type``."""
    return coalesce(amount, lit(0)).cast(money_type)


def discount_amount(price_col: str) -> Column:
    """Compute the exact, unrounded discount from ``price_col`` and the ``percentage`` column."""
    return col(price_col) * col("percentage") * lit(Decimal("0.01"))


def share_of_capacity(share: float) -> Column:
    """Multiply bus capacity by ``share`` in decimal arithmetic, so that 10% of 30 is exactly 3."""
    return col("capacity") * lit(Decimal(str(share)))


def delay_minutes() -> Column:
    """Return the departure delay in minutes. Early and unknown departures count as 0."""
    return greatest(
        minutes_between("scheduled_start_time", "start_time_actual"), lit(0)
    )


def age_band(age: Column) -> Column:
    """Return the age band label. Ages of 66 and over, and null ages, fall in the oldest band."""
    bands = [when(age <= max_age, label) for max_age, label in AGE_BANDS]
    return coalesce(*bands, lit(OLDEST_AGE_BAND))
