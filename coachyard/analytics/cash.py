"""Cash flow reporting across the operational database."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    min_by,
    struct,
    trunc,
    when,
)

from coachyard.functions.text import is_any_of
from coachyard.operators.joins import lookup, prefilter_by_keys
from coachyard.reports.common import totals
from coachyard.scratch import materialize
from coachyard.sources.tables import Source, open_tables

_IN, _OUT = 1, -1
_SUM_TYPE = "decimal(31,4)"


class _CashFlowRule(NamedTuple):
    """Mapping from a table's rows to ledger entries, optionally filtered by ``statuses``."""

    sign: int
    amount: str
    day: str = "NULL"
    statuses: tuple[str, ...] = ()


_CASH_FLOW_RULES = {
    "Payments": _CashFlowRule(_IN, "amount", "payment_date", ("Completed", "Refunded")),
    "Exchanges": _CashFlowRule(_IN, "fee", "exchange_date"),
    "Luggage": _CashFlowRule(_IN, "additional_fee"),
    "Refunds": _CashFlowRule(_OUT, "amount", "refund_date", ("Processed",)),
    "Salaries": _CashFlowRule(_OUT, "amount", "payment_date"),
    "MaintenanceLogs": _CashFlowRule(_OUT, "cost", "maintenance_date"),
    "CleaningLogs": _CashFlowRule(_OUT, "cost", "cleaning_date"),
    "Damages": _CashFlowRule(_OUT, "cost", "report_date"),
    "Insurance": _CashFlowRule(_OUT, "premium_amount", "start_date"),
    "Fuel_Gas": _CashFlowRule(_OUT, "fuel_used * cost_per_gallon"),
}


def monthly_cash_flow(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate net cash flow by source table and month.

    Fares and fees are inflows. Refunds, wages, upkeep, insurance and fuel are outflows and have
    negative amounts. The operational export is not validated or deduplicated: every qualifying row
    with an amount is a ledger entry. Luggage fees use the ticket's purchase date, taken from the
    lowest ``row_id`` if ``ticket_id`` is duplicated. Fuel has no date, so its ``entry_month`` is
    null.
    """
    export = open_tables(spark, source)["operational_rows"]
    entries = (
        export.where(col("table_name").isin(*_CASH_FLOW_RULES))
        .withColumn(
            "entry",
            coalesce(
                *[_build_ledger_entry(*item) for item in _CASH_FLOW_RULES.items()]
            ),
        )
        .selectExpr(
            "table_name",
            "entry.*",
            "IF(table_name = 'Luggage', ticket_id, NULL) AS ticket_id",
        )
        .where("amount IS NOT NULL")
    )
    group_keys = ("table_name", "entry_month")
    # Aggregate in a single pass; only luggage, now one row per ticket, still needs a date lookup.
    subtotals = materialize(
        totals(
            entries,
            *group_keys,
            "ticket_id",
            entries=count("*"),
            amount=F.sum("amount"),
        )
    )
    luggage = subtotals.where("ticket_id IS NOT NULL").drop("entry_month")
    tickets = export.where("table_name = 'Tickets'").select(
        "ticket_id", "row_id", "purchase_date"
    )
    purchase_month = trunc(min_by("purchase_date", "row_id"), "month")
    purchases = totals(
        prefilter_by_keys(tickets, luggage, "ticket_id"),
        "ticket_id",
        entry_month=purchase_month,
    )
    combined = subtotals.where("ticket_id IS NULL").unionByName(
        lookup(luggage, purchases, "ticket_id")
    )
    return totals(
        combined,
        *group_keys,
        entries=F.sum("entries"),
        net_amount=F.sum("amount").cast(_SUM_TYPE),
    )


def _build_ledger_entry(table_name: str, rule: _CashFlowRule) -> Column:
    matches_rule = col("table_name") == table_name
    if rule.statuses:
        matches_rule &= is_any_of("status", rule.statuses)
    amount = expr(f"CAST({rule.sign} * {rule.amount} AS decimal(21,4)) AS amount")
    month = expr(f"trunc(CAST({rule.day} AS date), 'month') AS entry_month")
    return when(matches_rule, struct(amount, month))
