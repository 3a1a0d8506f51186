"""Reconciliation of ticket prices against payments, and of payments against refunds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, when

from coachyard.functions.terms import is_registered, coalesce_zero
from coachyard.functions.text import is_any_of
from coachyard.operators.joins import lookup, prefilter_by_keys
from coachyard.operators.validation import matching_condition_names
from coachyard.sources.tables import Source, get_latest_payments, open_tables


def reconcile_ticket_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Return registered customers' tickets that were over-refunded, underpaid or overpaid.

    Findings take precedence in that order. Prices, payments and refunds are unioned and aggregated
    by ticket, which takes one shuffle instead of the three needed to join them.
    """
    tables = open_tables(spark, source)
    prices = (
        tables["tickets"]
        .where(is_registered() & isnotnull("final_price"))
        .select("ticket_id", "final_price")
    )
    paid_amount = when(is_any_of("status", ["Completed", "Refunded"]), col("amount"))
    payments = get_latest_payments(tables["payments"].withColumn("paid", paid_amount))
    refunds = (
        tables.of_kind("adjustments", "refund")
        .where(is_any_of("status", ["Processed"]))
        .dropDuplicates(["adjustment_id"])
        .selectExpr("ticket_id", "amount AS refunded")
    )
    finding = expr(
        "CASE WHEN refunded > 0 AND refunded > paid THEN 'over_refunded'"
        " WHEN paid < final_price THEN 'underpaid'"
        " WHEN paid > final_price THEN 'overpaid' END"
    )
    return (
        prices.unionByName(
            payments.select("ticket_id", "paid"), allowMissingColumns=True
        )
        .unionByName(refunds, allowMissingColumns=True)
        .groupBy("ticket_id")
        .agg(
            F.max("final_price").alias("final_price"),
            coalesce_zero(F.sum("paid")).alias("paid"),
            coalesce_zero(F.sum("refunded")).alias("refunded"),
        )
        .withColumn("finding", finding)
        .where("final_price IS NOT NULL AND finding IS NOT NULL")
    )


def suspect_refunds(spark: SparkSession, source: Source) -> DataFrame:
    """Return refunds inconsistent with their referenced payment, which row-level checks miss.

    ``findings`` contains ``other_ticket`` if the two reference different tickets,
    ``before_payment`` if the refund predates the payment, and ``exceeds_payment`` if the refund is
    processed and the payment's processed refunds total more than the amount paid.
    """
    tables = open_tables(spark, source)
    refunds = (
        tables.of_kind("adjustments", "refund")
        .withColumn("returned", when(is_any_of("status", ["Processed"]), col("amount")))
        .select(
            "adjustment_id", "payment_id", "ticket_id", "adjustment_date", "returned"
        )
        .distinct()
    )
    payments = (
        get_latest_payments(
            prefilter_by_keys(tables["payments"], refunds, "payment_id")
        )
        .selectExpr(
            "payment_id",
            "ticket_id AS paid_ticket_id",
            "payment_date",
            "amount AS paid",
        )
        .join(
            refunds.groupBy("payment_id").agg(F.sum("returned").alias("in_all")),
            "payment_id",
        )
    )
    conditions = {
        "other_ticket": "ticket_id <> paid_ticket_id",
        "before_payment": "adjustment_date < payment_date",
        "exceeds_payment": "returned IS NOT NULL AND in_all > paid",
    }
    return (
        lookup(refunds, payments, "payment_id", "inner")
        .select(
            "adjustment_id",
            "payment_id",
            matching_condition_names(conditions).alias("findings"),
        )
        .where("size(findings) > 0")
    )
