"""Performance metrics for bus drivers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from coachyard.functions.text import is_any_of
from coachyard.operators.joins import lookup
from coachyard.policy import BUSINESS_DATE
from coachyard.reports.common import totals
from coachyard.scratch import materialize
from coachyard.sources.tables import Source, open_tables


def driver_scorecard(
    spark: SparkSession, source: Source, today: date = BUSINESS_DATE
) -> DataFrame:
    """Summarize licence validity, completed trips, trip reviews and safety scores per driver.

    The raw operational export is scanned once and aggregated before any joins. Duplicate
    assignments of a trip count once, and its reviews are attributed to each of its drivers. Ratings
    outside 1 to 5 and safety scores outside 1 to 100 are excluded. Driver rows with a duplicate
    ``driver_id`` each receive that driver's full metrics.
    """
    export = open_tables(spark, source)["operational_rows"]
    is_driver = _is_from_table("Drivers")
    is_assignment = _is_from_table("DriverAssignments")
    is_completed = _is_from_table("Trips") & is_any_of("status", ["Completed"])
    is_review = _is_from_table("CustomerReviews") & col("rating").between(1, 5)
    is_safety_report = _is_from_table("SafetyMetrics") & col("safety_score").between(
        1, 100
    )
    facts = export.where(
        is_driver | is_assignment | is_completed | is_review | is_safety_report
    ).select(
        "table_name",
        when(is_driver, col("row_id")).alias("row_id"),
        when(is_driver, col("license_expiration") > today).alias("license_valid"),
        when(is_driver | is_assignment | is_safety_report, col("driver_id")).alias(
            "driver_id"
        ),
        when(is_assignment | is_completed | is_review, col("trip_id")).alias("trip_id"),
        when(is_review, col("rating")).otherwise(col("safety_score")).alias("mark"),
    )
    subtotals = materialize(
        totals(facts, *facts.columns[:-1], marks=count("*"), total=F.sum("mark"))
    )

    reviews = subtotals.where(_is_from_table("CustomerReviews")).select(
        "trip_id", "marks", "total"
    )
    completed_trips = lookup(
        subtotals.where(_is_from_table("Trips")).select("trip_id"), reviews, "trip_id"
    )
    trip_metrics = totals(
        lookup(
            subtotals.where(is_assignment).select("driver_id", "trip_id"),
            completed_trips,
            "trip_id",
            "inner",
        ),
        "driver_id",
        trips_completed=count("*"),
        reviews=F.sum("marks"),
        mean_rating=F.sum("total") / F.sum("marks"),
    )
    safety_metrics = subtotals.where(_is_from_table("SafetyMetrics")).selectExpr(
        "driver_id", "marks AS safety_reports", "total / marks AS mean_safety_score"
    )
    drivers = subtotals.where(is_driver).select("row_id", "driver_id", "license_valid")
    scorecard = lookup(
        lookup(drivers, trip_metrics, "driver_id"), safety_metrics, "driver_id"
    )
    return scorecard.fillna(0, ["trips_completed", "reviews", "safety_reports"])


def _is_from_table(table_name: str) -> Column:
    return col("table_name") == table_name
