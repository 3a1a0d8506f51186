"""Distinct counts, quantiles and heavy hitters that scale to the largest tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    isnotnull,
    percentile_approx,
    spark_partition_id,
    year,
)

from coachyard.functions.terms import age_band, delay_minutes, is_registered
from coachyard.operators.joins import lookup
from coachyard.operators.sizing import shuffle_partitions
from coachyard.reports.common import totals
from coachyard.scratch import materialize
from coachyard.sources.tables import Source, open_tables


def approx_travellers_by_city_age(spark: SparkSession, source: Source) -> DataFrame:
    """Count tickets and distinct travellers per year, age band and home city, with subtotals.

    Subtotals across all cities have a null ``city_state_id``. No sketch is needed: tickets are
    pre-aggregated to one row per customer and year before the customer join, and each row belongs
    to one city and age band. Counting these rows is exact and cheaper than a sketch.
    """
    tables = open_tables(spark, source)
    trips = tables["trips"].where(isnotnull("trip_date"))
    trip_years = trips.select("trip_id", year("trip_date").alias("trip_year"))
    tickets = lookup(
        tables["tickets"].where(is_registered()), trip_years, "trip_id", "inner"
    )
    group_keys = ["trip_year", "age_group"]
    return (
        totals(tickets, "customer_id", "trip_year", tickets=count("*"))
        .join(tables["customers"].where(isnotnull("city_state_id")), "customer_id")
        .withColumn("age_group", age_band(col("trip_year") - year("birth_date")))
        .groupingSets(
            [[*group_keys, "city_state_id"], group_keys], *group_keys, "city_state_id"
        )
        .agg(F.sum("tickets").alias("tickets_sold"), count("*").alias("travellers"))
    )


def approx_delay_percentiles(
    spark: SparkSession, source: Source, accuracy: int = 2000
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile departure delay in minutes for each route.

    Each estimate is an observed delay with a relative rank error of at most ``1 / accuracy``.
    Sketches are merged across tasks, so a route's trips are never collected or sorted.
    """
    tables = open_tables(spark, source)
    trips = lookup(
        tables["trips"].where(isnotnull("start_time_actual")),
        tables["routes"].where(isnotnull("scheduled_start_time")),
        "route_id",
        "inner",
    )
    percentiles = percentile_approx(delay_minutes(), [0.5, 0.9, 0.99], accuracy)
    return totals(trips, "route_id", trips=count("*"), delays=percentiles).selectExpr(
        "route_id", "trips", "delays[0] AS p50", "delays[1] AS p90", "delays[2] AS p99"
    )


def approx_frequent_customers(
    spark: SparkSession, source: Source, one_in: int = 1000
) -> DataFrame:
    """Return customers with more than ``1 / one_in`` of all registered tickets, and their counts.

    A frequent-items sketch first selects a small candidate set with no false negatives. Only the
    candidates are counted individually, so the long tail of customers is never shuffled. Spark's
    sketch requires ``one_in`` to be at most 100,000.
    """
    customer_ids = (
        open_tables(spark, source)["tickets"]
        .where(is_registered())
        .select("customer_id")
    )
    candidates = _find_frequent_candidates(customer_ids, one_in)
    # Safe to broadcast: there are at most `2 * one_in` candidates, regardless of table size. All
    # other customers are counted together under a null candidate.
    joined = customer_ids.join(
        broadcast(candidates), expr("customer_id = candidate"), "left"
    )
    counts = materialize(totals(joined, "candidate", estimated_tickets=count("*")))
    return (
        counts.withColumn(
            "registered_tickets", counts.agg(F.sum("estimated_tickets")).scalar()
        )
        .where(
            f"candidate IS NOT NULL AND estimated_tickets * {one_in} > registered_tickets"
        )
        .withColumnRenamed("candidate", "customer_id")
    )


def _find_frequent_candidates(customer_ids: DataFrame, one_in: int) -> DataFrame:
    """Return a ``candidate`` row for every customer above the threshold, allowing false positives.

    A sketch tracking ``10 * one_in`` items overcounts by at most 0.35 times the threshold, so fewer
    than ``2 * one_in`` customers can appear to reach it. Sketches of the input splits are first
    merged in parallel buckets, so the final task merges only one sketch per shuffle partition.
    """
    max_items_tracked = 10 * one_in
    merged_sketch = expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch")
    return (
        customer_ids.withColumn(
            "lane", spark_partition_id() % shuffle_partitions(customer_ids)
        )
        .groupBy("lane")
        .agg(
            expr(f"approx_top_k_accumulate(customer_id, {max_items_tracked}) AS sketch")
        )
        # Grouping yields no rows on empty input; a global merge of zero sketches would fail.
        .groupBy(isnotnull("lane"))
        .agg(merged_sketch)
        .selectExpr(
            f"explode(approx_top_k_estimate(sketch, {2 * one_in}).item) AS candidate"
        )
    )
