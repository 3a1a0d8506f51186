"""Ticket demand forecasting per trip."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, expr, try_divide, variance

from coachyard.operators.joins import lookup
from coachyard.reports.common import (
    get_bus_capacities,
    count_tickets_per_trip,
    totals,
    filter_trips_by_period,
)
from coachyard.scratch import materialize
from coachyard.sources.tables import Source, open_tables

# Candidate scaling features, in evaluation order. Each factor is shrunk towards 1 by a prior
# equivalent to this many average trips.
_PRIOR_TRIPS = {"seats": 5.0, "month": 10.0, "route_id": 1.5, "weekday": 50.0}
# Minimum relative drop in holdout squared error to accept a refinement. Noise rarely reaches it.
_MIN_GAIN = 0.01
# Fits 0 and 1 are a two-fold cross-validation. The final fit uses all training trips.
_FINAL_FIT = 2


def forecast_trip_demand(
    spark: SparkSession,
    source: Source,
    train_year: int = 2016,
    forecast_year: int = 2017,
) -> DataFrame:
    """Return actual and predicted ticket sales for each trip in ``forecast_year``.

    The baseline is the route mean in ``train_year``, or the global mean for an unseen route.
    Refinements are then tried in order: shrinking noisy route means towards the global mean, and
    scaling by bus capacity, month, route and weekday. Each is kept only if it lowers holdout error.
    """
    tables = open_tables(spark, source)
    in_train_year = f"year(trip_date) = {train_year}"
    trips = materialize(
        lookup(
            filter_trips_by_period(tables, [train_year, forecast_year]),
            get_bus_capacities(tables),
            "bus_id",
        )
        .join(count_tickets_per_trip(tables["tickets"]), "trip_id", "left")
        .withColumn(
            "fit",
            expr(
                f"explode(sequence(IF({in_train_year}, 0, {_FINAL_FIT}), {_FINAL_FIT}))"
            ),
        )
        .selectExpr(
            "trip_id",
            "fit",
            f"{in_train_year} AND fit <> pmod(hash(trip_id), 2) AS teaches",
            "route_id",
            "year(trip_date) AS year",
            "month(trip_date) AS month",
            "dayofweek(trip_date) AS weekday",
            "IF(capacity > 0, capacity, NULL) AS seats",
            "zeroifnull(tickets_sold) AS tickets_sold",
        )
    )
    best_forecast = materialize(_add_route_means(trips))
    best_error = _compute_holdout_error(best_forecast)
    for refine in (
        _shrink_to_global_mean,
        *(partial(_scale_by_feature, trait=feature) for feature in _PRIOR_TRIPS),
    ):
        candidate = refine(best_forecast)
        if (error := _compute_holdout_error(candidate)) < (1 - _MIN_GAIN) * best_error:
            best_forecast = materialize(candidate)
            best_error = error
    return best_forecast.where(
        f"fit = {_FINAL_FIT} AND year = {forecast_year}"
    ).selectExpr("trip_id", "tickets_sold", "predicted AS predicted_tickets")


def _add_route_means(trips: DataFrame) -> DataFrame:
    """Add each fit's global mean (``average``), route mean (``predicted``) and weight (``trust``).

    ``trust`` is the route mean's weight during shrinkage: the between-route variance divided by
    the sum of that variance and the route mean's sampling variance.
    """
    train_trips = trips.where("teaches")
    tickets_sold = col("tickets_sold")
    global_means = materialize(totals(train_trips, "fit", average=avg(tickets_sold)))
    route_stats = totals(
        train_trips,
        "fit",
        "route_id",
        mean=avg(tickets_sold),
        noise=variance(tickets_sold) / count(tickets_sold),
    )
    route_stats = materialize(
        route_stats.join(global_means, "fit")
        .withColumn("distance", expr("pow(mean - average, 2)"))
        .withColumn("noise", coalesce("noise", "distance"))
    )
    fit_stats = totals(
        route_stats, "fit", "average", spread=expr("greatest(avg(distance - noise), 0)")
    )
    trips_with_stats = lookup(
        trips, route_stats.drop("average", "distance"), ["fit", "route_id"]
    )
    return lookup(trips_with_stats, materialize(fit_stats), "fit").selectExpr(
        *trips.columns,
        "zeroifnull(average) AS average",
        "coalesce(mean, average, 0) AS predicted",
        "coalesce(try_divide(spread, spread + noise), 1) AS trust",
    )


def _shrink_to_global_mean(trips: DataFrame) -> DataFrame:
    return trips.withColumn(
        "predicted", expr("trust * predicted + (1 - trust) * average")
    )


def _scale_by_feature(trips: DataFrame, trait: str) -> DataFrame:
    """Scale predictions by the smoothed actual-to-predicted training ratio per feature value."""
    prior = _PRIOR_TRIPS[trait] * F.max("average")
    ratio = try_divide(F.sum("tickets_sold") + prior, F.sum("predicted") + prior)
    factors = materialize(totals(trips.where("teaches"), "fit", trait, factor=ratio))
    trips_with_factors = lookup(trips, factors, ["fit", trait])
    return trips_with_factors.withColumn(
        "predicted", expr("predicted * coalesce(factor, 1)")
    ).drop("factor")


def _compute_holdout_error(trips: DataFrame) -> float:
    holdout = trips.where(f"fit <> {_FINAL_FIT} AND NOT teaches")
    return holdout.selectExpr(
        "zeroifnull(sum(pow(predicted - tickets_sold, 2)))"
    ).first()[0]
