"""No-show prediction for tickets."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import pairwise

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    exp,
    expr,
    isnull,
    lit,
    zeroifnull,
)

from coachyard.functions.terms import is_discounted, is_no_show, is_registered
from coachyard.operators.joins import lookup
from coachyard.reports.common import filter_trips_by_period
from coachyard.scratch import materialize
from coachyard.sources.tables import Source, Tables, open_tables

# All features are known at purchase time, which avoids target leakage.
_FLAGS = ("registered", "discounted", "online")
_FEATURES = ("lead_days", "cabin_type_id", *_FLAGS)
_LEAD_TIME_KNOTS_DAYS = (0, 14, 60)
# A spline knot is used only if at least this fraction of training tickets falls on each side.
_MIN_SHARE_PER_SIDE = 0.02
# Each cabin type's no-show rate is shrunk towards the base rate by a prior of this many tickets.
_PRIOR_TICKETS = 200
# Must be finite: Spark scales bounds by the feature's standard deviation, which is 0 if constant.
_NO_BOUND = -1e9
# The L2 penalty has the weight of this many tickets, so it only affects small training sets.
_PENALTY_IN_TICKETS = 10.0
# Behaviour drifts between years, so scores are blended with the base no-show rate at this weight.
# This preserves the ranking of tickets and limits the error if the learned effects have weakened.
_BASE_RATE_WEIGHT = 0.2


def predict_no_shows(
    spark: SparkSession, source: Source, train_year: int = 2016, score_year: int = 2017
) -> DataFrame:
    """Return the no-show label and predicted probability per ticket for trips in ``score_year``.

    The model is a logistic regression on lead time, customer and purchase features. It is trained
    on distinct feature and label combinations weighted by ticket count. This is equivalent to
    training on every ticket, but scans the tickets once instead of once per iteration.
    """
    tables = open_tables(spark, source)
    score = fit_no_show_model(_build_ticket_features(tables, train_year))
    return score(_build_ticket_features(tables, score_year)).select(
        "ticket_id", "no_show", "probability"
    )


def fit_no_show_model(tickets: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Train on ticket features and ``no_show``, and return a scorer that adds ``probability``.

    The probability is non-decreasing in lead time, even outside the range seen in training.
    """
    ticket_counts = materialize(
        tickets.groupBy(*_FEATURES, "no_show").agg(count("*").alias("weight"))
    )
    share_above_knot_exprs = [
        f"sum(IF(lead_days > {days}, weight, 0)) / sum(weight)"
        for days in _LEAD_TIME_KNOTS_DAYS
    ]
    no_show_count_sql = "sum(IF(no_show, weight, 0))"
    total, no_show_count, *shares = ticket_counts.selectExpr(
        "sum(weight)", no_show_count_sql, *share_above_knot_exprs
    ).first()
    if not total or no_show_count in (0, total):
        smoothed_rate = ((no_show_count or 0) + 0.5) / ((total or 0) + 1)
        return lambda df: df.withColumn("probability", lit(smoothed_rate))

    base_rate = no_show_count / total
    lift_sql = f"ln(({no_show_count_sql} / {base_rate!r}D + {_PRIOR_TICKETS}) / (sum(weight) + {_PRIOR_TICKETS}))"
    cabin_lifts = materialize(
        ticket_counts.groupBy("cabin_type_id").agg(expr(f"{lift_sql} AS cabin_lift"))
    )
    lead_time_features = _lead_time_spline_sql(
        days
        for days, share in zip(_LEAD_TIME_KNOTS_DAYS, shares, strict=True)
        if min(share, 1 - share) >= _MIN_SHARE_PER_SIDE
    )
    other_features = [
        "zeroifnull(cabin_lift)",
        *(f"CAST({flag} AS double)" for flag in _FLAGS),
    ]
    features = lead_time_features + other_features
    train_df = lookup(ticket_counts, cabin_lifts, "cabin_type_id").select(
        array_to_vector(expr(f"array({', '.join(features)})")).alias("features"),
        col("no_show").cast("double").alias("label"),
        "weight",
    )
    lower_bounds = [0.0] * len(lead_time_features) + [_NO_BOUND] * len(other_features)
    model = LogisticRegression(
        weightCol="weight",
        regParam=_PENALTY_IN_TICKETS / total,
        lowerBoundsOnCoefficients=Matrices.dense(1, len(features), lower_bounds),
        maxIter=50,
        tol=1e-5,
    ).fit(train_df)
    terms = zip(model.coefficients.toArray().tolist(), features, strict=True)
    log_odds = expr(
        " + ".join(f"{coefficient!r}D * {feature}" for coefficient, feature in terms)
    )
    model_probability = 1 / (1 + exp(-log_odds - model.intercept))
    probability = (
        model_probability * (1 - _BASE_RATE_WEIGHT) + _BASE_RATE_WEIGHT * base_rate
    )
    return lambda df: lookup(df, cabin_lifts, "cabin_type_id").withColumn(
        "probability", probability
    )


def _lead_time_spline_sql(knots: Iterable[int]) -> list[str]:
    """Return SQL for a linear spline basis whose terms sum to the signed log of the lead time."""
    log_lead_time = "signum(lead_days) * log1p(abs(lead_days))"
    bounds = ["NULL", *(f"log1p({days})" for days in knots), "NULL"]
    return [
        f"(least(greatest({log_lead_time}, {low}), {high}) - coalesce({low}, 0))"
        for low, high in pairwise(bounds)
    ]


def _build_ticket_features(tables: Tables, year: int) -> DataFrame:
    trips = filter_trips_by_period(tables, year).select("trip_id", "trip_date")
    return lookup(tables["tickets"], trips, "trip_id", "inner").withColumns(
        {
            "lead_days": zeroifnull(datediff("trip_date", "purchase_date")),
            "registered": is_registered(),
            "discounted": is_discounted(),
            "online": isnull("employee_id"),
            "no_show": is_no_show(),
        }
    )
