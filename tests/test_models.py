"""Tests for model accuracy on a holdout year and for data leakage from that year."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, expr, lit, when

from coachyard import open_tables
from coachyard.models.demand import forecast_trip_demand
from coachyard.models.no_shows import predict_no_shows
from coachyard.models.segments import segment_customers
from tests.support import assert_same_rows, to_multiset, deliver, run_sql, to_tuples


@pytest.fixture(scope="module")
def large(data_dir):
    return str(data_dir / "sf0.1")


def area_under_curve(scores, labels):
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_no_show_model_beats_base_rate_and_lead_time_baselines(spark, large):
    actuals_pdf = run_sql(
        large,
        """SELECT ticket_id, year(trip_date) AS year,
                  coalesce(trip_date - purchase_date, 0) AS days,
                  boarding_date IS NULL OR boarding_time IS NULL AS missed
           FROM tickets JOIN trips USING (trip_id)""",
    ).to_pandas()
    scored_pdf = (
        predict_no_shows(spark, large)
        .toArrow()
        .to_pandas()
        .merge(actuals_pdf, validate="1:1")
    )
    assert (
        len(scored_pdf) == (actuals_pdf.year == 2017).sum()
        and (scored_pdf.no_show == scored_pdf.missed).all()
    )
    base_rate = actuals_pdf.missed[actuals_pdf.year == 2016].mean()
    brier_scores = [
        ((pred - scored_pdf.missed) ** 2).mean()
        for pred in (scored_pdf.probability, base_rate)
    ]
    assert brier_scores[0] < brier_scores[1]
    aucs = [
        area_under_curve(s, scored_pdf.missed)
        for s in (scored_pdf.probability, scored_pdf.days)
    ]
    assert aucs[0] > aucs[1]


def test_demand_forecast_beats_route_mean_baseline(spark, large):
    actuals_pdf = run_sql(
        large,
        """SELECT trip_id, route_id, year(trip_date) AS year, count(ticket_id) AS sold
           FROM trips LEFT JOIN tickets USING (trip_id) GROUP BY ALL""",
    ).to_pandas()
    trips_pdf = (
        forecast_trip_demand(spark, large)
        .toArrow()
        .to_pandas()
        .merge(actuals_pdf, validate="1:1")
    )
    assert (
        len(trips_pdf) == (actuals_pdf.year == 2017).sum()
        and (trips_pdf.tickets_sold == trips_pdf.sold).all()
    )
    train_pdf = actuals_pdf[actuals_pdf.year == 2016]
    route_mean = trips_pdf.route_id.map(
        train_pdf.groupby("route_id").sold.mean()
    ).fillna(train_pdf.sold.mean())
    rmses = [
        ((pred - trips_pdf.sold) ** 2).mean() ** 0.5
        for pred in (trips_pdf.predicted_tickets, route_mean)
    ]
    assert rmses[0] < 0.9 * rmses[1]


def test_models_recover_synthetic_effects_despite_invalid_rows(spark, tmp_path):
    """Use synthetic data where buses are half full and only month-ahead purchases are no-shows."""
    buses = [{"bus_id": seats, "capacity": seats} for seats in (10, 40)]
    trips = [
        {
            "trip_id": year * 1000 + n,
            "trip_date": f"{year}-06-01",
            "bus_id": (10, 40)[n % 2],
        }
        for year in (2016, 2017)
        for n in range(400)
    ]
    sales = [
        {
            "purchase_date": trip["trip_date"],
            "boarding_date": trip["trip_date"],
            "boarding_time": 0,
        }
        | (
            {"purchase_date": trip["trip_date"][:5] + "05-01", "boarding_time": None}
            if n
            else {}
        )
        | {"trip_id": trip["trip_id"]}
        for trip in trips
        for n in range(trip["bus_id"] // 2)
    ]
    trips += [
        {"trip_id": 1, "trip_date": "2017-01-01", "route_id": 9, "bus_id": 9},
        {"trip_id": 2},
    ]
    sales += [
        {"trip_id": 1},
        {"trip_id": 1, "purchase_date": "1900-01-01"},
        {"trip_id": 3},
        {},
    ]
    tickets = [sale | {"ticket_id": n} for n, sale in enumerate(sales)]
    source = deliver(tmp_path, buses=buses, trips=trips, tickets=tickets)

    *valid_tickets, null_date_ticket, outlier_ticket = to_tuples(
        predict_no_shows(spark, source).orderBy("ticket_id")
    )
    assert all(
        abs(no_show - probability) < 0.25 for _, no_show, probability in valid_tickets
    )
    assert 0 < null_date_ticket[2] < 1 and 0 < outlier_ticket[2] < 1
    orphan_trip, *valid_trips = to_tuples(
        forecast_trip_demand(spark, source).orderBy("trip_id")
    )
    assert orphan_trip == (1, 2, 12.5)
    assert all(abs(sold - predicted) < 0.5 for _, sold, predicted in valid_trips)


def test_models_have_no_leakage_from_holdout_year(spark, messy):
    tables = open_tables(spark, messy)
    trips_df = tables["trips"]
    tickets_df = tables["tickets"]
    is_holdout = col("trip_id").isin(
        [t for t, *_ in to_tuples(trips_df.where("year(trip_date) = 2017"))]
    )
    tables = tables.replacing(trips=trips_df.withColumn("start_time_actual", lit(0)))
    masked_df = tickets_df.withColumn(
        "boarding_time", when(~is_holdout, col("boarding_time"))
    )
    altered_inputs = {
        predict_no_shows: masked_df,
        forecast_trip_demand: tickets_df.where(~is_holdout),
    }
    for model, altered_df in altered_inputs.items():
        predictions = [
            {key: pred for key, _, pred in to_tuples(model(spark, source))}
            for source in (messy, tables.replacing(tickets=altered_df))
        ]
        assert predictions[0] == pytest.approx(predictions[1], abs=1e-4)
        assert min(predictions[0].values()) >= 0


def test_models_fall_back_with_insufficient_training_data(spark, tmp_path):
    source = deliver(
        tmp_path,
        trips=[{"trip_id": 1, "trip_date": "2017-01-01"}],
        tickets=[{"ticket_id": 1, "trip_id": 1, "customer_id": 1}],
        customers=[{"customer_id": 1}],
    )
    assert to_tuples(predict_no_shows(spark, source)) == [(1, True, 0.5)]
    assert to_tuples(forecast_trip_demand(spark, source)) == [(1, 1, 0.0)]
    assert to_tuples(segment_customers(spark, source)) == [(1, 1, 0.0, 0.0, 1.0, 0)]
    assert to_tuples(predict_no_shows(spark, source, train_year=2017)) == [
        (1, True, 0.75)
    ]


def test_models_return_no_rows_for_empty_tables(spark, empty):
    for model in (predict_no_shows, forecast_trip_demand, segment_customers):
        assert to_multiset(model(spark, empty)) == {}


@pytest.mark.parametrize("extract", ["messy", "sf0.001", "sf0.01", "sf0.1"])
def test_segmentation_yields_correct_features_and_five_compact_clusters(
    spark, data_dir, messy, extract
):
    source = messy if extract == "messy" else str(data_dir / extract)
    segmented_df = segment_customers(spark, source)
    expected_features = run_sql(
        source,
        """SELECT customer_id, count(*) AS tickets_bought,
                  coalesce(sum(final_price)::DOUBLE / count(final_price), 0) AS mean_price,
                  count(discount_id) / count(*) AS discount_share,
                  avg((boarding_date IS NULL OR boarding_time IS NULL)::INT) AS no_show_share
           FROM tickets JOIN customers USING (customer_id) GROUP BY ALL""",
    )
    assert_same_rows(segmented_df.drop("segment"), expected_features)

    customers_pdf = segmented_df.toArrow().to_pandas()
    points = np.column_stack(
        [np.log(customers_pdf.tickets_bought), customers_pdf.iloc[:, 2:5]]
    )
    points, labels = (points - points.mean(0)) / points.std(
        0
    ), customers_pdf.segment.to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(0) for label in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(2)
    assert (distances.argmin(1) == labels).mean() >= 0.95
    assert distances[np.arange(len(points)), labels].sum() <= 0.6 * (points**2).sum()


def make_two_year_trips_df(spark, trips_per_year):
    date_expr = "make_date(2016 + id % 2, 1, 1) + int(pmod(hash(id), 365))"
    return spark.range(2 * trips_per_year).selectExpr(
        "id AS trip_id",
        f"{date_expr} AS trip_date",
        "id DIV 2 % 200 AS route_id",
        "0L AS bus_id",
    )


@pytest.mark.parametrize(
    "outlier",
    [
        "IF(route_id = 0, 45 + pmod(hash(trip_id, 1), 11), NULL)",
        "IF(trip_id = 8, 20000, NULL)",
    ],
    ids=["popular route", "huge trip"],
)
def test_forecast_is_no_worse_than_route_mean_with_outliers(spark, empty, outlier):
    sold_expr = expr(f"coalesce({outlier}, 1 + pmod(hash(trip_id, 1), 5))")
    trips_df = make_two_year_trips_df(spark, 6000).withColumn("sold", sold_expr)
    tickets_df = trips_df.selectExpr("trip_id", "explode(sequence(1, sold)) AS seat")
    forecast_df = forecast_trip_demand(
        spark, open_tables(spark, empty).replacing(trips=trips_df, tickets=tickets_df)
    )
    baseline_df = (
        trips_df.where("trip_id % 2 = 0")
        .groupBy("route_id")
        .agg(avg("sold").alias("guess"))
    )
    joined_pdf = (
        forecast_df.join(trips_df, "trip_id")
        .join(baseline_df, "route_id")
        .toArrow()
        .to_pandas()
    )
    assert ((joined_pdf.predicted_tickets - joined_pdf.sold) ** 2).sum() <= (
        (joined_pdf.guess - joined_pdf.sold) ** 2
    ).sum()


def test_no_show_risk_extrapolates_beyond_training_lead_times(spark, empty):
    trips_df = make_two_year_trips_df(spark, 15_000)
    tickets_df = trips_df.selectExpr(
        "trip_id",
        "trip_id AS ticket_id",
        "pmod(hash(trip_id, 1), IF(trip_id % 2 = 0, 31, 46)) AS days",
        "trip_date - days AS purchase_date",
        "IF(pmod(hash(trip_id, 2), 100) < 5 + days, NULL, trip_date) AS boarding_date",
        "route_id % 20 AS cabin_type_id",
        *[
            f"1 AS {name}"
            for name in ("boarding_time", "customer_id", "discount_id", "employee_id")
        ],
    )
    scored = predict_no_shows(
        spark, open_tables(spark, empty).replacing(trips=trips_df, tickets=tickets_df)
    )
    scored = scored.join(tickets_df, "ticket_id").toArrow().to_pandas()
    model_auc, baseline_auc = (
        area_under_curve(s, scored.no_show) for s in (scored.probability, scored.days)
    )
    assert model_auc > baseline_auc - 0.01
