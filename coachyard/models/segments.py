"""Customer segmentation by purchase behaviour."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    expr,
    lit,
    try_divide,
    zeroifnull,
)

from coachyard.functions.terms import is_discounted, is_no_show
from coachyard.reports.common import totals
from coachyard.scratch import materialize
from coachyard.sources.tables import Source, open_tables

_FEATURES = ("ln(tickets_bought)", "mean_price", "discount_share", "no_show_share")


def segment_customers(
    spark: SparkSession, source: Source, segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return purchase statistics and a segment for each customer with at least one ticket.

    Segments are k-means clusters over four standardized features: log ticket count, mean price,
    share of discounted tickets and no-show rate.
    """
    tables = open_tables(spark, source)
    ticket_count = count("*")
    customer_stats = materialize(
        totals(
            tables["tickets"],
            "customer_id",
            tickets_bought=ticket_count,
            mean_price=zeroifnull(
                try_divide(F.sum("final_price").cast("double"), count("final_price"))
            ),
            discount_share=count_if(is_discounted()) / ticket_count,
            no_show_share=count_if(is_no_show()) / ticket_count,
        ).join(tables.keys_of("customers"), "customer_id")
    )
    feature_stats = customer_stats.selectExpr(
        *[
            f"array(avg({f}), IF(min({f}) < max({f}), stddev_pop({f}), 0))"
            for f in _FEATURES
        ]
    ).first()
    if not any(stddev for _, stddev in feature_stats):
        return customer_stats.withColumn("segment", lit(0))

    standardized = [
        (expr(feature) - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(_FEATURES, feature_stats, strict=True)
    ]
    features_df = customer_stats.withColumn(
        "features", array_to_vector(array(*standardized))
    )
    kmeans = KMeans(
        k=segments, seed=seed, maxIter=30, tol=0.01, predictionCol="segment"
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")
