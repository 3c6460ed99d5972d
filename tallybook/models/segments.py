"""Buyer segmentation by k-means clustering on recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    datediff,
    greatest,
    lit,
    log,
    log1p,
    stddev_pop,
)

from tallybook.analytics.lifetime import with_as_of_day
from tallybook.functions.columns import all_not_null
from tallybook.functions.dates import utc_day
from tallybook.functions.exact import sum_money
from tallybook.sources.events import USER, filter_buyer_purchases
from tallybook.storage import materialize


def compute_rfm(events: DataFrame) -> DataFrame:
    """Return each buyer's days since last purchase (as of the end of the log), purchase count and USD revenue."""
    buyers = (
        filter_buyer_purchases(events)
        .filter(all_not_null("event_ts"))
        .groupBy(USER)
        .agg(
            utc_day(F.max("event_ts")).alias("last_day"),
            F.count("*").alias("frequency"),
            sum_money("revenue_usd").alias("revenue"),
        )
    )
    recency = datediff("as_of", "last_day").alias("recency_days")
    return with_as_of_day(buyers, events).select(USER, recency, "frequency", "revenue")


def assign_value_segments(
    events: DataFrame, num_segments: int = 4, seed: int = 1
) -> DataFrame:
    """Return `compute_rfm` with each buyer's `segment`. Segment 1 has the highest spend.

    Frequency and spend are log-transformed because they are long-tailed, and all three features are standardized.
    """
    buyers = materialize(compute_rfm(events), "buyers")
    features = [
        col("recency_days"),
        log("frequency"),
        log1p(greatest("revenue", lit(0))),
    ]
    count, means, stddevs = buyers.agg(
        F.count("*"), array(*map(avg, features)), array(*map(stddev_pop, features))
    ).first()
    if count == 0:
        return buyers.withColumn("segment", lit(1))

    scaled = [
        (x - mean) / stddev if stddev else lit(0.0)
        for x, mean, stddev in zip(features, means, stddevs)
    ]
    points = buyers.withColumn("features", array_to_vector(array(*scaled)))
    # The default block solver fails when there are fewer distinct points than segments.
    model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=1e-3, solver="row").fit(
        points
    )
    centroid_spend = [center[-1] for center in model.clusterCenters()]
    clusters_by_spend = sorted(
        range(len(centroid_spend)), key=lambda cluster: -centroid_spend[cluster]
    )
    segment = array_position(lit(clusters_by_spend), col("prediction")).cast("int")
    return model.transform(points).select(*buyers.columns, segment.alias("segment"))
