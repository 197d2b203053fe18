"""Customer segmentation using k-means on recency, frequency and monetary (RFM) features."""

from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    count_distinct,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tallyhouse.functions.dates import months_crossed
from tallyhouse.operators.aggregates import sum_or_zero
from tallyhouse.plans.sales.star import REPORT_DATE, Star
from tallyhouse.sources.workspace import materialize

FEATURES = ("recency", "total_orders", "total_sales")

# Training converges once no centroid moves by more than this many standard deviations.
TOLERANCE = 2e-3
MAX_ITERATIONS = 300

# Maximum number of initializations to try, since a run can produce an empty cluster.
MAX_STARTS = 10


def customer_behaviour(star: Star, as_of: date = REPORT_DATE) -> DataFrame:
    """Return recency in months, order count and spend per known customer with dated order lines."""
    dated_sales = star.dated().sales
    customer_metrics = dated_sales.groupBy("customer_key").agg(
        months_crossed(F.max("order_date"), lit(as_of)).alias("recency"),
        count_distinct("order_number").alias("total_orders"),
        sum_or_zero("sales_amount").alias("total_sales"),
    )
    return customer_metrics.join(star.customers, "customer_key", "left_semi")


def customer_clusters(
    star: Star, k: int = 4, as_of: date = REPORT_DATE, seed: int = 0
) -> DataFrame:
    """Return each purchasing customer's features with a k-means ``cluster`` from 0 to ``k - 1``."""
    customer_metrics = materialize(customer_behaviour(star, as_of))
    standardized = customer_metrics.withColumn(
        "point", _standardize_features(customer_metrics)
    )
    # Many customers have identical features, so train on distinct points weighted by count.
    points = materialize(standardized.groupBy("point").agg(count("*").alias("weight")))
    num_clusters = points.limit(k).count()
    if num_clusters < 2:
        return customer_metrics.withColumn("cluster", lit(0))
    features = array_to_vector("point")
    model = _fit_kmeans(points.withColumn("features", features), num_clusters, seed)
    return model.transform(standardized.withColumn("features", features)).drop(
        "point", "features"
    )


def _standardize_features(customer_metrics: DataFrame) -> Column:
    """Log-transform features and scale to mean 0 and variance 1, so outliers do not dominate."""
    log_features = [log1p(greatest(name, lit(0))) for name in FEATURES]
    stats = customer_metrics.agg(
        *(struct(avg(feature), stddev_pop(feature)) for feature in log_features)
    ).first()
    scaled = (
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(log_features, stats)
    )
    return array(*scaled)


def _fit_kmeans(points: DataFrame, k: int, seed: int) -> KMeansModel:
    kmeans = KMeans(
        k=k,
        weightCol="weight",
        predictionCol="cluster",
        tol=TOLERANCE,
        maxIter=MAX_ITERATIONS,
    )
    for attempt in range(MAX_STARTS):
        model = kmeans.setSeed(seed + attempt).setInitSteps(2 + attempt).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return model
    raise RuntimeError(f"k-means left a cluster empty in each of {MAX_STARTS} starts")
