"""Customer segmentation by purchasing behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.measures import ratio
from tillroll.operators.keys import filter_not_null, distinct_orders
from tillroll.workspace import checkpointed


def build_customer_features(orders: DataFrame) -> DataFrame:
    """Compute the count, mean amount and mean discount of each customer's paid orders."""
    paid_orders = filter_not_null(orders, "customer_id", "discount").filter(
        F.col("total_amount") > 0
    )
    return (
        distinct_orders(paid_orders, "customer_id", "total_amount", "discount")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("order_count"),
            ratio(F.sum("total_amount"), F.count("*")).alias("mean_amount"),
            ratio(F.sum("discount"), F.count("*")).alias("mean_discount"),
        )
    )


def segment_customers(
    orders: DataFrame, num_segments: int = 5, seed: int = 42
) -> DataFrame:
    """Add a k-means ``segment`` to :func:`build_customer_features`, numbered by ascending order frequency.

    Counts and amounts are log-transformed so that a few resellers don't dominate the clustering.
    """
    customer_features = checkpointed(build_customer_features(orders))
    feature_cols = [F.ln("order_count"), F.ln("mean_amount"), F.col("mean_discount")]
    customer_count, *feature_stats = customer_features.agg(
        F.count("*"), *map(_moments, feature_cols)
    ).first()
    if not customer_count:
        return customer_features.withColumn("segment", F.lit(0))

    standardised = [
        (feature - stats.mean) / stats.deviation if stats.varies else F.lit(0.0)
        for feature, stats in zip(feature_cols, feature_stats)
    ]
    training_df = customer_features.withColumn(
        "features", array_to_vector(F.array(*standardised))
    )
    # Spark's block solver fails when there are fewer distinct points than segments.
    model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.01, solver="row").fit(
        training_df
    )
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    labels = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    return model.transform(training_df).select(
        *customer_features.columns, labels[F.col("prediction")].alias("segment")
    )


def _moments(trait: Column) -> Column:
    # Means of equal decimals can differ by floating-point error, which must not be scaled to unit variance.
    has_variance = F.max(trait) - F.min(trait) > 1e-12
    return F.struct(
        F.avg(trait).alias("mean"),
        F.stddev_pop(trait).alias("deviation"),
        has_variance.alias("varies"),
    )
