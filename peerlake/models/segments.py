"""Cluster counterparties by order count, buy share and completion rate."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlake.functions.statuses import is_completed
from peerlake.functions.trades import BUY, COUNTERPARTY_COLUMN, is_side
from peerlake.runtime import materialize


def _feature_columns() -> dict[str, Column]:
    return {
        "log_orders": F.log("total_orders"),
        "buy_share": F.col("buy_share"),
        "completed_share": F.col("completed_share"),
    }


def segment_counterparties(
    ledger: DataFrame, n_segments: int = 5, seed: int = 7
) -> DataFrame:
    """Return each counterparty's order stats, standardized features (`point`) and 0-based `segment`.

    Most counterparties have few orders and share a feature vector with many others, so k-means is
    fitted on the distinct vectors, weighted by counterparty count.
    """
    order_count = F.count("*")
    order_stats_df = (
        ledger.where(F.col(COUNTERPARTY_COLUMN) != "")
        .groupBy(COUNTERPARTY_COLUMN)
        .agg(
            order_count.alias("total_orders"),
            (F.count_if(is_side(BUY)) / order_count).alias("buy_share"),
            (F.count_if(is_completed()) / order_count).alias("completed_share"),
        )
    )
    scaled_df = _with_scaled_features(materialize(order_stats_df, "habits"))
    features = array_to_vector(F.col("point"))
    points_df = materialize(scaled_df.groupBy("point").count(), "points")
    n_clusters = min(n_segments, points_df.count())
    if n_clusters < 2:
        return scaled_df.withColumn("segment", F.lit(0))
    estimator = KMeans(
        k=n_clusters, seed=seed, weightCol="count", predictionCol="segment"
    )
    model = estimator.fit(points_df.withColumn("features", features))
    return model.transform(scaled_df.withColumn("features", features)).drop("features")


def describe_segments(segmented_df: DataFrame) -> DataFrame:
    """Return the counterparty count and centroid of each segment."""
    means = [
        F.avg(F.col("point")[i]).alias(name)
        for i, name in enumerate(_feature_columns())
    ]
    return segmented_df.groupBy("segment").agg(F.count("*").alias("names"), *means)


def _with_scaled_features(df: DataFrame) -> DataFrame:
    """Standardize each feature to zero mean and unit variance. Constant features become 0."""
    features = _feature_columns().values()
    stats = df.agg(
        *(
            F.struct(F.avg(c), F.when(F.max(c) > F.min(c), F.stddev_pop(c)))
            for c in features
        )
    ).first()
    scaled_features = [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(features, stats)
    ]
    return df.withColumn("point", F.array(*scaled_features))
