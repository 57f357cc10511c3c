"""Review sentiment reports by product and source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlake.functions.reviews import LABELS, NEGATIVE, NEUTRAL, POSITIVE


def summarize_sentiment_by_product(reviews: DataFrame) -> DataFrame:
    """Count non-deleted reviews by sentiment for each product and source."""
    sentiment = F.col("sentiment")
    labelled_count = F.count_if(sentiment.isin(*LABELS))
    negative_count = F.count_if(sentiment == NEGATIVE)
    return (
        reviews.where(~F.col("is_deleted").eqNullSafe(True))
        .groupBy("product_id", "source")
        .agg(
            F.count("*").alias("reviews"),
            F.count_if(sentiment == POSITIVE).alias("positive"),
            negative_count.alias("negative"),
            F.count_if(sentiment == NEUTRAL).alias("neutral"),
            (F.count("*") - labelled_count).alias("unlabelled"),
            F.try_divide(negative_count, labelled_count).alias("negative_share"),
            F.max(F.when(sentiment == NEGATIVE, F.col("created_at"))).alias(
                "last_negative_at"
            ),
        )
    )
