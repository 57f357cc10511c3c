"""Product reviews: loading, replication, sentiment and alerts."""

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlake.functions.clock import utc_literal
from peerlake.models import sentiment
from peerlake.plans import review_loads
from peerlake.queries import _inputs as inputs
from peerlake.reports.reviews import summarize_sentiment_by_product
from peerlake.runtime import materialize, new_work_folder
from peerlake.schemas import REVIEW_COLUMNS
from peerlake.sources.inputs import read_input
from peerlake.sources.table import Table
from peerlake.streaming.alerts import NegativeReviewAlerts, ReviewScores
from peerlake.streaming.replicas import ReviewReplica

logger = logging.getLogger(__name__)


def review_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploaded comments into a new review table and return its rows.

    Each valid record gets a generated review_id and defaults for missing fields. Invalid records
    are quarantined, and the prepared rows are also exported as CSV.
    """
    folder = new_work_folder(spark, "uploads")
    table = Table(spark, f"{folder}/reviews")
    quarantine = Table(spark, f"{folder}/quarantine")
    lines = read_input(spark, data_dir, "review_uploads")
    review_loads.load_uploads(
        lines, table, quarantine, f"{folder}/prepared.csv", "line_id"
    )
    return table.read().select("line_id", *REVIEW_COLUMNS)


def review_bulk_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk load each prepared file atomically and return the review table.

    `file_name` is the source file of each review. Existing reviews are never overwritten.
    """
    folder = new_work_folder(spark, "dumps")
    table = Table(spark, f"{folder}/reviews")
    rejects = Table(spark, f"{folder}/refusals")
    review_loads.create_review_table(inputs.reviews(spark, data_dir), table)
    review_loads.bulk_copy(read_input(spark, data_dir, "review_dumps"), table, rejects)
    return table.read().select(*REVIEW_COLUMNS, "file_name")


def review_replica_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the topic's updates, deletes and soft deletes and return the active reviews.

    `message_id` identifies the last event that wrote a review. It is null for rows from the initial
    snapshot.
    """
    replica = ReviewReplica(spark, new_work_folder(spark, "replica"))
    replica.load(inputs.reviews(spark, data_dir))
    return replica.run(inputs.topic(spark, data_dir, "review_changes")).select(
        "review_id",
        "product_id",
        "user_id",
        "review",
        "source",
        "sentiment",
        "message_id",
    )


def negative_review_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a chat alert for each review change labelled NEG, as a dry run.

    This query uses the existing label as the prediction. The job accepts any scorer, such as a
    trained model.
    """
    job = NegativeReviewAlerts(
        spark, new_work_folder(spark, "stream"), sentiment.label_scorer
    )
    alerts = job.run(inputs.topic(spark, data_dir, "review_changes"))
    return alerts.select("message_id", "review_id", "message")


def product_sentiment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each product's reviews by channel and sentiment.

    Deleted reviews are excluded. `negative_share` and `last_negative_at` show where complaints come
    from.
    """
    return summarize_sentiment_by_product(inputs.reviews(spark, data_dir))


def review_sentiment_model(
    spark: SparkSession,
    data_dir: str,
    since: datetime = datetime(2025, 2, 1, tzinfo=timezone.utc),
) -> DataFrame:
    """Train a model on reviews created before `since` and score the newer and undated ones.

    The model should pass this holdout evaluation before it is used for alerts. Logs accuracy,
    precision and recall against the human labels.
    """
    reviews = inputs.reviews(spark, data_dir).where(sentiment.has_text())
    is_train = F.coalesce(F.col("created_at") < utc_literal(since), F.lit(False))
    model = sentiment.load_or_train_model(
        spark, new_work_folder(spark, "model"), reviews.where(is_train)
    )
    columns = ["review_id", "sentiment", "predicted_sentiment", "neg_score"]
    scored = materialize(
        model.score(reviews.where(~is_train)).select(*columns), "scores"
    )
    logger.info("sentiment model on the newer reviews: %s", sentiment.evaluate(scored))
    return scored


def review_sentiment_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing sentiments in a copy of the reviews using a model trained on the uploads.

    Human labels are never overwritten. `filled` flags the backfilled rows.
    """
    comments = review_loads.parse_uploaded_comments(
        read_input(spark, data_dir, "review_uploads")
    )
    model = sentiment.SentimentModel.train(comments)
    backfilled = sentiment.fill_sentiments(inputs.reviews(spark, data_dir), model)
    return materialize(backfilled, "reviews").select(
        "review_id",
        "stored_sentiment",
        "predicted_sentiment",
        "filled",
        F.col("sentiment").alias("final_sentiment"),
    )


def review_scoring_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each review on the topic using a model trained on the stored reviews.

    Returns one row per message with review text; `alert` flags the negative ones. The model is
    saved with the job, so scores are consistent across restarts.
    """
    folder = new_work_folder(spark, "stream")
    model = sentiment.load_or_train_model(
        spark, f"{folder}/model", inputs.reviews(spark, data_dir)
    )
    job = ReviewScores(spark, folder, model.score)
    return job.run(inputs.topic(spark, data_dir, "review_changes"))
