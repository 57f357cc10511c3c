"""Chat alerts for trade changes and for negative reviews."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlake.functions.alert_text import format_review_alert, with_trade_alert
from peerlake.functions.clock import DATE_PARTITION_COLUMNS
from peerlake.functions.partitions import partition_name
from peerlake.functions.reviews import NEGATIVE
from peerlake.operators.merge import MergeRule, always, merge_into
from peerlake.runtime import cached, materialize, work_scope
from peerlake.schemas import REVIEW_COLUMNS
from peerlake.sources.chat import Delivery
from peerlake.sources.envelopes import parse_review_texts, parse_trade_messages
from peerlake.sources.files import Location
from peerlake.sources.topic import publish_segment
from peerlake.streaming.events import arrival_partition_columns
from peerlake.streaming.job import TableJob, append_once, is_batch_pending

# Adds predicted_sentiment to rows that have a review; null where scoring failed.
Scorer = Callable[[DataFrame], DataFrame]

_UPSERT_OUTCOME = MergeRule(["message_id"], update_when=always)


class AlertJob(TableJob):
    """Sends alerts and stores each one exactly once, with its delivery status."""

    def __init__(
        self, spark: SparkSession, folder: object, delivery: Delivery | None = None
    ):
        super().__init__(spark, folder)
        self.delivery = delivery or Delivery()

    def store(self, df: DataFrame, batch_id: int) -> None:
        if not is_batch_pending(self.result, batch_id):
            return
        status_df = self.delivery.deliver(df)
        outbox = self.location / f"outbox/batch-{batch_id}"
        if self.delivery.is_dry_run and not outbox.exists():
            append_once(self.result, status_df, batch_id)
            return
        # Persist delivery statuses first, so retrying a failed commit does not resend alerts.
        new_outbox = (
            None
            if outbox.exists()
            else outbox.create_folder(status_df.write.format("parquet"))
        )
        append_once(
            self.result,
            self.spark.read.schema(status_df.schema).parquet(outbox.uri),
            batch_id,
        )
        if new_outbox:
            new_outbox.remove()

    def undelivered(self) -> DataFrame:
        """Return alerts that failed after all retries or were skipped by a dry run."""
        return self.result.read().where(~F.col("delivered"))

    def redeliver(self) -> int:
        """Resend undelivered alerts and return their count. Stop the stream first."""
        with work_scope():
            # The merge reads its input several times, and each alert must be sent only once.
            status_df = materialize(
                self.delivery.deliver(self.undelivered()), "redelivery"
            )
            partitions = {
                p
                for (p,) in status_df.select(partition_name(*DATE_PARTITION_COLUMNS))
                .distinct()
                .collect()
            }
            return merge_into(
                self.result, status_df, _UPSERT_OUTCOME, within=partitions
            ).updated


class TradeAlerts(AlertJob):
    """Sends an alert for each trade topic message that contains a trade, even without a key."""

    def transform(self, messages: DataFrame) -> DataFrame:
        has_trade = F.col("order_number").isNotNull() | (F.col("defect") == "no_key")
        change_cols = [
            "message_id",
            "run_id",
            "order_number",
            "op",
            "old_status",
            "order_status",
        ]
        alerts = with_trade_alert(parse_trade_messages(messages).where(has_trade))
        return alerts.select(*change_cols, "message", *arrival_partition_columns())


class NegativeReviewAlerts(AlertJob):
    """Sends an alert and writes a JSON line to `negative_reviews` for each review scored NEG."""

    def __init__(
        self,
        spark: SparkSession,
        folder: object,
        scorer: Scorer,
        delivery: Delivery | None = None,
    ):
        super().__init__(spark, folder, delivery)
        self.scorer = scorer

    def transform(self, messages: DataFrame) -> DataFrame:
        return self.scorer(parse_review_texts(messages)).where(_is_negative())

    def store(self, df: DataFrame, batch_id: int) -> None:
        message = format_review_alert().alias("message")
        with cached(df):
            _publish_negative_reviews(df, self.location, batch_id)
            super().store(
                df.select(
                    "message_id", "review_id", message, *arrival_partition_columns()
                ),
                batch_id,
            )


class ReviewScores(TableJob):
    """Scores every review text on the topic and publishes NEG reviews to `negative_reviews`."""

    def __init__(self, spark: SparkSession, folder: object, scorer: Scorer):
        super().__init__(spark, folder)
        self.scorer = scorer

    def transform(self, messages: DataFrame) -> DataFrame:
        return self.scorer(parse_review_texts(messages)).withColumn(
            "alert", _is_negative()
        )

    def store(self, df: DataFrame, batch_id: int) -> None:
        score_cols = [
            "message_id",
            "review_id",
            "sentiment",
            "predicted_sentiment",
            "alert",
        ]
        with cached(df):
            _publish_negative_reviews(df.where(F.col("alert")), self.location, batch_id)
            append_once(
                self.result,
                df.select(*score_cols, *arrival_partition_columns()),
                batch_id,
            )


def _is_negative() -> Column:
    return F.col("predicted_sentiment").eqNullSafe(NEGATIVE)


def _publish_negative_reviews(
    reviews: DataFrame, folder: Location, batch_id: int
) -> None:
    labeled_df = reviews.withColumn("sentiment", F.col("predicted_sentiment"))
    segment = folder / f"negative_reviews/batch-{batch_id:010d}"
    publish_segment(labeled_df.select("message_id", *REVIEW_COLUMNS), segment)
