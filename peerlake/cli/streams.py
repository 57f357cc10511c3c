"""Subcommands that stream from CDC topics and the landing zone."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from peerlake.cli.commands import (
    CHAT_OPTIONS,
    build_chat_delivery,
    command,
    option,
    required_option,
)
from peerlake.models.sentiment import SentimentModel, label_scorer
from peerlake.schemas import LEDGER_TRADE, REVIEW
from peerlake.sources.files import Location
from peerlake.sources.landing import LandingZone
from peerlake.sources.topic import read_file_topic, read_kafka_topic
from peerlake.streaming.alerts import (
    NegativeReviewAlerts,
    ReviewScores,
    Scorer,
    TradeAlerts,
)
from peerlake.streaming.change_log import ChangeLog, DeadLetters, DistinctChanges
from peerlake.streaming.job import StreamJob
from peerlake.streaming.landing import BronzeIngestion
from peerlake.streaming.metrics import DailyMetrics, HourlyVolume
from peerlake.streaming.monitors import OrderCompletions, PriceDeviations, StalledOrders
from peerlake.streaming.replicas import LedgerReplica, ReviewReplica, SilverState
from peerlake.streaming.sessions import CounterpartySessions

_JOBS = {
    "trade-alerts": TradeAlerts,
    "change-log": ChangeLog,
    "dead-letters": DeadLetters,
    "distinct-changes": DistinctChanges,
    "silver-state": SilverState,
    "ledger-replica": LedgerReplica,
    "hourly-volume": HourlyVolume,
    "daily-metrics": DailyMetrics,
    "stalled-orders": StalledOrders,
    "completions": OrderCompletions,
    "sessions": CounterpartySessions,
    "price-deviations": PriceDeviations,
    "review-alerts": NegativeReviewAlerts,
    "review-scores": ReviewScores,
    "review-replica": ReviewReplica,
}
# Jobs that bootstrap from a snapshot of a relational table, mapped to that table's schema.
_SNAPSHOT_SCHEMAS = {
    LedgerReplica: LEDGER_TRADE,
    PriceDeviations: LEDGER_TRADE,
    ReviewReplica: REVIEW,
}

_FOLDER_OPTION = required_option(
    "--folder", "the folder for the job's checkpoint and tables"
)
_TRIGGER_OPTIONS = (
    option(
        "--every",
        'keep running at an interval such as "5 minutes", else stop when caught up',
    ),
    option(
        "--batch-size", "the most files, or Kafka messages, per micro-batch", type=int
    ),
)


@command(
    option("job", "what to keep current", choices=list(_JOBS)),
    required_option(
        "--topic", "a folder of messages, or with --kafka the topic's name"
    ),
    option(
        "--format",
        "the kind of files in it",
        choices=["parquet", "json"],
        default="parquet",
    ),
    option("--kafka", "the bootstrap servers"),
    _FOLDER_OPTION,
    option(
        "--snapshot", "a Parquet dump of the table, for replicas and price baselines"
    ),
    option("--model", "a trained sentiment model; without it reviews keep their label"),
    *CHAT_OPTIONS,
    *_TRIGGER_OPTIONS,
)
def stream(spark: SparkSession, options: Namespace) -> None:
    """Consume a CDC topic, resuming from the job's checkpoint."""
    if options.kafka:
        messages = read_kafka_topic(
            spark, options.kafka, options.topic, options.batch_size
        )
    else:
        messages = read_file_topic(
            spark, options.topic, options.format, options.batch_size
        )
    _run_stream(_build_job(spark, options), messages, options.every)


@command(
    required_option("--landing", "the landing folder"),
    required_option("--bronze", "the table"),
    *_TRIGGER_OPTIONS,
)
def stream_bronze(spark: SparkSession, options: Namespace) -> None:
    """Stream landing batches into bronze as they arrive."""
    landing_stream = LandingZone(spark, options.landing).read_stream(options.batch_size)
    _run_stream(BronzeIngestion(spark, options.bronze), landing_stream, options.every)


@command(_FOLDER_OPTION, *CHAT_OPTIONS)
def redeliver(spark: SparkSession, options: Namespace) -> object:
    """Send the failed or unsent alerts of a stopped alert job."""
    if not options.chat_id:
        raise ValueError("--chat-id must name the chat to send to")
    return {
        "sent": TradeAlerts(
            spark, options.folder, build_chat_delivery(options)
        ).redeliver()
    }


def _build_job(spark: SparkSession, options: Namespace) -> StreamJob:
    job_class, kwargs = _JOBS[options.job], {}
    if job_class in (TradeAlerts, NegativeReviewAlerts):
        kwargs["delivery"] = build_chat_delivery(options)
    if job_class in (NegativeReviewAlerts, ReviewScores):
        kwargs["scorer"] = _load_scorer(spark, options.model)
    job = job_class(spark, options.folder, **kwargs)
    if options.snapshot:
        if job_class not in _SNAPSHOT_SCHEMAS:
            raise ValueError(f"{options.job} takes no --snapshot")
        job.load(
            spark.read.schema(_SNAPSHOT_SCHEMAS[job_class]).parquet(options.snapshot)
        )
    return job


def _load_scorer(spark: SparkSession, model_path: str | None) -> Scorer:
    return (
        SentimentModel.load(Location(spark, model_path)).score
        if model_path
        else label_scorer
    )


def _run_stream(
    job: StreamJob, messages: DataFrame, trigger_interval: str | None
) -> None:
    if trigger_interval:
        job.start(messages, trigger_interval).awaitTermination()
    else:
        job.run(messages)


COMMANDS = (stream, stream_bronze, redeliver)
