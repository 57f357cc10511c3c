"""Read CDC topics as streams of message_id, arrived_at, message_key and payload."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlake.functions.clock import from_epoch_micros
from peerlake.schemas import TOPIC_MESSAGE
from peerlake.sources.files import Location

_PARTITION_BITS = 16


def read_file_topic(
    spark: SparkSession,
    path: object,
    file_format: str = "parquet",
    max_files: int | None = None,
) -> DataFrame:
    """Stream a file-backed topic (a single file or a directory tree) from the beginning."""
    reader = spark.readStream.format(file_format).schema(TOPIC_MESSAGE)
    reader = reader.options(recursiveFileLookup=True, maxFileAge="36500d")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(str(path))


def read_kafka_topic(
    spark: SparkSession, servers: str, topic: str, max_messages: int | None = None
) -> DataFrame:
    """Stream a topic from the earliest offsets. Needs Spark's Kafka connector on the classpath."""
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
    reader = reader.options(subscribe=topic, startingOffsets="earliest")
    # A topic may have far fewer partitions than the cluster has cores.
    reader = reader.option("minPartitions", spark.sparkContext.defaultParallelism)
    if max_messages:
        reader = reader.option("maxOffsetsPerTrigger", max_messages)
    return parse_kafka_records(reader.load())


def parse_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages; message_id is unique and increases within a partition."""
    return records.select(
        (F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")).alias(
            "message_id"
        ),
        from_epoch_micros(F.unix_micros("timestamp")).alias("arrived_at"),
        F.col("key").cast("string").alias("message_key"),
        F.col("value").cast("string").alias("payload"),
    )


def publish_segment(df: DataFrame, segment: Location) -> None:
    """Append rows to a file-backed topic as one JSON Lines directory, unless it already exists."""
    if not segment.exists():
        segment.create_folder(df.write.format("json").option("ignoreNullFields", False))
