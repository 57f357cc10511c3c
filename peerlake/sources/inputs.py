"""The trading desk's raw inputs, stored as `<name>.parquet` files or directories under one root."""

from pyspark.sql import DataFrame, SparkSession

from peerlake import schemas

INPUT_SCHEMAS = {
    "fetch_runs": schemas.FETCH_RUN,
    "fetch_pages": schemas.FETCH_PAGE,
    "trade_landing": schemas.BATCHED_TRADE,
    "trade_archive": schemas.JSON_LINE,
    "trade_ledger": schemas.LEDGER_TRADE,
    "trade_changes": schemas.TOPIC_MESSAGE,
    "product_reviews": schemas.REVIEW,
    "review_changes": schemas.TOPIC_MESSAGE,
    "review_uploads": schemas.CSV_LINE,
    "review_dumps": schemas.CSV_LINE,
    "chat_responses": schemas.CHAT_RESPONSE,
}


def input_path(data_dir: str, name: str) -> str:
    """Return the path of an input dataset."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input dataset with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(input_path(data_dir, name))
