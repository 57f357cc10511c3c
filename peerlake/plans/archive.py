"""Load archived JSON Lines history files, whose field names vary between files."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, VariantType

from peerlake.functions.clock import date_partition_columns
from peerlake.functions.json_values import json_integer, json_text
from peerlake.functions.statuses import status_priority
from peerlake.functions.trades import coalesce_epoch_ms
from peerlake.operators.json_objects import with_json_object
from peerlake.operators.merge import MergeCounts, merge_into
from peerlake.operators.ranking import first_per_key
from peerlake.plans.silver import (
    SILVER_COLUMNS,
    UPDATE_ON_STATUS_ADVANCE,
    with_silver_types,
)
from peerlake.schemas import NUMERIC_COLUMNS, TRADE_SCHEMA, TRADE_COLUMNS, build_struct
from peerlake.sources.table import Table

logger = logging.getLogger(__name__)

# camelCase field aliases. The alias takes precedence when a line has both spellings.
CAMEL_CASE = {
    "trade_type": "tradeType",
    "total_price": "totalPrice",
    "unit_price": "unitPrice",
}
# Trade timestamp fields in order of precedence, for silver and for the ledger.
SILVER_TIME_KEYS = ("create_time", "createTime", "create_time_ms")
LEDGER_TIME_KEYS = ("create_time_ms", "create_time", "createTime", "timestamp")

# Parse these fields as variants to distinguish a missing key (SQL null) from a JSON null.
_VARIANTS = (*NUMERIC_COLUMNS, *CAMEL_CASE, *CAMEL_CASE.values(), *LEDGER_TIME_KEYS)
_LINE_SCHEMA = build_struct(TRADE_SCHEMA, **dict.fromkeys(_VARIANTS, VariantType()))
_TIME_SCHEMA = build_struct(**dict.fromkeys(SILVER_TIME_KEYS, VariantType()))


def _parse_json_objects(lines_df: DataFrame, schema: StructType) -> DataFrame:
    return with_json_object(lines_df, "payload", schema, "line").where(
        F.col("line").isNotNull()
    )


def _coalesce_fields(*keys: str) -> Column:
    return F.coalesce(*(F.col("line")[key] for key in keys))


def _get_field(name: str) -> Column:
    return _coalesce_fields(CAMEL_CASE.get(name, name), name)


def _text_attributes() -> dict[str, Column]:
    return {name: json_text(_get_field(name)) for name in TRADE_COLUMNS}


def parse_archived_trades(lines_df: DataFrame) -> DataFrame:
    """Parse each line into a ledger trade with string attributes; is_object is false if malformed."""
    create_time = coalesce_epoch_ms(
        *(json_integer(_get_field(key)) for key in LEDGER_TIME_KEYS)
    )
    columns = _text_attributes() | {
        "create_time": create_time,
        "is_object": F.col("line").isNotNull(),
    }
    return (
        with_json_object(lines_df, "payload", _LINE_SCHEMA, "line")
        .withColumns(columns)
        .drop("line")
    )


def to_silver_schema(lines_df: DataFrame, run_date: date) -> DataFrame:
    """Convert lines that are valid JSON objects to the silver schema, keeping line_id.

    Missing numeric fields default to 0, while null or unparseable values stay null. Lines with no
    timestamp field default to `run_date`, and their count is logged as a warning.
    """
    raw_time = _coalesce_fields(*SILVER_TIME_KEYS)
    if (
        missing_time_count := _parse_json_objects(lines_df, _TIME_SCHEMA)
        .where(raw_time.isNull())
        .count()
    ):
        logger.warning(
            "%d lines have no time field and are dated %s", missing_time_count, run_date
        )

    numeric_cols = {
        name: F.when(_get_field(name).isNull(), "0").otherwise(
            json_text(_get_field(name))
        )
        for name in NUMERIC_COLUMNS
    }
    attributes = (
        _text_attributes() | numeric_cols | {"create_time": json_integer(raw_time)}
    )
    trades_df = _parse_json_objects(lines_df, _LINE_SCHEMA).withColumns(attributes)
    default_date = F.when(raw_time.isNull(), F.lit(run_date.isoformat()).cast("date"))
    dated_df = with_silver_types(trades_df).withColumn(
        "trade_date", F.coalesce(default_date, "trade_date")
    )
    priority = {"status_priority": status_priority(F.col("order_status"))}
    return dated_df.withColumns(
        date_partition_columns(F.col("trade_date")) | priority
    ).select("line_id", *SILVER_COLUMNS)


def merge_archive(lines_df: DataFrame, silver: Table, run_date: date) -> MergeCounts:
    """Upsert archived orders into silver, deduplicating by highest priority, then lowest line_id."""
    orders_df = to_silver_schema(lines_df, run_date).dropna(subset="order_number")
    deduplicated_df = first_per_key(
        orders_df, ["order_number"], [F.desc("status_priority"), "line_id"]
    )
    counts = merge_into(
        silver, deduplicated_df.drop("line_id"), UPDATE_ON_STATUS_ADVANCE
    )
    logger.info("merged the archive into %s: %s", silver.location, counts)
    return counts
