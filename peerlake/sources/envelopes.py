"""Parse and serialize CDC events: JSON envelopes with op, before, after, source and ts_ms."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, VariantType

from peerlake.functions.numbers import to_plain_string
from peerlake.functions.trades import coalesce_epoch_ms
from peerlake.operators.json_objects import with_json_object
from peerlake.schemas import (
    INTEGER,
    NUMERIC_COLUMNS,
    REVIEW,
    TEXT,
    TRADE_SCHEMA,
    TRADE_COLUMNS,
    build_struct,
)

CREATE = "c"
UPDATE = "u"
DELETE = "d"
SNAPSHOT_READ = "r"

_SOURCE = build_struct(lsn=INTEGER, run_id=INTEGER)
# Producers write review timestamps as either epoch microseconds or strings.
_REVIEW_ROW = build_struct(REVIEW, created_at=VariantType(), updated_at=VariantType())


def _parse_envelopes(messages: DataFrame, row_schema: StructType) -> DataFrame:
    """Add the envelope fields and `row`: the before image for deletes, else the after image."""
    schema = build_struct(
        op=TEXT, before=row_schema, after=row_schema, source=_SOURCE, ts_ms=INTEGER
    )
    envelope = F.col("envelope")
    parsed = with_json_object(messages, "payload", schema, "envelope").select(
        *messages.columns,
        envelope.isNotNull().alias("is_object"),
        *(envelope[name].alias(name) for name in ("op", "ts_ms", "before", "after")),
        *(envelope["source"][name].alias(name) for name in _SOURCE.fieldNames()),
    )
    return parsed.withColumn("row", _select_row_image(F.col("before"), F.col("after")))


def _select_row_image(before: Column, after: Column) -> Column:
    return F.when(F.col("op") == DELETE, before).otherwise(after)


def is_delete() -> Column:
    """Return whether the event is a delete; false when op is null."""
    return F.col("op").eqNullSafe(DELETE)


def parse_trade_messages(
    messages: DataFrame, trade_cols: Sequence[str] = TRADE_COLUMNS
) -> DataFrame:
    """Parse every trade message into op, lsn, ts_ms and trade columns, keeping numbers as strings.

    Only order_number, order_status and `trade_cols` are parsed from the trade. `defect` is null
    for valid events, and otherwise one of tombstone, not_json_object, no_row or no_key.
    """
    fields = {
        name: TRADE_SCHEMA[name].dataType
        for name in ("order_number", "order_status", *trade_cols)
    }
    row, payload = F.col("row"), F.col("payload")
    # Empty and all-null objects parse identically, so check the raw JSON for rows without a key.
    row_json = _select_row_image(
        F.get_json_object(payload, "$.before"), F.get_json_object(payload, "$.after")
    )
    defect = (
        F.when(row["order_number"].isNotNull(), None)
        .when(payload.isNull(), "tombstone")
        .when(~F.col("is_object"), "not_json_object")
        .when(row.isNull() | (row_json == "{}"), "no_row")
        .otherwise("no_key")
    )
    columns = {name: row[name] for name in fields}
    columns |= {"old_status": F.col("before.order_status"), "defect": defect}
    if "create_time" in fields:
        columns["create_time"] = coalesce_epoch_ms(
            row["create_time_ms"], row["create_time"]
        )
    parsed = _parse_envelopes(messages, build_struct(**fields, create_time_ms=INTEGER))
    return parsed.withColumns(columns).drop("is_object", "before", "after", "row")


def parse_trade_events(
    messages: DataFrame, trade_cols: Sequence[str] = TRADE_COLUMNS
) -> DataFrame:
    """Return trade events with a non-null order_number, including redeliveries."""
    return parse_trade_messages(messages, trade_cols).where(
        F.col("order_number").isNotNull()
    )


def parse_review_events(messages: DataFrame) -> DataFrame:
    """Return review events with a non-null review_id; created_at and updated_at are variants."""
    reviews = _parse_envelopes(messages, _REVIEW_ROW).select(
        "message_id", "op", "lsn", "row.*"
    )
    return reviews.where(F.col("review_id").isNotNull())


def parse_review_texts(messages: DataFrame) -> DataFrame:
    """Return after images with non-empty review text for any op; review timestamps are variants."""
    reviews = _parse_envelopes(messages, _REVIEW_ROW).select(
        "message_id", "arrived_at", "after.*"
    )
    return reviews.where(F.col("review") != "")


def build_trade_payload(
    op: Column, before: Column, after: Column, **extra_fields: Column
) -> Column:
    """Build a JSON change event from before and after ledger rows, given as nullable structs.

    Numeric columns are serialized as strings so that consumers do not parse them as floats.
    """

    def encode_row(row: Column) -> Column:
        fields = [
            (
                to_plain_string(row[name]) if name in NUMERIC_COLUMNS else row[name]
            ).alias(name)
            for name in TRADE_COLUMNS
        ]
        return F.when(row.isNotNull(), F.struct(*fields))

    fields = {
        "op": op,
        "before": encode_row(before),
        "after": encode_row(after),
        **extra_fields,
    }
    envelope = F.struct(*(value.alias(name) for name, value in fields.items()))
    return F.to_json(envelope, {"ignoreNullFields": "false"})
