"""Snapshot-based change data capture (CDC): diff two trade table versions without a database log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlake.operators.frames import create_empty_df
from peerlake.schemas import LEDGER_TRADE, TEXT, TRADE_COLUMNS, build_struct
from peerlake.sources.envelopes import (
    CREATE,
    DELETE,
    SNAPSHOT_READ,
    UPDATE,
    build_trade_payload,
)
from peerlake.sources.files import Location

_EVENT_SCHEMA = build_struct(
    op=TEXT, before=LEDGER_TRADE, after=LEDGER_TRADE, changed_columns=TEXT
)


def build_diff_events(old_df: DataFrame | None, new_df: DataFrame) -> DataFrame:
    """Build a JSON `payload` with op, before, after and changed_columns for each changed order.

    Both snapshots must use the ledger's types and have one row per order. If `old_df` is None,
    every row is emitted as a snapshot read event.
    """

    def to_row_image(snapshot_df: DataFrame, alias: str) -> DataFrame:
        return snapshot_df.select("order_number", F.struct(*TRADE_COLUMNS).alias(alias))

    before, after = F.col("before"), F.col("after")
    op = (
        F.when(before.isNull(), SNAPSHOT_READ if old_df is None else CREATE)
        .when(after.isNull(), DELETE)
        .otherwise(UPDATE)
    )
    changed_names = [
        F.when(~before[name].eqNullSafe(after[name]), name) for name in TRADE_COLUMNS
    ]
    changed_columns = F.when(op == UPDATE, F.concat_ws(",", *changed_names))
    payload = build_trade_payload(op, before, after, changed_columns=changed_columns)

    baseline_df = (
        create_empty_df(new_df.sparkSession, LEDGER_TRADE) if old_df is None else old_df
    )
    joined_df = to_row_image(baseline_df, "before").join(
        to_row_image(new_df, "after"), "order_number", "full"
    )
    return joined_df.where(~before.eqNullSafe(after)).select(payload.alias("payload"))


def write_diff(old_df: DataFrame | None, new_df: DataFrame, output_dir: str) -> None:
    """Write the change events between two snapshots to a new directory as JSON Lines."""
    Location(new_df.sparkSession, output_dir).create_folder(
        build_diff_events(old_df, new_df).write.format("text")
    )


def read_diff(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read change events, parsing before and after with the ledger's types."""
    return spark.read.schema(_EVENT_SCHEMA).json(input_dir)
