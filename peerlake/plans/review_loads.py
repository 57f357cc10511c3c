"""Load CSV files into the review table.

The input has one row per CSV record, so large files can be processed across many tasks. Each stored
review has the table's nine columns, followed by the file_name and line_id lineage columns.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlake.functions.clock import parse_timestamp, utc_literal
from peerlake.functions.csv_records import split_record, unquote
from peerlake.operators.frames import with_column_evaluated_once
from peerlake.operators.joins import broadcast_if_small
from peerlake.operators.merge import MergeRule, merge_into
from peerlake.operators.ranking import first_per_key
from peerlake.runtime import cached
from peerlake.schemas import CSV_LINE, INTEGER, REVIEW_COLUMNS, TEXT
from peerlake.sources.exports import write_export
from peerlake.sources.table import Table

logger = logging.getLogger(__name__)

# Maximum lengths of the review table's string columns, in code points.
MAX_LENGTHS = {
    "review_id": 50,
    "product_id": 15,
    "user_id": 15,
    "review": 1000,
    "source": 50,
    "sentiment": 50,
}
UPLOAD_COLUMNS = ("review", "sentiment")
# Default values for columns that uploaded files do not include.
UPLOAD_DEFAULTS = {
    "product_id": "undefined",
    "user_id": "undefined",
    "is_deleted": False,
    "source": "csv_upload",
}

_STORED_COLUMNS = (*REVIEW_COLUMNS, "file_name", "line_id")
_INSERT_IF_ABSENT = MergeRule(["review_id"])


@dataclass(frozen=True)
class LoadReport:
    """Counts of reviews inserted and of records or files rejected by a load."""

    inserted: int
    refused: int


def create_review_table(reviews: DataFrame, table: Table) -> None:
    """Create the review table from a copy of the relational table if it does not exist."""
    if not table.exists():
        lineage = {
            "file_name": F.lit(None).cast(TEXT),
            "line_id": F.lit(None).cast(INTEGER),
        }
        table.append(
            reviews.withColumns(lineage).select(*_STORED_COLUMNS), rebalance=False
        )


def parse_uploaded_comments(lines: DataFrame) -> DataFrame:
    """The records of uploaded `comment,label` files as review and sentiment; null if malformed."""
    return _parse_csv_records(lines, UPLOAD_COLUMNS)


def load_uploads(
    lines: DataFrame,
    table: Table,
    quarantine: Table,
    export_dir: str | None = None,
    position_column: str = "line_no",
) -> LoadReport:
    """Insert valid uploaded records as new reviews and quarantine the rest with a reason.

    review_id is a hash of the record, its file name and `position_column`, which must be unique
    within the file. This makes retries and reloads idempotent, even if other files have arrived.
    `quarantine` is overwritten. If `export_dir` is set, the prepared rows are also written there
    as CSV with a header.
    """
    reason = F.coalesce(_format_error(), _length_error(UPLOAD_COLUMNS))
    load_time = utc_literal(datetime.now(timezone.utc))
    record_key = F.to_json(F.struct("file_name", position_column, "csv_record"))
    extra_columns = {name: F.lit(value) for name, value in UPLOAD_DEFAULTS.items()} | {
        "review_id": F.sha1(record_key),
        "created_at": load_time,
        "updated_at": load_time,
    }
    with cached(
        parse_uploaded_comments(lines).withColumn("reason", reason).drop("fields")
    ) as validated_df:
        invalid_df = validated_df.where(F.col("reason").isNotNull()).select(
            *CSV_LINE.fieldNames(), "reason"
        )
        rejected_count = quarantine.overwrite(invalid_df).rows_written
        valid_df = (
            validated_df.where(F.col("reason").isNull())
            .withColumns(extra_columns)
            .select(*_STORED_COLUMNS)
        )
        report = LoadReport(
            merge_into(table, valid_df, _INSERT_IF_ABSENT).inserted, rejected_count
        )
        if export_dir:
            timestamp_strings = {
                name: F.col(name).cast(TEXT) for name in ("created_at", "updated_at")
            }
            write_export(
                valid_df.select(*REVIEW_COLUMNS).withColumns(timestamp_strings),
                export_dir,
                "csv",
            )
    logger.info("loaded uploads into %s: %s", table.location, report)
    return report


def bulk_copy(lines: DataFrame, table: Table, rejects_table: Table) -> LoadReport:
    """Load reviews from files with all nine columns, rejecting any file with an invalid record.

    Existing reviews are never overwritten, and only the first record per review_id is kept. All
    accepted files are loaded in one commit. `rejects_table` is overwritten with the first error
    in each rejected file.
    """
    typed_columns = {
        "created_at": parse_timestamp(F.col("created_at")),
        "updated_at": parse_timestamp(F.col("updated_at")),
        "is_deleted": _parse_boolean(F.col("is_deleted")),
    }
    reason = F.coalesce(
        _format_error(),
        F.when(F.col("review_id").isNull(), "missing_review_id"),
        *(
            F.when(F.col(name).isNotNull() & expr.isNull(), f"bad_{name}")
            for name, expr in typed_columns.items()
        ),
        _length_error(list(MAX_LENGTHS)),
    )
    records = _parse_csv_records(lines, REVIEW_COLUMNS).withColumns(
        typed_columns | {"reason": reason}
    )
    with cached(records.select(*_STORED_COLUMNS, "line_no", "reason")) as validated_df:
        errors_by_file = validated_df.where(F.col("reason").isNotNull()).groupBy(
            "file_name"
        )
        rejects_snapshot = rejects_table.overwrite(
            errors_by_file.agg(
                F.min_by("line_no", "line_id").alias("line_no"),
                F.min_by("reason", "line_id").alias("reason"),
                F.count("*").alias("bad_records"),
            )
        )
        rejected_files_df = broadcast_if_small(
            rejects_snapshot.read(), rejects_snapshot.rows_written
        )
        accepted_df = validated_df.join(rejected_files_df, "file_name", "left_anti")
        deduped_df = first_per_key(accepted_df, ["review_id"], ["line_id"]).select(
            *_STORED_COLUMNS
        )
        inserted_count = merge_into(table, deduped_df, _INSERT_IF_ABSENT).inserted
    report = LoadReport(inserted_count, rejects_snapshot.rows_written)
    logger.info("copied files into %s: %s", table.location, report)
    return report


def _parse_csv_records(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse non-header records into a `fields` array (null if malformed) and one column per field."""
    records = lines.where(F.col("line_no") != 0)
    split_df = with_column_evaluated_once(
        records, "fields", split_record(F.col("csv_record"), len(columns))
    )
    return split_df.withColumns(
        {name: unquote(F.col("fields")[i]) for i, name in enumerate(columns)}
    )


def _format_error() -> Column:
    null_record_error = F.when(F.col("csv_record").isNull(), "null_record")
    return null_record_error.when(F.col("fields").isNull(), "malformed_record")


def _length_error(columns: Sequence[str]) -> Column:
    return F.coalesce(
        *(
            F.when(F.length(name) > MAX_LENGTHS[name], f"{name}_too_long")
            for name in columns
        )
    )


def _parse_boolean(text: Column) -> Column:
    return F.when(text.rlike(r"(?i)\A(?:true|false)\z"), text.try_cast("boolean"))
