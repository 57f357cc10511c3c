"""Read JSON Lines and CSV files as numbered raw records for the load jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlake.operators.ordered import (
    last_non_null,
    number_rows,
    running_total,
    slice_groups,
)

_READING_ORDER = ["block", "place"]
# A quote opens a field only at the field's start, so a stray quote corrupts only its own record.
_QUOTED = r'"(?:[^"]++|"")*+'
_ENDS_INSIDE_QUOTES = rf'\A(?:(?:{_QUOTED}"|(?!"))[^,]*+,)*+{_QUOTED}\z'


def read_json_lines(spark: SparkSession, path: object) -> DataFrame:
    """Read the lines of a file or directory as line_id, file_name (full path) and payload."""
    lines = _with_file_position(spark.read.text(str(path))).withColumnRenamed(
        "value", "payload"
    )
    return number_rows(lines, ["file_name", *_READING_ORDER], "line_id").drop(
        *_READING_ORDER
    )


def read_csv_records(spark: SparkSession, path: object) -> DataFrame:
    """Read a CSV file or directory as line_id, file_name (full path), line_no and csv_record.

    The header has line_no 0. Each record is raw text without its line terminator, so the load job
    sees stray quotes and truncated fields unchanged. Lines are concatenated when a quoted field
    contains a line break. Prefix scans find the record boundaries, so even a single large file is
    read in parallel.
    """
    line = F.col("value")
    lines = _with_file_position(spark.read.text(str(path), lineSep="\n")).withColumns(
        {
            "if_outside": _ends_inside_quotes(line),
            "if_inside": _ends_inside_quotes(F.concat(F.lit('"'), line)),
        }
    )
    # Each line either sets the quote state outright, or preserves or toggles the previous state.
    toggle_count = F.col("flips")
    sets_state = F.col("if_outside") == F.col("if_inside")
    in_quotes = (F.coalesce("decided", F.lit(0)) + toggle_count) % 2
    numbered = (
        slice_groups(lines, ["file_name"], _READING_ORDER)
        .scan(flips=running_total(F.when(~sets_state, F.col("if_outside")), "long"))
        .scan(
            decided=last_non_null(
                F.when(sets_state, F.col("if_outside") + toggle_count)
            )
        )
        .scan(ended=running_total(1 - in_quotes, "long"))
        .rows()
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct(*_READING_ORDER, line)))
    record_text = F.array_join(sorted_lines["value"], "\n")
    records = numbered.groupBy(
        "file_name", (F.col("ended") - 1 + in_quotes).alias("line_no")
    ).agg(F.regexp_replace(record_text, r"\r\z", "").alias("csv_record"))
    return number_rows(records, ["file_name", "line_no"], "line_id")


def _ends_inside_quotes(line: Column) -> Column:
    return line.rlike(_ENDS_INSIDE_QUOTES).cast("int")


def _with_file_position(lines: DataFrame) -> DataFrame:
    return lines.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        "value",
    )
