"""Column expressions for documents, and helpers that add columns without name collisions."""

import string
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlake.operators.frames import with_column_evaluated_once

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def null_to_empty(text_col: str = "text") -> Column:
    """Replace nulls with empty strings, casting first as an all-null column may have any type."""
    return F.coalesce(F.col(text_col).cast("string"), F.lit(""))


def encode_utf8(text_col: str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return null_to_empty(text_col).cast("binary")


def word_count(text_col: str = "text") -> Column:
    """Count words delimited by ASCII whitespace; return 0 for null."""
    return F.regexp_count(null_to_empty(text_col), F.lit(r"[^\x20\x09-\x0D]+")).cast(
        "long"
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once, even inside a higher-order function."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def row_hash(df: DataFrame) -> Column:
    """Hash all columns to distinguish rows that share a doc_id."""
    values = [F.col(_quote_identifier(name)).cast("string") for name in df.columns]
    return F.xxhash64(*values, *(value.isNull() for value in values))


def row_key(df: DataFrame) -> Column:
    """Build a join key from the row hash and doc_id, shared only by identical rows.

    The key is a string because a struct's nullability changes in a Parquet round trip, which
    would cause an extra shuffle when joining on the stored key.
    """
    return F.concat_ws("/", row_hash(df).cast("string"), F.col("doc_id").cast("string"))


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Evaluate a struct once per row and add its fields, replacing columns of the same name."""
    temp_col = f"result_{uuid.uuid4().hex}"
    return _spread(with_column_evaluated_once(df, temp_col, struct_expr), temp_col)


def unpack(packed: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Flatten the `row` struct and add `extra_cols`, replacing columns of the same name."""
    temp_col = f"result_{uuid.uuid4().hex}"
    return _spread(
        packed.select("row.*", F.struct(*extra_cols).alias(temp_col)), temp_col
    )


def _spread(df: DataFrame, struct_col: str) -> DataFrame:
    fields = df.schema[struct_col].dataType.names
    return df.withColumns({field: F.col(struct_col)[field] for field in fields}).drop(
        struct_col
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
