"""Strict, single-pass parsing of a JSON string column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from peerlake.operators.frames import with_column_evaluated_once
from peerlake.schemas import INTEGER, build_struct

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def with_json_object(
    df: DataFrame, json_col: str, schema: StructType, output_col: str
) -> DataFrame:
    """Add the struct `output_col`, null unless `json_col` is exactly one complete JSON object.

    A field with a type mismatch becomes null without affecting the other fields.
    """
    # from_json accepts truncated input and trailing characters. To detect both, wrap the input in
    # an array followed by a sentinel: only valid input parses as one element plus the sentinel.
    # The sentinel holds a hash of the input, so the input cannot forge it.
    checksum = F.xxhash64(json_col)
    wrapped_json = F.concat(
        F.lit("["), F.col(json_col), F.lit(',{"_seal":'), checksum, F.lit("}]")
    )
    array_schema = ArrayType(build_struct(schema, _seal=INTEGER))
    items_df = with_column_evaluated_once(
        df, "_items", F.from_json(wrapped_json, array_schema, _STRICT_JSON_OPTIONS)
    )
    items = F.col("_items")
    is_valid = (F.size(items) == 2) & (F.get(items, 1)["_seal"] == checksum)
    parsed = F.when(is_valid, items[0].dropFields("_seal"))
    return with_column_evaluated_once(items_df, output_col, parsed).drop("_items")
