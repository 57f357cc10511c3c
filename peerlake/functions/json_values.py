"""Accessors for JSON values parsed as variants because their type or presence matters."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_text(value: Column) -> Column:
    """Return a JSON string's content, or any other value as JSON text; null for JSON null."""
    return value.try_cast("string")


def json_integer(value: Column) -> Column:
    """Return a JSON integer of up to 64 bits as a long; null otherwise, including for strings."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("long"))
