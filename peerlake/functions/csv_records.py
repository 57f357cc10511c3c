"""Strict RFC 4180 parsing of a single CSV record.

from_csv is permissive, so a record truncated inside a quoted field would load as if complete.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'


def split_record(record: Column, field_count: int) -> Column:
    """Split a record into exactly `field_count` fields, preserving quotes; null if malformed."""
    is_valid = record.rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{field_count - 1}}}\z"
    )
    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(is_valid, fields)


def unquote(field: Column) -> Column:
    """Unquote and unescape a field, returning null if it is empty."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    text = F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
    return F.when(~field.isin("", '""'), text)
