"""Data quality checks: reports, and assertions that fail the job."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlake.operators.joins import broadcast_if_small
from peerlake.schemas import MISSING_NUMBER_SENTINEL, TEXT


class DataQualityError(ValueError):
    """Raised when data violates a constraint that the job depends on."""


def find_duplicate_keys(
    rows: DataFrame,
    keys: Sequence[str],
    distinct_counts: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return duplicate keys, including null keys, with their row_count.

    `distinct_counts` maps each extra output column to the column whose distinct values it counts.
    """
    extra_aggs = [
        F.count_distinct(column).alias(name)
        for name, column in (distinct_counts or {}).items()
    ]
    counts_df = rows.groupBy(*keys).agg(F.count("*").alias("row_count"), *extra_aggs)
    return counts_df.where(F.col("row_count") > 1)


def require_unique(rows: DataFrame, keys: Sequence[str]) -> None:
    """Raise DataQualityError with the number of duplicate keys, if there are any."""
    if n_duplicates := find_duplicate_keys(rows, keys).count():
        raise DataQualityError(f"{n_duplicates} repeated value(s) of {', '.join(keys)}")


def require_new(rows: DataFrame, stored: DataFrame, key: str) -> None:
    """Raise if any key in `rows` exists in `stored`. Files outside the key range are skipped."""
    n_keys, min_key, max_key = rows.agg(F.count(key), F.min(key), F.max(key)).first()
    in_range_df = stored.where(F.col(key).between(min_key, max_key))
    if n_duplicates := in_range_df.join(
        broadcast_if_small(rows.select(key), n_keys), key, "semi"
    ).count():
        raise DataQualityError(f"{n_duplicates} repeated value(s) of {key}")


def profile_nulls(
    rows: DataFrame,
    columns: Sequence[str] | None = None,
    placeholders: Sequence[str] = (MISSING_NUMBER_SENTINEL, ""),
) -> DataFrame:
    """Count nulls and missing-value placeholder strings per column in a single scan."""

    def profile_column(name: str):
        is_text = rows.schema[name].dataType == TEXT
        is_placeholder = F.col(name).isin(*placeholders) if is_text else F.lit(False)
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("total_rows"),
            F.count_if(F.col(name).isNull()).alias("null_rows"),
            F.count_if(is_placeholder).alias("placeholder_rows"),
        )

    profiles_df = rows.agg(
        F.array(*map(profile_column, columns or rows.columns)).alias("profiles")
    )
    return profiles_df.select(F.inline("profiles")).withColumn(
        "passed", F.col("null_rows") == 0
    )


def require_no_nulls(rows: DataFrame, columns: Sequence[str]) -> None:
    """Raise DataQualityError if any of `columns` contains nulls, listing those that do."""
    if failures := profile_nulls(rows, columns).where(~F.col("passed")).collect():
        details = ", ".join(f"{row.column_name} ({row.null_rows})" for row in failures)
        raise DataQualityError(f"null values in {details}")
