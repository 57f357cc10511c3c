"""Top-N selection and deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def hash_prefixed_keys(*keys: str | Column) -> list[str | Column]:
    """Prefix `keys` with their hash, which preserves grouping and sorts about twice as fast.

    Spark sorts on an eight-byte prefix and only fetches full rows to break ties. Most order
    numbers share the same prefix, while their hashes do not.
    """
    return [F.xxhash64(*keys), *keys]


def top_per_key(
    df: DataFrame,
    keys: Sequence[str | Column],
    order: Sequence[str | Column],
    limit: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the top `limit` rows per key, ranked from 1. Null keys form their own group.

    Spark plans a filter on row_number as a window group limit on both sides of the shuffle, so
    each input partition shuffles at most `limit` rows per key, regardless of skew.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*hash_prefixed_keys(*keys)).orderBy(*order)
    )
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str | Column], order: Sequence[str | Column]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in `order`. Only exact duplicates should tie."""
    return top_per_key(df, keys, order, 1, "_position").drop("_position")


def top_rows(df: DataFrame, order: Sequence[str | Column], limit: int) -> DataFrame:
    """Return the global top `limit` rows with a leading position column.

    Only those rows are moved to a single task for ranking.
    """
    position = F.row_number().over(Window.orderBy(*order)).alias("position")
    return df.orderBy(*order).limit(limit).select(position, "*")
