"""Join helpers that have no built-in Spark equivalent."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 32 << 20
SALT_BUCKETS = 4096


def broadcast_if_small(df: DataFrame, row_count: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if its row count is within the limit.

    Triggers a count unless `row_count` is provided. A larger DataFrame falls back to a shuffle
    join, where adaptive query execution splits skewed partitions.
    """
    if row_count is None:
        row_count = df.count()
    return F.broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df


def join_lookup(rows: DataFrame, table: DataFrame, key: str, salt_by: str) -> DataFrame:
    """Left-join skewed `rows` to a lookup table with one row per key.

    Broadcasts the table if it is within the limits; otherwise salts the join key with a hash of
    `salt_by`. Lookup rows are replicated only for salts that occur, so rare keys add no overhead.
    """
    row_bytes = F.octet_length(F.struct("*").cast("string"))
    row_count, total_bytes = table.agg(F.count("*"), F.sum(row_bytes)).first()
    if row_count <= MAX_BROADCAST_ROWS and (total_bytes or 0) <= MAX_BROADCAST_BYTES:
        return rows.join(F.broadcast(table), key, "left")
    salted_df = rows.withColumn("_salt", F.pmod(F.xxhash64(salt_by), SALT_BUCKETS))
    salted_lookup_df = salted_df.select(key, "_salt").distinct().join(table, key)
    return salted_df.join(salted_lookup_df, [key, "_salt"], "left").drop("_salt")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on same-named keys with null-safe equality. Supports inner, left, semi and anti joins."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def join_asof_prior_day(
    rows: DataFrame,
    daily_df: DataFrame,
    keys: Sequence[str],
    day: str,
    daily_date_col: str,
) -> DataFrame:
    """Left as-of join each row to its key's latest `daily_df` row strictly before `day`.

    `daily_df` has one row per key and day, so window sizes are bounded by the date range. Each of
    its rows is exploded over the days it is valid for, so `rows` needs only equi-joins and is
    never sorted by key.
    """
    window = Window.partitionBy(*keys).orderBy(daily_date_col)
    valid_from = F.date_add(daily_date_col, 1)
    valid_to = F.coalesce(F.lead(daily_date_col).over(window), valid_from)
    exploded_df = daily_df.withColumn("_last", valid_to).select(
        *daily_df.columns,
        F.explode(F.sequence(F.unix_date(valid_from), F.unix_date("_last"))).alias(
            "_day"
        ),
    )
    # All days after a key's last daily row match that row, so clamp them to the first such day.
    max_dates_df = daily_df.groupBy(*keys).agg(F.max(valid_from).alias("_horizon"))
    lookup_day = F.when(F.col(day).isNotNull(), F.unix_date(F.least(day, "_horizon")))
    max_row_count = exploded_df.count()
    return (
        rows.join(broadcast_if_small(max_dates_df, max_row_count), list(keys), "left")
        .withColumn("_day", lookup_day)
        .join(broadcast_if_small(exploded_df, max_row_count), [*keys, "_day"], "left")
        .select(*rows.columns, *(name for name in daily_df.columns if name not in keys))
    )
