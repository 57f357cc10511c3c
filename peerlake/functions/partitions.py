"""Hive-style partition paths, such as year=2025/month=1/day=30."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from peerlake.functions.clock import date_partition_columns, local_date

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def partition_name(*columns: str, **values: Column) -> Column:
    """Build a row's partition path from numeric or boolean columns and named expressions."""
    partition_values = {name: F.col(name) for name in columns} | values
    parts = (
        F.concat(F.lit(f"{name}="), _format_partition_value(value))
        for name, value in partition_values.items()
    )
    return F.concat_ws("/", *parts)


def day_partition(epoch_ms: Column) -> Column:
    """Return the partition path for a timestamp's local date."""
    return partition_name(**date_partition_columns(local_date(epoch_ms)))


def day_of(partition: str) -> date | None:
    """Parse the date from a partition path ending in year/month/day; None for the null partition."""
    values = [part.partition("=")[2] for part in partition.split("/")[-3:]]
    return None if _NULL_PARTITION in values else date(*map(int, values))


def _format_partition_value(value: Column) -> Column:
    return F.coalesce(value.cast("string"), F.lit(_NULL_PARTITION))
