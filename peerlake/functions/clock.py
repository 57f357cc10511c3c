"""Date and time helpers for the trading desk's local time zone, UTC+7.

All arithmetic uses epoch milliseconds, dates and TIMESTAMP_NTZ, so results are independent of the
session and system time zones. Timestamps outside the years 1 to 9999 are treated as null.
"""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

LOCAL_OFFSET_MS = 7 * HOUR_MS
LOCAL_ZONE = timezone(timedelta(milliseconds=LOCAL_OFFSET_MS))

DATE_PARTITION_COLUMNS = ("year", "month", "day")

_MIN_EPOCH_MS = -62_135_596_800_000 - LOCAL_OFFSET_MS
_MAX_EPOCH_MS = 253_402_300_799_999 - LOCAL_OFFSET_MS
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = rf"{_DATE_PATTERN} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}"


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _local_units_since_epoch(epoch_ms: Column, unit_ms: int) -> Column:
    """Return the number of whole `unit_ms` intervals since 1970-01-01 in local time."""
    in_range = epoch_ms.between(_MIN_EPOCH_MS, _MAX_EPOCH_MS)
    return F.when(in_range, F.floor((epoch_ms + LOCAL_OFFSET_MS) / unit_ms))


def local_time(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a local TIMESTAMP_NTZ, floored to seconds."""
    return _epoch() + F.expr("INTERVAL 1 SECOND") * _local_units_since_epoch(
        epoch_ms, SECOND_MS
    )


def local_date(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a local date."""
    return F.date_from_unix_date(_local_units_since_epoch(epoch_ms, DAY_MS).cast("int"))


def local_hour(epoch_ms: Column) -> Column:
    """Return the local hour of the day, 0 to 23."""
    return F.pmod(_local_units_since_epoch(epoch_ms, HOUR_MS), 24).cast("int")


def day_start_ms(day: Column) -> Column:
    """Return the start of a local date in epoch milliseconds."""
    return F.unix_date(day).cast("long") * DAY_MS - LOCAL_OFFSET_MS


def to_epoch_ms(utc_time: Column) -> Column:
    """Convert a UTC TIMESTAMP_NTZ to epoch milliseconds, rounding down."""
    return F.floor((utc_time - _epoch()).cast("decimal(20,6)") * SECOND_MS).cast("long")


def from_epoch_micros(epoch_micros: Column) -> Column:
    """Convert epoch microseconds to a UTC TIMESTAMP_NTZ."""
    in_range = epoch_micros.between(_MIN_EPOCH_MS * 1000, _MAX_EPOCH_MS * 1000)
    return _epoch() + F.expr("INTERVAL 1 MICROSECOND") * F.when(in_range, epoch_micros)


def utc_literal(dt: datetime) -> Column:
    """Convert a timezone-aware datetime to a UTC TIMESTAMP_NTZ literal."""
    return F.lit(_to_timezone(dt, timezone.utc).replace(tzinfo=None).isoformat()).cast(
        "timestamp_ntz"
    )


def date_partition_columns(day: Column) -> dict[str, Column]:
    """Return the year, month and day partition columns for a date."""
    return {"year": F.year(day), "month": F.month(day), "day": F.dayofmonth(day)}


def date_key(day: Column) -> Column:
    """Convert a date to a yyyyMMdd integer key."""
    return F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)


def is_weekend(day_of_week: Column) -> Column:
    """Return whether a day of the week (1 = Sunday) is Saturday or Sunday."""
    return day_of_week.isin(1, 7)


def format_month(day: Column) -> Column:
    """Format a date as yyyy-MM."""
    return F.substring(day.cast("string"), 1, 7)


def format_day_first(timestamp: Column) -> Column:
    """Format a TIMESTAMP_NTZ as dd/MM/yyyy HH:mm:ss.

    date_format would convert through the session time zone and shift times in a DST gap.
    """
    return F.regexp_replace(
        timestamp.cast("string"), r"^(\d+)-(\d+)-(\d+) ([\d:]+).*", "$3/$2/$1 $4"
    )


def to_batch_id(utc_time: Column) -> Column:
    """Format a UTC TIMESTAMP_NTZ as a landing batch ID, yyyy-MM-ddTHH-mm-ss."""
    return F.translate(F.substring(utc_time.cast("string"), 1, 19), " :", "T-")


def parse_batch_id(batch_id: Column) -> Column:
    """Parse a landing batch ID into a UTC TIMESTAMP_NTZ."""
    return F.to_timestamp_ntz(batch_id, F.lit("yyyy-MM-dd'T'HH-mm-ss"))


def parse_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd date, returning null if it is invalid."""
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_timestamp(text: Column, decimals: bool = True) -> Column:
    """Parse yyyy-MM-dd HH:mm:ss, with up to six fractional digits if `decimals`; null if invalid."""
    fraction = r"(?:\.[0-9]{1,6})?" if decimals else ""
    return F.when(
        text.rlike(rf"\A{_TIMESTAMP_PATTERN}{fraction}\z"),
        text.try_cast("timestamp_ntz"),
    )


def resolve_day(day: str, clock: datetime | None = None) -> date:
    """Parse a date argument: yyyy-MM-dd, or `yesterday` relative to `clock` in local time."""
    if day == "yesterday":
        return _to_timezone(
            clock or datetime.now(LOCAL_ZONE), LOCAL_ZONE
        ).date() - timedelta(days=1)
    resolved = date.fromisoformat(day)
    if resolved.isoformat() != day:
        raise ValueError(f"a day is yyyy-MM-dd or yesterday, not {day!r}")
    return resolved


def _to_timezone(dt: datetime, tz: timezone) -> datetime:
    if dt.tzinfo is None:
        raise ValueError(f"the clock {dt} needs a time zone")
    return dt.astimezone(tz)
