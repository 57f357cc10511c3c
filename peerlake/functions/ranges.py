"""Date ranges for fetching, filtering and exporting trades."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from peerlake.functions.clock import day_start_ms, local_date, parse_date

RANGE_MODES = (
    "latest",
    "latest_week",
    "latest_month",
    "yesterday",
    "prev_week",
    "prev_month",
    "custom",
)
DEFAULT_MODE = "latest_month"
MAX_CUSTOM_DAYS = 31


def calendar_range(
    mode: Column, as_of_ms: Column, start_date: Column, end_date: Column
) -> dict[str, Column]:
    """Return the start_ms, end_ms (both inclusive) and problem columns for a range in local time.

    `latest` is the full day containing `as_of_ms`. `latest_week` and `latest_month` run from Monday
    or the first of the month to `as_of_ms`. `yesterday`, `prev_week` and `prev_month` are the full
    previous period. `custom` covers full days from `start_date` to `end_date`; empty if reversed.
    An invalid range has null bounds and a problem code (unsupported_mode, bad_date, too_long).
    """
    mode = F.coalesce(F.lower(mode), F.lit(DEFAULT_MODE))
    today = local_date(as_of_ms)
    week_start = F.trunc(today, "week")
    month_start = F.trunc(today, "month")
    start = parse_date(start_date)
    end = parse_date(end_date)

    def last_ms_before(day: Column) -> Column:
        return day_start_ms(day) - 1

    bounds = {
        "latest": (today, last_ms_before(F.date_add(today, 1))),
        "latest_week": (week_start, as_of_ms),
        "latest_month": (month_start, as_of_ms),
        "yesterday": (F.date_sub(today, 1), last_ms_before(today)),
        "prev_week": (F.date_sub(week_start, 7), last_ms_before(week_start)),
        "prev_month": (F.add_months(month_start, -1), last_ms_before(month_start)),
        "custom": (start, last_ms_before(F.date_add(end, 1))),
    }
    first_day = F.coalesce(
        *(F.when(mode == name, day) for name, (day, _) in bounds.items())
    )
    end_ms = F.coalesce(
        *(F.when(mode == name, last_ms) for name, (_, last_ms) in bounds.items())
    )
    error_code = (
        F.when(~mode.isin(*RANGE_MODES), "unsupported_mode")
        .when((mode == "custom") & (start.isNull() | end.isNull()), "bad_date")
        .when(
            (mode == "custom") & (F.datediff(end, start) >= MAX_CUSTOM_DAYS), "too_long"
        )
    )
    return {
        "start_ms": F.when(error_code.isNull(), day_start_ms(first_day)),
        "end_ms": F.when(error_code.isNull(), end_ms),
        "problem": error_code,
    }
