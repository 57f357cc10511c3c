"""Tests for column expressions, using Python reference implementations where possible."""

import csv
import io
import re
from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Context, Decimal
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from peerlake.functions import clock, numbers
from peerlake.functions.alert_text import COIN_PATTERN, PRICE_PATTERN, with_trade_alert
from peerlake.functions.csv_records import split_record, unquote
from peerlake.functions.reviews import review_terms
from peerlake.functions.statuses import status_priority
from peerlake.operators.json_objects import with_json_object
from peerlake.schemas import INTEGER, build_struct
from peerlake.sources.envelopes import parse_trade_messages
from tests.support import rows
from tests.support.awkward_tables import EDGE_TIMES, EDGE_CASE_NUMBERS, TYPICAL_NUMBERS

HIGH_PRECISION_CONTEXT = Context(prec=200)


def evaluate(spark, data_type, inputs, *expressions):
    """Apply single-column functions to the inputs and return result tuples in input order."""
    input_df = rows.table(spark, f"place int, value {data_type}", enumerate(inputs))
    result_df = input_df.select(
        "place", *(expression(F.col("value")) for expression in expressions)
    )
    return [row[1:] for row in sorted(result_df.collect())]


def make_numeric_strings() -> list[str | None]:
    random = Random(3)

    def make_digits(max_length: int) -> str:
        return "".join(random.choices("0000599914", k=random.randint(0, max_length)))

    exponents = ["", "", "", "e3", "E-7", "e+0"]
    random_numbers = [
        f"{random.choice(['', '-'])}{make_digits(18)}.{make_digits(11)}{random.choice(exponents)}"
        for _ in range(500)
    ]
    return [*TYPICAL_NUMBERS, *EDGE_CASE_NUMBERS, *random_numbers]


def round_decimal(text: str | None, scale: int, rounding: str) -> Decimal | None:
    if not re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text or ""
    ):
        return None
    return (Decimal(text) or Decimal(0)).quantize(
        Decimal(10) ** -scale, rounding, HIGH_PRECISION_CONTEXT
    )


@pytest.mark.parametrize(("precision", "scale"), [(18, 2), (18, 8), (38, 8)])
def test_parse_decimal_rounds_half_away_from_zero(spark, precision, scale):
    texts = [
        *make_numeric_strings(),
        "9" * 30,
        "1" + "0" * 30,
        "0." + "4" * 60,
        "0" * 60 + "1",
        "0e50",
    ]
    decimal_type = DecimalType(precision, scale)

    actual = evaluate(
        spark, "string", texts, lambda text: numbers.parse_decimal(text, decimal_type)
    )

    for text, (value,) in zip(texts, actual, strict=True):
        expected = round_decimal(text, scale, ROUND_HALF_UP)
        in_range = expected is not None and expected.copy_abs() < 10 ** (
            precision - scale
        )
        assert value == (expected if in_range else None), text


def test_extreme_exponents_are_not_expanded(spark):
    texts = ["1e999999999", "1e-999999999", "0e999999999", "1e99999999999999999999"]

    actual = evaluate(
        spark, "string", texts, lambda t: numbers.parse_decimal(t, DecimalType(18, 2))
    )

    assert actual == [(None,), (0,), (0,), (None,)]


def test_format_decimal_adds_thousands_separators_and_rounds_half_to_even(spark):
    texts = make_numeric_strings()

    actual = evaluate(
        spark,
        "string",
        texts,
        lambda text: numbers.format_decimal(text, PRICE_PATTERN),
        lambda text: numbers.format_decimal(text, COIN_PATTERN),
    )

    for text, formatted in zip(texts, actual, strict=True):
        price, coin_amount = (
            round_decimal(text, scale, ROUND_HALF_EVEN) for scale in (2, 8)
        )
        if price is None:
            assert formatted == (None, None), text
        else:
            assert formatted == (
                f"{price:,f}",
                f"{coin_amount:,f}".rstrip("0").rstrip("."),
            ), text


def test_local_time_ignores_session_time_zone(spark):
    times = [*EDGE_TIMES, 0, -1, -86_400_001]

    actual = evaluate(
        spark,
        "long",
        times,
        clock.local_time,
        clock.local_date,
        clock.local_hour,
        lambda time: clock.format_day_first(clock.local_time(time)),
    )

    local_times = [
        datetime(1970, 1, 1, 7) + timedelta(seconds=time // 1000) for time in times
    ]
    assert actual == [
        (t, t.date(), t.hour, f"{t:%d/%m/%Y %H:%M:%S}") for t in local_times
    ]


def test_out_of_range_timestamps_return_null(spark):
    actual = evaluate(
        spark, "long", [2**63 - 1, -(2**63), None], clock.local_time, clock.local_date
    )

    assert actual == [(None, None)] * 3


def test_yesterday_is_resolved_in_local_time_zone():
    local_midnight = datetime(2025, 1, 31, 17, tzinfo=timezone.utc)

    assert clock.resolve_day("yesterday", local_midnight) == date(2025, 1, 31)
    assert (
        clock.resolve_day("yesterday", local_midnight - timedelta(seconds=1)).day == 30
    )


@pytest.mark.parametrize("day", ["2025-02-30", "20250130", "2025-1-5", "today", ""])
def test_invalid_dates_are_rejected(day):
    with pytest.raises(ValueError):
        clock.resolve_day(day)


def test_status_priorities_require_exact_match_and_can_be_overridden(spark):
    statuses = ["COMPLETED", "CANCELLED", "completed", "PROCESSING", None]

    actual = evaluate(
        spark,
        "string",
        statuses,
        status_priority,
        lambda s: status_priority(s, {"CANCELLED": 9}),
    )

    assert actual == [(8, 0), (2, 9), (0, 0), (0, 0), (0, 0)]


def test_csv_parsing_round_trips_csv_writer_output(spark):
    random = Random(5)
    fields = [
        [
            "".join(random.choices('a ,"\n\r\\é😀', k=random.randint(0, 6)))
            for _ in range(3)
        ]
        for _ in range(200)
    ]
    fields.append(['"' * 20_000, "x" * 100_000, ""])

    def serialize_record(record: list[str]) -> str:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(record)
        return buffer.getvalue().removesuffix("\r\n")

    records = list(map(serialize_record, fields))
    actual = evaluate(
        spark, "string", records, lambda r: F.transform(split_record(r, 3), unquote)
    )

    assert actual == [([field or None for field in record],) for record in fields]


def test_malformed_csv_records_return_null(spark):
    records = ['"cut off,b', 'a"b,c', '"a"b,c', "a", "a,b,c", "a\n,b", None]

    assert (
        evaluate(spark, "string", records, lambda r: split_record(r, 2))
        == [(None,)] * 7
    )


def test_json_parsing_requires_exactly_one_complete_object(spark):
    valid = ['{"n": 1}', ' {"n": "one"}\n', "{}"]
    # Synthetic, deliberately malformed payloads.
    malformed = [
        '{"n": 1',
        '{"n": 1} x',
        '{"n": 1}{"n": 2}',
        '[{"n": 1}]',
        "{'n': 1}",
        "null",
        "",
        None,
    ]
    malformed += ['{"n": 1},"m":2', '{"n": 1},"complete":true}', '{"n": 1}}']
    input_df = rows.table(spark, "text string", zip([*valid, *malformed]))

    parsed = dict(
        with_json_object(input_df, "text", build_struct(n=INTEGER), "parsed").collect()
    )

    assert [parsed[text] for text in valid] == [(1,), (None,), (None,)]
    assert [parsed[text] for text in malformed] == [None] * len(malformed)


def test_negated_phrases_are_tokenized_as_single_terms(spark):
    actual = evaluate(spark, "string", ["Not very GOOD 👎, isn't bad"], review_terms)

    assert actual == [(["not very good", "👎", "isn't bad"],)]


def test_trade_alert_text(spark):
    trade = rows.trade(
        "7", amount="1234.50000000", unit_price="0.125", commission="None"
    )
    changes_df = rows.input_frame(
        spark, "trade_changes", rows.change_event(1, "u", trade)
    )

    assert with_trade_alert(
        parse_trade_messages(changes_df)
    ).first().message.splitlines() == [
        "🔄 C2C TRADE ALERT 🟢",
        "━" * 22,
        "📄 Order ID : 7",
        "🔁 Type     : BUY",
        "💰 Asset   : USDT",
        "📦 Amount  : 1,234.5 USDT",
        "💵 Price   : ₫0.12",
        "💲 Total   : ₫250,000.00",
        "💸 Fee     : N/A USDT",
        "📌 Status  : COMPLETED",
        "👤 Partner : trader",
        "🏷️ Role    : MAKER",
        "🕒 Time    : 10/01/2025 12:00:00",
        "━" * 22,
    ]
