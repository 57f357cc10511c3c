"""Small, skewed input tables of mostly edge cases, with one hot order key in a third of the rows.

All data is synthetic, including the deliberately corrupted text.
"""

import json
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

from peerlake.functions.ranges import RANGE_MODES
from peerlake.functions.statuses import PRIORITIES
from peerlake.schemas import NUMERIC_COLUMNS
from tests.support import rows

ORDERS = [
    *(f"3170{n:017d}" for n in range(120)),
    "007",
    "7",
    "",
    " 7",
    "ｚ",
    "😀",
    None,
]
STATUSES = [
    *PRIORITIES,
    *["COMPLETED"] * 6,
    "PROCESSING",
    "completed",
    " TRADING",
    "",
    None,
]
SIDES = [*["BUY", "SELL"] * 8, "buy", "Sell", "BUY ", "GIFT", "", None]
ASSETS = [
    *["USDT"] * 10,
    "usdt",
    "BTC",
    "BTC",
    " BTC",
    "ＢＴＣ",
    "🪙" * 16,
    "X" * 17,
    "",
    None,
]
FIATS = [*["VND"] * 12, "vnd", "USD", "USD", "a/b=c%", "", None]
NAMES = [
    *["busy"] * 5,
    "Busy",
    "é",
    "é",
    'a,"b"\\',
    " x\r\ny\rz\n ",
    "#\t",
    "ư" * 5000,
    "",
    None,
]
TYPICAL_NUMBERS = [
    "1",
    "2.5",
    "10",
    "99.99",
    "100",
    "105",
    "25000",
    "1234567.891",
    "0.00000007",
]
EDGE_CASE_NUMBERS = [
    *["0", "0.00", "+7", "5.", ".5", " 48.20 ", "-3.5", "1e-05", "2.5E+3", "0001.10"],
    *[
        "0.125",
        "0.135",
        "-0.004",
        "0.000000005",
        "0.000000015",
        "-0.000000004",
        "0.123456785",
    ],
    *["9999999999.999999995", "10000000000", "9999999999999999.995"],
    *[
        "",
        " ",
        "None",
        "NaN",
        "Infinity",
        "1,250.00",
        "1_0",
        "12.5.1",
        "1e",
        "\t1",
        "1\n",
        "١٢",
    ],
    *["AJiWgA==", "0x1F", "1d", ".", "-", None],
]
EDGE_TIMES = [
    rows.local_ms(day) + offset_ms
    for day in (
        *(
            "2024-12-15",
            "2024-12-30",
            "2025-01-01",
            "2025-01-15",
            "2025-01-29",
            "2025-01-30",
        ),
        *("2025-01-31", "2025-02-01", "2025-02-17", "2025-02-19 10:00", "2025-03-01"),
        "2025-03-09 02:30",
    )
    for offset_ms in (-1, 0, 1)
]
TIMES = [*EDGE_TIMES, 0, -1, -86_400_001, None, None]
MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "[1,2]",
    "7",
    '"text"',
    "reset by peer",
    "{}",
    "{'op':'c'}",
]
TEXTS = [
    "great",
    "not good",
    " ",
    'a "b", c\\',
    "two\nlines",
    "😀" * 1000,
    "x" * 1001,
    "",
    None,
]
LABELS = ["POS", "NEG", "NEG", "NEUTRAL", "neg", "", None]


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> str:
    random = Random(seed)
    return rows.write_tables(
        data_dir,
        fetch_runs=_fetch_runs(random),
        fetch_pages=_fetch_pages(random),
        trade_landing=_landing(random),
        trade_archive=_archive(random),
        trade_ledger=_ledger(random),
        trade_changes=_topic(random, 1200, _changed_trade),
        product_reviews=_reviews(random),
        review_changes=_topic(random, 300, _changed_review),
        review_uploads=_uploads(random),
        review_dumps=_dumps(random),
        chat_responses=_chat_responses(random),
    )


def _chat_responses(random: Random) -> list[dict]:
    codes = [200, 204, 302, 400, 501, 429, 429, 500, 502, 503, 504, None]
    responses = [
        {
            "message_id": message_id,
            "attempt": attempt,
            "status_code": random.choice(codes),
        }
        for message_id in range(4000)
        for attempt in range(1, 10)
        if random.random() < 0.9
    ]
    return responses + responses[::50]


def _skewed_order_number(random: Random) -> str | None:
    return ORDERS[0] if random.random() < 1 / 3 else random.choice(ORDERS)


def _trade(random: Random, order_number: str | None) -> dict:
    numeric_fields = {
        name: random.choice(
            EDGE_CASE_NUMBERS if random.random() < 0.25 else TYPICAL_NUMBERS
        )
        for name in NUMERIC_COLUMNS
    }
    return rows.trade(
        order_number,
        random.choice(STATUSES),
        adv_no=random.choice(["01", "1", "2", "", None]),
        trade_type=random.choice(SIDES),
        asset=random.choice(ASSETS),
        fiat=random.choice(FIATS),
        fiat_symbol=random.choice([*"₫₫₫₫$$€\\", "", "$" * 17, None]),
        create_time=random.choice(TIMES),
        counter_part_nick_name=random.choice(NAMES),
        advertisement_role=random.choice(["MAKER", "TAKER", None]),
        **numeric_fields,
    )


def _with_duplicates(
    random: Random, records: list[dict], copies_of_first: int
) -> list[dict]:
    duplicated = [
        *records,
        *random.sample(records, len(records) // 10),
        *records[:1] * copies_of_first,
    ]
    return random.sample(duplicated, len(duplicated))


def _fetch_runs(random: Random) -> list[dict]:
    start_times = [
        "2025-01-31 16:59:59.999999",
        "2025-01-31 17:00",
        "2025-02-19 03:00",
        "2025-01-01",
    ]
    days = [
        "2025-01-01",
        "2025-01-15",
        "2025-01-31",
        "2025-02-01",
        "2025-02-30",
        "2025-1-5",
        None,
    ]
    modes = [*RANGE_MODES * 3, *["Custom"] * 12, "PREV_MONTH", "latest ", "", None]
    return [
        rows.fetch_run(
            run_id,
            random.choice(start_times),
            fetch_mode=mode,
            start_date=random.choice([*days, *days[:1] * 6]),
            end_date=random.choice(days),
        )
        for run_id, mode in enumerate(modes)
    ]


def _fetch_pages(random: Random) -> list[dict]:
    pages = [
        rows.page(
            run_id,
            *(
                _trade(random, _skewed_order_number(random))
                for _ in range(random.choice([0, 15, 30]))
            ),
            page_no=page_no,
            code=random.choice([*["000000"] * 8, "0", None]),
        )
        for run_id in range(1, 39)
        for page_no in (2, 10)
    ]
    return _with_duplicates(
        random, [*pages, rows.page(1, page_no=11) | {"records": None}], 5
    )


def _landing(random: Random) -> list[dict]:
    batches = ["2024-12-31T16-59-59", "2024-12-31T17-00-00", "2025-01-16T01-00-00"]
    batches += ["2025-01-31T17-00-00", "2025-02-01T00-00-00", "2025-02-19T03-00-00"]
    batches += ["2025-03-09T02-30-00"]
    trades = [
        _trade(random, order_number) | {"batch_id": batch_id}
        for batch_id in batches
        for order_number in dict.fromkeys([*random.sample(ORDERS, 45), None])
    ]
    stringified = [
        row | {name: str(row[name]) for name in NUMERIC_COLUMNS} for row in trades
    ]
    return _with_duplicates(random, stringified, len(stringified) // 2)


def _ledger(random: Random) -> list[dict]:
    numbers = [
        *map(Decimal, [*TYPICAL_NUMBERS * 2, "0", "-2", "123456789012345.12345678"]),
        None,
    ]
    orders = [*random.sample(ORDERS[:-1], 70), *(f"old-{n}" for n in range(300))]
    return [
        _trade(random, order_number)
        | {name: random.choice(numbers) for name in NUMERIC_COLUMNS}
        for order_number in orders
    ]


def _drop_random_fields(random: Random, fields: dict, drop_rate: float) -> dict:
    return {
        name: value for name, value in fields.items() if random.random() >= drop_rate
    }


def _payload(random: Random, value: dict) -> str | None:
    text = json.dumps(value, ensure_ascii=random.random() < 0.5)
    malformed = [
        random.choice(MALFORMED_PAYLOADS),
        text[:-1],
        text[: len(text) // 2],
        text + " x",
        f"[{text}]",
    ]
    return random.choice([*malformed, text + text, f" {text}\n", *[text] * 50])


def _archive(random: Random) -> list[dict]:
    def make_record() -> dict:
        times = [*TIMES, *[0] * 8, str(TIMES[0]), TIMES[0] + 0.5, True]
        numbers = [
            *TYPICAL_NUMBERS,
            12,
            0.125,
            1e-05,
            0.123456785,
            72334806.0,
            1e22,
            True,
            None,
        ]
        variants = {
            key: random.choice(numbers) for key in ("totalPrice", "unitPrice", "amount")
        }
        variants |= {
            key: random.choice(times) for key in ("createTime", "create_time_ms")
        }
        variants |= {
            "timestamp": random.choice(times),
            "tradeType": random.choice(SIDES),
        }
        variants |= {"Asset": "wrong case", "AMOUNT": "5"}
        trade = _trade(random, _skewed_order_number(random))
        return _drop_random_fields(random, trade, 0.2) | _drop_random_fields(
            random, variants, 0.6
        )

    return [
        {
            "line_id": 3 * n,
            "file_name": f"{n % 4}.jsonl",
            "payload": _payload(random, make_record()),
        }
        for n in random.sample(range(400), 400)
    ]


def _changed_trade(random: Random) -> dict:
    alternate_time = {
        "create_time_ms": random.choice([*TIMES, *[0] * 9, str(TIMES[0]), 1.5])
    }
    trade = _trade(
        random,
        random.choice([_skewed_order_number(random), f"new-{random.randrange(200)}"]),
    )
    return _drop_random_fields(random, trade, 0.03) | _drop_random_fields(
        random, alternate_time, 0.7
    )


def _changed_review(random: Random) -> dict:
    times = [
        1740335261620197,
        -1,
        0,
        "0",
        "",
        "2025-03-09 02:30:00",
        "2025-02-30 10:00:00",
    ]
    times += ["2025-02-27 11:38:50.5", "2025-2-7 11:38:50", "23.02.2025", None]
    review = _review(random, random.choice([*(f"r{n}" for n in range(80)), "", None]))
    review |= {"created_at": random.choice(times), "updated_at": random.choice(times)}
    return _drop_random_fields(random, review, 0.1)


def _topic(random: Random, count: int, make_row) -> list[dict]:
    def make_envelope() -> dict:
        op = random.choice([*"ccccccuuuuuddr", "t", "D", None])
        row_image = random.choice(
            [*[make_row(random)] * 40, None, {}, {"other": 1}, "text", [1], 5]
        )
        other_image = random.choice([None, None, make_row(random)])
        offset_ms = random.randrange(6) * 1_800_000
        fields = {
            "op": op,
            "before": row_image if op == "d" else other_image,
            "after": other_image if op == "d" else row_image,
            "source": {
                "lsn": random.choice([*range(8), 2**53, 2**53 + 1, "9", 9.5, None])
            },
            "ts_ms": random.choice(
                [*[random.choice(EDGE_TIMES) + offset_ms] * 20, "1", 1.0, None]
            ),
        }
        return _drop_random_fields(random, fields, 0.02)

    payloads = [_payload(random, make_envelope()) for _ in range(count)]
    payloads += random.sample(payloads, count // 10)
    arrival_times = [
        "2025-02-01 16:59:59.999999",
        "2025-02-01 17:00",
        "2025-03-09 02:30",
    ]
    return [
        rows.message(message_id, payload, random.choice(arrival_times))
        for message_id, payload in zip(
            random.sample(range(10 * count), 2 * count), payloads
        )
    ]


def _review(random: Random, review_id: str | None) -> dict:
    return rows.review(
        review_id,
        random.choice(TEXTS),
        random.choice(LABELS),
        product_id=random.choice(["p1", "P1", "undefined", None]),
        source=random.choice(["web", "chat", None]),
        is_deleted=random.choice([False, False, True, None]),
    )


def _reviews(random: Random) -> list[dict]:
    times = [
        datetime(2025, 2, 1) + timedelta(microseconds=offset) for offset in (-1, 0, 1)
    ]
    return [
        _review(random, f"r{n}") | {"created_at": random.choice([*times, None])}
        for n in range(40, 140)
    ]


def _csv_record(random: Random, fields: list[str | None]) -> str:
    def format_field(field: str) -> str:
        needs_quotes = set(field) & set(',"\n') or random.random() < 0.2
        return '"' + field.replace('"', '""') + '"' if needs_quotes else field

    return ",".join(format_field(field or "") for field in fields)


def _uploads(random: Random) -> list[dict]:
    labels = [*LABELS, "L" * 50, "L" * 51]
    well_formed = [
        _csv_record(random, [text, label]) for text in TEXTS for label in labels
    ]
    malformed = [
        None,
        "",
        "one",
        "a,b,c",
        '"cut off,POS',
        'a"b,POS',
        '"a"b,POS',
        "a\nb,POS",
        "a,b\n",
    ]
    return rows.csv_lines(first=well_formed, second=[*malformed, *well_formed[:5]])


def _dumps(random: Random) -> list[dict]:
    def make_record(**changes) -> str:
        fields = {
            "review_id": f"{random.choice('rR')}{random.randrange(60)}",
            "created_at": random.choice(
                ["2025-03-09 02:30:00", "2024-02-29 23:59:59.000001", ""]
            ),
            "updated_at": "2025-01-01 00:00:00.5",
            "product_id": "p" * 15,
            "user_id": random.choice(["user", ""]),
            "review": random.choice(TEXTS[:6]),
            "is_deleted": random.choice(["true", "FALSE", "False", ""]),
            "source": "web",
            "sentiment": random.choice(LABELS),
        }
        return _csv_record(random, list((fields | changes).values()))

    invalid_times = [
        "2025-02-30 00:00:00",
        "2025-01-01",
        "2025-01-01T00:00:00",
        "2025-01-01 24:00:00",
    ]
    invalid_times += ["2025-01-01 00:00:60", "2025-01-01 00:00:00.1234567"]
    bad_records = [
        None,
        make_record(review_id=""),
        make_record(user_id="u" * 16),
        make_record(review="x" * 1001),
    ]
    bad_records += [
        make_record(extra="1"),
        make_record(is_deleted="yes"),
        make_record(is_deleted=" true"),
        '"cut',
    ]
    bad_records += [make_record(created_at=text) for text in invalid_times]
    files = {
        f"bad_{n}": [make_record(), bad_record, make_record()]
        for n, bad_record in enumerate(bad_records)
    }
    files |= {f"good_{n}": [make_record() for _ in range(25)] for n in range(3)}
    return rows.csv_lines(**files, header_only=[])
