"""Tests for the more complex reports, using inputs small enough to verify by hand."""

from decimal import Decimal

from peerlake.reports import counterparties, inventory, markets
from tests.support import rows
from tests.support.compare import values


def make_ledger(spark, *trades):
    """Build a single-market ledger of completed January trades from (day, side, amount, price) tuples."""
    records = [
        rows.ledger_trade(
            str(order_number),
            trade_type=side,
            amount=amount,
            unit_price=price,
            create_time=rows.local_ms(f"2025-01-{day:02d}"),
        )
        for order_number, (day, side, amount, price) in enumerate(trades)
    ]
    return rows.input_frame(spark, "trade_ledger", *records)


def test_fifo_matches_sales_to_oldest_lots_including_later_purchases(spark):
    ledger = make_ledger(
        spark,
        (1, "BUY", "2", "10"),
        (2, "SELL", "2.5", "30"),
        (3, "BUY", "1", "20"),
        (4, "SELL", "1", "40"),
        (5, "SELL", "1", "50"),
    )

    costs = values(
        inventory.compute_fifo_costs(ledger),
        "matched_amount",
        "lots",
        "cost",
        "proceeds",
    )

    assert costs == [
        (0, 0, 0, 0),
        (Decimal("0.5"), 1, 10, 20),
        (Decimal("2.5"), 2, 30, 75),
    ]


def test_stock_is_floored_at_zero_and_average_cost_resets_on_restock(spark):
    ledger = make_ledger(
        spark,
        (1, "SELL", "1", "99"),
        (2, "BUY", "4", "10"),
        (2, "SELL", "2", "99"),
        (5, "BUY", "2", "20"),
        (6, "SELL", "7", "99"),
        (7, "BUY", "1", "30"),
    )

    daily_stock = sorted(inventory.compute_average_costs(ledger).collect())

    assert [
        (row.closing_stock, row.uncovered, row.average_cost) for row in daily_stock
    ] == [
        (0, 1, None),
        (2, 0, 10),
        (4, 0, 15),
        (0, 3, 15),
        (1, 0, 30),
    ]


def test_large_amounts_preserve_decimal_precision(spark):
    huge, tiny = "2" + "0" * 29, "0.00000001"
    ledger = make_ledger(
        spark, (1, "BUY", huge, "1"), (2, "SELL", tiny, "3"), (3, "SELL", huge, "2")
    )
    remainder = Decimal("1" + "9" * 29 + ".99999999")

    assert values(inventory.compute_fifo_costs(ledger), "matched_amount") == [
        Decimal(tiny),
        remainder,
    ]
    monthly_profit = inventory.compute_monthly_profit(ledger)
    assert values(monthly_profit, "matched_amount", "unmatched_amount") == [
        (Decimal(huge), Decimal(tiny))
    ]
    daily_stock = values(
        inventory.compute_average_costs(ledger), "closing_stock", "uncovered"
    )
    assert daily_stock == [(0, Decimal(tiny)), (remainder, 0), (Decimal(huge), 0)]


def test_profit_includes_only_amounts_matched_to_purchases(spark):
    ledger = make_ledger(
        spark, (1, "BUY", "2", "10"), (2, "BUY", "1", "16"), (3, "SELL", "5", "20")
    )

    (monthly_profit,) = inventory.compute_monthly_profit(ledger).collect()

    assert monthly_profit == ("usdt", "vnd", "2025-01", 1, 3, 2, 36, 60, 24)


def test_candle_open_and_close_use_first_and_last_trades(spark):
    trades = [("1", "20"), ("1", "50"), ("7", "10"), ("1", "30")]
    ledger = make_ledger(
        spark, *((1, "BUY", amount, price) for amount, price in trades)
    )

    assert markets.compute_daily_candles(ledger).first()[3:] == (
        20,
        50,
        10,
        30,
        17,
        10,
        4,
    )


def test_detects_off_market_prices_and_total_mismatches(spark):
    trades = [
        rows.ledger_trade("fine"),
        rows.ledger_trade("rounded", total_price="252000"),
        rows.ledger_trade("total", total_price="25000"),
        rows.ledger_trade("price", unit_price="2500", total_price="25000"),
    ]

    anomalies = markets.find_price_anomalies(
        rows.input_frame(spark, "trade_ledger", *trades)
    )

    assert values(anomalies, "order_number", "finding") == [
        ("price", "off_market"),
        ("total", "total_mismatch"),
    ]


def test_cohort_retention_is_reported_for_each_active_month(spark):
    activity = [("ann", 1), ("ann", 1), ("bob", 1), ("ann", 3), ("cyd", 3)]
    trades = [
        rows.ledger_trade(
            str(order_number),
            counter_part_nick_name=name,
            create_time=rows.local_ms(f"2025-0{month}-01"),
        )
        for order_number, (name, month) in enumerate(activity)
    ]

    cohorts = counterparties.compute_cohort_retention(
        rows.input_frame(spark, "trade_ledger", *trades)
    ).collect()

    assert sorted(cohorts) == [
        ("2025-01", 0, 2, 1),
        ("2025-01", 2, 1, 0.5),
        ("2025-03", 0, 1, 1),
    ]
