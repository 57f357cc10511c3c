"""Price reports per market (an asset/fiat pair)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerlake.functions.clock import local_date
from peerlake.functions.numbers import exceeds_threshold
from peerlake.functions.statuses import is_completed
from peerlake.functions.trades import (
    BUY,
    MARKET_COLUMNS,
    SELL,
    is_side,
    normalize_market_codes,
)
from peerlake.operators.joins import broadcast_if_small
from peerlake.operators.quantiles import lower_median
from peerlake.runtime import materialize


def filter_priced_trades(ledger: DataFrame) -> DataFrame:
    """Return completed trades with a market, a trade_date, and a positive amount and price."""
    is_positive = (F.col("amount") > 0) & (F.col("unit_price") > 0)
    valid_trades = ledger.where(is_completed() & is_positive).dropna(
        subset=[*MARKET_COLUMNS, "create_time"]
    )
    return valid_trades.withColumns(
        normalize_market_codes() | {"trade_date": local_date(F.col("create_time"))}
    )


def filter_buy_sell_trades(ledger: DataFrame) -> DataFrame:
    """Return priced trades whose trade_type is exactly BUY or SELL."""
    return filter_priced_trades(ledger).where(F.col("trade_type").isin(BUY, SELL))


def trade_value(amount: Column, unit_price: Column) -> Column:
    """Return amount * unit_price as a double, since the exact product would not fit a decimal."""
    return amount.cast("double") * unit_price.cast("double")


def _weighted_price() -> Column:
    return F.sum(trade_value(F.col("amount"), F.col("unit_price"))) / F.sum(
        "amount"
    ).cast("double")


def compute_daily_prices(ledger: DataFrame) -> DataFrame:
    """Compute the volume-weighted average price (VWAP) per market and day."""
    daily_groups = filter_priced_trades(ledger).groupBy(*MARKET_COLUMNS, "trade_date")
    return daily_groups.agg(_weighted_price().alias("price"))


def compute_daily_candles(ledger: DataFrame) -> DataFrame:
    """Compute daily OHLC candles per market, with VWAP, volume and order count."""
    sort_key = F.struct("create_time", "order_number")
    daily_groups = filter_priced_trades(ledger).groupBy(*MARKET_COLUMNS, "trade_date")
    return daily_groups.agg(
        F.min_by("unit_price", sort_key).alias("open_price"),
        F.max("unit_price").alias("high_price"),
        F.min("unit_price").alias("low_price"),
        F.max_by("unit_price", sort_key).alias("close_price"),
        _weighted_price().alias("weighted_price"),
        F.sum("amount").alias("volume"),
        F.count("*").alias("order_count"),
    )


def find_price_anomalies(
    ledger: DataFrame, tolerance: float = 0.01, max_ratio: float = 2
) -> DataFrame:
    """Return priced trades with likely data entry errors, labelled with the first matching finding.

    total_mismatch: total_price has a relative error above `tolerance` against amount * unit_price.
    off_market: unit_price is above or below the market's daily median by a factor over `max_ratio`.
    """
    group_cols = [*MARKET_COLUMNS, "trade_date"]
    numeric_cols = ["amount", "unit_price", "total_price"]
    trades = filter_priced_trades(ledger).select(
        "order_number", *group_cols, *numeric_cols
    )
    medians = materialize(
        lower_median(trades, group_cols, "unit_price", "median_price"), "medians"
    )

    price = F.col("unit_price").cast("double")
    relative_error = F.abs(
        F.col("total_price") / trade_value(F.col("amount"), price) - 1
    )
    price_ratio = F.greatest(
        price / F.col("median_price"), F.col("median_price") / price
    )
    finding = F.when(exceeds_threshold(relative_error, tolerance), "total_mismatch")
    finding = finding.when(exceeds_threshold(price_ratio, max_ratio), "off_market")
    checked_trades = trades.join(broadcast_if_small(medians), group_cols).withColumn(
        "finding", finding
    )
    return checked_trades.select(*trades.columns, "median_price", "finding").dropna(
        subset="finding"
    )


def summarize_sides_by_day(ledger: DataFrame) -> DataFrame:
    """Aggregate trade count, quantity bought/sold and fiat paid/received per market and day."""
    amount = F.col("amount")
    value = trade_value(amount, F.col("unit_price"))
    return (
        filter_buy_sell_trades(ledger)
        .groupBy(*MARKET_COLUMNS, "trade_date")
        .agg(
            F.count("*").alias("trades"),
            F.sum(F.when(is_side(BUY), amount).otherwise(0)).alias("bought"),
            F.sum(F.when(is_side(SELL), amount).otherwise(0)).alias("sold"),
            F.sum(F.when(is_side(BUY), value).otherwise(0)).alias("paid"),
            F.sum(F.when(is_side(SELL), value).otherwise(0)).alias("received"),
        )
    )


def compute_trailing_spreads(ledger: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute buy and sell VWAP over a trailing calendar-day window per market and trading day."""
    # The window runs over daily totals, so even the largest market has only one row per day.
    window = (
        Window.partitionBy(*MARKET_COLUMNS)
        .orderBy(F.unix_date("trade_date"))
        .rangeBetween(1 - window_days, 0)
    )

    def trailing_vwap(value_col: str, quantity_col: str) -> Column:
        return F.try_divide(
            F.sum(value_col).over(window),
            F.sum(quantity_col).over(window).cast("double"),
        )

    prices = summarize_sides_by_day(ledger).select(
        *MARKET_COLUMNS,
        "trade_date",
        F.sum("trades").over(window).alias("window_orders"),
        trailing_vwap("paid", "bought").alias("buy_price"),
        trailing_vwap("received", "sold").alias("sell_price"),
    )
    return prices.withColumn("sell_buy_ratio", F.col("sell_price") / F.col("buy_price"))
