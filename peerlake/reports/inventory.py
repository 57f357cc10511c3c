"""Inventory reports: holdings, cost basis and realized profit."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerlake.functions.clock import format_month
from peerlake.functions.numbers import (
    UNSCALED_TYPE,
    from_unscaled,
    sum_or_zero,
    to_unscaled,
)
from peerlake.functions.statuses import is_completed
from peerlake.functions.trades import BUY, MARKET_COLUMNS, SELL, is_side
from peerlake.operators.ordered import last_non_null, running_total, slice_groups
from peerlake.reports.markets import (
    summarize_sides_by_day,
    filter_buy_sell_trades,
    trade_value,
)


def compute_holdings(orders: DataFrame) -> DataFrame:
    """Compute the running net position per asset after each completed silver order."""
    columns = ["order_number", "asset", "trade_time", "net_volume"]
    position_changes = orders.where(is_completed()).select(*columns).dropna()
    ordered_groups = slice_groups(
        position_changes, ["asset"], ["trade_time", "order_number"]
    )
    return ordered_groups.scan(
        holding=running_total(F.col("net_volume"), "decimal(29,8)")
    ).rows()


def compute_fifo_costs(ledger: DataFrame) -> DataFrame:
    """Compute each sale's matched amount, lot count, cost and proceeds using FIFO matching.

    Running totals per market and side map each trade to an interval of cumulative quantity. The
    endpoints split that range into segments, each within at most one purchase and one sale, so
    there are no more segments than trades, and purchases are never joined to sales.
    """
    trades = filter_buy_sell_trades(ledger).select(
        "order_number",
        *MARKET_COLUMNS,
        "trade_type",
        "create_time",
        "amount",
        "unit_price",
    )
    trades = trades.withColumn("units", to_unscaled(F.col("amount")))
    side_groups = slice_groups(
        trades, [*MARKET_COLUMNS, "trade_type"], ["create_time", "order_number"]
    )
    intervals = side_groups.scan(
        end=running_total(F.col("units"), UNSCALED_TYPE)
    ).rows()

    # In descending endpoint order, each segment belongs to the last purchase and sale seen.
    start = (F.col("end") - F.col("units")).alias("start")
    descending_groups = slice_groups(
        intervals.drop("create_time"), MARKET_COLUMNS, [F.desc("end"), "trade_type"]
    )
    sale = F.struct(start, "unit_price", "order_number", "amount")
    segments = descending_groups.scan(
        purchase=last_non_null(F.when(is_side(BUY), F.struct(start, "unit_price"))),
        sale=last_non_null(F.when(is_side(SELL), sale)),
    ).rows()

    overlap = F.col("end") - F.greatest("purchase.start", "sale.start")
    quantity = F.when(
        F.col("purchase").isNotNull() & (overlap > 0), from_unscaled(overlap)
    )
    sale_segments = segments.where(F.col("sale").isNotNull()).select(
        "sale.order_number",
        *MARKET_COLUMNS,
        "sale.amount",
        "sale.unit_price",
        quantity.alias("coins"),
        trade_value(quantity, F.col("purchase.unit_price")).alias("cost"),
    )
    matched_amount = sum_or_zero("coins")
    return (
        sale_segments.groupBy("order_number", *MARKET_COLUMNS, "amount", "unit_price")
        .agg(
            matched_amount.alias("matched_amount"),
            F.count("coins").alias("lots"),
            sum_or_zero("cost").alias("cost"),
            trade_value(matched_amount, F.col("unit_price")).alias("proceeds"),
        )
        .drop("unit_price")
    )


def compute_monthly_profit(ledger: DataFrame) -> DataFrame:
    """Compute realized FIFO profit per market and month of sale.

    Quantity with no matching purchase has no cost basis, so it is reported as unmatched and
    excluded from profit.
    """
    month = format_month(F.col("trade_date")).alias("trade_month")
    sale_months = (
        filter_buy_sell_trades(ledger)
        .where(is_side(SELL))
        .select("order_number", month)
    )
    sales = compute_fifo_costs(ledger).join(sale_months, "order_number")
    unmatched_amount = from_unscaled(
        to_unscaled(F.col("amount")) - to_unscaled(F.col("matched_amount"))
    )
    return sales.groupBy(*MARKET_COLUMNS, "trade_month").agg(
        F.count("*").alias("sales"),
        F.sum("matched_amount").alias("matched_amount"),
        F.sum(unmatched_amount).alias("unmatched_amount"),
        F.sum("cost").alias("cost"),
        F.sum("proceeds").alias("proceeds"),
        F.sum(F.col("proceeds") - F.col("cost")).alias("profit"),
    )


def compute_average_costs(ledger: DataFrame) -> DataFrame:
    """Compute closing stock and moving average cost per market and trading day.

    Each day's purchases are applied before its sales. Stock is floored at 0: any oversold quantity
    is reported as `uncovered` and is not carried forward. The recurrence runs on daily totals, so
    the work per market is bounded by the number of days rather than the number of trades.
    """
    window = Window.partitionBy(*MARKET_COLUMNS).orderBy("trade_date")
    net_change = to_unscaled(F.col("bought")) - to_unscaled(F.col("sold"))
    shortfall = F.col("shortfall")
    # Flooring at 0 each day is equivalent to adding the largest deficit so far to the raw balance.
    daily_stock = (
        summarize_sides_by_day(ledger)
        .withColumn("balance", F.sum(net_change).over(window))
        .withColumn("shortfall", 0 - F.least(F.min("balance").over(window), F.lit(0)))
        .withColumn("closing_stock", from_unscaled(F.col("balance") + shortfall))
        .withColumn(
            "uncovered", from_unscaled(shortfall - F.lag(shortfall, 1, 0).over(window))
        )
        .withColumn("opening", F.lag("closing_stock", 1, 0).over(window).cast("double"))
    )

    def append_average_cost(costs: Column, day: Column) -> Column:
        opening_value = day["opening"] * F.coalesce(
            F.try_element_at(costs, F.lit(-1)), F.lit(0.0)
        )
        available_stock = day["opening"] + day["bought"].cast("double")
        return F.array_append(
            costs, F.try_divide(opening_value + day["paid"], available_stock)
        )

    output_cols = ["trade_date", "bought", "sold", "closing_stock", "uncovered"]
    sorted_days = F.sort_array(
        F.collect_list(F.struct(*output_cols, "opening", "paid"))
    )
    markets = daily_stock.groupBy(*MARKET_COLUMNS).agg(sorted_days.alias("day"))
    market_costs = markets.withColumn(
        "average_cost",
        F.aggregate("day", F.array().cast("array<double>"), append_average_cost),
    )
    return market_costs.select(
        *MARKET_COLUMNS, F.inline(F.arrays_zip("day", "average_cost"))
    ).select(
        *MARKET_COLUMNS,
        *(F.col("day")[name].alias(name) for name in output_cols),
        "average_cost",
    )
