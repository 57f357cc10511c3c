"""Dashboard aggregations over silver orders."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerlake.functions.clock import format_month
from peerlake.functions.numbers import sum_or_zero
from peerlake.functions.statuses import is_completed, status_category
from peerlake.functions.trades import (
    BUY,
    LOCAL_FIAT,
    MARKET_COLUMNS,
    SELL,
    STABLECOIN,
    counterparty,
)


def count_orders_per_status(statuses: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the status dimension with an `order_count` for each status."""
    counts = orders.groupBy(F.col("order_status").alias("status_code")).count()
    order_count = F.coalesce("count", F.lit(0)).alias("order_count")
    return statuses.join(counts, "status_code", "left").select(
        *statuses.columns, order_count
    )


def summarize_sides_by_month(orders: DataFrame) -> DataFrame:
    """Aggregate completed buys and sells per month and market, with each side's share of orders."""
    side_totals = (
        orders.where(is_completed() & F.col("trade_type").isin(BUY, SELL))
        .groupBy(
            format_month(F.col("trade_date")).alias("trade_month"),
            *MARKET_COLUMNS,
            "trade_type"
        )
        .agg(
            F.count("*").alias("order_count"),
            sum_or_zero("amount").alias("volume"),
            sum_or_zero("total_price").alias("total_value"),
            sum_or_zero("commission").alias("total_commission"),
        )
    )
    market_total = F.sum("order_count").over(
        Window.partitionBy("trade_month", *MARKET_COLUMNS)
    )
    return side_totals.withColumn("order_share", F.col("order_count") / market_total)


def compute_volume_kpis(orders: DataFrame) -> DataFrame:
    """Compute daily and cumulative local fiat value and stablecoin volume of completed orders."""
    local_value = F.when(F.col("fiat") == LOCAL_FIAT, F.col("total_price"))
    stablecoin_volume = F.when(F.col("asset") == STABLECOIN, F.col("amount"))
    daily_totals = (
        orders.where(is_completed() & F.col("trade_date").isNotNull())
        .groupBy("trade_date")
        .agg(
            F.count("*").alias("order_count"),
            sum_or_zero(local_value).alias("vnd_value"),
            sum_or_zero(stablecoin_volume).alias("usdt_volume"),
        )
    )
    # An unpartitioned window is safe here because the aggregation leaves one row per day.
    cumulative_window = Window.orderBy("trade_date")
    return daily_totals.withColumns(
        {
            "vnd_to_date": F.sum("vnd_value").over(cumulative_window),
            "usdt_to_date": F.sum("usdt_volume").over(cumulative_window),
        }
    )


def summarize_by_period(orders: DataFrame) -> DataFrame:
    """Roll up order metrics per fiat at the total, year, quarter and month grains."""
    period_columns = ["year", "quarter", "month"]
    # Pre-aggregate by counterparty and month so the rollup does not replicate every order row.
    monthly_totals = (
        orders.dropna(subset=["fiat", "trade_date"])
        .withColumn("quarter", F.quarter("trade_date"))
        .groupBy("fiat", *period_columns, counterparty().alias("name"))
        .agg(
            F.count("*").alias("orders"),
            F.count_if(is_completed()).alias("completed"),
            F.sum(F.when(is_completed(), F.col("total_price"))).alias("value"),
        )
    )
    grouping_sets = [
        ["fiat", *period_columns[:depth]] for depth in range(len(period_columns) + 1)
    ]
    totals = monthly_totals.groupingSets(grouping_sets, "fiat", *period_columns).agg(
        F.sum("orders").alias("total_orders"),
        F.sum("completed").alias("completed_orders"),
        sum_or_zero("value").cast("decimal(28,2)").alias("completed_value"),
        F.count_distinct("name").alias("counterparties"),
    )
    grain_labels = [
        F.when(F.col(name).isNotNull(), name) for name in reversed(period_columns)
    ]
    grain = F.coalesce(*grain_labels, F.lit("total")).alias("grain")
    return totals.select("fiat", grain, *totals.columns[1:])


def compute_weekly_status_mix(orders: DataFrame) -> DataFrame:
    """Compute weekly order counts and shares by status category (null for unknown statuses)."""
    category_counts = (
        orders.where(F.col("trade_date").isNotNull())
        .groupBy(
            F.trunc("trade_date", "week").alias("week_start"),
            status_category(F.col("order_status")).alias("status_category"),
        )
        .agg(F.count("*").alias("order_count"))
    )
    weekly_total = F.sum("order_count").over(Window.partitionBy("week_start"))
    return category_counts.withColumn("week_share", F.col("order_count") / weekly_total)
