"""Gold star schema fact tables: one at order grain and one at day and market grain."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlake.functions.clock import (
    DATE_PARTITION_COLUMNS,
    date_key,
    date_partition_columns,
)
from peerlake.functions.numbers import to_plain_string
from peerlake.functions.statuses import is_completed, order_counts
from peerlake.functions.trades import BUY, MARKET_COLUMNS, SELL, is_side
from peerlake.operators.merge import MergeRule, differs_in, update_columns
from peerlake.plans.dimensions import build_status_dimension

HASHED_COLUMNS = ("order_number", "order_status", "amount", "commission")

# Prices, side, date and market are fixed when an order is placed, so a merge does not update them.
UPDATE_ON_HASH_CHANGE = MergeRule(
    ["order_number"],
    update_when=differs_in("row_hash"),
    update=update_columns(
        "status_key", "amount", "commission", "net_volume", "row_hash", "last_updated"
    ),
)


def row_hash(columns: Sequence[str] = HASHED_COLUMNS) -> Column:
    """Return the MD5 hash of the columns joined by ||, used for change detection."""
    return F.md5(F.concat_ws("||", *(to_plain_string(F.col(name)) for name in columns)))


def with_market_keys(df: DataFrame, assets: DataFrame, fiats: DataFrame) -> DataFrame:
    """Add date_key, asset_key and fiat_key. Each key is null when its source column is null."""
    asset_keys = assets.select(F.col("asset_code").alias("asset"), "asset_key")
    fiat_keys = fiats.select(F.col("fiat_code").alias("fiat"), "fiat_key")
    joined_df = df.join(asset_keys, "asset", "left").join(fiat_keys, "fiat", "left")
    return joined_df.withColumn("date_key", date_key(F.col("trade_date")))


def with_status_key(orders: DataFrame) -> DataFrame:
    """Add status_key, which is null for statuses missing from the dimension."""
    status_dim = build_status_dimension(orders.sparkSession)
    status_keys = status_dim.select(
        F.col("status_code").alias("order_status"), "status_key"
    )
    return orders.join(F.broadcast(status_keys), "order_status", "left")


def order_fact(
    orders: DataFrame, assets: DataFrame, fiats: DataFrame, run_time: datetime
) -> DataFrame:
    """Build one fact row per silver order, replacing natural keys with surrogate keys."""
    return with_status_key(with_market_keys(orders, assets, fiats)).select(
        "order_number",
        "date_key",
        "asset_key",
        "fiat_key",
        "status_key",
        "trade_type",
        "adv_no",
        "advertisement_role",
        "counter_part_nick_name",
        "amount",
        "unit_price",
        "total_price",
        "commission",
        "net_volume",
        F.lit(run_time).alias("last_updated"),
        row_hash().alias("row_hash"),
        *DATE_PARTITION_COLUMNS,
    )


def compute_daily_metrics(orders: DataFrame) -> DataFrame:
    """Aggregate volumes, values, prices, fees and rates per date and market.

    Groups with no completed orders are dropped. Counts and rates cover all orders; other metrics
    cover completed orders only. Conditional aggregation computes both in a single shuffle.
    """

    def when_completed(column: Column | str) -> Column:
        return F.when(
            is_completed(), F.col(column) if isinstance(column, str) else column
        )

    def sum_for_side(side: str, column: Column) -> Column:
        return F.sum(when_completed(F.when(is_side(side), column).otherwise(0)))

    def weighted_avg_price(side: str) -> Column:
        notional = sum_for_side(side, F.col("unit_price") * amount)
        return F.round(F.try_divide(notional, sum_for_side(side, amount)), 6)

    def percent_of_orders(count_column: str) -> Column:
        return F.col(count_column) / F.col("total_orders") * 100

    amount = F.col("amount")
    total_vnd = F.col("total_vnd")
    metrics_df = orders.groupBy("trade_date", *MARKET_COLUMNS).agg(
        sum_for_side(BUY, amount).alias("buy_volume"),
        sum_for_side(SELL, amount).alias("sell_volume"),
        sum_for_side(BUY, total_vnd).alias("buy_total_vnd"),
        sum_for_side(SELL, total_vnd).alias("sell_total_vnd"),
        F.sum(when_completed("net_volume")).alias("daily_net_volume"),
        (sum_for_side(SELL, total_vnd) - sum_for_side(BUY, total_vnd)).alias(
            "daily_net_vnd"
        ),
        F.sum(when_completed("commission")).alias("total_commission"),
        F.try_divide(
            F.sum(when_completed("commission")).cast("double"),
            F.count(when_completed("commission")),
        ).alias("avg_commission"),
        weighted_avg_price(BUY).cast("double").alias("avg_unit_buy_price"),
        weighted_avg_price(SELL).cast("double").alias("avg_unit_sell_price"),
        (weighted_avg_price(SELL) - weighted_avg_price(BUY))
        .cast("double")
        .alias("price_spread"),
        *order_counts(),
    )
    rate_columns = {
        "completed_rate": percent_of_orders("completed_orders"),
        "cancel_rate": percent_of_orders("canceled_orders"),
    }
    count_columns = ["completed_orders", "total_orders", "canceled_orders"]
    traded_df = metrics_df.where(F.col("completed_orders") > 0)
    return traded_df.select(
        *metrics_df.drop(*count_columns).columns, *count_columns
    ).withColumns(rate_columns)


def daily_fact(
    orders: DataFrame, assets: DataFrame, fiats: DataFrame, run_time: datetime
) -> DataFrame:
    """Build the daily metrics with surrogate keys and partition columns."""
    metrics_df = compute_daily_metrics(orders)
    keyed_df = with_market_keys(metrics_df, assets, fiats)
    return keyed_df.select(
        "date_key", "asset_key", "fiat_key", *metrics_df.columns
    ).withColumns(
        date_partition_columns(F.col("trade_date")) | {"last_updated": F.lit(run_time)}
    )
