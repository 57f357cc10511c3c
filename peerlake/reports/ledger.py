"""Summary reports on the relational trade table. Codes are used as stored, without normalization."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlake.functions.clock import is_weekend, local_date, local_hour
from peerlake.functions.statuses import order_counts
from peerlake.operators.ordered import number_rows
from peerlake.operators.ranking import top_rows


def summarize_by_trade_type(ledger: DataFrame) -> DataFrame:
    """Return the trade count and total value per trade type, summed across currencies."""
    return ledger.groupBy("trade_type").agg(
        F.count("*").alias("trades"), F.sum("total_price").alias("total_volume")
    )


def _aggregate_by_asset(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("asset").agg(
        F.count("*").alias("trades"), F.sum("amount").alias("total_amount")
    )


def _trade_count_ordering() -> list[Column]:
    return [F.desc("trades"), F.asc_nulls_last("asset")]


def summarize_by_asset(ledger: DataFrame) -> DataFrame:
    """Return the trade count and total amount per asset, ranked by descending trade count."""
    ranked = number_rows(
        _aggregate_by_asset(ledger), _trade_count_ordering(), "position"
    )
    return ranked.withColumn("position", F.col("position").cast("int"))


def get_top_assets(ledger: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top `limit` assets by trade count."""
    return top_rows(_aggregate_by_asset(ledger), _trade_count_ordering(), limit)


def get_latest_trades(ledger: DataFrame, limit: int = 3) -> DataFrame:
    """Return the `limit` most recently created trades."""
    dated_trades = ledger.where(F.col("create_time").isNotNull()).select(
        "order_number", "trade_type", "asset", "amount", "order_status", "create_time"
    )
    return top_rows(dated_trades, [F.desc("create_time"), "order_number"], limit)


def compute_date_coverage(ledger: DataFrame) -> DataFrame:
    """Summarize row counts and date coverage in one row to detect empty, stale or partial loads."""
    day, trade_count = F.col("day"), F.col("count")
    daily_counts = ledger.groupBy(local_date(F.col("create_time")).alias("day")).agg(
        F.count("*").alias("count"), F.count("create_time").alias("dated")
    )
    span_days = F.datediff(F.max(day), F.min(day)) + 1
    return daily_counts.agg(
        F.sum(trade_count).alias("total_trades"),
        F.sum("dated").alias("dated_trades"),
        F.min(day).alias("first_date"),
        F.max(day).alias("last_date"),
        F.count(day).alias("trading_days"),
        (span_days - F.count(day)).alias("missing_days"),
    ).fillna(0)


def summarize_by_hour_of_week(ledger: DataFrame) -> DataFrame:
    """Return order counts and the completion rate for all 168 local hours of the week."""
    create_time = F.col("create_time")
    hour_of_week = (F.dayofweek(local_date(create_time)) - 1) * 24 + local_hour(
        create_time
    )
    counts = (
        ledger.where(create_time.isNotNull())
        .groupBy(hour_of_week.alias("id"))
        .agg(*order_counts())
    )
    all_hours = (
        ledger.sparkSession.range(7 * 24, numPartitions=1)
        .join(counts, "id", "left")
        .fillna(0)
    )
    day_of_week = (F.floor(F.col("id") / 24) + 1).cast("int")
    return all_hours.select(
        day_of_week.alias("day_of_week"),
        F.pmod("id", 24).cast("int").alias("hour_of_day"),
        is_weekend(day_of_week).alias("is_weekend"),
        "total_orders",
        "completed_orders",
        "canceled_orders",
        (F.try_divide("completed_orders", "total_orders") * 100).alias(
            "completed_rate"
        ),
    )
