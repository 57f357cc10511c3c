"""Counterparty and advert reports.

Trades are skewed towards a few counterparties and adverts, so every report pre-aggregates before
shuffling.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerlake.functions.clock import local_date, format_month
from peerlake.functions.numbers import sum_or_zero
from peerlake.functions.statuses import is_completed, order_counts
from peerlake.functions.trades import LOCAL_FIAT, COUNTERPARTY_COLUMN, counterparty
from peerlake.operators.ranking import top_per_key


def build_counterparty_profiles(orders: DataFrame) -> DataFrame:
    """Summarize activity, outcomes, local currency value and top asset per silver counterparty."""
    local_value = F.when(
        is_completed() & (F.col("fiat") == LOCAL_FIAT), F.col("total_price")
    )
    # Compute per-asset and per-day rows in one pass. Totals come from the per-asset rows only.
    subtotals = (
        orders.where(counterparty().isNotNull())
        .groupingSets(
            [[COUNTERPARTY_COLUMN, "asset"], [COUNTERPARTY_COLUMN, "trade_date"]],
            COUNTERPARTY_COLUMN,
            "asset",
            "trade_date",
        )
        .agg(
            (F.grouping("asset") == 0).alias("per_asset"),
            *order_counts(),
            F.sum(local_value).alias("vnd_value"),
        )
    )

    def sum_across_assets(column: str) -> Column:
        return sum_or_zero(F.when(F.col("per_asset"), F.col(column)))

    asset_sort_key = F.when(
        F.col("asset").isNotNull(), F.struct(-F.col("total_orders"), "asset")
    )
    return subtotals.groupBy(COUNTERPARTY_COLUMN).agg(
        *(
            sum_across_assets(c).alias(c)
            for c in ("total_orders", "completed_orders", "canceled_orders")
        ),
        sum_across_assets("vnd_value").cast("decimal(28,2)").alias("vnd_value"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.count("trade_date").alias("active_days"),
        F.min(asset_sort_key)["asset"].alias("top_asset"),
    )


def rank_counterparties_by_month(ledger: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top counterparties by completed value per month and fiat, with their share."""
    group_keys = ["trade_month", "fiat"]
    month = format_month(local_date(F.col("create_time")))
    counterparty_totals = (
        ledger.where(
            is_completed()
            & (F.col("total_price") > 0)
            & (F.col(COUNTERPARTY_COLUMN) != "")
        )
        .dropna(subset=["fiat", "create_time"])
        .groupBy(
            month.alias("trade_month"),
            F.lower("fiat").alias("fiat"),
            COUNTERPARTY_COLUMN,
        )
        .agg(
            F.count("*").alias("order_count"), F.sum("total_price").alias("total_value")
        )
    )
    group_totals = counterparty_totals.groupBy(*group_keys).agg(
        F.sum("total_value").cast("double").alias("whole")
    )
    top_counterparties = top_per_key(
        counterparty_totals,
        group_keys,
        [F.desc("total_value"), COUNTERPARTY_COLUMN],
        top_n,
    )
    share = (F.col("total_value").cast("double") / F.col("whole")).alias("value_share")
    return top_counterparties.join(group_totals, group_keys).select(
        *group_keys,
        "position",
        COUNTERPARTY_COLUMN,
        "order_count",
        "total_value",
        share,
    )


def compute_cohort_retention(ledger: DataFrame) -> DataFrame:
    """Compute monthly counterparty retention, with cohorts by month of first completed trade."""
    month = F.trunc(local_date(F.col("create_time")), "month").alias("month")
    activity = (
        ledger.where(is_completed() & (F.col(COUNTERPARTY_COLUMN) != ""))
        .select(COUNTERPARTY_COLUMN, month)
        .dropna()
    )
    # In both windows, each partition has at most one row per month.
    first_month = F.min("month").over(Window.partitionBy(COUNTERPARTY_COLUMN))
    cohorts = (
        activity.distinct()
        .withColumn("cohort", first_month)
        .groupBy("cohort", "month")
        .count()
    )
    cohort_size = F.max("count").over(Window.partitionBy("cohort"))
    return cohorts.select(
        format_month(F.col("cohort")).alias("cohort_month"),
        F.months_between("month", "cohort").cast("int").alias("months_later"),
        F.col("count").alias("counterparties"),
        (F.col("count") / cohort_size).alias("retained_share"),
    )


def summarize_adverts(ledger: DataFrame) -> DataFrame:
    """Aggregate orders, completions, fees and counterparty counts per advert, asset and role."""
    group_keys = ["adv_no", "asset", "advertisement_role"]
    counterparty_totals = (
        ledger.where(F.col("adv_no").isNotNull())
        .withColumn("asset", F.lower("asset"))
        .groupBy(*group_keys, counterparty().alias("name"))
        .agg(
            *order_counts(),
            F.sum(F.when(is_completed(), F.col("amount"))).alias("volume"),
            F.sum(F.when(is_completed(), F.col("commission"))).alias("commission"),
            F.min("create_time").alias("first_ms"),
            F.max("create_time").alias("last_ms"),
        )
    )
    return counterparty_totals.groupBy(*group_keys).agg(
        F.sum("total_orders").alias("total_orders"),
        F.sum("completed_orders").alias("completed_orders"),
        (F.sum("completed_orders") / F.sum("total_orders") * 100).alias(
            "completed_rate"
        ),
        sum_or_zero("volume").alias("volume"),
        sum_or_zero("commission").alias("total_commission"),
        F.count("name").alias("counterparties"),
        F.count(F.when(F.col("total_orders") > 1, F.col("name"))).alias(
            "repeat_counterparties"
        ),
        F.min("first_ms").alias("first_ms"),
        F.max("last_ms").alias("last_ms"),
    )
