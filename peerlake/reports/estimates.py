"""Approximate aggregations using mergeable sketches, which shuffle only kilobytes per group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlake.functions.clock import HOUR_MS, local_date, format_month, to_epoch_ms
from peerlake.functions.statuses import is_completed
from peerlake.functions.trades import COUNTERPARTY_COLUMN
from peerlake.operators.joins import broadcast_if_small, join_null_safe
from peerlake.operators.json_objects import with_json_object
from peerlake.operators.quantiles import sketched_quantiles
from peerlake.runtime import materialize
from peerlake.schemas import INTEGER, build_struct

# 2**14 registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


def _distinct_sketch(col_name: str) -> Column:
    """Build an HLL sketch, hashing values first so that empty strings are not skipped."""
    return F.hll_sketch_agg(
        F.when(F.col(col_name).isNotNull(), F.xxhash64(col_name)), _SKETCH_BITS
    )


def _distinct_estimate(sketch: Column) -> Column:
    """Estimate the distinct count from an HLL sketch.

    The self-union forces a register-only estimate, which does not depend on row order.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def monthly_reach(landed: DataFrame) -> DataFrame:
    """Count rows and estimate distinct orders, counterparties and adverts per month and asset."""
    distinct_cols = {
        "approx_orders": "order_number",
        "approx_counterparties": COUNTERPARTY_COLUMN,
        "approx_adverts": "adv_no",
    }
    month = format_month(local_date(F.col("create_time")))
    return landed.groupBy(
        month.alias("trade_month"), F.lower("asset").alias("asset")
    ).agg(
        F.count("*").alias("row_count"),
        *(
            _distinct_estimate(_distinct_sketch(col)).alias(name)
            for name, col in distinct_cols.items()
        ),
    )


def active_counterparties(
    landed: DataFrame, spans: tuple[int, ...] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct counterparties over trailing calendar-day windows for each trading day.

    Rows are aggregated into one sketch per day; only the sketches are exploded across windows.
    """
    daily_sketches = (
        landed.where(
            F.col("create_time").isNotNull() & (F.col(COUNTERPARTY_COLUMN) != "")
        )
        .groupBy(local_date(F.col("create_time")).alias("day"))
        .agg(_distinct_sketch(COUNTERPARTY_COLUMN).alias("sketch"))
    )
    age = F.col("age")

    def estimate_active(span: int) -> Column:
        merged = F.hll_union_agg(F.when(age < span, F.col("sketch")))
        return _distinct_estimate(merged).alias(f"active_{span}d")

    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(spans) - 1)))
        )
        .groupBy(F.date_add("day", age).alias("trade_date"))
        .agg(F.min(age).alias("age"), *map(estimate_active, spans))
        .where(age == 0)
        .drop("age")
    )


def estimate_order_value_quantiles(ledger: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 value of completed orders per fiat and side."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    group_cols = ["fiat", "trade_type"]
    value = F.col("total_price")
    orders = ledger.where(is_completed() & (value > 0)).withColumn(
        "fiat", F.lower("fiat")
    )
    estimates = orders.groupBy(*group_cols).agg(
        *sketched_quantiles(value.cast("double"), quantiles)
    )
    # Casting to double can lose precision, so a second scan recovers each estimate's decimal value.
    decimal_aggs = [
        F.min(F.when(value.cast("double") == F.col(q), value)).alias(q)
        for q in quantiles
    ]
    return (
        join_null_safe(
            orders,
            broadcast_if_small(materialize(estimates, "quantiles")),
            group_cols,
            "inner",
        )
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("order_count"),
            *decimal_aggs,
            F.max(value).alias("max_value"),
        )
    )


def find_frequent_counterparties(
    landed: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Return counterparties that appear in at least `min_share` of the rows with a counterparty.

    `freqItems` returns at most 2 / min_share candidates, with no false negatives. A second scan
    counts only those candidates, so the long tail of rare counterparties is never shuffled.
    """
    counterparty = F.col(COUNTERPARTY_COLUMN)
    names = landed.select(counterparty).where(counterparty != "")
    (candidates,) = names.freqItems([COUNTERPARTY_COLUMN], min_share / 2).first()
    counts = names.groupBy(
        F.when(counterparty.isin(candidates), counterparty).alias(COUNTERPARTY_COLUMN)
    ).count()
    summary = counts.agg(
        F.collect_list(
            F.struct(counterparty, F.col("count").alias("approx_rows"))
        ).alias("candidates"),
        F.sum("count").alias("total_rows"),
    )
    is_frequent = F.col("approx_rows") / F.col("total_rows") >= min_share
    return summary.select(F.inline("candidates"), "total_rows").where(
        counterparty.isNotNull() & is_frequent
    )


def estimate_change_lag(messages: DataFrame) -> DataFrame:
    """Summarize CDC lag from the database to the topic per arrival date."""
    arrived_ms = to_epoch_ms(F.col("arrived_at"))
    lag = F.col("lag")
    lags = with_json_object(
        messages, "payload", build_struct(ts_ms=INTEGER), "event"
    ).select(
        local_date(arrived_ms).alias("arrival_date"),
        F.try_subtract(arrived_ms, "event.ts_ms").alias("lag"),
    )
    return (
        lags.where(lag.isNotNull())
        .groupBy("arrival_date")
        .agg(
            F.count("*").alias("messages"),
            F.count_if(lag > HOUR_MS).alias("over_one_hour"),
            *sketched_quantiles(lag, {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}),
            F.max(lag).alias("max_lag_ms"),
        )
    )
