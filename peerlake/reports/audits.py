"""Batch pipeline audits for dropped rows, lossy casts and masked updates."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from peerlake.functions.clock import parse_batch_id, local_date, to_epoch_ms
from peerlake.functions.numbers import (
    decimal_places,
    is_decimal_text,
    parse_decimal,
    sum_or_zero,
)
from peerlake.functions.statuses import (
    CANCELLED_STATUSES,
    PRIORITIES,
    is_completed,
    status_priority,
)
from peerlake.operators.frames import union_all
from peerlake.operators.joins import broadcast_if_small
from peerlake.operators.ranking import hash_prefixed_keys
from peerlake.plans.ingest import in_run_range, filter_successful_pages, with_ranges
from peerlake.runtime import materialize
from peerlake.schemas import MISSING_NUMBER_SENTINEL, SILVER_DECIMAL_TYPES


def compute_run_coverage(runs: DataFrame, pages: DataFrame) -> DataFrame:
    """Return each fetch run's range or validation error, with total and in-range record counts."""
    ranges = with_ranges(runs).select("run_id", "start_ms", "end_ms", "problem")
    successful_pages = filter_successful_pages(pages).withColumn(
        "times", F.col("records.create_time")
    )
    per_page = successful_pages.join(broadcast_if_small(ranges), "run_id").select(
        "run_id",
        "page_no",
        F.array_size("times").alias("records"),
        F.array_size(F.filter("times", in_run_range)).alias("in_range"),
    )
    totals = [F.sum(name).alias(name) for name in ("records", "in_range")]
    per_run = per_page.distinct().groupBy("run_id").agg(*totals)
    return ranges.join(per_run, "run_id", "left").fillna(0, ["records", "in_range"])


def count_cast_losses(landed: DataFrame) -> DataFrame:
    """Count each numeric column's values by the outcome of casting to its silver decimal type."""
    text = F.col("text")

    def classify_cast(dtype: DecimalType) -> Column:
        parsed = parse_decimal(text, dtype)
        # Fast path: nearly all values fit the type, which one regex can confirm without a cast.
        exact_pattern = rf"\A-?[0-9]{{1,{dtype.precision - dtype.scale}}}(?:\.[0-9]{{0,{dtype.scale}}}0*)?\z"
        matching_columns = [
            name for name in SILVER_DECIMAL_TYPES if SILVER_DECIMAL_TYPES[name] == dtype
        ]
        return (
            F.when(~F.col("column_name").isin(matching_columns), None)
            .when(text.rlike(exact_pattern), "exact")
            .when(text.isNull() | text.isin(MISSING_NUMBER_SENTINEL, ""), "missing")
            .when(~is_decimal_text(text), "unreadable")
            .when(parsed.isNull(), "overflow")
            .when(decimal_places(text) <= dtype.scale, "exact")
            .when(parsed == 0, "zeroed")
            .otherwise("rounded")
        )

    unpivoted = landed.unpivot([], list(SILVER_DECIMAL_TYPES), "column_name", "text")
    outcome = F.coalesce(
        *map(classify_cast, dict.fromkeys(SILVER_DECIMAL_TYPES.values()))
    ).alias("outcome")
    return unpivoted.groupBy("column_name", outcome).agg(
        F.count("*").alias("row_count")
    )


def summarize_undated_rows(landed: DataFrame) -> DataFrame:
    """Count rows with no derivable trade date, by cause, for each affected batch.

    A timestamp is `missing` if it is null or failed to parse. It is `off_calendar` if it falls
    outside years 1 to 9999, for example when a producer sends microseconds.
    """
    create_time = F.col("create_time")
    counts = landed.groupBy("batch_id").agg(
        F.count("*").alias("row_count"),
        F.count_if(create_time.isNull()).alias("missing"),
        F.count_if(create_time.isNotNull() & local_date(create_time).isNull()).alias(
            "off_calendar"
        ),
    )
    return counts.where("missing + off_calendar > 0")


def find_unknown_statuses(landed: DataFrame) -> DataFrame:
    """Return statuses that have no priority or dimension key, with their counts and batch range."""
    status = F.col("order_status")
    return (
        landed.where(status.isNull() | ~status.isin(*PRIORITIES))
        .groupBy(status)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("order_number").alias("order_count"),
            F.min("batch_id").alias("first_batch"),
            F.max("batch_id").alias("last_batch"),
        )
    )


def count_rows_per_layer(
    landed: DataFrame,
    bronze: DataFrame,
    silver: DataFrame,
    order_fact: DataFrame,
    daily_fact: DataFrame,
) -> DataFrame:
    """Return each layer's row count and the daily fact's order total per trade date."""

    def count_by_date(
        df: DataFrame, date_col: Column, alias: str, *extra_aggs: Column
    ) -> DataFrame:
        return df.groupBy(date_col.alias("trade_date")).agg(
            F.count("*").alias(alias), *extra_aggs
        )

    trade_date = F.col("trade_date")
    layer_counts = union_all(
        [
            count_by_date(landed, local_date(F.col("create_time")), "landing_rows"),
            count_by_date(bronze, trade_date, "bronze_rows"),
            count_by_date(silver, trade_date, "silver_rows"),
            count_by_date(order_fact, F.make_date("year", "month", "day"), "fact_rows"),
            count_by_date(
                daily_fact,
                trade_date,
                "daily_rows",
                F.sum("total_orders").alias("daily_orders"),
            ),
        ]
    )
    return (
        layer_counts.groupBy(trade_date)
        .agg(*(F.sum(c).alias(c) for c in layer_counts.columns[1:]))
        .fillna(0)
    )


class DimensionLink(NamedTuple):
    """A dimension table, its surrogate key, its natural key and the matching order column."""

    members: DataFrame
    key: str
    name: str
    order_column: str


def check_referential_integrity(
    fact: DataFrame, orders: DataFrame, links: Sequence[DimensionLink]
) -> DataFrame:
    """Check each foreign key of the order fact against its dimension.

    An orphan row has a key that is missing from the dimension. A stale row's key resolves to a
    member that does not match the source order, for example after keys are reassigned. A member is
    unused if no fact row references it.
    """
    expected_columns = [
        F.col(link.order_column).alias(f"own_{link.key}") for link in links
    ]
    fact_keys = fact.select("order_number", *(link.key for link in links))
    joined = fact_keys.join(
        orders.select("order_number", *expected_columns), "order_number", "left"
    )
    key_counts = materialize(joined.groupBy(*joined.columns[1:]).count(), "key-uses")

    def check_foreign_key(link: DimensionLink) -> DataFrame:
        row_count = F.col("count")
        key = F.col(link.key)
        is_member = F.col("is_member").isNotNull()
        dimension = link.members.select(key, link.name, F.lit(True).alias("is_member"))
        is_stale = is_member & ~F.col(link.name).eqNullSafe(F.col(f"own_{link.key}"))
        return key_counts.join(dimension, link.key, "full").agg(
            F.lit(link.key).alias("key_name"),
            sum_or_zero(row_count).alias("fact_rows"),
            sum_or_zero(F.when(key.isNull(), row_count)).alias("null_rows"),
            sum_or_zero(F.when(key.isNotNull() & ~is_member, row_count)).alias(
                "orphan_rows"
            ),
            sum_or_zero(F.when(is_stale, row_count)).alias("stale_rows"),
            F.count_distinct(F.when(is_member, key)).alias("members"),
            F.count_if(row_count.isNull()).alias("unused_members"),
        )

    return union_all(map(check_foreign_key, links))


def simulate_merge_history(landed: DataFrame) -> DataFrame:
    """Compute per-batch metrics for an in-order merge into silver, without running the merge."""
    priority = F.col("priority")
    deduplicated = landed.select(
        "batch_id",
        "order_number",
        status_priority(F.col("order_status")).alias("priority"),
    ).distinct()
    # After deduplication an order has one row per batch, which bounds the size of both windows.
    preceding_window = (
        Window.partitionBy(hash_prefixed_keys("order_number"))
        .orderBy("batch_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    has_key = F.col("order_number").isNotNull()
    stored_priority = F.col("stored")
    action_conditions = {
        "inserted": has_key & stored_priority.isNull(),
        "updated": has_key & (priority > stored_priority),
        "kept_equal": has_key & (priority == stored_priority),
        "kept_lower": has_key & (priority < stored_priority),
        "keyless": ~has_key,
    }
    batch_metrics = (
        deduplicated.withColumn("stored", F.max(priority).over(preceding_window))
        .groupBy("batch_id")
        .agg(
            *(
                F.count_if(condition).alias(action)
                for action, condition in action_conditions.items()
            )
        )
    )
    return batch_metrics.withColumn(
        "table_rows", F.sum("inserted").over(Window.orderBy("batch_id"))
    )


def find_masked_cancellations(landed: DataFrame) -> DataFrame:
    """Find orders last seen as cancelled that stay open or completed in silver due to priority."""
    negated_priority = (-status_priority(F.col("order_status"))).alias("demotion")
    candidate = F.struct(
        negated_priority,
        "batch_id",
        "order_status",
        "create_time",
        "fiat",
        "total_price",
    )
    orders = (
        landed.where(F.col("order_number").isNotNull())
        .groupBy(hash_prefixed_keys("order_number"))
        .agg(
            F.min(candidate).alias("silver"),
            F.max(F.struct("batch_id", "order_status")).alias("latest"),
        )
    )
    has_higher_priority = -F.col("silver.demotion") > max(
        map(PRIORITIES.get, CANCELLED_STATUSES)
    )
    is_cancelled = F.col("latest.order_status").isin(*CANCELLED_STATUSES)
    total_price = parse_decimal(
        F.col("silver.total_price"), SILVER_DECIMAL_TYPES["total_price"]
    )
    return orders.where(is_cancelled & has_higher_priority).select(
        "order_number",
        F.col("silver.order_status").alias("silver_status"),
        F.col("silver.batch_id").alias("silver_batch"),
        F.col("latest.order_status").alias("latest_status"),
        F.col("latest.batch_id").alias("latest_batch"),
        local_date(F.col("silver.create_time")).alias("trade_date"),
        F.lower("silver.fiat").alias("fiat"),
        total_price.alias("total_price"),
    )


def reconcile(orders: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return orders missing from silver or the ledger, or with a mismatched status or amount."""

    def select_comparison_columns(df: DataFrame, source: str) -> DataFrame:
        return df.select(
            "order_number",
            F.col("order_status").alias(f"{source}_status"),
            F.col("amount").alias(f"{source}_amount"),
            F.lit(True).alias(f"in_{source}"),
        )

    finding = (
        F.when(F.col("in_ledger").isNull(), "only_lake")
        .when(F.col("in_lake").isNull(), "only_ledger")
        .when(~F.equal_null("lake_status", "ledger_status"), "status_differs")
        .when(~F.equal_null("lake_amount", "ledger_amount"), "amount_differs")
    )
    joined = select_comparison_columns(orders, "lake").join(
        select_comparison_columns(ledger, "ledger"), "order_number", "full"
    )
    return joined.where(finding.isNotNull()).select(
        "order_number",
        finding.alias("finding"),
        "lake_status",
        "ledger_status",
        "lake_amount",
        "ledger_amount",
    )


def compute_arrival_delays(landed: DataFrame) -> DataFrame:
    """Count orders per trade date that landed or completed too late for a one-day lookback."""
    landed_ms = F.col("landed_ms")
    orders = (
        landed.dropna(subset=["order_number", "create_time"])
        .withColumn("landed_ms", to_epoch_ms(parse_batch_id(F.col("batch_id"))))
        .groupBy("order_number")
        .agg(
            local_date(F.min_by("create_time", landed_ms)).alias("trade_date"),
            local_date(F.min(landed_ms)).alias("landed_on"),
            local_date(F.min(F.when(is_completed(), landed_ms))).alias("completed_on"),
        )
    )
    lag_days = F.datediff("landed_on", "trade_date")
    return orders.groupBy("trade_date").agg(
        F.count("*").alias("order_count"),
        F.count_if(lag_days > 1).alias("landed_late"),
        F.max(lag_days).alias("max_lag_days"),
        F.count_if(F.datediff("completed_on", "trade_date") > 1).alias(
            "completed_late"
        ),
    )
