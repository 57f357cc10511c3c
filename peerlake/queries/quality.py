"""Data quality checks and audits for the landed trades."""

from pyspark.sql import DataFrame, SparkSession

from peerlake.operators import checks
from peerlake.plans import gold
from peerlake.plans.bronze import bronze_rows, load_bronze
from peerlake.plans.ledger import LedgerValidation
from peerlake.plans.silver import load_silver, merge_silver
from peerlake.queries import _inputs as inputs
from peerlake.reports import audits, markets, stored
from peerlake.runtime import new_work_folder, run_concurrently


def fetch_run_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fetch run's date range and the number of fetched records within it.

    An invalid run has no range and lands no rows. A high out-of-range count indicates wasted
    requests.
    """
    return audits.compute_run_coverage(*inputs.read_runs_and_pages(spark, data_dir))


def duplicate_order_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landed order numbers that would violate a primary key constraint.

    Returns one row per duplicate order number, including null, with row, batch and status counts.
    """
    distinct_counts = {"batches": "batch_id", "statuses": "order_status"}
    return checks.find_duplicate_keys(
        inputs.read_landed_trades(spark, data_dir), ["order_number"], distinct_counts
    )


def null_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and placeholder values in each landed column.

    Returns one row per column. A column passes if it has no nulls. "None" and empty strings also
    represent missing values, so they are counted separately.
    """
    return checks.profile_nulls(inputs.read_landed_trades(spark, data_dir))


def trade_rule_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate landed trades against the ledger constraints and return the quarantined rows.

    Returns one row per distinct rejected record. `broken_rules` lists every violated rule, so the
    record can be fixed in a single pass.
    """
    validation = LedgerValidation(spark, new_work_folder(spark, "screening"))
    validation.screen(inputs.read_landed_trades(spark, data_dir))
    return validation.quarantine()


def number_cast_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data loss from casting landed numeric strings to the silver types.

    Counts exact, rounded, zeroed, overflowing, unparseable and missing values per column. Silver
    silently converts the last three to null.
    """
    return audits.count_cast_losses(inputs.read_landed_trades(spark, data_dir))


def unmapped_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landed statuses that are missing from the status list.

    They get the lowest priority in silver and no key in gold, so they should be added to the list.
    """
    return audits.find_unknown_statuses(inputs.read_landed_trades(spark, data_dir))


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every layer and count its rows per trade date.

    Counts must not increase from one layer to the next, and silver must match the order fact. The
    daily fact excludes markets with no completed orders.
    """
    lake = inputs.create_lake(spark)
    inputs.write_landing_batches(lake, inputs.read_landed_trades(spark, data_dir))
    load_bronze(lake.landing, lake.bronze)
    load_silver(lake.bronze, lake.silver)
    gold.load_order_fact(lake.silver, lake.gold)
    gold.load_daily_fact(lake.silver, lake.gold)
    return stored.row_counts(lake)


def stored_lake_audit(
    spark: SparkSession,
    data_dir: str,
    bronze_from: str = "2024-12-08",
    silver_before: str = "2025-02-15",
    gold_before: str = inputs.CUTOVER,
) -> DataFrame:
    """Audit a lake where the oldest bronze batches have expired and downstream layers lag.

    Returns one row per layer and order that is missing, extra or inconsistent with the stored
    upstream layer. `peerlake report layer-drift` runs the same audit on any lake.
    """
    lake = inputs.create_lake(spark)
    stale_silver = inputs.create_lake(spark).silver
    _, retained_trades = inputs.split_landed_trades(spark, data_dir, bronze_from)
    run_concurrently(
        spark,
        lambda: lake.bronze.append(bronze_rows(retained_trades)),
        lambda: merge_silver(
            inputs.split_landed_trades(spark, data_dir, silver_before)[0], lake.silver
        ),
        lambda: merge_silver(
            inputs.split_landed_trades(spark, data_dir, gold_before)[0], stale_silver
        ),
    )
    gold.load_order_fact(stale_silver, lake.gold)
    return stored.layer_drift(lake)


def silver_replay_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate merging the landing batches into silver in order and report merge metrics.

    Returns one row per batch. A batch with no inserts or updates was a redundant fetch. Many
    lower-priority rows indicate cancellations or stale pages.
    """
    return audits.simulate_merge_history(inputs.read_landed_trades(spark, data_dir))


def masked_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cancelled orders that silver still shows as open or completed.

    Cancelled statuses have lower priority than open ones, so they never overwrite them in silver.
    These orders inflate the open order counts.
    """
    return audits.find_masked_cancellations(inputs.read_landed_trades(spark, data_dir))


def lake_ledger_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile silver with the ledger and return the mismatched orders.

    The daily and hourly pipelines load the same orders using different rules. `finding` is
    only_lake, only_ledger, status_differs or amount_differs.
    """
    return audits.reconcile(
        inputs.orders(spark, data_dir), inputs.ledger(spark, data_dir)
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-arriving and late-completing orders per trade date.

    Late means more than one day after the trade date, which a one-day lookback would miss.
    """
    return audits.compute_arrival_delays(inputs.read_landed_trades(spark, data_dir))


def price_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ledger trades whose price is inconsistent with their total or their market.

    A single mistyped price skews the weighted price for the whole day. `finding` is total_mismatch
    or off_market.
    """
    return markets.find_price_anomalies(inputs.ledger(spark, data_dir))
