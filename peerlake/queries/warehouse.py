"""The gold star schema: dimensions, facts and publishing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlake.functions.statuses import COMPLETED
from peerlake.operators.frames import repartition_if_needed, union_all
from peerlake.operators.joins import broadcast_if_small
from peerlake.plans import gold
from peerlake.plans.bronze import load_bronze
from peerlake.plans.daily_run import Lake, run_daily
from peerlake.plans.silver import load_silver, merge_silver, build_silver_orders
from peerlake.queries import _inputs as inputs
from peerlake.reports import published, stored
from peerlake.reports.dashboards import count_orders_per_status
from peerlake.runtime import (
    cached,
    materialize,
    new_work_folder,
    run_concurrently,
    work_scope,
)
from peerlake.sources.releases import PublishTarget
from peerlake.sources.table import Table

_DIMENSION_KEYS = {name: key for name, (key, _, _) in gold.DIMENSION_LINKS.items()}
_TABLE_KEYS = _DIMENSION_KEYS | {gold.ORDER_FACT: "order_number"}
_NATURAL_KEYS = {name: column for name, (_, column, _) in gold.DIMENSION_LINKS.items()}


def dim_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the status dimension with an order count for each status.

    Always returns nine rows. Orders whose status is not in the dimension are not counted.
    """
    statuses = _build_dimension(spark, data_dir, gold.DIM_STATUS)
    return count_orders_per_status(statuses, inputs.orders(spark, data_dir))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from the orders.

    Returns one row per local date with orders, with the calendar attributes dashboards group by.
    """
    return _build_dimension(spark, data_dir, gold.DIM_DATE)


def dim_asset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the asset dimension from the orders.

    Returns one row per lowercase code. Surrogate keys are assigned in code order, starting at 1.
    """
    return _build_dimension(spark, data_dir, gold.DIM_ASSET)


def dim_fiat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fiat dimension from the orders.

    Returns one row per lowercase code and flags the desk's local currency. Surrogate keys are
    assigned in code order, starting at 1.
    """
    return _build_dimension(spark, data_dir, gold.DIM_FIAT)


def dim_stable_keys(
    spark: SparkSession,
    data_dir: str,
    cutovers: tuple[str, ...] = ("2025-01-01", inputs.CUTOVER),
) -> DataFrame:
    """Load the asset and fiat dimensions incrementally and report which load assigned each key.

    Existing facts reference these keys, so a new code gets the next available key even if it sorts
    earlier. Runs one load for the batches before each cutover, then a final load of all batches.
    """
    store = inputs.create_lake(spark).gold
    tables = {"asset": gold.DIM_ASSET, "fiat": gold.DIM_FIAT}
    loads = [
        inputs.split_landed_trades(spark, data_dir, cutover)[0] for cutover in cutovers
    ]
    snapshots = []
    for load_no, landed in enumerate(
        [*loads, inputs.read_landed_trades(spark, data_dir)], start=1
    ):
        with cached(build_silver_orders(landed).select(*tables).distinct()) as markets:
            gold.refresh_dimensions(markets, store, list(tables.values()))
        snapshots += [
            store.read(table).select(
                F.lit(name).alias("dimension"),
                F.col(f"{name}_code").alias("code"),
                F.col(f"{name}_key").alias("surrogate_key"),
                F.lit(load_no).alias("load"),
            )
            for name, table in tables.items()
        ]
    per_member = union_all(snapshots).groupBy("dimension", "code", "surrogate_key")
    return per_member.agg(F.min("load").alias("first_load"))


def gold_order_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema from silver and return the order fact.

    Returns one row per order, with surrogate keys in place of codes and a `row_hash` that later
    merges use for change detection.
    """
    lake = _create_lake_with_silver(inputs.read_landed_trades(spark, data_dir))
    if not gold.load_order_fact(lake.silver, lake.gold):
        return gold.create_empty_star_schema(spark)[gold.ORDER_FACT]
    return lake.gold.read(gold.ORDER_FACT)


def gold_fact_merge(
    spark: SparkSession, data_dir: str, cutover: str = inputs.CUTOVER
) -> DataFrame:
    """Upsert all orders into a fact built from pre-cutover batches and report each row's action.

    Each order is inserted, updated or kept. A changed `row_hash` triggers an update of status,
    amount and fees only; prices, date and market retain their original values.
    """
    store = inputs.create_lake(spark).gold
    action_log = Table(spark, new_work_folder(spark, "actions"))
    initial_trades, _ = inputs.split_landed_trades(spark, data_dir, cutover)
    with work_scope():
        _, latest_orders = run_concurrently(
            spark,
            lambda: gold.merge_order_fact(
                materialize(build_silver_orders(initial_trades), "silver"), store
            ),
            lambda: materialize(inputs.orders(spark, data_dir), "silver"),
        )
        gold.merge_order_fact(latest_orders, store, log=action_log)

    market_dims = [gold.DIM_ASSET, gold.DIM_FIAT]
    enriched = _join_dimensions(
        {name: store.read(name) for name in (gold.ORDER_FACT, *market_dims)},
        market_dims,
    )
    return enriched.join(action_log.read(), "order_number").select(
        "order_number",
        "date_key",
        "asset_code",
        "fiat_code",
        "status_key",
        "trade_type",
        "amount",
        "unit_price",
        "total_price",
        "commission",
        "net_volume",
        "row_hash",
        "last_updated",
        "action",
    )


def gold_key_check(
    spark: SparkSession, data_dir: str, cutover: str = inputs.CUTOVER
) -> DataFrame:
    """Build the star schema in two loads and check the order fact's referential integrity.

    Returns one row per foreign key. Orphan rows would be dropped by any dashboard that joins the
    dimension. Stale rows, whose key resolves to a code other than the order's, would be counted in
    the wrong group.
    """
    lake = inputs.create_lake(spark)
    for landed in inputs.split_landed_trades(spark, data_dir, cutover):
        merge_silver(landed, lake.silver)
        gold.load_order_fact(lake.silver, lake.gold)
    return stored.key_check(lake)


def gold_daily_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily fact from silver and return its rows.

    Returns one row per date and market with a completed order. Volumes, values, weighted prices,
    spread and fees cover completed orders; completion and cancellation rates cover all orders.
    """
    lake = _create_lake_with_silver(inputs.read_landed_trades(spark, data_dir))
    if not gold.load_daily_fact(lake.silver, lake.gold):
        return gold.create_empty_star_schema(spark)[gold.DAILY_FACT]
    return lake.gold.read(gold.DAILY_FACT)


def gold_daily_refresh(
    spark: SparkSession, data_dir: str, cutover: str = inputs.CUTOVER
) -> DataFrame:
    """Build the daily fact from pre-cutover batches, then refresh it incrementally with the rest.

    Only dates with inserted, updated or removed orders are recomputed; `rewritten` flags their
    rows.
    """
    initial_trades, incremental_trades = inputs.split_landed_trades(
        spark, data_dir, cutover
    )
    lake = _create_lake_with_silver(initial_trades)
    table = lake.gold.table(gold.DAILY_FACT)
    gold.load_daily_fact(lake.silver, lake.gold)
    initial_snapshot = table.snapshot()
    merge_silver(incremental_trades, lake.silver)
    gold.load_daily_fact(lake.silver, lake.gold)

    snapshot = table.snapshot()
    if snapshot.folders:
        df = snapshot.read().withColumn(
            "rewritten", ~snapshot.folder_column().isin(initial_snapshot.folders)
        )
    else:
        df = gold.create_empty_star_schema(spark)[gold.DAILY_FACT].withColumn(
            "rewritten", F.lit(False)
        )
    return df.select(
        "trade_date",
        "asset",
        "fiat",
        "buy_volume",
        "sell_volume",
        "daily_net_vnd",
        "completed_orders",
        "total_orders",
        "canceled_orders",
        "rewritten",
    )


def gold_publish(
    spark: SparkSession, data_dir: str, cutover: str = inputs.CUTOVER
) -> DataFrame:
    """Publish two independent builds to the same prefix and count the rows visible to readers.

    Returns one row per published table. The second build must fully replace the first.
    """
    tables = _publish_twice(
        spark, data_dir, cutover
    ).read() or gold.create_empty_star_schema(spark)
    return union_all(
        tables[name].agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(key).alias("distinct_keys"),
        )
        for name, key in _TABLE_KEYS.items()
    )


def warehouse_dashboard(
    spark: SparkSession, data_dir: str, cutover: str = inputs.CUTOVER
) -> DataFrame:
    """Publish twice and compute dashboard metrics from only the files listed in the release.

    This matches how a warehouse reads the data. Returns one row per date, market, status category
    and side, with order count, volume, value and fees.
    """
    location = _publish_twice(spark, data_dir, cutover).location
    tables = (
        published.read_release(spark, location.uri)
        if location.exists()
        else gold.create_empty_star_schema(spark)
    )
    return published.compute_dashboard_metrics(tables)


def staged_daily_runs(
    spark: SparkSession,
    data_dir: str,
    cutovers: tuple[str, ...] = ("2025-02-28", "2025-03-01"),
) -> DataFrame:
    """Run the daily pipeline incrementally on one lake and report layer counts after each run.

    There is one run per cutover and a final run for the remaining batches. Each stage starts from
    persisted state, as if a scheduler ran it in a separate process. The bronze stage therefore does
    not own the landing batches, so it archives them instead of deleting them.
    """
    folder = new_work_folder(spark, "lake")
    landed = inputs.read_landed_trades(spark, data_dir)
    summaries = []
    run_no_col = sum(
        ((F.col("batch_id") >= cutover).cast("int") for cutover in cutovers), F.lit(1)
    )
    for run_no in range(1, len(cutovers) + 2):
        landing_lake, bronze_lake, silver_lake, gold_lake, audit_lake = (
            Lake(spark, folder) for _ in range(5)
        )
        target = PublishTarget(spark, f"{folder}/published")
        landed_count = landing_lake.landing.land(
            repartition_if_needed(landed.where(run_no_col == run_no), "batch_id")
        )
        load_bronze(
            bronze_lake.landing, bronze_lake.bronze, "processed", ours_only=True
        )
        merge_metrics = load_silver(silver_lake.bronze, silver_lake.silver).merged
        gold.load_order_fact(gold_lake.silver, gold_lake.gold, target)

        counts = {
            "landed_rows": landed_count,
            "inserted": merge_metrics.inserted,
            "updated": merge_metrics.updated,
            "landing_left": audit_lake.landing.read().count(),
            "bronze_rows": audit_lake.bronze_rows().count(),
            "silver_rows": audit_lake.orders().count(),
        }
        summary = _join_dimensions(
            target.read() or gold.create_empty_star_schema(spark), [gold.DIM_STATUS]
        ).agg(
            F.lit(run_no).alias("run_no"),
            *(F.lit(count).cast("long").alias(name) for name, count in counts.items()),
            F.count("*").alias("fact_rows"),
            F.count_if(F.col("status_code") == COMPLETED).alias("completed_orders"),
        )
        summaries.append(summary)
    return union_all(summaries)


def daily_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job end to end and return the published fact joined to its dimensions.

    The landing zone is seeded with the landed batches, and each fetch run adds one more. Returns
    one row per order; a code is null when the fact has no foreign key for it.
    """
    lake = inputs.create_lake(spark)
    target = PublishTarget(spark, new_work_folder(spark, "published"))
    inputs.write_landing_batches(lake, inputs.read_landed_trades(spark, data_dir))
    run_daily(
        *inputs.read_runs_and_pages(spark, data_dir),
        lake,
        target,
        retry_pause_seconds=1,
    )
    tables = target.read() or gold.create_empty_star_schema(spark)
    return _join_dimensions(tables, gold.ORDER_DIMENSIONS).select(
        "order_number",
        *_NATURAL_KEYS.values(),
        "trade_type",
        "amount",
        "total_price",
        "net_volume",
        "row_hash",
    )


def _build_dimension(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    store = inputs.create_lake(spark).gold
    gold.refresh_dimensions(inputs.orders(spark, data_dir), store, [name])
    return store.read(name)


def _create_lake_with_silver(landed: DataFrame) -> Lake:
    lake = inputs.create_lake(landed.sparkSession)
    merge_silver(landed, lake.silver)
    return lake


def _publish_twice(spark: SparkSession, data_dir: str, cutover: str) -> PublishTarget:
    """Publish a pre-cutover build, then an independent full build, and return the shared target."""

    def build_gold(landed: DataFrame) -> gold.Gold | None:
        lake = _create_lake_with_silver(landed)
        return lake.gold if gold.load_order_fact(lake.silver, lake.gold) else None

    target = PublishTarget(spark, new_work_folder(spark, "published"))
    initial_trades, _ = inputs.split_landed_trades(spark, data_dir, cutover)
    builds = run_concurrently(
        spark,
        lambda: build_gold(initial_trades),
        lambda: build_gold(inputs.read_landed_trades(spark, data_dir)),
    )
    for store in filter(None, builds):
        gold.publish_gold(store, list(_TABLE_KEYS), target)
    return target


def _join_dimensions(
    tables: dict[str, DataFrame], dimension_names: Sequence[str]
) -> DataFrame:
    """Left join the order fact to the given dimensions to add their natural keys."""
    fact = tables[gold.ORDER_FACT]
    for name in dimension_names:
        dimension = tables[name].select(_TABLE_KEYS[name], _NATURAL_KEYS[name])
        fact = fact.join(broadcast_if_small(dimension), _TABLE_KEYS[name], "left")
    return fact
