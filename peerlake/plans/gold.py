"""Gold layer: store the star schema and refresh it incrementally from silver."""

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType

from peerlake.functions.clock import DATE_PARTITION_COLUMNS
from peerlake.functions.partitions import day_of
from peerlake.operators.checks import require_new, require_unique
from peerlake.operators.derived import (
    get_changed_partitions,
    has_source_version,
    build_progress_metadata,
    refresh_partitions,
    get_processed_version,
)
from peerlake.operators.frames import create_literal_df, create_empty_df, union_all
from peerlake.operators.joins import broadcast_if_small
from peerlake.operators.merge import MergeCounts, merge_into
from peerlake.plans import dimensions, facts
from peerlake.plans.silver import build_silver_orders
from peerlake.runtime import materialize, run_concurrently, work_scope
from peerlake.schemas import (
    ASSET_MEMBER,
    FIAT_MEMBER,
    LANDED_TRADE,
    STATUS,
    build_struct,
)
from peerlake.sources.files import Location
from peerlake.sources.releases import PublishTarget
from peerlake.sources.table import Table

logger = logging.getLogger(__name__)

DIM_STATUS = "dim_order_status"
DIM_DATE = "dim_date"
DIM_ASSET = "dim_asset"
DIM_FIAT = "dim_fiat"
ORDER_FACT = "fact_trades"
DAILY_FACT = "fact_trades_daily"

ORDER_DIMENSIONS = (DIM_STATUS, DIM_DATE, DIM_ASSET, DIM_FIAT)
DAILY_DIMENSIONS = (DIM_DATE, DIM_ASSET, DIM_FIAT)

# Maps each dimension to its (surrogate key, natural key, matching silver column).
DIMENSION_LINKS = {
    DIM_DATE: ("date_key", "full_date", "trade_date"),
    DIM_ASSET: ("asset_key", "asset_code", "asset"),
    DIM_FIAT: ("fiat_key", "fiat_code", "fiat"),
    DIM_STATUS: ("status_key", "status_code", "order_status"),
}

_MERGED_KEY = "merged"

FactBuilder = Callable[[DataFrame, DataFrame, DataFrame, datetime], DataFrame]


class Gold:
    """Provides access to the gold tables stored under one folder."""

    def __init__(self, spark: SparkSession, folder: object):
        self.spark = spark
        self.location = Location(spark, folder)

    def table(self, name: str) -> Table:
        """Return the named table. Only fact tables are partitioned, by year, month and day."""
        is_fact = name in (ORDER_FACT, DAILY_FACT)
        return Table(
            self.spark, self.location / name, DATE_PARTITION_COLUMNS if is_fact else ()
        )

    def read(self, name: str) -> DataFrame:
        """Read the current version of the named table."""
        return self.table(name).read()

    def star(self) -> dict[str, DataFrame]:
        """Return all tables by name, using empty DataFrames for those that do not exist yet."""
        snapshots = {
            name: self.table(name).snapshot()
            for name in (*DIMENSION_LINKS, ORDER_FACT, DAILY_FACT)
        }
        existing_tables = {
            name: snapshot.read()
            for name, snapshot in snapshots.items()
            if snapshot.exists
        }
        return create_empty_star_schema(self.spark) | existing_tables

    def lookup(self, name: str) -> DataFrame:
        """Read a dimension for a join, broadcasting it if it is small.

        Dimensions are always fully overwritten, so the last write's row count is the table size.
        """
        snapshot = self.table(name).snapshot()
        return broadcast_if_small(snapshot.read(), snapshot.rows_written)


def create_empty_star_schema(spark: SparkSession) -> dict[str, DataFrame]:
    """Return an empty DataFrame for each gold table."""
    orders = build_silver_orders(create_empty_df(spark, LANDED_TRADE))
    assets, fiats = (
        create_empty_df(spark, schema) for schema in (ASSET_MEMBER, FIAT_MEMBER)
    )
    return {
        DIM_STATUS: create_empty_df(spark, STATUS),
        DIM_DATE: dimensions.build_date_dimension(orders),
        DIM_ASSET: assets,
        DIM_FIAT: fiats,
        ORDER_FACT: facts.order_fact(orders, assets, fiats, _now()),
        DAILY_FACT: facts.daily_fact(orders, assets, fiats, _now()),
    }


def refresh_dimensions(
    orders: DataFrame,
    gold: Gold,
    names: Sequence[str],
    other_days: Collection[str] = (),
) -> None:
    """Overwrite the named dimensions using a single scan of the new and changed orders.

    The asset and fiat dimensions retain their members and the surrogate keys that existing facts
    reference. Dates come from the orders and the partition names in `other_days`, so those
    partitions do not need to be read.
    """
    source_columns = [DIMENSION_LINKS[name][2] for name in names if name != DIM_STATUS]
    members_df = (
        materialize(orders.select(*source_columns).distinct(), "members")
        if source_columns
        else None
    )
    dates_df = create_literal_df(
        gold.spark, build_struct(trade_date=DateType()), zip(map(day_of, other_days))
    )

    def refresh_dimension(name: str) -> None:
        table = gold.table(name)
        existing_df = table.read() if table.exists() else None
        builders = {
            DIM_STATUS: lambda: dimensions.build_status_dimension(gold.spark),
            DIM_DATE: lambda: dimensions.build_date_dimension(
                union_all([members_df, dates_df])
            ),
            DIM_ASSET: lambda: dimensions.build_asset_dimension(
                members_df, existing_df, _now()
            ),
            DIM_FIAT: lambda: dimensions.build_fiat_dimension(members_df, existing_df),
        }
        table.overwrite(builders[name]())

    run_concurrently(gold.spark, *(partial(refresh_dimension, name) for name in names))


def fact_rows(build: FactBuilder, gold: Gold, orders: DataFrame) -> DataFrame:
    """Build fact rows for the orders using the stored dimensions and the current timestamp."""
    return build(orders, gold.lookup(DIM_ASSET), gold.lookup(DIM_FIAT), _now())


def load_order_fact(
    silver: Table, gold: Gold, target: PublishTarget | None = None
) -> int:
    """Refresh the order fact and its four dimensions from silver, then publish them.

    Only date partitions that changed in silver are rebuilt. No shuffle is needed because the fact
    has the same partitioning as silver. Fails before writing the fact if an order_number is
    duplicated. Returns the number of fact rows written.
    """
    return _load_star_schema(
        silver, gold, target, ORDER_FACT, ORDER_DIMENSIONS, facts.order_fact
    )


def load_daily_fact(
    silver: Table, gold: Gold, target: PublishTarget | None = None
) -> int:
    """Refresh the daily fact and its three dimensions from silver, then publish them.

    Only date partitions that changed in silver are rebuilt. Returns the number of fact rows written.
    """
    return _load_star_schema(
        silver, gold, target, DAILY_FACT, DAILY_DIMENSIONS, facts.daily_fact
    )


def merge_order_fact(
    orders: DataFrame,
    gold: Gold,
    commit_metadata: Mapping | None = None,
    log: Table | None = None,
) -> MergeCounts:
    """Upsert silver orders into the order fact, updating only rows whose hash changed.

    Unlike `load_order_fact`, this preserves an order's original prices, date and market. Fails
    before writing the fact if an order_number is duplicated. `commit_metadata` and `log` are
    passed to `merge_into`.
    """
    fact_table = gold.table(ORDER_FACT)
    fact_snapshot = fact_table.snapshot()
    tasks = [
        partial(
            refresh_dimensions, orders, gold, ORDER_DIMENSIONS, fact_snapshot.partitions
        )
    ]
    if not fact_snapshot.folders:
        # The merge checks for duplicate keys itself when the table is not empty.
        tasks.append(partial(require_unique, orders, ["order_number"]))
    with work_scope():
        run_concurrently(gold.spark, *tasks)
    if has_source_version(fact_snapshot):
        # The fact no longer matches a silver version, so a later load must do a full refresh.
        commit_metadata = {**build_progress_metadata(None), **(commit_metadata or {})}
    fact_df = fact_rows(facts.order_fact, gold, orders)
    counts = merge_into(
        fact_table, fact_df, facts.UPDATE_ON_HASH_CHANGE, commit_metadata, log=log
    )
    logger.info("merged into %s: %s", fact_table.location, counts)
    return counts


def merge_changed_days(
    silver: Table, gold: Gold, log: Table | None = None
) -> MergeCounts:
    """Run `merge_order_fact` on the silver date partitions that changed since the last call."""
    source = silver.snapshot()
    merged_version = (
        gold.table(ORDER_FACT)
        .snapshot()
        .marks.get(_MERGED_KEY, {})
        .get(source.table_id, 0)
    )
    if merged_version == source.version:
        return MergeCounts()
    orders = source.read(source.folders_added_since(merged_version))
    return merge_order_fact(
        orders, gold, {_MERGED_KEY: {source.table_id: source.version}}, log
    )


def publish_gold(
    gold: Gold, names: Sequence[str], target: PublishTarget | None
) -> None:
    """Publish the named tables as a single release. Does nothing if `target` is None."""
    if target is None:
        logger.info("no publishing target is set")
        return
    rows_copied = target.publish({name: gold.table(name) for name in names})
    logger.info(
        "published %s to %s, copying %d rows",
        ", ".join(names),
        target.location,
        rows_copied,
    )


def _load_star_schema(
    silver: Table,
    gold: Gold,
    target: PublishTarget | None,
    fact_name: str,
    dimension_names: Sequence[str],
    build: FactBuilder,
) -> int:
    source = silver.snapshot()
    fact_table = gold.table(fact_name)
    if not source.folders:
        logger.warning("silver is empty, so gold is left as it is")
        return 0
    rows_written = 0
    fact_snapshot = fact_table.snapshot()
    is_order_fact = fact_name == ORDER_FACT
    if (
        processed_version := get_processed_version(fact_snapshot, source)
    ) < source.version:
        changed_days = get_changed_partitions(source, processed_version)
        orders = source.read(source.folders_of(changed_days))
        unchanged_days = source.partitions - changed_days
        tasks = [
            partial(refresh_dimensions, orders, gold, dimension_names, unchanged_days)
        ]
        if is_order_fact:
            tasks.append(partial(require_unique, orders, ["order_number"]))
        if is_order_fact and unchanged_days:
            unchanged_df = fact_snapshot.read(fact_snapshot.folders_of(unchanged_days))
            tasks.append(partial(require_new, orders, unchanged_df, "order_number"))
        with work_scope():
            run_concurrently(gold.spark, *tasks)
        transform = partial(fact_rows, build, gold)
        rows_written = refresh_partitions(
            source, fact_table, transform, rebalance=not is_order_fact
        ).rows_written
    logger.info("wrote %d rows to %s", rows_written, fact_table.location)
    publish_gold(gold, [*dimension_names, fact_name], target)
    return rows_written


def _now() -> datetime:
    return datetime.now(timezone.utc)
