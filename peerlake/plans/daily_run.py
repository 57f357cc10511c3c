"""Daily pipeline: load fetched pages into landing, bronze, silver and the published star schema."""

import logging
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from peerlake.plans.bronze import (
    bronze_rows,
    bronze_table,
    load_bronze,
    get_unloaded_runs,
)
from peerlake.plans.gold import Gold, load_order_fact
from peerlake.plans.ingest import ingest
from peerlake.plans.silver import load_silver, build_silver_orders, silver_table
from peerlake.sources.landing import LandingZone
from peerlake.sources.releases import PublishTarget

logger = logging.getLogger(__name__)


class Lake:
    """The batch pipeline's layers, at their default paths under one root directory."""

    def __init__(self, spark: SparkSession, folder: object):
        self.landing = LandingZone(spark, f"{folder}/_landing")
        self.bronze = bronze_table(spark, f"{folder}/bronze")
        self.silver = silver_table(spark, f"{folder}/silver")
        self.gold = Gold(spark, f"{folder}/gold")

    def bronze_rows(self) -> DataFrame:
        """Read the bronze table, or return an empty DataFrame before its first load."""
        return (
            self.bronze.read()
            if self.bronze.exists()
            else bronze_rows(self.landing.read([]))
        )

    def orders(self) -> DataFrame:
        """Read the silver table, or return an empty DataFrame before its first load."""
        return (
            self.silver.read()
            if self.silver.exists()
            else build_silver_orders(self.landing.read([]))
        )


def run_daily(
    runs_df: DataFrame,
    pages_df: DataFrame,
    lake: Lake,
    target: PublishTarget | None = None,
    cleanup_mode: str = "delete",
    retry_pause_seconds: float = 180,
) -> dict[str, int]:
    """Process new fetch runs through all four stages and return the row count written by each.

    Each stage reads only the previous stage's persisted output and resumes from its own table's
    commit metadata, so the job can be restarted after an interruption at any point. A failed stage
    is retried once; a second failure aborts the job.
    """
    stages = {
        "landing": lambda: ingest(
            get_unloaded_runs(runs_df, lake.bronze), pages_df, lake.landing
        ).rows,
        "bronze": lambda: load_bronze(lake.landing, lake.bronze, cleanup_mode).rows,
        "silver": lambda: load_silver(lake.bronze, lake.silver).rows,
        "gold": lambda: load_order_fact(lake.silver, lake.gold, target),
    }
    row_counts = {
        name: _retry_once(name, stage, retry_pause_seconds)
        for name, stage in stages.items()
    }
    logger.info("daily run wrote %s", row_counts)
    return row_counts


def _retry_once(name: str, stage: Callable[[], int], delay_seconds: float) -> int:
    try:
        return stage()
    except Exception:
        logger.exception(
            "stage %s failed and is tried again in %g seconds", name, delay_seconds
        )
    time.sleep(delay_seconds)
    return stage()
