"""Hourly job: upsert fetched trades into the ledger, publish change events and send chat alerts."""

from pyspark.sql import DataFrame

from peerlake.plans.upsert import publish_changes, upsert_runs
from peerlake.sources.files import Location
from peerlake.sources.table import Table
from peerlake.sources.topic import read_file_topic
from peerlake.streaming.alerts import TradeAlerts


def run_hourly(
    runs: DataFrame,
    pages: DataFrame,
    ledger: Table,
    topic_dir: str,
    alerts: TradeAlerts,
) -> dict[str, int]:
    """Upsert new runs, publish the changes and send alerts. Returns trade counts by outcome.

    Each step resumes any work left unfinished by an interrupted run.
    """
    counts = upsert_runs(runs, pages, ledger)
    topic = Location(ledger.spark, topic_dir)
    publish_changes(ledger, topic)
    alerts.run(read_file_topic(ledger.spark, topic, "json"))
    return counts
