"""Read-only reports and audits over the lake's stored tables."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlake.plans import gold
from peerlake.plans.daily_run import Lake
from peerlake.plans.facts import with_status_key
from peerlake.plans.silver import build_silver_orders
from peerlake.reports import audits, counterparties, dashboards, inventory
from peerlake.reports.published import compute_dashboard_metrics


def row_counts(lake: Lake) -> DataFrame:
    """Count rows per trade date in landing (with its archive), bronze, silver and both facts."""
    landed = lake.landing.read().union(lake.landing.processed.read())
    gold_tables = lake.gold.star()
    facts = gold_tables[gold.ORDER_FACT], gold_tables[gold.DAILY_FACT]
    return audits.count_rows_per_layer(
        landed, lake.bronze_rows(), lake.orders(), *facts
    )


def key_check(lake: Lake) -> DataFrame:
    """Check that each order fact foreign key resolves to the order's date or code in silver."""
    gold_tables = lake.gold.star()
    links = [
        audits.DimensionLink(gold_tables[name], *columns)
        for name, columns in gold.DIMENSION_LINKS.items()
    ]
    return audits.check_referential_integrity(
        gold_tables[gold.ORDER_FACT], lake.orders(), links
    )


def layer_drift(lake: Lake) -> DataFrame:
    """Return orders that are missing, extra or stale in silver or gold.

    Each layer is compared with a rebuild from its stored upstream layer.
    """
    orders = lake.orders()
    date_key = F.col("date_key")
    trade_date = F.make_date(
        F.floor(date_key / 10_000), F.floor(date_key / 100) % 100, date_key % 100
    )
    fact = lake.gold.star()[gold.ORDER_FACT].withColumn("trade_date", trade_date)
    silver_drift = _detect_drift(
        "silver", orders, build_silver_orders(lake.bronze_rows()), "order_status"
    )
    return silver_drift.union(
        _detect_drift("gold", fact, with_status_key(orders), "status_key")
    )


def _detect_drift(
    layer: str, stored: DataFrame, expected: DataFrame, status_col: str
) -> DataFrame:
    def pack_fields(df: DataFrame, name: str) -> DataFrame:
        compared_fields = F.struct(
            "trade_date", "amount", "total_price", "commission", status_col
        )
        return df.select("order_number", compared_fields.alias(name))

    def get_field_pair(field: str, suffix: str) -> list[Column]:
        return [
            F.col(name)[field].alias(f"{name}_{suffix}")
            for name in ("stored", "expected")
        ]

    finding = (
        F.when(F.col("stored").isNull(), "missing")
        .when(F.col("expected").isNull(), "extra")
        .when(F.col("stored") != F.col("expected"), "differs")
    )
    joined = pack_fields(stored, "stored").join(
        pack_fields(expected, "expected"), "order_number", "full"
    )
    return joined.where(finding.isNotNull()).select(
        F.lit(layer).alias("layer"),
        "order_number",
        finding.alias("finding"),
        *get_field_pair("trade_date", "date"),
        *get_field_pair("amount", "amount"),
    )


REPORTS: dict[str, Callable[[Lake], DataFrame]] = {
    "layer-drift": layer_drift,
    "row-counts": row_counts,
    "key-check": key_check,
    "late-arrivals": lambda lake: audits.compute_arrival_delays(lake.bronze_rows()),
    "masked-cancellations": lambda lake: audits.find_masked_cancellations(
        lake.bronze_rows()
    ),
    "number-losses": lambda lake: audits.count_cast_losses(lake.bronze_rows()),
    "undated-rows": lambda lake: audits.summarize_undated_rows(lake.bronze_rows()),
    "unmapped-statuses": lambda lake: audits.find_unknown_statuses(lake.bronze_rows()),
    "dashboard": lambda lake: compute_dashboard_metrics(lake.gold.star()),
    "buy-sell": lambda lake: dashboards.summarize_sides_by_month(lake.orders()),
    "headline-volumes": lambda lake: dashboards.compute_volume_kpis(lake.orders()),
    "volume-rollup": lambda lake: dashboards.summarize_by_period(lake.orders()),
    "status-mix": lambda lake: dashboards.compute_weekly_status_mix(lake.orders()),
    "holdings": lambda lake: inventory.compute_holdings(lake.orders()),
    "counterparties": lambda lake: counterparties.build_counterparty_profiles(
        lake.orders()
    ),
}
