"""Reports and models on trading, counterparties and inventory."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlake.functions.clock import LOCAL_ZONE, SECOND_MS
from peerlake.models.cancel_risk import CancelRiskModel, area_under_roc, was_cancelled
from peerlake.models.segments import describe_segments, segment_counterparties
from peerlake.queries import _inputs as inputs
from peerlake.reports import (
    counterparties,
    dashboards,
    estimates,
    inventory,
    ledger,
    markets,
)
from peerlake.runtime import materialize, new_work_folder
from peerlake.sources.files import Location
from peerlake.sources.inputs import read_input

logger = logging.getLogger(__name__)


def stats_by_trade_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the ledger's trade count and value by trade type.

    Values are summed across currencies and statuses, so this is a sanity check on a load, not a
    revenue figure.
    """
    return ledger.summarize_by_trade_type(inputs.ledger(spark, data_dir))


def stats_by_asset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the ledger's trade count and amount by asset, most traded first.

    Asset codes are not normalized, so spelling variants appear as separate rows.
    """
    return ledger.summarize_by_asset(inputs.ledger(spark, data_dir))


def top_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most traded assets.

    Assets are ranked by trade count, regardless of status.
    """
    return ledger.get_top_assets(inputs.ledger(spark, data_dir))


def latest_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most recent trades.

    A quick way to see whether ingestion is still running.
    """
    return ledger.get_latest_trades(inputs.ledger(spark, data_dir))


def ledger_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ledger's row count and date coverage.

    Always returns one row. An old last_date indicates a stale load; missing_days indicates gaps.
    """
    return ledger.compute_date_coverage(inputs.ledger(spark, data_dir))


def weekday_hour_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders and completions by local weekday and hour.

    Returns a row for each of the 168 hours of the week, for planning desk staffing.
    """
    return ledger.summarize_by_hour_of_week(inputs.ledger(spark, data_dir))


def buy_sell_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare buy and sell activity by month and market.

    Returns one row per side with completed orders: their volume, value, fees and share of the
    market's orders.
    """
    return dashboards.summarize_sides_by_month(inputs.completed_orders(spark, data_dir))


def local_stablecoin_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and cumulative local-currency value and stablecoin volume.

    These are the desk's two main KPIs, based on completed orders. The last row holds the grand
    totals.
    """
    return dashboards.compute_volume_kpis(inputs.completed_orders(spark, data_dir))


def volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up totals per fiat currency: overall, and by year, quarter and month.

    `grain` identifies each row's aggregation level. Counterparties are counted separately at each
    level because distinct counts are not additive.
    """
    return dashboards.summarize_by_period(inputs.orders(spark, data_dir))


def weekly_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each week's orders by status category.

    The shares show success and failure rates over time. Unknown statuses have a null category.
    """
    return dashboards.compute_weekly_status_mix(inputs.orders(spark, data_dir))


def asset_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the desk's running position in each asset.

    Returns one row per completed order, with the running coin balance net of fees. The balance
    starts at 0, so it can be negative.
    """
    return inventory.compute_holdings(inputs.completed_orders(spark, data_dir))


def fifo_sale_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sale's FIFO cost basis and proceeds.

    Within a market, the n-th coin sold is matched to the n-th coin bought. Coins sold in excess of
    total purchases stay unmatched, and fees are excluded.
    """
    return inventory.compute_fifo_costs(inputs.ledger(spark, data_dir))


def realised_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly realised profit per market.

    Aggregates `fifo_sale_costs` by sale month, in the market's own currency.
    """
    return inventory.compute_monthly_profit(inputs.ledger(spark, data_dir))


def moving_average_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily inventory and moving average cost per market.

    Values inventory without tracking lots. Sales in excess of inventory appear as `uncovered`.
    """
    return inventory.compute_average_costs(inputs.ledger(spark, data_dir))


def spread_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market's buy and sell prices over a trailing 7-day window.

    Prices are weighted by amount. A sell_buy_ratio above 1 means a positive margin for the desk.
    The window smooths out days with few trades.
    """
    return markets.compute_trailing_spreads(inputs.ledger(spark, data_dir))


def market_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily open, high, low and close (OHLC) prices per market.

    Uses completed trades only. The weighted price and the volume are included for charting.
    """
    return markets.compute_daily_candles(inputs.ledger(spark, data_dir))


def counterparty_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counterparty retention by monthly cohort.

    Returns one row per cohort month and later month in which any cohort member completed a trade.
    """
    return counterparties.compute_cohort_retention(inputs.ledger(spark, data_dir))


def counterparty_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a profile of each counterparty.

    Includes orders, completions, cancellations, local-currency value, active days and most traded
    asset, to help assess trading partners. Names are matched exactly.
    """
    return counterparties.build_counterparty_profiles(inputs.orders(spark, data_dir))


def top_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten counterparties per month and fiat currency.

    They are ranked by completed value; value_share shows how much the desk depends on each.
    """
    return counterparties.rank_counterparties_by_month(inputs.ledger(spark, data_dir))


def advert_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize order activity and fees per advert.

    Returns one row per advert, asset and role, with its completion rate and repeat counterparties.
    """
    return counterparties.summarize_adverts(inputs.ledger(spark, data_dir))


def approx_monthly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders, counterparties and adverts per month and asset.

    Sketches are unaffected by duplicates, so this runs directly on landing data without building
    silver. The standard error is under 1%.
    """
    return estimates.monthly_reach(inputs.read_landed_trades(spark, data_dir))


def approx_rolling_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active counterparties.

    Returns one row per trading day, over windows of 1, 7 and 30 calendar days ending on that day.
    """
    return estimates.active_counterparties(inputs.read_landed_trades(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value quantiles per fiat currency and side.

    These help set advert limits. Each quantile is an actual order value, within 0.1% of the target
    rank.
    """
    return estimates.estimate_order_value_quantiles(inputs.ledger(spark, data_dir))


def approx_frequent_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find counterparties that account for at least 1% of landed trades.

    A frequent-items sketch finds the candidates, which are then counted exactly.
    """
    return estimates.find_frequent_counterparties(
        inputs.read_landed_trades(spark, data_dir)
    )


def approx_change_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the trade topic's lag per day.

    This is a lower bound on alert latency. The quantiles are approximate; the counts and the
    maximum are exact.
    """
    return estimates.estimate_change_lag(read_input(spark, data_dir, "trade_changes"))


def order_cancel_risk(
    spark: SparkSession,
    data_dir: str,
    since: datetime = datetime(2025, 2, 1, tzinfo=LOCAL_ZONE),
) -> DataFrame:
    """Score cancellation risk for orders from `since` onward, training only on earlier orders.

    `cancelled` is the actual outcome, where known. The model is saved, and its area under the ROC
    curve is logged.
    """
    orders = inputs.ledger(spark, data_dir)
    is_holdout = F.col("create_time") >= int(since.timestamp()) * SECOND_MS
    model_dir = Location(spark, new_work_folder(spark, "cancel-risk"))
    model = CancelRiskModel.train(orders.where(~is_holdout), model_dir)
    predictions = model.score(orders.where(is_holdout))
    scored = materialize(
        predictions.select("order_number", "order_status", "cancel_risk"), "risks"
    )
    logger.info(
        "area under the ROC curve on the newer orders: %s", area_under_roc(scored)
    )
    return scored.select(
        "order_number", was_cancelled().alias("cancelled"), "cancel_risk"
    )


def counterparty_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster counterparties into five segments by trading behaviour.

    The features are trade frequency, buy share and completion rate. Each segment's size and
    centroid are logged.
    """
    segmented = segment_counterparties(inputs.ledger(spark, data_dir))
    for segment in describe_segments(segmented).collect():
        logger.info("counterparty segment: %s", segment.asDict())
    return segmented.drop("point")
