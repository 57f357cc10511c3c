"""The four dimensions of the gold star schema."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlake.functions.clock import date_key, is_weekend
from peerlake.functions.statuses import STATUSES
from peerlake.functions.trades import LOCAL_FIAT, STABLECOIN
from peerlake.operators.frames import create_literal_df
from peerlake.operators.surrogate_keys import assign_surrogate_keys
from peerlake.schemas import STATUS

LOCAL_SYMBOL = "₫"
OTHER_SYMBOL = "$"


def build_status_dimension(spark: SparkSession) -> DataFrame:
    """Build the static order status dimension."""
    return create_literal_df(spark, STATUS, STATUSES)


def build_date_dimension(orders_df: DataFrame) -> DataFrame:
    """Build the date dimension from distinct trade dates, using ISO weeks and English names."""
    full_date = F.col("full_date")
    dates_df = (
        orders_df.select(F.col("trade_date").alias("full_date"))
        .where(full_date.isNotNull())
        .distinct()
    )
    return dates_df.withColumns(
        {
            "date_key": date_key(full_date),
            "day_of_week": F.dayofweek(full_date),
            "day_name": F.date_format(full_date, "EEEE"),
            "week_of_year": F.weekofyear(full_date),
            "month": F.month(full_date),
            "month_name": F.date_format(full_date, "MMMM"),
            "quarter": F.quarter(full_date),
            "year": F.year(full_date),
            "is_weekend": is_weekend(F.dayofweek(full_date)),
            "fiscal_year": F.year(full_date),
        }
    )


def build_asset_dimension(
    orders_df: DataFrame, existing_df: DataFrame | None, run_time: datetime
) -> DataFrame:
    """Append new assets with the next surrogate keys, leaving existing rows unchanged."""
    code = F.col("asset_code")
    codes_df = orders_df.select(F.col("asset").alias("asset_code"))
    new_df = assign_surrogate_keys(
        codes_df, existing_df, "asset_code", "asset_key"
    ).withColumns(
        {
            "asset_name": code,
            "is_stablecoin": code == STABLECOIN,
            "created_at": F.lit(run_time),
        }
    )
    return new_df if existing_df is None else existing_df.unionByName(new_df)


def build_fiat_dimension(
    orders_df: DataFrame, existing_df: DataFrame | None
) -> DataFrame:
    """Append new fiat currencies with the next surrogate keys, leaving existing rows unchanged."""
    code = F.col("fiat_code")
    codes_df = orders_df.select(F.col("fiat").alias("fiat_code"))
    new_df = assign_surrogate_keys(
        codes_df, existing_df, "fiat_code", "fiat_key"
    ).withColumns(
        {
            "fiat_name": code,
            "currency_symbol": F.when(code == LOCAL_FIAT, LOCAL_SYMBOL).otherwise(
                OTHER_SYMBOL
            ),
            "is_local": code == LOCAL_FIAT,
        }
    )
    return new_df if existing_df is None else existing_df.unionByName(new_df)
