"""Dashboard metrics computed only from the published files, as in an external warehouse.

This module does not import the publisher, so it serves as a reference reader for other engines.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns used by the dashboard, with each table's key listed first.
FACT_SCHEMA = (
    "date_key int, asset_key int, fiat_key int, status_key int, trade_type string, "
    "amount decimal(18,8), total_price decimal(18,2), commission decimal(18,8)"
)
DIMENSION_SCHEMAS = {
    "dim_date": "date_key int, full_date date, is_weekend boolean",
    "dim_asset": "asset_key int, asset_code string, is_stablecoin boolean",
    "dim_fiat": "fiat_key int, fiat_code string, is_local boolean",
    "dim_order_status": "status_key int, status_category string",
}


def read_release(spark: SparkSession, base_path: str) -> dict[str, DataFrame]:
    """Read the order fact table and its dimensions from the latest release, which must exist."""
    manifests = spark.read.text(f"{base_path}/releases/*/fact_trades.txt").inputFiles()
    latest_release = max(path.split("/")[-2] for path in manifests)

    def read_table(name: str, schema: str) -> DataFrame:
        files = spark.read.text(
            f"{base_path}/releases/{latest_release}/{name}.txt"
        ).collect()
        return spark.read.schema(schema).parquet(
            *(f"{base_path}/{path}" for (path,) in files)
        )

    schemas = DIMENSION_SCHEMAS | {"fact_trades": FACT_SCHEMA}
    return {name: read_table(name, schema) for name, schema in schemas.items()}


def compute_dashboard_metrics(tables: dict[str, DataFrame]) -> DataFrame:
    """Aggregate orders, volume, value and commission by date, market, status category and side.

    The fact table is pre-aggregated by its keys, so only the totals are joined to the dimensions.
    """
    measures = {
        "volume": "amount",
        "total_value": "total_price",
        "total_commission": "commission",
    }
    join_keys = [schema.split()[0] for schema in DIMENSION_SCHEMAS.values()]
    totals = (
        tables["fact_trades"]
        .groupBy(*join_keys, "trade_type")
        .agg(
            F.count("*").alias("order_count"),
            *(F.sum(col).alias(name) for name, col in measures.items()),
        )
    )
    dtypes = dict(totals.dtypes)
    for name, key in zip(DIMENSION_SCHEMAS, join_keys, strict=True):
        totals = totals.join(tables[name], key, "left")
    group_cols = [
        "full_date",
        "asset_code",
        "fiat_code",
        "status_category",
        "trade_type",
    ]
    return totals.groupBy(*group_cols, "is_weekend", "is_stablecoin", "is_local").agg(
        *(
            F.coalesce(F.sum(c), F.lit(0)).cast(dtypes[c]).alias(c)
            for c in ("order_count", *measures)
        )
    )
