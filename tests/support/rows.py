"""Input row factories with defaults, so tests only specify the relevant fields.

All trades, names, reviews and messages are synthetic.
"""

import json
from collections.abc import Iterable
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from peerlake.functions.clock import LOCAL_ZONE
from peerlake.schemas import NUMERIC_COLUMNS
from peerlake.sources.inputs import INPUT_SCHEMAS, input_path


def local_ms(local_time: str) -> int:
    """Convert an ISO timestamp in the trading desk's time zone to epoch milliseconds."""
    return round(
        datetime.fromisoformat(local_time).replace(tzinfo=LOCAL_ZONE).timestamp() * 1000
    )


def trade(
    order_number: str | None, order_status: str | None = "COMPLETED", **changes
) -> dict:
    return {
        "order_number": order_number,
        "adv_no": "advert-1",
        "trade_type": "BUY",
        "asset": "USDT",
        "fiat": "VND",
        "fiat_symbol": "₫",
        "amount": "10",
        "total_price": "250000",
        "unit_price": "25000",
        "order_status": order_status,
        "create_time": local_ms("2025-01-10 12:00"),
        "commission": "0.01",
        "counter_part_nick_name": "trader",
        "advertisement_role": "MAKER",
    } | changes


def landed_trade(
    order_number: str | None, status: str | None, batch_day: int, **changes
) -> dict:
    """Build a landing trade whose batch ID falls on the given day of January 2025."""
    return trade(
        order_number, status, batch_id=f"2025-01-{batch_day:02d}T01-00-00", **changes
    )


def ledger_trade(
    order_number: str, status: str | None = "COMPLETED", **changes
) -> dict:
    row = trade(order_number, status, **changes)
    return row | {name: row[name] and Decimal(row[name]) for name in NUMERIC_COLUMNS}


def fetch_run(run_id: int, started_at: str = "2025-01-10 10:00", **changes) -> dict:
    return {
        "run_id": run_id,
        "started_at": datetime.fromisoformat(started_at),
    } | changes


def page(
    run_id: int, *records: dict, page_no: int = 1, code: str | None = "000000"
) -> dict:
    return {
        "run_id": run_id,
        "page_no": page_no,
        "response_code": code,
        "records": list(records),
    }


def review(
    review_id: str | None, text: str | None, sentiment: str | None, **changes
) -> dict:
    return {
        "review_id": review_id,
        "product_id": "product-1",
        "user_id": "user-1",
        "review": text,
        "is_deleted": False,
        "source": "web",
        "sentiment": sentiment,
    } | changes


def message(
    message_id: int, payload: str | None, arrived_at: str = "2025-01-10 06:00"
) -> dict:
    return {
        "message_id": message_id,
        "arrived_at": datetime.fromisoformat(arrived_at),
        "message_key": None,
        "payload": payload,
    }


def change_event(message_id: int, op: str | None, row: object, **metadata) -> dict:
    """Build a CDC event, deriving `lsn` and `ts_ms` from `message_id` unless provided."""
    envelope = {
        "op": op,
        "before": row if op == "d" else None,
        "after": None if op == "d" else row,
        "source": {"lsn": metadata.get("lsn", message_id)},
        "ts_ms": metadata.get(
            "ts_ms", local_ms("2025-01-10 12:00") + 1000 * message_id
        ),
    }
    return message(message_id, json.dumps(envelope))


def csv_lines(**files: list[str | None]) -> list[dict]:
    """Build one row per CSV record, prepending a header to each file."""
    lines = [
        {"file_name": name, "line_no": line_no, "csv_record": record}
        for name, records in files.items()
        for line_no, record in enumerate(["header", *records])
    ]
    return [line | {"line_id": line_id} for line_id, line in enumerate(lines)]


def arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def frame(spark: SparkSession, schema: StructType, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows), schema).coalesce(2)


def table(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema such as "key string, value int"."""
    schema = StructType.fromDDL(schema_ddl)
    return frame(
        spark,
        schema,
        (dict(zip(schema.fieldNames(), row, strict=True)) for row in rows),
    )


def input_frame(spark: SparkSession, table_name: str, *rows: dict) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return frame(spark, INPUT_SCHEMAS[table_name], rows)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to `data_dir` and return its path. Omitted tables are empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), input_path(data_dir, name)
        )
    return str(data_dir)
