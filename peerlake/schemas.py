"""Schema definitions for the input datasets."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

TEXT = StringType()
INTEGER = LongType()
UTC_TIME = TimestampNTZType()


def build_struct(*bases: StructType, **fields: DataType) -> StructType:
    """Build a StructType from `bases`, then `fields`; a repeated name overrides the earlier type."""
    base_fields = {field.name: field.dataType for base in bases for field in base}
    return StructType(
        [StructField(name, dtype) for name, dtype in (base_fields | fields).items()]
    )


# Raw trade from the exchange: numeric fields are strings and create_time is epoch milliseconds.
TRADE_SCHEMA = build_struct(
    order_number=TEXT,
    adv_no=TEXT,
    trade_type=TEXT,
    asset=TEXT,
    fiat=TEXT,
    fiat_symbol=TEXT,
    amount=TEXT,
    total_price=TEXT,
    unit_price=TEXT,
    order_status=TEXT,
    create_time=INTEGER,
    commission=TEXT,
    counter_part_nick_name=TEXT,
    advertisement_role=TEXT,
)
TRADE_COLUMNS = tuple(TRADE_SCHEMA.fieldNames())

# Numeric trade columns have per-column decimal types in silver and share one type in the ledger.
SILVER_DECIMAL_TYPES = {
    "amount": DecimalType(18, 8),
    "total_price": DecimalType(18, 2),
    "unit_price": DecimalType(18, 2),
    "commission": DecimalType(18, 8),
}
NUMERIC_COLUMNS = tuple(SILVER_DECIMAL_TYPES)
LEDGER_DECIMAL_TYPE = DecimalType(38, 8)

# Placeholder for missing numeric values in landing files.
MISSING_NUMBER_SENTINEL = "None"

FETCH_RUN = build_struct(
    run_id=INTEGER, started_at=UTC_TIME, fetch_mode=TEXT, start_date=TEXT, end_date=TEXT
)
FETCH_PAGE = build_struct(
    run_id=INTEGER, page_no=INTEGER, response_code=TEXT, records=ArrayType(TRADE_SCHEMA)
)
BATCHED_TRADE = build_struct(TRADE_SCHEMA, batch_id=TEXT)
# run_id identifies the fetch run that landed the row; other producers omit it.
LANDED_TRADE = build_struct(BATCHED_TRADE, run_id=INTEGER)
LEDGER_TRADE = build_struct(
    TRADE_SCHEMA, **dict.fromkeys(NUMERIC_COLUMNS, LEDGER_DECIMAL_TYPE)
)

REVIEW = build_struct(
    review_id=TEXT,
    created_at=UTC_TIME,
    updated_at=UTC_TIME,
    product_id=TEXT,
    user_id=TEXT,
    review=TEXT,
    is_deleted=BooleanType(),
    source=TEXT,
    sentiment=TEXT,
)
REVIEW_COLUMNS = tuple(REVIEW.fieldNames())

STATUS = build_struct(
    status_key=IntegerType(),
    status_code=TEXT,
    status_name=TEXT,
    status_category=TEXT,
    is_final_state=BooleanType(),
    priority=IntegerType(),
)
ASSET_MEMBER = build_struct(
    asset_code=TEXT,
    asset_key=IntegerType(),
    asset_name=TEXT,
    is_stablecoin=BooleanType(),
    created_at=TimestampType(),
)
FIAT_MEMBER = build_struct(
    fiat_code=TEXT,
    fiat_key=IntegerType(),
    fiat_name=TEXT,
    currency_symbol=TEXT,
    is_local=BooleanType(),
)

TOPIC_MESSAGE = build_struct(
    message_id=INTEGER, arrived_at=UTC_TIME, message_key=TEXT, payload=TEXT
)
CHAT_RESPONSE = build_struct(
    message_id=INTEGER, attempt=INTEGER, status_code=IntegerType()
)
JSON_LINE = build_struct(line_id=INTEGER, file_name=TEXT, payload=TEXT)
CSV_LINE = build_struct(
    line_id=INTEGER, file_name=TEXT, line_no=INTEGER, csv_record=TEXT
)
