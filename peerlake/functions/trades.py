"""Column expressions for trades, shared by the batch and streaming jobs."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from peerlake.functions.numbers import parse_decimal
from peerlake.schemas import LEDGER_DECIMAL_TYPE, NUMERIC_COLUMNS, SILVER_DECIMAL_TYPES

BUY = "BUY"
SELL = "SELL"
LOCAL_FIAT = "vnd"
STABLECOIN = "usdt"
MARKET_COLUMNS = ("asset", "fiat")
COUNTERPARTY_COLUMN = "counter_part_nick_name"

MAX_CODE_LENGTH = 16

_FOUR_DECIMALS_PATTERN = r"\A(?:[0-9]{1,29}+(?:\.[0-9]*+)?;){4}\z"


def is_side(side: str) -> Column:
    """Return whether trade_type exactly matches the given side."""
    return F.col("trade_type") == side


def normalize_market_codes() -> dict[str, Column]:
    """Lowercase asset and fiat. Whitespace is not trimmed, so padded codes remain distinct."""
    return {name: F.lower(name) for name in MARKET_COLUMNS}


def normalize_silver_columns() -> dict[str, Column]:
    """Normalize the case of codes and parse the four numeric strings to their silver types."""
    decimals = {
        name: parse_decimal(F.col(name), dtype)
        for name, dtype in SILVER_DECIMAL_TYPES.items()
    }
    return {"trade_type": F.upper("trade_type"), **normalize_market_codes(), **decimals}


def net_volume() -> Column:
    """Return the change in the desk's coin position, net of fees; 0 unless BUY or SELL."""
    amount = F.col("amount")
    commission = F.col("commission")
    return (
        F.when(is_side(BUY), amount - commission)
        .when(is_side(SELL), -(amount + commission))
        .otherwise(0)
    )


def counterparty() -> Column:
    """Return the counterparty name unchanged, or null if it is empty."""
    return F.nullif(F.col(COUNTERPARTY_COLUMN), F.lit(""))


def coalesce_epoch_ms(*epoch_ms: Column) -> Column:
    """Return the first non-null, nonzero timestamp; producers write 0 for an unset time."""
    return F.coalesce(*(F.when(ts != 0, ts) for ts in epoch_ms))


def parse_ledger_number(col_name: str) -> Column:
    """Parse a string column to the ledger decimal type; null if malformed or on overflow."""
    return parse_decimal(F.col(col_name), LEDGER_DECIMAL_TYPE)


def parse_ledger_numbers() -> dict[str, Column]:
    """Parse all four numeric string columns to the ledger decimal type."""
    return {name: parse_ledger_number(name) for name in NUMERIC_COLUMNS}


def parse_ledger_numbers_or_zero(
    blank_values: Sequence[str] = ("",)
) -> dict[str, Column]:
    """Like `parse_ledger_numbers`, but nulls and `blank_values` become 0."""
    return {
        name: _parse_number_or_zero(F.col(name), blank_values)
        for name in NUMERIC_COLUMNS
    }


def find_ledger_violations(blank_values: Sequence[str] = ("",)) -> Column:
    """Return an unparsed trade's ledger constraint violations, comma-separated; empty if valid."""
    numbers = F.transform(
        F.array(*NUMERIC_COLUMNS), lambda x: _parse_number_or_zero(x, blank_values)
    )
    numeric_violations = F.array(
        F.when(F.exists(numbers, F.isnull), "bad_number"),
        F.when(F.array_min(numbers) < 0, "negative_number"),
    )
    # Fast path: a single regex validates nearly every row, which skips the four casts.
    numeric_text = F.concat(*(F.concat(name, F.lit(";")) for name in NUMERIC_COLUMNS))
    longest_code_length = F.greatest(
        *(F.length(name) for name in (*MARKET_COLUMNS, "fiat_symbol"))
    )
    return F.concat_ws(
        ",",
        F.when(F.col("order_number").isNull(), "missing_key"),
        F.when(~F.col("trade_type").isin(BUY, SELL), "bad_trade_type"),
        F.when(numeric_text.rlike(_FOUR_DECIMALS_PATTERN), None).otherwise(
            numeric_violations
        ),
        F.when(longest_code_length > MAX_CODE_LENGTH, "too_long"),
    )


def _parse_number_or_zero(text: Column, blank_values: Sequence[str]) -> Column:
    is_blank = text.isNull() | text.isin(*blank_values)
    return F.when(is_blank, 0).otherwise(parse_decimal(text, LEDGER_DECIMAL_TYPE))
