"""Parsing, arithmetic and formatting for the decimal strings in trade records."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, DoubleType, FloatType

from peerlake.schemas import INTEGER, LEDGER_DECIMAL_TYPE, TEXT

UNSCALED_TYPE = "decimal(38,0)"

_MANTISSA_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_DECIMAL_PATTERN = rf"\A *{_MANTISSA_PATTERN}(?:[eE][+-]?[0-9]++)? *\z"
# An extreme exponent must not reach a decimal cast, which would expand it digit by digit.
_CASTABLE_PATTERN = rf"\A *{_MANTISSA_PATTERN}(?:[eE][+-]?0*[0-9]{{1,4}})? *\z"


def is_decimal_text(text: Column) -> Column:
    """Return whether text is an ASCII decimal; sign, point, exponent and outer spaces are optional."""
    return text.rlike(_DECIMAL_PATTERN)


def parse_decimal(text: Column, decimal_type: DecimalType) -> Column:
    """Parse text as `decimal_type`, rounding half away from zero; null if invalid or on overflow."""
    is_zero = is_decimal_text(text) & (text.try_cast("double") == 0)
    return F.coalesce(
        F.when(text.rlike(_CASTABLE_PATTERN), text.try_cast(decimal_type)),
        F.when(is_zero, F.lit(0).cast(decimal_type)),
    )


def truncate_to_long(value: Column, source_type: DataType) -> Column:
    """Truncate a number or decimal string to a bigint; null if invalid or on overflow."""
    if source_type == TEXT:
        value = parse_decimal(value, DecimalType(38, 18))
    elif isinstance(source_type, FloatType | DoubleType):
        value = F.when(value < 2.0**63, value)
    return value.try_cast(INTEGER)


def decimal_places(text: Column) -> Column:
    """Return the minimum scale that represents a decimal string exactly; at most 0 for integers."""
    mantissa = F.regexp_extract(text, r"[0-9.]+", 0)
    digits = F.replace(mantissa, F.lit("."))
    significant = F.rtrim(digits, F.lit("0"))
    fraction_length = F.length(F.split_part(mantissa, F.lit("."), F.lit(2)))
    exponent = F.coalesce(
        F.regexp_substr(text, F.lit(r"(?<=[eE])\S+")).cast("double"), F.lit(0)
    )
    trailing_zeros = F.length(digits) - F.length(significant)
    return F.when(significant == "", 0).otherwise(
        fraction_length - trailing_zeros - exponent
    )


def to_unscaled(value: Column) -> Column:
    """Convert a decimal(38,8) to its unscaled integer value, as UNSCALED_TYPE.

    Spark reduces the scale of a 38-digit sum or difference by one to make room for the carry.
    Unscaled values have scale 0, so they add and subtract exactly over the full range.
    """
    return F.replace(to_plain_string(value.cast(LEDGER_DECIMAL_TYPE)), F.lit(".")).cast(
        UNSCALED_TYPE
    )


def from_unscaled(unscaled: Column) -> Column:
    """Convert an unscaled value back to a decimal(38,8); the inverse of `to_unscaled`."""
    return F.concat(
        to_plain_string(unscaled), F.lit(f"e-{LEDGER_DECIMAL_TYPE.scale}")
    ).cast(LEDGER_DECIMAL_TYPE)


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def exceeds_threshold(ratio: Column, threshold: float) -> Column:
    """Return whether a double exceeds `threshold` by more than a floating-point tolerance."""
    return ratio > threshold + 1e-13


def to_plain_string(value: Column) -> Column:
    """Format a decimal at full scale without scientific notation, regardless of ANSI mode."""
    return value.try_cast("string")


def format_decimal(text: Column, pattern: str) -> Column:
    """Format a decimal string with a DecimalFormat pattern, rounding half to even; null if invalid.

    The string is parsed at the largest scale its magnitude allows, to avoid double rounding.
    Values beyond 38 digits fall back to the nearest double.
    """

    def format_number(number: Column) -> Column:
        return F.call_function("format_number", number, F.lit(pattern))

    candidates = [
        format_number(text.try_cast(f"decimal(38,{scale})")) for scale in (26, 12, 8, 0)
    ]
    as_double = text.try_cast("double")
    return F.coalesce(
        F.when(text.rlike(_CASTABLE_PATTERN), F.coalesce(*candidates)),
        F.when(
            is_decimal_text(text) & (F.abs(as_double) < float("inf")),
            format_number(as_double),
        ),
    )
