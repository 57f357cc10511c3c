"""Chat alert formatting for trade changes and negative reviews."""

from collections.abc import Mapping
from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlake.functions.clock import (
    format_day_first,
    from_epoch_micros,
    local_time,
    parse_timestamp,
    to_epoch_ms,
)
from peerlake.functions.json_values import json_integer, json_text
from peerlake.functions.numbers import format_decimal
from peerlake.functions.trades import BUY, is_side

# Alert templates, icons and number formats.
TRADE_ALERT_TEMPLATE = """\
{event_icon} C2C TRADE ALERT {side_icon}
━━━━━━━━━━━━━━━━━━━━━━
📄 Order ID : {order_number}
🔁 Type     : {trade_type}
💰 Asset   : {asset}
📦 Amount  : {amount} {asset}
💵 Price   : {fiat_symbol}{unit_price}
💲 Total   : {fiat_symbol}{total_price}
💸 Fee     : {commission} {asset}
📌 Status  : {order_status}
👤 Partner : {counter_part_nick_name}
🏷️ Role    : {advertisement_role}
🕒 Time    : {create_time}
━━━━━━━━━━━━━━━━━━━━━━"""
REVIEW_ALERT_TEMPLATE = """\
🚨 Negative Review Alert 🚨
Review ID: {review_id}
Product ID: {product_id}
User ID: {user_id}
Review: {review}
Source: {source}
Sentiment: {predicted_sentiment}
Created At: {created_at}
Updated At: {updated_at}
Is Deleted: {is_deleted}"""
EVENT_ICONS = {"c": "🆕", "u": "🔄", "d": "🗑️", "r": "📸"}
OTHER_EVENT_ICON = "❓"
BUY_ICON = "🟢"
OTHER_SIDE_ICON = "🔴"
NOT_AVAILABLE = "N/A"
PRICE_PATTERN = "#,##0.00"
COIN_PATTERN = "#,##0.########"


def fill_template(template: str, values: Mapping[str, Column]) -> Column:
    """Fill each {name} from `values`, falling back to the column of that name; nulls become N/A."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if name:
            parts.append(
                F.coalesce(values.get(name, F.col(name)), F.lit(NOT_AVAILABLE))
            )
    return F.concat(*parts)


def with_trade_alert(events: DataFrame) -> DataFrame:
    """Add a `message` column. Expects `op` and the trade columns, with numbers as strings."""

    # Inlining the formatting for each column would generate a method too large for the JIT.
    def format_columns(pattern: str, *columns: str) -> Column:
        return F.transform(
            F.array(*columns), lambda text: format_decimal(text, pattern)
        )

    formatted_numbers = {
        "_coins": format_columns(COIN_PATTERN, "amount", "commission"),
        "_prices": format_columns(PRICE_PATTERN, "unit_price", "total_price"),
    }
    event_icons = [F.when(F.col("op") == op, icon) for op, icon in EVENT_ICONS.items()]
    values = {
        "event_icon": F.coalesce(*event_icons, F.lit(OTHER_EVENT_ICON)),
        "side_icon": F.when(is_side(BUY), BUY_ICON).otherwise(OTHER_SIDE_ICON),
        "fiat_symbol": F.coalesce("fiat_symbol", F.lit("")),
        "amount": F.col("_coins")[0],
        "commission": F.col("_coins")[1],
        "unit_price": F.col("_prices")[0],
        "total_price": F.col("_prices")[1],
        "create_time": format_day_first(local_time(F.col("create_time"))),
    }
    message = fill_template(TRADE_ALERT_TEMPLATE, values)
    return (
        events.withColumns(formatted_numbers)
        .withColumn("message", message)
        .drop(*formatted_numbers)
    )


def format_review_alert() -> Column:
    """Format the alert for a scored review whose created_at and updated_at are JSON variants."""
    values = {
        "created_at": _format_review_time(F.col("created_at")),
        "updated_at": _format_review_time(F.col("updated_at")),
        "is_deleted": F.when(F.col("is_deleted"), "True").when(
            ~F.col("is_deleted"), "False"
        ),
    }
    return fill_template(REVIEW_ALERT_TEMPLATE, values)


def _format_review_time(value: Column) -> Column:
    """Format epoch microseconds (in local time) or a timestamp string; pass other text through."""
    micros = json_integer(value)
    text = json_text(value)
    timestamp = F.coalesce(
        local_time(to_epoch_ms(from_epoch_micros(micros))),
        parse_timestamp(text, decimals=False),
    )
    return F.when(
        ~micros.eqNullSafe(0) & (text != ""),
        F.coalesce(format_day_first(timestamp), text),
    )
