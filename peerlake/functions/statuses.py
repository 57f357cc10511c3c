"""Order status definitions and their priorities."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Status(NamedTuple):
    """A row of the order status dimension."""

    status_key: int
    status_code: str
    status_name: str
    status_category: str
    is_final_state: bool
    priority: int


# The exchange's order statuses. In silver, an order only transitions to a higher-priority status.
STATUSES = (
    Status(1, "COMPLETED", "Completed", "Successful", True, 8),
    Status(2, "CANCELLED", "Cancelled", "Failed", True, 2),
    Status(3, "CANCELLED_BY_SYSTEM", "Cancelled by System", "Failed", True, 1),
    Status(4, "IN_APPEAL", "In Appeal", "Pending", False, 7),
    Status(5, "DISTRIBUTING", "Distributing", "Processing", False, 6),
    Status(6, "BUYER_PAYED", "Buyer Payed", "Processing", False, 5),
    Status(7, "TRADING", "Trading", "Processing", False, 4),
    Status(8, "PENDING", "Pending", "Pending", False, 3),
    Status(9, "UNKNOWN", "Unknown", "Unknown", False, 0),
)

COMPLETED = "COMPLETED"
CANCELLED = "CANCELLED"
CANCELLED_STATUSES = (CANCELLED, "CANCELLED_BY_SYSTEM")
FINAL_STATUSES = tuple(
    status.status_code for status in STATUSES if status.is_final_state
)
PRIORITIES = {status.status_code: status.priority for status in STATUSES}


def _look_up(status: Column, mapping: Mapping[str, object]) -> Column:
    lookup_map = F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))
    return F.try_element_at(lookup_map, status)


def status_priority(
    status: Column, priorities: Mapping[str, int] = PRIORITIES
) -> Column:
    """Look up a status's priority by exact match; return 0 if it is unmatched or null."""
    return F.coalesce(_look_up(status, priorities), F.lit(0))


def status_category(status: Column) -> Column:
    """Look up a status's dashboard category by exact match; return null if it is unmatched."""
    return _look_up(status, {row.status_code: row.status_category for row in STATUSES})


def is_completed() -> Column:
    """Return whether order_status is exactly COMPLETED."""
    return F.col("order_status") == COMPLETED


def order_counts() -> list[Column]:
    """Return aggregate expressions for total_orders, completed_orders and canceled_orders.

    System cancellations are excluded from canceled_orders because the trader did not initiate them.
    """
    return [
        F.count("*").alias("total_orders"),
        F.count_if(is_completed()).alias("completed_orders"),
        F.count_if(F.col("order_status") == CANCELLED).alias("canceled_orders"),
    ]
