"""Shared building blocks over orders and order lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.schemas import UNCOUNTED_ORDER_STATUSES

LINES_PER_TASK = 500_000  # order lines that one task joins and frees of copies


def is_counted_status(status: Column | str = "order_status") -> Column:
    """A counted order has a status that is not null and not exactly cancelled or
    refunded; off-domain spellings count."""
    s = F.col(status) if isinstance(status, str) else status
    return s.isNotNull() & ~s.isin(*UNCOUNTED_ORDER_STATUSES)


def counted_orders(orders: DataFrame) -> DataFrame:
    """Distinct counted orders.

    Rows sharing an order_id are identical copies, so the status filter runs
    first (pushed to the scan) and the copies collapse with a map-side partial
    de-duplication before the one shuffle on ``order_id``.
    """
    return orders.filter(is_counted_status()).dropDuplicates(["order_id"])


def distinct_lines(order_items: DataFrame) -> DataFrame:
    """One row per order_item_id (rows sharing it are identical copies)."""
    return order_items.dropDuplicates(["order_item_id"])


def line_total(quantity: Column | str = "quantity",
               unit_price: Column | str = "unit_price",
               discount: Column | str = "discount_amount") -> Column:
    """quantity x unit_price - discount_amount, exact in cents; NULL when the
    discount is NULL; may be zero or negative."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(unit_price) if isinstance(unit_price, str) else unit_price
    d = F.col(discount) if isinstance(discount, str) else discount
    return q * p - d


def lines_of_counted_orders(order_items: DataFrame, orders: DataFrame,
                            order_columns: list[str]) -> DataFrame:
    """Distinct order lines whose order is counted, with ``order_columns`` of the order.

    The join shuffles both sides on ``order_id``; de-duplicating lines on
    ``(order_id, order_item_id)`` afterwards reuses that partitioning (copies of
    a line share its order), so removing copies costs no extra exchange.  Many
    lines are dealt to as many tasks as keep each at ``LINES_PER_TASK``: merged by
    bytes, narrow lines would fill a task's memory.
    """
    parts = order_items.count() // LINES_PER_TASK + 1
    if parts > 1:
        order_items = order_items.repartition(parts, "order_id")
        orders = orders.filter(is_counted_status()).repartition(parts, "order_id")
    counted = counted_orders(orders).select("order_id", *order_columns)
    return (order_items.join(counted, "order_id", "inner")
            .dropDuplicates(["order_id", "order_item_id"]))


def local_date(ts: Column | str, tz: str = "UTC") -> Column:
    """Calendar date of an instant in time zone ``tz``, whatever the session zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(F.convert_timezone(None, F.lit(tz), c.cast("timestamp_ntz")))
