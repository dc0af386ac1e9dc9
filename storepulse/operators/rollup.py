"""Daily partial results of sales that can be merged into any longer period."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions.decimals import money
from storepulse.functions.orders import counted_orders, local_date

SKETCH_BITS = 14  # a sketch estimates distinct customers with a standard error of 0.8 percent


def daily_sales(orders: DataFrame) -> DataFrame:
    """Counted orders per UTC day and channel: their number, revenue, latest creation and customers' sketch."""
    return counted_orders(orders).groupBy(local_date("order_date").alias("order_day"), "sales_channel").agg(
        F.count(F.lit(1)).alias("order_count"), money(F.sum("total_amount")).alias("gross_revenue"),
        F.max("created_at").alias("last_created"), F.hll_sketch_agg("customer_id", F.lit(SKETCH_BITS)).alias("customers"))


def with_new_orders(stored: DataFrame, orders: DataFrame) -> DataFrame:
    """Stored days that ``orders`` change, brought up to date.

    Refreshes follow the order of creation, so an order counts if it was created
    after all that its day and channel hold.  Orders that a stopped run has
    already added are left out.
    """
    held = stored.select(F.col("order_day").alias("day"), F.col("sales_channel").alias("channel"), "last_created")
    new = orders.join(
        held, (local_date("order_date") == F.col("day")) & F.col("sales_channel").eqNullSafe(F.col("channel")), "left"
    ).where(F.col("last_created").isNull() | (F.col("created_at") > F.col("last_created"))).select(*orders.columns)
    added = daily_sales(new)
    changed = stored.join(added.select("order_day").distinct(), "order_day", "left_semi")
    return changed.unionByName(added).groupBy("order_day", "sales_channel").agg(
        F.sum("order_count").alias("order_count"), money(F.sum("gross_revenue")).alias("gross_revenue"),
        F.max("last_created").alias("last_created"), F.hll_union_agg("customers").alias("customers"))


def monthly_sales(stored: DataFrame, since: dt.datetime) -> DataFrame:
    """Months from their stored days, with the days that hold orders created at or after ``since``."""
    return stored.groupBy(F.trunc("order_day", "month").alias("order_month"), "sales_channel").agg(
        F.sum("order_count").alias("order_count"), money(F.sum("gross_revenue")).alias("gross_revenue"),
        F.count_if(F.col("last_created") >= F.lit(since)).alias("refreshed_days"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("approx_customers"))
