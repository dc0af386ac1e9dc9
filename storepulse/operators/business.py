"""Business reports over the shop tables.

Every report is a lazy ``DataFrame`` built from the input DataFrames, so Spark
prunes columns and pushes filters to the Parquet scans.  Facts are aggregated
before they meet a dimension table: a hot product or customer (one key may
carry a large share of all rows) is then reduced by map-side partial
aggregation instead of flowing through a skewed join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions.decimals import money, r2
from storepulse.functions.orders import (
    LINES_PER_TASK,
    counted_orders,
    line_total,
    lines_of_counted_orders,
    local_date,
)

SKETCHES = 4  # tasks that count the orders of one product


def daily_revenue(orders: DataFrame, tz: str = "UTC") -> DataFrame:
    """Counted orders per calendar day in ``tz``: order count, sum of stored
    totals and r2 average order value.  Days without orders are absent."""
    return (counted_orders(orders)
            .groupBy(local_date("order_date", tz).alias("order_day"))
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.sum("total_amount").alias("gross_revenue"))
            .select("order_day", "order_count",
                    money("gross_revenue").alias("gross_revenue"),
                    r2(F.col("gross_revenue"), F.col("order_count")).alias("average_order_value")))


def _product_line_measures(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per product_id measures over distinct lines of counted orders."""
    lines = lines_of_counted_orders(order_items, orders, [])
    return (lines.groupBy("product_id")
            .agg(F.sum("quantity").cast("bigint").alias("quantity_sold"),
                 F.sum(F.col("quantity") * F.col("unit_price")).alias("gross_revenue"),
                 F.sum("discount_amount").alias("discount_total"),
                 F.sum(line_total()).alias("net_revenue"),
                 F.countDistinct("order_id").alias("order_count"),
                 F.sum("unit_price").alias("_price_sum"),
                 F.count("unit_price").alias("_price_n")))


def product_sales_summary(products: DataFrame, order_items: DataFrame,
                          orders: DataFrame) -> DataFrame:
    """Per product sold in counted orders: units, gross, discount and net revenue,
    distinct orders and the unweighted r2 mean unit price.  Unsold products are
    absent; lines of unknown products are dropped by the final inner join."""
    measures = _product_line_measures(order_items, orders)
    dims = products.select("product_id", "sku", "product_name", "category", "supplier_name")
    return (measures.join(dims, "product_id", "inner")
            .select("product_id", "sku", "product_name", "category", "supplier_name",
                    "quantity_sold",
                    money("gross_revenue").alias("gross_revenue"),
                    money("discount_total").alias("discount_total"),
                    money("net_revenue").alias("net_revenue"),
                    "order_count",
                    r2(F.col("_price_sum"), F.col("_price_n")).alias("average_unit_price")))


def product_order_count_approx(products: DataFrame, order_items: DataFrame,
                               orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct counted orders per sold product (HyperLogLog++).

    Each product has one fixed-size sketch in each task that holds lines of it.
    Lines of a product are dealt to at most ``SKETCHES`` tasks, so that sketches
    are bounded by the number of products whatever the order volume, and a best
    seller's lines are still shared among tasks.
    """
    lines = lines_of_counted_orders(order_items, orders, []).select("product_id", "order_id")
    parts = order_items.count() // LINES_PER_TASK + 1
    if parts > 1:
        lines = lines.repartition(parts, "product_id", F.pmod(F.hash("order_id"), F.lit(SKETCHES)))
    sketch = (lines.groupBy("product_id")
              .agg(F.approx_count_distinct("order_id", rsd).alias("approx_order_count")))
    known = products.select("product_id")
    return (sketch.join(known, "product_id", "left_semi")
            .select("product_id", F.col("approx_order_count").cast("bigint")))


def _customer_order_measures(orders: DataFrame) -> DataFrame:
    return (counted_orders(orders)
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.sum("total_amount").alias("total_spent"),
                 F.min("order_date").alias("first_order_date"),
                 F.max("order_date").alias("last_order_date")))


def customer_order_summary(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Every customer with their counted orders; 0, 0 and NULLs without any."""
    measures = _customer_order_measures(orders)
    cust = customers.select(
        "customer_id",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("customer_name"),
        "email", "country", "city", "customer_segment", "marketing_consent")
    joined = cust.join(measures, "customer_id", "left")
    order_count = F.coalesce(F.col("order_count"), F.lit(0)).cast("bigint")
    total_spent = money(F.coalesce(F.col("total_spent"), F.lit(0)))
    return joined.select(
        "customer_id", "customer_name", "email", "country", "city", "customer_segment",
        "marketing_consent",
        order_count.alias("order_count"),
        total_spent.alias("total_spent"),
        r2(F.col("total_spent"), F.col("order_count")).alias("average_order_value"),
        "first_order_date", "last_order_date")


def repeat_customers(customers: DataFrame, orders: DataFrame, min_orders: int = 2) -> DataFrame:
    """Customers with at least ``min_orders`` counted orders."""
    measures = _customer_order_measures(orders).filter(F.col("order_count") >= min_orders)
    return (measures.join(customers.select("customer_id"), "customer_id", "left_semi")
            .select("customer_id", "order_count", money("total_spent").alias("total_spent"),
                    "first_order_date", "last_order_date"))


def stock_status(quantity: str = "quantity_on_hand", level: str = "reorder_level"):
    q, lv = F.col(quantity), F.col(level)
    return (F.when(q == 0, F.lit("out_of_stock"))
            .when(q <= lv, F.lit("reorder_now"))
            .otherwise(F.lit("healthy")))


def inventory_reorder_alerts(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Every stock row of a known product with its reorder flag and status."""
    dims = products.select("product_id", "sku", "product_name", "category")
    return (inventory.join(dims, "product_id", "inner")
            .select("inventory_id", "product_id", "sku", "product_name", "category",
                    "quantity_on_hand", "reorder_level",
                    (F.col("quantity_on_hand") <= F.col("reorder_level")).alias("reorder_needed"),
                    stock_status().alias("stock_status"),
                    "updated_at"))


def feedback_sentiment_summary(products: DataFrame, feedback: DataFrame) -> DataFrame:
    """Every product with rating buckets, r2 mean rating and latest feedback date.
    The stored sentiment label is ignored; unrated rows count but fall in no bucket."""
    rating = F.col("rating")
    measures = (feedback.filter(F.col("product_id").isNotNull())
                .groupBy("product_id")
                .agg(F.count(F.lit(1)).alias("feedback_count"),
                     F.count(F.when(rating >= 4, 1)).alias("positive_count"),
                     F.count(F.when(rating == 3, 1)).alias("neutral_count"),
                     F.count(F.when(rating <= 2, 1)).alias("negative_count"),
                     F.sum(rating).alias("_rating_sum"),
                     F.count(rating).alias("_rating_n"),
                     F.max("feedback_date").alias("latest_feedback_date")))
    dims = products.select("product_id", "product_name", "category")
    zero = F.lit(0).cast("bigint")
    return (dims.join(measures, "product_id", "left")
            .select("product_id", "product_name", "category",
                    F.coalesce("feedback_count", zero).alias("feedback_count"),
                    F.coalesce("positive_count", zero).alias("positive_count"),
                    F.coalesce("neutral_count", zero).alias("neutral_count"),
                    F.coalesce("negative_count", zero).alias("negative_count"),
                    r2(F.col("_rating_sum"), F.col("_rating_n")).alias("average_rating"),
                    "latest_feedback_date"))


def price_position(ours: str = "our_price", theirs: str = "competitor_price"):
    o, t = F.col(ours), F.col(theirs)
    return (F.when(o < t, F.lit("we_are_cheaper"))
            .when(o > t, F.lit("competitor_is_cheaper"))
            .when(o == t, F.lit("same_price")))


def competitor_price_comparison(products: DataFrame, competitor_prices: DataFrame) -> DataFrame:
    """Every competitor observation of a known product next to our list price."""
    dims = products.select("product_id", "sku", "product_name", "category",
                           F.col("unit_price").alias("our_price"))
    return (competitor_prices.join(dims, "product_id", "inner")
            .select("competitor_price_id", "product_id", "sku", "product_name", "category",
                    "our_price", "competitor_name", "competitor_price",
                    money(F.col("our_price") - F.col("competitor_price")).alias("price_difference"),
                    price_position().alias("price_position"),
                    "checked_at"))


def latest_competitor_price_gap(products: DataFrame, competitor_prices: DataFrame) -> DataFrame:
    """Latest observation per (product, competitor name) against our price.

    The latest row is picked with ``max`` over a (checked_at, id, price) struct,
    an ordinary partial aggregate, so no window sort is needed per group.
    """
    latest = (competitor_prices
              .groupBy("product_id", "competitor_name")
              .agg(F.max(F.struct("checked_at", "competitor_price_id", "competitor_price"))
                   .alias("_latest"))
              .select("product_id", "competitor_name",
                      F.col("_latest.checked_at").alias("checked_at"),
                      F.col("_latest.competitor_price").alias("competitor_price")))
    dims = products.select("product_id", F.col("unit_price").alias("our_price"))
    return (latest.join(dims, "product_id", "inner")
            .select("product_id", "competitor_name", "checked_at", "our_price",
                    "competitor_price",
                    money(F.col("our_price") - F.col("competitor_price")).alias("price_difference"),
                    price_position().alias("price_position")))


def sales_channel_summary(orders: DataFrame) -> DataFrame:
    """Counted orders per sales channel (NULL and off-domain values are own rows)."""
    return (counted_orders(orders)
            .groupBy("sales_channel")
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.sum("total_amount").alias("gross_revenue"),
                 F.min("order_date").alias("first_order_date"),
                 F.max("order_date").alias("last_order_date"))
            .select("sales_channel", "order_count",
                    money("gross_revenue").alias("gross_revenue"),
                    r2(F.col("gross_revenue"), F.col("order_count")).alias("average_order_value"),
                    "first_order_date", "last_order_date"))


def monthly_revenue(orders: DataFrame, tz: str = "UTC") -> DataFrame:
    """Revenue of counted orders per calendar month in ``tz``, in month order."""
    return (counted_orders(orders)
            .groupBy(F.trunc(local_date("order_date", tz), "month").alias("month"))
            .agg(F.sum("total_amount").alias("total_revenue"))
            .select("month", money("total_revenue").alias("total_revenue"))
            .orderBy("month"))


def sales_lines(orders: DataFrame, order_items: DataFrame, products: DataFrame) -> DataFrame:
    """One row per distinct line of a counted order and a known product, without
    customer data: order date, category, revenue (line total) and quantity."""
    lines = lines_of_counted_orders(order_items, orders, ["order_date"])
    cats = products.select("product_id", F.col("category").alias("product_category"))
    # Lines are not aggregated here, so a product on a large share of lines
    # would skew a shuffle join; the product side is broadcast when its
    # counted size allows.
    return (lines.join(cats, "product_id", "inner")
            .select("order_item_id", "order_date", "product_category",
                    money(line_total()).alias("revenue"), "quantity"))


def daily_revenue_breakdown(orders: DataFrame, order_items: DataFrame,
                            tz: str = "UTC") -> DataFrame:
    """Gross, discount and net revenue from order lines per day and channel."""
    lines = lines_of_counted_orders(order_items, orders, ["order_date", "sales_channel"])
    return (lines.groupBy(local_date("order_date", tz).alias("order_day"), "sales_channel")
            .agg(F.countDistinct("order_id").alias("order_count"),
                 F.sum(F.col("quantity") * F.col("unit_price")).alias("gross_revenue"),
                 F.sum("discount_amount").alias("discount_total"),
                 F.sum(line_total()).alias("net_revenue"))
            .select("order_day", "sales_channel", "order_count",
                    money("gross_revenue").alias("gross_revenue"),
                    money("discount_total").alias("discount_total"),
                    money("net_revenue").alias("net_revenue")))
