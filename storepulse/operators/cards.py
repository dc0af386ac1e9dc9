"""Executive dashboard cards and ad-hoc look-ups over the business reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from storepulse.functions.decimals import money, r2
from storepulse.functions.orders import counted_orders
from storepulse.operators import business


def total_revenue(orders: DataFrame) -> DataFrame:
    """One row: sum of stored totals of counted orders (NULL when there is none)."""
    return counted_orders(orders).agg(money(F.sum("total_amount")).alias("total_revenue"))


def total_orders(orders: DataFrame) -> DataFrame:
    """One row: number of counted orders."""
    return counted_orders(orders).agg(F.count(F.lit(1)).alias("total_orders"))


def average_feedback_rating(products: DataFrame, feedback: DataFrame) -> DataFrame:
    """One row: r2 mean of the per-product r2 average ratings; unrated products skipped."""
    per_product = business.feedback_sentiment_summary(products, feedback)
    return per_product.agg(
        r2(F.sum("average_rating"), F.count("average_rating")).alias("average_feedback_rating"))


def revenue_over_time(orders: DataFrame) -> DataFrame:
    return (business.daily_revenue(orders).select("order_day", "gross_revenue")
            .orderBy("order_day"))


def revenue_by_channel(orders: DataFrame) -> DataFrame:
    return business.sales_channel_summary(orders).select("sales_channel", "gross_revenue")


def top_products(products: DataFrame, order_items: DataFrame, orders: DataFrame,
                 k: int = 5) -> DataFrame:
    """The ``k`` product names with the highest net revenue; names shared by
    several products merge.  Ties go to the smaller name."""
    by_name = (business.product_sales_summary(products, order_items, orders)
               .groupBy("product_name")
               .agg(money(F.sum("net_revenue")).alias("net_revenue")))
    order = [F.col("net_revenue").desc_nulls_last(), F.col("product_name").asc()]
    top = by_name.orderBy(*order).limit(k)
    # The window runs over the k rows that survive the limit only.
    w = Window.orderBy(*order)
    return (top.select(F.row_number().over(w).cast("int").alias("rank"),
                       "product_name", "net_revenue")
            .orderBy("rank"))


def reorder_list(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Stock rows that are out of stock or at or below their reorder level."""
    return (business.inventory_reorder_alerts(inventory, products)
            .filter(F.col("stock_status") != "healthy")
            .select("inventory_id", "product_name", "category", "quantity_on_hand",
                    "reorder_level", "reorder_needed", "stock_status", "updated_at"))


def inventory_lookup(inventory: DataFrame, product_id: int) -> DataFrame:
    """The stock row(s) of one product; the equality reaches the Parquet scan."""
    return inventory.filter(F.col("product_id") == F.lit(product_id))


def product_sentiment_lookup(products: DataFrame, feedback: DataFrame,
                             product_id: int) -> DataFrame:
    """The sentiment row of one product without its category.

    The filter is on the grouping and join key, so Catalyst pushes it below the
    aggregate into both scans: only that product's feedback is read.
    """
    return (business.feedback_sentiment_summary(products, feedback)
            .filter(F.col("product_id") == F.lit(product_id))
            .drop("category"))


def latest_feedback(feedback: DataFrame, n: int = 10, by: str = "created_at") -> DataFrame:
    """The ``n`` newest feedback rows by ``created_at`` or ``feedback_id``."""
    if by not in ("created_at", "feedback_id"):
        raise ValueError("by must be created_at or feedback_id")
    order = [F.col(by).desc()] + ([F.col("feedback_id").desc()] if by != "feedback_id" else [])
    top = feedback.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return (top.select(F.row_number().over(w).cast("int").alias("position"),
                       "feedback_id", "customer_id", "product_id", "feedback_date",
                       "feedback_type", "rating", "feedback_text", "sentiment_label",
                       "created_at")
            .orderBy("position"))
