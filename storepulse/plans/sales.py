"""Sales analyses over the stored tables; sales are kept by day for reports on a range of dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.operators import rollup, sales
from storepulse.sources import sinks
from storepulse.sources.tables import ShopTables


def store_sales_by_day(spark: SparkSession, root: str, path: str) -> None:
    """Write the lines of counted orders to ``path``, one folder for each day of sale.

    Each day's lines lie together, and a busy day is spread over several files.
    """
    t = ShopTables(spark, root)
    dated = sales.dated_sales(t.shop_orders, t.order_items)
    sinks.write_table(dated.repartitionByRange("order_day", "order_id"), path, partition_by=["order_day"])


def read_sales_by_day(spark: SparkSession, path: str) -> DataFrame:
    """Stored sales; a filter on ``order_day`` reads only the folders of these days."""
    return spark.read.schema(
        "order_item_id long, order_id long, product_id long, quantity int, unit_price decimal(10,2), "
        "discount_amount decimal(10,2), order_day date").parquet(path)


def period_profit_comparison(spark: SparkSession, root: str, from_date: dt.date = dt.date(2026, 4, 1),
                             to_date: dt.date = dt.date(2026, 6, 30), stored: str | None = None) -> DataFrame:
    """Revenue and profit per category of a date range and the one before it.

    ``stored`` names sales that ``store_sales_by_day`` wrote; without it they are
    written first.
    """
    if stored is None:
        stored = sinks.new_run_dir(spark, "sales_by_day")
        store_sales_by_day(spark, root, stored)
    return sales.period_profit_comparison(
        read_sales_by_day(spark, stored), ShopTables(spark, root).products, from_date, to_date)


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return sales.products_bought_together(t.shop_orders, t.order_items)


def stock_runout_forecast(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    t = ShopTables(spark, root)
    return sales.stock_runout_forecast(t.inventory, t.order_items, t.shop_orders, days)


ROLLUP_SCHEMA = ("sales_channel string, order_count long, gross_revenue decimal(38,2), last_created timestamp, "
                 "customers binary, order_day date")


def read_rollup(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ROLLUP_SCHEMA).parquet(path)


def refresh_rollup(spark: SparkSession, path: str, orders: DataFrame) -> None:
    """Bring the stored days at ``path`` up to date with newly created ``orders``.

    Only folders of days with new orders are rewritten.  A run that stopped can be
    repeated; refreshes must follow one another.
    """
    changed = sinks.materialize(rollup.with_new_orders(read_rollup(spark, path), orders),
                                sinks.new_run_dir(spark, "changed_days"))
    changed.repartition("order_day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "order_day").parquet(path)


def daily_sales_rollup(spark: SparkSession, root: str,
                       since: dt.datetime = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Sales per month and channel from stored days, after a refresh with orders created from ``since`` on."""
    path = sinks.new_run_dir(spark, "daily_sales")
    orders = ShopTables(spark, root).shop_orders
    earlier = rollup.daily_sales(orders.where(F.col("created_at") < F.lit(since)))
    sinks.write_table(earlier.repartition("order_day"), path, partition_by=["order_day"])
    refresh_rollup(spark, path, orders.where(F.col("created_at") >= F.lit(since)))
    return rollup.monthly_sales(read_rollup(spark, path), since)
