"""Table maintenance jobs: loads, defaults, computed columns, refreshes and
duplicate detection over the stored tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from storepulse.operators import changes, feedback
from storepulse.sources import sinks
from storepulse.sources.published import publish
from storepulse.sources.tables import ShopTables, load_table as _load_table, table_path


def load_table(spark: SparkSession, root: str, table: str = "shop_orders",
               fmt: str = "parquet") -> DataFrame:
    """Bulk-load the exported files of ``table`` under ``root`` into its schema."""
    return _load_table(spark, table_path(root, table), table, fmt)


def apply_defaults(spark: SparkSession, root: str,
                   now: dt.datetime = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
                   ) -> DataFrame:
    """Customers arriving without segment, consent and creation time get the
    declared defaults."""
    incoming = ShopTables(spark, root).customers.drop(
        "customer_segment", "marketing_consent", "created_at")
    return changes.apply_defaults(incoming, "customers", now)


def line_totals(spark: SparkSession, root: str) -> DataFrame:
    return changes.line_totals(ShopTables(spark, root).order_items)


def refresh_order_totals(spark: SparkSession, root: str, database: str = "refreshed") -> DataFrame:
    """Orders with total_amount recomputed from their lines, replacing
    ``database``.shop_orders.  Rerunning over the same inputs gives the same table."""
    t = ShopTables(spark, root)
    refreshed = changes.recompute_order_totals(t.shop_orders, t.order_items)
    return publish({"shop_orders": refreshed}, database)["shop_orders"]


def reload_table(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Full refresh of customer feedback with ids restarted from 1 in
    (created_at, feedback_id) order, written over ``target``.

    The target must not be the table being read; the source is read first and
    the new contents replace the target's whole contents.
    """
    source = table_path(root, "customer_feedback")
    target = target or f"{sinks.new_run_dir(spark, 'reload_table')}/customer_feedback"
    if target.rstrip("/") == source.rstrip("/"):
        raise ValueError("reload target must differ from the table being read")
    fb = ShopTables(spark, root).customer_feedback
    renumbered = changes.renumber(fb, "feedback_id", ["created_at", "feedback_id"])
    sinks.write_table(renumbered, target)
    written = spark.read.parquet(target)
    return written.select("feedback_id", "old_feedback_id", "created_at")


def duplicate_feedback(spark: SparkSession, root: str) -> DataFrame:
    return feedback.duplicate_feedback(ShopTables(spark, root).customer_feedback)
