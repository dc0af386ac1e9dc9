"""The nightly refresh of the tables that readers use."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.operators import changes
from storepulse.plans.ingestion import accepted_inventory_updates, configured_secret
from storepulse.sources import published
from storepulse.sources.tables import ShopTables, table_path


def publish_live_tables(spark: SparkSession, root: str, secret: str | None = None,
                        database: str | None = None) -> DataFrame:
    """Correct order totals, apply accepted stock updates and replace both live tables.

    Readers use ``database``.shop_orders and ``database``.inventory throughout; by
    default the run has a database of its own.  Where a name does not exist yet,
    it starts from the stored table under ``root``.  Returns per table its number
    of rows and of those that the refresh changed, read through the new version.
    A second run over the same requests changes nothing.
    """
    secret = configured_secret(spark, secret)
    database = database or f"shop_{uuid.uuid4().hex}"
    keys = {"shop_orders": "order_id", "inventory": "inventory_id"}
    for table in keys:
        if not published.is_published(spark, database, table):
            published.point_to(spark, database, table, table_path(root, table))
    before = {table: published.read_published(spark, database, table) for table in keys}
    after = published.publish({
        "shop_orders": changes.recompute_order_totals(before["shop_orders"], ShopTables(spark, root).order_items),
        "inventory": changes.apply_inventory_updates(
            before["inventory"], accepted_inventory_updates(spark, root, secret)),
    }, database)
    counts = [changes.count_changes(before[table], after[table], key).select(
        F.lit(table).alias("table_name"), "row_count", "changed_rows") for table, key in keys.items()]
    return counts[0].unionByName(counts[1])
