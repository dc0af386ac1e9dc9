"""Stock history derived from accepted inventory updates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from storepulse.functions.ordering import in_ordered_buckets


def stock_history(inventory: DataFrame, updates: DataFrame,
                  buckets: int | None = None) -> DataFrame:
    """One row per accepted update, in arrival order per product.

    ``previous_quantity`` is the quantity of the product's previous update, or
    of its stock row (the one with the smallest inventory_id) for the first;
    ``level`` is the reorder level in effect after the update (last provided,
    else the stored one); ``fell_below`` marks stock crossing to or below it.

    A product may carry a large share of all updates, so its history is not
    one window partition.  Updates are split into global arrival-order
    buckets; running values are computed per (product, bucket) in parallel,
    and each bucket starts from the last quantity and level of the product's
    earlier buckets, taken from a summary with one row per (product, bucket).
    """
    base = (inventory.groupBy("product_id")
            .agg(F.min(F.struct("inventory_id", "quantity_on_hand", "reorder_level"))
                 .alias("_base"))
            .select("product_id", F.col("_base.quantity_on_hand").alias("_base_qty"),
                    F.col("_base.reorder_level").alias("_base_level")))
    keyed = in_ordered_buckets(
        updates.select("request_id", "product_id", "received_at", "quantity_on_hand",
                       "reorder_level"),
        ["received_at", "request_id"], buckets)
    arrival = [F.col("received_at"), F.col("request_id")]

    # Last quantity and last provided level of each (product, bucket).
    summary = (keyed.groupBy("product_id", "_bucket")
               .agg(F.max(F.struct(*arrival, F.col("quantity_on_hand"))).alias("_last"),
                    F.max(F.when(F.col("reorder_level").isNotNull(),
                                 F.struct(*arrival, F.col("reorder_level")))).alias("_lvl")))
    earlier = (Window.partitionBy("product_id").orderBy("_bucket")
               .rowsBetween(Window.unboundedPreceding, -1))
    carried = summary.select(
        "product_id", "_bucket",
        F.lag("_last.quantity_on_hand").over(Window.partitionBy("product_id")
                                             .orderBy("_bucket")).alias("_carry_qty"),
        F.last("_lvl.reorder_level", ignorenulls=True).over(earlier).alias("_carry_level"))

    within = Window.partitionBy("product_id", "_bucket").orderBy(*arrival)
    so_far = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = keyed.select(
        "request_id", "product_id", "received_at", "_bucket", "quantity_on_hand",
        F.lag("quantity_on_hand").over(within).alias("_prev_qty"),
        F.last("reorder_level", ignorenulls=True).over(so_far).alias("_run_level"))

    hist = (local.join(carried, ["product_id", "_bucket"], "left")
            .transform(lambda df: df.join(base, "product_id", "left"))
            .select("request_id", "product_id", "received_at",
                    F.coalesce("_prev_qty", "_carry_qty", "_base_qty")
                    .cast("int").alias("previous_quantity"),
                    F.col("quantity_on_hand").cast("int").alias("new_quantity"),
                    F.coalesce("_run_level", "_carry_level", "_base_level")
                    .cast("int").alias("level")))
    return hist.withColumn(
        "fell_below",
        F.coalesce((F.col("previous_quantity") > F.col("level"))
                   & (F.col("new_quantity") <= F.col("level")), F.lit(False)))
