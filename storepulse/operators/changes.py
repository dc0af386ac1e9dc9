"""Table changes on immutable storage: defaults, computed columns, new keys,
keyed updates and refreshes, each returning a new DataFrame.

Parquet has no UPDATE, identity columns or generated columns, so each change
is a DataFrame transformation; jobs in ``storepulse.plans`` write the result
to a new location instead of overwriting a path they read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from storepulse import schemas
from storepulse.functions.decimals import money
from storepulse.functions.orders import distinct_lines, line_total
from storepulse.functions.ordering import in_ordered_buckets


def apply_defaults(df: DataFrame, table: str, now) -> DataFrame:
    """Add the table's columns that ``df`` omits, with their declared defaults
    (``now`` for time defaults).  Present columns keep their values, NULLs
    included.  Columns come out in table order and types."""
    schema = schemas.TABLES[table]
    defaults = schemas.DEFAULTS.get(table, {})
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name in defaults:
            value = defaults[f.name]
            lit = F.lit(now) if value is schemas.NOW else F.lit(value)
            cols.append(lit.cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def line_totals(order_items: DataFrame) -> DataFrame:
    """Distinct order lines with ``line_total`` = quantity x unit_price - discount."""
    return (distinct_lines(order_items)
            .select("order_item_id", "order_id", "product_id", "quantity", "unit_price",
                    "discount_amount", money(line_total()).alias("line_total")))


def max_key(df: DataFrame, key: str) -> int:
    """Largest value of ``key`` (0 for an empty table): one scalar to the driver."""
    value = df.agg(F.max(key)).first()[0]
    return int(value) if value is not None else 0


def assign_ids(rows: DataFrame, order_by: list[str], start_after: int | Column,
               id_column: str = "new_id", buckets: int | None = None) -> DataFrame:
    """Number ``rows`` 1, 2, ... in ``order_by`` order, plus ``start_after``.

    A global ``row_number`` would pull every row into one task.  Instead rows
    go to ordered buckets; each is numbered on its own, and a running total of
    the bucket sizes (one row per bucket) supplies its offset.
    """
    keyed = in_ordered_buckets(rows, order_by, buckets)
    sizes = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    # One row per bucket: the running total is a window over one row per partition.
    offsets = sizes.select(
        "_bucket",
        (F.sum("_size").over(Window.orderBy("_bucket")) - F.col("_size")).alias("_offset"))
    start = start_after if isinstance(start_after, Column) else F.lit(start_after)
    return (keyed.join(F.broadcast(offsets), "_bucket", "inner")
            .withColumn(id_column, (start + F.col("_offset") + F.col("_place") + 1).cast("bigint"))
            .drop("_bucket", "_place", "_offset"))


def recompute_order_totals(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Every distinct order with total_amount = sum of its line totals when it
    has lines, 0 if all of these are null; orders without lines keep their
    stored total.

    Lines are aggregated per order before the join, and both sides are
    partitioned by ``order_id``, so the join adds no exchange.
    """
    sums = (order_items.repartition("order_id").dropDuplicates(["order_id", "order_item_id"])
            .groupBy("order_id")
            .agg(F.sum(line_total()).alias("_lines_total"), F.count(F.lit(1)).alias("_lines")))
    distinct_orders = orders.dropDuplicates(["order_id"])
    joined = distinct_orders.join(sums, "order_id", "left")
    total = F.when(F.col("_lines") > 0, F.coalesce("_lines_total", F.lit(0))).otherwise(F.col("total_amount"))
    cols = [money(total).alias("total_amount") if c == "total_amount" else F.col(c)
            for c in schemas.ORDERS.fieldNames()]
    return joined.select(*cols)


def count_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """One row: how many rows ``after`` has and how many of them differ in any
    column from the row of ``before`` with the same ``key``.  Rows of one key are
    copies and count once; a null equals a null and 5 equals 5.00."""
    old = before.dropDuplicates([key]).select(F.col(key).alias("_key"), F.struct(*after.columns).alias("_old"))
    same = F.lit(True)
    for column in after.columns:
        same &= F.col(column).eqNullSafe(F.col(f"_old.{column}"))
    return (after.dropDuplicates([key]).join(old, F.col(key) == F.col("_key"), "left")
            .agg(F.count(F.lit(1)).alias("row_count"), F.count_if(~same).alias("changed_rows")))


def apply_inventory_updates(inventory: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply absolute stock updates by product, the last arrival winning.

    ``updates`` has ``product_id, quantity_on_hand, reorder_level (nullable),
    updated_at, received_at, request_id``.  Quantity and time come from the
    last update by (received_at, request_id), even if its updated_at is older;
    the level from the last update that provided one.  Each product reduces to
    one row through partial aggregation of ``max`` over ordered structs, so a
    hot product never builds a large group.  Rows are never inserted.
    """
    arrival = [F.col("received_at"), F.col("request_id")]
    latest = (updates.groupBy("product_id")
              .agg(F.max(F.struct(*arrival, F.col("quantity_on_hand"), F.col("updated_at")))
                   .alias("_last"),
                   F.max(F.when(F.col("reorder_level").isNotNull(),
                                F.struct(*arrival, F.col("reorder_level"))))
                   .alias("_last_level")))
    joined = inventory.join(latest, "product_id", "left")
    return joined.select(
        "inventory_id", "product_id",
        F.coalesce(F.col("_last.quantity_on_hand"), F.col("quantity_on_hand"))
        .cast("int").alias("quantity_on_hand"),
        F.coalesce(F.col("_last_level.reorder_level"), F.col("reorder_level"))
        .cast("int").alias("reorder_level"),
        "warehouse_location",
        F.coalesce(F.col("_last.updated_at"), F.col("updated_at")).alias("updated_at"))


def renumber(df: DataFrame, key: str, order_by: list[str]) -> DataFrame:
    """Full-refresh numbering: ``key`` becomes the row's position (from 1) in
    ``order_by`` order and the stored key moves to ``old_<key>``."""
    order = [f"old_{key}" if c == key else c for c in order_by]
    numbered = assign_ids(df.withColumnRenamed(key, f"old_{key}"), order, 0, id_column=key)
    return numbered.select(key, f"old_{key}", *[c for c in df.columns if c != key])
