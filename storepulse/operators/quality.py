"""Integrity rules as table-scale data-quality jobs.

Plain Parquet enforces no constraint, so every declared rule (NOT NULL, unique
keys, enumerated domains, numeric bounds, text lengths, foreign keys) is
checked by a job that returns violations as ``(table_name, rule, row_key)``.
The caller decides whether to quarantine rows or fail the job.

Each check scans a table once; only the (few) violation rows are shuffled to
remove repeats.  Key checks aggregate before they shuffle, so a key held by a
large share of rows is reduced map-side first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse import schemas

VIOLATION_COLUMNS = ["table_name", "rule", "row_key"]


def _empty(spark) -> DataFrame:
    return spark.createDataFrame([], "table_name string, rule string, row_key string")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _row_key(table: str) -> Column:
    return F.col(schemas.PRIMARY_KEYS[table]).cast("string")


def _flagged(df: DataFrame, table: str, flags: list[tuple[str, Column]]) -> DataFrame:
    """One scan of ``df``: each (rule, failing condition) pair becomes a row."""
    if not flags:
        return _empty(df.sparkSession)
    rules = F.array_compact(F.array(*[F.when(cond, F.lit(rule)) for rule, cond in flags]))
    any_fail = reduce(lambda a, b: a | b, [F.coalesce(c, F.lit(False)) for _, c in flags])
    return (df.filter(any_fail)
            .select(F.lit(table).alias("table_name"),
                    F.explode(rules).alias("rule"),
                    _row_key(table).alias("row_key"))
            .distinct())


def _not_null_flags() -> dict[str, list[tuple[str, Column]]]:
    return {t: [(f"not_null:{c}", F.col(c).isNull()) for c in cols]
            for t, cols in schemas.REQUIRED_COLUMNS.items()}


def _domain_flags() -> dict[str, list[tuple[str, Column]]]:
    return {t: [(f"domain:{c}", F.col(c).isNotNull() & ~F.col(c).isin(*values))
                for c, values in domains.items()]
            for t, domains in schemas.DOMAINS.items()}


def _range_flags() -> dict[str, list[tuple[str, Column]]]:
    by_table: dict[str, list[tuple[str, Column]]] = {}
    for table, col, low, high, low_inclusive in schemas.RANGES:
        c = F.col(col)
        bad = (c < F.lit(low)) if low_inclusive else (c <= F.lit(low))
        if high is not None:
            bad = bad | (c > F.lit(high))
        by_table.setdefault(table, []).append((f"range:{col}", bad))
    return by_table


def _length_flags() -> dict[str, list[tuple[str, Column]]]:
    return {t: [(f"length:{c}", F.length(F.col(c)) > F.lit(n)) for c, n in limits.items()]
            for t, limits in schemas.LENGTH_LIMITS.items()}


def _row_rules(tables: dict[str, DataFrame], *families) -> DataFrame:
    """Violations of row-level rule families, one scan per table for all of them."""
    merged: dict[str, list[tuple[str, Column]]] = {}
    for family in families:
        for table, flags in family.items():
            merged.setdefault(table, []).extend(flags)
    frames = [_flagged(tables[t], t, flags) for t, flags in merged.items() if t in tables]
    return _union(frames) if frames else _empty(next(iter(tables.values())).sparkSession)


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """NULLs in required columns: rule ``not_null:<column>``."""
    return _row_rules(tables, _not_null_flags())


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """Values of a primary key or unique column held by two or more rows:
    rule ``unique:<column>``, row_key the value.  NULLs are never duplicates."""
    frames = []
    for table in schemas.BUSINESS_TABLES:
        if table not in tables:
            continue
        for col in [schemas.PRIMARY_KEYS[table], *schemas.UNIQUE_COLUMNS.get(table, [])]:
            frames.append(
                tables[table].filter(F.col(col).isNotNull())
                .groupBy(col).agg(F.count(F.lit(1)).alias("n"))
                .filter(F.col("n") > 1)
                .select(F.lit(table).alias("table_name"), F.lit(f"unique:{col}").alias("rule"),
                        F.col(col).cast("string").alias("row_key")))
    return _union(frames)


def check_domains(tables: dict[str, DataFrame]) -> DataFrame:
    """Values outside an enumerated domain (exact match; NULL passes)."""
    return _row_rules(tables, _domain_flags())


def check_ranges(tables: dict[str, DataFrame]) -> DataFrame:
    """Numbers outside their declared bounds (NULL passes)."""
    return _row_rules(tables, _range_flags())


def check_type_limits(tables: dict[str, DataFrame]) -> DataFrame:
    """Texts longer (in characters) than their declared maximum."""
    return _row_rules(tables, _length_flags())


def _missing_keys(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Distinct non-null child key values absent from the parent.

    Both sides are reduced to distinct keys first (map-side partial
    aggregation), so a key held by many child rows costs one row here.
    """
    child_keys = child.select(F.col(fk).alias("_k")).filter(F.col("_k").isNotNull()).distinct()
    parent_keys = parent.select(F.col(pk).alias("_k")).distinct()
    return child_keys.join(parent_keys, "_k", "left_anti")


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose non-null reference names no parent row."""
    frames = []
    for child, fk, parent, pk in schemas.FOREIGN_KEYS:
        if child not in tables or parent not in tables:
            continue
        missing = _missing_keys(tables[child], fk, tables[parent], pk)
        rows = tables[child].withColumn("_k", F.col(fk)).join(missing, "_k", "left_semi")
        frames.append(rows.select(F.lit(child).alias("table_name"),
                                  F.lit(f"foreign_key:{fk}").alias("rule"),
                                  _row_key(child).alias("row_key")).distinct())
    return _union(frames)


def table_quality_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Every violation of every rule, without repeats.

    All row-level rules of a table (not-null, domain, range, length) share
    one scan of it; key rules add one aggregate per key.
    """
    row_level = _row_rules(tables, _not_null_flags(), _domain_flags(), _range_flags(),
                           _length_flags())
    return _union([row_level, check_unique(tables), check_foreign_keys(tables)]).distinct()


# Per table, unique rules whose row_key is a column value rather than the row's key.
VALUE_KEYED_RULES = {t: {f"unique:{c}": c for c in cols}
                     for t, cols in schemas.UNIQUE_COLUMNS.items()}


def flag_rows(tables: dict[str, DataFrame], violations: DataFrame) -> dict[str, DataFrame]:
    """Per table, its distinct rows with ``violated_rules``: the rules each row
    breaks, NULL for a clean row.

    A row breaks a rule when its key is the row_key of a violation of its
    table, or when it holds a duplicated value of a unique column (so every
    holder of a duplicated email, sku or stocked product is flagged).
    """
    out = {}
    for table in schemas.BUSINESS_TABLES:
        if table not in tables:
            continue
        rows = tables[table].distinct()
        pk = schemas.PRIMARY_KEYS[table]
        mine = violations.filter(F.col("table_name") == table)
        value_keyed = VALUE_KEYED_RULES.get(table, {})
        row_keyed = mine.filter(~F.col("rule").isin(*value_keyed)) if value_keyed else mine
        by_key = row_keyed.groupBy("row_key").agg(F.collect_set("rule").alias("_rules"))
        flagged = rows.withColumn("_rk", F.col(pk).cast("string"))
        flagged = flagged.join(by_key.withColumnRenamed("row_key", "_rk"), "_rk", "left")
        for rule, col in value_keyed.items():
            dup = (mine.filter(F.col("rule") == rule)
                   .select(F.col("row_key").alias(f"_dup_{col}"), F.lit(rule).alias(f"_r_{col}")))
            flagged = (flagged.withColumn(f"_dup_{col}", F.col(col).cast("string"))
                       .join(dup, f"_dup_{col}", "left")
                       .withColumn("_rules", F.array_compact(F.array_union(
                           F.coalesce("_rules", F.array().cast("array<string>")),
                           F.array(F.col(f"_r_{col}")))))
                       .drop(f"_dup_{col}", f"_r_{col}"))
        out[table] = (flagged.drop("_rk")
                      .withColumn("violated_rules",
                                  F.when(F.size("_rules") > 0, F.array_sort("_rules")))
                      .drop("_rules"))
    return out


def quarantine_split(tables: dict[str, DataFrame], violations: DataFrame
                     ) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Per table: (clean rows, quarantined rows with an array of their rules).
    Identical repeated rows count once."""
    return {t: (f.filter(F.col("violated_rules").isNull()).drop("violated_rules"),
                f.filter(F.col("violated_rules").isNotNull()))
            for t, f in flag_rows(tables, violations).items()}


# ---- deletes with restrict, cascade and set-null actions ---------------------

def delete_restrict(orders: DataFrame, order_items: DataFrame,
                    customer_keys: DataFrame, product_keys: DataFrame) -> DataFrame:
    """Keys that may not be deleted: customers with any order, products on any
    order line, whatever their status."""
    used_customers = orders.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
    used_products = order_items.select("product_id").filter(F.col("product_id").isNotNull()).distinct()
    blocked_c = (customer_keys.select(F.col("customer_id").alias("key_value")).distinct()
                 .join(used_customers.withColumnRenamed("customer_id", "key_value"),
                       "key_value", "left_semi"))
    blocked_p = (product_keys.select(F.col("product_id").alias("key_value")).distinct()
                 .join(used_products.withColumnRenamed("product_id", "key_value"),
                       "key_value", "left_semi"))
    return (blocked_c.select(F.lit("customers").alias("table_name"), "key_value")
            .unionByName(blocked_p.select(F.lit("products").alias("table_name"), "key_value")))


def delete_cascade(tables: dict[str, DataFrame], order_keys: DataFrame,
                   product_keys: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Delete orders and products with their dependants.

    Returns the removed rows as ``(table_name, row_key)`` and the remaining
    rows of each affected table.  Deleting an order removes its lines;
    deleting a product removes its stock rows and competitor prices.
    ``product_keys`` must already exclude products that order lines block.
    """
    orders_k = order_keys.select("order_id").distinct()
    products_k = product_keys.select("product_id").distinct()
    removed_rows = {
        "shop_orders": tables["shop_orders"].join(orders_k, "order_id", "left_semi"),
        "order_items": tables["order_items"].join(orders_k, "order_id", "left_semi"),
        "products": tables["products"].join(products_k, "product_id", "left_semi"),
        "inventory": tables["inventory"].join(products_k, "product_id", "left_semi"),
        "competitor_prices": tables["competitor_prices"].join(products_k, "product_id", "left_semi"),
    }
    removed = _union([
        df.select(F.lit(t).alias("table_name"),
                  F.col(schemas.PRIMARY_KEYS[t]).alias("row_key")).distinct()
        for t, df in removed_rows.items()])
    remaining = {
        "shop_orders": tables["shop_orders"].join(orders_k, "order_id", "left_anti"),
        "order_items": tables["order_items"].join(orders_k, "order_id", "left_anti"),
        "products": tables["products"].join(products_k, "product_id", "left_anti"),
        "inventory": tables["inventory"].join(products_k, "product_id", "left_anti"),
        "competitor_prices": tables["competitor_prices"].join(products_k, "product_id", "left_anti"),
    }
    return removed, remaining


def delete_set_null(feedback: DataFrame, customer_keys: DataFrame | None = None,
                    product_keys: DataFrame | None = None) -> DataFrame:
    """Feedback outlives deleted customers and products: their reference becomes NULL."""
    out = feedback
    for col, keys in (("customer_id", customer_keys), ("product_id", product_keys)):
        if keys is None:
            continue
        hit = keys.select(F.col(col).alias("_gone")).distinct().withColumn("_hit", F.lit(True))
        out = (out.join(hit, out[col] == hit["_gone"], "left")
               .withColumn(col, F.when(F.col("_hit"), F.lit(None).cast("bigint"))
                           .otherwise(F.col(col)))
               .drop("_gone", "_hit"))
    return out


def delete_where(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Rows for which ``predicate`` is false or unknown (NULL keeps the row)."""
    pred = F.expr(predicate) if isinstance(predicate, str) else predicate
    return df.filter(~F.coalesce(pred, F.lit(False)))
