"""Data-quality and delete jobs over the stored business tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse import schemas
from storepulse.operators import quality
from storepulse.sources import sinks
from storepulse.sources.published import publish
from storepulse.sources.tables import ShopTables

# Delete candidates used by the delete jobs unless others are given:
# customers created before this instant and inactive products.
DEFAULT_CUSTOMER_CUTOFF = dt.datetime(2023, 2, 1, tzinfo=dt.timezone.utc)


def _tables(spark: SparkSession, root: str, names=None) -> dict[str, DataFrame]:
    t = ShopTables(spark, root)
    return {n: t.get(n) for n in (names or schemas.BUSINESS_TABLES)}


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_not_null(_tables(spark, root))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_unique(_tables(spark, root))


def check_domains(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_domains(_tables(spark, root))


def check_ranges(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_ranges(_tables(spark, root))


def check_type_limits(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_type_limits(_tables(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_foreign_keys(_tables(spark, root))


def table_quality_audit(spark: SparkSession, root: str, out: str | None = None,
                        fail_on_violations: bool = False) -> DataFrame:
    """All violations, written as the ``violations`` table under ``out``.

    With ``fail_on_violations`` the job raises when any rule is broken.
    """
    out = out or sinks.new_run_dir(spark, "table_quality_audit")
    violations = sinks.materialize(quality.table_quality_audit(_tables(spark, root)),
                                   f"{out}/violations")
    if fail_on_violations and not violations.isEmpty():
        raise ValueError(f"integrity rules broken; see {out}/violations")
    return violations


def quarantine_invalid_rows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Split each table into clean and quarantined rows and report the counts.

    Writes ``violations``, then per table one pass of its distinct rows into
    ``rows/<table>`` partitioned by ``row_status``: ``row_status=clean`` holds
    the clean rows and ``row_status=quarantined`` the others with the array of
    rules they break.  The counts in ``report`` come from that written copy.
    """
    out = out or sinks.new_run_dir(spark, "quarantine_invalid_rows")
    tables = _tables(spark, root)
    violations = sinks.materialize(quality.table_quality_audit(tables), f"{out}/violations")
    counts = []
    for table, flagged in quality.flag_rows(tables, violations).items():
        checked = flagged.withColumn(
            "row_status", F.when(F.col("violated_rules").isNotNull(), F.lit("quarantined"))
            .otherwise(F.lit("clean")))
        sinks.write_table(checked, f"{out}/rows/{table}", partition_by=["row_status"])
        written = spark.read.schema(checked.schema).parquet(f"{out}/rows/{table}")  # may hold no file
        counts.append(written.groupBy().agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.count(F.when(F.col("row_status") == "quarantined", 1)).alias("quarantined_rows"))
            .select(F.lit(table).alias("table_name"), "total_rows", "quarantined_rows",
                    (F.col("total_rows") - F.col("quarantined_rows")).alias("clean_rows")))
    report = counts[0]
    for frame in counts[1:]:
        report = report.unionByName(frame)
    return sinks.materialize(report, f"{out}/report")


def clean_rows(spark: SparkSession, out: str, table: str) -> DataFrame:
    """Clean rows of ``table`` written by ``quarantine_invalid_rows`` at ``out``."""
    return (spark.read.parquet(f"{out}/rows/{table}").filter(F.col("row_status") == "clean")
            .drop("row_status", "violated_rules"))


def quarantined_rows(spark: SparkSession, out: str, table: str) -> DataFrame:
    """Quarantined rows of ``table`` with the rules they break."""
    return (spark.read.parquet(f"{out}/rows/{table}")
            .filter(F.col("row_status") == "quarantined").drop("row_status"))


def _customer_keys(t: ShopTables, cutoff: dt.datetime) -> DataFrame:
    return t.customers.filter(F.col("created_at") < F.lit(cutoff)).select("customer_id")


def _inactive_products(t: ShopTables) -> DataFrame:
    return t.products.filter(F.col("is_active") == F.lit(False)).select("product_id")


def delete_restrict(spark: SparkSession, root: str,
                    customer_cutoff: dt.datetime = DEFAULT_CUSTOMER_CUTOFF) -> DataFrame:
    """Delete candidates that orders or order lines still refer to."""
    t = ShopTables(spark, root)
    return quality.delete_restrict(t.shop_orders, t.order_items,
                                   _customer_keys(t, customer_cutoff), _inactive_products(t))


def delete_cascade(spark: SparkSession, root: str, database: str = "cascaded") -> DataFrame:
    """Delete refunded orders and unreferenced inactive products with their
    dependants.  The remaining rows replace the tables of ``database``, all at
    once after every one is written; the removed ones are returned."""
    path = sinks.new_run_dir(spark, "delete_cascade")
    t = ShopTables(spark, root)
    tables = _tables(spark, root, ["shop_orders", "order_items", "products", "inventory",
                                   "competitor_prices"])
    orders = sinks.materialize(
        t.shop_orders.filter(F.col("order_status") == "refunded").select("order_id").distinct(), f"{path}/orders")
    used = t.order_items.select("product_id").distinct()
    products = sinks.materialize(_inactive_products(t).join(used, "product_id", "left_anti"), f"{path}/products")
    removed, remaining = quality.delete_cascade(tables, orders, products)
    publish(remaining, database)
    return sinks.materialize(removed, f"{path}/removed")


def delete_set_null(spark: SparkSession, root: str,
                    customer_cutoff: dt.datetime = DEFAULT_CUSTOMER_CUTOFF) -> DataFrame:
    """Feedback after deleting old customers and inactive products."""
    t = ShopTables(spark, root)
    out = quality.delete_set_null(t.customer_feedback, _customer_keys(t, customer_cutoff),
                                  _inactive_products(t))
    return out.select("feedback_id", "customer_id", "product_id", "rating")


def delete_where(spark: SparkSession, root: str, predicate: str = "log_id = 0 OR rating > 5",
                 database: str = "pruned") -> DataFrame:
    """Execution log without the rows matching ``predicate``, replacing
    ``database``.workflow_execution_logs."""
    logs = ShopTables(spark, root).workflow_execution_logs
    kept = publish({"workflow_execution_logs": quality.delete_where(logs, predicate)}, database)
    return kept["workflow_execution_logs"].select("log_id", "execution_status", "rating", "created_at")
