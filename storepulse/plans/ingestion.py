"""Webhook ingestion jobs over captured requests stored under ``root``.

The step functions return lazy DataFrames for inspection.  The batch flows
also write their outputs: the parsed and routed batch is written once into a
fresh folder under the work root, and every output is a projection of that
written copy, so each request is decided exactly once even if executors are
lost.  Stored rows and audit rows are appended, never rewritten: to the live
tables under ``target_root`` when it is given, else to tables under ``out`` that
hold only the added rows.  A second run into the same place adds no row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse import schemas
from storepulse.operators import changes, ingest
from storepulse.plans.appending import LiveTables
from storepulse.sources import sinks
from storepulse.sources.requests import (
    FEEDBACK_ENDPOINT,
    INVENTORY_ENDPOINT,
    distinct_requests,
    read_requests as _read_requests,
)
from storepulse.sources.tables import ShopTables, table_path

SECRET_SETTING = "spark.storepulse.webhook.secret"


def configured_secret(spark: SparkSession, secret: str | None = None) -> str | None:
    """The given secret, else the session's setting; with neither, every request is rejected."""
    return spark.conf.get(SECRET_SETTING, None) if secret is None else secret


FEEDBACK_RESULT_COLUMNS = ["request_id", "execution_status", "response_status_code",
                           "feedback_id", "customer_id", "product_id", "feedback_type", "rating",
                           "feedback_text", "feedback_date", "sentiment_label"]


def _requests(spark: SparkSession, root: str, endpoint: str | None) -> DataFrame:
    return _read_requests(spark, table_path(root, "webhook_requests"), endpoint)


def _distinct(spark: SparkSession, root: str, endpoint: str | None) -> DataFrame:
    return distinct_requests(_requests(spark, root, endpoint))


def read_requests(spark: SparkSession, root: str, endpoint: str = FEEDBACK_ENDPOINT,
                  streaming: bool = False) -> DataFrame:
    """Captured requests of one endpoint with the fixed envelope schema.

    With ``streaming=True`` the table is read as a stream to its end into a
    work folder, and the rows that arrived are returned.
    """
    if not streaming:
        return _requests(spark, root, endpoint)
    from storepulse.streaming.ingestion import drain_to_table

    stream = _read_requests(spark, table_path(root, "webhook_requests"), endpoint, streaming=True)
    return drain_to_table(stream, sinks.new_run_dir(spark, "read_requests"))


def authorize_requests(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    secret = configured_secret(spark, secret)
    return (ingest.authorize_requests(_distinct(spark, root, None), secret)
            .select("request_id", "received_at", "endpoint", "auth_status", "body"))


# Copies of a request are identical, so requests are parsed first and the
# copies removed afterwards: filters on parsed values then stay above the
# de-duplication instead of being pushed into the parsing code.

def extract_feedback_payload(spark: SparkSession, root: str) -> DataFrame:
    parsed = ingest.parse_feedback(_requests(spark, root, FEEDBACK_ENDPOINT))
    return distinct_requests(parsed).select(*ingest.FEEDBACK_PAYLOAD_COLUMNS)


def extract_inventory_payload(spark: SparkSession, root: str) -> DataFrame:
    parsed = ingest.parse_inventory(_requests(spark, root, INVENTORY_ENDPOINT))
    return distinct_requests(parsed).select(*ingest.INVENTORY_PAYLOAD_COLUMNS)


def validate_feedback(spark: SparkSession, root: str) -> DataFrame:
    parsed = distinct_requests(ingest.parse_feedback(_requests(spark, root, FEEDBACK_ENDPOINT)))
    return parsed.select("request_id", "errors",
                         F.size("errors").cast("int").alias("error_count"))


def validate_inventory(spark: SparkSession, root: str) -> DataFrame:
    parsed = distinct_requests(ingest.parse_inventory(_requests(spark, root, INVENTORY_ENDPOINT)))
    return parsed.select("request_id", "errors",
                         F.size("errors").cast("int").alias("error_count"))


def clean_feedback(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    secret = configured_secret(spark, secret)
    authorized = ingest.authorize_requests(_requests(spark, root, FEEDBACK_ENDPOINT), secret)
    return ingest.clean_feedback(distinct_requests(ingest.parse_feedback(authorized)))


def clean_inventory(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    secret = configured_secret(spark, secret)
    authorized = ingest.authorize_requests(_requests(spark, root, INVENTORY_ENDPOINT), secret)
    return ingest.clean_inventory(distinct_requests(ingest.parse_inventory(authorized)))


def label_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Stored feedback relabelled from its rating alone."""
    fb = ShopTables(spark, root).customer_feedback
    return fb.select("feedback_id", "rating", ingest.label_sentiment("rating").alias("sentiment_label"))


def _routed_feedback(spark: SparkSession, root: str, secret: str | None) -> DataFrame:
    """Routed feedback requests; bodies are parsed once and the rows written."""
    return _written_routed_feedback(spark, root, secret, sinks.new_run_dir(spark, "routed_feedback"))


def _routed_inventory(spark: SparkSession, root: str, secret: str | None) -> DataFrame:
    """Routed inventory requests; bodies are parsed once and the rows written."""
    return _written_routed_inventory(spark, root, secret, sinks.new_run_dir(spark, "routed_inventory"))


def _written_routed_feedback(spark: SparkSession, root: str, secret: str, out: str) -> DataFrame:
    """Routed feedback requests, parsed once and routed once, each step written
    under ``out`` so every output below reads the same decided rows."""
    t = ShopTables(spark, root)
    parsed = sinks.materialize(
        ingest.parse_feedback_requests(_requests(spark, root, FEEDBACK_ENDPOINT), secret),
        f"{out}/_parsed")
    return sinks.materialize(ingest.route_parsed_feedback(parsed, t.customers, t.products),
                             f"{out}/_routed")


def _written_routed_inventory(spark: SparkSession, root: str, secret: str, out: str) -> DataFrame:
    t = ShopTables(spark, root)
    parsed = sinks.materialize(
        ingest.parse_inventory_requests(_requests(spark, root, INVENTORY_ENDPOINT), secret),
        f"{out}/_parsed")
    return sinks.materialize(ingest.route_parsed_inventory(parsed, t.inventory), f"{out}/_routed")


def route_requests(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """Outcome and status code of every feedback and inventory request."""
    secret = configured_secret(spark, secret)
    return (_routed_feedback(spark, root, secret).select(*ingest.ROUTE_COLUMNS)
            .unionByName(_routed_inventory(spark, root, secret).select(*ingest.ROUTE_COLUMNS)))


def _audit_rows(spark: SparkSession, root: str, secret: str) -> DataFrame:
    return (ingest.feedback_audit_rows(_routed_feedback(spark, root, secret))
            .unionByName(ingest.inventory_audit_rows(_routed_inventory(spark, root, secret))))


def _append_audit(live: LiveTables, logs: DataFrame, audit: DataFrame) -> None:
    """Append ``audit`` rows to the log with new ids in arrival order."""
    numbered = live.numbered(audit, "workflow_execution_logs", "log_id", ["request_id", "workflow_name"],
                             ["created_at", "request_id"], logs)
    live.append(numbered.select(*schemas.WORKFLOW_LOGS.fieldNames()), "workflow_execution_logs", "log_id")


def build_audit_log(spark: SparkSession, root: str, secret: str | None = None,
                    out: str | None = None, target_root: str | None = None) -> DataFrame:
    """One audit row per handled request of both flows.

    The rows are also appended, with new log ids, to the execution log: the
    live table under ``target_root`` when given, else ``out`` (a fresh work
    folder by default), which then holds only the added rows.
    """
    secret = configured_secret(spark, secret)
    out = out or sinks.new_run_dir(spark, "build_audit_log")
    audit = sinks.materialize(_audit_rows(spark, root, secret), f"{out}/_audit")
    _append_audit(LiveTables(target_root or out), ShopTables(spark, root).workflow_execution_logs, audit)
    return audit.select(*ingest.AUDIT_COLUMNS)


def build_responses(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    secret = configured_secret(spark, secret)
    return (ingest.responses(_routed_feedback(spark, root, secret), FEEDBACK_ENDPOINT)
            .unionByName(ingest.responses(_routed_inventory(spark, root, secret),
                                          INVENTORY_ENDPOINT)))


def assign_ids(spark: SparkSession, root: str) -> DataFrame:
    """New feedback ids for the distinct feedback requests, in arrival order."""
    t = ShopTables(spark, root)
    start = changes.max_key(t.customer_feedback, "feedback_id")
    rows = _distinct(spark, root, FEEDBACK_ENDPOINT).select("request_id", "received_at")
    return changes.assign_ids(rows, ["received_at", "request_id"], start).select(
        "request_id", "new_id")


def _feedback_outcomes(routed: DataFrame, existing_feedback: DataFrame, live: LiveTables) -> DataFrame:
    """Per request: outcome, and for successes the stored values with a new id."""
    ok = routed.filter(F.col("execution_status") == "success")
    numbered = live.numbered(ok, "customer_feedback", "feedback_id", ["request_id"],
                             ["received_at", "request_id"], existing_feedback)
    stored = numbered.select(
        "request_id", "execution_status", "response_status_code", "feedback_id", "customer_id",
        "product_id", "feedback_type", "rating", "feedback_text", "feedback_date",
        ingest.label_sentiment("rating").alias("sentiment_label"),
        F.col("received_at").alias("created_at"))
    others = routed.filter(F.col("execution_status") != "success").select(
        "request_id", "execution_status", "response_status_code",
        *[F.lit(None).cast(t).alias(c) for c, t in [
            ("feedback_id", "bigint"), ("customer_id", "bigint"), ("product_id", "bigint"),
            ("feedback_type", "string"), ("rating", "int"), ("feedback_text", "string"),
            ("feedback_date", "timestamp"), ("sentiment_label", "string"),
            ("created_at", "timestamp")]])
    return stored.unionByName(others)


def append_feedback(spark: SparkSession, root: str, secret: str | None = None,
                    out: str | None = None) -> DataFrame:
    """The feedback table with accepted requests appended under new ids.

    Only the added rows are written (``out/customer_feedback_added``); the
    result reads the stored table and those rows together.
    """
    secret = configured_secret(spark, secret)
    out = out or sinks.new_run_dir(spark, "append_feedback")
    t = ShopTables(spark, root)
    routed = _written_routed_feedback(spark, root, secret, out)
    outcomes = _feedback_outcomes(routed, t.customer_feedback, LiveTables(out))
    new_rows = (outcomes.filter(F.col("execution_status") == "success")
                .select(*schemas.CUSTOMER_FEEDBACK.fieldNames()))
    added = sinks.materialize(new_rows, f"{out}/customer_feedback_added")
    return t.customer_feedback.unionByName(added)


def accepted_inventory_updates(spark: SparkSession, root: str, secret: str) -> DataFrame:
    """Stock updates of the captured requests that pass every check."""
    return ingest.successful_inventory_updates(_routed_inventory(spark, root, secret))


def apply_inventory_updates(spark: SparkSession, root: str,
                            secret: str | None = None) -> DataFrame:
    """Inventory after applying every accepted update, the last arrival winning."""
    updates = accepted_inventory_updates(spark, root, configured_secret(spark, secret))
    return changes.apply_inventory_updates(ShopTables(spark, root).inventory, updates)


def ingest_feedback_batch(spark: SparkSession, root: str, secret: str | None = None,
                          out: str | None = None, target_root: str | None = None) -> DataFrame:
    """The whole feedback flow over the stored requests.

    Appends the accepted requests to ``customer_feedback`` and one audit row
    per request to ``workflow_execution_logs`` (see the module docstring for
    where), and writes one reply per request to ``out/responses``.  Returns one
    row per request with its outcome and, for successes, the stored values.
    """
    secret = configured_secret(spark, secret)
    out = out or sinks.new_run_dir(spark, "ingest_feedback_batch")
    t = ShopTables(spark, root)
    routed = _written_routed_feedback(spark, root, secret, out)
    live = LiveTables(target_root or out)
    outcomes = sinks.materialize(_feedback_outcomes(routed, t.customer_feedback, live),
                                 f"{out}/_outcomes")
    new_rows = (outcomes.filter(F.col("execution_status") == "success")
                .select(*schemas.CUSTOMER_FEEDBACK.fieldNames()))
    live.append(new_rows, "customer_feedback", "feedback_id")
    _append_audit(live, t.workflow_execution_logs, ingest.feedback_audit_rows(routed))
    sinks.write_table(ingest.responses(routed, FEEDBACK_ENDPOINT), f"{out}/responses")
    return outcomes.select(*FEEDBACK_RESULT_COLUMNS)


def ingest_inventory_batch(spark: SparkSession, root: str, secret: str | None = None,
                           out: str | None = None, target_root: str | None = None) -> DataFrame:
    """The whole inventory flow over the stored requests.

    Writes under ``out``: ``inventory`` (the keyed stock table after the
    accepted updates), ``inventory_updates`` (accepted updates with their
    arrival key) and ``responses``; appends one audit row per request to
    ``workflow_execution_logs``.  Returns the new inventory.
    """
    secret = configured_secret(spark, secret)
    out = out or sinks.new_run_dir(spark, "ingest_inventory_batch")
    t = ShopTables(spark, root)
    routed = _written_routed_inventory(spark, root, secret, out)
    updates = sinks.materialize(ingest.successful_inventory_updates(routed),
                                f"{out}/inventory_updates")
    _append_audit(LiveTables(target_root or out), t.workflow_execution_logs, ingest.inventory_audit_rows(routed))
    sinks.write_table(ingest.responses(routed, INVENTORY_ENDPOINT), f"{out}/responses")
    return sinks.materialize(changes.apply_inventory_updates(t.inventory, updates),
                             f"{out}/inventory")


def stock_history_alerts(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """Each accepted update with the previous quantity and a fell-below flag."""
    secret = configured_secret(spark, secret)
    from storepulse.operators.stock import stock_history

    t = ShopTables(spark, root)
    updates = ingest.successful_inventory_updates(_routed_inventory(spark, root, secret))
    return stock_history(t.inventory, updates)


COMPETITOR_PRICE_RESULT_COLUMNS = ["request_id", "execution_status", "response_status_code",
                                   "competitor_price_id", "product_id", "competitor_name",
                                   "competitor_product_url", "competitor_price", "checked_at"]


def ingest_competitor_prices(requests: DataFrame, products: DataFrame,
                             competitor_prices: DataFrame, logs: DataFrame, secret: str,
                             out: str, target_root: str | None = None) -> DataFrame:
    """The competitor price flow over a batch of captured requests.

    Authorizes, coerces and validates each distinct request, stores accepted
    observations under new ids after the current maximum (in arrival order),
    appends them to ``competitor_prices`` and one audit row per request (only
    product_id logged) to ``workflow_execution_logs``, and writes ``responses``
    under ``out``.  Returns one row per request with its outcome and, for
    successes, the stored values.
    """
    parsed = sinks.materialize(
        ingest.parse_competitor_price_requests(
            requests.filter(F.col("endpoint") == ingest.COMPETITOR_PRICE_ENDPOINT), secret),
        f"{out}/_parsed")
    routed = sinks.materialize(ingest.route_parsed_competitor_price(parsed, products),
                               f"{out}/_routed")
    live = LiveTables(target_root or out)
    ok = routed.filter(F.col("execution_status") == "success")
    stored = live.numbered(ok, "competitor_prices", "competitor_price_id", ["request_id"],
                           ["received_at", "request_id"], competitor_prices)
    stored = stored.select(*COMPETITOR_PRICE_RESULT_COLUMNS)
    others = routed.filter(F.col("execution_status") != "success").select(
        "request_id", "execution_status", "response_status_code",
        *[F.lit(None).cast(t).alias(c) for c, t in [
            ("competitor_price_id", "bigint"), ("product_id", "bigint"),
            ("competitor_name", "string"), ("competitor_product_url", "string"),
            ("competitor_price", "decimal(10,2)"), ("checked_at", "timestamp")]])
    outcomes = sinks.materialize(stored.unionByName(others), f"{out}/_outcomes")
    new_rows = (outcomes.filter(F.col("execution_status") == "success")
                .select(*schemas.COMPETITOR_PRICES.fieldNames()))
    live.append(new_rows, "competitor_prices", "competitor_price_id")
    _append_audit(live, logs, ingest.inventory_audit_rows(routed))
    sinks.write_table(ingest.responses(routed, ingest.COMPETITOR_PRICE_ENDPOINT),
                      f"{out}/responses")
    return outcomes


ORDER_RESULT_COLUMNS = ["request_id", "execution_status", "response_status_code", "order_id",
                        "customer_id", "item_count", "total_amount"]


def ingest_orders(requests: DataFrame, customers: DataFrame, products: DataFrame,
                  orders: DataFrame, order_items: DataFrame, logs: DataFrame, secret: str,
                  out: str, target_root: str | None = None) -> DataFrame:
    """The order flow over a batch of captured requests.

    Accepted orders get new order ids after the current maximum in arrival
    order and are stored as ``pending`` with ``total_amount`` = the sum of
    their line totals; their lines get new ids in (arrival, item position)
    order.  Appends them to ``shop_orders`` and ``order_items``, one audit
    row per request to ``workflow_execution_logs``, writes ``responses``
    under ``out``, and returns one row per request with its outcome.
    """
    from storepulse.operators import order_flow

    parsed = sinks.materialize(
        order_flow.parse_order_requests(
            requests.filter(F.col("endpoint") == order_flow.ORDER_ENDPOINT), secret),
        f"{out}/_parsed")
    routed = sinks.materialize(order_flow.route_parsed_orders(parsed, customers, products),
                               f"{out}/_routed")
    lines = sinks.materialize(order_flow.order_lines(routed), f"{out}/_lines")
    live = LiveTables(target_root or out)
    totals = lines.groupBy("request_id").agg(F.sum("line_total").alias("total_amount"),
                                             F.count(F.lit(1)).alias("item_count"))
    ok = routed.filter(F.col("execution_status") == "success").join(totals, "request_id", "left")
    numbered = live.numbered(ok, "shop_orders", "order_id", ["request_id"], ["received_at", "request_id"], orders)
    new_orders = sinks.materialize(numbered.select(
        "request_id", "order_id", "customer_id", "received_at", "order_date", "sales_channel",
        "shipping_country", "shipping_city",
        F.col("total_amount").cast("decimal(12,2)").alias("total_amount"),
        F.col("item_count").cast("bigint").alias("item_count")), f"{out}/_new_orders")
    new_lines = live.numbered(
        lines.join(new_orders.select("request_id", "order_id"), "request_id", "inner"),
        "order_items", "order_item_id", ["request_id", "position"],
        ["received_at", "request_id", "position"], order_items)
    live.append(new_orders.select(
        "order_id", "customer_id", F.coalesce("order_date", "received_at").alias("order_date"),
        F.lit("pending").alias("order_status"), "sales_channel", "shipping_country",
        "shipping_city", "total_amount", F.col("received_at").alias("created_at")),
        "shop_orders", "order_id")
    live.append(new_lines.select(*schemas.ORDER_ITEMS.fieldNames()), "order_items", "order_item_id")
    _append_audit(live, logs, order_flow.audit_rows(routed))
    sinks.write_table(order_flow.responses(routed), f"{out}/responses")
    others = routed.filter(F.col("execution_status") != "success").select(
        "request_id", "execution_status", "response_status_code",
        F.lit(None).cast("bigint").alias("order_id"), F.lit(None).cast("bigint").alias("customer_id"),
        F.lit(None).cast("bigint").alias("item_count"),
        F.lit(None).cast("decimal(12,2)").alias("total_amount"))
    accepted = new_orders.select(
        "request_id", F.lit("success").alias("execution_status"),
        F.lit(200).alias("response_status_code"), "order_id", "customer_id", "item_count",
        "total_amount")
    return accepted.unionByName(others).select(*ORDER_RESULT_COLUMNS)


def order_ingestion(spark: SparkSession, root: str, secret: str | None = None,
                    out: str | None = None, target_root: str | None = None) -> DataFrame:
    """The order flow over the captured order requests under ``root``."""
    t = ShopTables(spark, root)
    return ingest_orders(
        _read_requests(spark, table_path(root, "order_requests")), t.customers, t.products, t.shop_orders,
        t.order_items, t.workflow_execution_logs, configured_secret(spark, secret),
        out or sinks.new_run_dir(spark, "order_ingestion"), target_root)


def competitor_price_ingestion(spark: SparkSession, root: str, secret: str | None = None,
                               out: str | None = None, target_root: str | None = None) -> DataFrame:
    """The competitor price flow over the captured price requests under ``root``."""
    t = ShopTables(spark, root)
    return ingest_competitor_prices(
        _read_requests(spark, table_path(root, "competitor_price_requests")), t.products, t.competitor_prices,
        t.workflow_execution_logs, configured_secret(spark, secret),
        out or sinks.new_run_dir(spark, "competitor_price_ingestion"), target_root)
