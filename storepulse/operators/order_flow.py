"""Order webhook flow: new orders with their lines, authorized, validated,
stored and audited like the feedback flow.

Body: ``customer_id``, ``sales_channel``, ``shipping_country``, optional
``shipping_city`` and ``order_date``, and ``items``, a list of
``{product_id, quantity, unit_price, discount_amount?}``.  Each item is
coerced with the same rules as other fields (money as exact decimals with at
most two places) and its failures are reported with its 1-based position.
An accepted order is stored as ``pending`` with its total equal to the sum of
its line totals; its lines get new ids in item order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse import schemas
from storepulse.functions import payload
from storepulse.operators import ingest
from storepulse.operators.ingest import _code, _errors, _failed, _reasons, flag_known
from storepulse.sources.requests import distinct_requests

ORDER_ENDPOINT = "new-order"
WORKFLOW_NAME, EVENT_SOURCE = "order_webhook", "order-webhook"
SUCCESS_MESSAGE = "Order stored"
CHANNELS = schemas.DOMAINS["shop_orders"]["sales_channel"]

ORDER_MESSAGES = [
    "customer_id is required and must be a positive number",
    "sales_channel must be one of: online_store, marketplace, manual_invoice",
    "shipping_country is required and cannot be empty",
    "items is required and must be a non-empty list",
]


def _item_messages(position: F.Column) -> list[F.Column]:
    prefix = F.concat(F.lit("items["), position.cast("string"), F.lit("]."))
    return [F.concat(prefix, F.lit(m)) for m in (
        "product_id is required and must be a positive number",
        "quantity is required and must be a number greater than 0",
        "unit_price is required and must be a number greater than or equal to 0 "
        "with at most two decimals",
        "discount_amount must be a number greater than or equal to 0 with at most two "
        "decimals when provided")]


def parse_order_items(requests: DataFrame, body: str = "body") -> DataFrame:
    """One row per item of each request body (JSON text or parsed variant),
    coerced, with its failures."""
    parsed = F.col(body) if dict(requests.dtypes)[body] == "variant" else payload.parse_body(
        F.col(body))
    items = (requests.select(
        "request_id", "received_at",
        F.posexplode(F.try_variant_get(parsed, "$.items", "array<variant>")).alias("pos", "item"))
        .select("request_id", "received_at", (F.col("pos") + 1).alias("position"),
                F.col("item").alias("item_body")))
    df = payload.coerce_fields(items, "item_body",
                               integers={"product_id": "bigint", "quantity": "int"},
                               texts=[], dates=[], received_at="received_at",
                               moneys=["unit_price", "discount_amount"])
    c = F.col
    msg = _item_messages(c("position"))
    discount_given = c("discount_amount__provided") & ~c("discount_amount__blank")
    errors = F.array_compact(F.array(
        F.when(~F.coalesce(c("product_id__whole") & (c("product_id__number") > 0), F.lit(False)),
               msg[0]),
        F.when(~F.coalesce(c("quantity__whole") & (c("quantity__number") > 0), F.lit(False)),
               msg[1]),
        F.when(~F.coalesce(c("unit_price__valid") & (c("unit_price__number") >= 0), F.lit(False)),
               msg[2]),
        F.when(~F.coalesce(~discount_given | (c("discount_amount__valid")
                                              & (c("discount_amount__number") >= 0)),
                           F.lit(False)), msg[3])))
    storable = (c("product_id__storable") & c("quantity__storable") & c("unit_price__storable")
                & (~discount_given | c("discount_amount__storable")))
    return df.select(
        "request_id", "position", "product_id", "quantity", "unit_price",
        F.when(discount_given, c("discount_amount")).otherwise(F.lit(0).cast("decimal(10,2)"))
        .alias("discount_amount"),
        errors.alias("item_errors"), storable.alias("item_storable"))


def parse_order_requests(requests: DataFrame, secret: str | None) -> DataFrame:
    """Authorized, coerced and validated order requests, one row per request_id,
    with their items nested in position order."""
    authorized = (distinct_requests(ingest.authorize_requests(requests, secret))
                  .withColumn("_body", payload.parse_body(F.col("body"))).drop("body"))
    head = payload.coerce_fields(
        authorized, "_body", integers={"customer_id": "bigint"},
        texts=["sales_channel", "shipping_country", "shipping_city"], dates=["order_date"],
        received_at="received_at")
    items = parse_order_items(authorized, "_body")
    per_order = (items.groupBy("request_id")
                 .agg(F.array_sort(F.collect_list(F.struct(
                     "position", "product_id", "quantity", "unit_price", "discount_amount",
                     "item_errors", "item_storable"))).alias("items")))
    c = F.col
    joined = head.join(per_order, "request_id", "left")
    item_errors = F.flatten(F.transform(F.coalesce(c("items"), F.array()),
                                        lambda i: i["item_errors"]))
    errors = F.concat(_errors(
        _failed(c("customer_id__whole") & (c("customer_id__number") > 0), ORDER_MESSAGES[0]),
        _failed(c("sales_channel").isin(*CHANNELS), ORDER_MESSAGES[1]),
        _failed(c("shipping_country") != "", ORDER_MESSAGES[2]),
        _failed(F.size(F.coalesce(c("items"), F.array())) > 0, ORDER_MESSAGES[3])),
        item_errors)
    items_storable = F.forall(F.coalesce(c("items"), F.array()), lambda i: i["item_storable"])
    unstorable = _reasons(
        (~c("customer_id__storable"), "customer_id is out of range"),
        (~items_storable, "an item value is out of range"),
        (~c("order_date__storable"), "order_date is not a valid date"))
    return joined.select(
        "request_id", "received_at", "endpoint", "auth_status", "customer_id", "sales_channel",
        "shipping_country", F.nullif(c("shipping_city"), F.lit("")).alias("shipping_city"),
        "order_date", "items",
        unstorable.alias("_unstorable"), errors.alias("errors"),
        c("customer_id__raw").alias("_raw_customer_id"))


def route_parsed_orders(parsed: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Outcome of each parsed order request; unknown customers or products are errors."""
    parsed = flag_known(parsed, "customer_id", customers, "customer_id", "_customer_known")
    item_products = parsed.select("request_id", F.explode_outer("items.product_id")
                                  .alias("product_id"))
    flagged = flag_known(item_products, "product_id", products, "product_id", "_known")
    unknown = (flagged.filter(F.col("product_id").isNotNull() & ~F.col("_known"))
               .select("request_id").distinct().withColumn("_unknown_product", F.lit(True)))
    parsed = parsed.join(unknown, "request_id", "left")
    c = F.col
    unstorable = F.coalesce(c("_unstorable"), _reasons(
        (c("customer_id").isNotNull() & ~c("_customer_known"), "customer_id does not exist"),
        (F.coalesce(c("_unknown_product"), F.lit(False)), "an item product_id does not exist")))
    status = (F.when(c("auth_status") != "authorized", F.lit("unauthorized"))
              .when(F.size("errors") > 0, F.lit("validation_error"))
              .when(unstorable.isNotNull(), F.lit("error"))
              .otherwise(F.lit("success")))
    return parsed.select(
        "*", F.lit(WORKFLOW_NAME).alias("workflow_name"), F.lit(EVENT_SOURCE).alias("event_source"),
        status.alias("execution_status"), unstorable.alias("error_reason")
    ).withColumn("response_status_code", _code(F.col("execution_status")))


def order_lines(routed: DataFrame) -> DataFrame:
    """Lines of accepted orders with their line totals, in item order."""
    ok = routed.filter(F.col("execution_status") == "success")
    return (ok.select("request_id", "received_at", F.explode("items").alias("i"))
            .select("request_id", "received_at", "i.position", "i.product_id", "i.quantity",
                    "i.unit_price", "i.discount_amount",
                    (F.col("i.quantity") * F.col("i.unit_price") - F.col("i.discount_amount"))
                    .alias("line_total")))


def audit_rows(routed: DataFrame) -> DataFrame:
    """Audit rows: customer_id is logged (raw for validation errors)."""
    none = F.lit(None)
    return ingest._audit(routed, (F.col("customer_id"), F.col("_raw_customer_id")),
                         (none, none), (none, none), (none, none))


def responses(routed: DataFrame) -> DataFrame:
    status = F.col("execution_status")
    body = F.struct(
        F.when(status == "unauthorized", F.lit("unauthorized")).alias("auth_status"),
        F.when(status == "success", F.lit("success")).otherwise(F.lit("error")).alias("status"),
        (F.when(status == "success", F.lit(SUCCESS_MESSAGE))
         .when(status == "unauthorized", F.lit(ingest.UNAUTHORIZED_MESSAGE))
         .when(status == "validation_error", F.lit(ingest.INVALID_MESSAGE))
         .otherwise(F.col("error_reason"))).alias("message"),
        F.when(status == "validation_error", F.col("errors")).alias("errors"))
    return routed.select("request_id", F.col("response_status_code").alias("status_code"),
                         F.to_json(body).alias("body"))
