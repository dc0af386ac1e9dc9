"""The two webhook flows (customer feedback and inventory updates) as DataFrame steps.

A request is authorized by a shared secret, its JSON body is coerced and
validated, and it ends in exactly one outcome:

==================  ====  =========================================================
execution_status    code  meaning
==================  ====  =========================================================
unauthorized        401   the shared secret is missing or wrong
validation_error    400   the body breaks one or more rules (all are listed)
error               500   valid, but the row cannot be stored (unknown customer,
                          product or stock row; value out of range; bad date)
success             200   stored
==================  ====  =========================================================

Instead of branches, each step adds columns to one DataFrame with one row per
request; stored rows, audit rows and replies are projections of it.  The body
is parsed once, and headers and the secret never reach any output: the
secret is compared by SHA-256 digest, so it does not appear in query plans.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions import payload
from storepulse.sources.requests import (
    COMPETITOR_PRICE_ENDPOINT,
    FEEDBACK_ENDPOINT,
    INVENTORY_ENDPOINT,
    distinct_requests,
)

# Header names that may carry the shared secret, in the order they are tried.
SECRET_HEADERS = ["x-webhook-secret", "X-Webhook-Secret", "X-WEBHOOK-SECRET"]

FEEDBACK_TYPES = ["review", "support_ticket", "complaint", "product_question"]

# Validation messages, in rule order; they are output data (audit log, replies).
FEEDBACK_MESSAGES = [
    "customer_id is required and must be a positive number",
    "product_id is required and must be a positive number",
    "feedback_type must be one of: review, support_ticket, complaint, product_question",
    "rating must be a number between 1 and 5",
    "feedback_text is required and cannot be empty",
]
INVENTORY_MESSAGES = [
    "product_id is required and must be a positive number",
    "quantity_on_hand is required and must be a number greater than or equal to 0",
    "reorder_level must be a number greater than or equal to 0 when provided",
]

COMPETITOR_PRICE_MESSAGES = [
    "product_id is required and must be a positive number",
    "competitor_name is required and cannot be empty",
    "competitor_price is required and must be a number greater than or equal to 0 "
    "with at most two decimals",
]

# (workflow_name, event_source) written to the audit log per endpoint.
FLOW_NAMES = {
    FEEDBACK_ENDPOINT: ("customer_feedback_webhook", "customer-feedback-webhook"),
    INVENTORY_ENDPOINT: ("inventory_update_webhook", "inventory-update-webhook"),
    COMPETITOR_PRICE_ENDPOINT: ("competitor_price_webhook", "competitor-price-webhook"),
}

# Reply texts.
SUCCESS_MESSAGES = {
    FEEDBACK_ENDPOINT: "Customer feedback inserted into PostgreSQL",
    INVENTORY_ENDPOINT: "Inventory updated in PostgreSQL",
    COMPETITOR_PRICE_ENDPOINT: "Competitor price stored",
}
UNAUTHORIZED_MESSAGE = "Unauthorized request"
INVALID_MESSAGE = "Invalid payload"

STATUS_CODES = {"unauthorized": 401, "validation_error": 400, "error": 500, "success": 200}


def _digest(secret: str) -> str:
    return hashlib.sha256(secret.encode("utf-8")).hexdigest()


def presented_secret(headers: Column) -> Column:
    """First non-empty value among the secret header spellings (exact keys)."""
    return F.coalesce(*[F.nullif(F.try_element_at(headers, F.lit(k)), F.lit(""))
                        for k in SECRET_HEADERS])


def authorize_requests(requests: DataFrame, secret: str | None) -> DataFrame:
    """Add ``auth_status``; drop headers, and the body of rejected requests.

    An unset or empty configured secret rejects every request.
    """
    if secret:
        ok = F.coalesce(F.sha2(presented_secret(F.col("headers")), 256)
                        == F.lit(_digest(secret)), F.lit(False))
    else:
        ok = F.lit(False)
    status = F.when(ok, F.lit("authorized")).otherwise(F.lit("unauthorized"))
    return (requests.withColumn("auth_status", status)
            .withColumn("body", F.when(ok, F.col("body")))
            .drop("headers"))


# ---- extraction ------------------------------------------------------------

def _failed(ok: Column, message: str) -> Column:
    """The message when ``ok`` is not true: a NULL outcome fails the rule."""
    return F.when(~F.coalesce(ok, F.lit(False)), F.lit(message))


def _errors(*checks: Column) -> Column:
    return F.array_compact(F.array(*checks))


def _reasons(*pairs: tuple[Column, str]) -> Column:
    """``; ``-joined reasons whose condition holds, NULL when none does."""
    arr = F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(m))
                                    for c, m in pairs]))
    return F.when(F.size(arr) > 0, F.array_join(arr, "; "))


def parse_feedback(requests: DataFrame) -> DataFrame:
    """Coerced, validated feedback requests (one row per input row).

    Adds the typed fields, ``storable``, ``errors`` (in rule order) and the
    raw values kept in validation-error audit rows.  The body is read as
    sent; authorization is applied by the router.
    """
    df = payload.coerce_fields(
        requests, "body", integers={"customer_id": "bigint", "product_id": "bigint",
                                    "rating": "int"},
        texts=["feedback_type", "feedback_text"], dates=["feedback_date"],
        received_at="received_at")
    c = F.col
    errors = _errors(
        _failed(c("customer_id__whole") & (c("customer_id__number") > 0), FEEDBACK_MESSAGES[0]),
        _failed(c("product_id__whole") & (c("product_id__number") > 0), FEEDBACK_MESSAGES[1]),
        _failed(c("feedback_type").isin(*FEEDBACK_TYPES), FEEDBACK_MESSAGES[2]),
        _failed(c("rating__whole") & (c("rating__number") >= 1) & (c("rating__number") <= 5),
                FEEDBACK_MESSAGES[3]),
        _failed(c("feedback_text") != "", FEEDBACK_MESSAGES[4]))
    unstorable = _reasons(
        (~c("customer_id__storable"), "customer_id is out of range"),
        (~c("product_id__storable"), "product_id is out of range"),
        (~c("rating__storable"), "rating is out of range"),
        (~c("feedback_date__storable"), "feedback_date is not a valid date"))
    return df.select(
        *(name for name in requests.columns if name != "body"),  # nothing reads it from here on
        "customer_id", "product_id", "feedback_type", "rating", "feedback_text", "feedback_date",
        unstorable.isNull().alias("storable"),
        unstorable.alias("_unstorable"),
        errors.alias("errors"),
        c("customer_id__raw").alias("_raw_customer_id"),
        c("product_id__raw").alias("_raw_product_id"),
        c("feedback_type__raw").alias("_raw_feedback_type"),
        c("rating__raw").alias("_raw_rating"))


def parse_inventory(requests: DataFrame) -> DataFrame:
    """Coerced, validated inventory requests (one row per input row).

    Whole numbers beyond their column's range pass the rules and are not storable.
    """
    df = payload.coerce_fields(
        requests, "body", integers={"product_id": "bigint", "quantity_on_hand": "int",
                                    "reorder_level": "int"},
        texts=["update_reason"], dates=["updated_at"], received_at="received_at")
    c = F.col
    level_provided = c("reorder_level__provided") & ~c("reorder_level__blank")
    errors = _errors(
        _failed(~c("product_id__storable") | c("product_id__whole") & (c("product_id__number") > 0), INVENTORY_MESSAGES[0]),
        _failed(~c("quantity_on_hand__storable") | c("quantity_on_hand__provided")
                & c("quantity_on_hand__whole") & (c("quantity_on_hand__number") >= 0), INVENTORY_MESSAGES[1]),
        _failed(~level_provided | ~c("reorder_level__storable")
                | (c("reorder_level__whole") & (c("reorder_level__number") >= 0)),
                INVENTORY_MESSAGES[2]))
    unstorable = _reasons(
        (~c("product_id__storable"), "product_id is out of range"),
        (~c("quantity_on_hand__storable"), "quantity_on_hand is out of range"),
        (level_provided & ~c("reorder_level__storable"), "reorder_level is out of range"),
        (~c("updated_at__storable"), "updated_at is not a valid date"))
    return df.select(
        *(name for name in requests.columns if name != "body"),  # nothing reads it from here on
        "product_id", "quantity_on_hand",
        c("quantity_on_hand__provided").alias("quantity_provided"),
        F.when(level_provided, c("reorder_level")).alias("reorder_level"),
        level_provided.alias("level_provided"),
        F.coalesce(c("update_reason"), F.lit("")).alias("update_reason"),
        "updated_at",
        unstorable.isNull().alias("storable"),
        unstorable.alias("_unstorable"),
        errors.alias("errors"),
        c("product_id__raw").alias("_raw_product_id"))


def parse_competitor_price(requests: DataFrame) -> DataFrame:
    """Coerced, validated competitor price observations (one row per input row).

    A price is an exact decimal with at most two places; the url is optional
    (empty means none); ``checked_at`` defaults to the time of receipt.
    Names longer than the column allows cannot be stored.
    """
    df = payload.coerce_fields(
        requests, "body", integers={"product_id": "bigint"},
        texts=["competitor_name", "competitor_product_url"], dates=["checked_at"],
        received_at="received_at", moneys=["competitor_price"])
    c = F.col
    errors = _errors(
        _failed(c("product_id__whole") & (c("product_id__number") > 0),
                COMPETITOR_PRICE_MESSAGES[0]),
        _failed(c("competitor_name") != "", COMPETITOR_PRICE_MESSAGES[1]),
        _failed(c("competitor_price__valid") & (c("competitor_price__number") >= 0),
                COMPETITOR_PRICE_MESSAGES[2]))
    unstorable = _reasons(
        (~c("product_id__storable"), "product_id is out of range"),
        (~c("competitor_price__storable"), "competitor_price is out of range"),
        (F.length("competitor_name") > 255, "competitor_name is longer than 255 characters"),
        (~c("checked_at__storable"), "checked_at is not a valid date"))
    return df.select(
        *(name for name in requests.columns if name != "body"),  # nothing reads it from here on
        "product_id", "competitor_name",
        F.nullif(c("competitor_product_url"), F.lit("")).alias("competitor_product_url"),
        "competitor_price", "checked_at",
        unstorable.isNull().alias("storable"),
        unstorable.alias("_unstorable"),
        errors.alias("errors"),
        c("product_id__raw").alias("_raw_product_id"))


FEEDBACK_PAYLOAD_COLUMNS = ["request_id", "customer_id", "product_id", "feedback_type", "rating",
                            "feedback_text", "feedback_date", "storable"]
INVENTORY_PAYLOAD_COLUMNS = ["request_id", "product_id", "quantity_on_hand", "quantity_provided",
                             "reorder_level", "level_provided", "update_reason", "updated_at",
                             "storable"]


def extract_feedback_payload(requests: DataFrame) -> DataFrame:
    return parse_feedback(requests).select(*FEEDBACK_PAYLOAD_COLUMNS)


def extract_inventory_payload(requests: DataFrame) -> DataFrame:
    return parse_inventory(requests).select(*INVENTORY_PAYLOAD_COLUMNS)


def validate_feedback(requests: DataFrame) -> DataFrame:
    return (parse_feedback(requests)
            .select("request_id", "errors", F.size("errors").cast("int").alias("error_count")))


def validate_inventory(requests: DataFrame) -> DataFrame:
    return (parse_inventory(requests)
            .select("request_id", "errors", F.size("errors").cast("int").alias("error_count")))


def label_sentiment(rating: Column | str = "rating") -> Column:
    """positive for rating >= 4, neutral for 3, negative below; NULL stays NULL."""
    r = F.col(rating) if isinstance(rating, str) else rating
    return (F.when(r >= 4, F.lit("positive"))
            .when(r == 3, F.lit("neutral"))
            .when(r <= 2, F.lit("negative")))


# ---- routing ---------------------------------------------------------------

def flag_known(df: DataFrame, column: str, parent: DataFrame, parent_column: str,
               flag: str) -> DataFrame:
    """Add boolean ``flag``: whether ``column`` names a row of ``parent``.

    Only the distinct requested keys meet the parent table, so a key named by
    many requests costs one row in that join; the (small) set of known keys
    then returns to the requests through a size-checked broadcast.
    """
    wanted = df.select(F.col(column).alias("_k")).filter(F.col("_k").isNotNull()).distinct()
    known = (wanted.join(parent.select(F.col(parent_column).alias("_k")).distinct(), "_k",
                         "left_semi")
             .select(F.col("_k").alias(column), F.lit(True).alias(flag)))
    return (df.join(known, column, "left")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))


def _status(auth_ok: Column, errors: Column, unstorable: Column) -> Column:
    return (F.when(~auth_ok, F.lit("unauthorized"))
            .when(F.size(errors) > 0, F.lit("validation_error"))
            .when(unstorable.isNotNull(), F.lit("error"))
            .otherwise(F.lit("success")))


def _code(status: Column) -> Column:
    expr = F.lit(None).cast("int")
    for name, code in STATUS_CODES.items():
        expr = F.when(status == name, F.lit(code)).otherwise(expr)
    return expr.cast("int")


def parse_feedback_requests(requests: DataFrame, secret: str | None) -> DataFrame:
    """Authorized, coerced and validated feedback requests, one row per request_id.

    Rows sharing a request_id are identical copies; they are parsed and then
    reduced to one, so filters on parsed values stay above that step.
    """
    return distinct_requests(parse_feedback(authorize_requests(requests, secret)))


def parse_inventory_requests(requests: DataFrame, secret: str | None) -> DataFrame:
    """Authorized, coerced and validated inventory requests, one row per request_id."""
    return distinct_requests(parse_inventory(authorize_requests(requests, secret)))


def route_parsed_feedback(parsed: DataFrame, customers: DataFrame,
                          products: DataFrame) -> DataFrame:
    """Outcome and status code of each parsed feedback request."""
    parsed = flag_known(parsed, "customer_id", customers, "customer_id", "_customer_known")
    parsed = flag_known(parsed, "product_id", products, "product_id", "_product_known")
    unstorable = F.coalesce(
        F.col("_unstorable"),
        _reasons((F.col("customer_id").isNotNull() & ~F.col("_customer_known"),
                  "customer_id does not exist"),
                 (F.col("product_id").isNotNull() & ~F.col("_product_known"),
                  "product_id does not exist")))
    status = _status(F.col("auth_status") == "authorized", F.col("errors"), unstorable)
    workflow, source = FLOW_NAMES[FEEDBACK_ENDPOINT]
    return parsed.select(
        "*", F.lit(workflow).alias("workflow_name"), F.lit(source).alias("event_source"),
        status.alias("execution_status"), unstorable.alias("error_reason")
    ).withColumn("response_status_code", _code(F.col("execution_status")))


def route_parsed_inventory(parsed: DataFrame, inventory: DataFrame) -> DataFrame:
    """Outcome and status code of each parsed inventory request."""
    parsed = flag_known(parsed, "product_id", inventory, "product_id", "_stock_known")
    unstorable = F.coalesce(
        F.col("_unstorable"),
        _reasons((F.col("product_id").isNotNull() & ~F.col("_stock_known"),
                  "product_id has no inventory row")))
    status = _status(F.col("auth_status") == "authorized", F.col("errors"), unstorable)
    workflow, source = FLOW_NAMES[INVENTORY_ENDPOINT]
    return parsed.select(
        "*", F.lit(workflow).alias("workflow_name"), F.lit(source).alias("event_source"),
        status.alias("execution_status"), unstorable.alias("error_reason")
    ).withColumn("response_status_code", _code(F.col("execution_status")))


def parse_competitor_price_requests(requests: DataFrame, secret: str | None) -> DataFrame:
    """Authorized, coerced and validated price observations, one row per request_id."""
    return distinct_requests(parse_competitor_price(authorize_requests(requests, secret)))


def route_parsed_competitor_price(parsed: DataFrame, products: DataFrame) -> DataFrame:
    """Outcome and status code of each parsed competitor price request."""
    parsed = flag_known(parsed, "product_id", products, "product_id", "_product_known")
    unstorable = F.coalesce(
        F.col("_unstorable"),
        _reasons((F.col("product_id").isNotNull() & ~F.col("_product_known"),
                  "product_id does not exist")))
    status = _status(F.col("auth_status") == "authorized", F.col("errors"), unstorable)
    workflow, source = FLOW_NAMES[COMPETITOR_PRICE_ENDPOINT]
    return parsed.select(
        "*", F.lit(workflow).alias("workflow_name"), F.lit(source).alias("event_source"),
        status.alias("execution_status"), unstorable.alias("error_reason")
    ).withColumn("response_status_code", _code(F.col("execution_status")))


def route_feedback(requests: DataFrame, customers: DataFrame, products: DataFrame,
                   secret: str | None) -> DataFrame:
    """One routed row per distinct feedback request: outcome, code and payload columns."""
    return route_parsed_feedback(parse_feedback_requests(requests, secret), customers, products)


def route_inventory(requests: DataFrame, inventory: DataFrame, secret: str | None) -> DataFrame:
    """One routed row per distinct inventory request."""
    return route_parsed_inventory(parse_inventory_requests(requests, secret), inventory)


ROUTE_COLUMNS = ["request_id", "endpoint", "workflow_name", "event_source", "execution_status",
                 "response_status_code"]


# ---- outputs ---------------------------------------------------------------

AUDIT_COLUMNS = ["request_id", "workflow_name", "event_source", "execution_status",
                 "auth_status", "payload_status", "response_status_code", "customer_id",
                 "product_id", "feedback_type", "rating", "error_message", "created_at"]


def _audit(routed: DataFrame, customer_id: Column, product_id: Column, feedback_type: Column,
           rating: Column) -> DataFrame:
    status = F.col("execution_status")
    unauthorized = status == "unauthorized"
    invalid = status == "validation_error"

    def keep(clean: Column, raw: Column) -> Column:
        return F.when(unauthorized, F.lit(None)).when(invalid, raw).otherwise(clean)

    return routed.select(
        "request_id", "workflow_name", "event_source", "execution_status",
        F.when(unauthorized, F.lit("unauthorized")).otherwise(F.lit("authorized"))
        .alias("auth_status"),
        F.when(unauthorized, F.lit(None).cast("string"))
        .when(invalid, F.lit("error")).otherwise(F.lit("success")).alias("payload_status"),
        "response_status_code",
        keep(customer_id[0], customer_id[1]).cast("bigint").alias("customer_id"),
        keep(product_id[0], product_id[1]).cast("bigint").alias("product_id"),
        keep(feedback_type[0], feedback_type[1]).cast("string").alias("feedback_type"),
        keep(rating[0], rating[1]).cast("int").alias("rating"),
        F.when(unauthorized, F.lit(UNAUTHORIZED_MESSAGE))
        .when(invalid, F.array_join("errors", "; "))
        .when(status == "error", F.col("error_reason")).alias("error_message"),
        F.col("received_at").alias("created_at"))


def feedback_audit_rows(routed: DataFrame) -> DataFrame:
    """Audit rows of routed feedback requests: raw values for 400, clean otherwise."""
    return _audit(routed,
                  (F.col("customer_id"), F.col("_raw_customer_id")),
                  (F.col("product_id"), F.col("_raw_product_id")),
                  (F.col("feedback_type"), F.col("_raw_feedback_type")),
                  (F.col("rating"), F.col("_raw_rating")))


def inventory_audit_rows(routed: DataFrame) -> DataFrame:
    """Audit rows of routed inventory or competitor price requests: only
    product_id is logged."""
    none = F.lit(None)
    return _audit(routed, (none, none), (F.col("product_id"), F.col("_raw_product_id")),
                  (none, none), (none, none))


def responses(routed: DataFrame, endpoint: str) -> DataFrame:
    """The reply to each routed request: status code and JSON body."""
    status = F.col("execution_status")
    body = F.struct(
        F.when(status == "unauthorized", F.lit("unauthorized")).alias("auth_status"),
        F.when(status == "success", F.lit("success")).otherwise(F.lit("error")).alias("status"),
        (F.when(status == "success", F.lit(SUCCESS_MESSAGES[endpoint]))
         .when(status == "unauthorized", F.lit(UNAUTHORIZED_MESSAGE))
         .when(status == "validation_error", F.lit(INVALID_MESSAGE))
         .otherwise(F.col("error_reason"))).alias("message"),
        F.when(status == "validation_error", F.col("errors")).alias("errors"))
    return routed.select("request_id", F.col("response_status_code").alias("status_code"),
                         F.to_json(body).alias("body"))


FEEDBACK_CLEAN_COLUMNS = ["request_id", "customer_id", "product_id", "feedback_type", "rating",
                          "feedback_text", "feedback_date"]
INVENTORY_CLEAN_COLUMNS = ["request_id", "received_at", "product_id", "quantity_on_hand",
                           "reorder_level", "update_reason", "updated_at"]


def clean_feedback(routed_or_parsed: DataFrame) -> DataFrame:
    """Authorized feedback requests without validation errors, as storable records."""
    df = routed_or_parsed
    return (df.filter((F.col("auth_status") == "authorized") & (F.size("errors") == 0))
            .select(*FEEDBACK_CLEAN_COLUMNS))


def clean_inventory(routed_or_parsed: DataFrame) -> DataFrame:
    """Authorized inventory requests without validation errors, as update records."""
    df = routed_or_parsed
    return (df.filter((F.col("auth_status") == "authorized") & (F.size("errors") == 0))
            .select(*INVENTORY_CLEAN_COLUMNS))


def successful_inventory_updates(routed: DataFrame) -> DataFrame:
    """Accepted stock updates with their arrival key, ready for ``apply_inventory_updates``."""
    return (routed.filter(F.col("execution_status") == "success")
            .select("request_id", "received_at", "product_id", "quantity_on_hand",
                    "reorder_level", "updated_at"))
