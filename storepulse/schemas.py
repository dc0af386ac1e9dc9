"""Declared schemas of the shop tables, with keys, defaults, domains and limits.

Everything here is plain data so that readers, checks and jobs share one
definition of each table.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY_10 = T.DecimalType(10, 2)
MONEY_12 = T.DecimalType(12, 2)
# Sums and derived amounts are published at the widest exact decimal.
MONEY_SUM = T.DecimalType(38, 2)


def _fields(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


CUSTOMERS = _fields(
    ("customer_id", T.LongType()),
    ("first_name", T.StringType()),
    ("last_name", T.StringType()),
    ("email", T.StringType()),
    ("phone", T.StringType()),
    ("country", T.StringType()),
    ("city", T.StringType()),
    ("customer_segment", T.StringType()),
    ("marketing_consent", T.BooleanType()),
    ("created_at", T.TimestampType()),
)

PRODUCTS = _fields(
    ("product_id", T.LongType()),
    ("sku", T.StringType()),
    ("product_name", T.StringType()),
    ("category", T.StringType()),
    ("supplier_name", T.StringType()),
    ("unit_price", MONEY_10),
    ("cost_price", MONEY_10),
    ("is_active", T.BooleanType()),
    ("created_at", T.TimestampType()),
)

ORDERS = _fields(
    ("order_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("order_date", T.TimestampType()),
    ("order_status", T.StringType()),
    ("sales_channel", T.StringType()),
    ("shipping_country", T.StringType()),
    ("shipping_city", T.StringType()),
    ("total_amount", MONEY_12),
    ("created_at", T.TimestampType()),
)

ORDER_ITEMS = _fields(
    ("order_item_id", T.LongType()),
    ("order_id", T.LongType()),
    ("product_id", T.LongType()),
    ("quantity", T.IntegerType()),
    ("unit_price", MONEY_10),
    ("discount_amount", MONEY_10),
)

INVENTORY = _fields(
    ("inventory_id", T.LongType()),
    ("product_id", T.LongType()),
    ("quantity_on_hand", T.IntegerType()),
    ("reorder_level", T.IntegerType()),
    ("warehouse_location", T.StringType()),
    ("updated_at", T.TimestampType()),
)

CUSTOMER_FEEDBACK = _fields(
    ("feedback_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("product_id", T.LongType()),
    ("feedback_date", T.TimestampType()),
    ("feedback_type", T.StringType()),
    ("rating", T.IntegerType()),
    ("feedback_text", T.StringType()),
    ("sentiment_label", T.StringType()),
    ("created_at", T.TimestampType()),
)

COMPETITOR_PRICES = _fields(
    ("competitor_price_id", T.LongType()),
    ("product_id", T.LongType()),
    ("competitor_name", T.StringType()),
    ("competitor_product_url", T.StringType()),
    ("competitor_price", MONEY_10),
    ("checked_at", T.TimestampType()),
)

WORKFLOW_LOGS = _fields(
    ("log_id", T.LongType()),
    ("workflow_name", T.StringType()),
    ("event_source", T.StringType()),
    ("execution_status", T.StringType()),
    ("auth_status", T.StringType()),
    ("payload_status", T.StringType()),
    ("response_status_code", T.IntegerType()),
    ("customer_id", T.LongType()),
    ("product_id", T.LongType()),
    ("feedback_type", T.StringType()),
    ("rating", T.IntegerType()),
    ("error_message", T.StringType()),
    ("created_at", T.TimestampType()),
)

# Envelope of a captured webhook request; arrival order is (received_at, request_id).
REQUESTS = _fields(
    ("request_id", T.LongType()),
    ("received_at", T.TimestampType()),
    ("endpoint", T.StringType()),
    ("headers", T.MapType(T.StringType(), T.StringType())),
    ("body", T.StringType()),
)

# Physical table name -> schema.  ``shop_orders`` is the orders table.
TABLES: dict[str, T.StructType] = {
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "shop_orders": ORDERS,
    "order_items": ORDER_ITEMS,
    "inventory": INVENTORY,
    "customer_feedback": CUSTOMER_FEEDBACK,
    "competitor_prices": COMPETITOR_PRICES,
    "workflow_execution_logs": WORKFLOW_LOGS,
    "webhook_requests": REQUESTS,
}

# The eight business tables that integrity rules apply to, in report order.
BUSINESS_TABLES = [
    "customers",
    "products",
    "shop_orders",
    "order_items",
    "inventory",
    "customer_feedback",
    "competitor_prices",
    "workflow_execution_logs",
]

# Primary key (first column) of each business table.
PRIMARY_KEYS = {name: TABLES[name].fields[0].name for name in BUSINESS_TABLES}

# Columns declared NOT NULL.
REQUIRED_COLUMNS: dict[str, list[str]] = {
    "customers": ["customer_id", "first_name", "last_name", "email", "country",
                  "customer_segment", "marketing_consent", "created_at"],
    "products": ["product_id", "sku", "product_name", "category", "unit_price",
                 "cost_price", "is_active", "created_at"],
    "shop_orders": ["order_id", "customer_id", "order_date", "order_status",
                    "sales_channel", "shipping_country", "total_amount", "created_at"],
    "order_items": ["order_item_id", "order_id", "product_id", "quantity",
                    "unit_price", "discount_amount"],
    "inventory": ["inventory_id", "product_id", "quantity_on_hand", "reorder_level",
                  "warehouse_location", "updated_at"],
    "customer_feedback": ["feedback_id", "feedback_date", "feedback_type",
                          "feedback_text", "created_at"],
    "competitor_prices": ["competitor_price_id", "product_id", "competitor_name",
                          "competitor_price", "checked_at"],
    "workflow_execution_logs": ["log_id", "workflow_name", "event_source",
                                "execution_status", "created_at"],
}

# Unique columns besides the primary keys.
UNIQUE_COLUMNS: dict[str, list[str]] = {
    "customers": ["email"],
    "products": ["sku"],
    "inventory": ["product_id"],
}

# Enumerated domains (exact, case-sensitive).  NULL passes.
DOMAINS: dict[str, dict[str, list[str]]] = {
    "customers": {"customer_segment": ["retail", "small_business", "wholesale"]},
    "shop_orders": {
        "order_status": ["pending", "paid", "shipped", "delivered", "cancelled", "refunded"],
        "sales_channel": ["online_store", "marketplace", "manual_invoice"],
    },
    "customer_feedback": {
        "feedback_type": ["review", "support_ticket", "complaint", "product_question"],
        "sentiment_label": ["positive", "neutral", "negative"],
    },
    "workflow_execution_logs": {
        "execution_status": ["success", "unauthorized", "validation_error", "error"],
        "auth_status": ["authorized", "unauthorized"],
        "payload_status": ["success", "error"],
    },
}

# Numeric bounds as (table, column, lowest, highest, lowest_inclusive).  NULL passes.
RANGES: list[tuple[str, str, float | None, float | None, bool]] = [
    ("products", "unit_price", 0, None, True),
    ("products", "cost_price", 0, None, True),
    ("shop_orders", "total_amount", 0, None, True),
    ("order_items", "quantity", 0, None, False),
    ("order_items", "unit_price", 0, None, True),
    ("order_items", "discount_amount", 0, None, True),
    ("inventory", "quantity_on_hand", 0, None, True),
    ("inventory", "reorder_level", 0, None, True),
    ("customer_feedback", "rating", 1, 5, True),
    ("competitor_prices", "competitor_price", 0, None, True),
    ("workflow_execution_logs", "response_status_code", 100, 599, True),
]

# Declared maximum text lengths in characters.  Unlisted text columns are unlimited.
LENGTH_LIMITS: dict[str, dict[str, int]] = {
    "customers": {"first_name": 100, "last_name": 100, "email": 255, "phone": 50,
                  "country": 100, "city": 100, "customer_segment": 50},
    "products": {"sku": 50, "product_name": 255, "category": 100, "supplier_name": 255},
    "shop_orders": {"order_status": 50, "sales_channel": 50, "shipping_country": 100,
                    "shipping_city": 100},
    "inventory": {"warehouse_location": 100},
    "customer_feedback": {"feedback_type": 50, "sentiment_label": 50},
    "competitor_prices": {"competitor_name": 255},
}

# Foreign keys as (child table, child column, parent table, parent column).
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("shop_orders", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("inventory", "product_id", "products", "product_id"),
    ("customer_feedback", "customer_id", "customers", "customer_id"),
    ("customer_feedback", "product_id", "products", "product_id"),
    ("competitor_prices", "product_id", "products", "product_id"),
]

# Column defaults applied to rows that omit the column.  ``None`` marks "now".
NOW = None
DEFAULTS: dict[str, dict[str, object]] = {
    "customers": {"customer_segment": "retail", "marketing_consent": False, "created_at": NOW},
    "products": {"is_active": True, "created_at": NOW},
    "shop_orders": {"order_date": NOW, "order_status": "pending",
                    "sales_channel": "online_store", "total_amount": 0, "created_at": NOW},
    "order_items": {"discount_amount": 0},
    "inventory": {"quantity_on_hand": 0, "reorder_level": 10,
                  "warehouse_location": "main_warehouse", "updated_at": NOW},
    "customer_feedback": {"feedback_date": NOW, "feedback_type": "review", "created_at": NOW},
    "competitor_prices": {"checked_at": NOW},
    "workflow_execution_logs": {"created_at": NOW},
}

# Orders with these statuses never count as revenue.
UNCOUNTED_ORDER_STATUSES = ["cancelled", "refunded"]

# Tables whose identical repeated rows are copies of one row, by key.
COPY_KEYS = {"shop_orders": "order_id", "order_items": "order_item_id",
             "webhook_requests": "request_id"}
