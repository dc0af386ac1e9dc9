"""The two webhook flows on small, hand-built request batches."""

import datetime as dt
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from storepulse import schemas
from storepulse.operators import changes, ingest

# Made-up shared secret for these tests; not a real credential.
SECRET = "test-secret-123"
UTC = dt.timezone.utc
T0 = dt.datetime(2026, 6, 1, 12, 0, tzinfo=UTC)

FEEDBACK_OK = {"customer_id": 3, "product_id": 5, "feedback_type": "review", "rating": 5,
               "feedback_text": "Great lamp", "feedback_date": "2026-05-30T13:00:00+02:00"}
INVENTORY_OK = {"product_id": 5, "quantity_on_hand": 43, "reorder_level": 20,
                "update_reason": "restock", "updated_at": "2026-06-08T16:00:00+02:00"}


def req(rid, body, endpoint="customer-feedback", headers=None, at=None):
    if headers is None:
        headers = {"x-webhook-secret": SECRET}
    text = body if isinstance(body, str) or body is None else json.dumps(body)
    return (rid, at or T0 + dt.timedelta(minutes=rid), endpoint, headers, text)


@pytest.fixture(scope="module")
def dims(spark):
    customers = spark.createDataFrame(
        [(3, "Ana", "Nowak", "ana@example.test", None, "PL", None, "retail", True, T0)],
        schemas.CUSTOMERS)
    products = spark.createDataFrame(
        [(5, "SKU-5", "Desk lamp", "Lighting", None, None, None, True, T0)], schemas.PRODUCTS)
    inventory = spark.createDataFrame(
        [(50, 5, 22, 25, "aisle-7", T0 - dt.timedelta(days=30))], schemas.INVENTORY)
    return customers, products, inventory


def route_fb(spark, dims, rows, secret=SECRET):
    customers, products, _ = dims
    requests = spark.createDataFrame(rows, schemas.REQUESTS)
    return ingest.route_feedback(requests, customers, products, secret)


def route_inv(spark, dims, rows, secret=SECRET):
    requests = spark.createDataFrame(
        [r[:2] + ("inventory-update",) + r[3:] for r in rows], schemas.REQUESTS)
    return ingest.route_inventory(requests, dims[2], secret)


def by_id(df):
    return {r["request_id"]: r for r in df.collect()}


def test_valid_feedback_is_stored_positive_in_utc(spark, dims):
    routed = route_fb(spark, dims, [req(1, FEEDBACK_OK)])
    row = by_id(routed)[1]
    assert (row.execution_status, row.response_status_code) == ("success", 200)
    clean = ingest.clean_feedback(routed).first()
    assert clean.feedback_date == dt.datetime(2026, 5, 30, 11, 0)
    assert clean.feedback_type == "review" and clean.rating == 5
    resp = json.loads(ingest.responses(routed, "customer-feedback").first().body)
    assert resp == {"status": "success", "message": "Customer feedback inserted into PostgreSQL"}


@pytest.mark.parametrize("headers", [
    {}, {"x-webhook-secret": "wrong"}, {"x-webhook-secret": ""},
    {"x-webhook-secret": f" {SECRET} "}, {"X-Webhook-Secret": SECRET.upper()},
    {"x-webhook-secret-2": SECRET},
])
def test_missing_or_wrong_secret_is_unauthorized(spark, dims, headers):
    routed = route_fb(spark, dims, [req(1, {"rating": 99}, headers=headers)])
    row = by_id(routed)[1]
    assert (row.execution_status, row.response_status_code) == ("unauthorized", 401)
    audit = ingest.feedback_audit_rows(routed).first()
    assert audit.auth_status == "unauthorized" and audit.payload_status is None
    assert (audit.customer_id, audit.product_id, audit.feedback_type, audit.rating) == (None,) * 4
    assert audit.error_message == "Unauthorized request"
    body = json.loads(ingest.responses(routed, "customer-feedback").first().body)
    assert body == {"auth_status": "unauthorized", "status": "error",
                    "message": "Unauthorized request"}


@pytest.mark.parametrize("headers", [
    {"X-WEBHOOK-SECRET": SECRET}, {"X-Webhook-Secret": SECRET},
    {"x-webhook-secret": "", "X-Webhook-Secret": SECRET},
])
def test_secret_header_spellings(spark, dims, headers):
    assert by_id(route_fb(spark, dims, [req(1, FEEDBACK_OK, headers=headers)]))[1] \
        .execution_status == "success"


def test_empty_configured_secret_rejects_everything(spark, dims):
    routed = route_fb(spark, dims, [req(1, FEEDBACK_OK, headers={"x-webhook-secret": ""})],
                      secret="")
    assert by_id(routed)[1].execution_status == "unauthorized"


def test_secret_never_reaches_outputs(spark, dims):
    routed = route_fb(spark, dims, [req(1, FEEDBACK_OK)])
    for df in (ingest.feedback_audit_rows(routed), ingest.responses(routed, "customer-feedback"),
               ingest.clean_feedback(routed)):
        assert SECRET not in str(df.collect())
    assert SECRET not in routed._jdf.queryExecution().toString()


def errors_of(spark, dims, body):
    return list(by_id(route_fb(spark, dims, [req(1, body)]))[1].errors)


M = ingest.FEEDBACK_MESSAGES


@pytest.mark.parametrize("change, expected", [
    ({"rating": 10}, [M[3]]),
    ({"rating": 4.5}, [M[3]]),
    ({"rating": None}, [M[3]]),
    ({"rating": "5d"}, [M[3]]),
    ({"rating": "0x1F"}, [M[3]]),
    ({"rating": "NaN"}, [M[3]]),
    ({"rating": [4]}, [M[3]]),
    ({"feedback_text": "\t\n"}, [M[4]]),
    ({"feedback_text": "　  "}, [M[4]]),
    ({"feedback_type": "Review"}, [M[2]]),
    ({"customer_id": 0, "product_id": -2}, [M[0], M[1]]),
    ({"customer_id": "abc"}, [M[0]]),
    ({"feedback_type": "wrong_type", "rating": 9, "feedback_text": ""}, [M[2], M[3], M[4]]),
])
def test_feedback_validation_messages_in_rule_order(spark, dims, change, expected):
    assert errors_of(spark, dims, {**FEEDBACK_OK, **change}) == expected


@pytest.mark.parametrize("body", ["{}", None, "", "[]", "not json",
                                  '{"customer_id": 3, "customer_id": 4}', '{"customer_id": 3'])
def test_empty_or_broken_body_gives_all_five_errors(spark, dims, body):
    assert errors_of(spark, dims, body) == M


def test_invalid_feedback_audit_keeps_raw_values(spark, dims):
    body = {**FEEDBACK_OK, "feedback_type": " wrong_type ", "rating": 9, "feedback_text": ""}
    routed = route_fb(spark, dims, [req(1, body)])
    audit = ingest.feedback_audit_rows(routed).first()
    assert audit.execution_status == "validation_error" and audit.response_status_code == 400
    assert audit.feedback_type == " wrong_type " and audit.rating == 9
    assert audit.error_message == "; ".join([M[2], M[3], M[4]])
    resp = json.loads(ingest.responses(routed, "customer-feedback").first().body)
    assert resp == {"status": "error", "message": "Invalid payload", "errors": [M[2], M[3], M[4]]}


def test_loose_values_are_coerced(spark, dims):
    body = {"customer_id": " 3 ", "product_id": "5.0", "feedback_type": " review ",
            "rating": "3", "feedback_text": "  ok  "}
    routed = route_fb(spark, dims, [req(1, body)])
    row = ingest.clean_feedback(routed).first()
    assert (row.customer_id, row.product_id, row.rating) == (3, 5, 3)
    assert (row.feedback_type, row.feedback_text) == ("review", "ok")
    assert row.feedback_date == (T0 + dt.timedelta(minutes=1)).replace(tzinfo=None)


def test_boolean_rating_counts_as_one(spark, dims):
    routed = route_fb(spark, dims, [req(1, {**FEEDBACK_OK, "rating": True})])
    assert by_id(routed)[1].execution_status == "success"
    assert ingest.clean_feedback(routed).first().rating == 1


@pytest.mark.parametrize("date, expected", [
    ("2026-05-30T13:00:00Z", dt.datetime(2026, 5, 30, 13, 0)),
    ("2026-05-30 13:00:00", dt.datetime(2026, 5, 30, 13, 0)),
    ("2026-05-30", dt.datetime(2026, 5, 30, 0, 0)),
    ("", None), (False, None), (0, None), (None, None),
])
def test_feedback_dates(spark, dims, date, expected):
    routed = route_fb(spark, dims, [req(1, {**FEEDBACK_OK, "feedback_date": date})])
    got = ingest.clean_feedback(routed).first().feedback_date
    assert got == (expected or (T0 + dt.timedelta(minutes=1)).replace(tzinfo=None))


@pytest.mark.parametrize("change, reason", [
    ({"feedback_date": "31/02/2026"}, "feedback_date is not a valid date"),
    ({"feedback_date": "2026-02-31T10:00:00Z"}, "feedback_date is not a valid date"),
    ({"customer_id": 777}, "customer_id does not exist"),
    ({"product_id": 888}, "product_id does not exist"),
    ({"customer_id": 123456789012345678901234567890}, "customer_id is out of range"),
])
def test_unstorable_feedback_is_an_error(spark, dims, change, reason):
    routed = route_fb(spark, dims, [req(1, {**FEEDBACK_OK, **change})])
    row = by_id(routed)[1]
    assert (row.execution_status, row.response_status_code) == ("error", 500)
    audit = ingest.feedback_audit_rows(routed).first()
    assert audit.payload_status == "success" and reason in audit.error_message
    resp = json.loads(ingest.responses(routed, "customer-feedback").first().body)
    assert resp["status"] == "error" and reason in resp["message"]


def test_copies_count_once_and_resent_content_twice(spark, dims):
    rows = [req(1, FEEDBACK_OK), req(1, FEEDBACK_OK), req(2, FEEDBACK_OK)]
    routed = route_fb(spark, dims, rows)
    assert sorted(by_id(routed)) == [1, 2]
    assert ingest.clean_feedback(routed).count() == 2


def test_wrong_secret_with_invalid_body_is_only_unauthorized(spark, dims):
    routed = route_fb(spark, dims, [req(1, {}, headers={"x-webhook-secret": "nope"})])
    row = by_id(routed)[1]
    assert row.execution_status == "unauthorized"
    assert ingest.feedback_audit_rows(routed).first().error_message == "Unauthorized request"


# ---- inventory ---------------------------------------------------------------

def inventory_after(spark, dims, rows):
    routed = route_inv(spark, dims, rows)
    updates = ingest.successful_inventory_updates(routed)
    return routed, changes.apply_inventory_updates(dims[2], updates).first()


def test_valid_inventory_update(spark, dims):
    routed, stock = inventory_after(spark, dims, [req(1, INVENTORY_OK)])
    assert by_id(routed)[1].execution_status == "success"
    assert (stock.quantity_on_hand, stock.reorder_level) == (43, 20)
    assert stock.updated_at == dt.datetime(2026, 6, 8, 14, 0)
    assert (stock.inventory_id, stock.warehouse_location) == (50, "aisle-7")
    resp = json.loads(ingest.responses(routed, "inventory-update").first().body)
    assert resp == {"status": "success", "message": "Inventory updated in PostgreSQL"}
    audit = ingest.inventory_audit_rows(routed).first()
    assert audit.product_id == 5 and audit.customer_id is None and audit.rating is None


IM = ingest.INVENTORY_MESSAGES


@pytest.mark.parametrize("change, expected", [
    ({"quantity_on_hand": -10}, [IM[1]]),
    ({"quantity_on_hand": 2.5}, [IM[1]]),
    ({"reorder_level": -1}, [IM[2]]),
    ({"product_id": "x", "quantity_on_hand": "y", "reorder_level": "z"}, IM),
])
def test_inventory_validation(spark, dims, change, expected):
    routed, stock = inventory_after(spark, dims, [req(1, {**INVENTORY_OK, **change})])
    row = by_id(routed)[1]
    assert row.execution_status == "validation_error" and list(row.errors) == expected
    assert stock.quantity_on_hand == 22


def test_missing_quantity_is_invalid(spark, dims):
    body = {k: v for k, v in INVENTORY_OK.items() if k != "quantity_on_hand"}
    routed, _ = inventory_after(spark, dims, [req(1, body)])
    assert list(by_id(routed)[1].errors) == [IM[1]]


@pytest.mark.parametrize("qty", [None, ""])
def test_null_or_empty_quantity_sets_zero(spark, dims, qty):
    _, stock = inventory_after(spark, dims, [req(1, {**INVENTORY_OK, "quantity_on_hand": qty})])
    assert stock.quantity_on_hand == 0


@pytest.mark.parametrize("level", ["missing", None, ""])
def test_level_not_provided_keeps_stored_level(spark, dims, level):
    body = {**INVENTORY_OK}
    if level == "missing":
        del body["reorder_level"]
    else:
        body["reorder_level"] = level
    _, stock = inventory_after(spark, dims, [req(1, body)])
    assert (stock.quantity_on_hand, stock.reorder_level) == (43, 25)


def test_last_arrival_wins_even_with_older_timestamp(spark, dims):
    newer = {**INVENTORY_OK, "quantity_on_hand": 10, "updated_at": "2026-06-09T00:00:00Z"}
    older = {**INVENTORY_OK, "quantity_on_hand": 7, "reorder_level": None,
             "updated_at": "2026-06-01T00:00:00Z"}
    _, stock = inventory_after(spark, dims, [req(1, newer), req(2, older)])
    assert stock.quantity_on_hand == 7
    assert stock.updated_at == dt.datetime(2026, 6, 1)
    assert stock.reorder_level == 20


@pytest.mark.parametrize("change", [{"product_id": 9}, {"updated_at": "yesterday"}])
def test_unknown_product_or_bad_date_is_an_error(spark, dims, change):
    routed, stock = inventory_after(spark, dims, [req(1, {**INVENTORY_OK, **change})])
    assert by_id(routed)[1].execution_status == "error"
    assert stock.quantity_on_hand == 22


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 50), st.one_of(st.none(), st.integers(0, 30)),
                          st.integers(0, 5)), min_size=1, max_size=6))
def test_batch_equals_updates_applied_one_at_a_time(spark, dims, updates):
    rows = []
    for i, (qty, level, minutes) in enumerate(updates):
        body = {"product_id": 5, "quantity_on_hand": qty, "updated_at": "2026-06-01T00:00:00Z"}
        if level is not None:
            body["reorder_level"] = level
        rows.append(req(i + 1, body, at=T0 + dt.timedelta(minutes=minutes)))
    _, batch = inventory_after(spark, dims, rows)
    arrival = sorted(rows, key=lambda r: (r[1], r[0]))
    qty, level = 22, 25
    for r in arrival:
        body = json.loads(r[4])
        qty = body["quantity_on_hand"]
        level = body.get("reorder_level", level)
    assert (batch.quantity_on_hand, batch.reorder_level) == (qty, level)


def test_stock_history_matches_row_by_row_replay(spark, dims):
    """Bucketed history equals replaying each product's updates one by one."""
    from storepulse.operators.stock import stock_history

    rows = []
    rid = 0
    for minute in range(40):
        for product in (5, 5, 5, 6):
            rid += 1
            level = None if rid % 3 else rid % 17
            rows.append((rid, T0 + dt.timedelta(minutes=minute, seconds=rid % 7), product,
                         (rid * 13) % 41, level))
    updates = spark.createDataFrame(
        rows, "request_id bigint, received_at timestamp, product_id bigint, "
              "quantity_on_hand int, reorder_level int")
    inventory = spark.createDataFrame(
        [(50, 5, 22, 25, "a", T0), (49, 6, 3, 4, "b", T0), (51, 6, 99, 1, "c", T0)],
        schemas.INVENTORY)
    got = {r.request_id: r for r in stock_history(inventory, updates, buckets=7).collect()}
    state = {5: (22, 25), 6: (3, 4)}
    for rid, _, product, qty, level in sorted(rows, key=lambda r: (r[1], r[0])):
        prev, lvl = state[product]
        lvl = level if level is not None else lvl
        row = got[rid]
        assert (row.previous_quantity, row.new_quantity, row.level) == (prev, qty, lvl)
        assert row.fell_below == (prev > lvl and qty <= lvl)
        state[product] = (qty, lvl)


# ---- competitor prices --------------------------------------------------------

PRICE_OK = {"product_id": 5, "competitor_name": "Shop B", "competitor_price": 12.5,
            "competitor_product_url": "https://shop-b.example/p/5",
            "checked_at": "2026-06-02T08:00:00Z"}
PM = ingest.COMPETITOR_PRICE_MESSAGES


def route_price(spark, dims, rows):
    requests = spark.createDataFrame(
        [r[:2] + ("competitor-price",) + r[3:] for r in rows], schemas.REQUESTS)
    parsed = ingest.parse_competitor_price_requests(requests, SECRET)
    return ingest.route_parsed_competitor_price(parsed, dims[1])


@pytest.mark.parametrize("change, status, errors, price", [
    ({}, "success", [], "12.50"),
    ({"competitor_price": "19.99"}, "success", [], "19.99"),
    ({"competitor_price": " 7 "}, "success", [], "7.00"),
    ({"competitor_price": 0}, "success", [], "0.00"),
    ({"competitor_price": 1.005}, "validation_error", [PM[2]], None),
    ({"competitor_price": -1}, "validation_error", [PM[2]], None),
    ({"competitor_price": None}, "validation_error", [PM[2]], None),
    ({"competitor_price": "abc"}, "validation_error", [PM[2]], None),
    ({"competitor_name": "  "}, "validation_error", [PM[1]], None),
    ({"product_id": 0, "competitor_name": None}, "validation_error", [PM[0], PM[1]], None),
    ({"product_id": 6}, "error", [], None),
    ({"checked_at": "02.06.2026"}, "error", [], None),
    ({"competitor_price": 123456789.5}, "error", [], None),
])
def test_competitor_price_requests(spark, dims, change, status, errors, price):
    from decimal import Decimal

    row = by_id(route_price(spark, dims, [req(1, {**PRICE_OK, **change})]))[1]
    assert row.execution_status == status and list(row.errors) == errors
    if price is not None:
        assert row.competitor_price == Decimal(price)
        assert row.competitor_name == "Shop B"


def test_competitor_price_defaults(spark, dims):
    body = {"product_id": 5, "competitor_name": "Shop C", "competitor_price": "3.10",
            "competitor_product_url": ""}
    row = by_id(route_price(spark, dims, [req(1, body)]))[1]
    assert row.execution_status == "success"
    assert row.competitor_product_url is None
    assert row.checked_at == (T0 + dt.timedelta(minutes=1)).replace(tzinfo=None)


# ---- orders -------------------------------------------------------------------

ORDER_OK = {"customer_id": 3, "sales_channel": "online_store", "shipping_country": "PL",
            "items": [{"product_id": 5, "quantity": 2, "unit_price": "10.50"},
                      {"product_id": 5, "quantity": 1, "unit_price": 4, "discount_amount": 1}]}


def route_order(spark, dims, rows):
    from storepulse.operators import order_flow

    customers, products, _ = dims
    requests = spark.createDataFrame(
        [r[:2] + ("new-order",) + r[3:] for r in rows], schemas.REQUESTS)
    return order_flow.route_parsed_orders(
        order_flow.parse_order_requests(requests, SECRET), customers, products)


@pytest.mark.parametrize("change, status, errors", [
    ({}, "success", []),
    ({"items": []}, "validation_error", ["items is required and must be a non-empty list"]),
    ({"items": None, "sales_channel": "shop"}, "validation_error",
     ["sales_channel must be one of: online_store, marketplace, manual_invoice",
      "items is required and must be a non-empty list"]),
    ({"items": [{"product_id": 5, "quantity": 0, "unit_price": 1},
                {"product_id": 5, "quantity": 1, "unit_price": 1.234}]}, "validation_error",
     ["items[1].quantity is required and must be a number greater than 0",
      "items[2].unit_price is required and must be a number greater than or equal to 0 "
      "with at most two decimals"]),
    ({"items": [{"product_id": 6, "quantity": 1, "unit_price": 1}]}, "error", []),
    ({"customer_id": 99}, "error", []),
])
def test_order_requests(spark, dims, change, status, errors):
    row = by_id(route_order(spark, dims, [req(1, {**ORDER_OK, **change})]))[1]
    assert row.execution_status == status and list(row.errors) == errors


def test_order_lines_and_total(spark, dims):
    from decimal import Decimal

    from storepulse.operators import order_flow

    routed = route_order(spark, dims, [req(1, ORDER_OK)])
    lines = order_flow.order_lines(routed).orderBy("position").collect()
    assert [(r.position, r.quantity, r.line_total) for r in lines] == [
        (1, 2, Decimal("21.00")), (2, 1, Decimal("3.00"))]
