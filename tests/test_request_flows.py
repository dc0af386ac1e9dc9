"""Orders and competitor prices from captured requests: one outcome each, stored values as sent."""

import json
from collections import Counter
from decimal import Decimal

import pytest

from storepulse.plans import ingestion
from tests.conftest import data_dir

CHANNELS = {"online_store", "marketplace", "manual_invoice"}


def plain(value, places=2):
    """A number with few decimals, as most bodies carry it."""
    return isinstance(value, (int, Decimal)) and not isinstance(value, bool) and value == round(value, places)


def once(pairs):
    if len(dict(pairs)) < len(pairs):
        raise ValueError("a repeated key spoils a body")
    return dict(pairs)


def sent(rows, secret):
    """Bodies of requests that carry the secret and hold a JSON object."""
    for row in {r.request_id: r for r in rows}.values():
        secrets = [v for k, v in row.headers.items() if k.lower() == "x-webhook-secret"]
        try:
            body = json.loads(row.body or "", parse_float=Decimal, object_pairs_hook=once)
        except ValueError:
            continue
        if secrets == [secret] and isinstance(body, dict):
            yield row.request_id, body


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_plain_orders_are_stored_with_their_totals(spark, folder, tmp_path):
    root, out = f"{data_dir()}/{folder}", str(tmp_path)
    rows = spark.read.parquet(f"{root}/order_requests.parquet").collect()
    customers, products = ({r[0] for r in spark.read.parquet(f"{root}/{t}.parquet").select(k).collect()}
                           for t, k in (("customers", "customer_id"), ("products", "product_id")))
    found = {r.request_id: r for r in ingestion.order_ingestion(spark, root, out=out).collect()}
    assert len(found) == len({r.request_id for r in rows})
    expected = {}
    for request_id, body in sent(rows, spark.conf.get("spark.storepulse.webhook.secret")):
        items = body.get("items")
        if (type(body.get("customer_id")) is int and body["customer_id"] in customers and body.get("sales_channel") in CHANNELS
                and str(body.get("shipping_country") or "").strip() and "order_date" not in body
                and isinstance(items, list) and items and all(
                    isinstance(i, dict) and type(i.get("product_id")) is int and i["product_id"] in products
                    and type(i.get("quantity")) is int and 0 < i["quantity"] < 2 ** 31 and plain(i.get("unit_price")) and i["unit_price"] >= 0
                    and plain(i.get("discount_amount", 0)) and i.get("discount_amount", 0) >= 0 for i in items)):
            expected[request_id] = sum(i["quantity"] * i["unit_price"] - i.get("discount_amount", 0) for i in items)
    assert expected and {k: found[k].total_amount for k in expected} == expected
    outcomes = Counter(r.execution_status for r in found.values())
    assert spark.read.parquet(f"{out}/responses").count() == len(found)
    assert spark.read.parquet(f"{out}/workflow_execution_logs.parquet").count() == len(found)
    assert spark.read.parquet(f"{out}/shop_orders.parquet").count() == outcomes["success"]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_plain_prices_are_stored(spark, folder, tmp_path):
    root = f"{data_dir()}/{folder}"
    rows = spark.read.parquet(f"{root}/competitor_price_requests.parquet").collect()
    products = {r[0] for r in spark.read.parquet(f"{root}/products.parquet").select("product_id").collect()}
    found = {r.request_id: r for r in ingestion.competitor_price_ingestion(spark, root, out=str(tmp_path)).collect()}
    assert len(found) == len({r.request_id for r in rows})
    expected = {
        request_id: body["competitor_price"] for request_id, body in sent(rows, spark.conf.get("spark.storepulse.webhook.secret"))
        if type(body.get("product_id")) is int and body["product_id"] in products and "checked_at" not in body
        and str(body.get("competitor_name") or "").strip() and plain(body.get("competitor_price")) and body["competitor_price"] >= 0}
    assert expected and {k: found[k].competitor_price for k in expected} == expected
