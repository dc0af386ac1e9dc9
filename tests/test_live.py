"""Live tables: replaced under one name, all or nothing."""

import datetime as dt
from decimal import Decimal

import pytest

from storepulse import schemas
from storepulse.operators import changes
from storepulse.plans.live import publish_live_tables
from storepulse.sources import published, sinks
from tests.conftest import data_dir

NOW = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_second_refresh_changes_nothing(spark, folder):
    root, database = f"{data_dir()}/{folder}", f"twice_{folder.replace('.', '_')}"
    stored = {t: spark.read.parquet(f"{root}/{t}.parquet") for t in ("shop_orders", "inventory")}
    first = {r.table_name: r for r in publish_live_tables(spark, root, database=database).collect()}
    assert {t: r.row_count for t, r in first.items()} == {
        "shop_orders": stored["shop_orders"].select("order_id").distinct().count(), "inventory": stored["inventory"].count()}
    orders = published.read_published(spark, database, "shop_orders")
    old = {r.order_id: r.total_amount for r in stored["shop_orders"].collect()}
    assert first["shop_orders"].changed_rows == sum(r.total_amount != old[r.order_id] for r in orders.collect()) > 0
    assert first["inventory"].changed_rows > 0
    rows = sorted(map(str, orders.collect()))
    second = publish_live_tables(spark, root, database=database).collect()
    assert [r.changed_rows for r in second] == [0, 0]
    assert sorted(map(str, published.read_published(spark, database, "shop_orders").collect())) == rows


def test_failed_run_leaves_every_name_on_its_old_version(spark, monkeypatch):
    def values(database):
        return [published.read_published(spark, database, t).first().v for t in ("a", "b")]

    of_session = spark.sql("SHOW VIEWS").where("isTemporary").count()  # listed in every database
    published.publish({"a": spark.sql("SELECT 1 AS v"), "b": spark.sql("SELECT 1 AS v")}, "halfway")
    reader = published.read_published(spark, "halfway", "a")
    with pytest.raises(Exception, match="stopped on purpose"):
        published.publish({"a": spark.sql("SELECT 2 AS v"),
                           "b": spark.sql("SELECT raise_error('stopped on purpose') AS v")}, "halfway")
    assert values("halfway") == [1, 1]
    published.publish({"a": spark.sql("SELECT 3 AS v"), "b": spark.sql("SELECT 3 AS v")}, "halfway")
    assert values("halfway") == [3, 3]
    assert reader.first().v == 1  # who began with the old version finishes with it
    assert spark.sql("SHOW VIEWS IN halfway").count() == 2 + of_session


def test_order_whose_discounts_are_all_null_gets_zero(spark):
    order = (1, 1, NOW, "paid", None, "PL", None, Decimal("7.00"), NOW)
    orders = spark.createDataFrame([order, order, (2, *order[1:])], schemas.ORDERS)
    lines = spark.createDataFrame([(1, 1, 5, 2, Decimal("3.00"), None)], "order_item_id long, order_id long, "
                                  "product_id long, quantity int, unit_price decimal(10,2), discount_amount decimal(10,2)")
    after = changes.recompute_order_totals(orders, lines)
    assert {r.order_id: r.total_amount for r in after.collect()} == {1: 0, 2: 7}
    assert changes.count_changes(orders, after, "order_id").first() == (2, 1)
    assert changes.count_changes(orders, orders, "order_id").first() == (2, 0)
