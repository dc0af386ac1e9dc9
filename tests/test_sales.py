"""Sales analyses against their SQL statements, and on rows worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest

from pyspark.sql import functions as F

from storepulse import schemas
from storepulse.functions.orders import lines_of_counted_orders
from storepulse.operators import business, sql_statement
from storepulse.operators import sales as analyses
from storepulse.plans import sales
from tests.compare import assert_same, duck
from tests.conftest import data_dir, sf_dir

LINES = ("order_item_id long, order_id long, product_id long, quantity int, unit_price decimal(10,2), "
         "discount_amount decimal(10,2)")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["period_profit_comparison", "products_bought_together", "stock_runout_forecast"])
def test_analysis_matches_sql(spark, name, folder):
    root = f"{data_dir()}/{folder}"
    assert_same(getattr(sales, name)(spark, root), duck(root), sql_statement(name))


def test_a_range_reads_only_its_days(spark, tmp_path):
    stored = str(tmp_path / "sales")
    sales.store_sales_by_day(spark, sf_dir("0.001"), stored)
    report = sales.period_profit_comparison(
        spark, sf_dir("0.001"), dt.date(2026, 6, 1), dt.date(2026, 6, 2), stored=stored)
    plan = report._jdf.queryExecution().executedPlan().toString()
    filters = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "order_day" in filters and "2026-05-30" in filters and "2026-06-02" in filters


def orders(spark, *rows):
    return spark.createDataFrame([(k, 1, when, status, None, "PL", None, D(1), when) for k, when, status in rows],
                                 schemas.ORDERS)


def test_pairs_and_lift_by_hand(spark):
    now = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
    shop = orders(spark, (1, now, "paid"), (1, now, "paid"), (2, now, "paid"), (3, now, "cancelled"), (4, now, "paid"))
    lines = spark.createDataFrame([(k, order, product, 1, D(1), None) for k, (order, product) in enumerate(
        [(1, 7), (1, 8), (1, 8), (2, 7), (3, 7), (3, 9), (4, 8), (4, 7), (4, 99)])], LINES)
    found = {tuple(r)[:3]: r.lift for r in analyses.products_bought_together(shop, lines).collect()}
    assert found == {(7, 8, 2): 2 * 3 / (3 * 2), (7, 99, 1): 1 * 3 / (3 * 1), (8, 99, 1): 1 * 3 / (2 * 1)}


def test_stock_reach_by_hand(spark):
    last = dt.datetime(2026, 5, 31, 23, 59, tzinfo=dt.timezone.utc)
    edge, early = last.replace(day=22, hour=0, minute=0), last.replace(day=21)
    shop = orders(spark, (1, last, "paid"), (2, edge, "paid"), (3, early, "paid"), (4, last + dt.timedelta(9), "refunded"))
    lines = spark.createDataFrame([(1, 1, 5, 3, D(1), None), (2, 2, 5, 5, D(1), None), (3, 3, 5, 90, D(1), None),
                                   (4, 4, 5, 90, D(1), None), (5, 1, 6, 4, D(1), None)], LINES)
    stock = spark.createDataFrame([(5, 1), (5, 0), (6, 0), (7, 9), (8, -2)], "product_id long, quantity_on_hand int")
    found = {r[0]: tuple(r)[1:] for r in analyses.stock_runout_forecast(stock, lines, shop, 10).collect()}
    assert found == {5: (1, 8, D("1.25")), 6: (0, 4, D(0)), 7: (9, 0, None), 8: (-2, 0, D(0))}


def test_many_lines_are_shared_among_more_tasks(spark):
    lines = spark.range(6_000_000).selectExpr("id AS order_item_id", "id DIV 3 AS order_id")
    shop = spark.range(2_000_000).selectExpr("id AS order_id", "if(id % 2 = 0, 'paid', 'cancelled') AS order_status")
    tasks = lines_of_counted_orders(lines, shop, []).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in tasks) == 3_000_000
    assert max(r["count"] for r in tasks) < 250_000


def test_lines_of_a_product_meet_before_they_are_sketched(spark):
    lines = spark.range(600_000).selectExpr("id AS order_item_id", "id DIV 3 AS order_id", "id % 3 AS product_id")
    shop = spark.range(200_000).selectExpr("id AS order_id", "'paid' AS order_status")
    found = business.product_order_count_approx(spark.range(2).withColumnRenamed("id", "product_id"), lines, shop)
    assert "RepartitionByExpression [product_id" in found._jdf.queryExecution().optimizedPlan().toString()
    assert {r[0]: abs(r[1] - 200_000) < 8_000 for r in found.collect()} == {0: True, 1: True}
