"""Sales analyses over order lines: periods, baskets and stock reach."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions.decimals import money
from storepulse.functions.orders import counted_orders, line_total, lines_of_counted_orders, local_date
from storepulse.schemas import MONEY_SUM


def dated_sales(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Distinct lines of counted orders with ``order_day``, the UTC day of their order."""
    return lines_of_counted_orders(order_items, orders, ["order_date"]).select(
        "order_item_id", "order_id", "product_id", "quantity", "unit_price", "discount_amount",
        local_date("order_date").alias("order_day"))


def period_profit_comparison(sales: DataFrame, products: DataFrame, from_date: dt.date, to_date: dt.date) -> DataFrame:
    """Revenue and profit per category from ``from_date`` to ``to_date``, beside the equally long range before.

    ``sales`` are dated sales.  A line without discount or cost price adds nothing
    to the sums that need it.  Lines are summed per product before they meet the
    catalogue, so a best seller is one row in the join.
    """
    first = from_date - (to_date - from_date) - dt.timedelta(days=1)
    chosen = F.col("order_day") >= F.lit(from_date)
    lines = sales.where(F.col("order_day").between(F.lit(first), F.lit(to_date)))
    sums = {f"{prefix}{name}": F.sum(F.when(of, value)) for prefix, of in (("", chosen), ("previous_", ~chosen))
            for name, value in (("total", line_total()), ("units", F.when(line_total().isNotNull(), F.col("quantity"))))}
    sold = lines.groupBy("product_id").agg(*(value.alias(name) for name, value in sums.items()))
    known = sold.join(products.select("product_id", "category", "cost_price"), "product_id")
    columns = []
    for prefix in ("", "previous_"):
        total = F.col(f"{prefix}total")
        profit = total - F.col(f"{prefix}units") * F.col("cost_price")
        columns += [money(F.coalesce(F.sum(value), F.lit(0))).alias(f"{prefix}{name}")
                    for name, value in (("revenue", total), ("profit", profit))]
    return known.groupBy("category").agg(*columns)


def products_bought_together(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Pairs of products that one counted order contains, with how often and their lift.

    Lift is the number of common orders over the number expected if products were
    bought independently of each other.  Pairs are formed within orders only.
    """
    baskets = order_items.select("order_id", "product_id").where("product_id IS NOT NULL").distinct().join(
        counted_orders(orders).select("order_id"), "order_id")
    sizes = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    pairs = baskets.join(baskets.withColumnRenamed("product_id", "other_product_id"), "order_id").where(
        "product_id < other_product_id").groupBy("product_id", "other_product_id").agg(
        F.count(F.lit(1)).alias("order_count"))
    n_baskets = baskets.select("order_id").distinct().agg(F.count(F.lit(1))).scalar()
    lift = F.col("order_count") * n_baskets.cast("double") / (F.col("orders").cast("double") * F.col("other_orders"))
    return pairs.join(sizes, "product_id").join(
        sizes.select(F.col("product_id").alias("other_product_id"), F.col("orders").alias("other_orders")),
        "other_product_id").select("product_id", "other_product_id", "order_count", lift.alias("lift"))


def stock_runout_forecast(inventory: DataFrame, order_items: DataFrame, orders: DataFrame, days: int) -> DataFrame:
    """How many days the stock of each product lasts at its rate of sale in the last ``days`` days.

    The window ends with the UTC day of the latest counted order.  Without stock
    ``days_left`` is 0; with stock but without sales it is null.
    """
    last = counted_orders(orders).agg(F.max(local_date("order_date"))).scalar()
    recent = orders.where(local_date("order_date") > F.date_sub(last, days))
    sold = lines_of_counted_orders(order_items, recent, []).groupBy("product_id").agg(
        F.sum("quantity").cast("bigint").alias("units_sold"))
    stock = inventory.groupBy("product_id").agg(F.sum("quantity_on_hand").cast("bigint").alias("quantity_on_hand"))
    exact = F.col("quantity_on_hand").cast("decimal(20,0)") * days / F.col("units_sold").cast("decimal(18,0)")
    return stock.join(sold, "product_id", "left").fillna(0, ["units_sold"]).select(
        "product_id", "quantity_on_hand", "units_sold",
        F.when(F.col("quantity_on_hand") <= 0, F.lit(0).cast(MONEY_SUM))
        .when(F.col("units_sold") > 0, F.round(exact, 2).cast(MONEY_SUM)).alias("days_left"))
