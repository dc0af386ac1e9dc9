"""Top products: shared names merge, ties go to the smaller name, fewer rows
when fewer names exist."""

import datetime as dt
from decimal import Decimal

from storepulse import schemas
from storepulse.operators import cards

T0 = dt.datetime(2026, 1, 3, tzinfo=dt.timezone.utc)


def test_top_products_merges_names_and_breaks_ties(spark):
    products = spark.createDataFrame([
        (1, "S1", "Lamp", "L", None, Decimal("5.00"), Decimal("1.00"), True, T0),
        (2, "S2", "Lamp", "L", None, Decimal("5.00"), Decimal("1.00"), False, T0),
        (3, "S3", "Bowl", "K", None, Decimal("10.00"), Decimal("1.00"), True, T0),
        (4, "S4", "Cup", "K", None, Decimal("10.00"), Decimal("1.00"), True, T0),
    ], schemas.PRODUCTS)
    orders = spark.createDataFrame([
        (10, 1, T0, "paid", "online_store", "PL", None, Decimal("0"), T0),
        (10, 1, T0, "paid", "online_store", "PL", None, Decimal("0"), T0),
        (11, 1, T0, "cancelled", "online_store", "PL", None, Decimal("0"), T0),
    ], schemas.ORDERS)
    items = spark.createDataFrame([
        (100, 10, 1, 1, Decimal("5.00"), Decimal("0.00")),
        (101, 10, 2, 1, Decimal("5.00"), Decimal("0.00")),
        (101, 10, 2, 1, Decimal("5.00"), Decimal("0.00")),
        (102, 10, 3, 1, Decimal("10.00"), Decimal("0.00")),
        (103, 10, 4, 1, Decimal("10.00"), Decimal("0.00")),
        (104, 11, 4, 9, Decimal("10.00"), Decimal("0.00")),
    ], schemas.ORDER_ITEMS)
    rows = [tuple(r) for r in cards.top_products(products, items, orders, k=5).collect()]
    assert rows == [(1, "Bowl", Decimal("10.00")), (2, "Cup", Decimal("10.00")),
                    (3, "Lamp", Decimal("10.00"))]
