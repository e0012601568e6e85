"""Small tables built by the tests: a little stock and a few orders."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from lotwise.schemas import BATCHES, MEDICINES, ORDER_ITEMS, RETAIL_ORDERS

AS_OF = dt.date(2026, 11, 30)
CREATED = dt.datetime(2026, 11, 30, 9, 0, 0)

# Products made up for the tests: (id, sku, name, category, demand, lead time).
PRODUCTS = [
    (1, "T-100", "Northwell Drops", "Eye care", 10, 4),
    (2, "T-200", "Ferrowin Syrup", "Tonic", 5, 7),
    (3, "T-300", "Calmora Gel", "Skin care", 8, 5),
    (4, "T-400", "Zinvita Chewable", "Vitamin", 20, 6),
]
RETAIL_PRICES = {1: "20.00", 2: "50.00", 3: "12.50", 4: "8.00"}
# Lots per product, on both sides of each expiry limit: (days from as_of to expiry, quantity, purchase price).
LOTS = {
    1: [(-3, 10, "12.00"), (0, 30, "12.00"), (31, 50, "11.00")],
    2: [(30, 4, "40.00"), (60, 6, "41.00"), (61, 20, "42.00")],
    3: [(-40, 25, "6.00"), (90, 40, "7.50")],
    4: [(5, 60, "4.00"), (91, 200, "4.50")],
}
# Orders: (id, status, header total, lines as (product, quantity, unit price)).
ORDERS = [
    (1, "PLACED", "400.00", [(1, 20, "20.00")]),
    (2, "DISPATCHED", "362.50", [(2, 5, "50.00"), (3, 9, "12.50")]),
    (3, "DELIVERED", "80.00", [(4, 10, "8.00")]),
]


def small_tables(spark):
    products = [
        (i, sku, name, "Formula", cat, demand, lead, CREATED) for i, sku, name, cat, demand, lead in PRODUCTS
    ]
    lots, lot_id = [], 0
    for pid in LOTS:
        for days, qty, cost in LOTS[pid]:
            lot_id += 1
            lots.append((lot_id, pid, f"B{lot_id:03d}", AS_OF + dt.timedelta(days=days), qty, Decimal(cost),
                         Decimal(RETAIL_PRICES[pid]), "Maple Supply", CREATED))
    heads, lines, line_id = [], [], 0
    names = {p[0]: p[2] for p in PRODUCTS}
    for oid, status, total, ls in ORDERS:
        heads.append((oid, f"ORD-{oid:06d}", "Retailer", "+91 0", Decimal(total), status, CREATED))
        for pid, qty, price in ls:
            line_id += 1
            lines.append((line_id, oid, pid, names[pid], qty, Decimal(price)))
    return {
        "medicines": spark.createDataFrame(products, MEDICINES),
        "batches": spark.createDataFrame(lots, BATCHES),
        "retail_orders": spark.createDataFrame(heads, RETAIL_ORDERS),
        "order_items": spark.createDataFrame(lines, ORDER_ITEMS),
    }


def write_tables(tables: dict, folder: str) -> str:
    for name, df in tables.items():
        df.coalesce(1).write.mode("errorifexists").parquet(f"{folder}/{name}.parquet")
    return folder
