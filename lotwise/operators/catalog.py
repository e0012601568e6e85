"""The retailer order desk: catalogue, cart resolution and checkout.

Orderable stock is stricter than available stock: a lot expiring today can
still be delivered but is no longer offered for sale. Carts are resolved
independently of each other (no stock is reserved).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.functions.core import (
    DEFAULT_RETAILER_CONTACT,
    DEFAULT_RETAILER_NAME,
    DEFAULT_STATUS,
    FALLBACK_PRICE,
    NUMBER_PATTERN,
    lit_ts,
    strip_ws,
)
from lotwise.functions.ranking import with_position
from lotwise.operators.intake import order_number
from lotwise.sources.tables import distinct_requests


def _lot_order_key():
    """Screen order of lots: expiry ascending with no expiry first, then id."""
    return F.struct(F.col("expiry_date").isNotNull().alias("_has"), F.col("expiry_date"), F.col("id"))


def retail_catalog(medicines: DataFrame, batches: DataFrame, as_of: dt.date) -> DataFrame:
    """Per product: orderable stock (lots expiring after ``as_of``) and the
    unit price of the earliest orderable lot, else of the earliest lot in
    stock, else the fallback price."""
    orderable = F.col("expiry_date") > F.lit(as_of).cast("date")
    per = (
        batches.where(F.col("quantity") > 0)
        .groupBy("medicine_id")
        .agg(
            F.sum(F.when(orderable, F.col("quantity"))).alias("_stock"),
            F.min_by(F.struct("mrp"), F.when(orderable, _lot_order_key())).alias("_first_orderable"),
            F.min_by(F.struct("mrp"), _lot_order_key()).alias("_first"),
        )
    )
    price = (
        F.when(F.col("_first_orderable").isNotNull(), F.coalesce(F.col("_first_orderable.mrp"), F.lit(0)))
        .when(F.col("_first").isNotNull(), F.coalesce(F.col("_first.mrp"), F.lit(0)))
        .otherwise(F.lit(FALLBACK_PRICE))
    )
    return medicines.select(F.col("id").alias("medicine_id"), "name", "composition").join(
        per, "medicine_id", "left"
    ).select(
        "medicine_id",
        "name",
        "composition",
        F.coalesce("_stock", F.lit(0)).cast("bigint").alias("orderable_stock"),
        price.cast("decimal(10,2)").alias("price"),
    )


def read_typed_quantity(text):
    """Quantity typed into a cart: a decimal number after trimming white
    space; empty, blank or unreadable text reads as 0."""
    t = strip_ws(text)
    return F.coalesce(F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double")), F.lit(0.0))


def clamp_cart(entries: DataFrame, catalog: DataFrame) -> DataFrame:
    """Last entry per (cart, product) wins, clamped to [0, orderable stock]."""
    last = distinct_requests(entries).groupBy("cart_id", "medicine_id").agg(
        F.max_by("quantity", "seq").alias("_text")
    )
    return last.join(catalog.select("medicine_id", "orderable_stock"), "medicine_id").select(
        "cart_id",
        "medicine_id",
        F.least(F.greatest(read_typed_quantity(F.col("_text")), F.lit(0.0)), F.col("orderable_stock").cast("double")).alias(
            "quantity"
        ),
        "orderable_stock",
    )


def cart_to_order(clamped: DataFrame, catalog: DataFrame) -> DataFrame:
    """One order request per cart with at least one non-zero line, priced
    from the catalogue, lines by product id."""
    lines = (
        clamped.select("cart_id", "medicine_id", F.round("quantity", 0).cast("int").alias("quantity"))
        .where(F.col("quantity") > 0)
        .join(catalog.select("medicine_id", "name", F.col("price").alias("unit_price")), "medicine_id")
    )
    per_cart = lines.groupBy("cart_id").agg(
        F.array_sort(F.collect_list(F.struct("medicine_id", "name", "quantity", "unit_price"))).alias("items"),
        F.count(F.lit(1)).cast("int").alias("line_count"),
        F.sum(F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")).cast("decimal(38,2)").alias("total_amount"),
    )
    return per_cart.select("cart_id", "items", "line_count", "total_amount")


def checkout_carts(
    entries: DataFrame, requests: DataFrame, orders: DataFrame, items: DataFrame, now: dt.datetime
):
    """Place one order per cart request. Returns (outcomes, new_orders,
    new_items): order ids follow each cart's largest entry seq."""
    from lotwise.operators.receipts import _max_id

    last_seq = distinct_requests(entries).groupBy("cart_id").agg(F.max("seq").alias("_last"))
    ranked = with_position(requests.join(last_seq, "cart_id"), [F.col("_last").asc(), F.col("cart_id").asc()], "_o")
    base = _max_id(orders)
    line_base = _max_id(items)
    heads = ranked.withColumn("order_id", (F.lit(base) + F.col("_o")).cast("bigint")).withColumn(
        "order_number", order_number(F.col("order_id"))
    )
    new_orders = heads.select(
        F.col("order_id").alias("id"),
        "order_number",
        F.lit(DEFAULT_RETAILER_NAME).alias("retailer_name"),
        F.lit(DEFAULT_RETAILER_CONTACT).alias("retailer_contact"),
        F.col("total_amount").cast("decimal(10,2)").alias("total_amount"),
        F.lit(DEFAULT_STATUS).alias("status"),
        lit_ts(now).alias("created_at"),
    )
    exploded = heads.select("order_id", F.explode("items").alias("_i"))
    exploded = with_position(exploded, [F.col("order_id").asc(), F.col("_i.medicine_id").asc()], "_l")
    new_items = exploded.select(
        (F.lit(line_base) + F.col("_l")).cast("bigint").alias("id"),
        "order_id",
        F.col("_i.medicine_id").alias("medicine_id"),
        F.col("_i.name").alias("medicine_name"),
        F.col("_i.quantity").alias("quantity"),
        F.col("_i.unit_price").alias("unit_price"),
    )
    outcomes = heads.select("cart_id", "order_id", "order_number", "total_amount", "line_count")
    return outcomes, new_orders, new_items


RETAIL_CATALOG_SQL = """
WITH l AS (SELECT *, expiry_date > DATE '{as_of}' AS orderable FROM batches WHERE quantity > 0),
s AS (SELECT medicine_id, SUM(quantity) FILTER (WHERE orderable) AS stock FROM l GROUP BY medicine_id),
fo AS (SELECT medicine_id, mrp FROM (SELECT medicine_id, mrp, row_number() OVER (PARTITION BY medicine_id
        ORDER BY expiry_date ASC NULLS FIRST, id) AS r FROM l WHERE orderable) WHERE r = 1),
fa AS (SELECT medicine_id, mrp FROM (SELECT medicine_id, mrp, row_number() OVER (PARTITION BY medicine_id
        ORDER BY expiry_date ASC NULLS FIRST, id) AS r FROM l) WHERE r = 1)
SELECT m.id AS medicine_id, m.name, m.composition, CAST(COALESCE(s.stock, 0) AS BIGINT) AS orderable_stock,
       CAST(CASE WHEN fo.medicine_id IS NOT NULL THEN COALESCE(fo.mrp, 0)
                 WHEN fa.medicine_id IS NOT NULL THEN COALESCE(fa.mrp, 0) ELSE 50.00 END AS DECIMAL(10,2)) AS price
FROM medicines m LEFT JOIN s ON s.medicine_id = m.id LEFT JOIN fo ON fo.medicine_id = m.id
LEFT JOIN fa ON fa.medicine_id = m.id
"""

CLAMP_CART_SQL = """
WITH e AS (SELECT DISTINCT ON (seq) * FROM cart_entries),
last AS (SELECT cart_id, medicine_id, quantity AS txt
         FROM (SELECT *, row_number() OVER (PARTITION BY cart_id, medicine_id ORDER BY seq DESC) AS r FROM e) WHERE r = 1),
c AS (""" + RETAIL_CATALOG_SQL + """),
v AS (SELECT l.cart_id, l.medicine_id, c.orderable_stock,
             COALESCE(CASE WHEN regexp_matches(regexp_replace(l.txt, '^\\s+|\\s+$', '', 'g'),
                                               '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
                           THEN TRY_CAST(regexp_replace(l.txt, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END, 0.0) AS q
      FROM last l JOIN c ON c.medicine_id = l.medicine_id)
SELECT cart_id, medicine_id, LEAST(GREATEST(q, 0.0), CAST(orderable_stock AS DOUBLE)) AS quantity, orderable_stock FROM v
"""

CART_TO_ORDER_SQL = """
WITH cl AS (""" + CLAMP_CART_SQL + """),
c AS (""" + RETAIL_CATALOG_SQL + """),
l AS (SELECT cl.cart_id, cl.medicine_id, CAST(round(cl.quantity) AS INTEGER) AS quantity, c.name, c.price
      FROM cl JOIN c ON c.medicine_id = cl.medicine_id WHERE round(cl.quantity) > 0)
SELECT cart_id,
       list({{'medicine_id': medicine_id, 'name': name, 'quantity': quantity, 'unit_price': price}} ORDER BY medicine_id)
         AS items,
       CAST(COUNT(*) AS INTEGER) AS line_count, CAST(SUM(quantity * price) AS DECIMAL(38,2)) AS total_amount
FROM l GROUP BY cart_id
"""
