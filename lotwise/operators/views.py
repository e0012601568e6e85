"""Nested screens: products with their lots, orders with their lines.

Each nest is one aggregation of the child table by its parent key (arrays
sorted with an explicit key) and one left join to the parent, so a parent
without children gets an empty array. The parents' screen order is a
distributed 1-based position.
"""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.functions.ranking import with_position

LOT_FIELDS = ["id", "batch_number", "expiry_date", "quantity", "purchase_price", "mrp", "supplier"]
LINE_FIELDS = ["medicine_name", "quantity", "unit_price"]


def inventory_view(medicines: DataFrame, batches: DataFrame) -> DataFrame:
    """Every product (by name ignoring case, then id) with its in-stock lots,
    earliest expiry first (no expiry first, ties by lot id)."""
    key = F.struct(F.col("expiry_date").isNotNull().alias("k1"), F.col("expiry_date").alias("k2"), F.col("id").alias("k3"))
    lots = (
        batches.where(F.col("quantity") > 0)
        .groupBy("medicine_id")
        .agg(F.array_sort(F.collect_list(F.struct(key.alias("_k"), *LOT_FIELDS))).alias("_lots"))
        .select(
            F.col("medicine_id").alias("id"),
            F.transform("_lots", lambda x: F.struct(*[x[f].alias(f) for f in LOT_FIELDS])).alias("batches"),
        )
    )
    empty = F.array().cast("array<struct<id:bigint,batch_number:string,expiry_date:date,quantity:int,purchase_price:decimal(10,2),mrp:decimal(10,2),supplier:string>>")
    products = medicines.join(lots, "id", "left").select(
        "id", "sku", "name", "composition", "category", "average_daily_demand", "lead_time_days",
        F.coalesce("batches", empty).alias("batches"),
    )
    return with_position(products, [F.lower("name").asc(), F.col("id").asc()])


def orders_view(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Every order, newest first, with its lines by line id."""
    lines = items.groupBy("order_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("id").alias("_k"), *LINE_FIELDS))).alias("_lines")
    ).select(
        F.col("order_id").alias("id"),
        F.transform("_lines", lambda x: F.struct(*[x[f].alias(f) for f in LINE_FIELDS])).alias("items"),
    )
    empty = F.array().cast("array<struct<medicine_name:string,quantity:int,unit_price:decimal(10,2)>>")
    heads = orders.join(lines, "id", "left").select(
        "id", "order_number", "retailer_name", "retailer_contact", "total_amount", "status", "created_at",
        F.coalesce("items", empty).alias("items"),
    )
    return with_position(heads, [F.col("created_at").desc_nulls_last(), F.col("id").asc()])


def order_next_action(orders: DataFrame) -> DataFrame:
    """The status a confirm, dispatch or deliver action would request."""
    nxt = F.try_element_at(
        F.create_map(
            F.lit("PLACED"), F.lit("CONFIRMED"),
            F.lit("CONFIRMED"), F.lit("DISPATCHED"),
            F.lit("DISPATCHED"), F.lit("DELIVERED"),
        ),
        F.col("status"),
    )
    return orders.select(
        F.col("id").alias("order_id"),
        "status",
        F.when(F.col("status").isNotNull(), nxt).alias("next_status"),
        F.coalesce(F.col("status") == "DELIVERED", F.lit(False)).alias("fulfilled"),
    )


def camel(name: str) -> str:
    head, *rest = name.split("_")
    return head + "".join(p.capitalize() for p in rest)


def _renamer(sub: list[str]):
    return lambda x: F.struct(*[x[s].alias(camel(s)) for s in sub])


def _camel_struct(df: DataFrame, nested: dict[str, list[str]]):
    fields = []
    for c in df.columns:
        if c == "position":
            continue
        if c in nested:
            fields.append(F.transform(c, _renamer(nested[c])).alias(camel(c)))
        else:
            fields.append(F.col(c).alias(camel(c)))
    return F.struct(*fields)


def view_documents(
    medicines: DataFrame, batches: DataFrame, orders: DataFrame, items: DataFrame, metrics: DataFrame
) -> DataFrame:
    """The product, order and KPI views as camelCase JSON documents with
    nulls kept: (view, position, document)."""
    opts = {"ignoreNullFields": "false"}
    inv = inventory_view(medicines, batches)
    inv_docs = inv.select(
        F.lit("inventory").alias("view"), "position",
        F.to_json(_camel_struct(inv, {"batches": LOT_FIELDS}), opts).alias("document"),
    )
    ov = orders_view(orders, items)
    order_docs = ov.select(
        F.lit("orders").alias("view"), "position",
        F.to_json(_camel_struct(ov, {"items": LINE_FIELDS}), opts).alias("document"),
    )
    kpi = metrics.select(
        F.lit("metrics").alias("view"),
        F.lit(1).cast("bigint").alias("position"),
        F.to_json(
            F.struct(
                F.col("total_inventory_value").alias("totalInventoryValue"),
                F.col("today_sales").alias("todaySales"),
                F.col("pending_orders").alias("pendingOrders"),
                F.col("critical_stock_count").alias("criticalStockCount"),
                F.col("expiry_risk").alias("expiryRisk"),
            ),
            opts,
        ).alias("document"),
    )
    return inv_docs.unionByName(order_docs).unionByName(kpi)


ORDER_NEXT_ACTION_SQL = """
SELECT id AS order_id, status,
       CASE status WHEN 'PLACED' THEN 'CONFIRMED' WHEN 'CONFIRMED' THEN 'DISPATCHED'
                   WHEN 'DISPATCHED' THEN 'DELIVERED' END AS next_status,
       COALESCE(status = 'DELIVERED', false) AS fulfilled
FROM retail_orders
"""

INVENTORY_VIEW_SQL = """
WITH l AS (SELECT medicine_id,
                  list({{'id': id, 'batch_number': batch_number, 'expiry_date': expiry_date, 'quantity': quantity,
                        'purchase_price': purchase_price, 'mrp': mrp, 'supplier': supplier}}
                       ORDER BY expiry_date ASC NULLS FIRST, id) AS batches
           FROM batches WHERE quantity > 0 GROUP BY medicine_id)
SELECT CAST(row_number() OVER (ORDER BY lower(m.name), m.id) AS BIGINT) AS position, m.id, m.sku, m.name,
       m.composition, m.category, m.average_daily_demand, m.lead_time_days, COALESCE(l.batches, []) AS batches
FROM medicines m LEFT JOIN l ON l.medicine_id = m.id
"""

ORDERS_VIEW_SQL = """
WITH l AS (SELECT order_id, list({{'medicine_name': medicine_name, 'quantity': quantity, 'unit_price': unit_price}}
                                 ORDER BY id) AS items
           FROM order_items GROUP BY order_id)
SELECT CAST(row_number() OVER (ORDER BY o.created_at DESC NULLS LAST, o.id) AS BIGINT) AS position, o.id,
       o.order_number, o.retailer_name, o.retailer_contact, o.total_amount, o.status, o.created_at,
       COALESCE(l.items, []) AS items
FROM retail_orders o LEFT JOIN l ON l.order_id = o.id
"""
