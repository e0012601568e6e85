"""Declared column defaults, row rules, key audits and cascade deletes.

The operational database enforces these one row at a time; here they are
table-level jobs. Row rules are evaluated as an array of (rule, column)
flags per row and exploded, so each table is scanned once; key audits are
grouped counts and anti-joins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.functions.core import (
    DEFAULT_CATEGORY,
    DEFAULT_DAILY_DEMAND,
    DEFAULT_LEAD_TIME_DAYS,
    DEFAULT_STATUS,
    DEFAULT_SUPPLIER,
    lit_ts,
)
from lotwise.schemas import STATUS_FLOW


def _replace(df: DataFrame, changes: dict) -> DataFrame:
    return df.select(*[changes[c].alias(c) if c in changes else F.col(c) for c in df.columns])


def fill_medicine_defaults(medicines: DataFrame, now: dt.datetime) -> DataFrame:
    return _replace(
        medicines,
        {
            "category": F.coalesce("category", F.lit(DEFAULT_CATEGORY)),
            "average_daily_demand": F.coalesce("average_daily_demand", F.lit(DEFAULT_DAILY_DEMAND)),
            "lead_time_days": F.coalesce("lead_time_days", F.lit(DEFAULT_LEAD_TIME_DAYS)),
            "created_at": F.coalesce("created_at", lit_ts(now)),
        },
    )


def fill_batch_defaults(batches: DataFrame, now: dt.datetime) -> DataFrame:
    return _replace(
        batches,
        {
            "supplier": F.coalesce("supplier", F.lit(DEFAULT_SUPPLIER)),
            "created_at": F.coalesce("created_at", lit_ts(now)),
        },
    )


def fill_order_defaults(orders: DataFrame, now: dt.datetime) -> DataFrame:
    status = (
        F.when(F.col("status").isNull(), F.lit(DEFAULT_STATUS))
        .when(F.upper("status").isin(*STATUS_FLOW), F.upper("status"))
        .otherwise(F.col("status"))
    )
    return _replace(
        orders,
        {
            "total_amount": F.coalesce("total_amount", F.lit(0).cast("decimal(10,2)")),
            "status": status,
            "created_at": F.coalesce("created_at", lit_ts(now)),
        },
    )


# Declared column rules of the four tables: columns that may not be null
# (columns with defaults are filled instead) and maximum text lengths.
NOT_NULL = {
    "medicines": ["sku", "name", "composition"],
    "batches": ["medicine_id", "batch_number", "expiry_date", "quantity", "purchase_price", "mrp"],
    "retail_orders": ["order_number", "retailer_name", "retailer_contact"],
    "order_items": ["order_id", "medicine_name", "quantity", "unit_price"],
}
MAX_LENGTH = {
    "medicines": {"sku": 50, "name": 255, "composition": 255, "category": 100},
    "batches": {"batch_number": 100, "supplier": 255},
    "retail_orders": {"order_number": 50, "retailer_name": 255, "retailer_contact": 50},
    "order_items": {"medicine_name": 255},
}


def _flags(table: str) -> list:
    flags = []
    for c in NOT_NULL[table]:
        flags.append(F.when(F.col(c).isNull(), F.struct(F.lit("not_null").alias("rule"), F.lit(c).alias("column_name"))))
    for c, n in MAX_LENGTH[table].items():
        flags.append(
            F.when(F.char_length(c) > n, F.struct(F.lit("too_long").alias("rule"), F.lit(c).alias("column_name")))
        )
    if table == "retail_orders":
        bad = F.col("status").isNotNull() & ~F.upper("status").isin(*STATUS_FLOW)
        flags.append(F.when(bad, F.struct(F.lit("bad_status").alias("rule"), F.lit("status").alias("column_name"))))
    if table == "batches":
        flags.append(
            F.when(F.col("quantity") < 0, F.struct(F.lit("negative").alias("rule"), F.lit("quantity").alias("column_name")))
        )
    if table == "order_items":
        flags.append(
            F.when(
                F.col("quantity") <= 0, F.struct(F.lit("not_positive").alias("rule"), F.lit("quantity").alias("column_name"))
            )
        )
    return flags


def breaks_rules(table: str) -> Column:
    """Whether a row of ``table`` breaks any of its column rules."""
    return F.size(F.array_compact(F.array(*_flags(table)))) > 0


def split_rows(df: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """(valid rows, violations) of one table."""
    flagged = df.withColumn("_v", F.array_compact(F.array(*_flags(table))))
    valid = flagged.where(F.size("_v") == 0).drop("_v")
    violations = flagged.where(F.size("_v") > 0).select(
        F.lit(table).alias("table_name"), F.col("id").alias("row_id"), F.explode("_v").alias("_f")
    ).select("table_name", "row_id", "_f.rule", "_f.column_name")
    return valid, violations


def row_violations(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name in ("medicines", "batches", "retail_orders", "order_items"):
        v = split_rows(tables[name], name)[1]
        out = v if out is None else out.unionByName(v)
    return out


def _dupes(df: DataFrame, check: str, table: str, key) -> DataFrame:
    return (
        df.groupBy(key.alias("key_value"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
        .where(F.col("row_count") >= 2)
        .select(F.lit(check).alias("check_name"), F.lit(table).alias("table_name"), "key_value", "row_count")
    )


def _orphans(child: DataFrame, col: str, parent: DataFrame, check: str, table: str) -> DataFrame:
    return (
        child.where(F.col(col).isNotNull())
        .join(parent.select(F.col("id").alias(col)), col, "left_anti")
        .groupBy(F.col(col).cast("string").alias("key_value"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
        .select(F.lit(check).alias("check_name"), F.lit(table).alias("table_name"), "key_value", "row_count")
    )


def key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    m, b, o, i = (tables[t] for t in ("medicines", "batches", "retail_orders", "order_items"))
    parts = [
        _dupes(m, "duplicate_id", "medicines", F.col("id").cast("string")),
        _dupes(b, "duplicate_id", "batches", F.col("id").cast("string")),
        _dupes(o, "duplicate_id", "retail_orders", F.col("id").cast("string")),
        _dupes(i, "duplicate_id", "order_items", F.col("id").cast("string")),
        _dupes(m, "duplicate_sku", "medicines", F.lower("sku")),
        _dupes(o, "duplicate_order_number", "retail_orders", F.lower("order_number")),
        _dupes(b, "duplicate_lot", "batches", F.concat_ws("|", F.col("medicine_id").cast("string"), F.lower("batch_number"))),
        _orphans(b, "medicine_id", m, "orphan_medicine", "batches"),
        _orphans(i, "medicine_id", m, "orphan_medicine", "order_items"),
        _orphans(i, "order_id", o, "orphan_order", "order_items"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cascade_delete_medicines(
    medicines: DataFrame, batches: DataFrame, items: DataFrame, ids: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Delete the products in ``ids`` (column ``id``) with their lots; order
    lines keep their history with the product link cleared. Returns the three
    new tables and a per-table count of removed rows and cleared links."""
    gone = ids.select(F.col("id")).distinct()
    new_medicines = medicines.join(gone, "id", "left_anti")
    new_batches = batches.join(gone.withColumnRenamed("id", "medicine_id"), "medicine_id", "left_anti").select(
        *batches.columns
    )
    marked = items.join(gone.select(F.col("id").alias("medicine_id"), F.lit(True).alias("_gone")), "medicine_id", "left")
    new_items = marked.select(
        *[F.when(F.col("_gone"), F.lit(None).cast("bigint")).otherwise(F.col("medicine_id")).alias("medicine_id")
          if c == "medicine_id" else F.col(c) for c in items.columns]
    )
    counts = (
        medicines.join(gone, "id", "left_semi").select(F.lit("medicines").alias("table_name"), F.lit(1).alias("_r"), F.lit(0).alias("_l"))
        .unionByName(
            batches.join(gone.withColumnRenamed("id", "medicine_id"), "medicine_id", "left_semi").select(
                F.lit("batches").alias("table_name"), F.lit(1).alias("_r"), F.lit(0).alias("_l")
            )
        )
        .unionByName(
            marked.where(F.col("_gone")).select(F.lit("order_items").alias("table_name"), F.lit(0).alias("_r"), F.lit(1).alias("_l"))
        )
        .groupBy("table_name")
        .agg(F.sum("_r").alias("rows_removed"), F.sum("_l").alias("links_cleared"))
    )
    names = medicines.sparkSession.createDataFrame([("medicines",), ("batches",), ("order_items",)], "table_name string")
    report = names.join(counts, "table_name", "left").select(
        "table_name",
        F.coalesce("rows_removed", F.lit(0)).cast("bigint").alias("rows_removed"),
        F.coalesce("links_cleared", F.lit(0)).cast("bigint").alias("links_cleared"),
    )
    return new_medicines, new_batches, new_items, report


def cascade_delete_orders(
    orders: DataFrame, items: DataFrame, ids: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Delete the orders in ``ids`` (column ``id``) with all their lines."""
    gone = ids.select("id").distinct()
    new_orders = orders.join(gone, "id", "left_anti")
    lines_gone = gone.withColumnRenamed("id", "order_id")
    new_items = items.join(lines_gone, "order_id", "left_anti").select(*items.columns)
    counts = (
        orders.join(gone, "id", "left_semi").select(F.lit("retail_orders").alias("table_name"))
        .unionByName(items.join(lines_gone, "order_id", "left_semi").select(F.lit("order_items").alias("table_name")))
        .groupBy("table_name")
        .agg(F.count(F.lit(1)).alias("rows_removed"))
    )
    names = orders.sparkSession.createDataFrame([("retail_orders",), ("order_items",)], "table_name string")
    report = names.join(counts, "table_name", "left").select(
        "table_name", F.coalesce("rows_removed", F.lit(0)).cast("bigint").alias("rows_removed")
    )
    return new_orders, new_items, report


# Reference SQL (DuckDB dialect) over views named after the tables;
# ``{now}`` is an ISO timestamp. Tests compare the operators with these.

FILL_MEDICINE_DEFAULTS_SQL = """
SELECT id, sku, name, composition, COALESCE(category, 'General') AS category,
       COALESCE(average_daily_demand, 15) AS average_daily_demand, COALESCE(lead_time_days, 3) AS lead_time_days,
       COALESCE(created_at, TIMESTAMP '{now}') AS created_at
FROM medicines
"""

FILL_BATCH_DEFAULTS_SQL = """
SELECT id, medicine_id, batch_number, expiry_date, quantity, purchase_price, mrp,
       COALESCE(supplier, 'Apex Pharma Labs') AS supplier, COALESCE(created_at, TIMESTAMP '{now}') AS created_at
FROM batches
"""

FILL_ORDER_DEFAULTS_SQL = """
SELECT id, order_number, retailer_name, retailer_contact, COALESCE(total_amount, 0.00) AS total_amount,
       CASE WHEN status IS NULL THEN 'PLACED'
            WHEN upper(status) IN ('PLACED', 'CONFIRMED', 'DISPATCHED', 'DELIVERED') THEN upper(status)
            ELSE status END AS status,
       COALESCE(created_at, TIMESTAMP '{now}') AS created_at
FROM retail_orders
"""

ROW_VIOLATIONS_SQL = """
SELECT 'medicines' AS table_name, id AS row_id, 'not_null' AS rule, c AS column_name
FROM (SELECT id, unnest([CASE WHEN sku IS NULL THEN 'sku' END, CASE WHEN name IS NULL THEN 'name' END,
                         CASE WHEN composition IS NULL THEN 'composition' END]) AS c FROM medicines) WHERE c IS NOT NULL
UNION ALL
SELECT 'medicines', id, 'too_long', c
FROM (SELECT id, unnest([CASE WHEN length(sku) > 50 THEN 'sku' END, CASE WHEN length(name) > 255 THEN 'name' END,
                         CASE WHEN length(composition) > 255 THEN 'composition' END,
                         CASE WHEN length(category) > 100 THEN 'category' END]) AS c FROM medicines) WHERE c IS NOT NULL
UNION ALL
SELECT 'batches', id, 'not_null', c
FROM (SELECT id, unnest([CASE WHEN medicine_id IS NULL THEN 'medicine_id' END,
                         CASE WHEN batch_number IS NULL THEN 'batch_number' END,
                         CASE WHEN expiry_date IS NULL THEN 'expiry_date' END, CASE WHEN quantity IS NULL THEN 'quantity' END,
                         CASE WHEN purchase_price IS NULL THEN 'purchase_price' END, CASE WHEN mrp IS NULL THEN 'mrp' END]) AS c
      FROM batches) WHERE c IS NOT NULL
UNION ALL
SELECT 'batches', id, 'too_long', c
FROM (SELECT id, unnest([CASE WHEN length(batch_number) > 100 THEN 'batch_number' END,
                         CASE WHEN length(supplier) > 255 THEN 'supplier' END]) AS c FROM batches) WHERE c IS NOT NULL
UNION ALL
SELECT 'batches', id, 'negative', 'quantity' FROM batches WHERE quantity < 0
UNION ALL
SELECT 'retail_orders', id, 'not_null', c
FROM (SELECT id, unnest([CASE WHEN order_number IS NULL THEN 'order_number' END,
                         CASE WHEN retailer_name IS NULL THEN 'retailer_name' END,
                         CASE WHEN retailer_contact IS NULL THEN 'retailer_contact' END]) AS c FROM retail_orders)
WHERE c IS NOT NULL
UNION ALL
SELECT 'retail_orders', id, 'too_long', c
FROM (SELECT id, unnest([CASE WHEN length(order_number) > 50 THEN 'order_number' END,
                         CASE WHEN length(retailer_name) > 255 THEN 'retailer_name' END,
                         CASE WHEN length(retailer_contact) > 50 THEN 'retailer_contact' END]) AS c FROM retail_orders)
WHERE c IS NOT NULL
UNION ALL
SELECT 'retail_orders', id, 'bad_status', 'status' FROM retail_orders
WHERE status IS NOT NULL AND upper(status) NOT IN ('PLACED', 'CONFIRMED', 'DISPATCHED', 'DELIVERED')
UNION ALL
SELECT 'order_items', id, 'not_null', c
FROM (SELECT id, unnest([CASE WHEN order_id IS NULL THEN 'order_id' END,
                         CASE WHEN medicine_name IS NULL THEN 'medicine_name' END,
                         CASE WHEN quantity IS NULL THEN 'quantity' END,
                         CASE WHEN unit_price IS NULL THEN 'unit_price' END]) AS c FROM order_items) WHERE c IS NOT NULL
UNION ALL
SELECT 'order_items', id, 'too_long', 'medicine_name' FROM order_items WHERE length(medicine_name) > 255
UNION ALL
SELECT 'order_items', id, 'not_positive', 'quantity' FROM order_items WHERE quantity <= 0
"""

KEY_VIOLATIONS_SQL = """
SELECT 'duplicate_id' AS check_name, 'medicines' AS table_name, CAST(id AS VARCHAR) AS key_value,
       CAST(COUNT(*) AS BIGINT) AS row_count FROM medicines GROUP BY id HAVING COUNT(*) >= 2
UNION ALL SELECT 'duplicate_id', 'batches', CAST(id AS VARCHAR), COUNT(*) FROM batches GROUP BY id HAVING COUNT(*) >= 2
UNION ALL SELECT 'duplicate_id', 'retail_orders', CAST(id AS VARCHAR), COUNT(*) FROM retail_orders GROUP BY id
          HAVING COUNT(*) >= 2
UNION ALL SELECT 'duplicate_id', 'order_items', CAST(id AS VARCHAR), COUNT(*) FROM order_items GROUP BY id
          HAVING COUNT(*) >= 2
UNION ALL SELECT 'duplicate_sku', 'medicines', lower(sku), COUNT(*) FROM medicines GROUP BY lower(sku) HAVING COUNT(*) >= 2
UNION ALL SELECT 'duplicate_order_number', 'retail_orders', lower(order_number), COUNT(*) FROM retail_orders
          GROUP BY lower(order_number) HAVING COUNT(*) >= 2
UNION ALL SELECT 'duplicate_lot', 'batches', CAST(medicine_id AS VARCHAR) || '|' || lower(batch_number), COUNT(*)
          FROM batches GROUP BY medicine_id, lower(batch_number) HAVING COUNT(*) >= 2
UNION ALL SELECT 'orphan_medicine', 'batches', CAST(medicine_id AS VARCHAR), COUNT(*) FROM batches
          WHERE medicine_id IS NOT NULL AND medicine_id NOT IN (SELECT id FROM medicines) GROUP BY medicine_id
UNION ALL SELECT 'orphan_medicine', 'order_items', CAST(medicine_id AS VARCHAR), COUNT(*) FROM order_items
          WHERE medicine_id IS NOT NULL AND medicine_id NOT IN (SELECT id FROM medicines) GROUP BY medicine_id
UNION ALL SELECT 'orphan_order', 'order_items', CAST(order_id AS VARCHAR), COUNT(*) FROM order_items
          WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM retail_orders) GROUP BY order_id
"""
