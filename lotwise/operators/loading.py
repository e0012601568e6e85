"""Loading the four stored tables so that they fit their declared schema.

Products, lots, orders and order lines load in this order. A row is refused if it
breaks a column rule, if the row it belongs to was refused or never existed, or if
a row loaded before it (by id) has the same key. Refused parents thus refuse their
children, and refused rows never make another one a duplicate.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.functions.core import DEFAULT_COMPOSITION, DEFAULT_RETAILER_CONTACT, DEFAULT_RETAILER_NAME
from lotwise.operators import integrity


class Loaded(NamedTuple):
    tables: dict[str, DataFrame]
    refused: DataFrame  # table_name, row_id, reason


def fill_defaults(tables: dict[str, DataFrame], now: dt.datetime) -> dict[str, DataFrame]:
    """Every declared default, and the texts that the write services use where none is given."""
    products = integrity.fill_medicine_defaults(tables["medicines"], now)
    orders = integrity.fill_order_defaults(tables["retail_orders"], now)
    return {
        "medicines": products.fillna({"composition": DEFAULT_COMPOSITION}),
        "batches": integrity.fill_batch_defaults(tables["batches"], now),
        "retail_orders": orders.fillna({"retailer_name": DEFAULT_RETAILER_NAME, "retailer_contact": DEFAULT_RETAILER_CONTACT}),
        "order_items": tables["order_items"],
    }


def _load(df: DataFrame, table: str, key: list[Column], parent: tuple[str, DataFrame] | None = None) -> tuple[DataFrame, DataFrame]:
    """``(loaded, refused)`` rows of one table. ``key`` is unique besides the id; ``parent`` is the
    column that must name a row of a loaded table."""
    columns = df.columns
    judged = df.withColumn("_reason", F.when(integrity.breaks_rules(table), "bad_row"))
    if parent:
        link, rows = parent
        known = rows.select(F.col("id").alias(link), F.lit(True).alias("_known"))
        judged = judged.join(known, link, "left").withColumn("_reason", F.coalesce("_reason", F.when(F.col("_known").isNull(), "orphan")))
    # Ids are meant to be unique, so these windows hold a row or two.
    same_id = Window.partitionBy("id", F.col("_reason").isNull()).orderBy(*[F.col(c) for c in columns])
    judged = judged.withColumn("_reason", F.coalesce("_reason", F.when(F.row_number().over(same_id) > 1, "duplicate")))
    if key:
        names = [f"_k{i}" for i in range(len(key))]
        judged = judged.select("*", *[k.alias(n) for k, n in zip(key, names)])
        first = judged.where(F.col("_reason").isNull()).groupBy(*names).agg(F.min("id").alias("_first"))
        judged = judged.join(first, names, "left").withColumn("_reason", F.coalesce("_reason", F.when(F.col("id") > F.col("_first"), "duplicate")))
    judged = judged.select(*columns, "_reason").checkpoint(eager=True)
    refused = judged.where(F.col("_reason").isNotNull())
    return judged.where(F.col("_reason").isNull()).drop("_reason"), refused.select(
        F.lit(table).alias("table_name"), F.col("id").alias("row_id"), F.col("_reason").alias("reason")
    )


def load_tables(tables: dict[str, DataFrame], now: dt.datetime) -> Loaded:
    """The rows of ``tables`` that fit together, with defaults filled in, and those that were refused.

    An order line whose product was refused or never existed loads without a product.
    """
    filled = fill_defaults(tables, now)
    products, bad_products = _load(filled["medicines"], "medicines", [F.lower("sku")])
    lots, bad_lots = _load(filled["batches"], "batches", [F.col("medicine_id"), F.lower("batch_number")], ("medicine_id", products))
    orders, bad_orders = _load(filled["retail_orders"], "retail_orders", [F.lower("order_number")])
    lines, bad_lines = _load(filled["order_items"], "order_items", [], ("order_id", orders))
    known = products.select(F.col("id").alias("medicine_id"), F.lit(True).alias("_known"))
    lines = lines.join(known, "medicine_id", "left").withColumn("medicine_id", F.when(F.col("_known"), F.col("medicine_id")))
    return Loaded(
        {"medicines": products, "batches": lots, "retail_orders": orders, "order_items": lines.select(*filled["order_items"].columns)},
        bad_products.unionByName(bad_lots).unionByName(bad_orders).unionByName(bad_lines),
    )
