"""Jobs for the order desk, nested views, integrity audits and exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.operators import catalog, integrity, reporting, stock, views
from lotwise.plans.defaults import AS_OF, NOW
from lotwise.sources.export import export_datasets, export_documents
from lotwise.sources.sinks import scratch_folder, write_table
from lotwise.sources.tables import scan_table

SNAPSHOTS = ("medicines", "batches", "retail_orders", "order_items")


def _t(spark, data_dir, name):
    return scan_table(spark, data_dir, name)


def _snapshots(spark, data_dir):
    return {n: _t(spark, data_dir, n) for n in SNAPSHOTS}


def retail_catalog(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return catalog.retail_catalog(_t(spark, data_dir, "medicines"), _t(spark, data_dir, "batches"), as_of)


def clamp_cart(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return catalog.clamp_cart(_t(spark, data_dir, "cart_entries"), retail_catalog(spark, data_dir, as_of))


def cart_to_order(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    cat = retail_catalog(spark, data_dir, as_of)
    return catalog.cart_to_order(catalog.clamp_cart(_t(spark, data_dir, "cart_entries"), cat), cat)


def checkout_carts(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, now: dt.datetime = NOW, output_dir: str | None = None
) -> DataFrame:
    """Placed orders from carts; appends them to new
    retail_orders and order_items versions."""
    entries = _t(spark, data_dir, "cart_entries")
    orders, items = _t(spark, data_dir, "retail_orders"), _t(spark, data_dir, "order_items")
    requests = cart_to_order(spark, data_dir, as_of)
    outcomes, new_orders, new_items = catalog.checkout_carts(entries, requests, orders, items, now)
    output_dir = output_dir or scratch_folder(spark, "tables")
    write_table(orders.unionByName(new_orders), output_dir, "retail_orders")
    write_table(items.unionByName(new_items), output_dir, "order_items")
    return outcomes


def inventory_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.inventory_view(_t(spark, data_dir, "medicines"), _t(spark, data_dir, "batches"))


def orders_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.orders_view(_t(spark, data_dir, "retail_orders"), _t(spark, data_dir, "order_items"))


def order_next_action(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.order_next_action(_t(spark, data_dir, "retail_orders"))


def export_view_documents(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, output_dir: str | None = None
) -> DataFrame:
    """The product, order and KPI documents; also writes each view's as JSON
    lines to ``output_dir`` (a fresh folder under the checkpoint folder by default)."""
    t = _snapshots(spark, data_dir)
    metrics = stock.dashboard_metrics(t["medicines"], t["batches"], t["retail_orders"], as_of)
    docs = views.view_documents(t["medicines"], t["batches"], t["retail_orders"], t["order_items"], metrics)
    output_dir = output_dir or scratch_folder(spark, "documents")
    for view in ("inventory", "orders", "metrics"):
        export_documents(docs, output_dir, view)
    return docs


def fill_medicine_defaults(spark: SparkSession, data_dir: str, now: dt.datetime = NOW) -> DataFrame:
    return integrity.fill_medicine_defaults(_t(spark, data_dir, "medicines"), now)


def fill_batch_defaults(spark: SparkSession, data_dir: str, now: dt.datetime = NOW) -> DataFrame:
    return integrity.fill_batch_defaults(_t(spark, data_dir, "batches"), now)


def fill_order_defaults(spark: SparkSession, data_dir: str, now: dt.datetime = NOW) -> DataFrame:
    return integrity.fill_order_defaults(_t(spark, data_dir, "retail_orders"), now)


def row_violations(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every broken column rule; also writes each
    table's valid rows and the violations table."""
    t = _snapshots(spark, data_dir)
    output_dir = output_dir or scratch_folder(spark, "tables")
    for name, df in t.items():
        write_table(integrity.split_rows(df, name)[0], output_dir, f"{name}_valid")
    write_table(integrity.row_violations(t), output_dir, "row_violations")
    return integrity.row_violations(t)


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.key_violations(_snapshots(spark, data_dir))


def delisted_products(medicines: DataFrame, batches: DataFrame) -> DataFrame:
    """Default deletion set: products with no lot holding stock."""
    stocked = batches.where(F.col("quantity") > 0).select(F.col("medicine_id").alias("id"))
    return medicines.select("id").join(stocked, "id", "left_anti")


def cancelled_orders(orders: DataFrame) -> DataFrame:
    """Default deletion set: orders whose status reads CANCELLED."""
    return orders.where(F.upper(F.trim("status")) == "CANCELLED").select("id")


def cascade_delete_medicines(
    spark: SparkSession, data_dir: str, ids: DataFrame | None = None, output_dir: str | None = None
) -> DataFrame:
    t = _snapshots(spark, data_dir)
    ids = ids if ids is not None else delisted_products(t["medicines"], t["batches"])
    m, b, i, report = integrity.cascade_delete_medicines(t["medicines"], t["batches"], t["order_items"], ids)
    output_dir = output_dir or scratch_folder(spark, "tables")
    write_table(m, output_dir, "medicines")
    write_table(b, output_dir, "batches")
    write_table(i, output_dir, "order_items")
    return report


def cascade_delete_orders(
    spark: SparkSession, data_dir: str, ids: DataFrame | None = None, output_dir: str | None = None
) -> DataFrame:
    t = _snapshots(spark, data_dir)
    ids = ids if ids is not None else cancelled_orders(t["retail_orders"])
    o, i, report = integrity.cascade_delete_orders(t["retail_orders"], t["order_items"], ids)
    output_dir = output_dir or scratch_folder(spark, "tables")
    write_table(o, output_dir, "retail_orders")
    write_table(i, output_dir, "order_items")
    return report


def reporting_datasets(tables: dict[str, DataFrame], as_of: dt.date) -> dict[str, DataFrame]:
    return {
        "live_inventory": reporting.live_inventory(tables["medicines"], tables["batches"], as_of),
        "orders_log": reporting.orders_log(tables["retail_orders"]),
        "sales_fact": reporting.sales_fact(tables["retail_orders"], tables["order_items"]),
    }


def bi_export(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, output_dir: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Replace the three reporting datasets under ``output_dir`` (a fresh
    folder under the checkpoint folder by default) and report row counts."""
    out = output_dir or scratch_folder(spark, "bi")
    return export_datasets(reporting_datasets(_snapshots(spark, data_dir), as_of), out, fmt)
