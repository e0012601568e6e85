"""Exports, checkout and cascade deletes: round trips and laws."""

import datetime as dt
import json
import os
from decimal import Decimal

import pandas as pd

from lotwise.operators import integrity
from lotwise.plans import desk, reports
from lotwise.schemas import BATCHES, MEDICINES, ORDER_ITEMS, RETAIL_ORDERS
from lotwise.sources.sinks import dataset_path, published_versions, read_table

from .fixtures import CREATED


def test_bi_export_round_trip(spark, sf0001, scratch):
    counts = {r.dataset: r.row_count for r in desk.bi_export(spark, sf0001, output_dir=scratch).collect()}
    for name, job in (("live_inventory", reports.live_inventory), ("orders_log", reports.orders_log),
                      ("sales_fact", reports.sales_fact)):
        want = sorted(map(tuple, job(spark, sf0001).collect()), key=str)
        got = sorted(map(tuple, read_table(spark, scratch, name).collect()), key=str)
        assert got == want
        assert counts[name] == len(want)
    # A second export publishes a new version; the first stays readable.
    desk.bi_export(spark, sf0001, output_dir=scratch)
    assert sorted(published_versions(spark, scratch, "orders_log")) == [0, 1]


def test_view_documents(spark, odd_dir, scratch):
    docs = desk.export_view_documents(spark, odd_dir, output_dir=scratch).collect()
    for view, job in (("inventory", desk.inventory_view), ("orders", desk.orders_view)):
        folder = dataset_path(spark, scratch, view)
        parts = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
        lines = [line for f in parts for line in open(os.path.join(folder, f), encoding="utf-8").read().split("\n") if line]
        assert lines == [r.document for r in sorted(docs, key=lambda r: r.position) if r.view == view]
        screen = sorted(job(spark, odd_dir).collect(), key=lambda r: r.position)
        assert [json.loads(line)["id"] for line in lines] == [r.id for r in screen]
    first = json.loads(next(r.document for r in docs if r.view == "inventory"))
    assert list(first) == ["id", "sku", "name", "composition", "category", "averageDailyDemand", "leadTimeDays", "batches"]
    assert [list(json.loads(r.document)["expiryRisk"]) for r in docs if r.view == "metrics"] == [["expired", "exp30", "exp60", "exp90"]]


def test_checkout_carts_laws(spark, sf001, scratch):
    out = desk.checkout_carts(spark, sf001, output_dir=scratch).collect()
    orders = pd.read_parquet(os.path.join(sf001, "retail_orders.parquet"))
    base = int(orders.id.max())
    ids = sorted(r.order_id for r in out)
    assert ids == list(range(base + 1, base + 1 + len(out)))
    entries = pd.read_parquet(os.path.join(sf001, "cart_entries.parquet"))
    last = entries.groupby("cart_id").seq.max()
    by_last = sorted(out, key=lambda r: (last[r.cart_id], r.cart_id))
    assert [r.order_id for r in by_last] == ids
    cat = {r.medicine_id: r.orderable_stock for r in desk.retail_catalog(spark, sf001).collect()}
    line_base = int(pd.read_parquet(os.path.join(sf001, "order_items.parquet")).id.max())
    lines = read_table(spark, scratch, "order_items").where(f"id > {line_base}").collect()
    assert {r.order_id for r in lines} == set(ids)
    assert sum(r.line_count for r in out) == len(lines)
    for r in lines:
        assert 1 <= r.quantity <= int(Decimal(cat[r.medicine_id]).quantize(Decimal(1)))
    heads = read_table(spark, scratch, "retail_orders").where(f"id > {base}").collect()
    assert {h.status for h in heads} == {"PLACED"} and {h.retailer_name for h in heads} == {"General Chemist"}


def test_cascade_deletes(spark):
    m = spark.createDataFrame([(i, f"S{i}", f"N{i}", None, None, 15, 3, CREATED) for i in (1, 2, 3)], MEDICINES)
    b = spark.createDataFrame(
        [(10 + i, p, "B", dt.date(2027, 1, 1), 5, Decimal("1.00"), Decimal("2.00"), None, CREATED)
         for i, p in enumerate((1, 1, 2, 3))], BATCHES)
    o = spark.createDataFrame([(i, f"O{i}", "R", "C", Decimal("1.00"), "PLACED", CREATED) for i in (100, 101)], RETAIL_ORDERS)
    items = spark.createDataFrame(
        [(1000, 100, 1, "N1", 1, Decimal("1.00")), (1001, 100, 2, "N2", 1, Decimal("1.00")),
         (1002, 101, None, "N9", 1, Decimal("1.00")), (1003, 999, 1, "N1", 1, Decimal("1.00"))], ORDER_ITEMS)
    ids = spark.createDataFrame([(1,), (7,)], "id bigint")
    nm, nb, ni, report = integrity.cascade_delete_medicines(m, b, items, ids)
    assert sorted(r.id for r in nm.collect()) == [2, 3]
    assert sorted(r.id for r in nb.collect()) == [12, 13]
    assert {r.id: r.medicine_id for r in ni.collect()} == {1000: None, 1001: 2, 1002: None, 1003: None}
    assert {r.table_name: (r.rows_removed, r.links_cleared) for r in report.collect()} == {
        "medicines": (1, 0), "batches": (2, 0), "order_items": (0, 2)}
    no, ni2, report2 = integrity.cascade_delete_orders(o, items, spark.createDataFrame([(100,), (5,)], "id bigint"))
    assert [r.id for r in no.collect()] == [101]
    assert sorted(r.id for r in ni2.collect()) == [1002, 1003]
    assert {r.table_name: r.rows_removed for r in report2.collect()} == {"retail_orders": 1, "order_items": 2}
