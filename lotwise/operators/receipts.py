"""Goods receipt: validate receipts, find or create products, upsert lots.

Requests apply in ``seq`` order, and the set-based form here gives the same
tables as applying them one at a time: a new product takes its attributes
from the first valid receipt of its SKU (``min_by`` on seq), lot quantities
add up (a sum), and a lot's prices, expiry and supplier come from its last
receipt (``max_by`` on seq). Every step is a grouped aggregate or an
equi-join on a key, so no group is gathered in one place.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.functions.core import (
    DEFAULT_CATEGORY,
    DEFAULT_COMPOSITION,
    DEFAULT_DAILY_DEMAND,
    DEFAULT_LEAD_TIME_DAYS,
    DEFAULT_SUPPLIER,
    is_blank,
    lit_ts,
    strip_ws,
)
from lotwise.functions.ranking import with_position
from lotwise.functions.steps import settle
from lotwise.sources.commands import decode_receipt_fields

RECEIPT_COLUMNS = [
    "seq", "accepted", "reason", "sku", "name", "composition", "batch_number",
    "expiry_date", "quantity", "purchase_price", "mrp", "supplier",
]


def judge_receipts(decoded: DataFrame) -> DataFrame:
    """Reason and typed values for each decoded receipt (keeps ``sent_at``)."""
    empty_q = F.col("_q_text").isNotNull() & (strip_ws(F.col("_q_text")) == "")
    quantity = F.when(empty_q, F.lit(0)).otherwise(F.col("quantity"))
    missing = (
        is_blank(F.col("sku"))
        | is_blank(F.col("name"))
        | is_blank(F.col("batch_number"))
        | is_blank(F.col("_date_text"))
        | F.col("_q_text").isNull()
    )
    bad_quantity = quantity.isNull() | (quantity < 0)
    bad_date = F.col("expiry_date").isNull()

    bad_price = F.exists(F.col("bad_fields"), lambda f: f.isin("purchasePrice", "mrp"))
    reason = (
        F.when(F.col("malformed"), "malformed")
        .when(missing, "missing_field")
        .when(bad_quantity, "bad_quantity")
        .when(bad_date, "bad_date")
        .when(bad_price, "bad_price")
    )
    judged = decoded.withColumn("_quantity", quantity).withColumn("reason", reason.alias("reason"))
    judged = judged.withColumn("accepted", F.col("reason").isNull())
    quantity = F.col("_quantity")
    ok = F.col("accepted")

    def keep(c):
        return F.when(ok, c)

    def money0(wide):
        return keep(F.coalesce(F.col(wide), F.lit(0)).cast("decimal(10,2)"))

    return judged.select(
        "seq",
        "sent_at",
        "accepted",
        "reason",
        keep(strip_ws(F.col("sku"))).alias("sku"),
        keep(F.col("name")).alias("name"),
        keep(F.when(is_blank(F.col("composition")), F.lit(DEFAULT_COMPOSITION)).otherwise(F.col("composition"))).alias(
            "composition"
        ),
        keep(F.col("batch_number")).alias("batch_number"),
        keep(F.col("expiry_date")).alias("expiry_date"),
        keep(quantity).cast("int").alias("quantity"),
        money0("_pp_wide").alias("purchase_price"),
        money0("_mrp_wide").alias("mrp"),
        keep(F.when(is_blank(F.col("supplier")), F.lit(DEFAULT_SUPPLIER)).otherwise(F.col("supplier"))).alias(
            "supplier"
        ),
    )


def validate_receipts(log: DataFrame) -> DataFrame:
    """One row per distinct seq: accepted, reason and the values a valid receipt applies."""
    return judge_receipts(decode_receipt_fields(log)).select(*RECEIPT_COLUMNS)


def sku_key(c):
    """SKUs match trimmed and ignoring case."""
    return F.lower(strip_ws(c))


def _max_id(df: DataFrame) -> int:
    """Current maximum id (0 for an empty table): one scalar to the driver."""
    value = df.agg(F.max("id")).first()[0]
    return int(value or 0)


def register_medicines(medicines: DataFrame, valid: DataFrame, now: dt.datetime) -> DataFrame:
    """Find or create products by SKU; returns the new product table.

    Existing rows never change. Each SKU key no product has becomes a new
    product named by its earliest valid receipt, with id ``max(id) + rank``
    by that receipt's seq.
    """
    existing = medicines.select(sku_key(F.col("sku")).alias("_key")).distinct()
    first = (
        valid.withColumn("_key", sku_key(F.col("sku")))
        .join(existing, "_key", "left_anti")
        .groupBy("_key")
        .agg(
            F.min("seq").alias("_first"),
            F.min_by(F.struct("sku", "name", "composition"), "seq").alias("_r"),
        )
    )
    base = _max_id(medicines)
    ranked = with_position(first, [F.col("_first").asc()], "_rank")
    new_rows = ranked.select(
        (F.lit(base) + F.col("_rank")).cast("bigint").alias("id"),
        F.col("_r.sku").alias("sku"),
        F.col("_r.name").alias("name"),
        F.col("_r.composition").alias("composition"),
        F.lit(DEFAULT_CATEGORY).alias("category"),
        F.lit(DEFAULT_DAILY_DEMAND).cast("int").alias("average_daily_demand"),
        F.lit(DEFAULT_LEAD_TIME_DAYS).cast("int").alias("lead_time_days"),
        lit_ts(now).alias("created_at"),
    )
    return medicines.unionByName(new_rows)


def product_for_receipts(medicines: DataFrame, valid: DataFrame) -> DataFrame:
    """Valid receipts with the ``medicine_id`` their SKU resolves to (the
    smallest product id holding the key)."""
    keys = medicines.groupBy(sku_key(F.col("sku")).alias("_key")).agg(F.min("id").alias("medicine_id"))
    return valid.withColumn("_key", sku_key(F.col("sku"))).join(keys, "_key").drop("_key")


class BatchUpsert(NamedTuple):
    batches: DataFrame
    lot_of_receipt: DataFrame  # seq -> batch_id


def upsert_batch_table(batches: DataFrame, receipts: DataFrame, now: dt.datetime) -> BatchUpsert:
    """Merge receipts carrying ``medicine_id`` into the lot table.

    Lot key: (medicine_id, batch_number ignoring case). A matched lot (the
    smallest id holding the key) keeps id, spelling and created_at; its
    quantity rises by the receipts' sum and its prices, expiry and supplier
    come from the last receipt. Unmatched keys become new lots with ids above
    the current maximum in order of their first receipt.
    """
    r = receipts.withColumn("_lot", F.lower("batch_number"))
    per_key = r.groupBy("medicine_id", "_lot").agg(
        F.sum("quantity").cast("bigint").alias("_added"),
        F.min("seq").alias("_first"),
        F.min_by("batch_number", "seq").alias("_spelling"),
        F.max_by(F.struct("purchase_price", "mrp", "expiry_date", "supplier"), "seq").alias("_last"),
    )
    targets = batches.groupBy("medicine_id", F.lower("batch_number").alias("_lot")).agg(
        F.min("id").alias("_target")
    )
    keyed = settle(per_key.join(targets, ["medicine_id", "_lot"], "left"))
    matched = keyed.where(F.col("_target").isNotNull())
    fresh = keyed.where(F.col("_target").isNull())

    updates = matched.select(F.col("_target").alias("id"), "_added", "_last")
    updated = batches.join(updates, "id", "left").select(
        "id",
        "medicine_id",
        "batch_number",
        F.when(F.col("_added").isNull(), F.col("expiry_date")).otherwise(F.col("_last.expiry_date")).alias(
            "expiry_date"
        ),
        (F.col("quantity") + F.coalesce("_added", F.lit(0))).cast("int").alias("quantity"),
        F.when(F.col("_added").isNull(), F.col("purchase_price")).otherwise(F.col("_last.purchase_price")).alias(
            "purchase_price"
        ),
        F.when(F.col("_added").isNull(), F.col("mrp")).otherwise(F.col("_last.mrp")).alias("mrp"),
        F.when(F.col("_added").isNull(), F.col("supplier")).otherwise(F.col("_last.supplier")).alias("supplier"),
        "created_at",
    )
    base = _max_id(batches)
    ranked = with_position(fresh, [F.col("_first").asc()], "_rank")
    created = ranked.select(
        (F.lit(base) + F.col("_rank")).cast("bigint").alias("id"),
        "medicine_id",
        F.col("_spelling").alias("batch_number"),
        F.col("_last.expiry_date").alias("expiry_date"),
        F.col("_added").cast("int").alias("quantity"),
        F.col("_last.purchase_price").alias("purchase_price"),
        F.col("_last.mrp").alias("mrp"),
        F.col("_last.supplier").alias("supplier"),
        lit_ts(now).alias("created_at"),
    )
    lot_ids = matched.select("medicine_id", "_lot", F.col("_target").alias("batch_id")).unionByName(
        created.select("medicine_id", F.lower("batch_number").alias("_lot"), F.col("id").alias("batch_id"))
    )
    lot_of_receipt = r.join(lot_ids, ["medicine_id", "_lot"]).select("seq", "medicine_id", "batch_id")
    return BatchUpsert(updated.unionByName(created), lot_of_receipt)


def upsert_batches(
    batches: DataFrame, medicines: DataFrame, log: DataFrame, now: dt.datetime
) -> DataFrame:
    """The lot table after merging every valid receipt of ``log``."""
    valid = judge_receipts(decode_receipt_fields(log)).where("accepted").checkpoint(eager=True)
    products = register_medicines(medicines, valid, now)
    return upsert_batch_table(batches, product_for_receipts(products, valid), now).batches


class ReceiptResult(NamedTuple):
    outcomes: DataFrame
    medicines: DataFrame
    batches: DataFrame
    rejects: DataFrame
    lot_events: DataFrame  # seq, batch_id, medicine_id, quantity, expiry_date of each valid receipt


def receive_goods(
    log: DataFrame, medicines: DataFrame, batches: DataFrame, now: dt.datetime
) -> ReceiptResult:
    """Apply every goods receipt; outcome per seq with the product and lot it touched."""
    judged = judge_receipts(decode_receipt_fields(log)).checkpoint(eager=True)
    valid = judged.where("accepted")
    products = settle(register_medicines(medicines, valid, now))
    resolved = settle(product_for_receipts(products, valid))
    upsert = upsert_batch_table(batches, resolved, now)
    outcomes = judged.select("seq", "accepted", "reason").join(
        upsert.lot_of_receipt, "seq", "left"
    ).select("seq", "accepted", "reason", "medicine_id", "batch_id")
    rejects = judged.where(~F.col("accepted")).select("seq", "sent_at", "reason")
    events = upsert.lot_of_receipt.join(valid.select("seq", "quantity", "expiry_date"), "seq")
    return ReceiptResult(outcomes, products, upsert.batches, rejects, events)
