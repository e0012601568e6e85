"""Decoding of raw request bodies (JSON text as posted) into typed rows.

Bodies are parsed once into Spark's VARIANT type (``try_parse_json``), which
keeps JSON types: a body is malformed unless it parses to a JSON object, and
a field's JSON type can be tested exactly (a status must be a JSON string).
Numbers may arrive as JSON numbers or as strings holding a decimal number;
both are read through their text. Nothing here raises on bad input: unreadable
values become nulls and are listed in ``bad_fields``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.functions.core import (
    read_decimal,
    round_cents,
    round_half_up_int,
    strip_ws,
    within_money,
)
from lotwise.sources.tables import distinct_requests

# YYYY-MM-DD, optionally followed by T and a time of day with optional zone.
DATE_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?$"


def parse_body(log: DataFrame) -> DataFrame:
    """Add ``v`` (the parsed body) and ``malformed`` (not a JSON object)."""
    # Of a repeated key the last value counts, as in other JSON readers.
    log.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    v = F.expr("try_parse_json(body)")
    # Of the bodies that parse, exactly the JSON objects begin with a brace.
    is_object = F.ltrim(F.col("body"), F.lit(" \t\n\r\ufeff")).startswith("{")
    return log.withColumn("v", v).withColumn("malformed", F.col("v").isNull() | ~is_object)


def field_text(name: str, src: str = "v") -> Column:
    """A field's value as text (numbers as written), null when missing or null;
    null for every field of a malformed body."""
    return F.when(~F.col("malformed"), F.expr(f"try_variant_get({src}, '$.{name}', 'string')"))


def read_date(text: Column) -> Column:
    """``YYYY-MM-DD`` (optionally with a time part) as a DATE; null otherwise,
    including impossible days."""
    day = F.regexp_extract(text, DATE_PATTERN, 1)
    return F.when(day != "", F.try_to_date(day, "yyyy-MM-dd"))


def _empty(text: Column) -> Column:
    return text.isNull() | (strip_ws(text) == "")


def decode_receipt_fields(log: DataFrame) -> DataFrame:
    """Receipt requests, once per seq, with typed fields plus the helper
    columns the validation needs (``_q_text``, ``_q_dec``, wide prices).

    Decoding runs in separate projections (texts, then numbers, then flags)
    so each text is parsed once.
    """
    p = parse_body(distinct_requests(log))
    texts = p.select(
        "seq",
        "sent_at",
        "malformed",
        field_text("sku").alias("sku"),
        field_text("name").alias("name"),
        field_text("composition").alias("composition"),
        field_text("batchNumber").alias("batch_number"),
        field_text("expiryDate").alias("_date_text"),
        field_text("quantity").alias("_q_text"),
        field_text("purchasePrice").alias("_pp_text"),
        field_text("mrp").alias("_mrp_text"),
        field_text("supplier").alias("supplier"),
    )
    numbers = texts.select(
        "*",
        read_decimal(F.col("_q_text")).alias("_q_dec"),
        read_decimal(F.col("_pp_text")).alias("_pp_dec"),
        read_decimal(F.col("_mrp_text")).alias("_mrp_dec"),
        read_date(F.col("_date_text")).alias("expiry_date"),
    )
    typed = numbers.select(
        "*",
        round_half_up_int(F.col("_q_dec")).alias("quantity"),
        round_cents(F.col("_pp_dec")).alias("_pp_wide"),
        round_cents(F.col("_mrp_dec")).alias("_mrp_wide"),
    )

    def unreadable(text, dec):
        return F.col(text).isNotNull() & (strip_ws(F.col(text)) != "") & F.col(dec).isNull()

    bad = F.array_compact(
        F.array(
            F.when(~_empty(F.col("_date_text")) & F.col("expiry_date").isNull(), F.lit("expiryDate")),
            F.when(unreadable("_mrp_text", "_mrp_dec") | (F.col("_mrp_wide").isNotNull() & ~within_money(F.col("_mrp_wide"))), F.lit("mrp")),
            F.when(unreadable("_pp_text", "_pp_dec") | (F.col("_pp_wide").isNotNull() & ~within_money(F.col("_pp_wide"))), F.lit("purchasePrice")),
            F.when(unreadable("_q_text", "_q_dec") | (F.col("_q_dec").isNotNull() & F.col("quantity").isNull()), F.lit("quantity")),
        )
    )
    return typed.withColumn("bad_fields", F.when(F.col("malformed"), F.array().cast("array<string>")).otherwise(bad))


def decode_receipt_requests(log: DataFrame) -> DataFrame:
    """Typed receipt rows, one per seq, malformed bodies kept as flagged rows."""
    d = decode_receipt_fields(log)
    def price(c):
        return F.when(within_money(F.col(c)), F.col(c)).cast("decimal(10,2)")

    return d.select(
        "seq",
        "sent_at",
        "malformed",
        "sku",
        "name",
        "composition",
        "batch_number",
        "expiry_date",
        "quantity",
        price("_pp_wide").alias("purchase_price"),
        price("_mrp_wide").alias("mrp"),
        "supplier",
        "bad_fields",
    )


ITEM_FIELDS = "medicineId", "name", "quantity", "unitPrice"


def _item_texts(x: Column) -> Column:
    """Stage 1 of item decoding: each field's text, read once."""
    def txt(name):
        return F.try_variant_get(x, f"$.{name}", "string")

    return F.struct(*[txt(n).alias(n) for n in ITEM_FIELDS])


def _item_numbers(t: Column) -> Column:
    """Stage 2: the numbers behind the texts."""
    return F.struct(
        t["medicineId"].alias("id_text"),
        t["name"].alias("name"),
        t["quantity"].alias("q_text"),
        t["unitPrice"].alias("p_text"),
        read_decimal(t["medicineId"]).alias("id_dec"),
        read_decimal(t["quantity"]).alias("q_dec"),
        round_cents(read_decimal(t["unitPrice"])).alias("p_wide"),
    )


def _item_struct(n: Column) -> Column:
    """Stage 3: typed item with its unreadable fields."""
    id_int = F.when(n["id_dec"] == F.floor(n["id_dec"]), n["id_dec"].try_cast("bigint"))
    q_int = round_half_up_int(n["q_dec"])
    p_wide = n["p_wide"]

    def unreadable(text, dec):
        return text.isNotNull() & (strip_ws(text) != "") & dec.isNull()

    bad = F.array_compact(
        F.array(
            F.when(unreadable(n["id_text"], n["id_dec"]) | (n["id_dec"].isNotNull() & id_int.isNull()), F.lit("medicineId")),
            F.when(unreadable(n["q_text"], n["q_dec"]) | (n["q_dec"].isNotNull() & q_int.isNull()), F.lit("quantity")),
            F.when(unreadable(n["p_text"], p_wide) | (p_wide.isNotNull() & ~within_money(p_wide)), F.lit("unitPrice")),
        )
    )
    return F.struct(
        F.when(id_int != 0, id_int).alias("medicine_id"),
        n["name"].alias("name"),
        q_int.alias("quantity"),
        F.when(within_money(p_wide), p_wide).cast("decimal(10,2)").alias("unit_price"),
        bad.alias("bad_fields"),
        # Helper fields for validation: the id was given (present, not null,
        # not empty, not 0), the quantity before rounding, the wide price.
        (n["id_text"].isNotNull() & (strip_ws(n["id_text"]) != "") & F.coalesce(n["id_dec"] != 0, F.lit(True))).alias("_id_given"),
        n["q_dec"].alias("_q_dec"),
        p_wide.alias("_p_wide"),
    )


def decode_order_fields(log: DataFrame) -> DataFrame:
    """Order requests, once per seq, with typed header and items (items keep
    helper fields used by validation)."""
    p = parse_body(distinct_requests(log))
    # Null unless items is a JSON array (missing, null and other types fail the cast).
    elements = F.expr("try_variant_get(v, '$.items', 'array<variant>')")
    staged = F.transform(F.transform(F.transform(elements, _item_texts), _item_numbers), _item_struct)
    items = F.when(~F.col("malformed") & elements.isNotNull(), staged)
    return p.select(
        "seq",
        "sent_at",
        "malformed",
        field_text("retailerName").alias("retailer_name"),
        field_text("retailerContact").alias("retailer_contact"),
        items.alias("items"),
    )


def decode_order_requests(log: DataFrame) -> DataFrame:
    """Typed order headers with nested typed items, one row per seq."""
    d = decode_order_fields(log)
    public = F.transform(
        "items",
        lambda i: F.struct(
            i["medicine_id"].alias("medicine_id"),
            i["name"].alias("name"),
            i["quantity"].alias("quantity"),
            i["unit_price"].alias("unit_price"),
            i["bad_fields"].alias("bad_fields"),
        ),
    )
    return d.select("seq", "sent_at", "malformed", "retailer_name", "retailer_contact", public.alias("items"))


def decode_status_requests(log: DataFrame) -> DataFrame:
    """Typed status changes: the body's status when it is a JSON string, as given."""
    p = parse_body(distinct_requests(log))
    is_string = F.expr("schema_of_variant(variant_get(v, '$.status'))") == "STRING"
    status = F.when(~F.col("malformed") & is_string, F.expr("variant_get(v, '$.status', 'string')"))
    return p.select("seq", "sent_at", "order_id", "malformed", status.alias("status"))
