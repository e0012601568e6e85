"""Explicit schemas of the snapshot tables, request logs and cart entries.

Ids are BIGINT, money is DECIMAL(10,2) and times are wall-clock
TIMESTAMP_NTZ, matching the operational tables' column declarations.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)

MEDICINES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("sku", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("composition", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("average_daily_demand", T.IntegerType()),
        T.StructField("lead_time_days", T.IntegerType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

BATCHES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("medicine_id", T.LongType()),
        T.StructField("batch_number", T.StringType()),
        T.StructField("expiry_date", T.DateType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("purchase_price", MONEY),
        T.StructField("mrp", MONEY),
        T.StructField("supplier", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

RETAIL_ORDERS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("order_number", T.StringType()),
        T.StructField("retailer_name", T.StringType()),
        T.StructField("retailer_contact", T.StringType()),
        T.StructField("total_amount", MONEY),
        T.StructField("status", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

ORDER_ITEMS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("medicine_id", T.LongType()),
        T.StructField("medicine_name", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", MONEY),
    ]
)

RECEIPT_REQUESTS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("sent_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

ORDER_REQUESTS = RECEIPT_REQUESTS

STATUS_REQUESTS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("sent_at", T.TimestampNTZType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("body", T.StringType()),
    ]
)

CART_ENTRIES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("cart_id", T.LongType()),
        T.StructField("medicine_id", T.LongType()),
        T.StructField("quantity", T.StringType()),
        T.StructField("entered_at", T.TimestampNTZType()),
    ]
)

TABLES = {
    "medicines": MEDICINES,
    "batches": BATCHES,
    "retail_orders": RETAIL_ORDERS,
    "order_items": ORDER_ITEMS,
    "receipt_requests": RECEIPT_REQUESTS,
    "order_requests": ORDER_REQUESTS,
    "status_requests": STATUS_REQUESTS,
    "cart_entries": CART_ENTRIES,
}

# Order lifecycle, in its only legal direction.
STATUS_FLOW = ["PLACED", "CONFIRMED", "DISPATCHED", "DELIVERED"]
